"""Reference DuckDB SQL for some of the corpus queries, used to verify their results in tests."""

from pathlib import Path

from wellspark.queries.statements import load_sql


def load_corpus_sql(name: str) -> str:
    return load_sql(name, Path(__file__).with_name("sql"))
