"""End-to-end pipeline tests on a corpus that exercises every stage."""

import pytest

import corpus_pipeline
from tests.builders import count_rows, create_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    replace_random_words,
)
from wellspark.llm.queries import read_table
from wellspark.sources.scratch import materialize

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LANGUAGES = list(SYLLABLES)
BENCHMARK_TEXT = generate_text("item", 18)
CLEAN_ROWS = [
    (n, generate_text(n, 100, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(45)
]
UNIQUE_TEXT = generate_text("own", 80)
DIRTY_ROWS = [
    (100, " ".join(generate_text("mixed", 40, lang) for lang in LANGUAGES), None),
    (101, CLEAN_ROWS[0][1], "aa"),
    (102, replace_random_words(CLEAN_ROWS[3][1], 0, 1), "aa"),
    (103, f"{UNIQUE_TEXT}\n{CLEAN_ROWS[6][1]}", "aa"),
    (104, f"{CLEAN_ROWS[9][1]} {CLEAN_ROWS[12][1]}", "aa"),
    (
        105,
        f"{generate_text('host', 60)} {BENCHMARK_TEXT} {generate_text('rest', 20)}",
        "aa",
    ),
]


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_df(spark, "item_id long, text string", [(1, BENCHMARK_TEXT)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_expected_documents_and_preserves_clean_ones(spark, folder):
    rows = [
        (doc_id, text, lang, f"s{doc_id % 7}", len(text))
        for doc_id, text, lang in [*CLEAN_ROWS, *DIRTY_ROWS]
    ]
    input_df = docs_df = documents(spark, [*rows, *EDGE_CASE_ROWS], DOCS_SCHEMA)
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        removed_ids[name] = {
            doc_id
            for (doc_id,) in count_rows(previous_df, "doc_id").keys()
            - count_rows(docs_df, "doc_id").keys()
        }

    assert removed_ids.pop("language_id") - {904, 905, 906, 907, -5} == {
        100,
        900,
        901,
        902,
        903,
    }
    assert removed_ids.pop("jaccard_join") - {905} == {101, 102}
    assert removed_ids == {"substring_dedup": {104}, "benchmark_decontamination": {105}}
    is_clean = "doc_id BETWEEN 0 AND 99"
    assert count_rows(docs_df.filter(is_clean)) == count_rows(input_df.filter(is_clean))
    assert list(count_rows(docs_df.filter("doc_id = 103"), "text", "n_chars")) == [
        (f"{UNIQUE_TEXT}\n", len(UNIQUE_TEXT) + 1)
    ]

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert count_rows(packed_df.filter("start = 0"), "doc_id") == count_rows(
        docs_df, "doc_id"
    )


def test_empty_corpus_produces_no_sequences(spark, folder):
    documents(spark, [], DOCS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_cli_writes_output_of_every_stage(spark, data_dir, tmp_path):
    corpus_pipeline.main(["--input", f"{data_dir}/sf0.001", "--output", str(tmp_path)])
    stage_dfs = [
        read_table(spark, str(tmp_path), name) for name, _ in corpus_pipeline.STAGES
    ]
    doc_ids = [count_rows(df, "doc_id").keys() for df in stage_dfs]
    assert doc_ids[0] > doc_ids[1] >= doc_ids[2] > doc_ids[3] == doc_ids[4]
