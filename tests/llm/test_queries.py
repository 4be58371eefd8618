"""Tests for the corpus queries on the full test tables."""

import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.builders import assert_rows_equal
from tests.comparison import assert_tables_equal
from wellspark.llm import queries
from wellspark.llm.__main__ import main
from wellspark.llm.statements import load_corpus_sql
from wellspark.llm.tokenizer import read_tokenizer_json


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory):
    """Copy the test tables, replacing some texts with nulls and others with duplicates of one text."""
    folder = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "pages", "benchmark"):
        table = pq.read_table(f"{data_dir}/sf0.01/{name}.parquet")
        rows = table.to_pylist()
        column = "html" if name == "pages" else "text"
        if name != "benchmark":
            for i, row in enumerate(rows[::17]):
                row[column] = rows[1][column] if i % 4 else None
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


@pytest.mark.parametrize(
    "name", ["jaccard_groups", "substring_dedup", "warc_round_trip"]
)
def test_query_matches_reference_sql(spark, folder, name):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(load_corpus_sql(name)).to_arrow_table()
    assert_tables_equal(getattr(queries, name)(spark, folder), expected)


def test_embedding_neighbours_meet_recall_threshold(spark, data_dir):
    rows = read_rows(f"{data_dir}/sf0.1", "embeddings")
    ids, vectors = (
        np.array([row[column] for row in rows]) for column in ("vec_id", "embedding")
    )
    scores = vectors @ vectors.T - np.diag(np.full(len(ids), np.inf))
    query_indices = np.flatnonzero(ids % 20 == 0)
    ground_truth = {
        (ids[i], neighbour_id)
        for i in query_indices
        for neighbour_id in ids[np.argsort(-scores[i])[:20]]
    }
    neighbours = queries.embedding_neighbours(spark, f"{data_dir}/sf0.1").collect()
    assert len(neighbours) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in neighbours}
    ) >= 0.9 * len(ground_truth)


def test_language_id_accuracy_on_held_out_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_rows(f"{data_dir}/sf0.01", "documents")
    }
    predictions = queries.language_id(spark, f"{data_dir}/sf0.01").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )


def test_token_files_have_expected_offsets_and_checksums(spark, folder):
    tokenizer = Tokenizer.from_str(read_tokenizer_json())
    expected = []
    offset = 0
    for row in sorted(read_rows(folder, "documents"), key=lambda row: row["doc_id"]):
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        expected.append(
            (row["doc_id"], offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        offset += len(ids)
    assert_rows_equal(queries.token_files(spark, folder), expected)


def test_decontamination_flags_exact_matches_with_few_false_positives(spark, folder):
    benchmark_texts = [row["text"] for row in read_rows(folder, "benchmark")]
    docs = read_rows(folder, "documents")
    exact_match_ids = {
        row["doc_id"]
        for row in docs
        if any(text in (row["text"] or "") for text in benchmark_texts)
    }
    flagged_rows = (
        queries.benchmark_decontamination(spark, folder).where("contaminated").collect()
    )
    assert exact_match_ids and exact_match_ids <= {row.doc_id for row in flagged_rows}
    assert len(flagged_rows) <= 1.2 * len(exact_match_ids)


def test_trigrams_outperform_unigrams_on_held_out_documents(spark, folder):
    scores = queries.kneser_ney_scores(spark, folder).toPandas()
    train = scores[~scores.held_out]
    held_out = scores[scores.held_out]
    assert (train.n_known == train.n_tokens).all()
    assert (scores.train_tokens == train.n_tokens.sum()).all()
    assert held_out.base_score.sum() < held_out.score.sum() < 0


def test_cli_histogram_totals_match_packed_token_count(spark, folder, tmp_path):
    main(["token_histogram", "--input", folder, "--output", str(tmp_path / "lengths")])
    totals = spark.read.parquet(str(tmp_path / "lengths")).first()
    (packed_token_count,) = (
        queries.best_fit_packing(spark, folder).groupBy().sum("n_tokens").first()
    )
    assert packed_token_count == totals.total_tokens + totals.total_docs
