"""Tests for encoding, length histograms and token files against full-text tokenization."""

import math
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from wellspark.llm import tokenizer
from wellspark.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from wellspark.llm.token_files import TokenShard, read_token_files, write_token_files
from wellspark.llm.tokenizer import Encoder, read_tokenizer_json

ROWS = [
    *((n * 7 % 100, generate_text(n, n * n % 700, "cc")) for n in range(100)),
    *EDGE_CASE_ROWS,
]
TEXT_FRAGMENTS = [*"aZé9'.,-\n\n\t\r\x1f\x85  　 €\U0001f600   ", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encode():
    reference_tokenizer = Tokenizer.from_str(read_tokenizer_json())
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer_json())


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=5
    )
)
@settings(deadline=None, max_examples=500)
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    assert ids.tolist() == [token_id for text in texts for token_id in encode(text)]
    assert lengths.tolist() == [len(encode(text)) for text in texts]


def test_full_text_fallback_matches_reference_with_small_cache(monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHE_BYTES", 100)
    tokenizer_json = read_tokenizer_json(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    encoder = Encoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    for text in (generate_text(1, 50), "Two  Words, twice.", generate_text(1, 50)):
        ids, _ = encoder.encode(pa.array([text]))
        assert (
            ids.tolist()
            == reference_tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_histogram_totals_quantiles_and_truncation(spark, encode):
    lengths = sorted(len(encode(text)) for _, text in ROWS)
    histogram_df = compute_length_histogram(documents(spark, ROWS))

    def count_retained_tokens(limit):
        return sum(min(length, limit) for length in lengths)

    expected = [
        (
            n,
            count,
            sum(lengths),
            sum(length <= n for length in lengths) / len(lengths),
            count_retained_tokens(n),
        )
        for n, count in Counter(lengths).items()
    ]
    columns = ("n_tokens", "n_docs", "total_tokens", "quantile", "truncated_tokens")
    assert_rows_equal(histogram_df, expected, *columns)

    limits = [*range(2100), lengths[-1] - 1, lengths[-1], 10**9]
    expected_totals = [
        (
            n,
            count_retained_tokens(n),
            sum(lengths) - count_retained_tokens(n),
            sum(length > n for length in lengths),
        )
        for n in limits
    ]
    assert_rows_equal(compute_truncation_totals(histogram_df, limits), expected_totals)
    ranks = {n / 100: max(math.ceil(n * len(lengths) / 100), 1) for n in range(101)}
    expected_quantiles = [
        (quantile, lengths[rank - 1]) for quantile, rank in ranks.items()
    ]
    assert_rows_equal(
        compute_length_quantiles(histogram_df, list(ranks)), expected_quantiles
    )


@pytest.mark.parametrize("end_id, id_type", [(2, "<u2"), (70_000, "<u4")])
def test_token_files_contain_all_documents_in_order(
    spark, tmp_path, encode, end_id, id_type
):
    write_token_files(
        documents(spark, ROWS), str(tmp_path), end_id, shard_text_bytes=100_000
    )
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    doc_tokens = [tuple(np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows]
    expected = Counter((doc_id, (*encode(text), end_id)) for doc_id, text in ROWS)
    assert Counter(zip((row.doc_id for row in stored_rows), doc_tokens)) == expected
    sorted_doc_ids = sorted(
        (row[0] for row in ROWS),
        key=lambda doc_id: math.inf if doc_id is None else doc_id,
    )
    assert [row.doc_id for row in stored_rows] == sorted_doc_ids
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        [*map(len, doc_tokens)]
    ).tolist()

    files = sorted(tmp_path.glob("*.tokens"))
    all_tokens = np.concatenate([np.memmap(file, id_type, "r") for file in files])
    assert len(files) > 2 and all_tokens.tolist() == [
        token_id for tokens in doc_tokens for token_id in tokens
    ]
    manifest_entry = (
        spark.read.parquet(f"{tmp_path}/manifest")
        .orderBy("shard")
        .collect()[1]
        .asDict()
    )
    assert (
        tuple(TokenShard(str(tmp_path), manifest_entry)[1])
        == doc_tokens[manifest_entry["doc_base"] + 1]
    )


def test_rejects_existing_output_and_truncated_file(spark, tmp_path):
    docs_df = documents(spark, ROWS[:5])
    write_token_files(docs_df, str(tmp_path), 2)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), 2)
    (file,) = Path(tmp_path).glob("*.tokens")
    file.write_bytes(file.read_bytes()[:-2])
    with pytest.raises(Exception, match="sizes in the manifest"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    docs_df = documents(spark, [])
    assert (
        compute_truncation_totals(compute_length_histogram(docs_df), [5]).collect()
        == []
    )
    write_token_files(docs_df, str(tmp_path), 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
