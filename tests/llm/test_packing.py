"""Tests for bin-packing invariants and agreement with a brute-force best-fit reference."""

from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import count_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from wellspark.llm.packing import best_fit, pack, pack_documents

ITEMS_SCHEMA = "doc_id long, source string, cluster_id long, n_tokens long"
BITMAPS = st.sampled_from([0, 1, 2, 4, 8, 16])


def assert_valid_packing(chunks, capacity):
    bins = defaultdict(list)
    for chunk in chunks:
        bins[chunk.bin_id].append(chunk)
    assert all(chunk.n_tokens == 0 for chunk in bins.pop(None, []))
    for bin_chunks in bins.values():
        offset = 0
        for chunk in sorted(bin_chunks, key=lambda chunk: chunk.bin_offset):
            assert chunk.bin_offset == offset
            offset += chunk.n_tokens
        assert offset <= capacity
        for column in ("source", "cluster_id"):
            values = [
                chunk[column] for chunk in bin_chunks if chunk[column] is not None
            ]
            assert len(values) == len(set(values))
    return bins


@given(
    st.lists(st.tuples(st.integers(1, 10), BITMAPS, BITMAPS), min_size=1, max_size=60)
)
def test_best_fit_selects_fullest_compatible_bin(items):
    bins, expected = [], []
    for size, source, cluster in items:
        candidates = [
            (-sum(item[0] for item in bin_items), bin_id)
            for bin_id, bin_items in enumerate(bins)
            if sum(item[0] for item in bin_items) + size <= 10
            and not any(source & item[1] or cluster & item[2] for item in bin_items)
        ]
        neg_offset, bin_id = min(candidates, default=(0, len(bins)))
        bins += [[]] * (not candidates)
        bins[bin_id].append((size, source, cluster))
        expected.append((bin_id, -neg_offset))
    assert best_fit(*zip(*items), 10) == expected


def test_packs_each_token_once_with_high_bin_utilization(spark):
    rows = [
        (n, f"s{n % 17}" if n % 3 else "hot", n // 2, n * 7919 % 230 + 1)
        for n in range(3000)
    ]
    rows += [(None, None, None, 10)] * 300
    rows += [(1, "s", 1, 0), (2, "s", 1, None), (3, "s", 1, 50_000)]
    packed_df = pack(documents(spark, rows, ITEMS_SCHEMA), 100, pool_docs=500)
    chunks = packed_df.collect()
    expected = Counter(
        (doc_id, start, min(100, (n_tokens or 0) - start))
        for doc_id, _, _, n_tokens in rows
        for start in range(0, n_tokens or 1, 100)
    )
    assert (
        Counter((chunk.doc_id, chunk.start, chunk.n_tokens) for chunk in chunks)
        == expected
    )
    bins = assert_valid_packing(chunks, 100)
    assert sum(chunk.n_tokens for chunk in chunks) > 0.97 * 100 * len(bins)
    assert len({chunk.bin_id >> 32 for chunk in chunks if chunk.doc_id is None}) == 7
    assert count_rows(
        pack(documents(spark, rows[::-1], ITEMS_SCHEMA), 100, pool_docs=500)
    ) == count_rows(packed_df)


def test_duplicate_texts_never_share_a_sequence(spark):
    rows = [(doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS]
    docs = documents(spark, rows, "doc_id long, text string, source string")
    chunks = pack_documents(docs, 10**6).collect()
    assert len(chunks) == len(rows) and len(assert_valid_packing(chunks, 10**6)) == 3
    assert {chunk.n_tokens for chunk in chunks if chunk.doc_id in (900, 902)} == {1}
    same_cluster_chunks = pack_documents(docs, 10**6, cluster=F.lit(1)).collect()
    assert len(assert_valid_packing(same_cluster_chunks, 10**6)) == len(rows)


def test_empty_table(spark):
    assert pack(documents(spark, [], ITEMS_SCHEMA), 100).collect() == []
