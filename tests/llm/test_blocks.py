"""Tests for array-based tokenization and shuffling records in blocks."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import tokenize_words
from wellspark.llm.blocks import Shards, unpack_blocks
from wellspark.llm.storage import working_space
from wellspark.llm.texts import WordBatch, rebatch_by_size
from wellspark.sources.files import Folder
from wellspark.sources.scratch import materialize

TEXTS = st.lists(
    st.none() | st.text("aAbZ@[é\x00\x08\t\r\x0e  ", max_size=40), max_size=6
)


@given(TEXTS, st.booleans())
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts, lower):
    words = WordBatch(pa.array(["skipped", *texts], pa.string())[1:], lower)
    expected = [tokenize_words(text, lower) for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    flat_words = sum(expected, [])
    indices = np.arange(len(words.starts))
    assert words.excerpts(indices, indices).to_pylist() == flat_words
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(flat_words)) == len(set(zip(hashes, flat_words)))


def test_merges_and_splits_batches_by_size():
    texts = ["a" * 36] * 7 + ["b" * 5000, None, ""]
    batches = pa.table({"text": texts}).to_batches(max_chunksize=2)
    rebatched = [batch["text"].to_pylist() for batch in rebatch_by_size(batches, 300)]
    assert [len(batch) for batch in rebatched] == [3, 3, 2, 2]
    assert sum(rebatched, []) == texts


@pytest.mark.parametrize("count, hops", [(1, 1), (4, 1), (5, 2), (50, 3)])
def test_routes_records_to_shards_with_bounded_fan_out(count, hops):
    shards = Shards(count, fan_out=4)
    rng = np.random.default_rng(0)
    shard_records = {
        sender: {
            "shard": rng.integers(0, count, 200),
            "value": np.arange(200) + 200 * sender,
        }
        for sender in range(count)
    }
    expected = Counter(
        pair
        for batch in shard_records.values()
        for pair in zip(batch["shard"], batch["value"])
    )
    for hop in range(hops):
        received_blocks = defaultdict(list)
        for sender, records in shard_records.items():
            rows = shards.pack(sender, records, hop).to_pylist()
            assert len(rows) <= 4
            for row in rows:
                received_blocks[row["shard"]].append(row)
        shard_records = {
            shard: unpack_blocks(pa.Table.from_pylist(rows))
            for shard, rows in received_blocks.items()
        }
        assert max(len(records["value"]) for records in shard_records.values()) < 400
    assert (
        Counter(
            (shard, value)
            for shard in shard_records
            for value in shard_records[shard]["value"]
        )
        == expected
    )


def test_working_space_cleans_up_and_preserves_result(spark):
    codec = spark.conf.get("spark.sql.parquet.compression.codec")
    with working_space(spark) as persist_result:
        intermediate_df = materialize(spark.range(3))
        scratch_dir, _, filename = intermediate_df.inputFiles()[0].rpartition("/")
        result_df = persist_result(intermediate_df)
    assert result_df.count() == 3
    assert not Folder(spark, scratch_dir).holds(filename)
    assert spark.conf.get("spark.sql.parquet.compression.codec") == codec
