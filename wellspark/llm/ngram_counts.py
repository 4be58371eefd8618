"""Unpruned n-gram counts over a corpus for Kneser-Ney smoothing.

There is one table per order. Each entry holds the n-gram's count, which for lower orders is its
continuation count (the number of distinct preceding words). Lower-order entries also hold
statistics for the n-gram as a context: the total count of its successors, and the number of
successors with a count of 1, 2 and 3+.

Each table is aggregated from the next higher order in one shuffle. Records are partitioned by the
hash of the full n-gram and pre-aggregated map-side, so frequent words and contexts cause no skew.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from wellspark.llm.blocks import (
    BLOCK_SCHEMA,
    SHARD_BYTES,
    Records,
    Shards,
    unpack_blocks,
)
from wellspark.llm.hash_arrays import get_shard_path, write_shard
from wellspark.llm.lookups import LookupResult, StoredTable, look_up_by_shuffle
from wellspark.llm.texts import TextArray, WordBatch, rebatch_by_size

COUNT_COLUMNS = ("count", "total", "once", "twice", "more")
# ID 0 is reserved for unknown words; vocabulary IDs start at 2.
START_ID = 1
_END_HASH = 0


def hash_tokens(texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
    """Return ASCII-lowercased word hashes with an end token per text, and per-text token counts."""
    words = WordBatch(texts, lower_ascii=True)
    return np.insert(words.hashes(), words.offsets[1:], _END_HASH), words.counts + 1


def read_tokens(chunk: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Return a chunk's token hashes for the vocabulary lookup, and each text's token count."""
    hashes, lengths = hash_tokens(chunk["text"])
    return [hashes], lengths


def pad_with_start_tokens(
    token_ids: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``order - 1`` start tokens per text; return padded IDs and the inputs' positions."""
    offsets = lengths_to_offsets(lengths + order - 1)
    positions = concat_ranges(offsets[:-1] + order - 1, lengths)
    padded = np.full(offsets[-1], START_ID, np.uint64)
    padded[positions] = token_ids
    return padded, positions


def write_vocabulary(texts: DataFrame, folder: str, shards: Shards) -> None:
    """Write each token's count and ID. Frequent tokens get small IDs, which compress well."""

    def count_tokens(text_slice: TextArray) -> Records:
        hashes, counts = np.unique(hash_tokens(text_slice)[0], return_counts=True)
        return {
            "shard": shards.of(hashes),
            "hash": hashes,
            "count": counts.astype(np.uint32),
        }

    def write_vocab_shard(shard_id: int, records: Records) -> None:
        hashes, inverse_idx = np.unique(records["hash"], return_inverse=True)
        counts = np.bincount(inverse_idx, records["count"]).astype(np.int64)
        ranks = np.argsort(np.argsort(-counts, kind="stable"))
        token_ids = START_ID + 1 + ranks * shards.count + shard_id
        columns = [counts.view(np.uint64), token_ids.view(np.uint64)]
        write_shard(
            get_shard_path(folder, shard_id), shards, hashes, columns, bucket_hashes=1
        )

    _run_for_side_effects(
        _map_shards(_map_slices(texts, shards, count_tokens), shards, write_vocab_shard)
    )


def count_highest_order_ngrams(
    texts: DataFrame,
    order: int,
    shards: Shards,
    vocabulary: StoredTable,
    is_shared: bool,
) -> DataFrame:
    """Return blocks of highest-order n-gram counts, pre-aggregated within each slice of texts."""

    def count_ngrams(
        vocab_lookup: LookupResult, lengths: np.ndarray, text_counts: np.ndarray
    ) -> Records:
        rows, row_idx = vocab_lookup
        token_ids, positions = pad_with_start_tokens(
            rows[:, 1][row_idx], lengths, order
        )
        token_ids = _downcast_to_uint32(token_ids)
        words = [token_ids[positions - lag] for lag in reversed(range(order))]
        return _build_sharded_records(
            words, {"count": np.repeat(text_counts, lengths)}, shards
        )

    def count_slice(text_slice: TextArray) -> Records:
        hashes, lengths = hash_tokens(text_slice)
        text_counts = np.ones(len(lengths), np.uint32)
        return count_ngrams(
            vocabulary.open(shared=True).look_up(hashes), lengths, text_counts
        )

    def count_chunk(
        chunk: pa.Table, lookups: list[LookupResult], lengths: np.ndarray
    ) -> pa.Table:
        text_counts = chunk["count"].to_numpy().astype(np.uint64)
        return shards.pack(
            chunk["chunk"][0].as_py(), count_ngrams(lookups[0], lengths, text_counts)
        )

    if is_shared:
        return _map_slices(texts, shards, count_slice)
    distinct_texts = texts.groupBy("text").count()
    partition_hash = F.xxhash64("text")
    return look_up_by_shuffle(
        distinct_texts,
        partition_hash,
        shards,
        [vocabulary],
        read_tokens,
        count_chunk,
        BLOCK_SCHEMA,
    )


def write_ngrams(blocks: DataFrame, folders: list[str], shards: Shards) -> None:
    """Write the tables of order 1, 2, etc. to ``folders``, derived from the highest-order counts."""

    def make_reducer(order: int) -> Callable[[int, Records], Records | None]:
        def reduce_shard(shard_id: int, records: Records) -> Records | None:
            words = [records.pop(f"word{position}") for position in range(order)]
            hashes, words, counts = _aggregate_counts(words, records)
            write_shard(
                get_shard_path(folders[order - 1], shard_id),
                shards,
                hashes,
                [*counts.values()],
            )
            return (
                _build_sharded_records(
                    *_derive_lower_order_counts(words, counts["count"]), shards
                )
                if order > 1
                else None
            )

        return reduce_shard

    for order in range(len(folders), 0, -1):
        blocks = _map_shards(blocks, shards, make_reducer(order))
    _run_for_side_effects(blocks)


def _derive_lower_order_counts(
    words: list[np.ndarray], counts: np.ndarray
) -> tuple[list[np.ndarray], Records]:
    """Return each distinct n-gram's contributions to the entries of its suffix and its context."""
    zeros = np.zeros(len(counts), np.uint8)
    # An n-gram of only start tokens occurs solely as a context, so its count is zero.
    suffix_counts = (counts > 0, zeros, zeros, zeros, zeros)
    context_counts = (zeros, counts, counts == 1, counts == 2, counts > 2)
    lower_order_words = [np.concatenate(pair) for pair in zip(words[1:], words[:-1])]
    return lower_order_words, dict(
        zip(COUNT_COLUMNS, map(np.concatenate, zip(suffix_counts, context_counts)))
    )


def _aggregate_counts(
    words: list[np.ndarray], counts: Records
) -> tuple[np.ndarray, list[np.ndarray], Records]:
    """Return the hash, words and summed counts of each distinct n-gram."""
    hashes = hash_rows(words)
    sort_idx = np.argsort(hashes)
    group_starts = find_run_starts(hashes[sort_idx])
    sums = {
        name: _downcast_to_uint32(
            np.add.reduceat(values[sort_idx], group_starts, dtype=np.uint64)
        )
        for name, values in counts.items()
    }
    first_idx = sort_idx[group_starts]
    return hashes[first_idx], [column[first_idx] for column in words], sums


def _build_sharded_records(
    words: list[np.ndarray], counts: Records, shards: Shards
) -> Records:
    """Aggregate counts and assign shards, sorting by the leading words to improve compression."""
    hashes, words, counts = _aggregate_counts(words, counts)
    sort_idx = np.argsort(words[0].astype(np.uint64) << 32 | words[:2][-1])
    word_columns = {f"word{position}": column for position, column in enumerate(words)}
    records = {
        "shard": _downcast_to_uint32(shards.of(hashes)),
        **word_columns,
        **counts,
    }
    return {name: values[sort_idx] for name, values in records.items()}


def _downcast_to_uint32(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint32) if values.max(initial=0) < 1 << 32 else values


def _map_slices(
    texts: DataFrame, shards: Shards, func: Callable[[TextArray], Records]
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for batch in rebatch_by_size(batches, SHARD_BYTES):
            yield from shards.pack(partition_id, func(batch["text"])).to_batches()

    return texts.mapInArrow(process_partition, BLOCK_SCHEMA)


def _map_shards(
    blocks: DataFrame, shards: Shards, func: Callable[[int, Records], Records | None]
) -> DataFrame:
    def process_shard(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        shard_id = key[0].as_py()
        records = func(shard_id, unpack_blocks(group))
        return group[:0] if records is None else shards.pack(shard_id, records)

    return shards.group(blocks).applyInArrow(process_shard, BLOCK_SCHEMA)


def _run_for_side_effects(df: DataFrame) -> None:
    """Execute ``df`` for the files its tasks write. The writes are idempotent on task retry."""
    df.write.format("noop").mode("overwrite").save()
