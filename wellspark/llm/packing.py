"""Best-fit packing of documents into training sequences, with conflict constraints.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Documents from the same source or duplicate cluster never share a sequence.
Documents are hash-partitioned into pools that are packed independently, so a large source or
cluster is spread across all pools.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.llm.arrays import lengths_to_segment_ids, concat_ranges
from wellspark.llm.texts import text_or_empty
from wellspark.llm.tokenizer import count_tokens
from wellspark.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
POOL_DOCS = 4096

_ITEM_COLUMNS = ["doc_id", "source", "cluster_id", "n_tokens"]
_PIECES_SCHEMA = (
    "doc_id long, source string, cluster_id long, "
    "start long, n_tokens long, bin_id long, bin_offset long"
)


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    cluster: Column | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Count tokens and ``pack`` documents with ``doc_id``, ``text`` and ``source`` columns.

    Each length includes an end-of-document token, so a null or empty text has length one. Identical
    texts form a cluster by default. Pass an integer ``cluster`` column, such as a near-duplicate
    group id, to override this.
    """
    cluster = F.xxhash64(text_or_empty()) if cluster is None else cluster
    length = count_tokens(tokenizer_path) + 1
    items = docs.select(
        "doc_id", "source", cluster.alias("cluster_id"), length.alias("n_tokens")
    )
    return pack(items, capacity)


def pack(items: DataFrame, capacity: int, pool_docs: int = POOL_DOCS) -> DataFrame:
    """Pack rows with ``doc_id``, ``source``, ``cluster_id`` and ``n_tokens`` into bins.

    Each document is split into full-capacity pieces and a remainder. Remainders are placed longest
    first, each in the fullest bin with enough space and no conflict. Ties go to the oldest bin.

    A null source or cluster never conflicts. A row with no tokens yields one empty piece with a
    null bin. Duplicate rows are all packed. The result is independent of input order.

    Returns:
        One row per piece, with ``doc_id``, ``source``, ``cluster_id``, ``start`` (offset in the
        document), ``n_tokens``, ``bin_id`` (unique but not consecutive) and ``bin_offset``.
    """
    if capacity < 1:
        raise ValueError("a bin holds at least one token")
    typed = items.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.col("cluster_id").cast("long"),
        F.greatest(F.col("n_tokens").cast("long"), F.lit(0)),
    )
    item_counts = materialize(
        typed.toDF(*_ITEM_COLUMNS).groupBy(*_ITEM_COLUMNS).count()
    )
    n_pools = max(
        1, math.ceil((item_counts.agg(F.sum("count")).first()[0] or 0) / pool_docs)
    )

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        return _pack_pool(key[0].as_py(), pool, capacity)

    # Salt duplicate rows with a copy number so that they are also spread across pools.
    salted = item_counts.mapInArrow(_explode_copies, item_counts.schema)
    salted = salted.withColumn("lot", F.xxhash64(*_ITEM_COLUMNS, "count"))
    pooled = salted.withColumn("pool", F.pmod("lot", F.lit(n_pools)))
    return pooled.groupBy("pool").applyInArrow(pack_pool, _PIECES_SCHEMA)


def best_fit(
    sizes: Sequence[int],
    source_masks: Sequence[int],
    cluster_masks: Sequence[int],
    capacity: int,
) -> list[tuple[int, int]]:
    """Place items by best fit in the given order and return each item's bin id and offset.

    An item conflicts with any bin whose source or cluster bitmask overlaps its own.
    """
    open_bins: list[tuple[int, int]] = []
    bin_sources, bin_clusters, placements = [], [], []
    for size, source_mask, cluster_mask in zip(sizes, source_masks, cluster_masks):
        for index in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            free_space, bin_id = open_bins[index]
            if not (
                bin_sources[bin_id] & source_mask or bin_clusters[bin_id] & cluster_mask
            ):
                del open_bins[index]
                break
        else:
            free_space, bin_id = capacity, len(bin_sources)
            bin_sources.append(0)
            bin_clusters.append(0)
        bin_sources[bin_id] |= source_mask
        bin_clusters[bin_id] |= cluster_mask
        placements.append((bin_id, capacity - free_space))
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return placements


def _explode_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeat each row ``count`` times, replacing ``count`` with the copy number."""
    for batch in batches:
        ends = np.cumsum(batch["count"].to_numpy())
        for start in range(0, ends.max(initial=0), 1 << 16):
            positions = np.arange(start, min(start + (1 << 16), ends[-1]))
            row_indices = np.searchsorted(ends, positions, "right")
            copy_numbers = pa.array(ends[row_indices] - positions)
            yield batch.select(_ITEM_COLUMNS).take(row_indices).append_column(
                "count", copy_numbers
            )


def _pack_pool(pool_id: int, pool: pa.Table, capacity: int) -> pa.Table:
    pool = pool.sort_by([(name, "ascending") for name in ("lot", *_ITEM_COLUMNS)])
    lengths = pool["n_tokens"].to_numpy()
    n_pieces = np.maximum(-(-lengths // capacity), 1)
    doc_indices = lengths_to_segment_ids(n_pieces)
    starts = concat_ranges(0, n_pieces) * capacity
    sizes = np.minimum(lengths[doc_indices] - starts, capacity)
    order = np.argsort(-sizes, kind="stable")
    pieces = pool.select(["doc_id", "source", "cluster_id"]).take(doc_indices[order])
    starts, sizes = starts[order], sizes[order]

    masks = (_encode_bitmaps(pieces[name]) for name in ("source", "cluster_id"))
    placements = np.zeros((len(sizes), 2), np.int64)
    placements[sizes > 0] = np.reshape(
        best_fit(sizes[sizes > 0].tolist(), *masks, capacity), (-1, 2)
    )
    return pa.table(
        {
            **{name: pieces[name] for name in pieces.column_names},
            "start": starts,
            "n_tokens": sizes,
            "bin_id": pa.array((pool_id << 32) + placements[:, 0], mask=sizes == 0),
            "bin_offset": pa.array(placements[:, 1], mask=sizes == 0),
        }
    )


def _encode_bitmaps(values: pa.ChunkedArray) -> list[int]:
    """Encode values as one-hot bitmasks, with null encoded as zero."""
    masks = {None: 0}
    return [masks.setdefault(value, 1 << len(masks)) for value in values.to_pylist()]
