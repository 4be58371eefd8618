"""Top-N selection, row numbering and ordered aggregation.

A window sends a whole group to one task. For groups of unbounded size, these operators take a
``block``: an expression that is non-decreasing in the sort order, such as the upper bits of a hash
or the partition id from ``with_range_partitions``. Rows are sorted within their block, and only
one summary row per block is sorted within the group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.functions import ColumnOrName
from wellspark.operators.joins import skew_join
from wellspark.sources.scratch import materialize

# Spark stores a row in a single array, which limits string size. Leave some headroom for the key.
LARGEST_TEXT_BYTES = (1 << 31) - (1 << 20)


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    n: int,
    name: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in column ``name``.

    Spark also applies the limit in each task before the shuffle, so hot keys add no cost. This
    holds for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn(name, row_number).filter(F.col(name) <= n)


def first_per_key(
    rows: DataFrame, key: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key. The result is deterministic if ``order`` has no ties."""
    return top_n_per_key(rows, key, order, 1, "_place").drop("_place")


def max_per_key_with_ties(
    rows: DataFrame, key: Sequence[str], column: str
) -> DataFrame:
    """Return all rows with the maximum ``column`` per key, and their count as ``tied_rows``.

    Nulls sort last, so they are returned only when a key has no other value.
    """
    value_counts = rows.groupBy(*key, column).agg(F.count("*").alias("tied_rows"))
    max_values = first_per_key(value_counts, key, [F.desc_nulls_last(column)])
    return skew_join(rows, max_values, [*key, column], match_nulls=True)


def with_row_number(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    block: Column,
    name: str,
) -> DataFrame:
    """Number each key's rows from 1, without gaps, in column ``name``."""
    blocks = rows.groupBy(*key, block.alias("_block")).count()
    block_offset = F.sum("count").over(
        Window.partitionBy(*key).orderBy("_block")
    ) - F.col("count")
    windowed = _apply_two_level_window(
        rows, key, order, block, F.row_number(), blocks, block_offset
    )
    return windowed.select(
        *rows.columns, (F.col("_across") + F.col("_within")).alias(name)
    )


def with_next_value(
    rows: DataFrame, key: Sequence[str], column: str, block: Column, name: str
) -> DataFrame:
    """Add the ``lead`` of ``column`` per key, ordered by that column. Null for the last row."""
    blocks = rows.groupBy(*key, block.alias("_block")).agg(
        F.min(column).alias("_first")
    )
    next_block_min = F.lead("_first").over(Window.partitionBy(*key).orderBy("_block"))
    windowed = _apply_two_level_window(
        rows, key, [column], block, F.lead(column), blocks, next_block_min
    )
    return windowed.select(*rows.columns, F.coalesce("_within", "_across").alias(name))


def with_range_partitions(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition rows evenly by ``order`` and add the partition id as ``_slice``.

    Equal rows may span partitions, so large runs of duplicates are split too. The boundaries are
    sampled and vary between runs, so materialize the result before reading it twice.
    """
    return (
        rows.withColumn("_id", F.monotonically_increasing_id())
        .repartitionByRange(*order, "_id")
        .select(*rows.columns, F.spark_partition_id().alias("_slice"))
    )


def with_global_row_number(
    rows: DataFrame, order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Number all rows from 1, without gaps, in column ``name``.

    A row's number is its position in its partition plus the row count of all earlier partitions.
    """
    partitioned = with_range_partitions(rows, order).sortWithinPartitions(*order)
    partitioned = materialize(
        partitioned.withColumn("_id", F.monotonically_increasing_id())
    )
    partition_stats = partitioned.groupBy("_slice").agg(
        F.count("*").alias("rows"), F.max("_id").alias("last_id")
    )
    cumulative_count = F.sum("rows").over(Window.orderBy("_slice"))
    offsets = partition_stats.select(
        "_slice", (cumulative_count - F.col("last_id")).alias("_shift")
    )
    with_offsets = partitioned.join(offsets, "_slice")
    return with_offsets.select(
        (F.col("_id") + F.col("_shift")).alias(name), *rows.columns
    )


def render_in_order(
    rows: DataFrame, key: Sequence[str], render: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per key, with ``pieces``: ordered text chunks ready to concatenate.

    Rows are sorted by their non-key columns and rendered per range partition, so a large key is
    spread over many tasks. The query fails if a key's text is too large for one Spark value.

    Args:
        render: Converts a sorted array of rows to a struct with their ``text`` and any other
            fields needed to concatenate it with adjacent chunks.
    """
    value_cols = [column for column in rows.columns if column not in key]
    chunks = (
        with_range_partitions(rows, [*key, *value_cols])
        .groupBy(*key, "_slice")
        .agg(F.sort_array(F.collect_list(F.struct(*value_cols))).alias("_items"))
        .select(*key, "_slice", render(F.col("_items")).alias("_piece"))
        .withColumn(
            "_size", F.sum(F.octet_length("_piece.text")).over(Window.partitionBy(*key))
        )
    )
    error_message = F.format_string(
        "the text of %s needs %d bytes, more than Spark can hold in one value",
        F.concat_ws(", ", *key),
        "_size",
    )
    chunk = F.when(F.col("_size") > LARGEST_TEXT_BYTES, F.raise_error(error_message))
    chunk = chunk.otherwise(F.struct("_slice", "_piece"))
    return chunks.groupBy(*key).agg(
        F.sort_array(F.collect_list(chunk))["_piece"].alias("pieces")
    )


def _apply_two_level_window(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    block: Column,
    within_block: Column,
    blocks: DataFrame,
    across_blocks: Column,
) -> DataFrame:
    """Add window results over the row's block (``_within``) and across blocks (``_across``)."""
    # Joining on a struct matches null keys and reuses the window's shuffle and sort. The leading
    # hash lets that sort compare plain numbers.
    block_key = {"_hash": F.xxhash64(*key, "_block"), "_id": F.struct(*key, "_block")}
    return (
        rows.withColumn("_block", block)
        .withColumns(block_key)
        .withColumn(
            "_within", within_block.over(Window.partitionBy(*block_key).orderBy(*order))
        )
        .join(
            blocks.withColumns(block_key).select(
                *block_key, across_blocks.alias("_across")
            ),
            [*block_key],
        )
    )
