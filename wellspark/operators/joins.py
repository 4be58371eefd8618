"""Skew-tolerant equi-joins.

Spark broadcasts a side whose measured size is under its threshold, and otherwise shuffles both
sides and splits oversized partitions. Only ``prefilter_by_keys`` and ``with_membership_flag``
force a broadcast, and both cap its size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.functions.logic import all_of, all_not_null

# Number of prefilter hash buckets. With an id and a date or similar per bucket: about 100 MB.
PREFILTER_SLOTS = 1 << 21

# Maximum estimated in-memory size of a broadcast key set.
KEY_SET_BYTES = 100 << 20


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames so that a hot key in ``left`` is split across many tasks.

    Adaptive query execution splits a skewed partition only if neither of the join's shuffles is
    shared. An aggregation on the same key just before or after the join reuses one of them, which
    silently disables skew handling. Null-safe equality makes Spark partition by expressions other
    than the bare join keys, which prevents that reuse.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        where: An additional join condition on the columns of both sides.
        match_nulls: Whether a null key matches a null key.
    """
    if not match_nulls:
        right = right.filter(all_not_null(*on))
        if how in ("inner", "left_semi"):
            left = left.filter(all_not_null(*on))
    right_aliases = {name: f"_partner_{name}" for name in on}
    condition = all_of(
        F.col(name).eqNullSafe(F.col(right_aliases[name])) for name in on
    )
    if where is not None:
        condition &= where
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], at_least: str | None = None
) -> DataFrame:
    """Drop most rows whose key is not in ``keys`` before an exact join, without shuffling them.

    Keys are hashed into a fixed number of buckets, and only non-empty buckets are broadcast. With
    far more keys than buckets it drops few rows, but there are never false negatives.

    Args:
        at_least: A column in both DataFrames. If set, its value in ``keys`` is an inclusive lower
            bound for the rows that match that key.
    """
    bucket = F.pmod(F.xxhash64(*on), F.lit(PREFILTER_SLOTS))
    bound = F.col(at_least) if at_least else F.lit(0)
    buckets = keys.groupBy(bucket.alias("_slot")).agg(F.min(bound).alias("_least"))
    condition = (bucket == F.col("_slot")) & (bound >= F.col("_least"))
    return rows.join(F.broadcast(buckets), condition, "left_semi")


def with_membership_flag(
    rows: DataFrame, keys: DataFrame, column: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: whether the string in ``column`` is in ``keys``. False for nulls.

    Only the keys are held in memory. The rows are streamed without sorting, so a hot key needs no
    extra task memory, even when the key set is too large to broadcast.

    Args:
        keys: Distinct keys. They are read twice, so materialize them first if they are expensive.
    """
    # A hash table stores each string twice: as the key and in the row.
    estimated_bytes = keys.agg(F.sum(2 * F.octet_length(column) + 80)).first()[0] or 0
    lookup = keys.select(column, F.lit(True).alias(flag_col))
    lookup = lookup.hint(
        "broadcast" if estimated_bytes <= KEY_SET_BYTES else "shuffle_hash"
    )
    return skew_join(rows, lookup, [column], "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def two_sided_skew_left_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join two DataFrames that may have hot keys on either side.

    Spark splits only the left side of a left outer join, but either side of an inner join.
    """
    unmatched = skew_join(left, right.select(*on).distinct(), on, "left_anti")
    return skew_join(left, right, on).unionByName(unmatched, allowMissingColumns=True)


def with_group_aggregates(
    rows: DataFrame, key: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. A window would send the whole group to one task."""
    grouped = rows.groupBy(*key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return skew_join(rows, grouped, key, match_nulls=True)


def prefix_join(
    rows: DataFrame, column: str, codes: DataFrame, code_col: str
) -> DataFrame:
    """Join each row to every row of ``codes`` whose ``code_col`` is a prefix of ``column``.

    To avoid a nested loop join, each row is exploded into one prefix per distinct code length
    (usually two or three), and the prefixes are equi-joined to the codes. Codes are matched
    literally, and an empty code matches nothing.
    """
    code_lengths = (
        codes.filter(F.col(code_col) != "")
        .agg(F.collect_set(F.length(code_col)))
        .scalar()
    )
    prefixes = (
        rows.withColumn("_lengths", code_lengths)
        .withColumn("_length", F.explode_outer("_lengths"))
        .filter(F.length(column) >= F.col("_length"))
        .select(*rows.columns, F.left(column, "_length").alias(code_col))
    )
    return skew_join(prefixes, codes, [code_col])
