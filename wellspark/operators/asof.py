"""As-of join: match each row to the version of its key that was valid at the row's time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.functions.logic import all_not_null
from wellspark.operators.joins import skew_join
from wellspark.sources.scratch import materialize


def asof_join(
    df: DataFrame,
    versions: DataFrame,
    join_keys: Sequence[str],
    at: str,
    since: str,
    ticks: Column | None = None,
    fan_out: int = 64,
) -> DataFrame:
    """Left join each row to the version with the latest ``since`` at or before its ``at``.

    ``df`` is never sorted or grouped: it is equi-joined to the versions with a range predicate.
    If a key has more than ``fan_out`` versions, rows are first matched to a time bucket in the
    same way, then to successively finer buckets. Each row is compared with at most roughly
    ``fan_out`` candidates per join, and data without hot keys needs only one join.

    Args:
        versions: At most one row per ``join_keys`` and ``since``.
        ticks: Integer expression that increases with ``since``. Defaults to casting it to long.
    """
    versions = versions.filter(all_not_null(*join_keys, since))
    ticks = F.col(since).cast("long") if ticks is None else ticks
    bucket_cols: list[str] = []
    while span := _max_hot_group_span(
        versions, [*join_keys, *bucket_cols], ticks, fan_out
    ):
        if not bucket_cols:
            versions = materialize(versions)
        group_cols = [*join_keys, *bucket_cols]
        bucket_col = f"_stretch_{len(bucket_cols)}"
        versions = versions.withColumn(
            bucket_col, ticks - F.pmod(ticks, F.lit(span // fan_out + 1))
        )
        bucket_starts = versions.groupBy(*group_cols, bucket_col).agg(
            F.min(since).alias("_start")
        )
        df = _join_on_validity_period(df, bucket_starts, group_cols, at, "_start").drop(
            "_start"
        )
        bucket_cols.append(bucket_col)
    return _join_on_validity_period(
        df, versions, [*join_keys, *bucket_cols], at, since
    ).drop(*bucket_cols)


def _max_hot_group_span(
    versions: DataFrame, group_cols: list[str], ticks: Column, limit: int
) -> int | None:
    """Return the largest span of ``ticks`` among groups with over ``limit`` versions, or None."""
    group_stats = versions.groupBy(*group_cols).agg(
        F.count("*").alias("versions"), (F.max(ticks) - F.min(ticks)).alias("span")
    )
    return group_stats.filter(F.col("versions") > limit).agg(F.max("span")).first()[0]


def _join_on_validity_period(
    df: DataFrame, versions: DataFrame, join_keys: list[str], at: str, since: str
) -> DataFrame:
    valid_to = F.lead(since).over(Window.partitionBy(*join_keys).orderBy(since))
    is_in_period = (F.col(at) >= F.col(since)) & (
        F.col("_until").isNull() | (F.col(at) < F.col("_until"))
    )
    periods = versions.withColumn("_until", valid_to)
    return skew_join(df, periods, join_keys, "left", where=is_in_period).drop("_until")
