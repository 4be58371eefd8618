"""Deterministic well-level sampling for trial loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.functions.keys import extract_well_key
from wellspark.functions.logic import all_not_null
from wellspark.operators.joins import skew_join
from wellspark.operators.ranking import with_row_number


def sample_wells(completions: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample ``fraction`` of each area's wells (at least one) as ``well_key`` and ``area_name``.

    Wells are ranked by a hash of the seed and their key, so the sample does not depend on row order
    or partitioning, and a retried task selects the same wells.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must be above 0 and at most 1, not {fraction}")
    wells = (
        completions.filter(all_not_null("well_key"))
        .groupBy(extract_well_key("well_key").alias("well_key"))
        .agg(F.min(F.lower(F.trim("area_name"))).alias("area_name"))
        .withColumn("lot", F.xxhash64(F.lit(seed), "well_key"))
    )
    sample_size = F.greatest(F.lit(1), F.round(F.count("*") * fraction))
    sample_sizes = wells.groupBy("area_name").agg(sample_size.alias("quota"))
    # Hashes are uniform, so their top 14 bits split even the largest area into balanced buckets.
    bucket = F.shiftright("lot", 50)
    ranked = with_row_number(wells, ["area_name"], ["lot", "well_key"], bucket, "place")
    is_sampled = F.col("place") <= F.col("quota")
    sampled = skew_join(
        ranked, sample_sizes, ["area_name"], "left_semi", is_sampled, match_nulls=True
    )
    return sampled.select("well_key", "area_name")


def filter_by_wells(df: DataFrame, wells: DataFrame) -> DataFrame:
    """Return the rows whose completion key belongs to one of the wells, unchanged."""
    keyed = df.withColumn("well", extract_well_key("well_key"))
    well_keys = wells.select(F.col("well_key").alias("well"))
    return skew_join(keyed, well_keys, ["well"], "left_semi").drop("well")


def with_row_count(wells: DataFrame, df: DataFrame, output_col: str) -> DataFrame:
    """Add each well's row count in ``df`` as ``output_col``."""
    counts = df.groupBy(extract_well_key("well_key").alias("well_key")).agg(
        F.count("*").alias(output_col)
    )
    return wells.join(counts, "well_key", "left").fillna(0, [output_col])
