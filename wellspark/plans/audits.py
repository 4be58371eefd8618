"""Data quality audits for inconsistencies between source systems that the loads silently ignore."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from wellspark.functions.geo import is_valid_point, make_point
from wellspark.functions.keys import API_LENGTH, extract_api_number, extract_well_key
from wellspark.functions.logic import any_of, first_matching_label, all_not_null
from wellspark.functions.text import regexp_full_match
from wellspark.operators.columns import union_batches
from wellspark.operators.components import with_connected_components
from wellspark.operators.joins import prefix_join, skew_join, with_group_aggregates
from wellspark.operators.proximity import find_nearest_in_area
from wellspark.plans.locations import get_valid_sites
from wellspark.plans.production import WELL_DAY_KEY
from wellspark.plans.wells import get_distinct_wells
from wellspark.schemas import (
    GAS,
    MEASURE_COLUMNS,
    STRING,
    WELL_INFORMATION,
    WELL_TEXT_WIDTH,
)
from wellspark.sources.scratch import materialize

TOO_LONG = "too long"
WRONG_TYPE = "wrong type"


def find_orphan_keys(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return foreign keys that are missing from the referenced source, with their row counts.

    All relationships are checked in one aggregation, so there is no join and hot keys add no cost.
    """
    completions = inputs["completions"]
    bottom_holes = inputs["bottom_holes"].select("api")
    completion_keys = completions.select("well_key")
    attribute_keys = inputs["well_attributes"].select("well_key")
    relationships = {
        "reading_completion": (inputs["readings"].select("well_key"), completion_keys),
        "attribute_completion": (attribute_keys, completion_keys),
        "completion_attribute": (completion_keys, attribute_keys),
        "completion_bottom": (
            completions.select(extract_api_number("wellhead_uwi")),
            bottom_holes,
        ),
        "surface_bottom": (inputs["surface_holes"].select("api"), bottom_holes),
        "line_property": (
            inputs["decline_lines"].select("well_key"),
            inputs["reserve_properties"].select("propnum"),
        ),
        "config_well": (
            inputs["wellbore_configs"].select("well_key"),
            completions.select(extract_well_key("well_key")),
        ),
    }
    keys = union_batches(
        side.toDF("key_value").withColumns(
            {"link_name": F.lit(name), "is_partner": F.lit(is_parent)}
        )
        for name, sides in relationships.items()
        for side, is_parent in zip(sides, (False, True))
    )
    return (
        keys.filter(~F.col("is_partner") | all_not_null("key_value"))
        .groupBy("link_name", "key_value")
        .agg(
            F.count("*").alias("row_count"), F.bool_or("is_partner").alias("is_linked")
        )
        .filter(~F.col("is_linked"))
        .drop("is_linked")
    )


def find_history_drift(
    incremental: DataFrame, full: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Return the well days on which an incrementally loaded history differs from a full reload."""

    def pack_measures(history: DataFrame, name: str) -> DataFrame:
        return history.select(*WELL_DAY_KEY, F.struct(*MEASURE_COLUMNS).alias(name))

    measure_pairs = [
        (F.col("full")[name], F.col("incremental")[name]) for name in MEASURE_COLUMNS
    ]
    drift = first_matching_label(
        {
            "only_full": F.col("incremental").isNull(),
            "only_incremental": F.col("full").isNull(),
            "different": any_of(
                (a.isNull() != b.isNull()) | (F.abs(a - b) > tolerance)
                for a, b in measure_pairs
            ),
        }
    )
    return (
        pack_measures(full, "full")
        .join(pack_measures(incremental, "incremental"), WELL_DAY_KEY, "full")
        .select(
            *WELL_DAY_KEY,
            drift.alias("drift"),
            F.col("full")[GAS].alias("full_gas"),
            F.col("incremental")[GAS].alias("incremental_gas"),
        )
        .filter(all_not_null("drift"))
    )


def find_multi_well_completions(readings: DataFrame, master: DataFrame) -> DataFrame:
    """Find completions whose key starts with several wells' property codes, one row per match."""
    code_col = "property_code"
    reading_totals = readings.groupBy(F.col("well_key").alias("reading_key")).agg(
        F.count("*").alias("reading_count"), F.sum(GAS).alias("gas")
    )
    wells = materialize(master.select("well_key", code_col))
    codes = wells.groupBy(code_col).agg(F.count("*").alias("wells"))
    # A key matches at most one code of each length, so the window partitions are tiny.
    well_count = F.sum("wells").over(Window.partitionBy("reading_key"))
    ambiguous_keys = (
        prefix_join(reading_totals, "reading_key", codes, code_col)
        .withColumn("claimants", well_count)
        .filter(F.col("claimants") > 1)
    )
    matches = skew_join(ambiguous_keys, wells, [code_col])
    return matches.select(
        "reading_key", "well_key", code_col, "claimants", "reading_count", "gas"
    )


def find_wellhead_mismatches(
    completions: DataFrame, surface_holes: DataFrame, tolerance_m: float = 50.0
) -> DataFrame:
    """Find completions whose wellhead is invalid, unmapped, or too far from all its map points."""
    columns = ["well_key", "api_fm", "wellhead_latitude", "wellhead_longitude"]
    wellheads = (
        completions.withColumn("api_fm", extract_api_number("wellhead_uwi"))
        .select(columns)
        .filter(all_not_null(*columns))
        .distinct()
        .withColumn("origin", make_point("wellhead_longitude", "wellhead_latitude"))
    )
    query_key = ["api_fm", "origin"]
    queries = wellheads.filter(is_valid_point("origin")).select(
        *query_key, F.col("api_fm").alias("area")
    )
    map_points = get_valid_sites(surface_holes).withColumnRenamed("api", "area")
    nearest = find_nearest_in_area(queries.distinct(), map_points.distinct())
    finding = first_matching_label(
        {
            "bad_position": ~is_valid_point("origin"),
            "no_map_point": F.col("distance_m").isNull(),
            "far": F.col("distance_m") > tolerance_m,
        }
    )
    return (
        skew_join(wellheads, nearest.drop("site").distinct(), query_key, "left")
        .select(*columns, finding.alias("finding"), "distance_m")
        .filter(all_not_null("finding"))
    )


def build_identity_groups(completions: DataFrame, attributes: DataFrame) -> DataFrame:
    """Group wells into connected components linked by shared API numbers or property codes."""
    wells = get_distinct_wells(completions)
    apis = completions.select(
        extract_well_key("well_key").alias("well_key"),
        extract_api_number("wellhead_uwi").alias("api"),
    ).filter(
        all_not_null("well_key") & regexp_full_match("api", f"[0-9]{{{API_LENGTH}}}")
    )
    # Link each well to the minimum well key for its API number to avoid generating all pairs.
    api_edges = with_group_aggregates(apis, ["api"], other=F.min("well_key")).drop(
        "api"
    )
    code_edges = attributes.select(
        extract_well_key("well_key").alias("well_key"),
        extract_well_key("property_code").alias("other"),
    ).filter(F.col("well_key") != F.col("other"))
    for endpoint in code_edges.columns:
        code_edges = skew_join(
            code_edges, wells.toDF(endpoint), [endpoint], "left_semi"
        )
    components = with_connected_components(
        wells, "well_key", api_edges.unionByName(code_edges), "group_key"
    )
    return with_group_aggregates(components, ["group_key"], group_size=F.count("*"))


def find_schema_violations(master: DataFrame) -> DataFrame:
    """Return the master values that violate the well table schema, each with its ``problem``.

    The table would reject a string that is too long, and store null for a value of the wrong type.
    """

    def validate_column(field: StructField) -> Column:
        value = F.col(field.name)
        text = F.col(field.name).cast("string")
        if field.dataType == STRING:
            problem = F.when(F.length(text) > WELL_TEXT_WIDTH, TOO_LONG)
        else:
            cast_failed = value.isNotNull() & value.try_cast(field.dataType).isNull()
            problem = F.when(cast_failed, WRONG_TYPE)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            problem.alias("problem"),
            F.length(text).alias("length"),
            text.alias("text"),
        )

    checks = [
        validate_column(field)
        for field in WELL_INFORMATION
        if field.name in master.columns
    ]
    return master.select("well_key", F.inline(F.array(checks))).filter(
        all_not_null("problem")
    )
