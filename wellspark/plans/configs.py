"""Wellbore configurations: request validation, id assignment and point-in-time lookups."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark import schemas
from wellspark.functions.keys import extract_well_key
from wellspark.functions.logic import first_matching_label, all_not_null
from wellspark.functions.numbers import parse_decimal
from wellspark.functions.times import (
    clock_micros,
    format_iso_utc,
    local_to_utc,
    start_of_day,
    parse_day,
)
from wellspark.operators.asof import asof_join
from wellspark.operators.columns import conform_to_schema, union_batches
from wellspark.operators.documents import rows_to_documents
from wellspark.operators.joins import skew_join
from wellspark.operators.ranking import (
    first_per_key,
    with_row_number,
    with_next_value,
    with_range_partitions,
)
from wellspark.schemas import CONFIG_NUMERIC_COLUMNS, DECIMAL_18_0
from wellspark.sources.scratch import materialize

# Flow paths indexed by their stored code, starting at 0. The first is the default.
FLOW_PATHS = ("Tubing", "Annulus", "Both", "Casing")
MAX_NAME_LENGTH = 20

CONFIG_KEY = ["well_key", "wb_config_id"]

_VALUE_COLUMNS = ("wb_config_id", "config_name", "flow_path", *CONFIG_NUMERIC_COLUMNS)


def flow_path_code(column: str) -> Column:
    """Return the stored code for a flow path, or null if it is unknown."""
    flow_path = F.coalesce(column, F.lit(FLOW_PATHS[0]))
    return (
        F.nullifzero(F.array_position(F.lit(list(FLOW_PATHS)), flow_path)) - 1
    ).cast(DECIMAL_18_0)


def parse_config_time(column: str, run_date: date) -> Column:
    """Parse a date string to midnight, using ``run_date`` if null. Invalid dates return null."""
    return start_of_day(
        F.when(F.col(column).isNull(), F.lit(run_date)).otherwise(parse_day(column))
    )


def reject_reason() -> Column:
    """Return the first validation check that a request fails, or null if it is valid."""
    return first_matching_label(
        {
            "name_missing": F.col("config_name").isNull()
            | (F.col("config_name") == ""),
            **{name: parse_decimal(name).isNull() for name in CONFIG_NUMERIC_COLUMNS},
            "name_length": F.length("config_name") > MAX_NAME_LENGTH,
            "flow_path": flow_path_code("flow_path").isNull(),
            "date_time": all_not_null("date_time") & parse_day("date_time").isNull(),
            "well_key": F.col("well_key").isNull(),
        }
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    return requests.withColumn("reject_reason", reject_reason()).filter(
        all_not_null("reject_reason")
    )


def parse_valid_requests(requests: DataFrame, run_date: date) -> DataFrame:
    """Return valid requests cast to the configuration table's types, with defaults filled in."""
    return requests.filter(reject_reason().isNull()).withColumns(
        {
            "date_time": parse_config_time("date_time", run_date),
            "flow_path": flow_path_code("flow_path"),
            **{name: parse_decimal(name) for name in CONFIG_NUMERIC_COLUMNS},
        }
    )


def assign_config_ids(requests: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign ``wb_config_id`` in submission order, continuing from each well's highest id."""
    partitioned = materialize(
        with_range_partitions(requests, ["well_key", "request_id"])
    )
    numbered = with_row_number(
        partitioned, ["well_key"], ["request_id"], F.col("_slice"), "place"
    )
    max_ids = existing.groupBy("well_key").agg(F.max("wb_config_id").alias("last_id"))
    new_id = F.coalesce("last_id", F.lit(0)) + F.col("place")
    return (
        skew_join(numbered, max_ids, ["well_key"], "left")
        .withColumn("wb_config_id", new_id.cast(DECIMAL_18_0))
        .drop("_slice", "place", "last_id")
    )


def to_config_rows(rows: DataFrame) -> DataFrame:
    """Conform rows to the configuration table's eight columns, filling missing ones with null."""
    return conform_to_schema(rows, schemas.WELLBORE_CONFIGS, missing="null")


def with_origin(configs: DataFrame, **new_batches: DataFrame) -> DataFrame:
    """Add ``origin``: the name of the new batch that contains the row's id, or else ``stored``."""
    new_ids = union_batches(
        rows.select(*CONFIG_KEY, F.lit(name).alias("origin"))
        for name, rows in new_batches.items()
    )
    return skew_join(configs, new_ids, CONFIG_KEY, "left").fillna({"origin": "stored"})


def summarize_by_config_id(configs: DataFrame, details: DataFrame) -> DataFrame:
    """Summarize the header and detail tables per well and configuration id to verify a publish."""
    headers = configs.select(*CONFIG_KEY, "config_name", F.lit(True).alias("is_header"))
    stations = details.select(
        *CONFIG_KEY, "deviation_md", F.lit(False).alias("is_header")
    )
    return (
        union_batches([headers, stations])
        .groupBy(CONFIG_KEY)
        .agg(
            F.count_if("is_header").alias("header_rows"),
            F.count_if(~F.col("is_header")).alias("detail_rows"),
            F.min("config_name").alias("config_name"),
            F.max("deviation_md").alias("deepest_md"),
        )
    )


def build_validity_periods(configs: DataFrame) -> DataFrame:
    """Build non-overlapping periods, each ending at the well's next configuration (exclusive)."""
    versions = _deduplicate_configs(configs).withColumnRenamed(
        "date_time", "valid_from"
    )
    partitioned = materialize(
        with_range_partitions(versions, ["well_key", "valid_from"])
    )
    periods = with_next_value(
        partitioned, ["well_key"], "valid_from", F.col("_slice"), "valid_to"
    )
    return periods.select("well_key", "valid_from", "valid_to", *_VALUE_COLUMNS)


def with_effective_config(readings: DataFrame, configs: DataFrame) -> DataFrame:
    """Add the ``config_time`` and values of the well's configuration as of each reading."""
    versions = _deduplicate_configs(configs).withColumnsRenamed(
        {"well_key": "well", "date_time": "config_time"}
    )
    return asof_join(
        readings.withColumn("well", extract_well_key("well_key")),
        versions,
        ["well"],
        at="date_time",
        since="config_time",
        ticks=clock_micros("config_time"),
    ).drop("well")


def build_config_documents(configs: DataFrame, timezone: str) -> DataFrame:
    """Build one JSON ``document`` per well listing its configurations, with timestamps in UTC."""
    return rows_to_documents(
        configs.filter(all_not_null("well_key")),
        key="well_key",
        nested="configs",
        members={
            "id": F.col("wb_config_id"),
            "date": format_iso_utc(local_to_utc("date_time", timezone)),
            "name": F.col("config_name"),
            "flow_path": F.col("flow_path"),
        },
        order=["wb_config_id", "date_time", "config_name", "flow_path"],
    )


def _deduplicate_configs(configs: DataFrame) -> DataFrame:
    """Keep the row with the highest id per well and timestamp, since reruns leave duplicates."""
    key = ["well_key", "date_time"]
    order = [F.desc_nulls_last(name) for name in _VALUE_COLUMNS]
    return first_per_key(configs.filter(all_not_null(*key)), key, order)
