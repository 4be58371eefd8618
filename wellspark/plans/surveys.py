"""Directional surveys: transform survey service responses into configuration headers and stations.

A *station* is a measured depth along the wellbore (MD) with its true vertical depth (TVD). A survey
arrives as one document, so its stations are validated and sorted within that row, without a shuffle.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.functions.keys import to_api14
from wellspark.functions.logic import all_not_null
from wellspark.functions.text import regexp_full_match
from wellspark.functions.times import start_of_day
from wellspark.functions.variants import strict_variant_cast
from wellspark.operators.documents import extract_array_entries, with_parsed_json
from wellspark.operators.joins import skew_join
from wellspark.operators.ranking import first_per_key
from wellspark.plans.wells import is_storage
from wellspark.schemas import DOUBLE, DECIMAL_18_0
from wellspark.sources.survey_service import MD_FIELD, TVD_FIELD

# Possible import outcomes for a well.
LOADED = "loaded"
NO_DATA = "no data"
NO_ELEMENTS = "elements do not exist"
FETCH_FAILED = "fetch failed"

# The forecasting database's codes for a deviation survey in a well's initial configuration.
INITIAL_CONFIG_ID = 1
INITIAL_CONFIG_NAME = "Initial"
DEVIATION_DATA_GROUP = 4
DEVIATION_SECTION = 1

HTTP_OK = 200


def select_wells_to_survey(master: DataFrame, storage_text: str) -> DataFrame:
    """Filter storage wells out of the master and add the ``api14`` used to query the service."""
    return master.filter(~is_storage(storage_text)).withColumn(
        "api14", to_api14("api_fm")
    )


def get_apis_to_fetch(wells: DataFrame) -> DataFrame:
    """Return the distinct valid ``api14`` values, so a shared API number is requested only once."""
    return wells.filter(_has_valid_api()).select("api14").distinct()


def get_latest_responses(responses: DataFrame) -> DataFrame:
    return first_per_key(
        responses.filter(all_not_null("api14")), ["api14"], [F.desc("response_id")]
    )


def parse_depths(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with the parsed ``depths`` array and its length, ``entries``.

    Both are null unless the request succeeded and returned a standard JSON object with an
    ``elements`` array. Each item has ``md``, ``entry_no`` and ``tvd``; non-numeric depths are null.
    """
    masked = responses.withColumn(
        "body", F.when(F.col("http_status") == HTTP_OK, F.col("body"))
    )
    elements = extract_array_entries(
        F.col("document"), "$.elements", [MD_FIELD, TVD_FIELD]
    )
    depths = F.transform(
        "elements",
        lambda entry, index: F.struct(
            strict_variant_cast(entry[MD_FIELD], DOUBLE).alias("md"),
            (index + 1).alias("entry_no"),
            strict_variant_cast(entry[TVD_FIELD], DOUBLE).alias("tvd"),
        ),
    )
    return (
        with_parsed_json(masked, "body")
        .withColumn("elements", elements)
        .withColumns({"entries": F.array_size("elements"), "depths": depths})
        .drop("body", "document", "elements")
    )


def sorted_stations() -> Column:
    """Return the ``depths`` items that have both MD and TVD, sorted by MD and then entry number."""
    return F.sort_array(F.filter("depths", _is_station))


def explode_stations(surveys: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode surveys into one row per station, numbered in MD order, with ``keep_cols`` first."""
    return surveys.select(
        *keep_cols, F.posexplode(sorted_stations()).alias("index", "station")
    ).select(
        *keep_cols,
        (F.col("index") + 1).alias("station_no"),
        F.col("station.md").alias("deviation_md"),
        F.col("station.tvd").alias("deviation_tvd"),
    )


def latest_good_stations(responses: DataFrame) -> DataFrame:
    """Return the stations from each API number's latest response with at least one station."""
    surveys = parse_depths(responses).select("api14", "response_id", "depths")
    # A response without stations sorts last, and produces no rows if it is the only one.
    order = [F.exists("depths", _is_station).desc_nulls_last(), F.desc("response_id")]
    stations = explode_stations(
        first_per_key(surveys.filter(all_not_null("api14")), ["api14"], order),
        "api14",
        "response_id",
    )
    return stations.select(
        "api14", "station_no", "response_id", "deviation_md", "deviation_tvd"
    )


def latest_only(stations: DataFrame) -> DataFrame:
    """Keep only the stations from each API number's latest response."""
    latest = stations.groupBy("api14").agg(F.max("response_id").alias("response_id"))
    return skew_join(stations, latest, ["api14", "response_id"], "left_semi")


def with_outcomes(wells: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the ``outcome``, ``entries`` and ``depths`` of the latest response for each well."""
    latest_responses = parse_depths(get_latest_responses(responses))
    latest_responses = latest_responses.select(
        "api14", "http_status", "entries", "depths"
    )
    outcome = (
        F.when(~_has_valid_api(), NO_ELEMENTS)
        .when(~F.col("http_status").eqNullSafe(HTTP_OK), FETCH_FAILED)
        .when(F.col("entries").isNull(), NO_ELEMENTS)
        .when(F.col("entries") == 0, NO_DATA)
        .otherwise(LOADED)
    )
    return (
        skew_join(wells, latest_responses, ["api14"], "left", where=_has_valid_api())
        .withColumns({"outcome": outcome, "entries": F.coalesce("entries", F.lit(0))})
        .drop("http_status")
    )


def summarize_coverage(outcomes: DataFrame) -> DataFrame:
    """Aggregate outcome counts into one row. Failed requests are inconclusive, so are not "empty"."""
    outcome = F.col("outcome")
    counts = outcomes.agg(
        F.count("*").alias("wells_tried"),
        F.count_if(outcome == LOADED).alias("wells_loaded"),
        F.count_if(outcome.isin(NO_DATA, NO_ELEMENTS)).alias("wells_empty"),
        F.count_if(outcome == FETCH_FAILED).alias("wells_failed"),
    )
    # Divide as decimals: a double cannot represent a rounding tie such as 0.075 exactly.
    ratio = F.try_divide(
        F.col("wells_empty").cast(DECIMAL_18_0), F.col("wells_tried").cast(DECIMAL_18_0)
    )
    return counts.withColumn("empty_ratio", F.bround(ratio, 2).cast("double"))


def build_config_headers(outcomes: DataFrame, run_date: date) -> DataFrame:
    """Build each surveyed well's initial configuration, dated by spud date or else ``run_date``."""
    return outcomes.filter(F.col("outcome") == LOADED).select(
        "well_key",
        F.lit(INITIAL_CONFIG_ID).cast(DECIMAL_18_0).alias("wb_config_id"),
        start_of_day(F.coalesce("spud_date", F.lit(run_date))).alias("date_time"),
        F.lit(INITIAL_CONFIG_NAME).alias("config_name"),
    )


def build_config_details(outcomes: DataFrame) -> DataFrame:
    """Build the detail rows of each well's initial configuration, one per station."""
    return explode_stations(outcomes, "well_key").select(
        "well_key",
        "station_no",
        F.lit(DEVIATION_DATA_GROUP).alias("data_group_type"),
        "deviation_md",
        "deviation_tvd",
        F.lit(DEVIATION_SECTION).alias("section_type"),
        F.lit(INITIAL_CONFIG_ID).cast(DECIMAL_18_0).alias("wb_config_id"),
    )


def find_invalid_entries(outcomes: DataFrame) -> DataFrame:
    """Return the entries without a numeric MD or TVD, with their position in the well's response."""
    invalid_entries = F.filter("depths", lambda entry: ~_is_station(entry))
    return outcomes.select("well_key", "api14", F.inline(invalid_entries))


def summarize_stored_configs(
    outcomes: DataFrame, configs: DataFrame, details: DataFrame
) -> DataFrame:
    """Return the stored header count, station count and maximum MD for each surveyed well."""
    headers = (
        configs.filter(F.col("wb_config_id") == INITIAL_CONFIG_ID)
        .groupBy("well_key")
        .agg(F.count("*").alias("header_rows"))
    )
    stations = details.groupBy("well_key").agg(
        F.count("*").alias("station_rows"), F.max("deviation_md").alias("deepest_md")
    )
    return (
        outcomes.filter(F.col("outcome") == LOADED)
        .select("well_key")
        .join(headers, "well_key", "left")
        .join(stations, "well_key", "left")
        .fillna(0, ["header_rows", "station_rows"])
    )


def _has_valid_api() -> Column:
    return all_not_null("api_fm") & regexp_full_match("api_fm", "[0-9]+")


def _is_station(entry: Column) -> Column:
    return entry["md"].isNotNull() & entry["tvd"].isNotNull()
