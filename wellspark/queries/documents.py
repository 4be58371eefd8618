"""Queries that read and write JSON documents and ISO-8601 timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from wellspark import InputFolder, Settings, Target
from wellspark.functions.times import format_iso_utc, iso_to_local, local_to_utc
from wellspark.jobs.configs import export_documents
from wellspark.jobs.quality import validate_documents
from wellspark.operators import documents
from wellspark.queries import DEFAULT_SETTINGS
from wellspark.schemas import DOUBLE, STRING
from wellspark.sources.scratch import make_scratch_path
from wellspark.sources.survey_service import MD_FIELD, TVD_FIELD


def json_documents_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse survey responses leniently into one row per entry, preserving the exact trace ID."""
    entries = documents.documents_to_rows(
        InputFolder(spark, folder)["survey_responses"],
        "body",
        schema=StructType(
            [StructField(MD_FIELD, DOUBLE), StructField(TVD_FIELD, DOUBLE)]
        ),
        path="$.elements",
        root_values={
            "trace": ("$.meta.trace", DecimalType(38, 0)),
            "tool": ("$.meta.tool", STRING),
        },
        unquoted_keys=True,
    )
    return entries.select(
        "response_id",
        "entry_no",
        F.col(MD_FIELD).alias("md"),
        F.col(TVD_FIELD).alias("tvd"),
        F.col("trace").cast("string").alias("trace"),
        "tool",
    )


def json_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine responses that are not a usable JSON object or array, each with a reason."""
    responses = InputFolder(spark, folder)["survey_responses"]
    target = Target.scratch(spark)
    quarantine = target["quarantined_responses"]
    validate_documents(responses, "body", target["usable_responses"], quarantine)
    return quarantine.read().select("response_id", "api14", "reason", "body")


def json_path_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the JSON paths and value types in survey responses to detect schema drift."""
    return documents.profile_paths(
        InputFolder(spark, folder)["survey_responses"], "body"
    )


def well_json_export(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write each well's configurations as one nested, ASCII-only JSON document per line."""
    configs = InputFolder(spark, folder)["wellbore_configs"]
    return export_documents(
        configs, make_scratch_path(spark, "well_documents"), settings.zone
    )


def iso_timestamps_to_local(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert the responses' ISO-8601 timestamps, of mixed offset and precision, to local time."""
    local_time = iso_to_local("fetched_at", settings.zone).alias("local_time")
    responses = InputFolder(spark, folder)["survey_responses"]
    return responses.select("response_id", "fetched_at", local_time)


def local_timestamps_to_utc(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Convert each reading's local time to a UTC timestamp and an ISO-8601 string, for export."""
    return (
        InputFolder(spark, folder)["readings"]
        .select(
            "well_key",
            "date_time",
            local_to_utc("date_time", settings.zone).alias("utc_time"),
        )
        .withColumn("utc_text", format_iso_utc("utc_time"))
    )
