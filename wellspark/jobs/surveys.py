"""Import surveys: fetch the service responses, then store headers and stations.

Each step derives its pending wells from its own output table, so the import is safe to rerun
after an interruption at any point.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark import schemas
from wellspark.operators.columns import union_batches
from wellspark.plans import surveys
from wellspark.plans.configs import CONFIG_KEY
from wellspark.settings import Settings
from wellspark.sources.parquet_tables import ParquetTable
from wellspark.sources.scratch import materialize
from wellspark.sources.survey_service import SurveyService
from wellspark.sources.tables import TableStore, Table


def ingest_responses(
    requests: DataFrame,
    service: SurveyService,
    responses: ParquetTable,
    batch_size: int = 100_000,
) -> DataFrame:
    """Fetch each ``api14`` with no successful response yet; store and return the raw responses.

    Requests are slow and rate-limited, so responses are written in batches of about
    ``batch_size``. A lost task or an interrupted run then refetches at most one batch.
    """
    if responses.exists():
        successful = responses.read().filter(F.col("http_status") == surveys.HTTP_OK)
        requests = requests.join(
            successful.select("api14").distinct(), "api14", "left_anti"
        )
    requests = materialize(requests)
    num_batches = requests.count() // batch_size + 1
    appended_batches = []
    for batch_index in range(num_batches):
        batch = requests.filter(
            F.pmod(F.xxhash64("api14"), F.lit(num_batches)) == batch_index
        )
        metadata_columns = {
            # Ids are unique and increase from one write to the next.
            "response_id": F.lit((responses.version + 1) << 44)
            + F.monotonically_increasing_id(),
            "fetched_at": F.lit(datetime.now(UTC).isoformat(timespec="seconds")),
        }
        appended_batches.append(
            responses.append(service.fetch(batch).withColumns(metadata_columns))
        )
    return union_batches(appended_batches)


def classify_wells(
    master: DataFrame, responses: DataFrame, settings: Settings
) -> DataFrame:
    """Return each well's outcome and depths, materialized to avoid reparsing the responses."""
    wells = surveys.select_wells_to_survey(master, settings.storage_text)
    return materialize(surveys.with_outcomes(wells, responses))


def insert_headers(outcomes: DataFrame, configs: Table, run_date: date) -> DataFrame:
    """Insert an initial configuration for surveyed wells that lack one; return the new rows."""
    configs.create(schemas.WELLBORE_CONFIGS)
    headers = materialize(surveys.build_config_headers(outcomes, run_date))
    return configs.append_missing(headers, CONFIG_KEY)


def find_wells_without_stations(wells: DataFrame, details: Table) -> DataFrame:
    """Return wells whose initial configuration has no details, ignoring other configurations."""
    initial_configs = wells.withColumn(
        "wb_config_id", F.lit(surveys.INITIAL_CONFIG_ID).cast(schemas.DECIMAL_18_0)
    )
    return details.missing(initial_configs, CONFIG_KEY).drop("wb_config_id")


def append_stations(
    outcomes: DataFrame, details: Table, quarantine: Table
) -> DataFrame:
    """Append stations for wells that have none yet, and return the new rows.

    Entries that lack a numeric depth are written to ``quarantine``.
    """
    pending = find_wells_without_stations(outcomes, details)
    quarantine.append_missing(surveys.find_invalid_entries(pending), ["well_key"])
    return details.append(surveys.build_config_details(pending))


def import_responses(
    master: DataFrame, responses: DataFrame, store: TableStore, settings: Settings
) -> DataFrame:
    """Insert missing headers and stations into the store, and return each well's outcome."""
    wells = master.select("well_key", "api_fm", "field_name", "spud_date")
    outcomes = classify_wells(wells, responses, settings)
    insert_headers(outcomes, store["cwb_config"], settings.run_date)
    append_stations(outcomes, store["cwb_config_details"], store["unusable_stations"])
    return outcomes
