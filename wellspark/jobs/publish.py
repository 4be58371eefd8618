"""Publish tables to the forecasting tool's SQL database.

Users enter configurations in the tool manually, and those cannot be rebuilt. The two
configuration tables are therefore append-only, while the other tables are fully reloaded.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wellspark import schemas
from wellspark.jobs.configs import insert_requests, ingest_requests
from wellspark.jobs.refresh import TARGET_TABLES
from wellspark.jobs.surveys import import_responses
from wellspark.operators.columns import SchemaError, conform_to_schema
from wellspark.plans.audits import TOO_LONG, WRONG_TYPE, find_schema_violations
from wellspark.plans.configs import CONFIG_KEY
from wellspark.plans.wells import build_basic_master, build_enriched_master
from wellspark.settings import Settings
from wellspark.sources.database import Database
from wellspark.sources.tables import TableStore
from wellspark.sources.target import Target

log = logging.getLogger(__name__)

# Schema and VARCHAR width of each table whose definition is fixed by the forecasting tool.
DECLARED_TABLES = {
    "well_information": (schemas.WELL_INFORMATION, schemas.WELL_TEXT_WIDTH),
    "cwb_config": (schemas.WELLBORE_CONFIGS, schemas.CONFIG_TEXT_WIDTH),
}


def create_declared_tables(database: Database) -> None:
    """Create empty well and configuration tables with the required schemas if they do not exist."""
    for name, (schema, width) in DECLARED_TABLES.items():
        column_types = dict.fromkeys(
            schemas.get_string_columns(schema), f"VARCHAR({width})"
        )
        database.table(name, column_types).create(schema)


def validate_master_constraints(master: DataFrame) -> None:
    """Raise if strings are too long for the well table, and warn of values that will be nulled."""
    counts = dict(find_schema_violations(master).groupBy("problem").count().collect())
    hint = "the query well_table_overflows lists them"
    if TOO_LONG in counts:
        raise SchemaError(
            f"{counts[TOO_LONG]} texts are too long for the well table; {hint}"
        )
    if WRONG_TYPE in counts:
        log.warning(
            "%d values will be null in the well table; %s", counts[WRONG_TYPE], hint
        )


def publish_tables(
    target: Target, store: TableStore, table_names: Sequence[str] = TARGET_TABLES
) -> None:
    """Copy tables from a refreshed target to the store.

    Existing tables keep their schema, and columns missing from the source are left null.
    Configurations and their details are inserted only for ids that are not already in the store.
    """
    for name in table_names:
        df, table = target[name].read(), store[name]
        if name == "cwb_config":
            _insert_configs(target, store)
        elif name == "cwb_config_details":
            table.append_missing(df, CONFIG_KEY)
        else:
            table.reload(
                conform_to_schema(df, table.schema, missing="null")
                if table.exists()
                else df
            )


def publish_configs(
    inputs: Mapping[str, DataFrame], store: TableStore, settings: Settings
) -> DataFrame:
    """Insert new surveys and requests directly from the inputs, and return the inserted requests.

    Missing surveys and used ids are determined from the store on every run. The store also tracks
    processed requests, so the next run can be made from any process.
    """
    basic_master = build_basic_master(
        inputs["completions"], inputs["well_attributes"], settings.areas
    )
    master = build_enriched_master(
        basic_master, inputs["bottom_holes"], inputs["surface_holes"], settings
    )
    import_responses(master, inputs["survey_responses"], store, settings)
    tables = (
        store[name] for name in ("cwb_config", "accepted_requests", "rejected_requests")
    )
    return ingest_requests(inputs["config_requests"], *tables, settings.run_date)


def _insert_configs(target: Target, store: TableStore) -> None:
    """Insert missing configurations into the store.

    Requests get new config ids, as users may have taken the original ones since the last extract.
    """
    configs = target["cwb_config"].read()
    accepted = target["accepted_requests"]
    store["cwb_config"].append_missing(
        accepted.missing(configs, configs.columns), CONFIG_KEY
    )
    if accepted.exists():
        requests = accepted.read().drop("wb_config_id")
        insert_requests(requests, store["cwb_config"], store["accepted_requests"])
