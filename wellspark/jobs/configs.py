"""Ingest new wellbore configurations and export stored ones."""

from datetime import date

from pyspark.sql import DataFrame

from wellspark import schemas
from wellspark.operators.columns import union_batches
from wellspark.plans import configs as rules
from wellspark.plans.configs import CONFIG_KEY
from wellspark.sources.scratch import materialize
from wellspark.sources.tables import Table
from wellspark.sources.text_files import write_text_files


def merge_existing_configs(existing: DataFrame, configs: Table) -> None:
    """Append missing rows from the forecasting tool, so that new ids continue after theirs."""
    configs.append_missing(
        rules.to_config_rows(existing), schemas.WELLBORE_CONFIGS.names
    )


def quarantine_requests(requests: DataFrame, rejected: Table) -> DataFrame:
    """Store each invalid request once with its reject reason, and return the inserted rows."""
    return rejected.append_missing(rules.rejected_requests(requests), ["request_id"])


def ingest_requests(
    requests: DataFrame,
    configs: Table,
    accepted: Table,
    rejected: Table,
    run_date: date,
) -> DataFrame:
    """Quarantine invalid requests, insert valid ones, and return the newly accepted requests."""
    quarantine_requests(requests, rejected)
    return insert_requests(
        rules.parse_valid_requests(requests, run_date), configs, accepted
    )


def insert_requests(requests: DataFrame, configs: Table, accepted: Table) -> DataFrame:
    """Assign the next config ids to new, validated requests and append them to ``configs``.

    The configuration table has no request ids, so ``accepted`` maps each request to its assigned
    id. It is written first, and ``configs`` is then synced from it. Resubmitting requests therefore
    allocates no new ids, even after a failure between the two writes.
    """
    configs.create(schemas.WELLBORE_CONFIGS)
    accepted.create(schemas.ACCEPTED_REQUESTS)
    new_requests = accepted.missing(requests, ["request_id"])
    used_ids = union_batches(
        table.read().select(CONFIG_KEY) for table in (configs, accepted)
    )
    inserted = accepted.append(rules.assign_config_ids(new_requests, used_ids))
    requests_with_ids = accepted.read().join(
        requests.select("request_id"), "request_id", "left_semi"
    )
    configs.append_missing(requests_with_ids, CONFIG_KEY)
    return inserted


def build_request_log(accepted: Table, rejected: Table) -> DataFrame:
    """Return the outcome of each request: its ``wb_config_id`` or its ``reject_reason``."""
    return union_batches(
        table.read().select("request_id", "well_key", outcome_column)
        for table, outcome_column in (
            (accepted, "wb_config_id"),
            (rejected, "reject_reason"),
        )
    )


def export_documents(configs: DataFrame, folder: str, zone: str) -> DataFrame:
    """Write one JSON document per well to a new folder as JSON Lines, and return the documents."""
    documents = materialize(rules.build_config_documents(configs, zone))
    write_text_files(documents, "document", folder)
    return documents
