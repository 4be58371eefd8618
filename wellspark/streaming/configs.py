"""Streaming ingestion of configuration requests."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wellspark.jobs.configs import ingest_requests
from wellspark.sources.tables import Table
from wellspark.streaming.runner import foreach_batch


def config_intake(
    requests_df: DataFrame,
    config_table: Table,
    accepted_table: Table,
    rejected_table: Table,
    run_date: date,
) -> DataStreamWriter:
    """Validate incoming requests and assign sequential IDs.

    IDs continue from the stored tables and previously processed requests are skipped, so restarts
    and replayed batches cause no gaps or duplicates. A missing request date defaults to
    ``run_date``, which is fixed for the lifetime of the stream.
    """
    return foreach_batch(
        requests_df,
        lambda batch_df, _: ingest_requests(
            batch_df, config_table, accepted_table, rejected_table, run_date
        ),
    )
