"""Streaming ingestion of survey responses into the station table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wellspark.plans import surveys
from wellspark.sources.parquet_tables import ParquetTable
from wellspark.streaming.runner import append_reduced_batches


def survey_stations(responses_df: DataFrame, table: ParquetTable) -> DataStreamWriter:
    """Append the stations from the latest valid response per API number in each batch.

    ``surveys.latest_only`` drops stations from superseded responses, regardless of arrival order.
    """
    return append_reduced_batches(responses_df, table, surveys.latest_good_stations)
