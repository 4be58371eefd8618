"""Read landed files as a stream and process each micro-batch exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wellspark import schemas
from wellspark.sources.parquet_tables import ParquetTable, IdempotencyToken
from wellspark.sources.scratch import materialize, scratch_scope


def read_stream(
    spark: SparkSession,
    folder: str,
    source_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``folder`` using the schema of ``source_name``."""
    reader = spark.readStream.schema(schemas.INPUT_SCHEMAS[source_name]).option(
        "recursiveFileLookup", True
    )
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def foreach_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, IdempotencyToken], None]
) -> DataStreamWriter:
    """Call ``process_batch`` on each batch with an idempotency token that is stable on replay."""

    def process_with_token(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it has the same lifetime as the batch IDs.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, IdempotencyToken(f"stream {query_id}", batch_id))

    return stream_df.writeStream.foreachBatch(process_with_token)


def upsert_batches(
    stream_df: DataFrame,
    table: ParquetTable,
    key: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame] | None,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Reduce each batch and merge it with the existing rows by key.

    If the stream already has the table's columns, ``reduce_fn=None`` saves a shuffle and a copy.
    """

    def process_batch(batch_df: DataFrame, token: IdempotencyToken) -> None:
        if not table.has(token):
            table.upsert(
                materialize(reduce_fn(batch_df)) if reduce_fn else batch_df,
                key,
                merge_fn,
                token,
            )

    return foreach_batch(stream_df, process_batch)


def append_reduced_batches(
    stream_df: DataFrame,
    table: ParquetTable,
    reduce_fn: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Reduce each batch and append it exactly once, without reading or rewriting existing data."""

    def process_batch(batch_df: DataFrame, token: IdempotencyToken) -> None:
        if not table.has(token):
            table.append(reduce_fn(batch_df), token)

    return foreach_batch(stream_df, process_batch)


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query, or resume it from ``checkpoint_dir``.

    ``interval`` sets a processing-time trigger, such as ``"5 minutes"``. If it is omitted, the
    query processes all available data and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
