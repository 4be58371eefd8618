"""CSV I/O in the format of the manually maintained files: header, doubled quotes, ``NA`` for null."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

NULL_TEXT = "NA"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which would then be stripped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "nullValue": NULL_TEXT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or folder of files, failing if a header does not match ``schema``.

    Fields may contain line breaks, so each file is read by a single task. Split large datasets
    into multiple files.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(schema).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder of CSV files."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def write_snapshot(df: DataFrame, folder: str, name: str, run_time: datetime) -> str:
    """Write a timestamped CSV snapshot to ``folder`` and return its path."""
    timestamp = run_time.isoformat(sep=" ", timespec="seconds").replace(":", "-")
    path = f"{folder}/{name}_{timestamp}.csv"
    write_csv(df, path)
    return path
