"""Read and write folders of text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each non-empty file as one row with ``file_name`` and ``file_text`` columns."""
    # Spark reports URI-encoded names. Escape literal plus signs so they are not decoded as spaces.
    encoded_name = F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    return spark.read.text(folder, wholetext=True).select(
        F.url_decode(encoded_name).alias("file_name"), F.col("value").alias("file_text")
    )


def write_text_files(df: DataFrame, column: str, folder: str) -> None:
    """Write a column to a new folder as newline-terminated text. No value is split across files."""
    df.select(column).write.text(folder)
