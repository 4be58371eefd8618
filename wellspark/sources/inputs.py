"""Access to the landing folder for source system extracts."""

from collections.abc import Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wellspark import schemas
from wellspark.operators.columns import check_schema, conform_to_schema
from wellspark.sources.csv_files import read_csv
from wellspark.sources.files import Folder
from wellspark.sources.parquet_tables import TableLayout, ParquetTable
from wellspark.sources.text_files import read_whole_files

# Landed readings use seven-day partitions to limit how much data a daily extract rewrites.
_WEEKLY_LAYOUT = TableLayout("floor(unix_date(CAST(date_time AS DATE)) / 7)")


def get_week_partition(day: date) -> int:
    """Return the partition of the landed readings that contains ``day``."""
    return (day - date(1970, 1, 1)).days // 7


class InputFolder(Mapping[str, DataFrame]):
    """Source tables by name, each read with its declared schema: ``inputs["readings"]``.

    A table is a file or folder named ``<name>.parquet``, or ``<name>.csv`` if manually maintained.
    Forecast exports may also be raw text files in ``forecast_exports/``, and readings may be
    a ``readings/`` table built incrementally from dated extracts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def __getitem__(self, name: str) -> DataFrame:
        schema = schemas.INPUT_SCHEMAS[name]
        path = self._locate(name)
        if path.endswith(".parquet"):
            return self.spark.read.schema(schema).parquet(path)
        if path.endswith(".csv"):
            return read_csv(self.spark, path, schema)
        if name == "readings":
            return self.landed_readings().read().select(schema.names)
        return read_whole_files(self.spark, path)

    def __iter__(self) -> Iterator[str]:
        return iter(schemas.INPUT_SCHEMAS)

    def __len__(self) -> int:
        return len(schemas.INPUT_SCHEMAS)

    def add(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame as a new source table. The table must not already exist."""
        conform_to_schema(df, schemas.INPUT_SCHEMAS[name]).write.parquet(
            self.folder / f"{name}.parquet"
        )

    def landed_readings(self) -> ParquetTable:
        """Return the table for dated extracts. Fails if the folder has an undated readings extract."""
        if self.folder.holds("readings.parquet") or self.folder.holds("readings.csv"):
            raise FileExistsError(f"{self.folder.path} already holds undated readings")
        return ParquetTable(self.spark, self.folder / "readings", _WEEKLY_LAYOUT)

    def check(self, *names: str) -> None:
        """Raise ``SchemaError`` unless the files have the declared columns and types.

        A plain read would not catch this, because it silently fills missing columns with nulls.
        """
        for name in names:
            path = self._locate(name)
            if path.endswith((".parquet", ".csv")):
                source_df = self.spark.read.load(
                    path, path.rpartition(".")[2], header=True
                )
                check_schema(name, source_df.schema, schemas.INPUT_SCHEMAS[name])

    def _locate(self, name: str) -> str:
        may_be_folder = name in ("forecast_exports", "readings")
        for suffix in (
            (".parquet", ".csv", "") if may_be_folder else (".parquet", ".csv")
        ):
            if self.folder.holds(name + suffix):
                return self.folder / (name + suffix)
        raise FileNotFoundError(f"{self.folder.path} holds no table {name}")
