"""The root folder for the jobs' output tables."""

from datetime import date

from pyspark.sql import SparkSession

from wellspark.sources.files import Folder
from wellspark.sources.parquet_tables import TableLayout, ParquetTable
from wellspark.sources.scratch import make_scratch_path

MONTH_PARTITION_EXPR = "year(date_time) * 100 + month(date_time)"


def get_month_partitions_from(start_date: date) -> range:
    """Return the partition values for the month of ``start_date`` and all later months."""
    return range(start_date.year * 100 + start_date.month, 1 << 31)


class Target:
    """Output tables and their file layouts, accessed by name: ``target["production_history"]``.

    Time series are partitioned by month, never by well. Tables that are upserted by key alone
    are hash-partitioned into ``buckets`` at creation time. With more buckets, a small upsert
    rewrites less data. The default is one bucket per cluster core.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.folder = Folder(spark, path)
        buckets = buckets or spark.sparkContext.defaultParallelism
        self._layouts = {
            "production_history": TableLayout(
                MONTH_PARTITION_EXPR, order=("well_key", "date_time")
            ),
            "booked_history": TableLayout(MONTH_PARTITION_EXPR),
            "daily_production": TableLayout(MONTH_PARTITION_EXPR),
            "distinct_readings": TableLayout(MONTH_PARTITION_EXPR),
            "field_weekly_totals": TableLayout("year(week_start)"),
            "well_state": TableLayout(f"pmod(xxhash64(well_key), {buckets})"),
        }

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Target":
        """Create an empty temporary target that lasts until the application ends."""
        return cls(spark, make_scratch_path(spark, "target"))

    def __getitem__(self, name: str) -> ParquetTable:
        return ParquetTable(
            self.spark, self.folder / name, self._layouts.get(name, TableLayout())
        )
