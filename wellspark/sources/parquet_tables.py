"""Versioned tables stored as Parquet folders.

Overwriting a folder in place is not atomic: a job that fails midway leaves the table unreadable.
Each write therefore goes to a new folder under ``data/`` and is committed by a numbered manifest
under ``versions/`` that lists the table's data folders. Until the manifest exists, readers see the
previous version. Nothing is ever deleted; ``unused_paths`` lists what a retention job may remove.
"""

import json
import math
import uuid
from collections.abc import Callable, Container, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellspark.operators.columns import conform_to_schema, create_empty_df
from wellspark.operators.joins import PREFILTER_SLOTS, prefilter_by_keys, skew_join
from wellspark.sources.files import Folder
from wellspark.sources.scratch import materialize
from wellspark.sources.tables import Table

_PARTITION_COLUMN = "table_part"
_VERSION_DIGITS = 10

# Approximate row limit per merge task, which holds all its new and existing rows in memory.
# Tasks are made smaller only to keep all cores busy.
MOST_TASK_ROWS = 500_000
_MIN_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class TableLayout:
    """Partitioning and sort order of a table's files.

    Attributes:
        partition: A low-cardinality integer SQL expression, such as the month. An upsert reads
            and rewrites only the affected partitions, so a row's key must determine its partition.
        order: Columns used to range-partition and sort the files.
    """

    partition: str | None = None
    order: tuple[str, ...] = ()


class IdempotencyToken(NamedTuple):
    """Identifier of a write, such as a micro-batch, committed atomically with the data."""

    writer: str
    step: int = 0


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: dict | None = None
    partition: str | None = None
    folders: list[str] = field(default_factory=list)
    receipts: dict[str, int] = field(default_factory=dict)


class ParquetTable(Table):
    """A versioned Parquet table. Reads return a snapshot that later writes do not affect."""

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout = TableLayout()
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.layout = layout
        self._last_seen = _TableVersion()

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._current().number

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._existing().schema)

    def exists(self) -> bool:
        return self.version > 0

    def has(self, receipt: IdempotencyToken) -> bool:
        """Return whether the token matches its writer's latest commit."""
        return self._current().receipts.get(receipt.writer) == receipt.step

    def read(self) -> DataFrame:
        current = self._existing()
        return self._scan(current, current.folders)

    def read_partitions(self, partitions: Container[int]) -> DataFrame:
        """Read only the given partitions, such as ``range(202301, 202304)`` for three months."""
        current = self._existing()
        if not current.partition:
            raise ValueError(f"the table at {self.folder.path} has no partitions")
        return self._scan(current, _get_partition_folders(current, partitions))

    def read_around(self, rows: DataFrame) -> DataFrame:
        current = self._existing()
        return self._scan(current, _get_affected_folders(current, rows))

    def create(self, schema: StructType) -> None:
        if not self.exists():
            self._commit(self._emptied(schema), [])

    def replace(self, rows: DataFrame) -> None:
        empty_version = self._emptied(rows.schema)
        self._commit(empty_version, self._write(empty_version, rows))

    def reload(self, rows: DataFrame) -> None:
        self.replace(conform_to_schema(rows, self.schema) if self.exists() else rows)

    def append(
        self, rows: DataFrame, receipt: IdempotencyToken | None = None
    ) -> DataFrame:
        current = self._current_or_new(rows.schema)
        rows = conform_to_schema(
            rows, StructType.fromJson(current.schema), missing="null"
        )
        new_folders = self._write(current, rows)
        self._commit(current, current.folders + new_folders, receipt)
        return self._scan(current, new_folders)

    def append_distinct(
        self,
        rows: DataFrame,
        shuffle_key: Sequence[str],
        receipt: IdempotencyToken | None = None,
    ) -> None:
        """Append the distinct rows not already in the table, using null-safe equality.

        Args:
            rows: Evaluated more than once, so materialize them first if expensive to compute.
            shuffle_key: High-cardinality columns used to distribute rows across tasks.
        """
        current = self._current_or_new(rows.schema)
        rows = conform_to_schema(
            rows, StructType.fromJson(current.schema), missing="null"
        )
        columns = rows.columns
        rows, count, affected_folders = _prepare_merge(
            current, rows, columns, lambda df: df.distinct()
        )
        existing_df = self._scan(current, affected_folders)
        # With more rows, too many slots would be filled for the prefilter to be selective.
        if affected_folders and count < PREFILTER_SLOTS // 4:
            existing_df = materialize(prefilter_by_keys(existing_df, rows, shuffle_key))
        rows = rows.withColumn("_new", F.lit(True))
        existing_df = existing_df.withColumn("_new", F.lit(False))
        grouped = _union_and_repartition(
            current, rows, count, existing_df, shuffle_key
        ).groupBy(columns)
        new_df = (
            grouped.agg(F.every("_new").alias("_new")).filter("_new").select(columns)
        )
        self._commit(
            current,
            current.folders + self._write(current, new_df, clustered=True),
            receipt,
        )

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        receipt: IdempotencyToken | None = None,
    ) -> None:
        """Insert rows, replacing all existing rows with the same key (null-safe).

        Args:
            rows: Evaluated more than once, so materialize them first if expensive to compute.
            merge_fn: Aggregates by key. Receives the new rows plus all existing rows in the
                affected partitions, and returns the rows to keep. Pre-aggregating a subset of
                the rows must not change its result.
        """
        current = self._current_or_new(rows.schema)
        rows = conform_to_schema(rows, StructType.fromJson(current.schema))
        if merge_fn:
            rows, count, affected_folders = _prepare_merge(current, rows, key, merge_fn)
            existing_df = self._scan(current, affected_folders)
            rows = merge_fn(
                _union_and_repartition(current, rows, count, existing_df, key)
            )
        elif affected_folders := _get_affected_folders(current, rows):
            existing_df = self._scan(current, affected_folders)
            keys_df = rows.select(*key).distinct()
            rows = skew_join(
                existing_df, keys_df, key, "left_anti", match_nulls=True
            ).unionByName(rows)
        new_folders = self._write(current, rows, clustered=bool(merge_fn))
        self._commit(
            current,
            sorted(set(current.folders) - set(affected_folders)) + new_folders,
            receipt,
        )

    def replace_where(
        self, condition: Column, rows: DataFrame, partitions: Container[int]
    ) -> None:
        """Replace the existing rows that match ``condition`` with ``rows``.

        Only the given ``partitions`` are scanned and rewritten.
        """
        current = self._current_or_new(rows.schema)
        affected_folders = (
            _get_partition_folders(current, partitions)
            if current.partition
            else current.folders
        )
        retained_df = self._scan(current, affected_folders).filter(
            ~condition.eqNullSafe(True)
        )
        new_folders = self._write(
            current,
            retained_df.unionByName(conform_to_schema(rows, retained_df.schema)),
        )
        self._commit(
            current, sorted(set(current.folders) - set(affected_folders)) + new_folders
        )

    def draft(self, name: str, layout: TableLayout | None = None) -> "ParquetTable":
        """Return a staging table for building the next version, over several runs if needed.

        Any other write to this table invalidates it; the name then refers to a new staging table.
        """
        path = self.folder / _get_data_folder(self._current(), name)
        return ParquetTable(self.spark, path, layout or self.layout)

    def adopt_draft(self, name: str) -> None:
        """Replace the table's contents with those of a staging table, without copying data."""
        current = self._current()
        staged = self.draft(name)._existing()
        base = _TableVersion(
            current.number, staged.schema, staged.partition, [], current.receipts
        )
        self._commit(
            base,
            [
                f"{_get_data_folder(current, name)}/{folder}"
                for folder in staged.folders
            ],
        )

    def unused_paths(self) -> list[str]:
        """List the paths orphaned by superseded or failed writes, excluding writes in progress."""
        current = self._current()
        referenced = {
            _get_version_filename(current.number),
            *(folder.split("/")[1] for folder in current.folders),
        }
        return [
            self.folder / f"{parent}/{name}"
            for parent in ("data", "versions")
            for name in self.folder.names(f"{parent}/[0-9]*")
            if name not in referenced and int(name[:_VERSION_DIGITS]) <= current.number
        ]

    def _current(self) -> _TableVersion:
        """Return the latest version, probing forward from the cached one to avoid a listing."""
        number = self._last_seen.number
        if number and self.folder.holds(f"versions/{_get_version_filename(number)}"):
            while self.folder.holds(f"versions/{_get_version_filename(number + 1)}"):
                number += 1
        elif name := self.folder.last_name("versions/*.json"):
            number = int(name[:_VERSION_DIGITS])
        else:
            return _TableVersion()
        if number != self._last_seen.number:
            manifest = self.folder.read_text(
                f"versions/{_get_version_filename(number)}"
            )
            self._last_seen = _TableVersion(**json.loads(manifest))
        return self._last_seen

    def _existing(self) -> _TableVersion:
        current = self._current()
        if not current.number:
            raise FileNotFoundError(f"there is no table at {self.folder.path}")
        return current

    def _current_or_new(self, schema: StructType) -> _TableVersion:
        current = self._current()
        return current if current.number else self._emptied(schema)

    def _emptied(self, schema: StructType) -> _TableVersion:
        current = self._current()
        return _TableVersion(
            current.number,
            schema.jsonValue(),
            self.layout.partition,
            [],
            current.receipts,
        )

    def _scan(self, version: _TableVersion, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(self.folder / folder for folder in folders))

    def _write(
        self, version: _TableVersion, rows: DataFrame, clustered: bool = False
    ) -> list[str]:
        folder = _get_data_folder(version, uuid.uuid4().hex[:8])
        partition_cols = [_PARTITION_COLUMN] if version.partition else []
        if partition_cols:
            rows = rows.withColumn(_PARTITION_COLUMN, _get_partition_expr(version))
        if self.layout.order:
            sort_cols = [*partition_cols, *self.layout.order]
            rows = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        elif partition_cols and not clustered:
            rows = rows.hint("rebalance", *partition_cols)
        rows.write.partitionBy(partition_cols).parquet(self.folder / folder)
        if not partition_cols:
            return [folder]
        return [
            f"{folder}/{name}"
            for name in self.folder.names(f"{folder}/{_PARTITION_COLUMN}=*")
        ]

    def _commit(
        self,
        base: _TableVersion,
        folders: list[str],
        receipt: IdempotencyToken | None = None,
    ) -> None:
        tokens = base.receipts | (dict([receipt]) if receipt else {})
        version = _TableVersion(
            base.number + 1, base.schema, base.partition, folders, tokens
        )
        manifest = json.dumps(asdict(version))
        self.folder.write_text(
            f"versions/{_get_version_filename(version.number)}", manifest
        )
        self._last_seen = version


def _get_partition_expr(version: _TableVersion) -> Column:
    return F.coalesce(F.expr(version.partition), F.lit(-1))


def _get_affected_folders(version: _TableVersion, rows: DataFrame) -> list[str]:
    if not version.partition or not version.folders:
        return version.folders
    return _get_partition_folders(
        version, set(rows.agg(F.collect_set(_get_partition_expr(version))).first()[0])
    )


def _prepare_merge(
    version: _TableVersion,
    rows: DataFrame,
    key: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, int, list[str]]:
    """Return the rows to merge, their count, and the affected folders.

    Pre-aggregating costs an extra shuffle, so it is only worthwhile if it halves the row count.
    """
    partition_expr = _get_partition_expr(version) if version.partition else F.lit(0)
    key_count = F.approx_count_distinct(F.xxhash64(*key))
    stats = (
        rows.groupBy(partition_expr.alias(_PARTITION_COLUMN))
        .agg(F.count("*"), key_count)
        .collect()
    )
    partitions = {partition for partition, _, _ in stats}
    count = sum(num_rows for _, num_rows, _ in stats)
    if 2 * sum(num_keys for _, _, num_keys in stats) < count:
        rows = materialize(merge_fn(rows))
        count = rows.count()
    affected_folders = (
        _get_partition_folders(version, partitions)
        if version.partition
        else version.folders
    )
    return rows, count, affected_folders


def _union_and_repartition(
    version: _TableVersion,
    rows: DataFrame,
    count: int,
    existing_df: DataFrame,
    key: Sequence[str],
) -> DataFrame:
    """Union ``count`` new rows with the existing rows and range-partition to bound task size.

    A single shuffle serves both the aggregation and the write. Key columns used in the partition
    expression sort first, so each task writes only a few files.
    """
    count += existing_df.count()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        1,
        math.ceil(count / MOST_TASK_ROWS),
        min(num_cores, count // _MIN_ROWS_PER_TASK),
    )
    range_cols = sorted(key, key=lambda name: name not in (version.partition or ""))
    return existing_df.unionByName(rows).repartitionByRange(num_tasks, *range_cols)


def _get_partition_folders(
    version: _TableVersion, partitions: Container[int]
) -> list[str]:
    return [
        folder
        for folder in version.folders
        if int(folder.rpartition("=")[2]) in partitions
    ]


def _get_data_folder(base: _TableVersion, name: str) -> str:
    return f"data/{base.number + 1:0{_VERSION_DIGITS}d}-{name}"


def _get_version_filename(number: int) -> str:
    return f"{number:0{_VERSION_DIGITS}d}.json"
