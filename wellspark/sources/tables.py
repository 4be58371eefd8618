"""Storage-independent interfaces for target tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Literal, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellspark.operators.joins import skew_join

# An aggregate function supported by every backend, and its input column; use "*" to count rows.
AggregateSpec = tuple[Literal["count", "max", "min", "sum"], str]


class Table(ABC):
    """A table with atomic writes. Assumes a single writer at a time."""

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists. An unreachable table raises an error."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows."""

    @abstractmethod
    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""

    @abstractmethod
    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table's data and schema."""

    @abstractmethod
    def reload(self, rows: DataFrame) -> None:
        """Overwrite the table's data but keep its definition, creating the table if needed.

        Extra input columns are dropped; missing columns raise an error.
        """

    @abstractmethod
    def append(self, rows: DataFrame) -> DataFrame:
        """Append rows, creating the table if needed, and return them as stored.

        Columns are matched by name, and missing columns are filled with null.
        """

    @property
    def schema(self) -> StructType:
        return self.read().schema

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` would be written to, falling back to a full scan."""
        return self.read()

    def totals_by(self, key: str, **aggregates: AggregateSpec) -> DataFrame:
        """Aggregate by a string column, pushing down to the storage backend where possible."""
        agg_exprs = (
            getattr(F, func)(column).alias(name)
            for name, (func, column) in aggregates.items()
        )
        return self.read().groupBy(key).agg(*agg_exprs)

    def missing(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not in the table, using null-safe equality.

        An anti-join alone would shuffle all existing keys even for a small input, so a semi-join
        first restricts them to the incoming keys.
        """
        if not self.exists():
            return rows
        incoming_keys = rows.select(*key)
        existing_keys = self.read_around(rows).select(*key)
        matched_keys = skew_join(
            existing_keys, incoming_keys.distinct(), key, "left_semi", match_nulls=True
        )
        return skew_join(
            rows, matched_keys.distinct(), key, "left_anti", match_nulls=True
        )

    def append_missing(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Append only the rows with new keys, making the load idempotent."""
        return self.append(self.missing(rows, key))


class TableStore(Protocol):
    """Table lookup by name, implemented by ``Target`` and ``Database``."""

    def __getitem__(self, name: str) -> Table: ...
