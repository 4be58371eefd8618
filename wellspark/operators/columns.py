"""Schema validation and alignment."""

from collections.abc import Iterable
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def check_schema(table_name: str, actual: StructType, expected: StructType) -> None:
    """Raise if an expected column is missing or has the wrong type. Extra columns are allowed."""
    types = {field.name.lower(): field.dataType.simpleString() for field in actual}
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_type}"
        for field in expected
        if (actual_type := types.get(field.name.lower(), "missing"))
        != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")


def conform_to_schema(
    df: DataFrame, schema: StructType, missing: Literal["error", "null"] = "error"
) -> DataFrame:
    """Select, order and cast columns to match ``schema``, resolving names case-insensitively.

    Extra columns are dropped, and values that cannot be cast become null.
    """
    source_cols = {name.lower(): name for name in df.columns}
    missing_cols = [name for name in schema.names if name.lower() not in source_cols]
    if missing_cols and missing == "error":
        raise SchemaError(
            f"the rows lack the target's columns {', '.join(missing_cols)}"
        )
    exprs = {
        name: (
            F.lit(None)
            if name in missing_cols
            else F.col(f"`{source_cols[name.lower()]}`")
        )
        for name in schema.names
    }
    return df.select([exprs[f.name].try_cast(f.dataType).alias(f.name) for f in schema])


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(null_cols).limit(0)


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union all batches by column name, filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its 1-based position, data type and non-null count."""
    column_stats = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("column_type"),
            F.count(F.col(f"`{name}`")).alias("filled_rows"),
        )
        for position, (name, dtype) in enumerate(df.dtypes, 1)
    ]
    return df.agg(F.array(column_stats).alias("columns")).select(F.inline("columns"))
