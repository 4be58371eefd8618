"""Helpers for passing input columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest_row(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct and add ``extra_columns`` without name collisions."""
    aliased = (column.alias(name) for name, column in extra_columns.items())
    return docs.select(F.struct("*").alias("row"), *aliased)


def unnest_row(rows: DataFrame, **updates: Column) -> DataFrame:
    """Flatten the ``row`` struct, adding or replacing the columns given in ``updates``."""
    row = F.col("row")
    for name, column in updates.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")
