"""Helpers for comparing Spark results with DuckDB reference results on the same tables."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wellspark import schemas


def run_reference_sql(sql: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in schemas.INPUT_SCHEMAS:
            connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding error."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows for {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        actual_values, expected_values = (
            table[name].to_numpy() for table in (actual, expected)
        )
        if pa.types.is_floating(actual[name].type):
            matches = np.isclose(actual_values, expected_values, rtol=1e-9, atol=1e-9)
        else:
            matches = actual_values == expected_values
        matches |= (
            actual[name].is_null().to_numpy() & expected[name].is_null().to_numpy()
        )
        for row_idx in np.flatnonzero(~matches)[:1]:
            mismatch = [
                table.slice(row_idx, 1).to_pylist()[0] for table in (actual, expected)
            ]
            raise AssertionError(
                f"{name} differs: got {mismatch[0]}, expected {mismatch[1]}"
            )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
