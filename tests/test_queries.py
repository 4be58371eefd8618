"""Compare the built-in queries with their reference SQL on data with hot keys and edge cases."""

import re

import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrameWriter

from tests.comparison import assert_tables_equal, run_reference_sql
from wellspark import schemas
from wellspark.queries import steps
from wellspark.queries.catalog import discover_queries
from wellspark.queries.statements import SQL_FOLDER, load_sql

QUERIES_WITH_SQL = [
    name for name in discover_queries() if (SQL_FOLDER / f"{name}.sql").exists()
]

# Nested loop joins, Cartesian products and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = re.compile(
    "BroadcastNestedLoopJoin|CartesianProduct|BatchEvalPython"
)
SINGLE_PARTITION_WINDOW = re.compile(
    r"Window .*\n.*Sort .*\n.*Exchange SinglePartition"
)
# These use a single-partition window over summary rows only: one per lag in days or sort partition.
SUMMARY_WINDOW_QUERIES = {"readings_late_arrival_profile", "completions_sorted_listing"}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write, including intermediate results."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, rough_folder, written_plans, name):
    result = discover_queries()[name](spark, rough_folder)
    plans = "\n".join([*written_plans, get_physical_plan(result)])
    assert_tables_equal(result, run_reference_sql(load_sql(name), rough_folder))
    assert not UNSCALABLE_OPERATORS.search(plans)
    assert bool(SINGLE_PARTITION_WINDOW.search(plans)) == (
        name in SUMMARY_WINDOW_QUERIES
    )


@pytest.mark.parametrize(
    "name",
    [
        "well_json_export",
        "forecast_export_write",
        "config_intake_accepted",
        "config_validity_periods",
        "production_by_timestamp",
    ],
)
def test_query_matches_reference_sql_when_hot_key_spans_partitions(
    spark, rough_folder, configure, name
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected = run_reference_sql(load_sql(name), rough_folder)
    assert_tables_equal(discover_queries()[name](spark, rough_folder), expected)


def test_reports_values_lost_when_cast_to_declared_schema(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    master = run_reference_sql(load_sql("well_master_enriched"), folder)
    stored_count = (
        steps.create_declared_well_table(spark, folder)
        .filter("primary_fluid IS NOT NULL")
        .count()
    )
    type_mismatches = discover_queries()["well_table_overflows"](spark, folder).filter(
        "problem = 'wrong type'"
    )
    assert (
        type_mismatches.count()
        == pc.count(master["primary_fluid"]).as_py() - stored_count
        > 0
    )


def test_master_snapshot_round_trip(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    master = run_reference_sql(load_sql("well_master_enriched"), folder)
    assert_tables_equal(steps.round_trip_master_snapshot(spark, folder), master)


def test_declared_well_table_populates_only_master_columns(spark, rough_folder):
    master = run_reference_sql(load_sql("well_master_enriched"), rough_folder)
    columns = (
        steps.profile_well_table_columns(spark, rough_folder)
        .orderBy("position")
        .collect()
    )
    assert [column.column_name for column in columns] == schemas.WELL_INFORMATION.names
    assert len(columns) == 65
    non_null_counts = {
        column.column_name: column.filled_rows
        for column in columns
        if column.filled_rows
    }
    expected = {
        name: pc.count(master[name]).as_py()
        for name in master.column_names
        if name in schemas.WELL_INFORMATION.names
    }
    # The table stores the map symbol in this numeric column, so non-numeric symbols become null.
    assert 0 < non_null_counts.pop("primary_fluid") < expected.pop("primary_fluid")
    assert non_null_counts == expected
