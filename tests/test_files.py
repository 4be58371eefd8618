"""Tests for Parquet tables, CSV and text file I/O, and InputFolder."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import assert_rows_equal, create_df
from wellspark import InputFolder, schemas
from wellspark.operators.columns import SchemaError
from wellspark.sources.csv_files import read_csv, write_csv, write_snapshot
from wellspark.sources.parquet_tables import TableLayout, ParquetTable, IdempotencyToken
from wellspark.sources.scratch import materialize, make_scratch_path, scratch_scope


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(
        spark, str(tmp_path / "a table"), TableLayout("k div 10", order=("k",))
    )


def create_key_value_df(spark, *rows):
    return create_df(spark, "k int, v string", rows)


def test_read_missing_and_empty_tables(spark, table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(create_key_value_df(spark))
    assert table.read().dtypes == [("k", "int"), ("v", "string")]
    assert table.read().isEmpty()


def test_replace_reload_and_append(spark, table):
    table.append(create_key_value_df(spark, (1, "a")))
    snapshot_df = table.read()
    table.reload(create_df(spark, "v string, k string, extra int", [("b", "2", 0)]))
    assert_rows_equal(table.append(create_df(spark, "k int", [(3,)])), [(3, None)])
    assert_rows_equal(table.read(), [(2, "b"), (3, None)])
    with pytest.raises(SchemaError):
        table.reload(create_df(spark, "k int", [(4,)]))
    table.replace(create_df(spark, "k long", [(5,)]))
    assert table.read().dtypes == [("k", "bigint")]
    assert_rows_equal(snapshot_df, [(1, "a")])


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(create_key_value_df(spark, (1, "a")))
    value = F.when(F.col("id") < 90, "b").otherwise(F.raise_error("lost"))
    failing_df = spark.range(100, numPartitions=4).select(
        F.col("id").alias("k"), value.alias("v")
    )
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
    assert_rows_equal(table.read(), [(1, "a")])


def test_upsert_rewrites_only_affected_partitions(spark, table):
    table.replace(
        create_key_value_df(
            spark, (1, "a"), (11, "b"), (11, "c"), (12, "d"), (None, "e")
        )
    )
    files_before = set(table.read().inputFiles())
    table.upsert(
        create_key_value_df(spark, (11, "B"), (21, "f"), (None, "E")),
        ["k"],
        receipt=IdempotencyToken("me", 4),
    )
    assert_rows_equal(
        table.read(), [(1, "a"), (11, "B"), (12, "d"), (21, "f"), (None, "E")]
    )
    assert len(files_before & set(table.read().inputFiles())) == 1
    assert_rows_equal(table.read_partitions(range(1, 3)), [(11,), (12,), (21,)], "k")
    assert table.has(IdempotencyToken("me", 4)) and not table.has(
        IdempotencyToken("me", 5)
    )


def test_upsert_preserves_existing_partitioning(spark, table):
    table.replace(create_key_value_df(spark, (11, "a")))
    ParquetTable(spark, table.folder.path, TableLayout("k div 5")).upsert(
        create_key_value_df(spark, (11, "b")), ["k"]
    )
    assert_rows_equal(table.read(), [(11, "b")])


def test_files_are_sorted_and_replaced_paths_are_reported_as_unused(spark, table):
    table.replace(create_key_value_df(spark, (0, "old")))
    table.replace(
        create_key_value_df(spark, *((k, "") for k in (7, 2, 9, 4))).repartition(4)
    )
    table.draft("under-way").append(create_key_value_df(spark, (5, "next")))
    data_path, version_path = table.unused_paths()
    assert pq.read_table(data_path)["v"].to_pylist() == [
        "old"
    ] and version_path.endswith("01.json")
    assert [row.k for row in table.read().collect()] == [2, 4, 7, 9]


def test_writes_from_another_instance_are_visible_even_after_version_cleanup(
    spark, table
):
    other_writer = ParquetTable(spark, table.folder.path)
    table.replace(create_key_value_df(spark))
    other_writer.append(create_key_value_df(spark, (1, "a")))
    assert table.read().count() == 1
    for _ in range(2):
        other_writer.append(create_key_value_df(spark, (2, "b")))
    for path in other_writer.unused_paths():
        if path.endswith(".json"):
            Path(path).unlink()
    assert table.read().count() == 3


def test_exists_raises_on_corrupt_version_file(spark, table):
    table.replace(create_key_value_df(spark, (1, "a")))
    # Simulate corruption with a version file that is not valid JSON.
    Path(table.folder / "versions/0000000002.json").write_text("damaged")
    with pytest.raises(ValueError):
        table.exists()


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir := str(tmp_path))
    assert (
        checkpoint_dir
        in make_scratch_path(spark, "step")
        != make_scratch_path(spark, "step")
    )


def test_scope_removes_only_its_own_scratch_files(spark):
    def materialize_to_file(df):
        return Path(urlparse(materialize(df).inputFiles()[0]).path)

    outer_file = materialize_to_file(spark.range(1))
    with scratch_scope(spark):
        inner_file = materialize_to_file(spark.range(1))
        assert inner_file.exists()
    assert outer_file.exists() and not inner_file.exists()


CELL_VALUES = st.none() | st.text(
    st.sampled_from(" ,\"\\\r\n\t#'NA0é\U0001f600\x00"), max_size=5
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(CELL_VALUES, CELL_VALUES), min_size=60, max_size=200))
@example(
    [("007", "NA"), ("", None), (" NA", "a\r\nb"), ('\\"', "x" * 50_000), ("a", "b")]
)
def test_csv_round_trip(spark, rows):
    df = create_df(spark, "a string, b string", rows)
    path = make_scratch_path(spark, "cells")
    write_csv(df, path)
    expected = [tuple(None if cell == "NA" else cell for cell in row) for row in rows]
    assert_rows_equal(read_csv(spark, path, df.schema), expected)


def test_snapshot_name_includes_run_timestamp(spark, tmp_path):
    df = create_key_value_df(spark, (1, None)).coalesce(1)
    path = Path(
        write_snapshot(df, str(tmp_path), "wells", datetime(2023, 2, 2, 6, 5, 4, 321))
    )
    assert path.name == "wells_2023-02-02 06-05-04.csv"
    assert [part.read_text() for part in path.glob("*.csv")] == ["k,v\n1,NA\n"]


def test_reads_well_attributes_from_csv_and_validates_header(spark, tmp_path):
    csv_path = tmp_path / "well_attributes.csv"
    inputs = InputFolder(spark, str(tmp_path))
    columns = schemas.WELL_ATTRIBUTES.names
    csv_path.write_bytes(
        f'{",".join(columns)}\r\n007.01,007,NA,"","a ""b"""\r\n'.encode()
    )
    inputs.check("well_attributes")
    assert_rows_equal(inputs["well_attributes"], [("007.01", "007", None, "", 'a "b"')])
    csv_path.write_text(f"{','.join(reversed(columns))}\n1,2,3,4,5\n")
    with pytest.raises(Exception, match="header"):
        inputs["well_attributes"].collect()


def test_reads_forecast_exports_from_text_file_directory(spark, tmp_path):
    (tmp_path / "forecast_exports").mkdir()
    (tmp_path / "forecast_exports" / "a b+é%.txt").write_bytes(b"one\r\ntwo")
    assert_rows_equal(
        InputFolder(spark, str(tmp_path))["forecast_exports"],
        [("a b+é%.txt", "one\r\ntwo")],
    )


def test_input_check_detects_missing_tables_and_schema_mismatches(spark, tmp_path):
    create_df(spark, "api long", [(1,)]).write.parquet(
        str(tmp_path / "surface_holes.parquet")
    )
    inputs = InputFolder(spark, str(tmp_path))
    with pytest.raises(
        SchemaError, match="api should be string.*shape should be string"
    ):
        inputs.check("surface_holes")
    with pytest.raises(FileNotFoundError, match="readings"):
        inputs.check("readings")
