"""Tests for building and loading the well master."""

from datetime import datetime

import pytest

from tests.builders import (
    AREA_NAME,
    SETTINGS,
    A,
    B,
    C,
    assert_rows_equal,
    count_rows,
    make_completion,
    get_executed_plan,
    create_df,
)
from tests.comparison import assert_tables_equal, run_reference_sql
from wellspark import InputFolder, schemas
from wellspark.jobs import wells as jobs
from wellspark.operators.columns import SchemaError
from wellspark.plans import wells
from wellspark.queries.statements import load_sql


def build_master(spark, completions, attributes=()):
    tables = create_df(spark, "completions", completions), create_df(
        spark, "well_attributes", attributes
    )
    return wells.build_basic_master(*tables, [AREA_NAME])


def test_master_uses_latest_completion_per_well(spark):
    # Candidate (suffix, field name) pairs per well; the last pair should be selected.
    candidates_by_well = [
        [(".01", "f"), (".99", "f"), (".02", "f")],
        [(".51", "f"), (".50", "f")],
        [(".98", "Z"), (".99", "m")],
        [("002", "f"), ("001", "f")],
        [("", "f"), (".99", "f")],
        [(".01", "f"), (".01", None)],
        [("abc", "f")],
    ]
    completions = [
        make_completion(
            f"{well:012d}{suffix}", field_name=field, well_name=f"{suffix} {field}"
        )
        for well, candidates in enumerate(candidates_by_well)
        for suffix, field in candidates
    ]
    excluded = [
        make_completion(None),
        make_completion(f"{0:012d}.03", area_name="Elsewhere"),
    ]
    expected = [
        (f"{n:012d}", "{} {}".format(*candidates[-1]))
        for n, candidates in enumerate(candidates_by_well)
    ]
    assert_rows_equal(
        build_master(spark, completions * 2 + excluded),
        expected,
        "well_key",
        "well_name",
    )


def test_attributes_join_on_completion_key_without_duplicating_wells(spark):
    completions = [
        make_completion(f"{A}.01"),
        make_completion(f"{A}.02"),
        make_completion(f"{B}.01"),
    ]
    attributes = [(f"{A}.01", "old"), (f"{B}.01", "A", "Oil"), (f"{B}.01", "NA", "Gas")]
    master = build_master(spark, completions, attributes)
    assert_rows_equal(
        master,
        [(A, None, None), (B, None, "Gas")],
        "well_key",
        "property_code",
        "primaryfluid",
    )


def test_attributes_join_is_eliminated_when_unused(spark, data_dir):
    inputs = InputFolder(spark, f"{data_dir}/sf0.001")
    master = wells.build_basic_master(
        inputs["completions"], inputs["well_attributes"], [AREA_NAME]
    )
    assert "Join" not in get_executed_plan(master.select("well_key", "field_name"))


def test_master_reload_is_idempotent(spark, rough_folder, target):
    inputs = InputFolder(spark, rough_folder)
    table = target["well_master"]
    table.create(schemas.BASIC_MASTER)
    for _ in range(2):
        jobs.reload_basic_master(
            inputs["completions"], inputs["well_attributes"], table, SETTINGS
        )
    assert_tables_equal(
        table.read(), run_reference_sql(load_sql("well_master_basic"), rough_folder)
    )


def test_enrichment_relabels_storage_wells_and_deduplicates_locations(spark):
    master = build_master(
        spark,
        [
            make_completion(A, field_name="Pool 6 Storage", wellhead_uwi="0-1"),
            make_completion(B, field_name="pool 6 storage"),
            make_completion(C, wellhead_uwi="0-3"),
        ],
    )
    bottom_holes = [
        ("01", "ak", None),
        ("01", "AK", "second"),
        (None, "AK", "x"),
        ("03", "Alaska", "x"),
    ]
    surface_holes = [
        ("01", "POINT EMPTY"),
        ("01", "POINT (2 0)"),
        ("01", "POINT (1 5)"),
    ]
    location_tables = create_df(spark, "bottom_holes", bottom_holes), create_df(
        spark, "surface_holes", surface_holes
    )
    assert_rows_equal(
        wells.build_enriched_master(master, *location_tables, SETTINGS),
        [
            (A, "Kenai Gas Storage", "second", 5.0),
            (B, AREA_NAME, None, None),
            (C, AREA_NAME, None, None),
        ],
        *("well_key", "area_name", "original_operator", "wellhead_latitude"),
    )


def test_publish_enforces_target_schema(spark, target, tmp_path):
    master = build_master(spark, [make_completion(A)])
    table = target["well_information"]
    table.create(schemas.WELL_INFORMATION)
    args = master, table, str(tmp_path / "snapshots"), datetime(2024, 1, 10, 6)
    with pytest.raises(SchemaError, match="basin"):
        jobs.publish_master(*args)
    published = jobs.publish_master(*args, missing="null")
    assert published.columns == schemas.WELL_INFORMATION.names
    assert_rows_equal(published, [(A, None)], "well_key", "basin")
    assert (
        tmp_path / "snapshots" / "well_information_2024-01-10 06-00-00.csv"
    ).is_dir()


def test_bootstrap_uses_source_names_for_perforation_columns(spark, target):
    completions = [
        make_completion(f"{A}.0{n}", top_perf_md=float(n)) for n in (3, 1, 1, 2)
    ]
    sample = wells.sample_completions(
        create_df(spark, "completions", completions), "KENAI", 3
    )
    jobs.bootstrap_wells(sample, target["wells"])
    assert_rows_equal(target["wells"].read(), [(A, 2.0)], "well_key", "TOP PERF (MD)")


def test_merge_logs_each_change_exactly_once_after_failure(spark, target, monkeypatch):
    table = target["well_master"]
    change_log = target["changes"]
    table.replace(
        build_master(spark, [make_completion(A, well_name="old"), make_completion(B)])
    )
    new_master = build_master(
        spark, [make_completion(A, well_name="new", field_name="f"), make_completion(C)]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table, "replace", lambda df: 1 / 0)
        jobs.merge_master(new_master, table, change_log)
    expected = [
        (A, "updated", "field_name,well_name", "old", "new"),
        (B, "deleted", None, None, None),
        (C, "inserted", None, None, None),
    ]
    assert_rows_equal(jobs.merge_master(new_master, table, change_log), expected)
    assert jobs.merge_master(new_master, table, change_log).isEmpty()
    assert count_rows(table.read()) == count_rows(new_master)
    assert_rows_equal(change_log.read().drop("master_version"), expected)
