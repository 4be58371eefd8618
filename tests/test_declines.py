"""Tests for forecast scripts and their fixed-width exports. Truncated and malformed lines are synthetic."""

from datetime import date

from pyspark.sql import functions as F

from tests.builders import A, B, assert_rows_equal, count_rows, create_df
from wellspark import InputFolder
from wellspark.jobs import declines as jobs
from wellspark.plans.declines import parse_curve_parameters
from wellspark.plans.forecast_exports import fits_layout, parse_script_lines
from wellspark.sources.text_files import read_whole_files


def format_script_line(keyword, expression="", qualifier="CASE1"):
    return f"  {keyword:<10}{expression:<70}{qualifier}"


def parse_export_texts(spark, *texts):
    files = [(f"file{i}", text) for i, text in enumerate(texts, 1)]
    return parse_script_lines(create_df(spark, "forecast_exports", files))


def test_headers_are_forward_filled_within_each_well(spark):
    text = "\r\n".join(
        [
            *(
                format_script_line("EARLY"),
                "0501 ",
                format_script_line("BARE", "\U0001f600" * 70),
                " ONE",
                "   ",
                " TWO ",
            ),
            *(
                format_script_line("START", "01/2024"),
                "",
                "  CUT",
                "0502",
                format_script_line("", "x", ""),
                "",
            ),
        ]
    )
    expected = [
        (1, None, None, 1, "CASE1", "EARLY", None),
        (3, "0501", None, 1, "CASE1", "BARE", "\U0001f600" * 70),
        (7, "0501", "TWO", 2, "CASE1", "START", "01/2024"),
        (9, "0501", "TWO", 3, None, "CUT", None),
        (11, "0502", None, 1, None, None, "x"),
    ]
    lines_df = parse_export_texts(spark, text, "", text)
    assert_rows_equal(
        lines_df,
        [(file_name, *row) for file_name in ("file1", "file3") for row in expected],
    )
    assert "Exchange" not in lines_df._jdf.queryExecution().executedPlan().toString()


def test_script_export_round_trip(spark, data_dir, target):
    lines_df = InputFolder(spark, f"{data_dir}/sf0.001")["decline_lines"]
    jobs.export_scripts(lines_df, target.folder / "scripts", target["unfit"])
    parsed_df = parse_script_lines(read_whole_files(spark, target.folder / "scripts"))
    text_columns = ["section_name", "qualifier", "keyword", "expression_text"]
    expected_df = lines_df.filter(fits_layout()).select(
        "well_key", *map(F.trim, text_columns)
    )
    assert count_rows(parsed_df, "well_id", *text_columns) == count_rows(expected_df)
    assert parsed_df.count() + target["unfit"].read().count() == lines_df.count()


def test_merge_replaces_whole_scripts_from_the_latest_file(spark, target):
    existing_rows = [
        (A, "S", 1, "case1 ", "OLD"),
        (A, "S", 2, "CASE1", "OLD"),
        (A, "S", 1, "X", "KEPT"),
    ]
    existing_rows += [(None, "S", 1, "CASE1", "KEPT")] * 2
    declines_table = target["decline_analyses"]
    rejected_table = target["unplaced"]
    declines_table.replace(create_df(spark, "decline_lines", existing_rows))
    lines_df = parse_export_texts(
        spark,
        f"05\n{format_script_line('EARLIER')}\n{format_script_line('EARLIER')}",
        f"05\n{format_script_line('NEW', '', 'Case1')}\n{format_script_line('LOST', '', '')}\n06\n{format_script_line('LOST')}",
    )
    master_df = create_df(
        spark, "well_key string, api_fm string", [(A, "05"), (B, "05")]
    )
    expected = [(A, "NEW", "file2"), (B, "NEW", "file2"), (A, "KEPT", None)]
    for _ in range(2):
        jobs.merge_exports(lines_df, master_df, declines_table, rejected_table)
        merged_df = declines_table.read().select("well_key", "keyword", "source_file")
        assert_rows_equal(merged_df, expected + [(None, "KEPT", None)] * 2)
        assert_rows_equal(
            rejected_table.read(), [("no_qualifier",), ("unknown_well",)], "reason"
        )


def test_curve_uses_nearest_preceding_start_line(spark):
    curve = " 100.5  X M/D 12 MOS B/0.5 60 "
    script = [
        *((1, "START", "1/2020"), (1, "GAS", curve), (2, "OIL", "1 X B/D 2 MOS EXP 3")),
        *(
            (3, "START", "02/2020"),
            (3, "START", "03/2020"),
            (3, "START", None),
            (4, "GAS", curve),
        ),
        *((5, "START", "TBD"), (6, "WTR", curve), (6, "WTR", curve)),
        *(
            (7, "gas", curve),
            (8, "GAS", curve + "x"),
            (9, "GAS", "1. X M/D 12 MOS EXP 60"),
        ),
    ]
    lines_df = create_df(
        spark,
        "decline_lines",
        [("P", "S", sequence_no, "plan ", *rest) for sequence_no, *rest in script],
    )
    expected = [
        (1, None, 0.5),
        (2, date(2020, 1, 1), 0),
        (4, date(2020, 3, 1), 0.5),
        (6, None, 0.5),
    ]
    assert_rows_equal(
        parse_curve_parameters(lines_df),
        expected,
        "sequence_no",
        "start_date",
        "b_factor",
    )
