"""Tests for column functions using handwritten cases. The malformed strings are synthetic."""

import math
from datetime import date
from decimal import Decimal

import pytest

from tests.builders import A, assert_column_mapping, parse_timestamp, create_df
from wellspark.functions import arrays, geo, keys, numbers, text, times


def test_completion_rank(spark):
    ranks = {
        ".01": 1,
        ".02  ": 2,
        ".50": 50,
        ".51": 0,
        ".99": 0,
        "001": 0,
        ".1": 10,
        "-01": -100,
    }
    invalid = dict.fromkeys(["", ".ST", ".2D", "abc", "NaN", ".", "1\n"])
    cases = {A + suffix: rank for suffix, rank in (ranks | invalid).items()}
    assert_column_mapping(
        spark, keys.completion_rank, cases | {None: None, "short": None}
    )


def test_converts_uwi_to_api14(spark):
    cases = {
        "50-133-00001-00-00": "50133000010000",
        "05-1": "05100",
        "": "00",
        None: None,
    }
    assert_column_mapping(
        spark, lambda uwi: keys.to_api14(keys.extract_api_number(uwi)), cases
    )


def test_restore_identifier(spark):
    valid = {
        "8.3E+11": "830000000000",
        " 12345.0 ": "000000012345",
        "-0": "000000000000",
        "0e999": "000000000000",
        "1200e-2": "000000000012",
        "999999999999": "999999999999",
    }
    invalid = [
        "1e12",
        "-1",
        "1.5",
        "0.01",
        "1." + "0" * 50 + "1",
        "1e-999999999",
        "n/a",
        "",
        None,
    ]
    assert_column_mapping(
        spark, keys.restore_identifier, valid | dict.fromkeys(invalid)
    )
    assert_column_mapping(
        spark, keys.restore_identifier, {5.013320539e11: "501332053900"}, "double"
    )


def test_parse_decimal(spark):
    valid = {
        "12.5": 13,
        "-12.5": -13,
        " 1e3 ": 1000,
        "5.": 5,
        "+.5": 1,
        "0.49999999999999999999": 0,
    }
    edge_cases = {
        "9" * 18: int("9" * 18),
        "1e-999999999": 0,
        "0e99": 0,
        "0" * 50 + "7": 7,
    }
    invalid = [
        "9" * 18 + ".5",
        "1e30",
        "1e999",
        "NaN",
        "1,000",
        "90 ft",
        "1d",
        "4\n",
        "",
        None,
    ]
    assert_column_mapping(
        spark, numbers.parse_decimal, valid | edge_cases | dict.fromkeys(invalid)
    )
    assert_column_mapping(
        spark, lambda value: numbers.parse_decimal(value, 2), {"0.005": Decimal("0.01")}
    )


def test_text_comparison(spark):
    cases = {
        "Kenai": True,
        "KENAI  ": True,
        " Kenai": False,
        "Kenai\t": False,
        None: None,
    }
    assert_column_mapping(spark, lambda value: text.is_one_of(value, ["kenai "]), cases)
    case_sensitive = {"Kenai": True, "KENAI": False}
    assert_column_mapping(
        spark,
        lambda value: text.is_one_of(value, ["Kenai"], ignore_case=False),
        case_sensitive,
    )
    states = {"AK": True, "North Dakota": True, "Alaska": False, None: None}
    assert_column_mapping(
        spark, lambda value: text.contains_ignore_case(value, "ak"), states
    )


def test_parse_day(spark):
    invalid = [
        "2023-02-29",
        "2020-2-3",
        "0000-01-01",
        "2020-02-03\n",
        "02/03/2020",
        "2020-02-03x",
        None,
    ]
    cases = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    with_time_suffix = ["2020-02-03 04:05", "2020-02-03Tany\nthing"]
    assert_column_mapping(
        spark, times.parse_day, cases | dict.fromkeys(with_time_suffix)
    )
    cases |= dict.fromkeys(with_time_suffix, date(2020, 2, 3))
    assert_column_mapping(
        spark, lambda value: times.parse_day(value, allow_time=True), cases
    )


def test_iso_to_local(spark):
    valid = {
        "2003-01-15T12:05:06.9+02:00": "2003-01-15 01:05:06",
        "2003-01-15": "2003-01-15 00:00:00",
        "2003-07-15T12Z": "2003-07-15 04:00:00",
        "2003-01-15T12:05": "2003-01-15 03:05:00",
        "2003-01-15T12-06": "2003-01-15 09:00:00",
        "2003-01-15T12+00:00:30": "2003-01-15 02:59:30",
        "2003-01-15T12+18:00": "2003-01-14 09:00:00",
        "2021-03-28T02:30:00": "2021-03-27 18:30:00",
    }
    suffixes = [
        "T24",
        "T12:60",
        "T12:05.5",
        "T12+18:01",
        "T12+19",
        "T12+0200",
        "Z",
        " 12:00",
        "T",
    ]
    invalid = [f"2003-01-15{suffix}" for suffix in suffixes] + [
        "2003-02-30T01",
        "n/a",
        "",
        None,
    ]
    cases = {
        iso: parse_timestamp(local) for iso, local in valid.items()
    } | dict.fromkeys(invalid)
    assert_column_mapping(
        spark, lambda value: times.iso_to_local(value, "America/Anchorage"), cases
    )


def test_formats_local_time_as_iso_utc(spark):
    cases = {
        parse_timestamp("2003-01-15 12:05:06.999"): "2003-01-15T21:05:06.000Z",
        parse_timestamp("2021-03-14 02:30"): "2021-03-14T11:30:00.000Z",
        parse_timestamp("2021-11-07 01:30"): "2021-11-07T09:30:00.000Z",
        parse_timestamp("2021-03-27 18:30"): "2021-03-28T02:30:00.000Z",
        None: None,
    }
    assert_column_mapping(
        spark,
        lambda value: times.format_iso_utc(
            times.local_to_utc(value, "America/Anchorage")
        ),
        cases,
        "timestamp_ntz",
    )


def test_clock_micros_ignores_daylight_saving(spark):
    cases = {
        parse_timestamp("1969-12-31 23:59:59.999999"): -1,
        parse_timestamp("2021-03-28 02:30"): 1616898600 * 10**6,
    }
    assert_column_mapping(spark, times.clock_micros, cases, "timestamp_ntz")


def test_parses_and_validates_wkt_points(spark):
    invalid = ["POINT EMPTY", "POINT (-151.5", "POINT(1 2)", "POINT (1e1 2)", None]
    cases = {"POINT (-151.5 60)": (-151.5, 60.0)} | dict.fromkeys(invalid, (None, None))
    assert_column_mapping(spark, geo.parse_point, cases)
    validity_cases = {
        "POINT (180 -90)": True,
        "POINT (0 1)": True,
        "POINT (0 0)": False,
        "POINT (1 91)": False,
    }
    assert_column_mapping(
        spark, lambda wkt: geo.is_valid_point(geo.parse_point(wkt)), validity_cases
    )


def test_great_circle_distance(spark):
    pairs = [(179.5, 0.0, -179.5, 0.0), (0.0, 90.0, 0.0, -90.0), (5.0, 5.0, 5.0, 5.0)]
    df = create_df(spark, "a double, b double, c double, d double", pairs)
    distances = df.select(
        geo.distance_m(geo.make_point("a", "b"), geo.make_point("c", "d"))
    ).collect()
    half_circumference = math.pi * geo.EARTH_RADIUS_M
    assert [row[0] for row in distances] == pytest.approx(
        [half_circumference / 180, half_circumference, 0]
    )


def test_split_before(spark):
    df = create_df(
        spark, "items array<int>", [([1, 0, 2, 3, 0, 0],), ([0],), ([],), (None,)]
    )
    actual = df.select(arrays.split_before("items", lambda item: item == 0)).collect()
    assert [row[0] for row in actual] == [[[1], [0, 2, 3], [0], [0]], [[0]], [], None]
