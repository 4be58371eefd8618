"""Generate a dirty copy of the test tables with skewed keys, nulls, duplicates and edge cases.

All injected values are synthetic, including the deliberately malformed ones.
"""

import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from wellspark import schemas

_NUMBER_STRINGS = [
    "12.5",
    "-12.5",
    ".5",
    "5.",
    " 7 ",
    "1E2",
    "+3",
    "1_0",
    "0x10",
    "1d",
    "\t4",
    "4\n",
    "٣",
]
_DATE_STRINGS = [
    "2020-02-29",
    "2021-02-29",
    "2020-1-1",
    "2020-02-03T04",
    "2020-02-03x",
    " 2020-02-03",
    "",
]
_WKT_POINTS = [
    "POINT (180 0)",
    "POINT (-179.9999 0.0001)",
    "POINT (10 89.9999)",
    "POINT (-170 89.99995)",
    "POINT (181 5)",
    "POINT (1e1 2)",
    "POINT (1 2)\n",
    "point (1 2)",
]
_TIMESTAMPS = [
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 3, 28, 2, 30),
    datetime(2021, 11, 7, 1, 30, 0, 250),
    datetime(2023, 1, 31, 23, 59, 59, 999999),
    datetime(2023, 2, 1),
    datetime(2019, 12, 31, 12),
]
_NAMES = [
    "",
    " ",
    "NA",
    'a,"b"\\',
    "é\U0001f600",
    "￿",
    "one\r\ntwo",
    "one\rtwo",
    "tab\there/",
]
_STATION_TEMPLATE = '{"station_md_uscust":%s,"station_tvd_uscust":%s}'
_SURVEY_BODIES = [
    '{"elements":[%s]}'
    % ",".join(
        _STATION_TEMPLATE % depths for depths in [(9, 8), (0, 0), (9, 7), (1e2, -5)]
    ),
    '{"elements":[1,"x",[],%s,%s]}'
    % (_STATION_TEMPLATE % ('"5"', 5), _STATION_TEMPLATE % ("true", 5)),
    '{"elements":[%s]} and more' % (_STATION_TEMPLATE % (1, 1)),
    '{"elements":{"a":1}}',
    '{"Elements":[%s]}' % (_STATION_TEMPLATE % (1, 1)),
    " \t\r\n",
    "null",
]
_EDGE_CASE_VALUES = {
    "completions": {
        "wellhead_uwi": ["", "--", "12-34", "8X-000-00000-00"],
        "api_fm": [*_NUMBER_STRINGS, "-0", "8.3E+11", "1e12", "1.000000001"],
        "field_name": [*_NAMES, "Old Storage", "old storage", "Old Storage  "],
        "well_name": _NAMES,
        "wellhead_latitude": [0.0, 90.0, 91.0],
    },
    "readings": {
        "well_key": ["", "SHORT", "SHORT.01  "],
        "date_time": _TIMESTAMPS,
        "posted_at": [
            datetime(2022, 12, 1),
            datetime(2022, 7, 1),
            datetime(2021, 1, 1),
        ],
        "tubing_pressure": [0.0, -5.0],
    },
    "well_attributes": {"property_code": ["4", "41000000000_", "%"], "remarks": _NAMES},
    "bottom_holes": {
        "elev_kb": _NUMBER_STRINGS,
        "spud_date": _DATE_STRINGS,
        "shape": _WKT_POINTS,
    },
    "surface_holes": {"shape": _WKT_POINTS},
    "decline_lines": {
        "sequence_no": [-1, 0, 2**31 - 1],
        "expression_text": [
            "1/2022",
            "13/2022",
            " 01/2022",
            " 0 X u 0.5 MOS B/0 0 ",
            "x" * 71,
        ],
        "section_name": _NAMES,
    },
    "forecast_exports": {
        "file_text": [
            "\n\n",
            "  A",
            " S\r\n  A\r\n \r\n S2\n   B\nW\n  C\n\tW2 \n S\n S3\n  D\r",
        ]
    },
    "survey_responses": {
        "body": _SURVEY_BODIES,
        "fetched_at": [
            "2022-03-13T11:30+00:00:30",
            "2022-01-01T24",
            "2022-01-01T01-18:01",
        ],
    },
    "wellbore_configs": {"date_time": _TIMESTAMPS, "config_name": _NAMES},
    "config_requests": {
        "date_time": _DATE_STRINGS,
        "config_name": [*_NAMES, "\U0001f600" * 20, "x" * 21],
        "wellhead_temperature": _NUMBER_STRINGS,
        "flow_path": ["", "tubing", "Both "],
    },
}
_NON_NULLABLE_COLUMNS = {"response_id", "request_id", "file_name", "file_text"}
_UNIQUE_KEY_TABLES = {"survey_responses", "config_requests", "forecast_exports"}


def write_dirty_copy(source_dir: str, output_dir: str, seed: int = 0) -> None:
    rng = random.Random(seed)
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet")
        for name in schemas.INPUT_SCHEMAS
    }
    skew_values = _get_skew_values(tables)
    for name, table in tables.items():
        rows = table.to_pylist()
        for row in rows:
            if rng.random() < 1 / 3:
                row.update(skew_values.get(name, {}))
            for column in row:
                random_value = rng.random()
                if random_value < 0.01 and column not in _NON_NULLABLE_COLUMNS:
                    row[column] = None
                elif random_value > 0.99 - 15 / len(
                    rows
                ) and column in _EDGE_CASE_VALUES.get(name, {}):
                    row[column] = rng.choice(_EDGE_CASE_VALUES[name][column])
        if name not in _UNIQUE_KEY_TABLES:
            rows += rng.sample(rows, len(rows) // 20)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), f"{output_dir}/{name}.parquet"
        )


def _get_skew_values(tables: dict[str, pa.Table]) -> dict[str, dict]:
    completion_key = min(
        key for key in tables["readings"]["well_key"].unique().to_pylist() if key
    )
    api = next(api for api in tables["surface_holes"]["api"].to_pylist() if api)
    propnum = next(
        key for key in tables["decline_lines"]["well_key"].to_pylist() if key
    )
    return {
        "completions": {"wellhead_uwi": api},
        "readings": {"well_key": completion_key},
        "well_attributes": {"well_key": completion_key},
        "bottom_holes": {"shape": "POINT (-151.25 60.5)"},
        "surface_holes": {"api": api},
        "decline_lines": {"well_key": propnum},
        "survey_responses": {"api14": f"{api}00"},
        "wellbore_configs": {"well_key": completion_key[:12]},
        "config_requests": {"well_key": completion_key[:12]},
    }
