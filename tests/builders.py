"""Test data builders and assertion helpers."""

import json
import re
from collections import Counter
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wellspark import Settings, schemas

A, B, C, Z = (f"00000000000{digit}" for digit in "1239")
AREA_NAME = "Kenai - KEN"
SETTINGS = Settings(run_date=date(2024, 1, 10))

_COLUMN_ALIASES = {
    "gas": schemas.GAS,
    "oil": schemas.OIL,
    "water": schemas.WATER,
    "tubing": "tubing_pressure",
    "casing": "casing_pressure",
}


def parse_timestamp(text):
    return text and datetime.fromisoformat(text)


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts; ``schema`` is a DDL string or input table name."""
    schema = schemas.INPUT_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_reading(key, event_time, posted_time=None, **measurements):
    columns = {
        _COLUMN_ALIASES.get(name, name): value for name, value in measurements.items()
    }
    return {
        "well_key": key,
        "date_time": parse_timestamp(event_time),
        "posted_at": parse_timestamp(posted_time),
        **columns,
    }


def make_completion(key, **columns):
    return {"well_key": key, "area_name": AREA_NAME, **columns}


def make_survey_body(*depths):
    stations = [
        {"station_md_uscust": md, "station_tvd_uscust": tvd} for md, tvd in depths
    ]
    return json.dumps({"elements": stations})


def make_config_request(request_id, well=A, **overrides):
    defaults = {"config_name": "Workover"} | dict.fromkeys(
        schemas.CONFIG_NUMERIC_COLUMNS, "60"
    )
    return {"request_id": request_id, "well_key": well, **defaults, **overrides}


def count_rows(df, *columns):
    """Collect rows into a Counter of tuples, optionally selecting only ``columns``."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_rows_equal(df, expected, *columns):
    assert count_rows(df, *columns) == Counter(expected)


def assert_column_mapping(spark, column_fn, cases, data_type="string"):
    """Assert that ``column_fn`` maps each key of ``cases`` to its value."""
    input_df = create_df(spark, f"value {data_type}", [(value,) for value in cases])
    # The shuffle prevents Spark from evaluating the function at planning time.
    assert (
        dict(input_df.repartition(1).select("value", column_fn("value")).collect())
        == cases
    )


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(plans):
    """Return the total number of rows shuffled in the given executed plans."""
    counts = re.findall(r"ShuffleQueryStage .*rowCount=([0-9.E+]+)", "\n".join(plans))
    return sum(map(float, counts))
