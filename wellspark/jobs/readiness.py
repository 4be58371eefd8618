"""Check completeness across the five target tables, in a target folder or a database."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.functions.text import normalize_name
from wellspark.functions.times import as_date
from wellspark.operators.columns import union_batches
from wellspark.sources.tables import TableStore

# Components required to analyse a well, each mapped to the count column that shows its presence.
COMPONENT_COUNT_COLUMNS = {
    "master": "master_rows",
    "history": "history_days",
    "forecast": "scenarios",
    "config": "config_rows",
    "survey": "station_rows",
}


def build_readiness_report(store: TableStore) -> DataFrame:
    """Report the counts and missing components for every well key found in any of the tables.

    Each table is first aggregated to one row per key. This avoids row fan-out, and avoids
    transferring the full history from a database.
    """
    count_agg = ("count", "*")
    latest_agg = ("max", "date_time")
    scenario_count = F.count_distinct(normalize_name("qualifier")).alias("scenarios")
    table_summaries = [
        store["well_information"].totals_by("well_key", master_rows=count_agg),
        store["production_history"].totals_by(
            "well_key", history_days=count_agg, date_time=latest_agg
        ),
        store["decline_analyses"].read().groupBy("well_key").agg(scenario_count),
        store["cwb_config"].totals_by("well_key", config_rows=count_agg),
        store["cwb_config_details"].totals_by("well_key", station_rows=count_agg),
    ]
    counts = (
        F.zeroifnull(F.sum(column)).alias(column)
        for column in COMPONENT_COUNT_COLUMNS.values()
    )
    last_day = as_date(F.max("date_time")).alias("last_day")
    wells = union_batches(table_summaries).groupBy("well_key").agg(last_day, *counts)
    missing = F.concat_ws(
        ",",
        *(
            F.when(F.col(column) == 0, component)
            for component, column in COMPONENT_COUNT_COLUMNS.items()
        )
    )
    return wells.select(
        "well_key",
        (F.col("master_rows") > 0).alias("in_master"),
        "history_days",
        "last_day",
        "scenarios",
        "config_rows",
        "station_rows",
        F.nullif(missing, F.lit("")).alias("missing_parts"),
    )
