"""Flow sessions: a well's periods of production, separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.functions.numbers import sum_or_zero
from wellspark.functions.times import clock_micros
from wellspark.plans.readings import key_by_well, is_producing
from wellspark.schemas import GAS, OIL

MAX_SESSION_GAP = timedelta(hours=72)


def flow_sessions(readings: DataFrame, gap: timedelta = MAX_SESSION_GAP) -> DataFrame:
    """Sessionize each well's producing readings, grouping those at most ``gap`` apart.

    Readings in the same time bucket of length ``gap`` always share a session. Pre-aggregating by
    bucket leaves few rows to sort, however often a meter reports.
    """
    initial_sessions = key_by_well(readings.filter(is_producing())).select(
        "well_key",
        F.col("date_time").alias("first_time"),
        F.col("date_time").alias("last_time"),
        F.lit(1).alias("reading_count"),
        F.col(GAS).alias("gas"),
        F.col(OIL).alias("oil"),
    )
    micros = clock_micros("first_time")
    time_bucket = micros - F.pmod(micros, F.lit(gap // timedelta(microseconds=1)))
    return join_sessions(_merge_sessions(initial_sessions, time_bucket), gap)


def join_sessions(sessions: DataFrame, gap: timedelta = MAX_SESSION_GAP) -> DataFrame:
    """Merge each well's sessions that overlap or are at most ``gap`` apart."""
    well_window = Window.partitionBy("well_key").orderBy("first_time")
    max_previous_end = F.max("last_time").over(
        well_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = sessions.withColumn(
        "opens", F.col("first_time") > max_previous_end + F.lit(gap)
    )
    return _merge_sessions(flagged, F.count_if("opens").over(well_window))


def _merge_sessions(sessions: DataFrame, group_id: Column) -> DataFrame:
    return (
        sessions.withColumn("group", group_id)
        .groupBy("well_key", "group")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("reading_count").alias("reading_count"),
            sum_or_zero("gas").alias("gas"),
            sum_or_zero("oil").alias("oil"),
        )
        .drop("group")
    )
