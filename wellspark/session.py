"""SparkSession setup with the recommended configuration for these jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Joins rely on adaptive query execution to broadcast small tables and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression slows plan building down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run exceeds Spark's default codegen cache size of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # No job adds JARs or files to its session, so per-session class loaders are unnecessary.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("wellspark").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session options, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
