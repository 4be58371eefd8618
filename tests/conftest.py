import os
import uuid

import pytest
from pyspark.sql import DataFrameWriter

from tests.rough_tables import write_dirty_copy
from wellspark import Target
from wellspark.session import get_session


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Results must not depend on the session time zone, so test with one that observes DST.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = get_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def rough_folder(data_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("rough"))
    write_dirty_copy(f"{data_dir}/sf0.01", output_dir)
    return output_dir


@pytest.fixture
def target(spark, tmp_path):
    return Target(spark, str(tmp_path / "target"))


@pytest.fixture
def configure(spark):
    """Override Spark session options for one test and restore them afterwards."""
    original_conf = {}

    def set_options(options):
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def executed_plans(spark, monkeypatch):
    """Capture the query plan of every Parquet write in the test, with runtime row counts."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        execution = writer._df._jdf.queryExecution()
        execution.toRdd().count()
        plans.append(spark._jvm.PythonSQLUtils.explainString(execution, "formatted"))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


@pytest.fixture
def database_url(spark, tmp_path):
    """Return the JDBC URL of a new Derby database embedded in the Spark JVM (no server needed)."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
