import os

import pytest
from pyspark.sql import DataFrameReader

from barwright.session import build_session
from barwright.sources.store import Store
from tests import odd_tables


@pytest.fixture(scope="session", autouse=True)
def spark():
    session = build_session(
        "barwright-tests",
        {
            # Use four cores and retry each failed task once.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "4",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write_input_tables(input_dir)
    return str(input_dir)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def opened(monkeypatch):
    """Record the paths passed to ``DataFrameReader.parquet``."""
    read_paths = []
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader, *paths):
        read_paths.extend(paths)
        return original_parquet(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    return read_paths


@pytest.fixture
def configure(spark):
    """Yield a setter for Spark session config and restore the original values after the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
