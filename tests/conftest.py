import os
from collections.abc import Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import LARGE_SCALE_CONF
from tocsin.session import SESSION_SETTINGS, setting

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a SparkSession with an unusual UTC offset to catch time-zone-dependent results."""
    jvm_options = "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", jvm_options)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with ExitStack() as stack:
        for key, value in LARGE_SCALE_CONF.items():
            stack.enter_context(setting(spark, key, value))
        yield
