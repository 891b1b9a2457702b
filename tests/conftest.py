import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import settings
from tonemill.models.features import Featurizer
from tonemill.models.naive_bayes import NaiveBayes
from tonemill.operators.frames import small_table


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(spark, data_dir, tmp_path_factory) -> str:
    """Return a directory of the smallest sample tables, with edge-case rows appended to each."""
    tables_dir = tmp_path_factory.mktemp("tables")
    awkward.write_tables(data_dir / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return partial(small_table, spark)


@pytest.fixture(scope="session")
def model(table) -> NaiveBayes:
    """Fit a unigram model where 'bad' is negative, 'good' is positive and 'box' is neutral."""
    examples = [
        (0, "bad slow"),
        (0, "bad"),
        (1, "good fast"),
        (1, "good good"),
        (2, "box"),
    ]
    return NaiveBayes.fit(
        table(examples, "label int, text string"), Featurizer(("the",), order=1)
    )


@pytest.fixture(scope="session")
def model_path(model, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("models") / "small")
    model.save(path)
    return path


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small test shuffles keep multiple partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield
