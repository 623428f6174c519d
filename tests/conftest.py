import os

import pytest
from pyspark.sql import DataFrameWriter

from hireloom.session import build_session
from tests.awkward import EdgeCaseTables
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    INPUT_TABLES,
    assert_scales,
    add_source_file,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite runs hundreds of queries too short to benefit from full JIT optimization.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", returncode=4
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a sample of a few thousand candidates and their related records."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Return the path to a sample large enough to evaluate models and approximations."""
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("awkward")
    for table, rows in EdgeCaseTables(seed=1).all().items():
        add_source_file(input_dir, table, rows[::2])
        add_source_file(input_dir, table, rows[1::2])
    return str(input_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        add_source_file(input_dir, table, [])
    return str(input_dir)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the input datasets. The edge-case dataset runs with real shuffles."""
    if request.param == "awkward":
        request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings until the end of the test."""
    original_settings = {}

    def override_settings(overrides):
        for name, value in overrides.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(settings):
    settings(CLUSTER_LIKE_SETTINGS)


@pytest.fixture(scope="module")
def checked_inner_plans(spark):
    """Run ``assert_scales`` on every plan that a job checkpoints or writes to Parquet."""
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write_parquet = DataFrameWriter.parquet
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "checkpoint", lambda df: assert_scales(df) or checkpoint(df)
        )
        patch.setattr(
            DataFrameWriter,
            "parquet",
            lambda writer, path: assert_scales(writer._df)
            or write_parquet(writer, path),
        )
        yield
