import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tripmart.plans.lakehouse import Lakehouse
from tripmart.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session that retries failed tasks once. It uses a DST time zone, which must not affect any result."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Tests sum shuffle metrics across stages, and a long session would otherwise evict some of those stages.
        "spark.ui.retainedStages": "100000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def override_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"))


def _get_test_data_dir(name: str) -> str:
    return os.path.join(
        os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set"), name
    )


@pytest.fixture(scope="session")
def city_dir() -> str:
    """Return the path to seven months of city-wide data, about 30,000 trips."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def busy_city_dir() -> str:
    """Return the path to data for the same city with ten times the trips, enough to show per-zone seasonality."""
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_inputs(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["city_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the city and edge-case datasets."""
    return request.getfixturevalue(request.param)
