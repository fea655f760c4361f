import uuid
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import settings, start_session
from tallyhouse.sources import ownership
from tallyhouse.sources.warehouse import Warehouse
from tests.awkward_feed import write_edge_case_feed
from tests.support import LARGE_DATA_CONF, make_arrow_table, capture_write_plans


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Start a SparkSession in a time zone that observes DST, which must not affect any result."""
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("default-database")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = start_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and rows. Single-column rows may be bare values."""

    def create_df(ddl: str, *rows: object) -> DataFrame:
        table = make_arrow_table(
            ddl, [row if isinstance(row, tuple) else (row,) for row in rows]
        )
        return spark.createDataFrame(table, ddl)

    return create_df


@pytest.fixture(scope="session")
def awkward_feed(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    feed_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_feed(feed_dir)
    return str(feed_dir)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def written_plans(spark: SparkSession, monkeypatch) -> Iterator[list[str]]:
    """Capture the query plan of every write during the test, in order."""
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield capture_write_plans(monkeypatch)


@pytest.fixture
def fixed_plans(spark: SparkSession) -> Iterator[None]:
    """Disable AQE so that the executed plan matches the printed plan and its scan metrics can be inspected."""
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


@pytest.fixture
def reopened(spark: SparkSession, monkeypatch) -> Callable[[Warehouse], Warehouse]:
    """Return a function that reopens a warehouse as a new application, with a different ID and an empty catalog."""

    def reopen(warehouse: Warehouse) -> Warehouse:
        with monkeypatch.context() as patch:
            patch.setattr(ownership, "application_id", lambda _: uuid.uuid4().hex)
            reopened_warehouse = Warehouse(spark, warehouse.root)
        reopened_warehouse.database = f"later_{uuid.uuid4().hex}"
        return reopened_warehouse

    return reopen
