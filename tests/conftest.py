import os

import pytest

from stonetrade.session import build_session
from stonetrade.storage.bronze import BronzeStore
from stonetrade.storage.tables import TableStore
from tests.samples import generate_dirty_tables, write_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run many tiny queries, for which the optimising JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with a UTC offset and historical DST to verify that results are time zone independent.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    """Return the path to a sample dataset large enough to evaluate estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def untidy_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("untidy"), **generate_dirty_tables())


@pytest.fixture(params=["sample_dir", "untidy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "tables"))


@pytest.fixture
def batches_read(monkeypatch):
    """Return a set that tracks the bronze trade batches read since it was last cleared."""
    original_read = BronzeStore.read_pieces
    batch_ids = set()

    def read_spy(store, source, folders):
        batch_ids.update(
            folder.removeprefix("batch_id=") for folder in folders if source == "trade"
        )
        return original_read(store, source, folders)

    monkeypatch.setattr(BronzeStore, "read_pieces", read_spy)
    return batch_ids


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def override(key, value):
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override
    for key, value in original_values.items():
        spark.conf.set(key, value)
