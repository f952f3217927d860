import os
from pathlib import Path

import pytest

from tests.support import start_session, write_sources
from tests.tangled import generate_edge_case_tables
from tiffin.operators.timeline import HOT_KEY_ROWS_SETTING
from tiffin.session import configure
from tiffin.sources.landed import Sources
from tiffin.warehouse.probes import LARGE_TABLE_ROWS_SETTING
from tiffin.warehouse.store import Warehouse


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture(scope="session")
def crowded_spark(spark):
    """Session that forces large-input code paths by lowering the hot-key (3 rows) and large-table (1 row) thresholds."""
    session = configure(spark.newSession())
    session.conf.set(HOT_KEY_ROWS_SETTING, "3")
    session.conf.set(LARGE_TABLE_ROWS_SETTING, "1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tangled_dir(spark, tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("tangled"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def make_sources(spark, tmp_path_factory):
    """Return a factory that writes the given rows as source tables. Omitted tables are empty."""
    return lambda **tables: Sources(
        spark, write_sources(tmp_path_factory.mktemp("sources"), **tables)
    )
