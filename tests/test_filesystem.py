"""Tests for publishing files to the local file system and to one that Spark can access only through Hadoop."""

import pytest

from tests.support import collect_sorted_rows
from tiffin import filesystem
from tiffin.warehouse import catalog, policies
from tiffin.warehouse.commits import SINGLE_WRITER_SETTING
from tiffin.warehouse.store import Warehouse


def test_publish_rejects_existing_path_and_leaves_no_temp_file(spark, tmp_path):
    path = str(tmp_path / "note")
    assert filesystem.publish_text(spark, path, "first")
    assert not filesystem.publish_text(spark, path, "second")
    assert filesystem.read_text(spark, path) == "first"
    assert [file.name for file in tmp_path.iterdir()] == ["note"]


@pytest.fixture
def mounted_folder(spark, tmp_path):
    """Mount `tmp_path` under a non-`file` scheme so that commits are published by rename, as on HDFS."""
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./data", tmp_path.as_uri()
    )
    return "viewfs://test/data"


def test_filesystem_without_atomic_commit_guarantee_requires_single_writer(
    spark, mounted_folder
):
    def load_keys(session, count: int) -> None:
        keys_df = session.range(count).selectExpr("string(id) AS order_key")
        Warehouse(session, mounted_folder).transact(
            policies.insert_new, catalog.ORDER_KEYS, keys_df
        )

    with pytest.raises(OSError, match=SINGLE_WRITER_SETTING):
        load_keys(spark, 9)
    single_writer_session = spark.newSession()
    single_writer_session.conf.set(SINGLE_WRITER_SETTING, "true")
    for count in (2, 3):
        load_keys(single_writer_session, count)
    stored_df = Warehouse(spark, mounted_folder).read(catalog.ORDER_KEYS)
    assert collect_sorted_rows(stored_df, "order_key", "first_run") == [
        ("0", 1),
        ("1", 1),
        ("2", 2),
    ]
