import pytest

from tiffin.llm.runtime import BROADCAST_BYTES_SETTING
from tiffin.session import configure


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Session that forces large-input code paths by disabling broadcasts and using tiny Arrow batches."""
    session = configure(spark.newSession())
    session.conf.set(BROADCAST_BYTES_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
