"""Required Spark session settings and concurrent job submission."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

REQUIRED_SETTINGS = {
    # Use the last value of a duplicate JSON key instead of failing to parse the whole object.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join keys across tasks, even if this adds a shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply `REQUIRED_SETTINGS` to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and cluster sizing come from `settings` or spark-submit."""
    defaults = {
        "spark.ui.enabled": "false",
        # Recording a Python call site for every column expression triples the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Each run generates several hundred classes. Cache them for reuse by the next run or micro-batch.
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        # A small batch can span many date partitions. Write its files in parallel and list them without a Spark job.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    }
    builder = SparkSession.builder.appName("tiffin").config(
        map={**defaults, **(settings or {})}
    )
    return configure(builder.getOrCreate())


def create_local_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame from dicts; missing keys become null. Uses Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised, so no writes continue in the background.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
