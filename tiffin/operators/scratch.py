"""Intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tiffin.filesystem import ManagedDirectory


@dataclass(frozen=True)
class Materialized:
    """A materialized DataFrame, with its row count and the metrics observed during the write."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach: `spark.checkpoint.dir`, which a cluster has to set."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tiffin-"))
    return sc.getCheckpointDir()


@cache
def _session_folder(spark: SparkSession, root: str) -> str:
    folder = ManagedDirectory(spark, root, "tiffin")
    folder.remove_at_exit()
    return folder.path


def scratch_folder(spark: SparkSession, label: str) -> ManagedDirectory:
    """Return a new shared scratch directory that is removed no later than application exit."""
    return ManagedDirectory(spark, _session_folder(spark, shared_root(spark)), label)


def write_observed(
    rows: DataFrame,
    folder: str,
    partition_by: str | None = None,
    options: Mapping[str, str] | None = None,
    **metrics: Column,
) -> dict[str, Any]:
    """Write a new Parquet directory and return `metrics` and the row count (key `rows`) without a second pass."""
    observation = Observation()
    aggregates = (metric.alias(name) for name, metric in metrics.items())
    observed_df = rows.observe(observation, F.expr("count(*) AS rows"), *aggregates)
    writer = observed_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.options(**(options or {})).parquet(folder, partitionBy=partition_by)
    return observation.get


def materialize(
    rows: DataFrame,
    folder: ManagedDirectory | None = None,
    options: Mapping[str, str] | None = None,
    **metrics: Column,
) -> Materialized:
    """Write `rows` to Parquet and read them back for reuse without recomputation. `options` are passed to the writer.

    Unlike a cache, the written table survives executor loss, supports column pruning for each reader, and gives Spark
    an accurate size for broadcast decisions.
    """
    spark = rows.sparkSession
    path = (folder or scratch_folder(spark, "rows")).path
    observed_metrics = write_observed(rows, path, None, options, **metrics)
    return Materialized(
        spark.read.schema(rows.schema).parquet(path),
        observed_metrics.pop("rows"),
        observed_metrics,
    )
