"""Session settings, intermediate tables and size-limited broadcasts for the corpus operators."""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.filesystem import ManagedDirectory
from tiffin.operators.scratch import Materialized, materialize, scratch_folder
from tiffin.session import configure

BROADCAST_BYTES_SETTING = "spark.tiffin.corpus.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[..., Materialized]


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's settings and, in local mode, let Python workers import it from a source checkout."""
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        repo_root = str(Path(__file__).resolve().parents[2])
        paths = [
            path
            for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep)
            if path
        ]
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            dict.fromkeys([*paths, repo_root])
        )
    return configure(spark)


def checkpoint(
    rows: DataFrame, folder: ManagedDirectory | None = None, **metrics: Column
) -> Materialized:
    """Write `rows` to the shared checkpoint directory and clean up the shuffle files used to compute them."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows, folder, **metrics)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `checkpoint` wrapper whose tables are deleted when the context exits."""
    work_dir = scratch_folder(spark, "work")
    try:
        yield lambda rows, **metrics: checkpoint(
            rows, ManagedDirectory(spark, work_dir.path, "rows"), **metrics
        )
    finally:
        work_dir.remove()


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    return size_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def with_join_hint(table: Materialized, row_bytes: int) -> DataFrame:
    """Add a broadcast hint if the table fits the broadcast threshold, assuming at most `row_bytes` per row."""
    return (
        F.broadcast(table.rows)
        if fits_broadcast(table.rows.sparkSession, table.count * row_bytes)
        else table.rows
    )
