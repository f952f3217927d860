"""Raw landing tables from the order, bonus and courier systems."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.filesystem import is_file
from tiffin.functions.times import timestamp_ntz_lit
from tiffin.session import configure
from tiffin.sources.files import LandingFolder

LANDING_DAY = "landed_on"

_LANDING_SCHEMA = "seq bigint, landed_ts timestamp_ntz"
_DOCUMENT_SCHEMA = f"{_LANDING_SCHEMA}, object_id string, update_ts timestamp_ntz"

SCHEMAS = {
    "order_docs": f"""{_DOCUMENT_SCHEMA}, order_date timestamp_ntz, final_status string, restaurant struct<id string>,
        order_user struct<id string>, cost decimal(19,5),
        order_items array<struct<id string, name string, price decimal(19,5), quantity int>>, note string""",
    "restaurant_docs": f"""{_DOCUMENT_SCHEMA}, name string,
        menu array<struct<_id string, name string, price decimal(19,5), category string>>""",
    "user_docs": f"{_DOCUMENT_SCHEMA}, name string, login string",
    "bonus_outbox": "id bigint, event_ts timestamp_ntz, event_type string, event_value string, landed_ts timestamp_ntz",
    "bonus_users": "id bigint, order_user_id string",
    "bonus_ranks": "id bigint, name string, bonus_percent decimal(19,5), min_payment_threshold decimal(19,5)",
    "courier_feed": f"{_LANDING_SCHEMA}, payload string",
    "delivery_feed": f"{_LANDING_SCHEMA}, payload string",
    "workflow_state": "workflow_key string, workflow_settings string",
}


@dataclass(frozen=True)
class Sources:
    """Reader for the tables in `SCHEMAS`, each stored in `folder` as a `<table>.parquet` file or directory.

    Partition large tables by `landed_on=<day of landed_ts>` to enable partition pruning. Each table's file listing is
    cached, so all jobs that share an instance see the same rows.
    """

    spark: SparkSession
    folder: str
    landed_before: date | None = None
    landed_since: date | None = None
    _listed: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    def __post_init__(self):
        configure(self.spark)

    def as_of(self, cutoff: date | None) -> Sources:
        """Return a view of the rows that landed before `cutoff`. A date without a time means midnight."""
        return replace(self, landed_before=cutoff)

    def since(self, start: date) -> Sources:
        """Return a view of the rows that landed at or after `start`."""
        return replace(self, landed_since=start)

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Landing time filters apply only to tables with `landed_ts`."""
        if name not in self._listed:
            path = f"{self.folder}/{name}.parquet"
            self._listed.setdefault(
                name, self.spark.read.schema(SCHEMAS[name]).parquet(path)
            )
        df = self._listed[name]
        if "landed_ts" not in df.columns:
            return df
        if self.landed_before:
            df = df.where(F.col("landed_ts") < timestamp_ntz_lit(self.landed_before))
        if self.landed_since:
            df = df.where(F.col("landed_ts") >= timestamp_ntz_lit(self.landed_since))
        if LANDING_DAY in df.columns:
            start_ts = timestamp_ntz_lit(self.landed_since or date.min)
            end_ts = timestamp_ntz_lit(self.landed_before or date.max)
            df = df.where(
                F.col(LANDING_DAY).between(start_ts.cast("date"), end_ts.cast("date"))
            ).drop(LANDING_DAY)
        return df

    def spread(self, name: str) -> DataFrame:
        """Read a table, repartitioning it if needed to parallelize expensive per-row work."""
        return spread(self.table(name))

    def watch(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream, ignoring the landing time filters."""
        path = f"{self.folder}/{name}.parquet"
        if is_file(self.spark, path):
            # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
            path = f"{self.folder}/{{{name}.parquet}}"
        return (
            LandingFolder(self.spark, path, SCHEMAS[name], "parquet")
            .watch(files_per_batch)
            .drop(LANDING_DAY)
        )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a landing table by its row id if its partitions would occupy at most half the cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > num_cores
        else df.repartition(num_cores, df.columns[0])
    )
