"""Split each source into valid and invalid rows, and quarantine the invalid ones with their original content."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.entities.documents import COLLECTIONS
from tiffin.entities.faults import faulty
from tiffin.entities.feeds import FEEDS
from tiffin.entities.payments import outbox_events, payments
from tiffin.functions.canonical import to_lossless_json
from tiffin.operators.unions import labelled_union
from tiffin.session import run_concurrently
from tiffin.sources.landed import Sources


def validate_sources(sources: Sources, output_dir: str) -> DataFrame:
    """Validate all versions, payments and feed rows, write them under `output_dir`, and return the quarantine table.

    Each source is written in one pass, with its own columns, to the partitions `<source>/verdict=accepted` and
    `<source>/verdict=rejected`. The `quarantine` table holds the rejected rows of all sources with their rejection
    reason and their content as a string. These directories must not already exist.
    """
    spark = sources.spark
    validated = {
        feed.source: feed.typed(_with_raw_row(sources.spread(feed.source)), "row")
        for feed in FEEDS
    }
    for collection in COLLECTIONS:
        validated[collection.source] = collection.typed_versions(
            _with_raw_row(sources.table(collection.source)), "row"
        )
    validated["bonus_outbox"] = payments(
        outbox_events(_with_raw_row(sources.table("bonus_outbox"))), "row"
    )

    def write_and_get_rejected(source: str) -> DataFrame:
        df = validated[source].selectExpr(
            "row.*", "fault", "IF(fault IS NULL, 'accepted', 'rejected') AS verdict"
        )
        df.write.partitionBy("verdict").parquet(f"{output_dir}/{source}")
        rejected = faulty(
            spark.read.schema(df.schema)
            .parquet(f"{output_dir}/{source}")
            .where("verdict = 'rejected'")
        )
        row_id = F.col(df.columns[0]).alias("row_id")
        return rejected.select(
            row_id, "landed_ts", "fault", _content(df.columns[:-2]).alias("content")
        )

    rejected = run_concurrently(
        spark, *(partial(write_and_get_rejected, source) for source in validated)
    )
    quarantine = labelled_union("source", dict(zip(validated, rejected)))
    quarantine.write.parquet(f"{output_dir}/quarantine")
    return spark.read.schema(quarantine.schema).parquet(f"{output_dir}/quarantine")


def _with_raw_row(df: DataFrame) -> DataFrame:
    """Copy the raw row into a struct column, because validation renames and drops the original columns."""
    return df.withColumn("row", F.struct("*"))


def _content(columns: list[str]) -> Column:
    payload_columns = [name for name in ("payload", "event_value") if name in columns]
    return F.col(payload_columns[0]) if payload_columns else to_lossless_json(*columns)
