"""Profile the sources over time: schema drift, freshness, and updates missed by a timestamp cursor."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.entities.documents import (
    COLLECTIONS,
    LOAD_START_TS,
    filter_loadable_versions,
)
from tiffin.entities.faults import filter_valid
from tiffin.entities.feeds import DELIVERIES, FEEDS
from tiffin.entities.payments import deduplicate_events, outbox_events
from tiffin.functions.json_values import json_entries, json_type
from tiffin.functions.times import timestamp_ntz_lit, seconds_between
from tiffin.operators.lookup import lookup
from tiffin.operators.timeline import SkewAwareWindow
from tiffin.operators.unions import labelled_union
from tiffin.sources.landed import Sources

LOADING_INTERVAL_MINUTES = 15


def profile_schema_drift(sources: Sources) -> DataFrame:
    """Count each top-level JSON key and type per feed and event type, with its first and last landing times."""
    feeds = labelled_union(
        "source", {feed.name: sources.spread(feed.source).drop("seq") for feed in FEEDS}
    )
    events = deduplicate_events(outbox_events(sources.table("bonus_outbox")))
    event_payloads = events.selectExpr(
        "'outbox:' || event_type AS source", "landed_ts", "event_value AS payload"
    )
    payloads = feeds.unionByName(event_payloads)
    entries = payloads.select(
        "source",
        "landed_ts",
        F.explode(json_entries("payload")).alias("json_key", "value"),
    )
    return (
        entries.withColumn("schema", F.schema_of_variant("value"))
        .groupBy("source", "json_key", json_type(F.col("schema")).alias("json_type"))
        .agg(
            F.count("*").alias("payloads"),
            F.min("landed_ts").alias("first_landed_ts"),
            F.max("landed_ts").alias("last_landed_ts"),
        )
    )


def profile_freshness(sources: Sources) -> DataFrame:
    """Report landed rows, rows over one load interval late, and the high-water mark per source and landing date."""
    timestamps = {
        collection.source: filter_loadable_versions(
            sources.table(collection.source)
        ).selectExpr("landed_ts", "update_ts AS source_ts")
        for collection in COLLECTIONS
    }
    events = deduplicate_events(
        outbox_events(sources.table("bonus_outbox")).select(
            "event_id", "landed_ts", "event_ts"
        )
    )
    timestamps["bonus_outbox"] = events.selectExpr("landed_ts", "event_ts AS source_ts")
    records = filter_valid(
        DELIVERIES.typed(sources.spread(DELIVERIES.source), "landed_ts")
    )
    timestamps[DELIVERIES.source] = records.selectExpr(
        "landed_ts", "delivery_ts AS source_ts"
    )

    lag_seconds = seconds_between(F.col("source_ts"), F.col("landed_ts"))
    daily_stats = (
        labelled_union("source", timestamps)
        .groupBy("source", F.col("landed_ts").cast("date").alias("landed_date"))
        .agg(
            F.count("*").alias("landed_rows"),
            F.count_if(lag_seconds > LOADING_INTERVAL_MINUTES * 60).alias("late_rows"),
            F.max(lag_seconds).cast("double").alias("max_lag_seconds"),
            F.max("source_ts").alias("high_water"),
        )
    )
    return daily_stats.withColumn(
        "high_water",
        F.max("high_water").over(Window.partitionBy("source").orderBy("landed_date")),
    )


def find_missed_updates(sources: Sources) -> DataFrame:
    """Find late-arriving document rows that a cursor on `update_ts` would skip, excluding duplicates.

    `is_current` flags the most important ones: skipping them would leave their document stale.
    """
    columns = ("seq", "landed_ts", "object_id", "update_ts")
    versions = labelled_union(
        "collection",
        {
            collection.name: sources.table(collection.source).select(*columns)
            for collection in COLLECTIONS
        },
    )
    batches = versions.groupBy("landed_ts", "collection").agg(
        F.max("update_ts").alias("reached")
    )
    cursors = (
        SkewAwareWindow.of(batches, ["collection"], ["landed_ts"])
        .earlier_max("reached_before", F.col("reached"))
        .rows
    )
    cursors = cursors.withColumn(
        "cursor_ts", F.greatest("reached_before", timestamp_ntz_lit(LOAD_START_TS))
    )
    missed = lookup(versions, cursors, ["landed_ts", "collection"]).where(
        "update_ts IS NULL OR update_ts <= cursor_ts"
    )

    version_key = ["object_id", "update_ts", "collection"]
    document_key = ["object_id", "collection"]
    first_landings = versions.groupBy(*version_key).agg(
        F.min("landed_ts").alias("first_landed")
    )
    latest_versions = (
        filter_loadable_versions(versions)
        .groupBy(*document_key)
        .agg(F.max("update_ts").alias("current_ts"))
    )
    unseen = lookup(missed, first_landings, version_key, "left").where(
        "update_ts IS NULL OR landed_ts = first_landed"
    )
    return lookup(unseen, latest_versions, document_key, "left").selectExpr(
        "collection",
        "seq",
        "object_id",
        "update_ts",
        "cursor_ts",
        "(update_ts = current_ts) IS TRUE AS is_current",
    )
