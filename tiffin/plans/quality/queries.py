"""Validate and profile the raw sources."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators.scratch import scratch_folder
from tiffin.plans.replay import read_landed
from tiffin.quality import profiles, rules
from tiffin.quality.screening import validate_sources
from tiffin.sources.landed import Sources


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the raw rows with a missing value in each required field.

    Returns one row per source and field, including zero counts, with the first failing row as a sample.
    """
    return rules.count_missing_values(Sources(spark, source_dir))


def check_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the raw values outside each declared range, and report the observed minimum and maximum.

    Prices, quantities, sums and bonus terms must be non-negative, and an order's year must be in the calendar range.
    """
    return rules.count_range_violations(Sources(spark, source_dir))


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the values that would violate the warehouse's unique keys, so that none is dropped silently.

    Covers orders delivered twice, products on two menu entries, users with two accounts, and duplicate payments for
    the same order and product.
    """
    state = read_landed(spark, source_dir)
    return rules.find_key_collisions(state, state.sources.table("bonus_users"))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find foreign keys that reference missing restaurants, users, orders, products or couriers.

    Returns one row per relation and missing id, with the number of valid rows that reference it.
    """
    return rules.find_orphan_keys(read_landed(spark, source_dir))


def quarantine_bad_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split every source into accepted and quarantined rows, and return the quarantined rows with their errors.

    Unlike the loads, this also validates superseded versions and records. See `tiffin.entities.faults` for the errors.
    """
    return validate_sources(
        Sources(spark, source_dir), scratch_folder(spark, "screened").path
    ).drop("content")


def payload_key_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the keys and value types in the JSON payloads, including when each was first and last seen.

    A new row is an early sign of schema drift: a source has added a key or changed a type.
    """
    return profiles.profile_schema_drift(Sources(spark, source_dir))


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the landed volume, late arrivals and high-water mark per source and day.

    A row is late if it landed more than one load interval after its event time.
    """
    return profiles.profile_freshness(Sources(spark, source_dir))


def cursor_missed_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find late-arriving document changes that are missed because the cursor has passed their update timestamp.

    `is_current` flags those that would leave their order, restaurant or user permanently stale.
    """
    return profiles.find_missed_updates(Sources(spark, source_dir))
