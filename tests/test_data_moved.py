"""Tests for the shuffle and write volume of loads and audits. All keys and text values are synthetic."""

import random
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path
from typing import Any
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    courier,
    delivery,
    line,
    order,
    payment,
    restaurant,
    collect_sorted_rows,
    user,
    write_sources,
)
from tiffin.jobs.registry import Run
from tiffin.jobs.runner import rebuild, run_jobs
from tiffin.operators import dedup
from tiffin.operators.dedup import keep_last, deduplicate_locally
from tiffin.quality.drift import diff_snapshots
from tiffin.session import configure
from tiffin.sources.landed import Sources
from tiffin.warehouse import catalog, constraints, probes
from tiffin.warehouse.store import Warehouse

DIMENSION_SOURCES = {
    "restaurant_docs": [restaurant(1)],
    "user_docs": [user(1)],
    "courier_feed": [courier(1)],
}
ROWS = range(1, 201)
TEXT_BYTES = 4_000
TOTAL_TEXT_BYTES = len(ROWS) * TEXT_BYTES


def text(seed: int) -> str:
    """Return random text that the shuffle codec cannot compress, so shuffling all `ROWS` writes `TOTAL_TEXT_BYTES`."""
    return random.Random(seed).randbytes(TEXT_BYTES // 2).hex()


def collect_stage_metrics(
    warehouse: Warehouse, action: Callable[[], Any]
) -> tuple[list, Any]:
    """Run `action` and return the metrics of its Spark stages along with its result."""
    sc = warehouse.spark.sparkContext
    job_group = str(uuid4())
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stage_metrics = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    assert stage_metrics
    return stage_metrics, result


def measure_shuffle_bytes(
    warehouse: Warehouse, action: Callable[[], Any]
) -> tuple[int, Any]:
    """Run `action` and return its total shuffle write bytes along with its result."""
    stage_metrics, result = collect_stage_metrics(warehouse, action)
    return sum(stage.shuffleWriteBytes() for stage in stage_metrics), result


@pytest.fixture(scope="module")
def large_spark(spark):
    """Create a session that mimics large-table query plans, with many file splits and auto-broadcast disabled."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def warehouse(large_spark, tmp_path):
    return Warehouse(large_spark, str(tmp_path / "warehouse"))


@pytest.fixture
def make_sources(large_spark, tmp_path_factory):
    return lambda **tables: Sources(
        large_spark,
        write_sources(tmp_path_factory.mktemp("sources"), **DIMENSION_SOURCES | tables),
    )


def load(warehouse: Warehouse, sources: Sources, *jobs: str) -> int:
    return measure_shuffle_bytes(
        warehouse, lambda: run_jobs(warehouse, Run(sources, staged=False), jobs)
    )[0]


def test_diff_snapshots_shuffles_order_keys_once_per_side_and_detects_all_drift_types(
    warehouse, make_sources
):
    def build_sources(orders: list[dict], payments: list[dict]) -> Sources:
        return make_sources(
            restaurant_docs=[restaurant(1), restaurant(2, "r2", products=())],
            user_docs=[user(1), user(2, "u2")],
            order_docs=[order(n, text(n), "OPEN") for n in ROWS] + orders,
            bonus_outbox=[payment(n, text(n), line()) for n in ROWS] + payments,
        )

    order_keys = ["status", "user", "restaurant", "time", "amount", "product"]
    common_orders = [
        order(300 + n, order_key, "OPEN") for n, order_key in enumerate(order_keys)
    ]
    changed_orders = [
        order(401, "status", "COOKING"),
        order(402, "user", "OPEN", user="u2"),
        order(403, "restaurant", "OPEN", restaurant="r2"),
        order(404, "time", "OPEN", order_date=NOON - timedelta(days=1)),
        order(405, "new", "OPEN"),
    ]
    original_payments = [
        payment(301, "amount", line()),
        payment(302, "product", line()),
        payment(303, "gone", line()),
    ]
    changed_payments = [
        payment(301, "amount", line(cost=7)),
        payment(302, "product", line("p2")),
    ]
    rebuilt = Warehouse.scratch(warehouse.spark)
    rebuild(
        warehouse,
        build_sources([*common_orders, order(400, "gone", "OPEN")], original_payments),
    )
    rebuild(rebuilt, build_sources(common_orders + changed_orders, changed_payments))

    shuffle_bytes, diffs = measure_shuffle_bytes(
        warehouse,
        lambda: collect_sorted_rows(
            diff_snapshots(warehouse.snapshot(), rebuilt.snapshot())
        ),
    )
    assert [row[1:] for row in diffs] == [
        ("gone", "", "only_stored", None, None),
        ("new", "", "only_rebuilt", None, None),
        *(
            (order_key, "", "differs", None, None)
            for order_key in ("restaurant", "status", "time", "user")
        ),
        ("amount", "p1", "differs", 100, 7),
        ("gone", "p1", "only_stored", 100, None),
        ("product", "p1", "only_stored", 100, None),
        ("product", "p2", "only_rebuilt", None, 100),
    ]
    assert shuffle_bytes < 3 * TOTAL_TEXT_BYTES


def test_sales_load_shuffles_text_only_for_duplicates_and_writes_zstd_files(
    warehouse, make_sources
):
    payments = [payment(n, f"o{n}", line(product_name=text(n))) for n in ROWS]
    outbox = [*payments, payments[0], payment(300, "o2", line(cost=7))]
    sources = make_sources(
        order_docs=[order(n, f"o{n}") for n in ROWS], bonus_outbox=outbox
    )
    load(warehouse, sources, "dimensions")
    assert load(warehouse, sources, "sales") < TOTAL_TEXT_BYTES / 2
    assert collect_sorted_rows(
        warehouse.read(catalog.FCT_PRODUCT_SALES), "count(*)", "sum(total_sum)"
    ) == [(200, 19_907)]
    files = Path(warehouse.root).glob("dds/fct_product_sales/*/*/*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


@pytest.mark.parametrize("job", ["courier_fact", "courier_fact_upsert"])
def test_incremental_courier_fact_load_does_not_shuffle_new_deliveries(
    warehouse, make_sources, job
):
    first_batch = [delivery(0, "d0")]
    orders = [order(1, "o1")]
    load(
        warehouse,
        make_sources(order_docs=orders, delivery_feed=first_batch),
        "dimensions",
        "couriers",
        "deliveries",
        job,
    )
    second_batch = [*(delivery(n, text(n)) for n in ROWS), delivery(300, "d0", rate=1)]
    sources = make_sources(order_docs=orders, delivery_feed=first_batch + second_batch)
    load(warehouse, sources, "deliveries")
    assert load(warehouse, sources, job) < TOTAL_TEXT_BYTES / 2
    fact_df = warehouse.read(catalog.FCT_COURIER_DELIVERIES)
    assert collect_sorted_rows(
        fact_df, "count(*)", "count(DISTINCT id)", "sum(rate)"
    ) == [(201, 201, 1_001)]


def test_audit_shuffles_foreign_key_once_and_counts_orphans_per_constraint(
    warehouse, make_sources
):
    deliveries = [
        *(delivery(n, f"d{n}", text(n)) for n in ROWS),
        delivery(300, "again", text(1)),
    ]
    sources = make_sources(
        order_docs=[order(n, text(n)) for n in ROWS], delivery_feed=deliveries
    )
    load(warehouse, sources, "dimensions", "couriers", "deliveries")
    warehouse.transact(lambda tx: tx.truncate(catalog.DM_ORDERS))

    def collect_violations() -> list[tuple]:
        audit_df = constraints.violations(
            warehouse.snapshot(), [catalog.FCT_PRODUCT_SALES, catalog.DM_DELIVERIES]
        )
        return collect_sorted_rows(audit_df.where("violations > 0"))

    load(warehouse, make_sources(order_docs=[order(400, text(2))]), "orders")
    shuffle_bytes, violations = measure_shuffle_bytes(warehouse, collect_violations)
    table_name = catalog.DM_DELIVERIES.name
    assert violations == [
        (table_name, "FOREIGN KEY (order_id)", 201),
        (table_name, "FOREIGN KEY (order_key)", 200),
    ]
    assert shuffle_bytes < 1.5 * TOTAL_TEXT_BYTES


@pytest.mark.parametrize("repeats_fit", [True, False])
def test_staging_shuffles_only_duplicate_events_and_responses(
    warehouse, make_sources, monkeypatch, repeats_fit
):
    if not repeats_fit:
        monkeypatch.setattr(probes, "MAX_BROADCAST_IDS", 0)
    events = [payment(n, text(n)) for n in ROWS]
    responses = [delivery(n, f"d{n}", address=text(n)) for n in ROWS]
    jobs = "ingest_outbox", "ingest_deliveries"
    load(
        warehouse,
        make_sources(bonus_outbox=events[:1], delivery_feed=responses[:1]),
        *jobs,
    )

    duplicates = [
        event | {"landed_ts": NOON + timedelta(days=1)} for event in events[:2]
    ]
    resent = [delivery(301, "d1"), delivery(302, "d2")]
    shuffle_bytes = load(
        warehouse,
        make_sources(
            bonus_outbox=events + duplicates, delivery_feed=responses + resent
        ),
        *jobs,
    )
    assert collect_sorted_rows(warehouse.read(catalog.STG_EVENTS), "event_id") == [
        (n,) for n in ROWS
    ]
    staged_rows = collect_sorted_rows(
        warehouse.read(catalog.STG_DELIVERIES), "arrival", "seq"
    )
    assert staged_rows == [(1, 301), (2, 302), *((n, n) for n in ROWS[2:])]
    assert shuffle_bytes < (0.5 if repeats_fit else 2.5) * TOTAL_TEXT_BYTES


def test_resumed_batch_shuffles_only_already_staged_documents(warehouse, make_sources):
    open_orders = [order(n, f"o{n}", "OPEN") for n in ROWS]
    closed_orders = [order(1_000 + n, f"o{n}", note=text(n)) for n in ROWS]
    stale_order = order(2_000, "o2", "OPEN", update_ts=NOON)
    load(warehouse, make_sources(order_docs=open_orders[:1]), "ingest_orders")
    assert (
        load(
            warehouse,
            make_sources(order_docs=[*open_orders, *closed_orders, stale_order]),
            "ingest_orders",
        )
        < TOTAL_TEXT_BYTES / 2
    )
    assert collect_sorted_rows(
        warehouse.read(catalog.STG_ORDERS), "arrival", "seq"
    ) == [(n, 1_000 + n) for n in ROWS]


def test_local_dedup_preserves_latest_row_and_min_value_per_key_across_tasks_and_batches(
    spark,
):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    input_df = session.range(0, 200, numPartitions=3).selectExpr(
        "nullif(id % 5, 0) AS key", "id * 37 % 200 AS rank", "id"
    )
    deduplicated_df = deduplicate_locally(input_df, ["key"], ["rank"], least="id")
    assert deduplicated_df.count() < 50
    results = [
        collect_sorted_rows(
            keep_last(df, ["key"], ["rank"], low=F.min("id")).drop("id")
        )
        for df in (input_df, deduplicated_df)
    ]
    assert results[0] == results[1]


@pytest.mark.parametrize("stretch_bytes", [1, 30 * TEXT_BYTES])
def test_local_dedup_bounds_memory_and_preserves_latest_version_across_chunks(
    warehouse, monkeypatch, stretch_bytes
):
    monkeypatch.setattr(dedup, "STRETCH_BYTES", stretch_bytes, raising=False)
    session = configure(warehouse.spark.newSession())
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    versions = [
        (n // 4 % 40 or None, None if n % 9 == 0 else n * 37 % 11, n, 500 - n, text(n))
        for n in ROWS
    ]
    input_df = session.createDataFrame(
        versions, "key int, rank int, seq int, low int, note string"
    ).coalesce(1)
    deduplicated_df = deduplicate_locally(
        input_df, ["key"], ["rank", "seq"], least="low"
    )

    stage_metrics, deduplicated_rows = collect_stage_metrics(
        warehouse, deduplicated_df.collect
    )
    assert (
        max(stage.peakExecutionMemory() for stage in stage_metrics)
        < TOTAL_TEXT_BYTES / 2
    )
    assert len(deduplicated_rows) <= len({n // 4 for n in ROWS})
    latest_dfs = [
        keep_last(df, ["key"], ["rank", "seq"], lowest=F.min("low")).drop("low")
        for df in (input_df, deduplicated_df)
    ]
    assert collect_sorted_rows(latest_dfs[0]) == collect_sorted_rows(latest_dfs[1])


def test_most_unique_rows_skip_shuffle_when_duplicates_exceed_broadcast_limit(
    warehouse, make_sources, monkeypatch
):
    monkeypatch.setattr(probes, "MAX_BROADCAST_IDS", 8)
    events = [payment(n, text(n)) for n in ROWS]
    responses = [delivery(n, f"d{n}", address=text(n)) for n in ROWS]
    jobs = "ingest_outbox", "ingest_deliveries"
    load(
        warehouse,
        make_sources(bonus_outbox=events[:6], delivery_feed=responses[:6]),
        *jobs,
    )

    duplicates = [
        event | {"landed_ts": NOON + timedelta(days=1)} for event in events[:12]
    ]
    resent = [delivery(300 + n, f"d{n}") for n in ROWS[:12]]
    shuffle_bytes = load(
        warehouse,
        make_sources(
            bonus_outbox=events + duplicates, delivery_feed=responses + resent
        ),
        *jobs,
    )
    assert collect_sorted_rows(warehouse.read(catalog.STG_EVENTS), "event_id") == [
        (n,) for n in ROWS
    ]
    staged_rows = collect_sorted_rows(
        warehouse.read(catalog.STG_DELIVERIES), "arrival", "seq"
    )
    assert staged_rows == [
        *((n, 300 + n) for n in ROWS[:12]),
        *((n, n) for n in ROWS[12:]),
    ]
    assert shuffle_bytes < TOTAL_TEXT_BYTES / 2
