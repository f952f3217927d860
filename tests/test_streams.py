"""Test streaming guarantees: idempotent redelivery, bounded micro-batches and recovery after a restart."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta

import pytest

from tests.support import (
    NOON,
    courier,
    delivery,
    append_daily_partitions,
    order,
    restaurant,
    collect_sorted_rows,
    user,
)
from tiffin.entities.current import Landed
from tiffin.jobs.registry import Run
from tiffin.jobs.runner import run_jobs
from tiffin.plans.streams import queries
from tiffin.sources.landed import Sources
from tiffin.streaming import loads, marts
from tiffin.streaming.registry import STREAMS
from tiffin.streaming.runner import Stream
from tiffin.warehouse import catalog
from tiffin.warehouse.store import Warehouse

PREREQUISITE_JOBS = {
    "delivery_dimension": ["dimensions", "couriers"],
    "product_sales": ["dimensions"],
}
AGGREGATING_STREAMS = {
    "settlement_mart": (catalog.SETTLEMENT_REPORT, queries.stream_settlement_report),
    "ledger_mart": (catalog.COURIER_LEDGER, queries.stream_courier_ledger),
    "ingest_monitor": (catalog.INGEST_WINDOWS, queries.stream_ingest_monitor),
    "payment_delivery_match": (
        catalog.PAYMENT_MATCHES,
        queries.stream_payment_delivery_match,
    ),
}


def run_stream_to_completion(
    stream: Stream,
    warehouse: Warehouse,
    sources: Sources,
    files_per_batch: int | None = None,
) -> int:
    """Run a stream over all available input and return the warehouse's latest commit version."""
    inputs = {name: sources.watch(name, files_per_batch) for name in stream.sources}
    stream.start(warehouse, inputs).awaitTermination()
    return warehouse.snapshot().version


@pytest.fixture(scope="module")
def piecemeal(spark, tangled_dir, tmp_path_factory):
    """Run each aggregating or joining stream over three out-of-order micro-batches and yield warehouse futures by name."""
    source_dir = str(tmp_path_factory.mktemp("pieces"))
    for table in ("order_docs", "bonus_outbox", "delivery_feed"):
        Sources(spark, tangled_dir).table(table).repartition(3).write.parquet(
            f"{source_dir}/{table}.parquet"
        )

    def run_stream(name: str) -> Warehouse:
        warehouse = Warehouse.scratch(spark)
        stream = STREAMS[name](Landed(Sources(spark, tangled_dir)))
        assert (
            run_stream_to_completion(
                stream, warehouse, Sources(spark, source_dir), files_per_batch=1
            )
            == 3
        )
        return warehouse

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_stream, name) for name in AGGREGATING_STREAMS}


@pytest.fixture(scope="module")
def commit_numbers(spark, tangled_dir):
    """Yield a future per stream with the commit versions before a run, after it, and after a replay with no checkpoint."""

    def run_and_replay(name: str) -> tuple[int, int, int]:
        warehouse = Warehouse.scratch(spark)
        sources = Sources(spark, tangled_dir)
        run_jobs(warehouse, Run(sources, staged=False), PREREQUISITE_JOBS.get(name, []))
        stream = STREAMS[name](Landed(sources))
        before = warehouse.snapshot().version
        after = run_stream_to_completion(stream, warehouse, sources)
        return (
            before,
            after,
            run_stream_to_completion(
                replace(stream, name="forgetful"), warehouse, sources
            ),
        )

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_and_replay, name) for name in STREAMS}


@pytest.mark.parametrize("name", STREAMS)
def test_batch_redelivery_is_idempotent(commit_numbers, name):
    before, after, after_redelivery = commit_numbers[name].result()
    assert before < after == after_redelivery


def test_surrogate_ids_are_stable_across_batches_and_restarts(
    spark, warehouse, tmp_path
):
    def append_user(day: int, seq: int, key: str, name: str | None) -> None:
        append_daily_partitions(
            tmp_path,
            "user_docs",
            [user(seq, key, name, landed_ts=NOON + timedelta(days=day))],
        )

    append_user(1, 5, "u1", "second")
    append_user(2, 6, "u2", None)
    assert (
        run_stream_to_completion(
            loads.user_dimension(),
            warehouse,
            Sources(spark, str(tmp_path)),
            files_per_batch=1,
        )
        == 2
    )
    [(first_id,)] = collect_sorted_rows(warehouse.read(catalog.DM_USERS), "id")

    append_user(3, 2, "u1", "first")
    append_user(4, 7, "u2", "named at last")
    assert (
        run_stream_to_completion(
            loads.user_dimension(), warehouse, Sources(spark, str(tmp_path))
        )
        == 3
    )
    users = collect_sorted_rows(
        warehouse.read(catalog.DM_USERS), "user_name", f"sign(id - {first_id})"
    )
    assert users == [("first", 0), ("named at last", 1)]
    assert collect_sorted_rows(
        warehouse.read(catalog.QUARANTINE_TABLES["users"]), "row_id"
    ) == [(6,)]


def test_stopped_stream_resumes_from_next_batch(spark, warehouse, tmp_path):
    append_daily_partitions(
        tmp_path,
        "order_docs",
        [order(day, f"o{day}", landed_ts=NOON + timedelta(day)) for day in range(3)],
    )
    sources = Sources(spark, str(tmp_path))
    stream = loads.latest_orders()
    stream.run_batches(
        warehouse, {"order_docs": sources.watch("order_docs", files_per_batch=1)}, 1
    )
    assert warehouse.read(catalog.LIVE_ORDERS).count() == 1
    assert (
        run_stream_to_completion(stream, warehouse, sources, files_per_batch=1)
        == warehouse.read(catalog.LIVE_ORDERS).count()
        == 3
    )


def test_late_arriving_courier_is_paid_for_earlier_deliveries_after_restart(
    spark, warehouse, make_sources, tmp_path
):
    def run_ledger_stream(*couriers: dict) -> list[tuple]:
        dimensions = {
            "restaurant_docs": [restaurant(1)],
            "user_docs": [user(1)],
            "courier_feed": list(couriers),
        }
        static_state = Landed(make_sources(order_docs=[order(1, "o1")], **dimensions))
        run_stream_to_completion(
            marts.ledger_mart(static_state), warehouse, Sources(spark, str(tmp_path))
        )
        return collect_sorted_rows(
            warehouse.read(catalog.COURIER_LEDGER), "courier_key", "orders_count"
        )

    append_daily_partitions(
        tmp_path,
        "delivery_feed",
        [delivery(1, "d1"), delivery(2, "d2", courier_id="c2")],
    )
    assert run_ledger_stream(courier(1)) == [("c1", 1)]
    append_daily_partitions(
        tmp_path,
        "delivery_feed",
        [delivery(3, "d3", landed_ts=NOON + timedelta(days=1))],
    )
    assert run_ledger_stream(courier(1), courier(2, "c2")) == [("c1", 2), ("c2", 1)]
