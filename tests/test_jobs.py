"""Tests for load job output, cursor positions and resume behavior, using hand-computed expected values."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    to_multiset,
    courier,
    delivery,
    line,
    order,
    payment,
    rank,
    restaurant,
    collect_sorted_rows,
    run_sql,
    user,
)
from tiffin.entities.current import Landed
from tiffin.entities.documents import USERS
from tiffin.jobs import courier_fact, deliveries, orders, sales, staging
from tiffin.jobs.common import InvalidBatchError
from tiffin.jobs.registry import Run
from tiffin.jobs.runner import run_jobs
from tiffin.plans import all_queries, statements
from tiffin.plans.replay import run_jobs_twice
from tiffin.reports import ledger
from tiffin.sources.landed import Sources
from tiffin.warehouse import catalog, views
from tiffin.warehouse.store import Warehouse
from tiffin.warehouse.table import ConstraintViolation

DIMENSION_SOURCES = {
    "restaurant_docs": [restaurant(1)],
    "user_docs": [user(1)],
    "courier_feed": [courier(1)],
}


@pytest.fixture
def with_deliveries(make_sources):
    """Return a factory that builds a Landed with one known order and courier plus the given delivery responses."""
    return lambda *feed: Landed(
        make_sources(
            **DIMENSION_SOURCES, order_docs=[order(1, "o1")], delivery_feed=list(feed)
        )
    )


def test_single_row_rank_batches_are_staged_or_quarantined(warehouse, make_sources):
    ranks_df = make_sources(bonus_ranks=[rank(4), rank(2, percent=-1), rank(1)]).table(
        "bonus_ranks"
    )
    assert [
        warehouse.transact(staging.ingest_ranks, ranks_df, limit=1) for _ in range(4)
    ] == [1, 1, 1, 0]
    assert collect_sorted_rows(warehouse.read(catalog.STG_RANKS), "rank_id") == [
        (1,),
        (4,),
    ]
    assert collect_sorted_rows(
        warehouse.read(catalog.QUARANTINE_TABLES["ranks"]), "row_id", "fault"
    ) == [(2, "out_of_range")]


def test_limited_document_batch_includes_all_timestamp_ties(warehouse, make_sources):
    tied_docs = [
        user(seq, f"u{seq}", update_ts=NOON + timedelta(hours=1)) for seq in (2, 3, 4)
    ]
    later_doc = user(
        5, "u2", "Renamed", update_ts=NOON + timedelta(hours=1, microseconds=1)
    )
    documents_df = make_sources(
        user_docs=[user(1), *tied_docs, later_doc, user(6, "u6", update_ts=None)]
    ).table("user_docs")
    assert [
        warehouse.transact(staging.ingest_documents, USERS, documents_df, limit=2)
        for _ in range(3)
    ] == [4, 1, 0]
    assert warehouse.snapshot().version == 2
    staged_rows = collect_sorted_rows(
        warehouse.read(catalog.STG_USERS), "object_id", "seq", "arrival"
    )
    assert staged_rows == [("u1", 1, 1), ("u2", 5, 2), ("u3", 3, 3), ("u4", 4, 4)]


@pytest.mark.parametrize(
    ("source_cursors", "staged"), [(True, [(5,), (9,)]), (False, [(2,), (5,), (9,)])]
)
def test_only_landing_cursor_ingests_late_arriving_lower_id(
    warehouse, make_sources, source_cursors, staged
):
    late_ts = NOON + timedelta(days=2)
    events = [
        payment(5, "o1"),
        payment(2, "o1", landed_ts=late_ts),
        *[payment(9, "o1", landed_ts=late_ts)] * 2,
    ]
    sources = make_sources(bonus_outbox=events)
    for visible_sources in (sources.as_of(late_ts), sources):
        run_jobs(
            warehouse,
            Run(visible_sources, source_cursors=source_cursors),
            ["ingest_outbox"],
        )
    assert collect_sorted_rows(warehouse.read(catalog.STG_EVENTS), "event_id") == staged


def test_order_load_stops_at_missing_dimension_and_resumes(warehouse, make_sources):
    valid_orders = [
        order(seq, f"o{seq}", user="newcomer" if seq == 13 else "u1")
        for seq in range(11, 16)
    ]
    tables = {
        "restaurant_docs": [restaurant(1)],
        "order_docs": [order(10, "unsound", status=None), *valid_orders],
    }

    def run_load(*users: dict) -> tuple[list, int]:
        jobs = ["restaurants", "users", "orders_until_gap"]
        run_jobs(
            warehouse,
            Run(make_sources(**tables, user_docs=list(users)), staged=False),
            jobs,
        )
        return collect_sorted_rows(
            warehouse.read(catalog.DM_ORDERS), "arrival"
        ), orders.ARRIVAL_CURSOR.read(warehouse.snapshot())

    assert run_load(user(1)) == ([(11,), (12,)], 12)
    assert run_load(user(1), user(2, "newcomer")) == (
        [(11,), (12,), (13,), (14,), (15,)],
        15,
    )
    assert collect_sorted_rows(
        warehouse.read(catalog.QUARANTINE_TABLES["orders"]), "row_id", "fault"
    ) == [(10, "missing_field")]


def test_payment_is_dead_lettered_atomically_and_replayed_without_overwriting_newer_payment(
    warehouse, make_sources
):
    events = [
        payment(20, "nowhere", line("p1", 20)),
        payment(21, "o1", line("p1", 21)),
        payment(22, "nowhere", *[line("p1", 9 * 10**13)] * 2),
        payment(23, "o2", line("p1", 23), line("new dish", 23)),
        payment(24, "o2", line("p1", 24)),
        payment(25, "o1", line("p2", -25)),
        payment(26, "o1"),
        payment(27, "nowhere"),
    ]
    tables = DIMENSION_SOURCES | {
        "order_docs": [order(1, "o1"), order(2, "o2")],
        "bonus_outbox": events + events[3:6],
    }
    run_jobs(
        warehouse,
        Run(make_sources(**tables), source_cursors=True, staged=False),
        ["core"],
    )

    def collect_facts() -> list[tuple]:
        return collect_sorted_rows(
            views.sales(warehouse.snapshot()), "order_key", "product_key", "total_sum"
        )

    def collect_dead_letters() -> list[tuple]:
        return collect_sorted_rows(
            warehouse.read(catalog.DEAD_LETTERS),
            "event_id",
            "reason",
            "unknown_lines",
            "amount",
        )

    assert collect_facts() == [("o1", "p1", 21), ("o2", "p1", 24)]
    assert sales.PAYMENT_CURSOR.read(warehouse.snapshot()) == 26
    assert collect_dead_letters() == [
        (20, "unknown_order", 0, 20),
        (22, "unknown_order", 0, None),
        (23, "unknown_product", 1, 46),
        (27, "unknown_order", 0, 0),
    ]
    quarantined_rows = collect_sorted_rows(
        warehouse.read(catalog.QUARANTINE_TABLES["payments"]), "row_id", "content"
    )
    assert quarantined_rows == [(25, events[5]["event_value"])]

    new_menu = {
        "restaurant_docs": [restaurant(1), restaurant(2, products=["new dish"])]
    }
    run_jobs(
        warehouse,
        Run(make_sources(**tables | new_menu), staged=False),
        ["products", "dead_letters"],
    )
    assert collect_facts() == [
        ("o1", "p1", 21),
        ("o2", "new dish", 23),
        ("o2", "p1", 24),
    ]
    assert [row[0] for row in collect_dead_letters()] == [20, 22, 27]


def test_rows_stay_pending_until_all_missing_keys_resolve(warehouse, make_sources):
    tables = {
        "order_docs": [order(1, "o1"), order(2, "o2")],
        "bonus_outbox": [payment(1, "o1", line("p3"))],
    }

    def run_load(**new_rows: list[dict]) -> list[list[tuple]]:
        for name, rows in new_rows.items():
            tables[name] = tables.get(name, []) + rows
        run_jobs(warehouse, Run(make_sources(**tables), staged=False), ["core"])
        pending_tables = (catalog.PENDING_ORDERS, catalog.DEAD_LETTERS)
        return [
            collect_sorted_rows(warehouse.read(table), "order_key", "waits_for")
            for table in pending_tables
        ]

    assert run_load() == [[("o1", "r1"), ("o2", "r1")], [("o1", "o1")]]
    assert run_load(restaurant_docs=[restaurant(1)]) == [
        [("o1", "u1"), ("o2", "u1")],
        [("o1", "o1")],
    ]
    assert run_load(order_docs=[order(3, "o2", status=None)]) == [
        [("o1", "u1")],
        [("o1", "o1")],
    ]
    assert run_load(user_docs=[user(1)]) == [[], [("o1", "p3")]]
    assert run_load(restaurant_docs=[restaurant(2, products=["p3"])]) == [[], []]
    assert collect_sorted_rows(
        views.sales(warehouse.snapshot()), "order_key", "product_key"
    ) == [("o1", "p3")]


@pytest.mark.parametrize(
    ("job", "table", "query"),
    [
        ("product_history", catalog.PRODUCT_HISTORY, "product_price_history"),
        ("strict_deliveries", catalog.STRICT_BATCHES, "strict_load_rollback"),
    ],
)
def test_two_incremental_runs_match_full_load(spark, tangled_dir, job, table, query):
    warehouse = run_jobs_twice(Sources(spark, tangled_dir), date(2024, 3, 11), [job])
    expected = run_sql(tangled_dir, statements.body(all_queries()[query]))
    assert to_multiset(
        warehouse.read(table).select(*table.columns).toArrow()
    ) == to_multiset(expected)


def test_strict_load_fails_on_first_invalid_row_and_rolls_back(
    spark, tmp_path, make_sources
):
    warehouse = Warehouse(spark, str(tmp_path), strict=True)
    sources = make_sources(
        user_docs=[user(1), user(2, "u2", login=None), user(3, "u3", None)]
    )
    with pytest.raises(InvalidBatchError, match="seq 2 has the fault missing_field"):
        run_jobs(warehouse, Run(sources, staged=False), ["users"])
    assert (
        warehouse.read(catalog.DM_USERS).isEmpty()
        and not warehouse.snapshot().workflows
    )


def test_restaurant_reload_fails_when_referenced_by_products(warehouse, make_sources):
    context = Run(make_sources(**DIMENSION_SOURCES), staged=False)
    run_jobs(warehouse, context, ["reload_restaurants", "products"])
    with pytest.raises(ConstraintViolation, match="dm_products"):
        run_jobs(warehouse, context, ["reload_restaurants"])


def test_unknown_job_is_rejected_before_any_job_runs(warehouse, make_sources):
    with pytest.raises(ValueError, match="typo"):
        run_jobs(warehouse, Run(make_sources()), ["staging", "typo"])
    assert warehouse.snapshot().version == 0


def test_daily_window_spans_midnight_to_midnight_inclusive(warehouse, with_deliveries):
    start = datetime(2024, 5, 8)
    end = datetime(2024, 5, 9)
    one_second = timedelta(seconds=1)
    timestamps = {
        "before": start - one_second,
        "first": start,
        "last": end,
        "after": end + one_second,
    }
    old_rows = [
        delivery(seq, key, order_ts=ts)
        for seq, (key, ts) in enumerate(timestamps.items())
    ]
    warehouse.transact(
        courier_fact.upsert_deliveries, with_deliveries(*old_rows).known_deliveries()
    )

    timestamps = {"before": start, "last": end, "after": end + one_second}
    new_rows = [
        delivery(seq, key, order_ts=ts, rate=1)
        for seq, (key, ts) in enumerate(timestamps.items())
    ]
    warehouse.transact(
        courier_fact.replace_window,
        with_deliveries(*new_rows).known_deliveries(),
        end.date(),
    )
    fact_rows = collect_sorted_rows(
        warehouse.read(catalog.FCT_COURIER_DELIVERIES), "delivery_key", "rate"
    )
    assert fact_rows == [("after", 5), ("before", 1), ("before", 5), ("last", 1)]
    warehouse.transact(courier_fact.report_held_twice)
    assert collect_sorted_rows(
        warehouse.read(catalog.DUPLICATE_DELIVERIES), "delivery_key"
    ) == [("before",)]


def test_interrupted_backfill_resumes_without_duplicates(
    warehouse, with_deliveries, monkeypatch
):
    state = with_deliveries(
        *(
            delivery(day, f"d{day}", order_ts=datetime(2024, 5, day))
            for day in range(1, 8)
        )
    )
    backfill_args = (
        warehouse,
        state.sources.table("delivery_feed"),
        state,
        date(2024, 5, 2),
        date(2024, 5, 6),
        2,
    )
    original_replace_where = courier_fact.replace_where
    calls = []

    def fail_on_second_call(*args):
        calls.append(original_replace_where(*args))
        if len(calls) == 2:
            raise InterruptedError
        return calls[-1]

    monkeypatch.setattr(courier_fact, "replace_where", fail_on_second_call)
    with pytest.raises(InterruptedError):
        courier_fact.backfill(*backfill_args)
    courier_fact.backfill(*backfill_args)
    assert (courier_fact.backfill(*backfill_args), len(calls)) == (0, 4)
    assert collect_sorted_rows(
        warehouse.read(catalog.FCT_COURIER_DELIVERIES), "day(order_ts)"
    ) == [(day,) for day in range(1, 7)]


def test_reassigned_delivery_is_paid_once_to_new_courier(warehouse, make_sources):
    def run_load(couriers: list[dict], responses: list[dict]) -> list[tuple]:
        tables = DIMENSION_SOURCES | {
            "order_docs": [order(1, "o1")],
            "courier_feed": couriers,
            "delivery_feed": responses,
        }
        sources = make_sources(**tables)
        run_jobs(warehouse, Run(sources, staged=False), ["couriers"])
        warehouse.transact(
            deliveries.load_deliveries, Landed(sources), Landed(sources).known_orders()
        )
        run_jobs(
            warehouse,
            Run(sources),
            ["courier_fact", "orders_delivered_twice", "ledger"],
        )
        return collect_sorted_rows(
            warehouse.read(catalog.COURIER_LEDGER), "courier_key", "orders_count"
        )

    responses = [delivery(1, "d1"), delivery(2, "d2", courier_id="c2")]
    assert run_load([courier(1)], responses) == [("c1", 1)]
    assert collect_sorted_rows(
        warehouse.read(catalog.UNMATCHED_DELIVERIES), "delivery_key"
    ) == [("d2",)]
    assert run_load(
        [courier(1), courier(2, "c2")], [*responses, delivery(3, "d1", courier_id="c2")]
    ) == [("c2", 2)]
    assert warehouse.read(catalog.UNMATCHED_DELIVERIES).isEmpty()
    assert (
        warehouse.read(catalog.DUPLICATE_DELIVERY_ORDERS)
        .agg(F.sum("occurrences"))
        .first()[0]
        == 2
    )


def test_withdrawn_delivery_is_excluded_from_ledger_until_reloaded(
    spark, warehouse, make_sources
):
    tables = DIMENSION_SOURCES | {"order_docs": [order(1, "o1")], "delivery_feed": []}

    def run_load(**new_rows: list[dict]) -> tuple[list, list]:
        tables.update({name: tables[name] + rows for name, rows in new_rows.items()})
        state = Landed(make_sources(**tables))
        run_jobs(
            warehouse,
            Run(state.sources, staged=False),
            ["dimensions", "courier_layer", "ledger"],
        )
        ledger_rows = collect_sorted_rows(
            warehouse.read(catalog.COURIER_LEDGER), *ledger.LEDGER_COLUMNS
        )
        assert ledger_rows == collect_sorted_rows(
            ledger.monthly_ledger(state.known_deliveries()), *ledger.LEDGER_COLUMNS
        )
        return [(row[0], row[-1]) for row in ledger_rows], collect_sorted_rows(
            ledger.find_excluded_deliveries(state), "delivery_key", "reason"
        )

    assert run_load(
        delivery_feed=[delivery(1, "moved"), delivery(2, "garbled", tip_sum=20)]
    ) == ([("c1", 219)], [])
    corrections = [
        delivery(3, "moved", courier_id="c2"),
        delivery(4, "garbled", rate="five"),
    ]
    assert run_load(delivery_feed=corrections) == (
        [],
        [("garbled", "bad_value"), ("moved", "unknown_courier")],
    )
    stored_rows = collect_sorted_rows(
        views.deliveries(warehouse.snapshot()),
        "delivery_key",
        "courier_key",
        "rate",
        "withdrawn",
    )
    assert stored_rows == [("garbled", "c1", 5, True), ("moved", "c1", 5, True)]
    reload_result = run_load(
        courier_feed=[courier(2, "c2")], delivery_feed=[delivery(5, "garbled", rate=1)]
    )
    assert reload_result == ([("c1", 100), ("c2", 200)], [])


@pytest.mark.parametrize("source_cursors", [True, False])
def test_interrupted_batched_run_resumes_and_matches_full_load(
    warehouse, make_sources, monkeypatch, source_cursors
):
    documents = [
        user(seq, f"u{seq % 3}", update_ts=NOON + timedelta(hours=seq * 3 % 7))
        for seq in range(7)
    ]
    sources = make_sources(user_docs=documents)
    reference_warehouse = Warehouse.scratch(warehouse.spark)
    context = Run(sources, source_cursors=source_cursors, batch_rows=3)
    original_stage = staging.stage_documents
    batch_sizes = []

    def fail_on_second_call(tx, collection, batch_df):
        batch_sizes.append(batch_df.count())
        original_stage(tx, collection, batch_df)
        if len(batch_sizes) == 2:
            raise InterruptedError

    run_jobs(reference_warehouse, Run(sources), ["ingest_users"])
    monkeypatch.setattr(staging, "stage_documents", fail_on_second_call)
    with pytest.raises(InterruptedError):
        run_jobs(warehouse, context, ["ingest_users", "users"])
    assert warehouse.read(catalog.DM_USERS).isEmpty()
    assert (run_jobs(warehouse.reopened(), context, ["ingest_users"]), batch_sizes) == (
        {"ingest_users": 4},
        [3, 3, 3, 1],
    )
    columns = ["object_id", "object_value", "seq", *["arrival"] * source_cursors]
    assert collect_sorted_rows(
        warehouse.read(catalog.STG_USERS), *columns
    ) == collect_sorted_rows(reference_warehouse.read(catalog.STG_USERS), *columns)
