"""Test the tables that jobs write in addition to their query results. The invalid rows are synthetic."""

import json
from datetime import date, timedelta
from decimal import Decimal

from tests.support import (
    NOON,
    courier,
    delivery,
    create_df,
    line,
    order,
    payment,
    rank,
    restaurant,
    collect_sorted_rows,
    user,
)
from tiffin.entities.documents import COLLECTIONS, LOAD_START_TS
from tiffin.jobs import closing, staging
from tiffin.jobs.registry import Run
from tiffin.jobs.runner import run_jobs
from tiffin.operators.unions import labelled_union
from tiffin.quality.screening import validate_sources
from tiffin.warehouse import catalog


def test_validation_writes_accepted_rows_and_preserves_rejected_content(
    spark, make_sources, tmp_path
):
    invalid = delivery(2, "d2", rate=4.7)
    sources = make_sources(
        delivery_feed=[delivery(1, "d1"), invalid],
        user_docs=[user(1), user(2, "u2", login=None)],
    )
    [response, document] = collect_sorted_rows(
        validate_sources(sources, str(tmp_path)), "source", "row_id", "content"
    )
    assert response == ("delivery_feed", 2, invalid["payload"])
    assert (
        json.loads(document[2]).items()
        >= {"object_id": "u2", "name": "Kim", "login": None}.items()
    )
    for source, row in (("delivery_feed", delivery(1, "d1")), ("user_docs", user(1))):
        assert collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{source}/verdict=accepted"), *row
        ) == [tuple(row.values())]


def test_strict_load_writes_typed_rows_only_from_fully_valid_batches(
    warehouse, make_sources
):
    batches = [
        [("d1", 1), ("d1", 2), ("d2", 3)],
        [("d1", 4), ("d3", 4.5)],
        [("d2", "5")],
    ]
    responses = [
        delivery(
            10 * hour + index,
            key,
            rate=rate,
            sum="9.995",
            landed_ts=NOON + timedelta(hours=hour),
        )
        for hour, batch in enumerate(batches)
        for index, (key, rate) in enumerate(batch)
    ]
    run_jobs(
        warehouse, Run(make_sources(delivery_feed=responses)), ["strict_deliveries"]
    )
    stored = collect_sorted_rows(
        warehouse.read(catalog.STRICT_DELIVERIES),
        "delivery_key",
        "rate",
        "delivery_sum",
        "order_ts",
    )
    assert stored == [("d1", 2, 10, NOON), ("d2", 5, 10, NOON)]


def test_drain_documents_stages_latest_versions_and_advances_cursors(
    warehouse, make_sources
):
    orders = [
        order(1, "o1"),
        order(2, "o2"),
        order(3, "o1"),
        order(4, "o3", update_ts=None),
    ]
    warehouse.transact(
        staging.drain_documents,
        make_sources(order_docs=orders, user_docs=[user(7)]),
        limit=1,
    )
    snapshot = warehouse.snapshot()
    staged = {
        coll: collect_sorted_rows(snapshot.read(coll.staged), "object_id", "seq")
        for coll in COLLECTIONS
    }
    assert {
        coll.name: (rows, staging.document_cursor(coll).read(snapshot))
        for coll, rows in staged.items()
    } == {
        "orders": ([("o1", 3), ("o2", 2)], NOON + timedelta(seconds=3)),
        "restaurants": ([], LOAD_START_TS),
        "users": ([("u1", 7)], NOON + timedelta(seconds=7)),
    }


def test_each_load_quarantines_its_invalid_rows(warehouse, make_sources):
    menu_items = [
        {"_id": "p1", "name": "soup", "price": Decimal(price)} for price in (1, -1)
    ]
    sources = make_sources(
        bonus_ranks=[rank(1, threshold=-1)],
        bonus_users=[{"id": 2, "order_user_id": None}],
        courier_feed=[courier(3, payload="{"), courier(4, name=None)],
        delivery_feed=[delivery(5, None), delivery(6, "d1", sum="1,5")],
        restaurant_docs=[restaurant(7, "r2", None), restaurant(8, menu=menu_items)],
        user_docs=[user(9, name=None)],
        order_docs=[order(10, "o1", order_date=NOON.replace(year=2001))],
        bonus_outbox=[payment(11, "o1", line(paid=-1))],
    )
    run_jobs(warehouse, Run(sources))
    quarantined = labelled_union(
        "load",
        {
            load: warehouse.read(table)
            for load, table in catalog.QUARANTINE_TABLES.items()
        },
    )
    assert collect_sorted_rows(
        quarantined.where("content IS NOT NULL"), "row_id", "load", "position", "fault"
    ) == [
        (1, "ranks", 0, "out_of_range"),
        (2, "bonus_users", 0, "missing_field"),
        (3, "courier_feed", 0, "bad_json"),
        (4, "couriers", 0, "missing_field"),
        (5, "delivery_feed", 0, "missing_field"),
        (6, "deliveries", 0, "bad_value"),
        (7, "restaurants", 0, "missing_field"),
        (8, "menu_entries", 2, "out_of_range"),
        (9, "users", 0, "missing_field"),
        (10, "orders", 0, "out_of_range"),
        (11, "payments", 0, "out_of_range"),
    ]


def test_closed_period_is_not_paid_twice(spark, warehouse):
    def close_period(month: int, reward: int) -> int:
        schema = (
            "restaurant_key string, settlement_date date, restaurant_reward_sum int"
        )
        marts = create_df(
            spark, [("r1", date(2024, 1, 5), reward)], schema
        ), warehouse.read(catalog.COURIER_LEDGER)
        return warehouse.transact(closing.close_books, *marts, date(2024, month, 1))

    assert [
        close_period(3, 10),
        close_period(3, 50),
        close_period(2, 50),
        close_period(4, 50),
    ] == [1, 0, 0, 1]
    assert collect_sorted_rows(
        warehouse.read(catalog.PAYOUT_JOURNAL), "month(close_date)", "transfer_sum"
    ) == [(3, 10), (4, 40)]
