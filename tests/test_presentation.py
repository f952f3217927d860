"""Test the sort order and filtering of query results."""

from datetime import datetime

import pytest

from tests.support import (
    courier,
    delivery,
    order,
    restaurant,
    collect_sorted_rows,
    user,
    write_sources,
)
from tiffin.plans.marts.queries import courier_ledger
from tiffin.plans.scans.queries import list_deliveries


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("presentation"),
        restaurant_docs=[restaurant(1, "r1"), restaurant(2, "r2")],
        user_docs=[user(1)],
        order_docs=[
            order(1, "o1"),
            order(2, "o2", restaurant="r2"),
            order(3, "o3", restaurant="r2"),
        ],
        courier_feed=[courier(1, "c2"), courier(2, "c10"), courier(3, "c1")],
        delivery_feed=[
            delivery(1, "d4", "o1", "c2"),
            delivery(2, "d3", "o2", "c1"),
            delivery(3, "d2", "o1", "c10"),
            delivery(4, "d1", "o3", "c1", order_ts=datetime(2023, 12, 5)),
        ],
    )


def test_ledger_is_sorted_by_courier_then_month(spark, source_dir):
    ledger = courier_ledger(spark, source_dir).collect()
    courier_months = [
        (row.courier_key, row.settlement_year, row.settlement_month) for row in ledger
    ]
    assert courier_months == [
        ("c1", 2023, 12),
        ("c1", 2024, 2),
        ("c10", 2024, 2),
        ("c2", 2024, 2),
    ]


@pytest.mark.parametrize(
    "options, expected",
    [
        ({}, ["d3"]),
        ({"restaurant": "*"}, ["d2", "d3", "d4"]),
        ({"restaurant": "r2", "start": None}, ["d1", "d3"]),
    ],
    ids=["the busiest restaurant", "all restaurants", "an open range"],
)
def test_deliveries_are_sorted_by_id(spark, source_dir, options, expected):
    deliveries_df = list_deliveries(spark, source_dir, **options)
    assert collect_sorted_rows(deliveries_df, "list_position", "delivery_key") == list(
        enumerate(expected, 1)
    )
