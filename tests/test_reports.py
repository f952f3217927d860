"""Test the payout reports and listings against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

from tests.support import (
    NOON,
    courier,
    delivery,
    create_df,
    line,
    order,
    payment,
    restaurant,
    collect_sorted_rows,
    user,
)
from tiffin.entities.current import Landed
from tiffin.reports import ledger, listings, settlement

DELIVERY_SCHEMA = """courier_key string, courier_name string, order_ts timestamp_ntz, rate int,
    delivery_sum decimal(14,2), tip_sum decimal(14,2)"""
PAY = (
    "orders_count",
    "rate_avg",
    "order_processing_fee",
    "courier_order_sum",
    "courier_reward_sum",
)


def test_settlement_uses_latest_line_per_product_for_closed_orders(make_sources):
    orders = [
        order(1, "o1"),
        order(2, "o2"),
        order(3, "o2", "CANCELLED"),
        order(4, "o3"),
        order(5, "o4", "closed"),
    ]
    sources = make_sources(
        restaurant_docs=[restaurant(1, name="Old Name"), restaurant(2)],
        user_docs=[user(1)],
        order_docs=orders,
        bonus_outbox=[
            payment(1, "o1", line("p1", 100, 10, 5), line("p2", 50, 0, 2)),
            payment(2, "o2", line("p1", 70)),
            payment(3, "o3", line("p1", 999)),
            payment(4, "o3", line("p1", 888), line("p1", 200, 20, 1)),
            payment(5, "o3", line("p1", 777), line("off the menu")),
            payment(6, "o4", line("p1", 60)),
        ],
    )
    assert collect_sorted_rows(settlement.daily_settlement(Landed(sources))) == [
        (
            "r1",
            NOON.date(),
            "Soup Hut",
            2,
            350,
            30,
            8,
            Decimal("87.5"),
            Decimal("232.5"),
        )
    ]


def test_ledger_payouts_at_each_grain(spark):
    trips = [
        (datetime(2024, 5, 3), 5, 1000, 100),
        (datetime(2024, 5, 20), 4, 3000, 0),
        (datetime(2024, 6, 2), 3, 500, 50),
    ]
    deliveries_df = create_df(
        spark, [("c1", "Alex", *trip) for trip in trips], DELIVERY_SCHEMA
    )
    june_row = (1, 3, 125, 100, 147.5)
    assert collect_sorted_rows(ledger.monthly_ledger(deliveries_df), *PAY) == [
        june_row,
        (2, 4.5, 1000, 320, 415),
    ]
    assert collect_sorted_rows(ledger.ledger_with_order_floor(deliveries_df), *PAY) == [
        june_row,
        (2, 4.5, 1000, 415, 510),
    ]
    per_trip_rows = [june_row, (1, 4, 750, 210, 210), (1, 5, 250, 200, 295)]
    assert (
        collect_sorted_rows(ledger.ledger_by_order_time(deliveries_df), *PAY)
        == per_trip_rows
    )


def test_payout_tier_uses_unrounded_average_rating(spark):
    ratings = [5] * 896 + [4] * 104
    deliveries_df = create_df(
        spark,
        [("c1", "Alex", NOON, rating, 10, None) for rating in ratings],
        DELIVERY_SCHEMA,
    )
    assert collect_sorted_rows(ledger.monthly_ledger(deliveries_df), *PAY) == [
        (1000, Decimal("4.90"), 2500, 800, 800)
    ]


def test_ledger_tolerates_out_of_range_rating(spark):
    deliveries_df = create_df(
        spark, [("c1", "Alex", NOON, 2**31 - 1, 100, 0)], DELIVERY_SCHEMA
    )
    assert collect_sorted_rows(ledger.monthly_ledger(deliveries_df), *PAY) == [
        (1, None, 25, 200, 200)
    ]


def test_delivery_listing_filters_are_optional_and_date_range_is_half_open(
    make_sources,
):
    start, end = date(2024, 5, 1), date(2024, 5, 2)
    responses = [
        delivery(1, "at end", delivery_ts=f"{end} 00:00:00"),
        delivery(2, "at start", delivery_ts=f"{start} 00:00:00"),
        delivery(3, "elsewhere", "o2", delivery_ts=f"{start} 12:00:00"),
    ]
    orders = [order(1, "o1"), order(2, "o2", restaurant="r2")]
    state = Landed(
        make_sources(
            order_docs=orders, courier_feed=[courier(1)], delivery_feed=responses
        )
    )

    def collect_listing(**filters) -> list[tuple]:
        return collect_sorted_rows(
            listings.deliveries(state, **filters), "list_position", "delivery_key"
        )

    assert collect_listing() == [(1, "at end"), (2, "at start"), (3, "elsewhere")]
    assert collect_listing(restaurant="r1", start=start, end=end) == [(1, "at start")]
