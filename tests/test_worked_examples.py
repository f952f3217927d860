"""Test reports and checks on small datasets covering ties and boundary cases. Expected rows are calculated by hand."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import NamedTuple

import pytest

from tests.support import (
    NOON,
    courier,
    delivery,
    line,
    order,
    payment,
    rank,
    restaurant,
    collect_sorted_rows,
    user,
    write_sources,
)
from tiffin.functions.times import OPEN_END_TS
from tiffin.plans import all_queries

DIMENSION_SOURCES = {
    "restaurant_docs": [restaurant(1)],
    "user_docs": [user(1)],
    "courier_feed": [courier(1)],
}
DAY, LATE = NOON.date(), datetime(2024, 3, 1)
DECEMBER = datetime(2023, 12, 31, 23, 59, 59)
JANUARY = datetime(2024, 1, 1)


class Example(NamedTuple):
    """Input tables, merged over `DIMENSION_SOURCES`, and the sorted rows expected after filtering by `where`."""

    tables: dict[str, list[dict]]
    expected: list[tuple]
    where: str = "true"


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def menu(**prices: int | None) -> list[dict]:
    return [
        {"_id": key, "name": "soup", "price": price and Decimal(price)}
        for key, price in prices.items()
    ]


def response(seq: int, payload: str | None) -> dict:
    return courier(seq) | {"payload": payload}


def early(*rows: dict) -> list[dict]:
    return [row | {"landed_ts": DECEMBER} for row in rows]


EXAMPLES = {
    "check_not_null": Example(
        {
            "order_docs": [
                order(4, "o1", ""),
                order(7, "o2") | {"restaurant": None},
                order(9, "o3", restaurant=None),
            ],
            "courier_feed": [
                response(1, '{"_id": 5, "name": ""}'),
                response(2, '{"_id": "c"}'),
                response(3, "[]"),
            ],
        },
        [("courier_feed", "name", 2, 1, 2), ("order_docs", "restaurant.id", 3, 2, 7)],
        "violations > 0 OR first_row IS NOT NULL",
    ),
    "check_ranges": Example(
        {
            "restaurant_docs": [restaurant(1, menu=menu(p1=0, p2=-1, p3=None))],
            "order_docs": [
                order(year, "o1", order_date=datetime(year, 1, 1))
                for year in (2019, 2020, 2499, 2500)
            ],
            "delivery_feed": [
                delivery(1, "d1", sum=-0.004),
                delivery(2, "d1", sum="-0.005"),
                delivery(3, "d1", sum="x"),
            ],
            "bonus_ranks": [rank(1, percent=-2)],
        },
        [
            ("delivery.sum", 2, 1, Decimal("-0.01"), 0),
            ("menu.price", 2, 1, -1, 0),
            ("order.year", 4, 2, 2019, 2500),
            ("rank.bonus_percent", 1, 1, -2, -2),
            ("rank.min_payment_threshold", 1, 0, 0, 0),
        ],
        "values_checked > 0",
    ),
    "check_unique_keys": Example(
        {
            "restaurant_docs": [
                restaurant(1, products=["p2", "p2"]),
                restaurant(2, products=["p1", "p1", "p2"]),
            ],
            "delivery_feed": [
                delivery(1, "d1"),
                delivery(2, "d1"),
                delivery(3, "d2"),
                delivery(4, "d3", rate=None),
            ],
            "bonus_users": [
                {"id": n, "order_user_id": key}
                for n, key in enumerate(["u1", "u1", "U1", None, None])
            ],
            "bonus_outbox": [
                *[payment(1, "o1", line("p1"), line("p2"))] * 2,
                payment(2, "o1", line("p1")),
            ],
        },
        [
            ("bonus_user", "u1", "", 2),
            ("delivery_order", "o1", "", 2),
            ("order_product", "o1", "p1", 2),
            ("product", "p1", "", 2),
        ],
    ),
    "check_foreign_keys": Example(
        {
            "order_docs": [
                order(1, "o1"),
                order(2, "o2", restaurant="R1", user="u1 "),
                order(3, "o3", None, user="u9"),
            ],
            "bonus_outbox": [payment(1, "o2", line("p9"), line("p9"))] * 2,
            "delivery_feed": [
                delivery(1, "d1", "o3", "c9"),
                delivery(2, "d2", "gone"),
                delivery(3, "d2"),
            ],
        },
        [
            ("delivery_courier", "c9", 1),
            ("delivery_order", "o3", 1),
            ("line_product", "p9", 2),
            ("order_restaurant", "R1", 1),
            ("order_user", "u1 ", 1),
            ("payment_order", "o2", 1),
        ],
    ),
    "quarantine_bad_rows": Example(
        {
            "order_docs": [
                order(1, "o1", order_date=datetime(2019, 1, 1)),
                order(2, "o1", None, update_ts=None),
            ],
            "restaurant_docs": [restaurant(1, menu=menu(p1=-1))],
            "bonus_outbox": [payment(1, "nowhere", line(cost=-1), line(quantity=1.5))]
            * 2,
            "delivery_feed": [
                delivery(1, "d1", rate=4.7, address=None),
                response(2, None),
                delivery(3, "d3", "gone"),
            ],
        },
        [
            ("bonus_outbox", 1, at(60), "bad_value"),
            ("delivery_feed", 1, at(60), "missing_field"),
            ("delivery_feed", 2, at(120), "bad_json"),
            ("order_docs", 1, at(60), "out_of_range"),
        ],
    ),
    "payload_key_drift": Example(
        {
            "courier_feed": [
                response(1, '{"a": 1, "a": "1"}'),
                response(2, '{"\\u0061": "", "A": null}'),
                response(3, "[]"),
            ],
        },
        [
            ("couriers", "A", "null", 1, at(120), at(120)),
            ("couriers", "a", "string", 2, at(60), at(120)),
        ],
    ),
    "source_freshness": Example(
        {
            "user_docs": [
                user(1, update_ts=NOON, landed_ts=at(900)),
                user(2, update_ts=NOON, landed_ts=at(900.5)),
                user(3, update_ts=at(-100), landed_ts=at(86_400)),
            ]
        },
        [
            ("user_docs", DAY, 2, 1, 900.5, NOON),
            ("user_docs", DAY + timedelta(1), 1, 1, 86_500, NOON),
        ],
        "source = 'user_docs'",
    ),
    "cursor_missed_updates": Example(
        {
            "user_docs": [
                user(1, "first", update_ts=at(9), landed_ts=NOON),
                user(2, "lands with it", update_ts=at(5), landed_ts=NOON),
                user(3, "first", update_ts=at(9)),
                user(4, "ties", update_ts=at(9)),
                user(5, "first", update_ts=None),
            ]
        },
        [
            ("users", 4, "ties", at(9), at(9), True),
            ("users", 5, "first", None, at(9), False),
        ],
    ),
    "restaurant_history": Example(
        {
            "restaurant_docs": [
                restaurant(1, name="A"),
                restaurant(5, name="loses the tie"),
                restaurant(6, name="A", update_ts=at(5)),
                restaurant(7, name=None),
                restaurant(8, name="a", update_ts=at(2.5), landed_ts=LATE),
            ]
        },
        [
            ("r1", 1, "A", at(1), at(2.5), False),
            ("r1", 2, "a", at(2.5), at(5), False),
            ("r1", 3, "A", at(5), OPEN_END_TS, True),
        ],
    ),
    "product_price_history": Example(
        {
            "restaurant_docs": [
                restaurant(1, menu=menu(p1=10)),
                restaurant(2, menu=menu(p1=-1) + menu(p1=10) + menu(p1=99)),
                restaurant(3, menu=None),
                restaurant(4, menu=menu(p1=10)),
                restaurant(5, menu=menu(p1=11)),
            ]
        },
        [
            ("r1", "p1", at(1), at(3), "soup", 10),
            ("r1", "p1", at(4), at(5), "soup", 10),
            ("r1", "p1", at(5), OPEN_END_TS, "soup", 11),
        ],
    ),
    "settlement_corrections": Example(
        {
            "restaurant_docs": [
                restaurant(1),
                restaurant(2, name="Renamed", landed_ts=LATE),
            ],
            "order_docs": [
                *(
                    order(day, f"o{day}", order_date=datetime(2024, 2, day))
                    for day in range(1, 5)
                ),
                order(5, "o1", order_date=LATE, landed_ts=LATE),
            ],
            "bonus_outbox": [
                *(payment(day, f"o{day}", line()) for day in range(1, 4)),
                payment(4, "o4", line(cost=40), landed_ts=LATE),
                payment(5, "o2", line(paid=5), landed_ts=LATE),
            ],
        },
        [
            ("r1", date(2024, 2, 1), "removed", 1, None, 75, None, -75),
            ("r1", date(2024, 2, 2), "changed", 1, 1, 75, 70, -5),
            ("r1", date(2024, 2, 4), "added", None, 1, None, 30, 30),
        ],
    ),
    "ledger_restatement": Example(
        {
            "order_docs": [order(1, "o1")],
            "delivery_feed": [
                delivery(1, "d1", order_ts=JANUARY, rate=2),
                delivery(2, "d1", order_ts=JANUARY, rate=3, landed_ts=LATE),
                delivery(3, "d2"),
                delivery(4, "d2", order_ts=LATE, landed_ts=LATE),
                delivery(5, "d3", order_ts=DECEMBER),
            ],
        },
        [
            ("c1", 2024, 1, 1, 1, 2, 3, 100, 100, 0),
            ("c1", 2024, 2, 1, None, 5, None, 200, None, -200),
        ],
    ),
    "top_products_by_restaurant": Example(
        {
            "restaurant_docs": [restaurant(1, products="abcdeZ")],
            "order_docs": [order(1, "o1"), order(2, "o2"), order(3, "o3", "CANCELLED")],
            "bonus_outbox": [
                payment(
                    1,
                    "o1",
                    line("a", 5),
                    line("Z", 5),
                    line("b", 4),
                    line("c", 0),
                    line("d", 0),
                    line("e", 0),
                ),
                payment(2, "o2", line("b", 4, quantity=3)),
                payment(3, "o3", line("e", 99)),
            ],
        },
        [
            ("r1", date(2024, 2, 1), *entry)
            for entry in [
                (1, "b", 8, 4, 2),
                (2, "Z", 5, 1, 1),
                (3, "a", 5, 1, 1),
                (4, "c", 0, 1, 1),
                (5, "d", 0, 1, 1),
            ]
        ],
    ),
    "products_bought_together": Example(
        {
            "restaurant_docs": [restaurant(1, products="abZ")],
            "order_docs": [
                order(1, "o1"),
                order(2, "o2"),
                order(3, "o3"),
                order(4, "o4", "CANCELLED"),
            ],
            "bonus_outbox": [
                payment(1, "o1", line("a"), line("Z"), line("a")),
                payment(2, "o2", line("a"), line("b")),
                payment(3, "o2", line("b", quantity=0)),
                payment(4, "o3", line("b")),
                payment(5, "o4", line("a"), line("b")),
            ],
        },
        [("r1", "Z", "a", 1, 1, 2, 3, 1.5)],
    ),
    "sales_price_as_of": Example(
        {
            "restaurant_docs": [
                restaurant(1, menu=menu(p1=7, p2=7)),
                restaurant(2, menu=menu(p1=8)),
                restaurant(3, menu=menu(p1=9), update_ts=at(2)),
                restaurant(4, "another", menu=menu(p2=7)),
            ],
            "order_docs": [
                order(1, "o1"),
                order(2, "o2", order_date=at(1.999999)),
                order(3, "o3", order_date=at(2)),
            ],
            "bonus_outbox": [
                *(payment(n, f"o{n}", line("p1", 8, quantity=2)) for n in (1, 2, 3)),
                payment(4, "o3", line("p2", 7)),
            ],
        },
        [
            ("o1", "p1", "r1", 2, 8, None, None),
            ("o2", "p1", "r1", 2, 8, 7, 2),
            ("o3", "p1", "r1", 2, 8, 9, -2),
            ("o3", "p2", "r1", 1, 7, None, None),
        ],
    ),
    "reconcile_order_amounts": Example(
        {
            "order_docs": [
                order(n, f"o{n}", cost=Decimal("10.005") if n > 1 else None)
                for n in range(1, 8)
            ],
            "bonus_outbox": [
                payment(n, f"o{n}", line("p1", 10), line("p2", "0.005" if n > 3 else 1))
                for n in range(3, 8)
            ],
            "delivery_feed": [
                delivery(seq, f"d{seq}", key, sum=amount)
                for seq, (key, amount) in enumerate(
                    [("o5", 4), ("o5", 6), ("o6", 10), ("o7", "10.01")]
                )
            ],
        },
        [
            ("o1", None, None, 0, None, "no_cost"),
            ("o2", Decimal("10.005"), None, 0, None, "no_payment"),
            ("o3", Decimal("10.005"), 11, 0, None, "payment_differs"),
            ("o4", Decimal("10.005"), Decimal("10.005"), 0, None, "no_delivery"),
            ("o5", Decimal("10.005"), Decimal("10.005"), 2, 10, "several_deliveries"),
            ("o6", Decimal("10.005"), Decimal("10.005"), 1, 10, "delivery_differs"),
            ("o7", Decimal("10.005"), Decimal("10.005"), 1, Decimal("10.01"), "ok"),
        ],
    ),
    "bonus_balance_running": Example(
        {
            "order_docs": [
                order(1, "o1", order_date=DECEMBER),
                order(2, "o2", order_date=JANUARY),
                order(3, "o3", "OPEN"),
            ],
            "bonus_outbox": [
                payment(1, "o1", line("p1", granted=5), line("p2", granted=50)),
                payment(2, "o1", line("p2", granted=1), account=2),
                payment(3, "o2", line(paid=9, granted=1)),
                payment(4, "o3", line(granted=99)),
            ],
        },
        [
            (1, DECEMBER.date(), 5, 0, 5),
            (1, JANUARY.date(), 1, 9, -3),
            (2, DECEMBER.date(), 1, 0, 1),
        ],
    ),
    "courier_rolling_rating": Example(
        {
            "order_docs": [order(1, "o1")],
            "delivery_feed": [
                delivery(seq, f"d{seq}", order_ts=JANUARY + timedelta(days), rate=rate)
                for seq, (days, rate) in enumerate([(0, 5), (29, 4), (30, 4), (30, 4)])
            ],
        },
        [
            ("c1", date(2024, 1, 1), 1, 1, 5, 4),
            ("c1", date(2024, 1, 30), 1, 2, 4.5, 3),
            ("c1", date(2024, 1, 31), 2, 3, 4, 2),
        ],
    ),
    "courier_pay_tiers": Example(
        {
            "order_docs": [order(1, "o1")],
            "courier_feed": [courier(n, f"c{n}") for n in range(3)],
            "delivery_feed": [
                delivery(n, f"d{n}", courier_id=f"c{n}", rate=rate, sum=amount)
                for n, (rate, amount) in enumerate([(3, 2000), (3, 1000), (4, 3000)])
            ],
        },
        [(2024, 2, 1, 2, 2, 3000, 200, 1, 50), (2024, 2, 2, 1, 1, 3000, 210, 0, 0)],
    ),
    "restaurant_monthly_statement": Example(
        {
            "order_docs": [
                order(1, "o1", order_date=DECEMBER),
                *(order(n, f"o{n}", order_date=JANUARY) for n in (2, 3)),
            ],
            "bonus_outbox": [
                payment(1, "o1", line(cost="0.00002")),
                *(payment(n, f"o{n}", line(paid=80)) for n in (2, 3)),
            ],
        },
        [
            (
                "r1",
                date(2023, 12, 1),
                1,
                1,
                1,
                Decimal("0.00002"),
                0,
                Decimal("0.00002"),
                Decimal("0.00002"),
            ),
            ("r1", date(2024, 1, 1), 1, 2, 1, 200, 160, -10, Decimal("-9.99998")),
        ],
    ),
    "platform_margin_monthly": Example(
        {
            "order_docs": [order(1, "o1")],
            "bonus_outbox": [payment(1, "o1", line(cost=1000, paid=50))],
            "delivery_feed": [
                delivery(1, "d1", tip_sum=100),
                delivery(2, "d2", order_ts=JANUARY, rate=1),
            ],
        },
        [(2024, 1, 0, 0, 0, 0, 100, -100), (2024, 2, 1000, 250, 700, 100, 295, 55)],
    ),
    "order_status_durations": Example(
        {
            "order_docs": [
                *(
                    order(seq, "o1", status)
                    for seq, status in [
                        (1, "OPEN"),
                        (2, "OPEN"),
                        (3, None),
                        (5, "COOKING"),
                    ]
                ),
                order(6, "o1", restaurant="r2", update_ts=at(5)),
                order(7, "o2", "OPEN"),
                order(8, "o2", restaurant="r2", update_ts=at(7.5)),
            ]
        },
        [("r2", "OPEN", "CLOSED", 2, 2.25, 4)],
    ),
    "stale_order_status": Example(
        {
            "order_docs": [
                order(1, "o1", "OPEN"),
                order(2, "o1", cost=Decimal(7), update_ts=at(1)),
                order(3, "o2"),
                order(4, "o2", "closed"),
                order(5, "o3"),
                order(6, "o3", "OPEN", update_ts=NOON),
            ]
        },
        [
            ("r1", "CLOSED", "closed", 1, 0, "overpaid"),
            ("r1", "OPEN", "CLOSED", 1, 7, "underpaid"),
        ],
    ),
    "delivery_change_log": Example(
        {
            "delivery_feed": [
                delivery(1, "d1"),
                delivery(2, "d1", sum="100.00", tip_sum=None, note="new"),
                delivery(3, "d1", rate="bad"),
                delivery(4, "d1", courier_id="c2", rate=3, tip_sum=2),
                delivery(5, "d1"),
            ]
        },
        [
            (4, "d1", 2, "courier_id,rate,tip_sum", -2, 2),
            (5, "d1", 4, "courier_id,rate,tip_sum", 2, -2),
        ],
    ),
    "unpaid_deliveries": Example(
        {
            "order_docs": [order(1, "o1")],
            "delivery_feed": [
                *(delivery(seq, f"d{seq}") for seq in (1, 2)),
                delivery(3, "d2", sum=-1),
                delivery(4, "d3", "gone", "c9"),
                delivery(5, "d4", "gone"),
            ],
        },
        [
            ("d2", "c1", "o1", NOON, -1, 0, "out_of_range"),
            ("d3", "c9", "gone", NOON, 100, 0, "unknown_courier"),
            ("d4", "c1", "gone", NOON, 100, 0, "unknown_order"),
        ],
    ),
    "monthly_payout_run": Example(
        {
            **{name: early(*rows) for name, rows in DIMENSION_SOURCES.items()},
            "order_docs": [
                *early(
                    order(1, "o1", order_date=DECEMBER), order(2, "o2", order_date=LATE)
                ),
                order(3, "o1", "CANCELLED", landed_ts=JANUARY),
            ],
            "bonus_outbox": early(
                payment(1, "o1", line(cost="100.02")), payment(2, "o2", line(cost=200))
            ),
            "delivery_feed": [delivery(1, "d1", order_ts=DECEMBER)],
        },
        [
            (
                date(2024, 1, 1),
                "restaurant",
                "r1",
                Decimal("75.02"),
                0,
                Decimal("75.02"),
                0,
            ),
            (
                date(2024, 2, 1),
                "restaurant",
                "r1",
                0,
                Decimal("75.02"),
                0,
                Decimal("75.02"),
            ),
            (date(2024, 3, 1), "courier", "c1", 200, 0, 200, 0),
            (
                date(2024, 3, 1),
                "restaurant",
                "r1",
                0,
                Decimal("75.02"),
                0,
                Decimal("75.02"),
            ),
            (date(2024, 4, 1), "courier", "c1", 200, 200, 0, 0),
            (
                date(2024, 4, 1),
                "restaurant",
                "r1",
                150,
                Decimal("75.02"),
                Decimal("74.98"),
                0,
            ),
        ],
    ),
    "warehouse_drift": Example(
        {
            "user_docs": [user(1), user(2, login="new", landed_ts=LATE)],
            "order_docs": [
                order(1, "o1"),
                order(2, "o1", None, landed_ts=LATE),
                order(3, "o2"),
            ],
            "bonus_outbox": [payment(1, "o1", line()), payment(2, "o2", line(cost=4))],
            "delivery_feed": [delivery(1, "d1")],
        },
        [
            ("cdm.dm_courier_ledger", "c1", "2024-02", "only_stored", 200, None),
            ("cdm.dm_settlement_report", "r1", "2024-02-10", "differs", 78, 3),
            ("dds.dm_orders", "o1", "", "only_stored", None, None),
            ("dds.dm_users", "u1", "", "differs", None, None),
            ("dds.fct_couriers_deliveries", "d1", "", "only_stored", 100, None),
            ("dds.fct_product_sales", "o1", "p1", "only_stored", 100, None),
        ],
    ),
    "build_core_layer": Example(
        {"order_docs": [order(-5, "o1")], "bonus_outbox": [payment(-3, "o1", line())]},
        [("o1", "p1", "CLOSED", "u1", "r1", NOON, 1, 100, 100, 0, 0)],
    ),
    "restart_after_stop": Example(
        {
            "order_docs": [order(-5, "o1")],
            "bonus_outbox": [
                payment(-9, "o1", line("p1", 1)),
                payment(-3, "o1", line("p2", 2)),
            ],
            "workflow_state": [
                {
                    "workflow_key": "payments_to_dds",
                    "workflow_settings": '{"last_loaded_event_id":-4}',
                }
            ],
        },
        [
            ("after_rerun", 2, 3, -3),
            ("after_restart", 2, 3, -3),
            ("after_stop", 1, 1, -9),
            ("first_batch", 1, 1, -9),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since a single example leaves most cores idle."""

    def run_example(name: str, source_dir) -> list[tuple]:
        df = all_queries()[name](
            spark,
            write_sources(source_dir, **DIMENSION_SOURCES | EXAMPLES[name].tables),
        )
        return collect_sorted_rows(df.where(EXAMPLES[name].where))

    names = (
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == EXAMPLES[name].expected
