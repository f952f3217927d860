"""Tests for payout rules, timezone-naive timestamps and canonical JSON, using hand-computed expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import create_df, order, collect_sorted_rows
from tiffin.entities.documents import ORDERS
from tiffin.functions import payouts, times
from tiffin.functions.canonical import to_canonical_json

# Each case is (sum of 100 ratings, monthly total, expected pay).
PAY_CASES = [
    (399, "1000.00", "100"),
    (399, "2000.20", "100.01"),
    (400, "1000.00", "150"),
    (449, "3000.00", "210"),
    (450, "1000.00", "175"),
    (489, "3000.00", "240"),
    (490, "1000.00", "200"),
    (500, "2500.00", "250"),
]


def test_mean_rating_on_tier_boundary_gets_higher_tier(spark):
    cases = [(rate_sum, Decimal(total)) for rate_sum, total, _ in PAY_CASES]
    pay = payouts.courier_pay(
        payouts.pay_tier(F.col("rate_sum"), F.lit(100)), F.col("total")
    )
    rows = (
        create_df(spark, cases, "rate_sum bigint, total decimal(14,2)")
        .select(pay)
        .collect()
    )
    assert [row[0] for row in rows] == [Decimal(pay) for _, _, pay in PAY_CASES]


def test_restaurant_reward_is_exact_for_max_precision_decimals(spark):
    totals_df = create_df(
        spark,
        [(Decimal("0.00002"), Decimal(1))],
        "total decimal(38,5), bonuses decimal(38,5)",
    )
    reward = payouts.restaurant_reward(F.col("total"), F.col("bonuses"))
    assert totals_df.select(reward).first()[0] == Decimal("-0.999985")


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    ts = F.col("moment")
    start_ts = times.timestamp_ntz_lit(date(2024, 3, 10))
    result_df = create_df(
        spark, [(datetime(2024, 3, 10, 2, 44, 7, 999999),)], "moment timestamp_ntz"
    ).select(
        times.truncate_to_seconds(ts),
        times.floor_to_minutes(ts, 15),
        times.time_of_day(ts),
        times.month_start(ts),
        times.seconds_between(start_ts, ts),
    )
    assert tuple(result_df.first()) == (
        datetime(2024, 3, 10, 2, 44, 7),
        datetime(2024, 3, 10, 2, 30),
        "02:44:07",
        date(2024, 3, 1),
        Decimal("9847.999999"),
    )


def test_parse_time_accepts_only_staging_format(spark):
    texts = [
        "2024-02-29 23:05:09",
        "2023-02-29 23:05:09",
        "2024-02-29T23:05:09",
        "2024-02-29 23:05:09.1",
        "2024-02-29",
    ]
    parsed_df = create_df(spark, [(text,) for text in texts], "text string").select(
        times.parse_time(F.col("text"))
    )
    assert [row[0] for row in parsed_df.collect()] == [
        datetime(2024, 2, 29, 23, 5, 9),
        None,
        None,
        None,
        None,
    ]


def test_canonical_json_sorts_keys_keeps_nulls_and_strips_trailing_zeros(spark):
    amounts = [
        Decimal("300"),
        Decimal("12.5"),
        Decimal(0),
        Decimal("0.00001"),
        Decimal("99999999999999.99999"),
        None,
    ]
    nested = {"z": None, "c": datetime(2024, 3, 10, 2, 11, 12, 345000)}
    schema = "b array<decimal(19,5)>, _id string, a struct<z int, c timestamp_ntz>, B2 struct<x int>"
    document_df = create_df(spark, [(amounts, 'Ё/"\n\x01🙂', nested, None)], schema)
    assert document_df.select(
        to_canonical_json(F.struct("*"), document_df.schema)
    ).first()[0] == (
        '{"B2":null,"_id":"Ё/\\"\\n\\u0001🙂","a":{"c":"2024-03-10 02:11:12","z":null},'
        '"b":[300,12.5,0,0.00001,99999999999999.99999,null]}'
    )


def test_documents_round_trip_through_json(make_sources):
    items = [
        None,
        {
            "id": "p1",
            "name": "",
            "price": Decimal("12345678901234.12345"),
            "quantity": None,
        },
    ]
    documents_df = make_sources(
        order_docs=[
            order(
                1,
                "o1",
                note='line\r\nbreak \\ "é"',
                order_items=items,
                cost=Decimal("-0.00001"),
            ),
            order(2, "o2", None, order_user=None, order_date=None, order_items=[]),
        ]
    ).table("order_docs")
    parsed_df = ORDERS.from_json(
        documents_df.select(ORDERS.to_json().alias("object_value")), ORDERS.schema.names
    )
    assert collect_sorted_rows(parsed_df, *ORDERS.schema.names) == collect_sorted_rows(
        documents_df, *ORDERS.schema.names
    )


def test_read_json_files_raises_on_invalid_timestamp_format(spark, tmp_path):
    # The malformed date is synthetic test data.
    (tmp_path / "orders.json").write_text('{"_id": "o7", "date": "2024/05/09"}\n')
    with pytest.raises(SparkRuntimeException, match="bad_value o7"):
        ORDERS.read_json_files(spark, str(tmp_path)).collect()
