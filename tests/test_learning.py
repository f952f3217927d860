"""Tests for model quality on holdout data and for model behavior with insufficient training data."""

from collections import Counter
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows, run_sql
from tiffin.learning.deliveries import predict_low_rating, predict_minutes
from tiffin.learning.demand import forecast_orders
from tiffin.plans.analytics import queries
from tiffin.plans.replay import CUTOFF

BEFORE = datetime(2024, 2, 20, 12)
AFTER = datetime(2024, 3, 1)
SCHEMA = """delivery_key string, restaurant_key string, courier_key string, address string, delivery_sum decimal(14,2),
    order_ts timestamp_ntz, delivery_ts timestamp_ntz, rate int"""


def make_delivery_row(
    delivery_key: str,
    courier_key: str,
    order_ts: datetime,
    minutes: float,
    rate: int = 5,
) -> tuple:
    return (
        delivery_key,
        "r1",
        courier_key,
        "",
        0,
        order_ts,
        order_ts + timedelta(minutes=minutes),
        rate,
    )


def make_delivery_history() -> list[tuple]:
    """Build training rows: a fast, highly rated courier, a slow, poorly rated one, and two invalid durations."""
    rng = Random(2)
    fast_rows = [
        make_delivery_row(
            f"q{n}", "quick", BEFORE, rng.uniform(18, 22), rng.choice([3, *[5] * 9])
        )
        for n in range(150)
    ]
    slow_rows = [
        make_delivery_row(
            f"s{n}", "slow", BEFORE, rng.uniform(72, 88), rng.choice([5, *[2] * 4])
        )
        for n in range(150)
    ]
    return [
        *fast_rows,
        *slow_rows,
        make_delivery_row("early", "quick", BEFORE, -5),
        make_delivery_row("lost", "quick", BEFORE, 90_000),
    ]


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_predicted_minutes_beat_training_median_baseline(spark, sample_dir):
    examples = run_sql(
        sample_dir,
        f"""SELECT delivery_key, order_ts < '{CUTOFF}' AS trains, epoch(delivery_ts - order_ts) / 60 AS minutes
            FROM known_deliveries WHERE minutes > 0 AND minutes <= 720 ORDER BY delivery_key""",
    ).to_pandas()
    holdout = examples[~examples.trains]
    predictions = (
        queries.predict_delivery_minutes(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .sort_values("delivery_key")
    )
    assert list(predictions.delivery_key) == list(holdout.delivery_key)
    assert list(predictions.actual_minutes) == pytest.approx(list(holdout.minutes))
    baseline_mae = (
        (holdout.minutes - examples[examples.trains].minutes.median()).abs().mean()
    )
    assert (
        predictions.predicted_minutes - predictions.actual_minutes
    ).abs().mean() <= 0.9 * baseline_mae


def test_low_rating_risk_meets_auc_threshold_on_holdout(spark, sample_dir):
    holdout = run_sql(
        sample_dir,
        f"SELECT delivery_key, rate < 4 FROM known_deliveries WHERE order_ts >= '{CUTOFF}'",
    )
    predictions = queries.predict_low_rating(spark, sample_dir).toArrow().to_pandas()
    assert sorted(zip(predictions.delivery_key, predictions.is_low)) == sorted(
        zip(*holdout.to_pydict().values())
    )
    assert predictions.risk.between(0, 1).all()
    assert area_under_curve(predictions.is_low, predictions.risk) >= 0.7


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    closed_orders_sql = "SELECT restaurant_key, order_date::DATE FROM sound_orders WHERE order_status = 'CLOSED'"
    counts = Counter(zip(*run_sql(sample_dir, closed_orders_sql).to_pydict().values()))
    forecast = queries.forecast_restaurant_orders(spark, sample_dir).collect()
    assert len(forecast) == 28 * len({key for key, day in counts if day < CUTOFF})
    assert all(actual == counts[key, day] for key, day, actual, _ in forecast)
    baseline_errors = [
        counts[key, CUTOFF + timedelta((day - CUTOFF).days % 7 - 7)] - actual
        for key, day, actual, _ in forecast
    ]
    errors = [predicted - actual for _, _, actual, predicted in forecast]
    assert np.linalg.norm(errors) <= 0.9 * np.linalg.norm(baseline_errors)


def test_predicted_minutes_depend_on_courier_without_target_leakage(spark):
    holdout = [
        make_delivery_row("a", "quick", AFTER, 20),
        make_delivery_row("b", "quick", AFTER, 700, rate=1),
        make_delivery_row("c", "never seen", AFTER, 20),
        make_delivery_row("d", "slow", AFTER, 20),
        make_delivery_row("misdated", "slow", AFTER, 721),
    ]
    predictions_df = predict_minutes(
        create_df(spark, make_delivery_history() + holdout, SCHEMA), CUTOFF
    )
    minutes = dict(
        collect_sorted_rows(predictions_df, "delivery_key", "predicted_minutes")
    )
    assert minutes == pytest.approx({"a": 20, "b": 20, "c": 40, "d": 80}, rel=0.1)
    assert minutes["a"] == minutes["b"]


def test_low_rating_risk_depends_on_courier_without_target_leakage(spark):
    holdout = [
        make_delivery_row("a", "quick", AFTER, 20),
        make_delivery_row("b", "quick", AFTER, 20, rate=1),
        make_delivery_row("c", "slow", AFTER, 80),
    ]
    predictions_df = predict_low_rating(
        create_df(spark, make_delivery_history() + holdout, SCHEMA), CUTOFF
    )
    risks = dict(collect_sorted_rows(predictions_df, "delivery_key", "risk"))
    assert risks == pytest.approx({"a": 0.1, "b": 0.1, "c": 0.8}, abs=0.1)
    assert risks["a"] == risks["b"]


@pytest.mark.parametrize(
    ("predict", "constant"), [(predict_minutes, 30), (predict_low_rating, 0)]
)
def test_predictions_are_constant_with_one_training_row_and_empty_with_none(
    spark, predict, constant
):
    deliveries_df = create_df(
        spark,
        [
            make_delivery_row("old", "c1", BEFORE, 30),
            make_delivery_row("new", "c2", AFTER, 50, rate=1),
        ],
        SCHEMA,
    )
    assert [row[-1] for row in predict(deliveries_df, CUTOFF).collect()] == [
        pytest.approx(constant)
    ]
    assert predict(
        deliveries_df.where(F.col("delivery_key") == "new"), CUTOFF
    ).isEmpty()


def test_forecast_learns_weekly_seasonality_ignoring_outliers_and_future_data(spark):
    days = [AFTER - timedelta(days=days_ago) for days_ago in range(1, 31)]
    orders = [
        ("steady", day) for day in days for _ in range(60 if day.weekday() == 5 else 20)
    ]
    orders += [("long gone", datetime(2020, 1, 1)), ("not open yet", AFTER)]
    orders += [("steady", AFTER), ("steady", BEFORE)] * 500
    forecast_df = forecast_orders(
        create_df(spark, orders, "restaurant_key string, order_date timestamp_ntz"),
        CUTOFF,
        days=7,
    )
    assert collect_sorted_rows(
        forecast_df, "restaurant_key", "weekday(forecast_date)", "predicted_orders"
    ) == [
        *(("long gone", weekday, pytest.approx(0)) for weekday in range(7)),
        *(
            ("steady", weekday, pytest.approx(60 if weekday == 5 else 20, rel=0.05))
            for weekday in range(7)
        ),
    ]


@pytest.mark.parametrize(
    "strays", [[80], [1400], range(40, 400, 3)], ids=["one", "ancient", "many"]
)
def test_forecast_is_robust_to_sparse_old_orders(spark, strays):
    rng = np.random.default_rng(4)
    counts = {
        (f"r{key}", day): int(rng.poisson(5))
        for key in range(10)
        for day in range(-35, 28)
    }
    orders = [
        (key, AFTER + timedelta(day))
        for (key, day), count in counts.items()
        for _ in range(count)
    ]
    orders += [("r0", AFTER - timedelta(days_ago)) for days_ago in strays]
    orders_df = create_df(
        spark, orders, "restaurant_key string, order_date timestamp_ntz"
    )
    forecast = forecast_orders(orders_df, CUTOFF).collect()
    baseline_errors = [
        counts[key, (day - CUTOFF).days % 7 - 7] - actual
        for key, day, actual, _ in forecast
    ]
    errors = [predicted - actual for _, _, actual, predicted in forecast]
    assert np.linalg.norm(errors) <= 0.9 * np.linalg.norm(baseline_errors)


def test_forecast_uses_full_history(spark):
    orders = [
        (key, AFTER - timedelta(days_ago))
        for key in ("even", "busier at first")
        for days_ago in range(1, 201)
    ]
    orders += [
        ("busier at first", AFTER - timedelta(days_ago)) for days_ago in range(150, 201)
    ]
    forecast_df = forecast_orders(
        create_df(spark, orders, "restaurant_key string, order_date timestamp_ntz"),
        CUTOFF,
        days=1,
    )
    predicted = dict(
        collect_sorted_rows(forecast_df, "restaurant_key", "predicted_orders")
    )
    assert predicted["busier at first"] != pytest.approx(predicted["even"], rel=1e-3)


def test_forecast_fits_per_restaurant_trend_at_high_volume(spark):
    slopes = {"growing": 8, "shrinking": -5}
    counts = [
        (key, AFTER + timedelta(day), 3000 + slopes[key] * day)
        for key in slopes
        for day in range(-90, 28)
    ]
    daily_counts_df = create_df(
        spark, counts, "restaurant_key string, order_date timestamp_ntz, orders int"
    )
    forecast = forecast_orders(
        daily_counts_df.selectExpr("*", "explode(sequence(1, orders))"), CUTOFF
    ).collect()
    assert [row.predicted_orders for row in forecast] == pytest.approx(
        [row.actual_orders for row in forecast], 0.005
    )


@pytest.mark.parametrize("dataset", ["tangled_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query",
    [
        queries.predict_delivery_minutes,
        queries.predict_low_rating,
        queries.forecast_restaurant_orders,
    ],
)
def test_predictions_are_finite_on_edge_case_data(spark, request, query, dataset):
    predictions = [
        row[-1] for row in query(spark, request.getfixturevalue(dataset)).collect()
    ]
    assert bool(predictions) == (dataset == "tangled_dir")
    assert all(0 <= prediction < float("inf") for prediction in predictions)
