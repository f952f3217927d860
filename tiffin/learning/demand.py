"""Forecast daily orders for each restaurant.

A forecast is the restaurant's linear trend multiplied by a weekday factor. Most restaurants have too few orders to
estimate their own weekly seasonality or growth. The seven factors are therefore pooled across restaurants, and each
growth rate is shrunk towards the pooled rate, more strongly for restaurants with fewer orders.

Training uses the full history. Older days are downweighted, as are outlier days with total orders many times higher or
lower than usual, such as a promotion, a misdated batch or the empty days after an isolated old order.

Throughout, `day` is an offset from the first forecast day, so historical days are negative.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.operators.scratch import materialize

_HALF_LIFE_DAYS = 42
# A day's robustness weight decays smoothly as its total deviates from the median, to about a third at this ratio.
_OUTLIER_RATIO = 5
# Days without orders are zero-filled only after a restaurant has received this fraction of its orders.
_OPENING_SHARE = 0.01
# Precision of the growth prior: growth rates are expected to vary across restaurants by about 0.2% per day.
_GROWTH_PRIOR = 1 / 0.002**2


def forecast_orders(orders: DataFrame, start_date: date, days: int = 28) -> DataFrame:
    """Return predicted and actual orders for `days` days from `start_date`, for each restaurant with earlier orders."""
    order_day = F.datediff(F.col("order_date").cast("date"), F.lit(start_date))
    daily_counts = materialize(
        orders.groupBy("restaurant_key", order_day.alias("day")).count()
    ).rows
    history = daily_counts.where("day < 0")
    totals = _collect_daily_totals(history)
    robustness_weights = _robustness_weights(totals)
    weekday_factor = _double_array_lit(_weekday_factors(totals, robustness_weights))[
        F.pmod("day", 7)
    ]
    day_weight = _double_array_lit(robustness_weights * _recency_weights(totals))[
        F.col("day") + len(totals)
    ]

    trends = materialize(
        _fit_trend_lines(history, weekday_factor, day_weight),
        rise=F.sum("rise"),
        evidence=F.sum("evidence"),
    )
    pooled_growth = (trends.metrics["rise"] or 0) / (
        (trends.metrics["evidence"] or 0) + _GROWTH_PRIOR
    )
    growth = (F.col("rise") + _GROWTH_PRIOR * pooled_growth) / (
        F.col("evidence") + _GROWTH_PRIOR
    )
    trend_value = F.col("level") * F.greatest(
        1 + growth * (F.col("day") - F.col("centre")), F.lit(0.0)
    )
    calendar = trends.rows.withColumn(
        "day", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    return calendar.join(
        daily_counts.where("day >= 0"), ["restaurant_key", "day"], "left"
    ).select(
        "restaurant_key",
        F.date_add(F.lit(start_date), F.col("day")).alias("forecast_date"),
        F.zeroifnull("count").alias("actual_orders"),
        (trend_value * weekday_factor).alias("predicted_orders"),
    )


def _collect_daily_totals(history: DataFrame) -> np.ndarray:
    """The orders of all restaurants together on each day, from the first that had any. The calendar bounds its size."""
    totals = dict(history.groupBy("day").sum("count").collect())
    return np.array(
        [totals.get(day, 0) for day in range(min(totals, default=-1), 0)], float
    )


def _recency_weights(totals: np.ndarray) -> np.ndarray:
    return 2 ** (np.arange(-len(totals), 0) / _HALF_LIFE_DAYS) + 1e-100


def _robustness_weights(totals: np.ndarray) -> np.ndarray:
    """Return a weight per day that is near 1 for typical days and small, but never 0, for outliers.

    The baseline is a median weighted by the square roots of the totals, which is robust to both many empty days and a
    few large spikes.
    """
    weights = _recency_weights(totals) * np.sqrt(totals + 1e-9)
    median_total = np.quantile(totals, 0.5, weights=weights, method="inverted_cdf")
    return (
        np.exp(
            -((np.log((totals + 1) / (median_total + 1)) / np.log(_OUTLIER_RATIO)) ** 4)
        )
        + 1e-9
    )


def _weekday_factors(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each weekday's weighted mean total relative to the overall mean, indexed by `day` modulo 7."""
    weekday = np.arange(-len(totals), 0) % 7
    weighted_orders = np.bincount(weekday, weights * totals, 7)
    weighted_days = np.bincount(weekday, weights, 7)
    # Add-one smoothing keeps each factor positive, and makes it 1 for an unobserved weekday.
    return (weighted_orders + 1) / (
        weighted_orders.sum() / weighted_days.sum() * weighted_days + 1
    )


def _double_array_lit(values: np.ndarray) -> Column:
    return F.expr(f"array({', '.join(f'{value!r}D' for value in values.tolist())})")


def _fit_trend_lines(
    history: DataFrame, weekday_factor: Column, day_weight: Column
) -> DataFrame:
    """Fit a weighted least-squares line to each restaurant's daily orders, deseasonalized by `weekday_factor`.

    The line equals `level` on day `centre`, and its daily growth rate relative to that level is `rise / evidence`.
    """
    day = F.col("day")
    weight = F.col("weight")
    orders = F.col("orders")
    weighted = _fill_missing_days(history).withColumns(
        {"weight": day_weight * weekday_factor, "orders": day_weight * F.col("count")}
    )
    level = F.sum(orders) / F.sum(weight)
    centre = F.sum(weight * day) / F.sum(weight)
    return weighted.groupBy("restaurant_key").agg(
        level.alias("level"),
        centre.alias("centre"),
        (F.sum(orders * day) - centre * F.sum(orders)).alias("rise"),
        (level * (F.sum(weight * day * day) - centre * F.sum(weight * day))).alias(
            "evidence"
        ),
    )


def _fill_missing_days(history: DataFrame) -> DataFrame:
    """Keep all days with orders, and fill the missing days since each restaurant opened with a `count` of 0."""
    opening_day = F.floor(F.percentile("day", _OPENING_SHARE, F.col("count"))).cast(
        "int"
    )
    openings = history.groupBy("restaurant_key").agg(opening_day.alias("opening"))
    calendar = openings.select(
        "restaurant_key", F.explode(F.sequence("opening", F.lit(-1))).alias("day")
    )
    return calendar.join(history, ["restaurant_key", "day"], "full").fillna(0, "count")
