"""Approximate aggregations using bounded-size sketches, which can be merged without the underlying rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import month_start, seconds_between

# 2^13 HyperLogLog registers: at most about 8 kB per sketch, with a standard error of 1.2%.
_HLL_LG_CONFIG_K = 13
# The rank error of an approximate percentile is at most the group size divided by this value.
_PERCENTILE_ACCURACY = 1000
_PERCENTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}


def daily_customers(orders: DataFrame) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of distinct users per restaurant and day."""
    # Hash the key first: the sketch ignores empty strings, which are valid user ids.
    sketch = F.hll_sketch_agg(F.xxhash64("user_key"), _HLL_LG_CONFIG_K)
    return orders.groupBy(
        "restaurant_key", F.col("order_date").cast("date").alias("order_day")
    ).agg(F.count("*").alias("orders_count"), sketch.alias("customers_sketch"))


def customers_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up `daily_customers` into monthly periods (`yyyy-MM`) and an overall period (`all`)."""
    periods = F.array(
        F.substring(F.col("order_day").cast("string"), 1, 7), F.lit("all")
    )
    return (
        daily_sketches.withColumn("period", F.explode(periods))
        .groupBy("restaurant_key", "period")
        .agg(
            F.sum("orders_count").alias("orders_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers_sketch")).alias(
                "approx_customers"
            ),
        )
    )


def delivery_time_percentiles(deliveries: DataFrame) -> DataFrame:
    """Estimate the median and tail percentiles of order-to-delivery time in minutes, per courier and month."""
    minutes = (
        seconds_between(F.col("order_ts"), F.col("delivery_ts")).cast("double") / 60
    )
    percentiles = F.percentile_approx(
        minutes, list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        deliveries.where("delivery_ts >= order_ts")
        .groupBy("courier_key", month_start(F.col("order_ts")).alias("month_start"))
        .agg(
            F.count("*").alias("deliveries"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ),
        )
    )
