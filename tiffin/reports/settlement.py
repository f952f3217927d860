"""Settlement reports: the payouts owed to each restaurant.

Line items are aggregated per order before being joined to orders. This makes the join one-to-one, reduces its input
size, and replaces a distinct count of orders with a plain count.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.entities.current import CurrentState, filter_closed_orders
from tiffin.functions.payouts import MONEY, processing_fee, restaurant_reward
from tiffin.functions.times import month_start
from tiffin.operators.lookup import lookup
from tiffin.warehouse.catalog import SETTLEMENT_REPORT

LINE_AMOUNTS = ("total_sum", "bonus_payment", "bonus_grant")


def order_totals(
    lines: DataFrame, orders: DataFrame, join_key: str = "order_key"
) -> DataFrame:
    """Sum `LINE_AMOUNTS` per order and join the totals to `orders`, dropping orders without line items."""
    return (
        lines.groupBy(join_key)
        .agg(*(F.sum(name).alias(name) for name in LINE_AMOUNTS))
        .join(orders, join_key)
    )


def daily_totals(
    orders: DataFrame, restaurant_col: str = "restaurant_key"
) -> DataFrame:
    """Aggregate the output of `order_totals` by restaurant and day of `order_date`."""
    return orders.groupBy(
        restaurant_col, F.col("order_date").cast("date").alias("settlement_date")
    ).agg(
        F.count("*").alias("orders_count"),
        F.sum("total_sum").cast(MONEY).alias("orders_total_sum"),
        F.sum("bonus_payment").cast(MONEY).alias("orders_bonus_payment_sum"),
        F.sum("bonus_grant").cast(MONEY).alias("orders_bonus_granted_sum"),
    )


def with_payout(totals: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Add the restaurant name, processing fee and restaurant reward to the output of `daily_totals`."""
    total = F.col("orders_total_sum")
    payout_cols = {
        "order_processing_fee": processing_fee(total),
        "restaurant_reward_sum": restaurant_reward(
            total, F.col("orders_bonus_payment_sum")
        ),
    }
    return lookup(
        totals.withColumns(payout_cols),
        restaurants.select("restaurant_key", "restaurant_name"),
        "restaurant_key",
    )


def daily_settlement(
    current: CurrentState, orders: DataFrame | None = None
) -> DataFrame:
    """Compute the settlement mart without a detail layer. Pass `orders` to reuse precomputed known orders."""
    closed_orders = (
        current.closed_orders() if orders is None else filter_closed_orders(orders)
    )
    totals = daily_totals(order_totals(current.paid_lines(LINE_AMOUNTS), closed_orders))
    return SETTLEMENT_REPORT.conform(with_payout(totals, current.known_restaurants()))


def monthly_statement(current: CurrentState) -> DataFrame:
    """Return monthly totals per restaurant, with the reward (rounded once per month) and its running total."""
    orders = order_totals(current.paid_lines(LINE_AMOUNTS), current.closed_orders())
    monthly_totals = orders.groupBy(
        "restaurant_key", month_start(F.col("order_date")).alias("month_start")
    ).agg(
        F.expr(
            "bigint(bit_count(bit_or(shiftleft(1L, day(order_date))))) AS trading_days"
        ),
        F.count("*").alias("orders_count"),
        F.count_distinct("user_key").alias("customers"),
        F.sum("total_sum").cast(MONEY).alias("total_sum"),
        F.sum("bonus_payment").cast(MONEY).alias("bonus_payment_sum"),
    )
    reward = restaurant_reward(F.col("total_sum"), F.col("bonus_payment_sum")).cast(
        MONEY
    )
    running_total = F.sum("reward_sum").over(
        Window.partitionBy("restaurant_key").orderBy("month_start")
    )
    return monthly_totals.withColumn("reward_sum", reward).withColumn(
        "reward_to_date", running_total.cast(MONEY)
    )


def find_settlement_corrections(
    paid: DataFrame, recomputed: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return the restaurant-days before `cutoff_date` whose order count or reward differs between two settlements."""
    key_cols = list(SETTLEMENT_REPORT.key)

    def select_for_comparison(df: DataFrame, prefix: str) -> DataFrame:
        metric_exprs = [
            f"orders_count AS {prefix}_orders",
            f"restaurant_reward_sum AS {prefix}_reward",
        ]
        return df.where(F.col("settlement_date") < cutoff_date).selectExpr(
            *key_cols, *metric_exprs
        )

    return (
        select_for_comparison(paid, "old")
        .join(select_for_comparison(recomputed, "new"), key_cols, "full")
        .where(
            "old_orders IS DISTINCT FROM new_orders OR old_reward IS DISTINCT FROM new_reward"
        )
        .selectExpr(
            *key_cols,
            """CASE WHEN old_orders IS NULL THEN 'added' WHEN new_orders IS NULL THEN 'removed' ELSE 'changed' END
               AS change_type""",
            "old_orders",
            "new_orders",
            "old_reward",
            "new_reward",
            f"CAST(zeroifnull(new_reward) - zeroifnull(old_reward) AS {MONEY}) AS reward_delta",
        )
    )


def platform_margin(settlement: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute the monthly margin: restaurant fees plus tips, minus courier payouts."""
    restaurant_amounts = settlement.selectExpr(
        "year(settlement_date) AS settlement_year",
        "month(settlement_date) AS settlement_month",
        "orders_total_sum AS sales_sum",
        "order_processing_fee AS fee_sum",
        "restaurant_reward_sum AS restaurant_payout",
    )
    courier_amounts = ledger.selectExpr(
        "settlement_year",
        "settlement_month",
        "courier_tips_sum AS tips_sum",
        "courier_reward_sum AS courier_payout",
    )
    amount_cols = (
        "sales_sum",
        "fee_sum",
        "restaurant_payout",
        "tips_sum",
        "courier_payout",
    )
    return (
        restaurant_amounts.unionByName(courier_amounts, allowMissingColumns=True)
        .groupBy("settlement_year", "settlement_month")
        .agg(
            *(F.zeroifnull(F.sum(name)).cast(MONEY).alias(name) for name in amount_cols)
        )
        .withColumn("margin", F.expr("fee_sum + tips_sum - courier_payout").cast(MONEY))
    )
