"""Reports on courier payouts.

`deliveries` must have `courier_key`, `order_ts`, `rate`, `delivery_sum` and `tip_sum`, plus `courier_name` for ledgers.
Amounts keep full precision until they are cast to the ledger schema.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.entities.current import CurrentState
from tiffin.entities.feeds import DELIVERIES
from tiffin.functions import payouts
from tiffin.functions.payouts import COURIER_MONEY, PAY_TIERS, courier_pay, pay_tier
from tiffin.operators.lookup import flag_found
from tiffin.warehouse.catalog import COURIER_LEDGER

MONTH_COLUMNS = ("settlement_year", "settlement_month")
LEDGER_COLUMNS = tuple(name for name in COURIER_LEDGER.columns if name != "rate_sum")


def monthly_totals(
    deliveries: DataFrame, extra_group_columns: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Aggregate the additive measures per courier and month of `order_ts`."""
    year_month = (
        F.year("order_ts").alias("settlement_year"),
        F.month("order_ts").alias("settlement_month"),
    )
    return deliveries.groupBy("courier_key", *year_month, *extra_group_columns).agg(
        F.count("*").alias("orders_count"),
        F.sum("delivery_sum").alias("orders_total_sum"),
        F.sum("rate").alias("rate_sum"),
        F.zeroifnull(F.sum("tip_sum")).alias("courier_tips_sum"),
        *extra_aggs,
    )


def with_pay(totals: DataFrame, pay: Column | None = None) -> DataFrame:
    """Add the mean rating and payout columns to `monthly_totals`. By default the tier applies to the total."""
    total = F.col("orders_total_sum")
    pay = courier_pay(_tier(), total) if pay is None else pay
    mean_rating = F.try_divide(F.col("rate_sum").cast("decimal(19,0)"), "orders_count")
    return totals.withColumns(
        {
            # Ratings are not range-checked. A mean that overflows the column type must not block all payouts.
            "rate_avg": mean_rating.try_cast(COURIER_LEDGER.columns["rate_avg"]),
            "order_processing_fee": payouts.processing_fee(total),
            "courier_order_sum": pay,
            "courier_reward_sum": payouts.courier_reward(
                pay, F.col("courier_tips_sum")
            ),
        }
    )


def monthly_ledger(deliveries: DataFrame) -> DataFrame:
    """Build the ledger mart. The monthly mean rating sets the courier's share of the monthly total and minimum pay."""
    return COURIER_LEDGER.conform(
        with_pay(monthly_totals(deliveries, ["courier_name"]))
    )


def ledger_by_order_time(deliveries: DataFrame) -> DataFrame:
    """Build the ledger at its finest grain: one row per courier and exact `order_ts`."""
    return COURIER_LEDGER.conform(
        with_pay(monthly_totals(deliveries, ["courier_name", "order_ts"])), "order_ts"
    )


def ledger_with_order_floor(deliveries: DataFrame) -> DataFrame:
    """Build the monthly ledger with the tier's share and minimum pay applied per delivery.

    The tier is only known after the month is aggregated. Pay is therefore summed for all tiers in the same pass and
    the matching sum is selected afterwards, which avoids a window over each courier and month.
    """
    tiers = range(1, len(PAY_TIERS) + 1)
    pay_by_tier = F.array(
        *(F.sum(courier_pay(F.lit(tier), F.col("delivery_sum"))) for tier in tiers)
    )
    totals = monthly_totals(
        deliveries, ["courier_name"], pay_by_tier.alias("pay_by_tier")
    )
    return COURIER_LEDGER.conform(
        with_pay(totals, F.element_at("pay_by_tier", _tier()))
    )


def tier_summary(deliveries: DataFrame) -> DataFrame:
    """Summarize the courier count, total pay and cost of minimum-pay top-ups per month and tier."""
    couriers = monthly_totals(deliveries).withColumn("tier", _tier())
    tier = F.col("tier")
    total = F.col("orders_total_sum")
    pay = courier_pay(tier, total)
    top_up = pay - payouts.tier_share(tier, total)
    return couriers.groupBy(*MONTH_COLUMNS, tier).agg(
        F.count("*").alias("couriers"),
        F.sum("orders_count").alias("deliveries"),
        F.sum(total).cast("decimal(19,2)").alias("orders_total_sum"),
        F.sum(pay).cast("decimal(19,2)").alias("pay_sum"),
        F.count_if(top_up > 0).alias("floored_couriers"),
        F.sum(top_up).cast("decimal(19,2)").alias("top_up_sum"),
    )


def rolling_rating(deliveries: DataFrame, days: int = 30) -> DataFrame:
    """Compute the mean rating over the last `days` calendar days and its pay tier, per courier and working day."""
    daily_totals = deliveries.groupBy(
        "courier_key", F.col("order_ts").cast("date").alias("work_date")
    ).agg(F.count("*").alias("day_deliveries"), F.sum("rate").alias("rate_sum"))
    rolling_window = (
        Window.partitionBy("courier_key")
        .orderBy(F.unix_date("work_date"))
        .rangeBetween(1 - days, 0)
    )
    rolling_totals = daily_totals.withColumns(
        {
            "orders_count": F.sum("day_deliveries").over(rolling_window),
            "rate_sum": F.sum("rate_sum").over(rolling_window),
        }
    )
    return rolling_totals.select(
        "courier_key",
        "work_date",
        "day_deliveries",
        F.col("orders_count").alias("window_deliveries"),
        (F.col("rate_sum") / F.col("orders_count")).alias("window_rate"),
        _tier().alias("tier"),
    )


def restatement(paid: DataFrame, recomputed: DataFrame, cutoff: date) -> DataFrame:
    """Return the courier months that start before `cutoff` and differ between two ledgers, with the adjustment due."""
    join_keys = list(COURIER_LEDGER.key)
    metrics = {
        "orders": "orders_count",
        "rate": "rate_avg",
        "reward": "courier_reward_sum",
    }

    def select_metrics(ledger: DataFrame, prefix: str) -> DataFrame:
        closed_months = ledger.where(F.make_date(*MONTH_COLUMNS, F.lit(1)) < cutoff)
        return closed_months.selectExpr(
            *join_keys,
            *(f"{column} AS {prefix}_{metric}" for metric, column in metrics.items()),
        )

    return (
        select_metrics(paid, "old")
        .join(select_metrics(recomputed, "new"), join_keys, "full")
        .where(
            " OR ".join(
                f"old_{metric} IS DISTINCT FROM new_{metric}" for metric in metrics
            )
        )
        .selectExpr(
            *join_keys,
            *(f"{prefix}_{metric}" for metric in metrics for prefix in ("old", "new")),
            f"CAST(zeroifnull(new_reward) - zeroifnull(old_reward) AS {COURIER_MONEY}) AS adjustment",
        )
    )


def find_excluded_deliveries(current: CurrentState) -> DataFrame:
    """Find current deliveries excluded from pay, with the first applicable `reason`. Unparseable values are null."""
    records = flag_found(
        current.records(DELIVERIES),
        current.known_couriers(),
        "courier_key",
        "has_courier",
    )
    records = flag_found(
        records, current.known_orders().select("order_key"), "order_key", "has_order"
    )
    unmatched_reason = F.when(~F.col("has_courier"), "unknown_courier").when(
        ~F.col("has_order"), "unknown_order"
    )
    output_columns = (
        "delivery_key",
        "courier_key",
        "order_key",
        "order_ts",
        "delivery_sum",
        "tip_sum",
    )
    return records.select(
        *output_columns, F.coalesce("fault", unmatched_reason).alias("reason")
    ).where("reason IS NOT NULL")


def _tier() -> Column:
    return pay_tier(F.col("rate_sum"), F.col("orders_count"))
