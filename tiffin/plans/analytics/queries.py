"""Analyses of sales, bonuses, orders and deliveries: exact reports, estimates and predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tiffin.entities.current import filter_closed_orders
from tiffin.entities.documents import ORDERS, RESTAURANTS
from tiffin.entities.faults import filter_valid
from tiffin.entities.feeds import DELIVERIES
from tiffin.learning import deliveries, demand
from tiffin.plans.replay import CUTOFF, read_landed
from tiffin.reports import bonuses, changes, estimates, ledger, sales
from tiffin.sources.landed import Sources
from tiffin.warehouse.catalog import DAILY_CUSTOMERS
from tiffin.warehouse.policies import reload
from tiffin.warehouse.store import Warehouse


def top_products_by_restaurant(
    spark: SparkSession, source_dir: str, top_n: int = 5
) -> DataFrame:
    """Return each restaurant's top products per month by closed-order revenue, breaking ties by lowest ID."""
    return sales.top_products(read_landed(spark, source_dir), top_n)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the product pairs ordered together at each restaurant, with their lift.

    One row per restaurant and pair of products that co-occur in a closed order. A `lift` of 1 indicates independence.
    """
    return sales.product_pairs(read_landed(spark, source_dir))


def sales_price_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the price charged for each line item with the menu price in effect at order time.

    `overcharge` is the price difference times the quantity. It is null if the product was not on that menu.
    """
    state = read_landed(spark, source_dir)
    return sales.prices_charged(state, state.sources.table(RESTAURANTS.source))


def reconcile_order_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile closed order amounts across the order, bonus and courier systems.

    One row per order, with all three amounts and a `verdict` that identifies the first mismatch.
    """
    return sales.reconcile_orders(read_landed(spark, source_dir))


def user_bonus_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each user's bonus rank based on total spend.

    Spend is the amount paid for closed orders across all of the user's accounts, excluding bonus payments.
    """
    state = read_landed(spark, source_dir)
    return bonuses.earned_ranks(
        state, state.sources.table("bonus_users"), state.sources.table("bonus_ranks")
    )


def bonus_balance_running(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the bonuses granted and spent on closed orders per account and day, with the running balance."""
    return bonuses.running_balances(read_landed(spark, source_dir))


def courier_rolling_rating(
    spark: SparkSession, source_dir: str, days: int = 30
) -> DataFrame:
    """Return the rolling mean rating over `days` calendar days and its pay tier, per courier and working day."""
    return ledger.rolling_rating(
        read_landed(spark, source_dir).known_deliveries(), days
    )


def order_status_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the time between order status transitions for each restaurant.

    One row per restaurant and status pair, with the transition count and the mean and maximum duration.
    """
    return changes.status_durations(Sources(spark, source_dir).table(ORDERS.source))


def stale_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report, per restaurant, the orders that would have a stale status under an insert-only load.

    `effect` indicates whether the restaurant would be underpaid or overpaid, since only closed orders are settled.
    """
    return changes.stale_statuses(Sources(spark, source_dir).table(ORDERS.source))


def delivery_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the corrections in the delivery feed and the fields that changed, ignoring resent duplicates.

    Records are compared by their typed values, so formatting differences do not count as corrections.
    """
    return changes.delivery_corrections(
        Sources(spark, source_dir).spread(DELIVERIES.source)
    )


def approx_restaurant_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate monthly and all-time distinct customers per restaurant from stored daily sketches.

    The standard error is about 1.2%. Order counts are exact.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.transact(
        reload,
        DAILY_CUSTOMERS,
        estimates.daily_customers(_closed_orders(spark, source_dir)),
    )
    return estimates.customers_per_period(warehouse.read(DAILY_CUSTOMERS))


def approx_delivery_time_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile delivery time in minutes per courier and month.

    The rank error is at most 0.1% of the group size. Deliveries timestamped before their order are excluded.
    """
    return estimates.delivery_time_percentiles(
        filter_valid(read_landed(spark, source_dir).records(DELIVERIES))
    )


def predict_delivery_minutes(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the predicted and actual delivery time in minutes for deliveries ordered on or after `cutoff`.

    The model is trained on earlier deliveries and uses only features available at order time.
    """
    return deliveries.predict_minutes(
        read_landed(spark, source_dir).known_deliveries(), cutoff
    )


def predict_low_rating(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the risk of a rating below 4 (the lowest pay tier) for deliveries ordered on or after `cutoff`.

    The model is trained on earlier deliveries and uses only features available at delivery time, before the rating.
    """
    return deliveries.predict_low_rating(
        read_landed(spark, source_dir).known_deliveries(), cutoff
    )


def forecast_restaurant_orders(
    spark: SparkSession, source_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return predicted and actual daily closed-order counts per restaurant for the four weeks starting at `cutoff`.

    The model is trained on earlier days only. The forecast supports payout and courier planning.
    """
    return demand.forecast_orders(_closed_orders(spark, source_dir), cutoff)


def _closed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return valid closed orders, including those with an unknown restaurant or user."""
    return filter_closed_orders(
        filter_valid(read_landed(spark, source_dir).documents(ORDERS))
    )
