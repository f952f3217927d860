"""Reports on sale lines: best sellers, product pairs, prices charged, and reconciliation across the three systems."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.entities.current import CurrentState
from tiffin.entities.documents import extract_menu_items, get_restaurant_versions
from tiffin.functions.payouts import COURIER_MONEY, MONEY
from tiffin.functions.times import month_start
from tiffin.operators.lookup import lookup
from tiffin.operators.pairs import join_all_pairs
from tiffin.operators.scratch import materialize
from tiffin.operators.timeline import as_of_join


def top_products(current: CurrentState, top_n: int = 5) -> DataFrame:
    """Return each restaurant's `top_n` products per month, ranked by revenue from closed orders.

    Spark applies the row number limit within each partition before the shuffle, so large menus add little cost.
    """
    lines = lookup(
        current.paid_lines(["total_sum", "quantity"]),
        current.closed_orders(),
        "order_key",
    )
    month = month_start(F.col("order_date")).alias("month_start")
    products = lines.groupBy("restaurant_key", month, "product_key").agg(
        F.sum("total_sum").cast(MONEY).alias("revenue"),
        F.sum("quantity").alias("units"),
        F.count("*").alias("orders_count"),
    )
    revenue_window = Window.partitionBy("restaurant_key", "month_start").orderBy(
        F.desc("revenue"), "product_key"
    )
    ranked = products.withColumn(
        "sales_rank", F.row_number().over(revenue_window)
    ).where(F.col("sales_rank") <= top_n)
    return ranked.select(
        "restaurant_key",
        "month_start",
        "sales_rank",
        "product_key",
        "revenue",
        "units",
        "orders_count",
    )


def product_pairs(current: CurrentState) -> DataFrame:
    """Return the product pairs that co-occur in closed orders, per restaurant, with their `lift`.

    Pair generation for a large order is spread across many tasks, with partial aggregation before the shuffle.
    """
    sold_lines = lookup(
        current.paid_lines(["quantity"]).where("quantity > 0"),
        current.closed_orders(),
        "order_key",
    )
    lines = materialize(
        sold_lines.select("restaurant_key", "order_key", "product_key")
    ).rows
    other_lines = lines.selectExpr("order_key", "product_key AS other_product_key")

    def count_orders(
        df: DataFrame, count_column: str, *group_columns: str
    ) -> DataFrame:
        return df.groupBy("restaurant_key", *group_columns).agg(
            F.count("*").alias(count_column)
        )

    line_pairs = join_all_pairs(lines, other_lines, ["order_key"]).where(
        "product_key < other_product_key"
    )
    pair_counts = count_orders(
        line_pairs, "pair_orders", "product_key", "other_product_key"
    )
    product_counts = count_orders(lines, "product_orders", "product_key")
    count_dfs = (
        product_counts,
        product_counts.toDF(
            "restaurant_key", "other_product_key", "other_product_orders"
        ),
        count_orders(lines.drop("product_key").distinct(), "restaurant_orders"),
    )
    joined = reduce(
        lambda acc, df: lookup(acc, df, df.columns[:-1]), count_dfs, pair_counts
    )
    lift = "double(pair_orders) * restaurant_orders / (double(product_orders) * other_product_orders) AS lift"
    return joined.selectExpr(
        *pair_counts.columns, *(df.columns[-1] for df in count_dfs), lift
    )


def prices_charged(current: CurrentState, restaurant_documents: DataFrame) -> DataFrame:
    """Compare the price charged on each sale line with the menu price as of the order time."""
    orders = materialize(
        current.known_orders().select("order_key", "restaurant_key", "order_date")
    ).rows
    menu_versions = get_restaurant_versions(restaurant_documents)
    orders_with_version = as_of_join(
        orders, menu_versions, ["restaurant_key"], at="order_date", since="update_ts"
    )
    lines = lookup(
        current.paid_lines(["quantity", "price"]), orders_with_version, "order_key"
    )
    menu_items = extract_menu_items(
        get_restaurant_versions(restaurant_documents, "menu").select("seq", "menu")
    )
    return lookup(lines, menu_items, ["seq", "product_key"], "left").selectExpr(
        "order_key",
        "product_key",
        "restaurant_key",
        "quantity",
        "price AS charged_price",
        "product_price AS menu_price",
        f"CAST((price - product_price) * quantity AS {MONEY}) AS overcharge",
    )


def reconcile_orders(current: CurrentState) -> DataFrame:
    """Reconcile each closed order's cost with its sale lines and deliveries. `verdict` reports the first mismatch."""
    line_totals = (
        current.paid_lines(["total_sum"])
        .groupBy("order_key")
        .agg(F.sum("total_sum").cast(MONEY).alias("lines_sum"))
    )
    delivery_totals = (
        current.courier_deliveries()
        .groupBy("order_key")
        .agg(
            F.count("*").alias("deliveries"),
            F.sum("delivery_sum").cast(COURIER_MONEY).alias("delivery_sum"),
        )
    )
    joined = (
        current.closed_orders()
        .join(line_totals, "order_key", "left")
        .join(delivery_totals, "order_key", "left")
        .selectExpr(
            "order_key",
            "cost AS order_cost",
            "lines_sum",
            "zeroifnull(deliveries) AS deliveries",
            "delivery_sum",
        )
    )
    verdict = """CASE
        WHEN order_cost IS NULL THEN 'no_cost'
        WHEN lines_sum IS NULL THEN 'no_payment'
        WHEN lines_sum != order_cost THEN 'payment_differs'
        WHEN deliveries = 0 THEN 'no_delivery'
        WHEN deliveries > 1 THEN 'several_deliveries'
        WHEN delivery_sum != round(order_cost, 2) THEN 'delivery_differs'
        ELSE 'ok'
    END"""
    return joined.withColumn("verdict", F.expr(verdict))
