"""Validate the raw sources against the warehouse's required fields, ranges, unique keys and foreign keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.entities.current import CurrentState, filter_orders_with_known_dimensions
from tiffin.entities.documents import (
    COLLECTIONS,
    ORDER_YEAR_RANGE,
    ORDERS,
    menu_entries,
)
from tiffin.entities.faults import filter_valid
from tiffin.entities.feeds import DELIVERIES, FEEDS
from tiffin.entities.payments import (
    LINE_NUMERIC_FIELDS,
    PAYMENT_JSON,
    is_payment,
    explode_payment_lines,
    payments,
)
from tiffin.functions.payouts import MONEY
from tiffin.operators.dedup import find_duplicate_keys
from tiffin.operators.scratch import materialize
from tiffin.operators.unions import labelled_union, union_all
from tiffin.sources.landed import Sources


def count_missing_values(sources: Sources) -> DataFrame:
    """Count the raw rows missing each required field per source, and report the first. Each source is read once."""
    results = {}
    for collection in COLLECTIONS:
        checks = {
            name: F.col(name).isNull() for name in ("update_ts", *collection.required)
        }
        results[collection.source] = _count_missing(
            sources.table(collection.source), checks, "seq"
        )

    json_sources = [
        (feed.source, sources.spread(feed.source), feed.payload, "seq")
        for feed in FEEDS
    ]
    for source, df, parser, id_column in [
        *json_sources,
        ("bonus_outbox", _read_raw_payments(sources), PAYMENT_JSON, "id"),
    ]:
        checks = {
            key: F.array_contains("absent_keys", key) for key in parser.required_keys
        }
        results[source] = _count_missing(
            parser.parse(df).where("value IS NOT NULL"), checks, id_column
        )
    return labelled_union("source", results)


def count_range_violations(sources: Sources) -> DataFrame:
    """Count the parseable raw values and violations per range rule, and report the minimum and maximum values."""
    menu = sources.table("restaurant_docs").select(
        F.explode("menu.price").alias("price")
    )
    lines = (
        PAYMENT_JSON.parse(_read_raw_payments(sources))
        .select(F.inline("value.product_payments"))
        .select(*LINE_NUMERIC_FIELDS)
    )
    delivery_sums = DELIVERIES.payload.parse(sources.spread(DELIVERIES.source)).select(
        "value.sum"
    )
    ranks = sources.table("bonus_ranks").select(
        "bonus_percent", "min_payment_threshold"
    )
    years = sources.table(ORDERS.source).select(F.year("order_date").alias("year"))
    non_negative_inputs = {
        "menu": menu,
        "line": lines,
        "delivery": delivery_sums,
        "rank": ranks,
    }
    results = [
        _check_range(entity, df, lowest=0) for entity, df in non_negative_inputs.items()
    ]
    return union_all([*results, _check_range("order", years, *ORDER_YEAR_RANGE)])


def find_key_collisions(current: CurrentState, accounts: DataFrame) -> DataFrame:
    """Find the key values that would violate a unique constraint in the warehouse."""

    def select_keys(df: DataFrame, first_key: str, second_key: str = "''") -> DataFrame:
        return df.selectExpr(
            f"{first_key} AS key_value", f"{second_key} AS second_value"
        )

    keys_by_rule = {
        "delivery_order": select_keys(
            filter_valid(current.records(DELIVERIES)), "order_key"
        ),
        "product": select_keys(
            filter_valid(menu_entries(current.known_restaurants())), "product_key"
        ),
        "bonus_user": select_keys(
            accounts.where("order_user_id IS NOT NULL"), "order_user_id"
        ),
        "order_product": select_keys(
            explode_payment_lines(filter_valid(payments(current.events()))),
            "order_key",
            "product_key",
        ),
    }
    return find_duplicate_keys(
        labelled_union("rule", keys_by_rule), ["rule", "key_value", "second_value"]
    )


def find_orphan_keys(current: CurrentState) -> DataFrame:
    """Find the foreign keys in valid rows that have no known parent, with a reference count per relation and key.

    References are aggregated before the join to avoid skew from hot keys.
    """

    def extract_references(df: DataFrame, **ids_by_relation: str) -> DataFrame:
        stack_args = ", ".join(
            f"'{relation}', {ids}" for relation, ids in ids_by_relation.items()
        )
        stacked = filter_valid(df).selectExpr(
            f"stack({len(ids_by_relation)}, {stack_args}) AS (relation, ids)"
        )
        return stacked.select("relation", F.explode("ids").alias("missing_key"))

    restaurants = current.known_restaurants()
    users = current.known_users()
    orders = materialize(
        current.documents(ORDERS).select(
            "order_key", "restaurant_key", "user_key", "fault"
        )
    ).rows
    references = [
        extract_references(
            orders,
            order_restaurant="array(restaurant_key)",
            order_user="array(user_key)",
        ),
        extract_references(
            payments(current.events()),
            payment_order="array(order_key)",
            line_product="lines.product_id",
        ),
        extract_references(
            current.records(DELIVERIES),
            delivery_order="array(order_key)",
            delivery_courier="array(courier_key)",
        ),
    ]
    parents = {
        "restaurant": restaurants,
        "user": users,
        "order": filter_orders_with_known_dimensions(orders, restaurants, users),
        "product": current.known_products(),
        "courier": current.known_couriers(),
    }
    parent_keys = {
        entity: df.selectExpr(f"{entity}_key AS missing_key")
        for entity, df in parents.items()
    }
    return (
        union_all(references)
        .groupBy("relation", "missing_key")
        .agg(F.count("*").alias("orphans"))
        .withColumn("parent", F.substring_index("relation", "_", -1))
        .join(
            labelled_union("parent", parent_keys),
            ["missing_key", "parent"],
            "left_anti",
        )
        .select("relation", "missing_key", "orphans")
    )


def _read_raw_payments(sources: Sources) -> DataFrame:
    return sources.spread("bonus_outbox").where(is_payment())


def _count_missing(
    df: DataFrame, checks: Mapping[str, Column], id_column: str
) -> DataFrame:
    field_stats = (
        F.struct(
            F.lit(field).alias("field"),
            F.count("*").alias("rows_checked"),
            F.count_if(is_missing).alias("violations"),
            F.min(F.when(is_missing, F.col(id_column))).alias("first_row"),
        )
        for field, is_missing in checks.items()
    )
    return df.agg(F.array(*field_stats).alias("fields")).select(F.inline("fields"))


def _check_range(
    entity: str, df: DataFrame, lowest: int, highest: int | None = None
) -> DataFrame:
    rule_stats = (
        F.struct(
            F.lit(f"{entity}.{name}").alias("rule"),
            F.count(name).alias("values_checked"),
            F.count_if((F.col(name) < lowest) | (F.col(name) > highest)).alias(
                "violations"
            ),
            F.min(name).cast(MONEY).alias("min_value"),
            F.max(name).cast(MONEY).alias("max_value"),
        )
        for name in df.columns
    )
    return df.agg(F.array(*rule_stats).alias("rules")).select(F.inline("rules"))
