"""Table definitions for the warehouse.

`stg` holds the latest raw state of each source, `dds` the dimensions and facts, and `cdm` the marts. `ops` holds
pending records and data quality findings; `quarantine` holds invalid rows, in one table per load to avoid write
conflicts. A `_key` column is a natural key (the source's string id); an `_id` column in `dds` is a surrogate key.
"""

from tiffin.functions.payouts import COURIER_MONEY, MONEY
from tiffin.warehouse.table import Table

TEXT = "string"
INT = "int"
BIGINT = "bigint"
DATE = "date"
TIME = "timestamp_ntz"


def _non_negative_checks(*columns: str) -> tuple[str, ...]:
    return tuple(f"{column} >= 0" for column in columns)


def _define_staging_table(name: str, **extra_columns: str) -> Table:
    """Define a table of raw JSON per source key. `seq` is the retained row's; `arrival` is the key's minimum seq."""
    columns = dict(
        object_id=TEXT,
        object_value=TEXT,
        **extra_columns,
        seq=BIGINT,
        landed_ts=TIME,
        arrival=BIGINT,
    )
    return Table(name, columns, key=("object_id",))


# This table has no data files. Its few rows are stored in every commit, so cursors and data are updated atomically.
WORKFLOW_STATE = Table(
    "ops.workflow_state",
    dict(workflow_key=TEXT, workflow_settings=TEXT),
    key=("workflow_key",),
)

STG_RANKS = Table(
    "stg.bonussystem_ranks",
    dict(rank_id=BIGINT, name=TEXT, bonus_percent=MONEY, min_payment_threshold=MONEY),
    key=("rank_id",),
    zero_default=("bonus_percent", "min_payment_threshold"),
    checks=_non_negative_checks("bonus_percent", "min_payment_threshold"),
)
STG_BONUS_USERS = Table(
    "stg.bonussystem_users",
    dict(account_id=BIGINT, order_user_id=TEXT),
    key=("order_user_id",),
)
STG_EVENTS = Table(
    "stg.bonussystem_events",
    dict(
        event_id=BIGINT,
        event_ts=TIME,
        event_type=TEXT,
        event_value=TEXT,
        landed_ts=TIME,
    ),
    key=("event_id",),
)
STG_ORDERS = _define_staging_table("stg.ordersystem_orders", update_ts=TIME)
STG_RESTAURANTS = _define_staging_table("stg.ordersystem_restaurants", update_ts=TIME)
STG_USERS = _define_staging_table("stg.ordersystem_users", update_ts=TIME)
STG_COURIERS = _define_staging_table("stg.api_couriers")
STG_DELIVERIES = _define_staging_table("stg.api_deliveries")

DM_RESTAURANTS = Table(
    "dds.dm_restaurants",
    dict(restaurant_key=TEXT, restaurant_name=TEXT, active_from=TIME, active_to=TIME),
    key=("restaurant_key",),
)
DM_USERS = Table(
    "dds.dm_users",
    dict(user_key=TEXT, user_name=TEXT, user_login=TEXT, seq=BIGINT),
    key=("user_key",),
)
DM_TIMESTAMPS = Table(
    "dds.dm_timestamps",
    dict(ts=TIME, ts_year=INT, ts_month=INT, ts_day=INT, ts_time=TEXT, ts_date=DATE),
    key=("ts",),
    checks=(
        "ts_year BETWEEN 2020 AND 2499",
        "ts_month BETWEEN 0 AND 12",
        "ts_day BETWEEN 0 AND 31",
    ),
)
DM_PRODUCTS = Table(
    "dds.dm_products",
    dict(
        product_key=TEXT,
        restaurant_id=BIGINT,
        menu_position=INT,
        product_name=TEXT,
        product_price=MONEY,
        active_from=TIME,
        active_to=TIME,
    ),
    key=("product_key",),
    zero_default=("product_price",),
    checks=_non_negative_checks("product_price"),
    foreign_keys={"restaurant_id": (DM_RESTAURANTS, "id")},
)
# An order and its sale lines stay in the `first_day` partition: the `order_day` at the time of its first load.
DM_ORDERS = Table(
    "dds.dm_orders",
    dict(
        order_key=TEXT,
        order_status=TEXT,
        user_id=BIGINT,
        restaurant_id=BIGINT,
        timestamp_id=BIGINT,
        arrival=BIGINT,
        order_day=DATE,
        first_day=DATE,
    ),
    key=("order_key",),
    foreign_keys={
        "user_id": (DM_USERS, "id"),
        "restaurant_id": (DM_RESTAURANTS, "id"),
        "timestamp_id": (DM_TIMESTAMPS, "id"),
    },
    partitioned_by="first_day",
)
DM_COURIERS = Table(
    "dds.dm_couriers", dict(courier_key=TEXT, courier_name=TEXT), key=("courier_key",)
)

DELIVERY_VALUE_COLUMNS = dict(
    order_ts=TIME,
    delivery_ts=TIME,
    address=TEXT,
    rate=INT,
    delivery_sum=COURIER_MONEY,
    tip_sum=COURIER_MONEY,
)
_DELIVERY_RECORD_COLUMNS = dict(
    delivery_key=TEXT,
    order_key=TEXT,
    courier_key=TEXT,
    **DELIVERY_VALUE_COLUMNS,
    seq=BIGINT,
)

# A delivery is `withdrawn` while a newer record for it cannot be loaded. It keeps its values but is not paid out.
DM_DELIVERIES = Table(
    "dds.dm_deliveries",
    dict(
        delivery_key=TEXT,
        order_key=TEXT,
        order_id=BIGINT,
        courier_id=BIGINT,
        **DELIVERY_VALUE_COLUMNS,
        seq=BIGINT,
        withdrawn="boolean",
        order_day=DATE,
    ),
    key=("delivery_key",),
    optional=("order_id",),
    zero_default=("delivery_sum", "tip_sum"),
    foreign_keys={
        "courier_id": (DM_COURIERS, "id"),
        "order_id": (DM_ORDERS, "id"),
        "order_key": (DM_ORDERS, "order_key"),
    },
    partitioned_by="order_day",
)

_SALE_MEASURES = dict(
    quantity=INT, price=MONEY, total_sum=MONEY, bonus_payment=MONEY, bonus_grant=MONEY
)

FCT_PRODUCT_SALES = Table(
    "dds.fct_product_sales",
    dict(
        order_id=BIGINT,
        product_id=BIGINT,
        **_SALE_MEASURES,
        event_id=BIGINT,
        line_position=INT,
        first_day=DATE,
    ),
    key=("order_id", "product_id"),
    zero_default=tuple(_SALE_MEASURES),
    checks=_non_negative_checks(*_SALE_MEASURES),
    foreign_keys={"order_id": (DM_ORDERS, "id"), "product_id": (DM_PRODUCTS, "id")},
    partitioned_by="first_day",
    key_fixes_day=True,
)
# A surrogate key is null only if the fact was loaded directly from the feeds, before that dimension.
FCT_COURIER_DELIVERIES = Table(
    "dds.fct_couriers_deliveries",
    dict(
        delivery_key=TEXT,
        order_key=TEXT,
        courier_key=TEXT,
        courier_name=TEXT,
        order_ts=TIME,
        delivery_ts=TIME,
        delivery_price=MONEY,
        rate=INT,
        tip_sum=MONEY,
        delivery_id=BIGINT,
        order_id=BIGINT,
        courier_id=BIGINT,
        order_day=DATE,
    ),
    key=("delivery_key", "courier_key", "order_key"),
    optional=("tip_sum", "delivery_id", "order_id", "courier_id"),
    zero_default=("delivery_price",),
    checks=_non_negative_checks("delivery_price"),
    foreign_keys={
        "delivery_key": (DM_DELIVERIES, "delivery_key"),
        "order_key": (DM_ORDERS, "order_key"),
        "courier_key": (DM_COURIERS, "courier_key"),
        "delivery_id": (DM_DELIVERIES, "id"),
        "order_id": (DM_ORDERS, "id"),
        "courier_id": (DM_COURIERS, "id"),
    },
    partitioned_by="order_day",
)

_SETTLEMENT_MEASURES = dict(
    orders_count=BIGINT,
    orders_total_sum=MONEY,
    orders_bonus_payment_sum=MONEY,
    orders_bonus_granted_sum=MONEY,
    order_processing_fee=MONEY,
    restaurant_reward_sum=MONEY,
)
SETTLEMENT_REPORT = Table(
    "cdm.dm_settlement_report",
    dict(
        restaurant_key=TEXT,
        settlement_date=DATE,
        restaurant_name=TEXT,
        **_SETTLEMENT_MEASURES,
    ),
    key=("restaurant_key", "settlement_date"),
    zero_default=tuple(_SETTLEMENT_MEASURES),
)


def _build_ledger_table(name: str, key: tuple[str, ...]) -> Table:
    """Define a courier ledger. `rate_sum` lets corrections update the exact mean without rescanning the month."""
    columns = dict(
        courier_key=TEXT,
        settlement_year=INT,
        settlement_month=INT,
        courier_name=TEXT,
        orders_count=BIGINT,
        orders_total_sum=COURIER_MONEY,
        rate_avg="decimal(4,2)",
        order_processing_fee=COURIER_MONEY,
        courier_order_sum=COURIER_MONEY,
        courier_tips_sum=COURIER_MONEY,
        courier_reward_sum=COURIER_MONEY,
        rate_sum=BIGINT,
    )
    amount_columns = (
        column for column, sql_type in columns.items() if sql_type == COURIER_MONEY
    )
    return Table(
        name,
        columns,
        key,
        optional=("rate_avg",),
        zero_default=("orders_count", *amount_columns),
    )


COURIER_LEDGER = _build_ledger_table(
    "cdm.dm_courier_ledger", ("courier_key", "settlement_year", "settlement_month")
)

PENDING_ORDERS = Table(
    "ops.waiting_orders",
    dict(
        order_key=TEXT,
        order_status=TEXT,
        user_key=TEXT,
        restaurant_key=TEXT,
        order_date=TIME,
        arrival=BIGINT,
        waits_for=TEXT,
    ),
    key=("order_key",),
)
UNMATCHED_DELIVERIES = Table(
    "ops.unmatched_deliveries",
    dict(**_DELIVERY_RECORD_COLUMNS, waits_for=TEXT),
    key=("delivery_key", "seq"),
)
DEAD_LETTERS = Table(
    "ops.payment_dead_letters",
    dict(
        event_id=BIGINT,
        order_key=TEXT,
        reason=TEXT,
        waits_for=TEXT,
        line_count=INT,
        unknown_lines=INT,
        amount=MONEY,
        event_ts=TIME,
        event_type=TEXT,
        event_value=TEXT,
        landed_ts=TIME,
    ),
    key=("event_id",),
    optional=("amount",),
)
DUPLICATE_DELIVERY_ORDERS = Table(
    "ops.orders_delivered_twice",
    dict(order_key=TEXT, occurrences=BIGINT),
    key=("order_key",),
)
DUPLICATE_DELIVERIES = Table(
    "ops.deliveries_held_twice",
    dict(delivery_key=TEXT, occurrences=BIGINT),
    key=("delivery_key",),
)


def _build_quarantine_table(load_name: str) -> Table:
    """Define a quarantine table. `row_id` is the source seq or id; `position` locates a menu entry (0 = whole row)."""
    columns = dict(row_id=BIGINT, position=INT, fault=TEXT, content=TEXT)
    key = ("row_id", "position")
    return Table(
        f"quarantine.{load_name}",
        columns,
        key,
        optional=("content",),
        zero_default=("position",),
    )


QUARANTINE_TABLES = {
    load_name: _build_quarantine_table(load_name)
    for load_name in (
        "ranks",
        "bonus_users",
        "courier_feed",
        "delivery_feed",
        "restaurants",
        "users",
        "menu_entries",
        "orders",
        "payments",
        "couriers",
        "deliveries",
    )
}

STAGING_TABLES = (
    STG_RANKS,
    STG_BONUS_USERS,
    STG_EVENTS,
    STG_ORDERS,
    STG_RESTAURANTS,
    STG_USERS,
    STG_COURIERS,
    STG_DELIVERIES,
)
DDS_TABLES = (
    DM_RESTAURANTS,
    DM_USERS,
    DM_TIMESTAMPS,
    DM_PRODUCTS,
    DM_ORDERS,
    DM_COURIERS,
    DM_DELIVERIES,
    FCT_PRODUCT_SALES,
    FCT_COURIER_DELIVERIES,
)
PAYEE_DIMENSIONS = (DM_RESTAURANTS, DM_COURIERS)
MART_TABLES = (SETTLEMENT_REPORT, COURIER_LEDGER)
LAYER_TABLES = (*STAGING_TABLES, *DDS_TABLES, *MART_TABLES)
OPS_TABLES = (
    PENDING_ORDERS,
    UNMATCHED_DELIVERIES,
    DEAD_LETTERS,
    DUPLICATE_DELIVERY_ORDERS,
    DUPLICATE_DELIVERIES,
    *QUARANTINE_TABLES.values(),
)

# The tables below belong to optional jobs and streams and are created on first write.

ORDER_KEYS = Table("dds.order_keys", dict(order_key=TEXT), key=("order_key",))
RESTAURANT_NAMES = Table(
    "dds.restaurant_names",
    dict(restaurant_key=TEXT, update_ts=TIME, restaurant_name=TEXT, seq=BIGINT),
    key=("restaurant_key", "update_ts"),
)
RESTAURANT_HISTORY = Table(
    "dds.restaurant_history",
    dict(
        restaurant_key=TEXT,
        version_no=INT,
        restaurant_name=TEXT,
        active_from=TIME,
        active_to=TIME,
        is_current="boolean",
    ),
    key=("restaurant_key", "version_no"),
)
PRODUCT_HISTORY = Table(
    "dds.product_history",
    dict(
        restaurant_key=TEXT,
        product_key=TEXT,
        active_from=TIME,
        active_to=TIME,
        product_name=TEXT,
        product_price=MONEY,
    ),
    key=("restaurant_key", "product_key", "active_from"),
)
STRICT_DELIVERIES = Table(
    "dds.strict_deliveries", _DELIVERY_RECORD_COLUMNS, key=("delivery_key",)
)
STRICT_BATCHES = Table(
    "ops.strict_batches",
    dict(
        landed_ts=TIME,
        rows_read=BIGINT,
        faulty_rows=BIGINT,
        first_faulty_seq=BIGINT,
        committed="boolean",
        table_rows=BIGINT,
    ),
    key=("landed_ts",),
    optional=("first_faulty_seq",),
)
LATEST_COURIER_LEDGER = _build_ledger_table(
    "cdm.dm_courier_ledger_latest", ("courier_key",)
)
_TRANSFER_AMOUNTS = dict.fromkeys(
    ("earned_to_date", "paid_before", "transfer_sum", "overpaid_sum"), "decimal(19,2)"
)
PAYOUT_JOURNAL = Table(
    "cdm.payout_journal",
    dict(close_date=DATE, payee_type=TEXT, payee_key=TEXT, **_TRANSFER_AMOUNTS),
    key=("close_date", "payee_type", "payee_key"),
    checks=_non_negative_checks("paid_before", "transfer_sum", "overpaid_sum"),
    partitioned_by="close_date",
)
DAILY_CUSTOMERS = Table(
    "cdm.daily_customers",
    dict(
        restaurant_key=TEXT,
        order_day=DATE,
        orders_count=BIGINT,
        customers_sketch="binary",
    ),
    key=("restaurant_key", "order_day"),
)

LIVE_ORDERS = Table(
    "live.orders",
    dict(
        order_key=TEXT,
        seq=BIGINT,
        update_ts=TIME,
        order_status=TEXT,
        order_date=TIME,
        restaurant_key=TEXT,
        user_key=TEXT,
        cost=MONEY,
        fault=TEXT,
    ),
    key=("order_key",),
    optional=(
        "order_status",
        "order_date",
        "restaurant_key",
        "user_key",
        "cost",
        "fault",
    ),
)
LIVE_SALE_LINES = Table(
    "live.sale_lines",
    dict(
        order_key=TEXT,
        product_key=TEXT,
        total_sum=MONEY,
        bonus_payment=MONEY,
        bonus_grant=MONEY,
        event_id=BIGINT,
        line_position=INT,
    ),
    key=("order_key", "product_key"),
)
_DELIVERY_PAYOUT_COLUMNS = dict(
    order_key=TEXT,
    courier_key=TEXT,
    order_ts=TIME,
    rate=INT,
    delivery_sum=COURIER_MONEY,
    tip_sum=COURIER_MONEY,
)
LIVE_DELIVERIES = Table(
    "live.deliveries",
    dict(delivery_key=TEXT, seq=BIGINT, **_DELIVERY_PAYOUT_COLUMNS, fault=TEXT),
    key=("delivery_key",),
    optional=(*_DELIVERY_PAYOUT_COLUMNS, "fault"),
)
SEEN_EVENTS = Table(
    "live.seen_events",
    dict(
        event_id=BIGINT,
        window_start=TIME,
        is_payment="boolean",
        is_faulty="boolean",
        amount=MONEY,
    ),
    key=("event_id",),
)
INGEST_WINDOWS = Table(
    "live.ingest_windows",
    dict(
        window_start=TIME,
        event_count=BIGINT,
        payments=BIGINT,
        faulty_payments=BIGINT,
        payment_sum=MONEY,
        last_event_id=BIGINT,
    ),
    key=("window_start",),
)
SEEN_PAYMENTS = Table(
    "live.seen_payments",
    dict(event_id=BIGINT, order_key=TEXT, event_ts=TIME),
    key=("event_id",),
)
SEEN_DELIVERIES = Table(
    "live.seen_handovers",
    dict(
        delivery_seq=BIGINT,
        order_key=TEXT,
        delivery_key=TEXT,
        courier_key=TEXT,
        delivery_ts=TIME,
    ),
    key=("delivery_seq",),
)
PAYMENT_MATCHES = Table(
    "live.payment_matches",
    dict(
        event_id=BIGINT,
        delivery_seq=BIGINT,
        order_key=TEXT,
        delivery_key=TEXT,
        courier_key=TEXT,
        seconds_to_door="double",
    ),
    key=("event_id", "delivery_seq"),
)

OPTIONAL_TABLES = (
    ORDER_KEYS,
    RESTAURANT_NAMES,
    RESTAURANT_HISTORY,
    PRODUCT_HISTORY,
    STRICT_DELIVERIES,
    STRICT_BATCHES,
    LATEST_COURIER_LEDGER,
    PAYOUT_JOURNAL,
    DAILY_CUSTOMERS,
    LIVE_ORDERS,
    LIVE_SALE_LINES,
    LIVE_DELIVERIES,
    SEEN_EVENTS,
    INGEST_WINDOWS,
    SEEN_PAYMENTS,
    SEEN_DELIVERIES,
    PAYMENT_MATCHES,
)
TABLES = {table.name: table for table in (*LAYER_TABLES, *OPS_TABLES, *OPTIONAL_TABLES)}
