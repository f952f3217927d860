"""Builders for small landing tables and helpers for inspecting results. All names and IDs are synthetic."""

import json
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffin.plans.statements import with_ctes
from tiffin.session import build_session
from tiffin.sources.landed import LANDING_DAY, SCHEMAS

NOON = datetime(2024, 2, 10, 12)


def start_session() -> SparkSession:
    """Start a test session in a time zone with DST, to expose unintended conversions of naive timestamps.

    Failed tasks are retried once to mimic a cluster. The JVM is tuned for many short jobs rather than long ones.
    """
    session = build_session(
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def create_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def create_df(spark, rows: list[tuple], schema: str) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        create_arrow_table([dict(zip(columns, row)) for row in rows], schema), schema
    )


def write_sources(source_dir: Path, **tables: list[dict]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            source_dir / f"{name}.parquet",
        )
    return str(source_dir)


def append_daily_partitions(source_dir: Path, name: str, rows: list[dict]) -> None:
    """Append rows to a table partitioned by landing day, writing one file per partition."""
    for day in sorted({row["landed_ts"].date() for row in rows}):
        partition_dir = source_dir / f"{name}.parquet" / f"{LANDING_DAY}={day}"
        partition_dir.mkdir(parents=True)
        partition_rows = [row for row in rows if row["landed_ts"].date() == day]
        pq.write_table(
            create_arrow_table(partition_rows, SCHEMAS[name]),
            partition_dir / "rows.parquet",
        )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, df.selectExpr(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_multiset(table: pa.Table) -> Counter:
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query on the landing tables in `source_dir`. The query may reference the shared CTEs."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        return connection.sql(with_ctes(sql)).to_arrow_table()


def _landing_metadata(seq: int) -> dict:
    return {"seq": seq, "landed_ts": NOON + timedelta(minutes=seq)}


def _document(seq: int, key: str) -> dict:
    return _landing_metadata(seq) | {
        "object_id": key,
        "update_ts": NOON + timedelta(seconds=seq),
    }


def order(seq, key, status="CLOSED", restaurant="r1", user="u1", **fields) -> dict:
    order_fields = {
        "order_date": NOON,
        "final_status": status,
        "restaurant": {"id": restaurant},
        "order_user": {"id": user},
    }
    return _document(seq, key) | order_fields | fields


def restaurant(seq, key="r1", name="Soup Hut", products=("p1", "p2"), **fields) -> dict:
    menu = [
        {"_id": product, "name": f"dish {product}", "price": Decimal(10)}
        for product in products
    ]
    return _document(seq, key) | {"name": name, "menu": menu} | fields


def user(seq, key="u1", name="Kim", login="kim", **fields) -> dict:
    return _document(seq, key) | {"name": name, "login": login} | fields


def rank(rank_id, percent=2, threshold=0) -> dict:
    bonus_fields = {
        "bonus_percent": Decimal(percent),
        "min_payment_threshold": Decimal(threshold),
    }
    return {"id": rank_id, "name": f"rank {rank_id}"} | bonus_fields


def line(product="p1", cost=100, paid=0, granted=0, **fields) -> dict:
    amounts = {
        "price": cost,
        "quantity": 1,
        "product_cost": cost,
        "bonus_payment": paid,
        "bonus_grant": granted,
    }
    return {"product_id": product, "product_name": f"dish {product}"} | amounts | fields


def payment(event_id, order_key, *lines, account=1, **fields) -> dict:
    payload = {
        "user_id": account,
        "order_id": order_key,
        "order_date": str(NOON),
        "product_payments": lines,
    }
    event = {
        "id": event_id,
        "event_ts": NOON,
        "event_type": "bonus_transaction",
        "event_value": json.dumps(payload),
    }
    return event | {"landed_ts": _landing_metadata(event_id)["landed_ts"]} | fields


def courier(seq, key="c1", name="Alex", **fields) -> dict:
    return (
        _landing_metadata(seq)
        | {"payload": json.dumps({"_id": key, "name": name})}
        | fields
    )


def delivery(
    seq,
    key,
    order_id="o1",
    courier_id="c1",
    order_ts=NOON,
    landed_ts=None,
    **payload_fields,
) -> dict:
    payload = {
        "delivery_id": key,
        "order_id": order_id,
        "courier_id": courier_id,
        "address": "Old Town, Mill Lane, 1",
        "order_ts": order_ts,
        "delivery_ts": order_ts + timedelta(minutes=30),
        "rate": 5,
        "sum": 100,
        "tip_sum": 0,
    }
    metadata = _landing_metadata(seq) | ({"landed_ts": landed_ts} if landed_ts else {})
    return metadata | {"payload": json.dumps(payload | payload_fields, default=str)}
