"""End-to-end tests of the warehouse lifecycle through the CLI and the operations queries."""

import json
import re
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import (
    NOON,
    courier,
    delivery,
    order,
    payment,
    restaurant,
    collect_sorted_rows,
    run_sql,
    user,
)
from tiffin.cli import main
from tiffin.jobs import staging
from tiffin.jobs.registry import JOBS
from tiffin.plans import all_queries
from tiffin.plans.operations import queries
from tiffin.warehouse import catalog
from tiffin.warehouse.store import Warehouse

STAR_SCHEMA_SETTLEMENT_SQL = """
    SELECT restaurant_key, ts_date, count(DISTINCT order_id) AS orders_count, sum(total_sum) AS total
    FROM dds_fct_product_sales
    JOIN dds_dm_orders AS orders ON orders.id = order_id AND order_status = 'CLOSED'
    JOIN dds_dm_restaurants AS restaurants ON restaurants.id = restaurant_id
    JOIN dds_dm_timestamps AS calendar ON calendar.id = timestamp_id
    GROUP BY ALL"""
DIMENSION_LEDGER_SQL = """
    SELECT courier_key, year(order_ts) AS year, month(order_ts) AS month, count(*) AS trips, sum(tip_sum) AS tips
    FROM dds_dm_deliveries JOIN dds_dm_couriers AS couriers ON couriers.id = courier_id
    WHERE NOT withdrawn
    GROUP BY ALL"""
SURROGATE_KEY_LEDGER_SQL = """
    SELECT couriers.courier_key, year(trips.order_ts) AS year, month(trips.order_ts) AS month, count(*) AS trips,
           sum(trips.tip_sum) AS tips
    FROM dds_fct_couriers_deliveries AS fact
    JOIN dds_dm_deliveries AS trips ON trips.id = fact.delivery_id
    JOIN dds_dm_couriers AS couriers ON couriers.id = fact.courier_id
    JOIN dds_dm_orders AS orders ON orders.id = fact.order_id AND orders.order_key = fact.order_key
    GROUP BY ALL"""


@pytest.fixture
def tiffin(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout else None

    return run_cli


def test_incremental_runs_keep_both_marts_consistent_with_detail_layer(
    spark, tiffin, tangled_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse_args = ("--warehouse", warehouse.root)
    run_args = ("run", "--sources", tangled_dir, "--warehouse", warehouse.root)
    assert catalog.SETTLEMENT_REPORT.name in tiffin("init", *warehouse_args)
    assert tiffin("init", *warehouse_args) == []

    assert tiffin(*run_args, "--as-of", "2024-03-01")["settlement"] > 0
    assert tiffin(*run_args, "--validate")["ledger"] > 0
    status_after_load = tiffin("status", *warehouse_args)
    tiffin(*run_args)
    assert tiffin("status", *warehouse_args) == status_after_load
    assert tiffin(*run_args, "--jobs", "settlement_upsert", "ledger_upsert") == {
        "settlement_upsert": 0,
        "ledger_upsert": 0,
    }

    assert tiffin("compact", *warehouse_args)
    assert tiffin("status", *warehouse_args)["rows"] == status_after_load["rows"]
    for mart, statement, total_col in [
        (catalog.SETTLEMENT_REPORT, STAR_SCHEMA_SETTLEMENT_SQL, "orders_total_sum"),
        (catalog.COURIER_LEDGER, DIMENSION_LEDGER_SQL, "courier_tips_sum"),
        (catalog.COURIER_LEDGER, SURROGATE_KEY_LEDGER_SQL, "courier_tips_sum"),
    ]:
        output_path = str(tmp_path / f"result{hash(statement)}")
        tiffin(
            "sql",
            statement,
            *warehouse_args,
            "--at-commit",
            status_after_load["commit"],
            "--output",
            output_path,
        )
        assert collect_sorted_rows(
            warehouse.read(mart), *mart.key, "orders_count", total_col
        ) == collect_sorted_rows(spark.read.parquet(output_path))


def test_courier_fact_load_strategies_are_complementary(tiffin, make_sources, tmp_path):
    deliveries = [
        delivery(day, f"d{day}", order_ts=NOON + timedelta(days=day))
        for day in range(5)
    ]
    dimension_sources = {
        "restaurant_docs": [restaurant(1)],
        "user_docs": [user(1)],
        "courier_feed": [courier(1)],
    }
    sources = make_sources(
        order_docs=[order(1, "o1")], delivery_feed=deliveries, **dimension_sources
    )
    path_args = ("--sources", sources.folder, "--warehouse", tmp_path)
    assert tiffin("run", *path_args, "--job-date", "2024-02-13")["courier_fact"] == 1
    assert tiffin("run", *path_args, "--jobs", "courier_fact_extend") == {
        "courier_fact_extend": 2
    }
    assert (
        tiffin("backfill", *path_args, "--first", "2024-02-12", "--last", "2024-02-12")
        == 1
    )
    assert tiffin("run", *path_args, "--jobs", "courier_fact_upsert") == {
        "courier_fact_upsert": 1
    }


def test_period_close_is_idempotent_and_single_run_has_no_drift(
    spark, tiffin, make_sources, tmp_path
):
    dimension_sources = {
        "restaurant_docs": [restaurant(1)],
        "user_docs": [user(1)],
        "courier_feed": [courier(1)],
    }
    sources = make_sources(
        order_docs=[order(1, "o1")],
        delivery_feed=[delivery(1, "d1"), delivery(2, "d2")],
        **dimension_sources,
    )
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    assert (
        tiffin("run", "--sources", sources.folder, *warehouse_args, "--batch-rows", 1)[
            "ingest_deliveries"
        ]
        == 2
    )
    assert [
        tiffin("close", *warehouse_args, "--date", "2024-03-01") for _ in range(2)
    ] == [1, 0]
    tiffin(
        "drift",
        "--sources",
        sources.folder,
        *warehouse_args,
        "--output",
        tmp_path / "drift",
    )
    assert spark.read.parquet(str(tmp_path / "drift")).isEmpty()


def test_pull_starts_from_imported_cursors(tiffin, make_sources, tmp_path):
    saved_state = {
        "workflow_key": "users_to_stg",
        "workflow_settings": '{"last_loaded_ts": "2024-02-10 12:00:01"}',
    }
    source_dir = make_sources(
        user_docs=[user(1), user(2, "u2")], workflow_state=[saved_state]
    ).folder
    collection_paths = {
        f"{entity}s": f"{source_dir}/{entity}_docs.parquet"
        for entity in ("order", "restaurant", "user")
    }
    config_path = tmp_path / "systems.json"
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    store_config = {
        "source_format": "parquet",
        "name_option": "path",
        "names": collection_paths,
    }
    config_path.write_text(json.dumps({"document_store": store_config}))
    tiffin("init", *warehouse_args, "--state-from", source_dir)
    assert tiffin("pull", *warehouse_args, "--systems", config_path) == {
        "orders": 0,
        "restaurants": 0,
        "users": 1,
    }


def test_stream_runs_until_source_is_exhausted(tiffin, make_sources, tmp_path):
    sources = make_sources(order_docs=[order(1, "o1"), order(2, "o1"), order(3, "o2")])
    tiffin(
        "stream", "latest_orders", "--sources", sources.folder, "--warehouse", tmp_path
    )
    assert tiffin("status", "--warehouse", tmp_path)["rows"] == {
        catalog.LIVE_ORDERS.name: 2
    }


def test_query_accepts_cli_parameters(spark, tiffin, tangled_dir, tmp_path):
    query_args = (
        "query",
        "page_listings",
        "--sources",
        tangled_dir,
        "--output",
        tmp_path / "pages",
    )
    tiffin(*query_args, "--set", "limit=2", "--set", "offset=1", "--set", "pages=1")
    positions = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "pages")), "page_offset", "page_position"
    )
    assert set(positions) == {(1, 1), (1, 2)}
    with pytest.raises(SystemExit, match="it has limit, offset"):
        tiffin(*query_args, "--set", "size=2")


def test_every_job_and_query_has_description(tiffin):
    descriptions = tiffin("describe")
    assert (descriptions["jobs"].keys(), descriptions["queries"].keys()) == (
        JOBS.keys(),
        all_queries().keys(),
    )
    assert all(descriptions["jobs"].values()) and all(descriptions["queries"].values())


def test_documented_queries_match_registered_queries():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == sorted(
        all_queries()
    )


def test_init_preserves_existing_rows(tiffin, warehouse, make_sources):
    warehouse.transact(
        staging.stage_events,
        make_sources(bonus_outbox=[payment(7, "o1")]).table("bonus_outbox"),
    )
    assert catalog.STG_EVENTS.name not in tiffin("init", "--warehouse", warehouse.root)
    assert collect_sorted_rows(warehouse.read(catalog.STG_EVENTS), "event_id") == [(7,)]


def test_init_preserves_saved_cursors(spark, tangled_dir):
    tables = {
        row.table_name: row
        for row in queries.init_warehouse_schemas(spark, tangled_dir).collect()
    }
    assert tables.keys() == {
        table.name
        for table in (
            *catalog.LAYER_TABLES,
            *catalog.OPS_TABLES,
            catalog.WORKFLOW_STATE,
        )
    }
    assert {
        name: row.row_count
        for name, row in tables.items()
        if row.row_count or not row.created
    } == {
        catalog.WORKFLOW_STATE.name: run_sql(
            tangled_dir, "FROM workflow_state"
        ).num_rows,
    }
    definition = tables[catalog.FCT_PRODUCT_SALES.name].definition
    assert (
        "total_sum decimal(19,5) NOT NULL DEFAULT 0" in definition
        and "UNIQUE (order_id, product_id)" in definition
    )


def test_dirty_sources_cause_no_constraint_violations(spark, tangled_dir):
    audit_rows = queries.check_warehouse_constraints(spark, tangled_dir).collect()
    assert {row.table_name for row in audit_rows} == {
        table.name for table in catalog.LAYER_TABLES
    }
    assert [row for row in audit_rows if row.violations] == []
