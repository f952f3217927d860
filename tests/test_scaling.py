"""Test the properties that matter on a cluster: scan pruning, skew handling and recovery from task failures."""

import re
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta
from io import StringIO
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    courier,
    delivery,
    append_daily_partitions,
    line,
    order,
    payment,
    restaurant,
    collect_sorted_rows,
    user,
    write_sources,
)
from tiffin.entities.current import Landed
from tiffin.jobs import courier_fact
from tiffin.jobs.registry import Run
from tiffin.jobs.runner import run_jobs
from tiffin.operators.lookup import lookup
from tiffin.operators.pairs import join_all_pairs
from tiffin.operators.prefilter import prefilter
from tiffin.operators.scratch import materialize
from tiffin.plans import all_queries
from tiffin.session import configure
from tiffin.sources.landed import Sources
from tiffin.warehouse import catalog, policies
from tiffin.warehouse.cursors import create_landing_cursor
from tiffin.warehouse.store import Warehouse


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def test_lookup_splits_skewed_key_against_aggregated_dimension(spark):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    fact_df = session.range(0, 90_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "uuid() AS filler"
    )
    dimension_df = session.range(90_000).groupBy(F.expr("id + 0 AS key")).count()
    joined_pdf = (
        lookup(fact_df, dimension_df, "key")
        .withColumn("task", F.spark_partition_id())
        .toArrow()
        .to_pandas()
    )
    assert len(joined_pdf) == 90_000
    assert joined_pdf[joined_pdf.key == 0].task.value_counts().max() < 9_000


def test_join_all_pairs_distributes_skewed_key_without_losing_pairs(spark):
    df = spark.range(900).selectExpr("IF(id < 600, 0, id) AS key", "id")
    pairs_df = join_all_pairs(df, df.toDF("key", "other"), ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    pairs_pdf = pairs_df.toArrow().to_pandas()
    assert (
        len(pairs_pdf)
        == len(pairs_pdf.drop_duplicates(["id", "other"]))
        == 600 * 600 + 300
    )
    assert pairs_pdf.task.value_counts().max() < len(pairs_pdf) / 3


def test_order_versions_use_map_side_deduplication_and_column_pruning(
    spark, sample_dir
):
    plan = get_query_plan(
        Landed(Sources(spark, sample_dir)).known_orders().select("order_key")
    )
    assert len(re.findall(r"row_number\(\), 1, Partial", plan)) == 3
    assert not re.search(r"ReadSchema: .*(order_items|note|cost|menu)", plan)


def test_validation_error_filter_does_not_reparse_json(spark, sample_dir):
    plan = get_query_plan(all_queries()["explode_payments"](spark, sample_dir))
    assert plan.count("from_json(") == 1
    assert "EqualTo(event_type,bonus_transaction)" in plan


@pytest.mark.parametrize(
    "name",
    [
        "platform_margin_monthly",
        "check_foreign_keys",
        "courier_ledger_per_order_floor",
        "user_bonus_ranks",
    ],
)
def test_report_plan_has_no_single_partition_nested_loop_or_python_udf(
    spark, sample_dir, name
):
    plan = get_query_plan(all_queries()[name](spark, sample_dir), "simple")
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


def test_backlog_and_prefilter_bounds_are_pushed_down_to_parquet(
    spark, warehouse, sample_dir
):
    documents_df = Sources(spark, sample_dir).table("order_docs")
    backlog = create_landing_cursor("any").backlog(
        warehouse.snapshot(), documents_df, "landed_ts", row_id="seq"
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(seq,", get_query_plan(backlog.rows)
    )
    filtered_df = prefilter(spark.range(5, 10).toDF("seq"))(documents_df)
    assert "GreaterThanOrEqual(seq,5), LessThanOrEqual(seq,9)" in get_query_plan(
        filtered_df
    )


def test_incremental_run_prunes_partitions_before_cursor(spark, warehouse, tmp_path):
    def land_and_ingest(*days: int) -> dict[str, int]:
        append_daily_partitions(
            tmp_path,
            "user_docs",
            [user(day, f"u{day}", landed_ts=NOON + timedelta(day)) for day in days],
        )
        return run_jobs(warehouse, Run(Sources(spark, str(tmp_path))), ["ingest_users"])

    assert land_and_ingest(1, 2) == {"ingest_users": 2}
    # Deliberately corrupt the oldest partition so that the run fails if it is read again.
    min(tmp_path.glob("user_docs.parquet/*/*.parquet")).write_text("not Parquet")
    assert land_and_ingest(3) == {"ingest_users": 1}


@pytest.fixture
def five_days(crowded_spark, tmp_path_factory):
    """Return a warehouse with one paid, delivered order per day for five days, and a function to run jobs on new rows."""
    warehouse = Warehouse(crowded_spark, str(tmp_path_factory.mktemp("warehouse")))
    tables = {
        "restaurant_docs": [restaurant(1)],
        "user_docs": [user(1)],
        "courier_feed": [courier(1)],
    }

    def run_pipeline(
        jobs: list[str], job_date: date | None = None, **new_rows: list[dict]
    ) -> dict[str, int]:
        tables.update(
            {name: tables.get(name, []) + rows for name, rows in new_rows.items()}
        )
        sources = Sources(
            crowded_spark, write_sources(tmp_path_factory.mktemp("sources"), **tables)
        )
        return run_jobs(warehouse, Run(sources, job_date, staged=False), jobs)

    run_pipeline(
        ["core", "courier_layer", "marts"],
        order_docs=[
            order(day, f"o{day}", order_date=noon_in_may(day)) for day in range(1, 6)
        ],
        bonus_outbox=[payment(day, f"o{day}", line()) for day in range(1, 6)],
        delivery_feed=[
            delivery(day, f"d{day}", f"o{day}", order_ts=noon_in_may(day))
            for day in range(1, 6)
        ],
    )
    return warehouse, run_pipeline


def noon_in_may(day: int) -> datetime:
    return datetime(2024, 5, day, 12)


def corrupt_partitions(warehouse: Warehouse, *days: int) -> None:
    """Deliberately corrupt the detail layer's partitions for the given days so that reading them fails."""
    for day in days:
        files = list(
            Path(warehouse.root).glob(f"dds/*/*/*={noon_in_may(day).date()}/*.parquet")
        )
        assert len(files) >= 4
        for file in files:
            file.write_text("not Parquet")


def test_load_window_and_high_water_mark_prune_unrelated_partitions(five_days):
    warehouse, run_pipeline = five_days
    run_pipeline(
        ["courier_layer"],
        delivery_feed=[delivery(6, "d1", order_ts=noon_in_may(1), rate=1)],
    )
    corrupt_partitions(warehouse, 1, 4)
    assert run_pipeline(["courier_fact"], noon_in_may(3).date()) == {"courier_fact": 2}
    assert courier_fact.high_water(warehouse.snapshot()) == noon_in_may(5)


def test_late_correction_and_new_order_skip_intermediate_partitions(five_days):
    warehouse, run_pipeline = five_days
    run_pipeline(
        ["core", "deliveries"],
        order_docs=[
            order(6, "o1", order_date=noon_in_may(3)),
            order(7, "o6", order_date=noon_in_may(6)),
        ],
        bonus_outbox=[payment(6, "o6", line(cost=8))],
        delivery_feed=[
            delivery(6, "d1", order_ts=datetime(2024, 4, 30)),
            delivery(7, "d6", "o6", order_ts=noon_in_may(6)),
        ],
    )
    corrupt_partitions(warehouse, 2, 3, 4, 5)
    run_pipeline(["courier_fact", "marts"])
    daily_totals = collect_sorted_rows(
        warehouse.read(catalog.SETTLEMENT_REPORT),
        "day(settlement_date)",
        "orders_total_sum",
    )
    assert daily_totals == [(2, 100), (3, 200), (4, 100), (5, 100), (6, 8)]
    assert collect_sorted_rows(
        warehouse.read(catalog.COURIER_LEDGER), "settlement_month", "orders_count"
    ) == [(4, 1), (5, 5)]


def test_surrogate_ids_scale_with_row_count_not_task_count(spark, warehouse):
    keys_df = spark.range(0, 4_000, numPartitions=200).selectExpr(
        "string(id) AS order_key"
    )
    warehouse.transact(policies.append, catalog.ORDER_KEYS, keys_df)
    assert collect_sorted_rows(
        warehouse.read(catalog.ORDER_KEYS), "count(DISTINCT id)", "max(id)"
    ) == [(4_000, 4_000)]


def test_task_retries_do_not_duplicate_rows_or_ids(spark, warehouse):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failed on purpose")

    keys_df = spark.range(0, 40_000, numPartitions=2).selectExpr(
        "string(id) AS order_key"
    )
    assert (
        warehouse.transact(
            policies.append,
            catalog.ORDER_KEYS,
            keys_df.mapInArrow(fail_once, keys_df.schema),
        )
        == 40_000
    )
    agg_exprs = (
        "count(*)",
        "count(DISTINCT order_key)",
        "count(DISTINCT id)",
        "max(id)",
    )
    last_id = warehouse.snapshot().state(catalog.ORDER_KEYS).last_id
    assert collect_sorted_rows(warehouse.read(catalog.ORDER_KEYS), *agg_exprs) == [
        (40_000, 40_000, 40_000, last_id)
    ]


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    files = materialize(spark.range(3)).rows.inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)
