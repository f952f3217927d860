"""Test write policies, transactions, cursors, constraints and compaction on a small example table."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows
from tiffin.warehouse import constraints, policies, store
from tiffin.warehouse.compaction import compact
from tiffin.warehouse.cursors import Cursor, get_workflow_settings
from tiffin.warehouse.store import Transaction, Warehouse
from tiffin.warehouse.table import ConstraintViolation, Table
from tiffin.warehouse.totals import refresh_totals

SHELVES = Table(
    "toy.shelves", dict(shelf="string", items="bigint", stock="bigint"), key=("shelf",)
)
ITEMS = Table(
    "toy.items",
    dict(item="string", shelf="string", stock="int"),
    key=("item",),
    zero_default=("stock",),
    checks=("stock >= 0",),
    foreign_keys={"shelf": (SHELVES, "shelf")},
)
CURSOR = Cursor("toy", "last_id")
EXISTING_ROWS = [("k1", "a", 1), ("k2", "b", 2)]
BATCH = [("k2", "x", 3), ("k3", "y", 4), ("k3", "z", 5)]


def load(warehouse: Warehouse, policy, rows: list[tuple], **options) -> int:
    return warehouse.transact(policy, ITEMS, items(warehouse, rows), **options)


def items(warehouse: Warehouse, rows: list[tuple]):
    return create_df(warehouse.spark, rows, "item string, shelf string, stock int")


def content(reader, table: Table = ITEMS) -> list[tuple]:
    return collect_sorted_rows(reader.read(table), *table.columns)


@pytest.fixture
def stocked(warehouse):
    load(warehouse, policies.append, EXISTING_ROWS)
    return warehouse


@pytest.mark.parametrize(
    ("policy", "options", "expected"),
    [
        (
            policies.upsert,
            {"last_by": ["stock"]},
            [EXISTING_ROWS[0], BATCH[0], BATCH[2]],
        ),
        (
            policies.upsert,
            {"last_by": ["stock"], "keep": ["shelf"]},
            [EXISTING_ROWS[0], ("k2", "b", 3), BATCH[2]],
        ),
        (
            policies.upsert,
            {"last_by": ["stock"], "older_by": ["stock"]},
            [*EXISTING_ROWS, BATCH[2]],
        ),
        (policies.insert_new, {"first_by": ["stock"]}, [*EXISTING_ROWS, BATCH[1]]),
        (policies.append, {}, EXISTING_ROWS + BATCH),
    ],
    ids=["replace", "replace some columns", "replace by older", "keep first", "append"],
)
def test_write_policy_preserves_existing_ids_and_assigns_higher_ids_to_new_rows(
    stocked, policy, options, expected
):
    old_ids = collect_sorted_rows(stocked.read(ITEMS), "id", "item")
    load(stocked, policy, BATCH, **options)
    ids = collect_sorted_rows(stocked.read(ITEMS), "id", "item")
    assert content(stocked) == expected
    assert ids[:2] == old_ids and len(dict(ids)) == len(expected)


def test_noop_upsert_does_not_commit(stocked):
    assert load(stocked, policies.upsert, EXISTING_ROWS) == 0
    assert stocked.snapshot().version == 1
    assert len(list(Path(stocked.snapshot().folder(ITEMS)).iterdir())) == 1


def test_synchronize_writes_only_changed_rows(stocked):
    assert load(stocked, policies.synchronize, [EXISTING_ROWS[0], BATCH[1]]) == 2
    assert content(stocked) == [EXISTING_ROWS[0], BATCH[1]]


def test_reload_does_not_reuse_ids(stocked):
    last_id = stocked.snapshot().state(ITEMS).last_id
    load(stocked, policies.reload, BATCH[:2], id_order=["item"])
    assert collect_sorted_rows(stocked.read(ITEMS), "item", "id") == [
        ("k2", last_id + 1),
        ("k3", last_id + 2),
    ]


def test_earlier_snapshots_remain_readable(stocked):
    old_snapshot = stocked.snapshot()
    load(stocked, policies.synchronize, BATCH[:1])
    assert content(old_snapshot) == content(stocked.snapshot(1)) == EXISTING_ROWS
    assert content(stocked.snapshot(0)) == []


def test_large_table_is_updated_without_broadcasting_superseded_ids(
    crowded_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_BROADCAST_IDS", 0)
    warehouse = Warehouse(crowded_spark, str(tmp_path))
    load(warehouse, policies.append, EXISTING_ROWS)
    load(warehouse, policies.synchronize, BATCH[:2])
    assert (
        load(warehouse, policies.upsert, [("k1", "back", 0), BATCH[0], BATCH[2]]) == 2
    )
    assert content(warehouse) == [("k1", "back", 0), BATCH[0], BATCH[2]]


def test_failed_job_rolls_back_rows_cursor_and_files(stocked):
    def failing_job(tx: Transaction) -> None:
        policies.append(tx, ITEMS, items(stocked, BATCH))
        CURSOR.save(tx, 5)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        stocked.transact(failing_job)
    assert (content(stocked), CURSOR.read(stocked.snapshot())) == (EXISTING_ROWS, -1)
    assert len(list(Path(stocked.snapshot().folder(ITEMS)).iterdir())) == 1


def test_uncommitted_files_are_not_visible_to_readers(stocked):
    uncommitted_tx = Transaction(stocked.snapshot())
    policies.append(uncommitted_tx, ITEMS, items(stocked, BATCH))
    load(stocked, policies.append, BATCH[1:2])
    assert content(Warehouse(stocked.spark, stocked.root)) == [*EXISTING_ROWS, BATCH[1]]


def test_commit_conflict_retries_job_on_latest_snapshot(stocked):
    attempts = []

    def slow_job(tx: Transaction) -> int:
        attempts.append(tx.version)
        if len(attempts) == 1:
            load(
                Warehouse(stocked.spark, stocked.root),
                policies.insert_new,
                [("k3", "winner", 0)],
            )
        return policies.insert_new(
            tx, ITEMS, items(stocked, [("k3", "loser", 0), ("k4", "loser", 0)])
        )

    assert stocked.transact(slow_job) == 1
    assert attempts == [1, 2]
    assert content(stocked) == [*EXISTING_ROWS, ("k3", "winner", 0), ("k4", "loser", 0)]


def test_concurrent_jobs_on_different_workflows_all_commit(warehouse):
    cursors = [Cursor(f"workflow {index}", "last_id") for index in range(37)]
    with ThreadPoolExecutor(8) as pool:
        list(
            pool.map(
                lambda cursor: Warehouse(warehouse.spark, warehouse.root).transact(
                    cursor.save, 9
                ),
                cursors,
            )
        )
    snapshot = warehouse.snapshot()
    assert (snapshot.version, {cursor.read(snapshot) for cursor in cursors}) == (
        37,
        {9},
    )


@pytest.mark.parametrize(
    ("row", "rule"),
    [(("k3", None, 1), r"NOT NULL \(shelf\)"), (("k3", "a", -1), "stock >= 0")],
)
def test_constraint_violation_fails_entire_write(stocked, row, rule):
    with pytest.raises(ConstraintViolation, match=rule):
        load(stocked, policies.append, [("k4", "a", 1), row])
    assert content(stocked) == EXISTING_ROWS


def test_conform_fills_missing_column_only_if_it_has_a_default(warehouse):
    df = items(warehouse, EXISTING_ROWS)
    assert collect_sorted_rows(ITEMS.conform(df.drop("stock"))) == [
        ("k1", "a", 0),
        ("k2", "b", 0),
    ]
    with pytest.raises(ValueError, match="shelf"):
        ITEMS.conform(df.drop("shelf"))


def test_constraint_audit_counts_all_violation_types(stocked):
    relaxed_table = replace(ITEMS, optional=("shelf",), checks=())
    stocked.transact(
        policies.append,
        relaxed_table,
        items(stocked, [("k1", "a", -1), ("k1", "b", 0), ("k5", None, 0)]),
    )
    shelves_df = create_df(
        stocked.spark, [("a", 0, 0)], "shelf string, items int, stock int"
    )
    stocked.transact(policies.append, SHELVES, shelves_df)
    violations_df = constraints.violations(stocked.snapshot(), [ITEMS, SHELVES]).where(
        "violations > 0"
    )
    assert collect_sorted_rows(violations_df, "rule", "violations") == [
        ("CHECK (stock >= 0)", 1),
        ("FOREIGN KEY (shelf)", 2),
        ("NOT NULL (shelf)", 1),
        ("UNIQUE (item)", 2),
    ]
    with pytest.raises(ConstraintViolation, match="toy.items: 2 rows break UNIQUE"):
        constraints.validate(stocked.snapshot(), [ITEMS])


@pytest.mark.parametrize(
    ("options", "most_parts"),
    [({}, 1), ({"max_parts": 2, "max_superseded_share": 1}, 2)],
)
def test_compaction_preserves_rows(stocked, options, most_parts):
    load(stocked, policies.upsert, BATCH[:2])
    load(stocked, policies.synchronize, BATCH[::2])
    all_rows = collect_sorted_rows(stocked.read(ITEMS))
    recent_rows = collect_sorted_rows(stocked.snapshot().read(ITEMS, after_revision=2))
    assert compact(stocked.snapshot(), ITEMS, **options) > 0
    assert len(stocked.snapshot().state(ITEMS).parts) <= most_parts
    assert collect_sorted_rows(stocked.read(ITEMS)) == all_rows
    assert (
        collect_sorted_rows(stocked.snapshot().read(ITEMS, after_revision=2))
        == recent_rows
    )
    assert compact(stocked.snapshot(), ITEMS, **options) == 0


def test_compaction_preserves_concurrent_writes(stocked):
    load(stocked, policies.upsert, BATCH[:2])
    stale_snapshot = stocked.snapshot()
    load(stocked, policies.synchronize, BATCH[::2])
    assert compact(stale_snapshot, ITEMS) == 3
    assert compact(stale_snapshot, ITEMS) == 0
    assert (content(stocked), len(stocked.snapshot().state(ITEMS).parts)) == (
        BATCH[::2],
        2,
    )


def test_refresh_totals_handles_group_changes_deletes_compaction_and_external_writes(
    stocked,
):
    def compute_totals(read):
        return (
            read(ITEMS)
            .groupBy("shelf")
            .agg(F.count("*").alias("items"), F.sum("stock").alias("stock"))
        )

    def refresh() -> int:
        rows_written = stocked.transact(
            refresh_totals,
            SHELVES,
            {ITEMS: "item"},
            compute_totals,
            lambda rows: rows,
            count="items",
        )
        assert content(stocked, SHELVES) == collect_sorted_rows(
            compute_totals(stocked.read)
        )
        return rows_written

    assert (refresh(), refresh()) == (2, 0)
    load(stocked, policies.upsert, [("k2", "c", 2), ("k3", "c", 5)])
    assert refresh() == 2
    load(stocked, policies.synchronize, [("k3", "c", 5)])
    compact(stocked.snapshot(), ITEMS)
    assert refresh() == 2
    stocked.transact(
        policies.upsert, SHELVES, stocked.read(SHELVES).withColumn("stock", F.lit(99))
    )
    assert refresh() == 1


# The malformed settings are synthetic test data.
@pytest.mark.parametrize(
    ("start", "settings", "expected"),
    [
        (-1, '{"at": 12}', 12),
        (-1, '{"at": "12"}', 12),
        (-1, '{"at": 12.0}', -1),
        (-1, '{"at": 9223372036854775808}', -1),
        (-1, '{"other": 12}', -1),
        (-1, '{"at": 12', -1),
        (-1, "[12]", -1),
        (
            datetime.min,
            '{"at": "2024-03-10T02:30:00.25"}',
            datetime(2024, 3, 10, 2, 30, 0, 250000),
        ),
        (datetime.min, '{"at": "2024-03-10 02:30:00"}', datetime(2024, 3, 10, 2, 30)),
        (datetime.min, '{"at": "2024-02-30 02:30:00"}', datetime.min),
        (datetime.min, '{"at": "2024-03-10"}', datetime.min),
    ],
)
def test_invalid_cursor_falls_back_to_start_position(
    warehouse, start, settings, expected
):
    warehouse.transact(Transaction.save_settings, "toy", settings)
    assert Cursor("toy", "at", start).read(warehouse.snapshot()) == expected


def test_cursor_is_monotonic_and_preserves_other_settings(warehouse):
    warehouse.transact(Transaction.save_settings, "toy", '{"note": "kept"}')
    for position in (7, 3, None):
        warehouse.transact(CURSOR.save, position)
    assert get_workflow_settings(warehouse.snapshot(), "toy") == {
        "last_id": 7,
        "note": "kept",
    }
