"""Cursors (high-water marks) for incremental loads, stored in one JSON settings object per workflow."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.times import timestamp_ntz_lit
from tiffin.operators.batches import next_batch
from tiffin.session import create_local_df
from tiffin.warehouse.store import Snapshot, Transaction

Position = int | datetime

_ID = re.compile(r"-?[0-9]+")
_TIMESTAMP_PATTERN = re.compile(
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
)


@dataclass(frozen=True)
class Backlog:
    """Unprocessed rows after a cursor, with their `count` and maximum `position` (the cursor's position if empty)."""

    rows: DataFrame
    count: int
    position: Position


@dataclass(frozen=True)
class Cursor:
    """A high-water mark stored as a workflow setting: a timestamp if `start` is a datetime, otherwise an id.

    If `start` is None, there is no lower bound until the first save, so even negative ids are read.
    """

    workflow: str
    setting: str
    start: Position | None = -1

    def read(self, snapshot: Snapshot) -> Position | None:
        """Return the saved position, or `start` if it is missing or invalid."""
        position = self.parse(
            get_workflow_settings(snapshot, self.workflow).get(self.setting)
        )
        return self.start if position is None else position

    def save(self, tx: Transaction, position: Position | str | None) -> None:
        """Save `position` only if it advances the cursor, preserving the workflow's other settings."""
        if position is None:
            return
        parsed = self.parse(position)
        if parsed is None:
            raise ValueError(
                f"{position!r} is no position for {self.workflow}.{self.setting}"
            )
        if (saved := self.read(tx)) is None or parsed > saved:
            settings = get_workflow_settings(tx, self.workflow) | {self.setting: parsed}
            tx.save_settings(
                self.workflow, json.dumps(settings, default=str, sort_keys=True)
            )

    def next_rows(
        self, snapshot: Snapshot, df: DataFrame, column: str, limit: int | None = None
    ) -> DataFrame:
        """Return the rows whose `column` is strictly above the saved position, or the next batch if `limit` is set."""
        position = self.read(snapshot)
        pending_df = (
            df
            if position is None
            else df.where(F.col(column) > _position_to_literal(position))
        )
        return next_batch(pending_df, column, limit) if limit else pending_df

    def backlog(
        self,
        snapshot: Snapshot,
        df: DataFrame,
        column: str,
        limit: int | None = None,
        row_id: str | None = None,
    ) -> Backlog:
        """Return `next_rows` with a count and a fixed upper bound, leaving rows that arrive later for the next run.

        Parquet cannot skip row groups on a `timestamp_ntz` column. The aggregation, which reads no other columns,
        therefore also computes the backlog's minimum `row_id`, so the full read can skip everything below it.
        """
        aggregates = (F.count("*"), F.max(column), F.min(row_id or column))
        count, max_position, min_id = (
            self.next_rows(snapshot, df, column, limit).agg(*aggregates).first()
        )
        position = max_position if count else self.read(snapshot)
        bounded_df = self.next_rows(snapshot, df, column).where(
            F.col(column) <= _position_to_literal(position)
        )
        return Backlog(
            bounded_df.where(F.col(row_id) >= min_id) if row_id else bounded_df,
            count,
            position,
        )

    def consume(
        self, tx: Transaction, backlog: Backlog, load_fn: Callable[[DataFrame], object]
    ) -> int:
        """Pass a non-empty backlog to `load_fn` and advance the cursor. Return the backlog's row count."""
        if backlog.count:
            load_fn(backlog.rows)
            self.save(tx, backlog.position)
        return backlog.count

    def parse(self, value: Any) -> Position | None:
        """Parse `str(value)` as a bigint or a timestamp with a space or `T` separator. Return None if invalid."""
        text = str(value)
        try:
            if isinstance(self.start, datetime):
                return (
                    datetime.fromisoformat(text)
                    if _TIMESTAMP_PATTERN.fullmatch(text)
                    else None
                )
            return (
                int(text)
                if _ID.fullmatch(text) and -(2**63) <= int(text) < 2**63
                else None
            )
        except ValueError:
            return None


def create_landing_cursor(workflow: str) -> Cursor:
    """Create a cursor on `landed_ts`. No rows are missed as long as each extract becomes visible atomically."""
    return Cursor(workflow, "last_landed_ts", datetime.min)


def import_state(tx: Transaction, state: DataFrame) -> None:
    """Import settings from a table with one row per workflow, skipping workflows that already have settings."""
    for workflow, settings in state.select(
        "workflow_key", "workflow_settings"
    ).collect():
        if workflow not in tx.workflows:
            tx.save_settings(workflow, settings)


def read_state_table(snapshot: Snapshot) -> DataFrame:
    """Return the workflow state table: `workflow_key` and its `workflow_settings` as JSON."""
    rows = [
        {"workflow_key": key, "workflow_settings": settings}
        for key, settings in snapshot.workflows.items()
    ]
    return create_local_df(
        snapshot.spark, rows, "workflow_key string, workflow_settings string"
    )


def get_workflow_settings(snapshot: Snapshot, workflow: str) -> dict[str, Any]:
    """Return a workflow's settings, or an empty dict if they are missing or not a JSON object."""
    try:
        settings = json.loads(snapshot.workflows.get(workflow, "{}"))
    except ValueError:
        return {}
    return settings if isinstance(settings, dict) else {}


def _position_to_literal(position: Position) -> Column:
    return (
        timestamp_ntz_lit(position)
        if isinstance(position, datetime)
        else F.lit(position)
    )
