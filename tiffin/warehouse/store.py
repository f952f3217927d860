"""Transactions over plain Parquet directories.

Spark cannot update two Parquet directories atomically, but a load must commit its rows and its cursor together. Loads
are therefore append-only: each writes its inserted, updated and deleted rows to new directories (parts), then
publishes a small versioned commit file listing every table's parts and every workflow's settings. A part is visible
to readers only once a commit references it. Write volume scales with the number of changes, not with table size.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from copy import copy
from dataclasses import replace
from datetime import date
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.filesystem import ManagedDirectory
from tiffin.operators.numbering import INDEX_BITS
from tiffin.operators.prefilter import RowFilter, keep_all
from tiffin.operators.scratch import (
    Materialized,
    materialize,
    scratch_folder,
    write_observed,
)
from tiffin.session import configure
from tiffin.warehouse.commits import (
    SINGLE_WRITER_SETTING,
    Commit,
    CommitLog,
    Part,
    TableState,
)
from tiffin.warehouse.table import METADATA_COLUMNS, ConstraintViolation, Table

logger = logging.getLogger(__name__)

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

# Maximum number of superseded row ids to broadcast; above this, a shuffle join is used.
MAX_BROADCAST_IDS = 2_000_000
_MAX_COMMIT_ATTEMPTS = 10
# Parquet v2 uses delta encoding, which suits increasing ids, timestamps and keys.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class CommitConflict(RuntimeError):
    """Raised when a concurrent run already committed a change to a table or cursor this transaction modified."""


class Warehouse:
    """A warehouse stored under a root directory.

    With `strict`, an invalid row fails the whole load instead of being quarantined. `single_writer`, or the equivalent
    Spark setting, declares that no other application writes to this warehouse; flat object stores require it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        strict: bool = False,
        single_writer: bool = False,
    ):
        self.spark = configure(spark)
        self.root = root
        self.strict = strict
        self.run: int | None = None
        single_writer |= (
            spark.conf.get(SINGLE_WRITER_SETTING, "false").lower() == "true"
        )
        self.commits = CommitLog(spark, f"{root}/_commits", single_writer)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse that lasts for the lifetime of the application."""
        return cls(spark, scratch_folder(spark, "warehouse").path, single_writer=True)

    def reopened(self) -> Warehouse:
        """Return a new handle that sees only persisted state, as a restarted job would."""
        return Warehouse(self.spark, self.root, self.strict, self.commits.single_writer)

    def for_run(self, run: int) -> Warehouse:
        """Return a handle that tags written rows with `run` instead of the expected commit version."""
        handle = copy(self)
        handle.run = run
        return handle

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot as of commit `version`, defaulting to the latest."""
        return Snapshot(
            self,
            self.commits.latest() if version is None else self.commits.read(version),
        )

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def transact(self, job: Callable[..., Any], *args: Any, **kwargs: Any) -> Any:
        """Run `job(transaction, ...)` and commit, retrying against the latest snapshot on a commit conflict."""
        for attempt in range(1, _MAX_COMMIT_ATTEMPTS + 1):
            try:
                with Transaction(self.snapshot()) as transaction:
                    return job(transaction, *args, **kwargs)
            except CommitConflict as conflict:
                if attempt == _MAX_COMMIT_ATTEMPTS:
                    raise
                logger.info("running a job again, %s", conflict)


class Snapshot:
    """A view of all tables and workflow settings as of one commit, isolated from later commits."""

    def __init__(self, warehouse: Warehouse, commit: Commit):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.commit = commit
        self.version = commit.version
        self.tables = dict(commit.tables)
        self.workflows = dict(commit.workflows)

    def state(self, table: Table) -> TableState:
        return self.tables.get(table.name) or TableState(table.definition)

    def folder(self, table: Table) -> str:
        return f"{self.warehouse.root}/{table.name.replace('.', '/')}"

    def read(
        self,
        table: Table,
        row_filter: RowFilter = keep_all,
        after_revision: int = 0,
        at_revision: int | None = None,
    ) -> DataFrame:
        """Read a table's live rows, optionally as of `at_revision` or limited to those written after `after_revision`.

        `row_filter` is applied at the scan, before any shuffle. It may reference only the id, key and partition date,
        which a row shares with any record that supersedes it: a row that moves is deleted from its old partition.
        """
        as_of_condition = (
            "true" if at_revision is None else f"revision <= {at_revision}"
        )
        df = row_filter(
            self.changes(table, after_revision).where(
                f"change != '{DELETE}' AND {as_of_condition}"
            )
        )
        parts = [
            part
            for part in self.state(table).parts
            if part.superseding and part.revision > after_revision
        ]
        if parts:
            superseding_df = self.read_parts(table, parts).where(
                f"change != '{INSERT}' AND {as_of_condition}"
            )
            join_keys = ["id", table.partitioned_by] if table.partitioned_by else ["id"]
            alias_exprs = [f"{name} AS _{name}" for name in (*join_keys, "revision")]
            if sum(part.superseding for part in parts) <= MAX_BROADCAST_IDS:
                superseding_df = F.broadcast(superseding_df.selectExpr(*alias_exprs))
            else:
                superseding_df = row_filter(superseding_df).selectExpr(*alias_exprs)
            join_condition = " AND ".join(
                [*(f"{name} = _{name}" for name in join_keys), "revision < _revision"]
            )
            df = df.join(superseding_df, F.expr(join_condition), "left_anti")
        return df.selectExpr("* EXCEPT (change)")

    def days(self, table: Table) -> list[date]:
        """Return the sorted partition dates for which a table has files, without opening any of them."""
        paths = self.changes(table).inputFiles()
        return sorted(
            {
                date.fromisoformat(path.split("/")[-2].partition("=")[2])
                for path in paths
            }
        )

    def changes(self, table: Table, after_revision: int = 0) -> DataFrame:
        """Read all change records written after `after_revision`. Older parts are pruned before file listing."""
        df = self.read_parts(
            table,
            [
                part
                for part in self.state(table).parts
                if part.revision > after_revision
            ],
        )
        return df.where(f"revision > {after_revision}") if after_revision else df

    def read_parts(self, table: Table, parts: Iterable[Part]) -> DataFrame:
        """Read the raw records in `parts` with their `change` type, including superseded rows and tombstones."""
        columns = {**table.columns, **METADATA_COLUMNS, "change": "string"}
        paths = [f"{self.folder(table)}/{part.folder}" for part in parts]
        if not paths:
            null_exprs = ", ".join(
                f"CAST(NULL AS {sql_type}) AS `{name}`"
                for name, sql_type in columns.items()
            )
            return self.spark.sql(f"SELECT {null_exprs} WHERE false")
        schema = ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
        if not table.partitioned_by:
            return self.spark.read.schema(schema).parquet(*paths)
        df = _read_day_partitions(self.spark, schema, self.folder(table), *paths)
        return df.selectExpr(*(f"`{name}`" for name in columns))


class Transaction(Snapshot):
    """A snapshot plus its own uncommitted writes. Commits on exiting its `with` block, or rolls back on error.

    Different tables may be written from different threads.
    """

    def __init__(self, base: Snapshot):
        super().__init__(base.warehouse, base.commit)
        self.base = base
        self.run = base.warehouse.run or base.version + 1
        self._written: list[ManagedDirectory] = []
        self._scratch: list[ManagedDirectory] = []

    def create(self, *tables: Table) -> list[str]:
        """Create any of `tables` that do not exist yet and return their names."""
        missing = {
            table.name: self.state(table)
            for table in tables
            if table.name not in self.tables
        }
        self.tables.update(missing)
        return list(missing)

    def save_settings(self, workflow: str, settings: str) -> None:
        self.workflows[workflow] = settings

    def materialize(self, rows: DataFrame, **metrics: Column) -> Materialized:
        """Materialize `rows` in a scratch directory that is removed when the transaction ends."""
        scratch_dir = scratch_folder(self.spark, "batch")
        self._scratch.append(scratch_dir)
        return materialize(rows, scratch_dir, _PARQUET_OPTIONS, **metrics)

    def write(
        self, table: Table, changes_df: DataFrame, by_day: DataFrame | None = None
    ) -> int:
        """Write `changes_df`, plus any `by_day` changes already clustered by date, and return the row count.

        Both inputs contain the table's columns, the `change` type, and the `id` and `first_run` of the affected rows,
        which are null for new rows. New ids are unique and greater than all existing ones. Write tasks generate them
        from interleaved sequences, so a retried task cannot conflict with stored data and no counting pass is needed.
        Uneven task sizes leave id gaps; the number per row is bounded by the number of shuffle partitions.
        """
        state = self.state(table)
        self.tables[table.name] = replace(state, revision=state.revision + 1)
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        id_offset_expr = f"monotonically_increasing_id() % {1 << INDEX_BITS} * {num_partitions} + spark_partition_id()"
        clustered_df = (
            changes_df.hint("rebalance", table.partitioned_by)
            if table.partitioned_by
            else changes_df
        )
        clustered_df = (
            clustered_df if by_day is None else clustered_df.unionByName(by_day)
        ).coalesce(num_partitions)
        if table.partitioned_by:
            # A partitioned write sorts by date anyway. Assigning ids in key order shrinks files and later shuffles.
            clustered_df = clustered_df.sortWithinPartitions(
                table.partitioned_by, *table.key
            )
        output_df = table.conform(
            clustered_df,
            f"coalesce(id, {state.last_id + 1} + {id_offset_expr}) AS id",
            f"coalesce(first_run, {self.run}) AS first_run",
            f"{self.run} AS last_run",
            f"{state.revision + 1}L AS revision",
            "change",
        )
        rows_written = self.add_part(table, output_df)
        if not rows_written:
            self.tables[table.name] = state
        return rows_written

    def add_part(self, table: Table, rows: DataFrame) -> int:
        """Write `rows`, which must already contain every stored column, as a new part of the table.

        NOT NULL and CHECK constraints are validated during the write; any violation fails the transaction.
        """
        state = self.state(table)
        # Partition discovery across multiple parts only works if the part directories also have Hive-style names.
        part_dir = ManagedDirectory(
            self.spark, self.folder(table), f"part=r{state.revision}"
        )
        self._written.append(part_dir)
        violation_cases = " ".join(
            f"WHEN {condition} THEN '{rule}'"
            for rule, condition in table.row_rules.items()
        )
        metrics = write_observed(
            rows,
            part_dir.path,
            table.partitioned_by,
            _PARQUET_OPTIONS,
            last_id=F.expr("max(id)"),
            superseding=F.expr(f"count_if(change != '{INSERT}')"),
            broken_rule=F.expr(
                f"min(CASE WHEN change = '{DELETE}' THEN string(NULL) {violation_cases} END)"
            ),
        )
        if metrics["broken_rule"]:
            raise ConstraintViolation(
                f"{table.name}: a row breaks {metrics['broken_rule']}"
            )
        if not metrics["rows"]:
            part_dir.remove()
            return 0
        parts = (
            *state.parts,
            Part(
                part_dir.name, state.revision, metrics["rows"], metrics["superseding"]
            ),
        )
        self.tables[table.name] = replace(
            state, last_id=max(state.last_id, metrics["last_id"]), parts=parts
        )
        return metrics["rows"]

    def swap_parts(
        self,
        table: Table,
        old_parts: tuple[Part, ...],
        new_parts: tuple[Part, ...],
        rewritten_at: int,
    ) -> bool:
        """Replace `old_parts` with `new_parts`, unless a reload or another compaction already replaced any of them."""
        state = self.state(table)
        if not set(old_parts).issubset(state.parts):
            return False
        start_index = state.parts.index(old_parts[0])
        parts = (
            state.parts[:start_index]
            + new_parts
            + state.parts[start_index + len(old_parts) :]
        )
        self.tables[table.name] = replace(
            state, parts=parts, rewritten_at=max(state.rewritten_at, rewritten_at)
        )
        return True

    def truncate(self, table: Table) -> None:
        """Remove all parts from the table's metadata. The files stay on disk for readers of earlier commits."""
        state = self.state(table)
        self.tables[table.name] = replace(
            state,
            parts=(),
            revision=state.revision + 1,
            rewritten_at=state.revision + 1,
        )

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        # Keep the written directories if the commit itself fails unexpectedly: it may already have been published.
        uncommitted_dirs = self._written if exc_type else []
        try:
            if not exc_type:
                self._publish()
        except CommitConflict:
            uncommitted_dirs = self._written
            raise
        finally:
            for directory in [*self._scratch, *uncommitted_dirs]:
                directory.remove()

    def _publish(self) -> None:
        """Commit on top of any concurrent commits, raising `CommitConflict` if they changed the same tables or cursors."""
        base = head = self.commit
        tables = _get_changed_entries(base.tables, self.tables)
        workflows = _get_changed_entries(base.workflows, self.workflows)
        if not tables and not workflows:
            return
        commit_log = self.warehouse.commits
        while not commit_log.publish(
            Commit(head.version + 1, head.tables | tables, head.workflows | workflows)
        ):
            attempted_version = head.version + 1
            head = commit_log.latest()
            if head.version < attempted_version:
                raise OSError(
                    f"commit {attempted_version} could not be written to {self.warehouse.root}"
                )
            conflicts = tables.keys() & _get_changed_entries(base.tables, head.tables)
            conflicts |= workflows.keys() & _get_changed_entries(
                base.workflows, head.workflows
            )
            if conflicts:
                raise CommitConflict(f"another run changed {sorted(conflicts)}")
        logger.debug(
            "commit %d changed the tables %s and the cursors %s",
            head.version + 1,
            list(tables),
            workflows,
        )


@lru_cache(maxsize=32)
def _read_day_partitions(
    spark: SparkSession, schema: str, table_folder: str, *part_folders: str
) -> DataFrame:
    """Read date-partitioned parts. Parts are immutable, so the result is cached to avoid repeated file listing."""
    return (
        spark.read.schema(schema)
        .option("basePath", table_folder)
        .parquet(*part_folders)
    )


def _get_changed_entries(
    before: dict[str, Any], after: dict[str, Any]
) -> dict[str, Any]:
    return {name: value for name, value in after.items() if before.get(name) != value}
