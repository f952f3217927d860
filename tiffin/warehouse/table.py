"""Schema and constraint definitions for warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Metadata columns added to every table: the surrogate id, the runs that inserted and last wrote the row,
# and the table revision that produced it, which downstream loads use as their cursor.
METADATA_COLUMNS = {
    "id": "bigint",
    "first_run": "int",
    "last_run": "int",
    "revision": "bigint",
}


class ConstraintViolation(ValueError):
    """Raised when rows violate a table constraint."""


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: columns, SQL types and constraints.

    Columns are NOT NULL unless listed in `optional`, and `checks` are SQL conditions that every row must satisfy. Both
    are enforced on every write. `foreign_keys` maps a column to the table and column it references. Foreign keys and
    the unique `key` are maintained by the loads and audited by `tiffin.warehouse.constraints`.

    `partitioned_by` names the date partition column; filtering on it enables partition pruning. With `key_fixes_day`,
    a key never moves between partitions, so a load scans only the partitions of its incoming rows.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    zero_default: tuple[str, ...] = ()
    checks: tuple[str, ...] = ()
    foreign_keys: Mapping[str, tuple[Table, str]] = field(default_factory=dict)
    partitioned_by: str | None = None
    key_fixes_day: bool = False

    @property
    def values(self) -> list[str]:
        """The non-key column names."""
        return [name for name in self.columns if name not in self.key]

    @property
    def row_rules(self) -> dict[str, str]:
        """Row-level constraints, each mapped to the SQL condition that matches violating rows."""
        not_null_rules = {
            f"NOT NULL ({name})": f"`{name}` IS NULL"
            for name in self.columns
            if name not in self.optional
        }
        return not_null_rules | {
            f"CHECK ({condition})": f"NOT ({condition})" for condition in self.checks
        }

    def conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Cast `df` to the table schema and append `extra_exprs`. Defaults fill missing columns, never null values."""
        source_exprs = {
            **dict.fromkeys(self.optional, "NULL"),
            **dict.fromkeys(self.zero_default, "0"),
            **{name: f"`{name}`" for name in df.columns},
        }
        if missing_columns := [
            name for name in self.columns if name not in source_exprs
        ]:
            raise ValueError(f"rows for {self.name} lack the columns {missing_columns}")
        cast_exprs = (
            f"CAST({source_exprs[name]} AS {sql_type}) AS `{name}`"
            for name, sql_type in self.columns.items()
        )
        return df.selectExpr(*cast_exprs, *extra_exprs)

    @property
    def definition(self) -> str:
        """The table definition as DDL, which the warehouse records when it creates the table."""
        column_defs = (
            f"{name} {sql_type}"
            + ("" if name in self.optional else " NOT NULL")
            + (" DEFAULT 0" if name in self.zero_default else "")
            for name, sql_type in self.columns.items()
        )
        check_clauses = (f"CHECK ({condition})" for condition in self.checks)
        foreign_key_clauses = (
            f"FOREIGN KEY ({name}) REFERENCES {parent.name} ({column})"
            for name, (parent, column) in self.foreign_keys.items()
        )
        return ", ".join(
            [
                *column_defs,
                f"UNIQUE ({', '.join(self.key)})",
                *check_clauses,
                *foreign_key_clauses,
            ]
        )
