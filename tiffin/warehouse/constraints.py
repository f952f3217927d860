"""Validate stored tables against their declared not-null, check, unique and foreign key constraints."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.operators.dedup import find_duplicate_keys
from tiffin.operators.lookup import lookup
from tiffin.operators.scratch import materialize
from tiffin.operators.unions import union_all
from tiffin.session import create_local_df
from tiffin.warehouse.store import Snapshot
from tiffin.warehouse.table import ConstraintViolation, Table


def violations(snapshot: Snapshot, tables: Sequence[Table]) -> DataFrame:
    """Return the number of `violations` per `table_name` and `rule`, including 0 for rules that pass.

    All unique keys are checked in one shared shuffle and all foreign keys in another, instead of one per constraint.
    """
    parent_tables = (
        parent for table in tables for parent, _ in table.foreign_keys.values()
    )
    table_dfs = {table: snapshot.read(table) for table in {*tables, *parent_tables}}
    zero_counts = [
        {"table_name": table.name, "rule": rule, "violations": 0}
        for table in tables
        for rule in (
            *table.row_rules,
            _format_unique_rule(table),
            *map(_format_foreign_key_rule, table.foreign_keys),
        )
    ]
    count_dfs = [
        create_local_df(
            snapshot.spark,
            zero_counts,
            "table_name string, rule string, violations bigint",
        ),
        *(_count_check_violations(table_dfs[table], table) for table in tables),
        *_count_unique_violations(table_dfs, tables),
    ]
    if child_tables := [table for table in tables if table.foreign_keys]:
        count_dfs.append(_count_foreign_key_violations(table_dfs, child_tables))
    return (
        union_all(count_dfs)
        .groupBy("table_name", "rule")
        .agg(F.sum("violations").alias("violations"))
    )


def validate(snapshot: Snapshot, tables: Sequence[Table]) -> None:
    """Raise `ConstraintViolation` listing every failed rule if any constraint on `tables` is violated."""
    failures = violations(snapshot, tables).where("violations > 0").collect()
    if failures:
        raise ConstraintViolation(
            "; ".join(
                f"{table}: {count} rows break {rule}" for table, rule, count in failures
            )
        )


def _count_check_violations(df: DataFrame, table: Table) -> DataFrame:
    rules = table.row_rules
    results_df = _explode_by_rule(df.where(" OR ".join(rules.values())), table, rules)
    return results_df.selectExpr("table_name", "rule", "bigint(value) AS violations")


def _count_unique_violations(
    table_dfs: dict[Table, DataFrame], tables: Sequence[Table]
) -> list[DataFrame]:
    """Count duplicate keys by shuffling 8-byte key hashes, comparing full keys only where a hash is duplicated."""
    hashed_dfs = {
        table: table_dfs[table].selectExpr(
            *table.key, f"xxhash64('{table.name}', {', '.join(table.key)}) AS key_hash"
        )
        for table in tables
    }
    duplicate_hashes = materialize(
        find_duplicate_keys(
            union_all(df.select("key_hash") for df in hashed_dfs.values()), ["key_hash"]
        )
    )
    if not duplicate_hashes.count:
        return []
    return [
        find_duplicate_keys(
            lookup(df, duplicate_hashes.rows, "key_hash", "left_semi"), table.key
        ).selectExpr(
            f"'{table.name}' AS table_name",
            f"'{_format_unique_rule(table)}' AS rule",
            "occurrences - 1 AS violations",
        )
        for table, df in hashed_dfs.items()
    ]


def _count_foreign_key_violations(
    table_dfs: dict[Table, DataFrame], child_tables: Sequence[Table]
) -> DataFrame:
    """Count orphaned rows by aggregating each value's occurrences in the parent column and in each foreign key.

    This takes a single shuffle with no key skew. Ids stay numeric, and shuffled rows carry no table or rule names.
    """
    references_by_target = defaultdict(list)
    for table in child_tables:
        for column, target in table.foreign_keys.items():
            references_by_target[target].append((table, column))

    key_dfs, stack_args = [], []
    for target_idx, (target, references) in enumerate(references_by_target.items()):
        all_bigint = all(
            dict(table_dfs[table].dtypes)[column] == "bigint"
            for table, column in (target, *references)
        )
        for source_idx, (table, column) in enumerate((target, *references)):
            value_exprs = (
                (column, "string(NULL)")
                if all_bigint
                else ("bigint(NULL)", f"string({column})")
            )
            key_dfs.append(
                table_dfs[table]
                .where(f"{column} IS NOT NULL")
                .selectExpr(str(target_idx), str(source_idx), *value_exprs)
            )
            if source_idx:
                stack_args.append(
                    f"'{table.name}', '{_format_foreign_key_rule(column)}', IF(target = {target_idx}, in_{source_idx}, 0L)"
                )

    source_indices = range(1 + max(map(len, references_by_target.values())))
    grouped = union_all(
        df.toDF("target", "place", "id", "text") for df in key_dfs
    ).groupBy("target", "id", "text")
    orphans_df = grouped.agg(
        *(F.expr(f"count_if(place = {i}) AS in_{i}") for i in source_indices)
    ).where("in_0 = 0")
    return orphans_df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (table_name, rule, violations)"
    )


def _explode_by_rule(
    df: DataFrame, table: Table, rule_exprs: dict[str, str]
) -> DataFrame:
    """Return one row per input row and rule, with the result of the rule's expression in `value`."""
    stack_args = ", ".join(f"'{rule}', {expr}" for rule, expr in rule_exprs.items())
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"stack({len(rule_exprs)}, {stack_args}) AS (rule, value)",
    )


def _format_unique_rule(table: Table) -> str:
    return f"UNIQUE ({', '.join(table.key)})"


def _format_foreign_key_rule(column: str) -> str:
    return f"FOREIGN KEY ({column})"
