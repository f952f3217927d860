"""Column helpers for identifying document rows and isolating input columns from an operator's internal columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = ["row_id", "row_check"]


def row_key() -> list[Column]:
    """Return the two non-null `ROW_KEY` columns, which distinguish different texts with the same `doc_id`."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("row_id"),
        F.xxhash64(F.isnull("doc_id"), "text").alias("row_check"),
    ]


def utf8_bytes(column: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, even if `body` references it repeatedly inside its own lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nest_row(df: DataFrame, *derived_columns: Column | str) -> DataFrame:
    """Nest all input columns in a `row` struct alongside `derived_columns` to avoid name collisions."""
    return df.select(F.struct("*").alias("row"), *derived_columns)


def unnest_row(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Restore the columns nested by `nest_row` and add `result_columns`, replacing same-named columns in place."""
    names = df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    columns |= {
        name.lower(): column.alias(name) for name, column in result_columns.items()
    }
    return df.select(*columns.values())
