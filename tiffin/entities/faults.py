"""Row validation helpers. Typed rows have a `fault` column holding the rejection reason, or null if valid."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In order of precedence: the text is not a JSON object; a required field is missing or null; a value cannot be parsed
# as its type; a value is outside its declared range.
FAULT_TYPES = ("bad_json", "missing_field", "bad_value", "out_of_range")


def first_fault(**conditions: Column) -> Column:
    """Return the highest-precedence fault type whose condition is true."""
    return F.coalesce(
        *(
            F.when(conditions[fault], fault)
            for fault in sorted(conditions, key=FAULT_TYPES.index)
        )
    )


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def any_null(*columns: str) -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in columns))


def filter_valid(df: DataFrame) -> DataFrame:
    return df.where("fault IS NULL")


def faulty(df: DataFrame) -> DataFrame:
    return df.where("fault IS NOT NULL")
