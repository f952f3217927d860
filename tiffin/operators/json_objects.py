"""Parse a JSON string column exactly once per row."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.json_fields import Field
from tiffin.functions.json_values import read_json
from tiffin.session import configure


@dataclass(frozen=True, eq=False)
class JsonColumn:
    """A JSON string column and the expected schema of its objects."""

    name: str
    fields: Mapping[str, Field]

    @property
    def required_keys(self) -> list[str]:
        return [key for key, field in self.fields.items() if not field.optional]

    def parse(self, df: DataFrame, *include: str) -> DataFrame:
        """Add the fields returned by `read_json` as columns, plus any of these optional columns named in `include`.

        content   The raw JSON for invalid rows and null otherwise, so only those few rows carry it through shuffles.
        bad_keys  A sorted, comma-separated list of the keys whose value is present but cannot be parsed.
        """
        configure(df.sparkSession)
        null_keys_sql = ", ".join(
            f"IF(_json.value.`{key}` IS NULL, '{key}', NULL)"
            for key in sorted(self.fields)
        )
        extras = {
            "content": f"IF(_json.fault IS NULL, NULL, {self.name})",
            "bad_keys": f"array_join(array_except(array({null_keys_sql}), _json.absent_keys), ',')",
        }
        parsed = evaluate_once(df, "_json", read_json(self.name, self.fields))
        return parsed.selectExpr(
            "*",
            "_json.*",
            *(f"{extras[name]} AS {name}" for name in include if name in extras),
        )


def evaluate_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive expression as a column, preventing downstream filters from re-evaluating it.

    Catalyst's predicate pushdown inlines projected expressions into a filter, once per reference. Wrapping the
    expression in a generator prevents this, because a filter on a generator's output cannot be pushed below it.
    """
    return df.withColumn(name, F.explode_outer(F.array(expression)))
