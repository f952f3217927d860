"""Field definitions and validation rules for JSON objects, used by `tiffin.functions.json_values`."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from tiffin.functions.times import FRACTION_PATTERN, TIME_PATTERN

# Matches a number as defined by the JSON standard.
NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"


@dataclass(frozen=True)
class Field:
    """A JSON field: a scalar that matches `pattern` and fits `sql_type`, or an array of objects with schema `lines`.

    A missing or null value is invalid unless the field is `optional`, in which case it defaults to 0.
    """

    sql_type: str = "string"
    pattern: str | None = None
    lines: Mapping[str, Field] | None = None
    optional: bool = False
    non_negative: bool = False

    @property
    def is_decimal(self) -> bool:
        return self.sql_type.startswith("decimal")

    @property
    def is_integer(self) -> bool:
        return self.sql_type in ("int", "bigint")


Fields = Mapping[str, Field]

TEXT = Field()
TIME = Field("timestamp_ntz", TIME_PATTERN)
PRECISE_TIME = Field("timestamp_ntz", TIME_PATTERN + FRACTION_PATTERN)


def integer(sql_type: str, **constraints: bool) -> Field:
    """Define an integer field: digits with an optional minus sign. `4.0` is rejected."""
    return Field(sql_type, r"-?\d+", **constraints)


def decimal(sql_type: str, **constraints: bool) -> Field:
    """Define a decimal field: a JSON number, rounded half away from zero to the scale of `sql_type`."""
    return Field(sql_type, NUMBER_PATTERN, **constraints)
