"""Courier and delivery feeds, parsed from the courier service's JSON responses."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tiffin.functions.json_fields import PRECISE_TIME, TEXT, Field, decimal, integer
from tiffin.functions.payouts import COURIER_MONEY
from tiffin.operators.json_objects import JsonColumn
from tiffin.warehouse import catalog
from tiffin.warehouse.table import Table


@dataclass(frozen=True, eq=False)
class Feed:
    """A feed definition. `keys` maps each JSON key to its column name and type, starting with the business key."""

    name: str
    source: str
    staged: Table
    keys: Mapping[str, tuple[str, Field]]

    @property
    def columns(self) -> dict[str, str]:
        return {key: column for key, (column, _) in self.keys.items()}

    @property
    def key(self) -> str:
        return next(iter(self.columns.values()))

    @property
    def payload(self) -> JsonColumn:
        return JsonColumn(
            "payload", {key: field for key, (_, field) in self.keys.items()}
        )

    @property
    def key_only(self) -> "Feed":
        """A copy of the feed for staging that parses only the business key, as `object_id`."""
        return Feed(
            self.name,
            self.source,
            self.staged,
            {next(iter(self.keys)): ("object_id", TEXT)},
        )

    def typed(self, responses: DataFrame, *extra_columns: str) -> DataFrame:
        """Parse every response into its typed columns, `seq` and `fault`. Unparseable values become null.

        `extra_columns` are also kept, and may include columns added by `JsonColumn.parse`.
        """
        columns = (f"value.`{key}` AS {column}" for key, column in self.columns.items())
        return self.payload.parse(responses, *extra_columns).selectExpr(
            *columns, "seq", "fault", *extra_columns
        )

    def records(self, responses: DataFrame, *extra_columns: str) -> DataFrame:
        """Apply `typed` and drop rows with a null business key."""
        return self.typed(responses, *extra_columns).where(f"{self.key} IS NOT NULL")


COURIERS = Feed(
    "couriers",
    "courier_feed",
    catalog.STG_COURIERS,
    {"_id": ("courier_key", TEXT), "name": ("courier_name", TEXT)},
)
DELIVERIES = Feed(
    "deliveries",
    "delivery_feed",
    catalog.STG_DELIVERIES,
    {
        "delivery_id": ("delivery_key", TEXT),
        "order_id": ("order_key", TEXT),
        "courier_id": ("courier_key", TEXT),
        "address": ("address", TEXT),
        "order_ts": ("order_ts", PRECISE_TIME),
        "delivery_ts": ("delivery_ts", PRECISE_TIME),
        "rate": ("rate", integer("int")),
        "sum": ("delivery_sum", decimal(COURIER_MONEY, non_negative=True)),
        "tip_sum": ("tip_sum", decimal(COURIER_MONEY, optional=True)),
    },
)
FEEDS = (COURIERS, DELIVERIES)
