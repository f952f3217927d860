"""Order, restaurant and user documents from the order system."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tiffin.entities.faults import any_null, any_of, first_fault, filter_valid
from tiffin.functions.canonical import to_canonical_json
from tiffin.functions.times import timestamp_ntz_lit, parse_time
from tiffin.operators.dedup import keep_first, keep_last
from tiffin.operators.json_objects import evaluate_once
from tiffin.sources.landed import SCHEMAS
from tiffin.warehouse import catalog
from tiffin.warehouse.table import Table

LOAD_START_TS = datetime(2022, 1, 1)
ORDER_YEAR_RANGE = (2020, 2499)
VERSION_ORDER = ("update_ts", "seq")

# Maps landing table column names to source document keys, where the two differ.
SOURCE_KEYS = {"object_id": "_id", "order_date": "date", "order_user": "user"}


def filter_loadable_versions(documents: DataFrame) -> DataFrame:
    return documents.where(F.col("update_ts") > timestamp_ntz_lit(LOAD_START_TS))


@dataclass(frozen=True, eq=False)
class Collection:
    """A document collection's landing source, staging table, column mapping and validation rules.

    `columns` maps each typed column to its field path, starting with the key column. A valid document has all
    `required` fields and satisfies the SQL predicate `in_range`.
    """

    name: str
    source: str
    staged: Table
    columns: Mapping[str, str]
    required: tuple[str, ...]
    in_range: str = "true"

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def typed_fields(self) -> list[str]:
        """The top-level fields that `typed` reads."""
        return list(
            dict.fromkeys(
                path.split(".")[0] for path in (*self.columns.values(), *self.required)
            )
        )

    def only(self, *columns: str) -> Collection:
        """Return a copy pruned to the key and `columns`, to avoid parsing or shuffling unused columns."""
        return replace(
            self, columns={name: self.columns[name] for name in (self.key, *columns)}
        )

    def typed(self, documents: DataFrame, *extra_columns: str) -> DataFrame:
        """Validate documents and select the typed columns, `update_ts`, `seq`, `fault` and `extra_columns`."""
        fault = first_fault(
            missing_field=any_null(*self.required), out_of_range=~F.expr(self.in_range)
        )
        if "fault" in documents.columns:
            fault = F.coalesce("fault", fault)
        columns = (f"{path} AS {name}" for name, path in self.columns.items())
        return documents.withColumn("fault", fault).selectExpr(
            *columns, *VERSION_ORDER, "fault", *extra_columns
        )

    def typed_versions(self, documents: DataFrame, *extra_columns: str) -> DataFrame:
        """Apply `typed` to the landed rows updated after `LOAD_START_TS`."""
        return self.typed(filter_loadable_versions(documents), *extra_columns)

    @cached_property
    def schema(self) -> StructType:
        """The document schema, using the landing table's column names."""
        landed_schema = StructType.fromDDL(SCHEMAS[self.source])
        return StructType(
            [field for field in landed_schema if field.name not in ("seq", "landed_ts")]
        )

    def to_json(self) -> Column:
        """Serialize a landed row's document to canonical JSON, using the source key names."""
        fields = {
            SOURCE_KEYS.get(field.name, field.name): field for field in self.schema
        }
        document = F.struct(
            *(F.col(field.name).alias(key) for key, field in fields.items())
        )
        return to_canonical_json(
            document,
            StructType(
                [StructField(key, field.dataType) for key, field in fields.items()]
            ),
        )

    def from_json(self, staged_df: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Parse `object_value` and replace it with the requested `fields` and a `fault` column.

        JSON that does not match the declared schema is flagged as `bad_json`. A timestamp that is not in the staging
        format is flagged as `bad_value`.
        """
        types = {
            field.name: field.dataType for field in self.schema if field.name in fields
        }
        ts_fields = [
            name for name, data_type in types.items() if data_type == TimestampNTZType()
        ]
        types |= dict.fromkeys([*ts_fields, "_unreadable"], StringType())
        schema = StructType(
            [
                StructField(SOURCE_KEYS.get(name, name), data_type)
                for name, data_type in types.items()
            ]
        )
        parsed = F.from_json(
            "object_value", schema, {"columnNameOfCorruptRecord": "_unreadable"}
        )

        document = F.col("_document")
        raw_columns = {name: document[SOURCE_KEYS.get(name, name)] for name in fields}
        invalid_ts = [
            raw_columns[name].isNotNull() & parse_time(raw_columns[name]).isNull()
            for name in ts_fields
        ]
        fault = first_fault(
            bad_json=document.isNull() | document["_unreadable"].isNotNull(),
            bad_value=any_of([F.lit(False), *invalid_ts]),
        )
        columns = (
            raw_columns
            | {name: parse_time(raw_columns[name]) for name in ts_fields}
            | {"fault": fault}
        )
        return (
            evaluate_once(staged_df, "_document", parsed)
            .withColumns(columns)
            .drop("_document", "object_value")
        )

    def read_json_files(self, spark: SparkSession, path: str) -> DataFrame:
        """Read full documents from staged JSON Lines files. Any fault reported by `from_json` fails the read."""
        documents = self.from_json(
            spark.read.text(path).toDF("object_value"), self.schema.names
        )
        error_message = F.concat_ws(
            " ", F.lit(f"staged {self.name}:"), "fault", "object_id"
        )
        return documents.where(
            F.assert_true(F.col("fault").isNull(), error_message).isNull()
        ).drop("fault")


ORDERS = Collection(
    "orders",
    "order_docs",
    catalog.STG_ORDERS,
    {
        "order_key": "object_id",
        "order_status": "final_status",
        "restaurant_key": "restaurant.id",
        "user_key": "order_user.id",
        "order_date": "order_date",
        "cost": "cost",
    },
    required=("order_date", "final_status", "restaurant.id", "order_user.id"),
    in_range="year(order_date) BETWEEN {} AND {}".format(*ORDER_YEAR_RANGE),
)
RESTAURANTS = Collection(
    "restaurants",
    "restaurant_docs",
    catalog.STG_RESTAURANTS,
    {"restaurant_key": "object_id", "restaurant_name": "name", "menu": "menu"},
    required=("name",),
)
USERS = Collection(
    "users",
    "user_docs",
    catalog.STG_USERS,
    {"user_key": "object_id", "user_name": "name", "user_login": "login"},
    required=("name", "login"),
)
COLLECTIONS = (ORDERS, RESTAURANTS, USERS)


def menu_entries(restaurants: DataFrame) -> DataFrame:
    """Explode menus to one row per entry, keeping the other restaurant columns. `fault` is recomputed per entry."""
    parent_columns = [
        name for name in restaurants.columns if name not in ("menu", "fault")
    ]
    entries = restaurants.select(
        *parent_columns, F.posexplode("menu").alias("index", "entry")
    ).selectExpr(
        *parent_columns,
        "index + 1 AS menu_position",
        "entry._id AS product_key",
        "entry.name AS product_name",
        "entry.price AS product_price",
        "entry.category",
    )
    fault = first_fault(
        missing_field=any_null("product_key", "product_name", "product_price"),
        out_of_range=F.col("product_price") < 0,
    )
    return entries.withColumn("fault", fault)


def get_restaurant_versions(documents: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` for valid restaurant versions, keeping the highest `seq` per restaurant and `update_ts`."""
    valid_df = filter_valid(RESTAURANTS.typed_versions(documents)).select(
        "restaurant_key", *VERSION_ORDER, *columns
    )
    return keep_last(valid_df, ["restaurant_key", "update_ts"], ["seq"])


def extract_menu_items(menus: DataFrame) -> DataFrame:
    """Return the first valid menu entry for each restaurant version (`seq`) and product."""
    return keep_first(
        filter_valid(menu_entries(menus)).drop("category", "fault"),
        ["seq", "product_key"],
        ["menu_position"],
    )
