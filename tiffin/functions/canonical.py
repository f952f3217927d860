"""Canonical JSON serialization, so that equal documents produce identical strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, StructType

from tiffin.functions.times import PRECISE_TIME_FORMAT, TIME_FORMAT


def to_canonical_json(document: Column, schema: StructType) -> Column:
    """Serialize a struct with recursively sorted keys, explicit nulls, second precision and no trailing zeros."""
    options = {"ignoreNullFields": "false", "timestampNTZFormat": TIME_FORMAT}
    return F.to_json(_normalise_value(document, schema), options)


def to_lossless_json(*columns: str) -> Column:
    """Serialize columns to a JSON object, preserving nulls and fractional seconds to capture the original row."""
    return F.to_json(
        F.struct(*columns),
        {"ignoreNullFields": "false", "timestampNTZFormat": PRECISE_TIME_FORMAT},
    )


def _normalise_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = (
            _normalise_value(value[name], data_type[name].dataType).alias(name)
            for name in sorted(data_type.names)
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _normalise_value(element, data_type.elementType)
        )
    if isinstance(data_type, DecimalType):
        # Decimals are serialized zero-padded to their scale; variants use the shortest plain notation.
        return value.cast("variant")
    return value
