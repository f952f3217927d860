"""Strict JSON parsing and validation against a declared schema.

Scalars are parsed from their text, so numbers may be quoted and are never converted through a double. `from_json` alone
cannot do this: it parses "12,5" as 125, rejects quoted integers, and cannot distinguish missing from invalid values.
However, it is about twice as fast as per-value validation, so it serves as the fast path for unambiguous input, which
covers nearly all rows. The rest fall back to per-value validation.

Expressions are built as SQL strings, because building ones this large with the `Column` API takes seconds. For the same
reason, the `text` argument is a SQL expression, usually a column name.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffin.functions.json_fields import NUMBER_PATTERN, Field, Fields, integer

# Builds a SQL expression, such as a cast or a predicate, from the SQL expression for a field's value.
_FieldExprBuilder = Callable[[str, Field], str]

# Spark's parsers ignore trailing content after the first value. To detect it, the input is wrapped in an array whose
# second element is a sentinel holding the input's own hash under this key, which the input cannot forge.
_END_SENTINEL = "end_of_the_parsed_text"

# Maximum precision of a decimal type.
_MAX_DIGITS = 38

# Captures the strings and punctuation before the next numeric value (group 1) and the number itself (group 2).
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)({NUMBER_PATTERN})(?!\s*:)'
)
# Matches the start of a string that `from_json` may have coerced from an array, an object or a reformatted number.
_MAYBE_NON_STRING_PATTERN = r'\A(?:[\[{"]|-?\d++\.|0\z)'
_FROM_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'misfit')"


def read_json(text: str, fields: Fields) -> Column:
    """Parse and validate `text`, returning a struct with the following fields.

    value        The typed fields, null where missing or unparseable. Itself null unless `text` is one JSON object.
    fault        The first of bad_json, missing_field, bad_value and out_of_range that applies, including nested fields.
    absent_keys  The required top-level keys that are missing or null.
    """
    return F.coalesce(read_plain_json(text, fields), inspect_json(text, fields))


def read_plain_json(text: str, fields: Fields) -> Column:
    """Parse valid input whose values unambiguously have their native JSON types; return null otherwise.

    This is the fast path of `read_json`. Each step transforms or filters an array of at most one element.
    """
    wrapped = f"""concat('{{"pair":', {_wrap_with_sentinel(text, text)}, '}}')"""
    element_type = _object_type(
        {**fields, _END_SENTINEL: integer("bigint")}, _plain_type
    )
    parsed = f"array(from_json({wrapped}, 'pair array<{element_type}>, misfit string', {_FROM_JSON_OPTIONS}))"
    has_sentinel = f"get(parsed.pair, 1).{_END_SENTINEL} = xxhash64({text})"
    well_formed = (
        f"filter({parsed}, parsed -> parsed.misfit IS NULL AND {has_sentinel})"
    )
    result = _result_struct(
        _transform_values("parsed.pair[0]", fields, _plain_value),
        fault="NULL",
        absent_keys="array()",
    )
    typed = f"transform({well_formed}, parsed -> {result})"
    valid = f"filter({typed}, typed -> NOT ({_any_value('typed.value', fields, _is_invalid)}))"
    return F.expr(f"get({valid}, 0)")


def inspect_json(text: str, fields: Fields) -> Column:
    """Parse any input value by value (the slow path of `read_json`), quoting numbers first to preserve their text."""
    quoted = f"""regexp_replace({text}, r'{_NEXT_NUMBER_PATTERN}', '$1"$2"')"""
    raw = _unwrap_value(
        text,
        _object_type(fields, lambda field: "string" if field.pattern else "variant"),
    )
    value = _let(
        "raw",
        raw,
        f"IF(raw IS NULL, NULL, {_transform_values('raw', fields, _variant_to_string)})",
    )

    absent_keys = _absent_keys("pair", "$[0]", fields)
    missing_conditions = [f"size({absent_keys}) > 0"]
    for key, field in fields.items():
        if field.lines:
            lines = f"try_variant_get(pair, '$[0].{key}', 'array<variant>')"
            missing_conditions.append(
                f"exists({lines}, line -> size({_absent_keys('line', '$', field.lines)}) > 0)"
            )
    fault = f"""CASE
        WHEN value IS NULL THEN 'bad_json'
        WHEN {" OR ".join(missing_conditions)} THEN 'missing_field'
        WHEN {_any_value("value", fields, _is_null)} THEN 'bad_value'
        WHEN {_any_value("value", fields, _is_negative)} THEN 'out_of_range'
    END"""
    return F.expr(
        _let(
            "pair",
            _parse_with_sentinel(quoted, text),
            _let("value", value, _result_struct("value", fault, absent_keys)),
        )
    )


def json_entries(text: str) -> Column:
    """Parse `text` into a map of top-level keys to variants, or null unless it is exactly one JSON object."""
    return F.expr(
        _let(
            "pair",
            _parse_with_sentinel(text, text),
            _unwrap_value(text, "map<string, variant>"),
        )
    )


def json_type(variant_schema: Column) -> Column:
    """Map a `schema_of_variant` result to its JSON type name."""
    return (
        F.when(variant_schema.isin("STRING", "BOOLEAN"), F.lower(variant_schema))
        .when(variant_schema == "VOID", "null")
        .when(variant_schema.startswith("ARRAY"), "array")
        .when(variant_schema.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def _plain_type(field: Field) -> str:
    """Return the field's `from_json` type. Decimals use variant, which preserves all digits and any quoting."""
    if field.is_decimal:
        return "variant"
    return field.sql_type if field.is_integer else "string"


def _plain_value(raw: str, field: Field) -> str:
    """Convert a value parsed by `from_json` to its declared type, or to null if it is ambiguous or invalid."""
    if field.is_decimal:
        value = f"IF(schema_of_variant({raw}) = 'DOUBLE', NULL, try_cast(to_json({raw}) AS {field.sql_type}))"
    elif field.is_integer:
        value = raw
    elif field.pattern:
        value = _convert(raw, field)
    else:
        value = f"IF({raw} RLIKE r'{_MAYBE_NON_STRING_PATTERN}', NULL, {raw})"
    return (
        f"IF({raw} IS NULL, CAST(0 AS {field.sql_type}), {value})"
        if field.optional
        else value
    )


def _variant_to_string(raw: str, field: Field) -> str:
    if field.pattern:
        return _convert(f"coalesce({raw}, '0')" if field.optional else raw, field)
    return f"IF(schema_of_variant({raw}) IN ('STRING', 'BOOLEAN'), string({raw}), NULL)"


def _convert(text: str, field: Field) -> str:
    """Cast `text` to the field's type if it matches the field's pattern.

    Extreme exponents short-circuit to 0 (underflow) or null (overflow), because expanding them could take hours.
    """
    if not field.is_decimal:
        return rf"try_cast(regexp_extract({text}, r'\A{field.pattern}\z', 0) AS {field.sql_type})"
    exponent = f"try_cast(regexp_extract({text}, '[eE](.*)', 1) AS double)"
    max_exponent = f"(length({text}) + {_MAX_DIGITS})"
    sanitized = rf"""CASE
        WHEN {text} NOT RLIKE r'\A{field.pattern}\z' THEN NULL
        WHEN {text} RLIKE r'\A[-0.]++[eE]' OR {exponent} < -{max_exponent} THEN '0'
        WHEN {exponent} > {max_exponent} THEN NULL
        ELSE {text}
    END"""
    return f"try_cast({sanitized} AS {field.sql_type})"


def _is_null(value: str, _: Field) -> str:
    return f"{value} IS NULL"


def _is_negative(value: str, field: Field) -> str:
    return f"{value} < 0" if field.non_negative else "false"


def _is_invalid(value: str, field: Field) -> str:
    return f"coalesce({value} < 0, true)" if field.non_negative else f"{value} IS NULL"


def _absent_keys(variant: str, path: str, fields: Fields) -> str:
    required = ", ".join(
        f"'{key}'" for key, field in fields.items() if not field.optional
    )
    return f"filter(array({required}), key -> try_variant_get({variant}, '{path}.' || key, 'string') IS NULL)"


def _wrap_with_sentinel(payload: str, text: str) -> str:
    """Wrap `payload` (`text` or a reformatted copy) in a JSON array, followed by the sentinel for `text`."""
    return (
        f"""concat('[', {payload}, ',{{"{_END_SENTINEL}":', xxhash64({text}), '}}]')"""
    )


def _parse_with_sentinel(payload: str, text: str) -> str:
    return f"try_parse_json({_wrap_with_sentinel(payload, text)})"


def _unwrap_value(text: str, sql_type: str) -> str:
    """Extract the payload from the `pair` variant built by `_parse_with_sentinel`, if its sentinel matches `text`."""
    has_sentinel = (
        f"try_variant_get(pair, '$[1].{_END_SENTINEL}', 'bigint') = xxhash64({text})"
    )
    return f"IF({has_sentinel}, try_variant_get(pair, '$[0]', '{sql_type}'), NULL)"


def _object_type(fields: Fields, scalar_type: Callable[[Field], str]) -> str:
    def get_field_type(field: Field) -> str:
        return (
            f"array<{_object_type(field.lines, scalar_type)}>"
            if field.lines
            else scalar_type(field)
        )

    return (
        "struct<"
        + ", ".join(f"`{key}` {get_field_type(field)}" for key, field in fields.items())
        + ">"
    )


def _transform_values(struct: str, fields: Fields, convert: _FieldExprBuilder) -> str:
    """Apply `convert` to every scalar in `struct`, including those in nested arrays."""

    def convert_field(key: str, field: Field) -> str:
        if field.lines:
            return f"transform({struct}.`{key}`, line -> {_transform_values('line', field.lines, convert)})"
        return convert(f"{struct}.`{key}`", field)

    return (
        "named_struct("
        + ", ".join(
            f"'{key}', {convert_field(key, field)}" for key, field in fields.items()
        )
        + ")"
    )


def _any_value(struct: str, fields: Fields, predicate: _FieldExprBuilder) -> str:
    """Build a condition that is true if `predicate` holds for any field of `struct` or of its nested arrays."""
    conditions = [
        predicate(f"{struct}.`{key}`", field) for key, field in fields.items()
    ]
    for key, field in fields.items():
        if field.lines:
            conditions.append(
                f"exists({struct}.`{key}`, line -> {_any_value('line', field.lines, predicate)})"
            )
    return " OR ".join(conditions)


def _result_struct(value: str, fault: str, absent_keys: str) -> str:
    return f"named_struct('value', {value}, 'fault', string({fault}), 'absent_keys', {absent_keys}::array<string>)"


def _let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` within `body`, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
