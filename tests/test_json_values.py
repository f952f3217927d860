"""Test the strict JSON reader against a pure-Python reference. All inputs, including malformed ones, are synthetic."""

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import delivery, create_df, line, payment
from tiffin.entities.faults import FAULT_TYPES
from tiffin.entities.feeds import DELIVERIES
from tiffin.entities.payments import PAYMENT_JSON
from tiffin.functions.json_fields import Field, Fields
from tiffin.functions.json_values import (
    inspect_json,
    json_entries,
    read_json,
    read_plain_json,
)

DELIVERY_PAYLOAD = delivery(1, "d1")["payload"]
PAYMENT_PAYLOAD = payment(1, "o1", line("p1"), line("p2"))["event_value"]

VALUES = r"""
    null true [] {} [1] [null] [{}] {"a":1} [[{}]] "" "x" "[x]" "{" "\"" "4" "4\n" "é🙂" "null"
    0 -0 4 -4 "4" "+4" "04" 4.0 4.7 "4." 1.50 "1,5" "1,000.5" 1e2 "1E+2" 1e-7 1e400 "NaN" 0.005 -0.005 -0.000001
    0.12499999999999999999 999999999999.994 999999999999.995 12345678901234.123455 2147483647 2147483648
    9223372036854775808 0.1234567890123456789012345678901234567890123
""".split()
TIMES = [
    '"2024-02-29 23:59:59"',
    '"2023-02-29 10:00:00"',
    '"2024-03-10 02:30:00.000001"',
    '"2024-03-10 02:30:00.0000001"',
    '"2024-03-10 24:00:00"',
    '"2024-03-10 10:00:60"',
    '"2024-03-10T10:00:00"',
    '"2024-03-10 10:00:00Z"',
    '" 2024-03-10 10:00:00"',
    '"2024/05/09"',
    '"0000-01-01 00:00:00"',
]
NON_OBJECT_INPUTS = [
    None,
    "",
    " ",
    "null",
    "5",
    '"x"',
    "[]",
    "[{}]",
    "{}{}",
    "{},{}",
    "{}]",
    "{} x",
    "{1: 2}",
    "{'a': 1}",
]
NON_OBJECT_INPUTS += [
    DELIVERY_PAYLOAD + ',{"end_of_the_parsed_text":0}' + suffix
    for suffix in ("", "]", "]}")
]


def generate_mutations(text: str) -> list[str | None]:
    """Return variants of `text` with edge-case scalar values, uppercased or duplicate keys, and random corruption."""
    scalar_matches = list(re.finditer(r'"(\w+)": ("[^"]*"|\d+)', text))
    keys = list(json.loads(text))
    variants = [text, "{}", f" \n{text}\t", *NON_OBJECT_INPUTS]
    variants += [
        text[: match.start(2)] + value + text[match.end(2) :]
        for match in scalar_matches
        for value in VALUES + TIMES
    ]
    variants += [
        text.replace(f'"{match[1]}"', f'"{match[1].upper()}"', 1)
        for match in scalar_matches
    ]
    variants += [
        f'{text[:-1]}, "{key}": {value}}}' for key in keys for value in VALUES[:14]
    ]
    variants += [
        f'{{"{key}": {value}, {text[1:]}' for key in keys for value in VALUES[:14]
    ]
    rng = Random(7)
    for _ in range(1500):
        index = rng.randrange(len(text))
        variants.append(
            text[:index]
            + rng.choice(["", *'{}[]",:\\0-.e \t'])
            + text[index + rng.randrange(3) :]
        )
    return variants + [text[:end] for end in range(1, len(text), 7)]


def read_scalar(value, field: Field):
    if isinstance(value, (list, dict)):
        return None
    text = json.dumps(value) if isinstance(value, bool) else value
    if field.is_integer:
        limit = 2 ** (31 if field.sql_type == "int" else 63)
        return (
            int(text)
            if re.fullmatch("-?[0-9]+", text) and -limit <= int(text) < limit
            else None
        )
    if field.is_decimal:
        precision, scale = map(int, re.findall(r"\d+", field.sql_type))
        if not re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", text):
            return None
        rounded = Decimal(text).quantize(
            Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=1000)
        )
        return rounded if abs(rounded) < 10 ** (precision - scale) else None
    if field.sql_type == "timestamp_ntz":
        try:
            return (
                datetime.fromisoformat(text)
                if re.fullmatch(field.pattern, text) and " 24:" not in text
                else None
            )
        except ValueError:
            return None
    return text


def read_object(json_object: dict, fields: Fields, faults: set[str]) -> dict:
    record = dict.fromkeys(fields)
    for key, field in fields.items():
        value = (
            "0"
            if json_object.get(key) is None and field.optional
            else json_object.get(key)
        )
        if value is None:
            faults.add("missing_field")
        elif not field.lines:
            record[key] = read_scalar(value, field)
        elif isinstance(value, list):
            record[key] = [
                read_object(item if isinstance(item, dict) else {}, field.lines, faults)
                for item in value
            ]
        if record[key] is None:
            faults.add("bad_value")
        elif field.non_negative and record[key] < 0:
            faults.add("out_of_range")
    return record


def read_text(text: str | None, fields: Fields) -> tuple:
    try:
        parsed = json.loads(text, parse_int=str, parse_float=str)
    except (TypeError, ValueError):
        parsed = None
    if not isinstance(parsed, dict):
        return None, "bad_json"
    faults = set()
    return read_object(parsed, fields, faults), min(
        faults, key=FAULT_TYPES.index, default=None
    )


@pytest.mark.parametrize("reader", [read_json, inspect_json])
@pytest.mark.parametrize(
    ("text", "fields"),
    [
        (DELIVERY_PAYLOAD, DELIVERIES.payload.fields),
        (PAYMENT_PAYLOAD, PAYMENT_JSON.fields),
    ],
    ids=["delivery", "payment"],
)
def test_values_and_faults_match_python_reference(spark, reader, text, fields):
    input_df = create_df(
        spark, [(variant,) for variant in generate_mutations(text)], "text string"
    )
    rows = (
        input_df.select("text", reader("text", fields).alias("read"))
        .toArrow()
        .to_pylist()
    )
    actual = {row["text"]: (row["read"]["value"], row["read"]["fault"]) for row in rows}
    assert {
        text: result
        for text, result in actual.items()
        if result != read_text(text, fields)
    } == {}
    assert {fault for _, fault in actual.values()} == {None, *FAULT_TYPES}


def test_typical_payloads_use_fast_path(spark):
    input_df = create_df(
        spark, [(DELIVERY_PAYLOAD, PAYMENT_PAYLOAD)], "delivery string, payment string"
    )
    parsed_cols = read_plain_json(
        "delivery", DELIVERIES.payload.fields
    ), read_plain_json("payment", PAYMENT_JSON.fields)
    assert None not in input_df.select(*parsed_cols).first()


def test_extreme_exponents_are_parsed_without_expansion(spark):
    cases = dict.fromkeys(
        ["1e-10000", '"-1E-999999999"', "1e-" + "9" * 400, "0e40", "-0.0e999999999"],
        (0, None),
    )
    cases |= {
        "1e999999999": (None, "bad_value"),
        f'"7{"0" * 10_000}e-10000"': (7, None),
    }
    input_df = create_df(
        spark,
        [
            (DELIVERY_PAYLOAD.replace('"sum": 100', f'"sum": {number}'),)
            for number in cases
        ],
        "text string",
    )
    parsed_df = input_df.select(
        read_json("text", DELIVERIES.payload.fields).alias("read")
    )
    assert [
        (row.read.value.sum, row.read.fault) for row in parsed_df.collect()
    ] == list(cases.values())


def test_large_payload_is_parsed_without_truncation(spark):
    long_name = 'a "quoted" 1, ' * 20_000
    text = payment(
        1, "o1", *[line(quantity="2")] * 3_000, line(product_name=long_name)
    )["event_value"]
    result = (
        create_df(spark, [(text,)], "text string")
        .select(read_json("text", PAYMENT_JSON.fields))
        .first()[0]
    )
    assert (result.fault, len(result.value.product_payments)) == (None, 3_001)
    assert result.value.product_payments[-1].product_name == long_name


def test_json_entries_accepts_only_a_single_object(spark):
    input_df = create_df(
        spark,
        [(text,) for text in [*NON_OBJECT_INPUTS, '{"a": 1, "\\u0061": 2, "A": 3}']],
        "text string",
    )
    entries_df = input_df.select(F.explode(json_entries("text"))).selectExpr(
        "key", "int(value)"
    )
    assert sorted(map(tuple, entries_df.collect())) == [("A", 3), ("a", 2)]
