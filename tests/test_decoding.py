"""Tests for JSON decoding and encoding. All corrupted values are synthetic test data."""

import json
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from spillgate import jobs
from spillgate.functions import codec, json_text
from spillgate.operators.decoding import decode, decode_leniently
from spillgate.plans.deliveries import BOOKING_SCHEMA
from spillgate.plans.manifests import MANIFEST_SCHEMA
from tests import awkward, json_model
from tests.support import (
    booking,
    make_records_df,
    make_record,
    collect_tuples,
    write_tables,
)

INTEGERS = [
    "0",
    "-0",
    "7",
    "12",
    "-3",
    "999999999",
    "2147483647",
    "-2147483648",
    "null",
]
NEAR_INTEGERS = [
    "2147483648",
    "1" + "0" * 30,
    "12.0",
    "1e1",
    "-0.5",
    "1.5E+3",
    '"12"',
    '"-007"',
    '""',
    '"1.5"',
    "true",
]
TEXTS = [
    '"a"',
    '"a"',
    '""',
    '" é "',
    r'"\"}"',
    r'"\\"',
    r'"é\n"',
    '"{\\"a\\":1}"',
    '"1,:"',
    "7",
    "null",
    "[1, {}]",
]
TEXTS += ["1.10", "-0", '{"a": [1E2, "3.0"]}']
NOISE_BYTES = [bytes([byte]) for byte in b"{}[]\",:\\' 0-x\n\t\x00\x0c\xff"]
NOISE_BYTES += [
    b"NaN",
    b"null",
    b",0]",
    b",{}]}",
    b'],"x":[{}',
    b"\xef\xbb\xbf",
    b"\xed\xa0\x80",
    b"\xc0\xaf",
]


def random_json(rng, data_type):
    """Generate JSON that mostly matches the data type, with missing, duplicate, mistyped or reordered fields."""
    if rng.random() < 0.08:
        return rng.choice(INTEGERS + NEAR_INTEGERS + TEXTS)
    match data_type.typeName():
        case "string":
            return rng.choice(TEXTS)
        case "integer":
            return rng.choice(INTEGERS * 3 + NEAR_INTEGERS)
        case "array":
            return (
                "["
                + ",".join(
                    random_json(rng, data_type.elementType)
                    for _ in range(rng.randrange(3))
                )
                + "]"
            )
        case "map":
            members = [
                (name, data_type.valueType)
                for name in rng.choices("xy", k=rng.randrange(3))
            ]
        case _:
            members = [(field.name, field.dataType) for field in data_type]
            if rng.random() < 0.5:
                members = rng.choices(
                    [*members, ("other", data_type[0].dataType)], k=rng.randrange(6)
                )
    comma, colon = rng.choice([(",", ":")] * 3 + [(" ,\n", " : ")])
    return (
        "{"
        + comma.join(
            f'"{name}"{colon}{random_json(rng, member_type)}'
            for name, member_type in members
        )
        + "}"
    )


def random_values(schema, count=4_000):
    rng = Random(1)
    for _ in range(count):
        value = random_json(rng, schema).encode()
        if rng.random() < 0.4:
            index = rng.choice([0, len(value), rng.randrange(len(value))])
            value = (
                value[:index]
                + rng.choice(NOISE_BYTES)
                + value[index + rng.randrange(2) :]
            )
        yield value


def collect_results(decoded_df):
    rows = decoded_df.orderBy("src_offset").select("state", "payload").collect()
    return [
        (state, payload and payload.asDict(recursive=True)) for state, payload in rows
    ]


@pytest.mark.parametrize(
    "schema, lenient",
    [(BOOKING_SCHEMA, False), (BOOKING_SCHEMA, True), (MANIFEST_SCHEMA, False)],
)
def test_decoding_matches_strict_python_parser(spark, schema, lenient):
    values = [
        *random_values(schema),
        *awkward.VALID_VALUES,
        *awkward.INVALID_VALUES,
        *awkward.MALFORMED_VALUES,
    ]
    actual = collect_results(
        (decode_leniently if lenient else decode)(
            make_records_df(spark, values), schema
        )
    )
    assert {state for state, _ in actual} == {"decoded", "tombstone", "malformed"}
    for value, result in zip(values, actual, strict=True):
        assert result == json_model.decode_value(value, schema, lenient), value


def test_coercion_truncates_numbers_without_float_rounding(spark):
    expected = {
        "2147483647.99999999999999999": 2**31 - 1,
        "-2147483648.9": -(2**31),
        "0.99999999999999999999999": 0,
        "0.000012e6": 12,
        "1234e-2": 12,
        "0e999999999999": 0,
        "5e-999999999999": 0,
        "1e999999999999": None,
        "2147483648.0": None,
    }
    values = [f'{{"numberOfTires":{number}}}'.encode() for number in expected]
    actual = collect_results(
        decode_leniently(make_records_df(spark, values), BOOKING_SCHEMA)
    )
    assert [payload and payload["numberOfTires"] for _, payload in actual] == list(
        expected.values()
    )


def test_numeric_literals_in_string_fields_are_preserved(spark):
    literals = [
        "10000000.5",
        "1.10",
        "1e400",
        "-0",
        "0.12345678901234567891",
        "9" * 1001,
        '[1.50,{"a":2E1},"1.0"]',
    ]
    values = [
        f'{{"deliveryId": {literal}, "numberOfTires": -0}}'.encode()
        for literal in literals
    ]
    actual = collect_results(decode(make_records_df(spark, values), BOOKING_SCHEMA))
    assert [
        (payload["deliveryId"], payload["numberOfTires"]) for _, payload in actual
    ] == [(x, 0) for x in literals]


def test_long_or_deeply_nested_unknown_fields_are_not_malformed(spark, tmp_path):
    long_name = "n\\u00e9\\ud83d\\ude00" * 20_000
    unknown_fields = [
        f'"big":{"7" * 1001}',
        f'"deep":{"[" * 5000}{"]" * 5000}',
        f'"{long_name}":true',
    ]
    tire_counts = ["12", "12." + "0" * 1001, "1" * 1001, '"x","numberOfTires":12']
    texts = [
        f'{{{field},"numberOfTires":{count}}}'
        for count in tire_counts
        for field in unknown_fields
    ]
    texts.append(f'{{"{long_name}\\x":1}}')
    data_dir = write_tables(
        tmp_path,
        booking_records=[make_record(n, text.encode()) for n, text in enumerate(texts)],
    )

    expected = [
        result
        for result in [(12, False), (12, True), (None, False), (12, False)]
        for _ in unknown_fields
    ]
    assert [
        row[3:] for row in collect_tuples(jobs.decode_with_coercion(spark, data_dir))
    ] == [*expected, (None, False)]
    reasons = collect_tuples(
        jobs.malformed_value_reasons(spark, data_dir), "src_offset", "reason"
    )
    assert reasons == list(
        zip(
            [3, 4, 5, 6, 7, 8, 12],
            ["tires_wrong_type"] * 3 + ["tires_out_of_range"] * 3 + ["bad_syntax"],
        )
    )
    assert collect_tuples(
        jobs.payload_schema_drift(spark, data_dir), "field_name", "json_type", "records"
    ) == [
        ("big", "integer", 4),
        ("deep", "array", 4),
        ("numberOfTires", "integer", 9),
        ("numberOfTires", "number", 3),
        ("né😀" * 20_000, "boolean", 4),
    ]


def test_long_nested_field_names_are_not_truncated(spark):
    long_name = "k" * 60_000
    value = json.dumps(
        {"manifestId": {long_name: 1}, "tags": {"a": "b", long_name: "c"}}
    ).encode()
    [(_, payload)] = collect_results(
        decode(make_records_df(spark, [value]), MANIFEST_SCHEMA)
    )
    assert (payload["manifestId"], payload["tags"]) == (
        f'{{"{long_name}":1}}',
        {"a": "b", long_name: "c"},
    )


def test_megabyte_values_are_not_truncated(spark):
    plain, escaped = "x" * 2**20, '"}\\' * 2**18
    duplicate_key_json = b'{"numberOfTires":"x",' + booking(destination=escaped)[1:]
    values = [
        booking(destination=plain),
        booking(destination=escaped),
        duplicate_key_json,
        duplicate_key_json[:-2] + b"}",
    ]
    actual = collect_results(decode(make_records_df(spark, values), BOOKING_SCHEMA))
    assert [payload and payload["destination"] for _, payload in actual] == [
        plain,
        escaped,
        escaped,
        None,
    ]


@pytest.mark.parametrize(
    "ddl, value, payload",
    [
        (
            "a bigint, b tinyint",
            b'{"a":-123456789012345678,"b":12}',
            {"a": -123456789012345678, "b": 12},
        ),
        ("a bigint, b smallint", b'{"a":1,"b":99999}', None),
        (
            "`a.b` string, ok boolean",
            b'{"a.b":"x","ok":1,"ok":true}',
            {"a.b": "x", "ok": True},
        ),
        ("weight double", b'{"weight":"heavy"}', None),
    ],
)
def test_decodes_custom_schemas(spark, ddl, value, payload):
    [(_, actual)] = collect_results(
        decode(make_records_df(spark, [value]), StructType.fromDDL(ddl))
    )
    assert actual == payload


def test_duplicate_map_key_is_encoded_once(spark):
    decoded_df = decode(
        make_records_df(spark, [b'{"tags":{"a":"1","b":"2","a":"3"}}']), MANIFEST_SCHEMA
    )
    [(text,)] = decoded_df.select(codec.encode(col("payload.tags"))).collect()
    assert sorted(json.loads(text, object_pairs_hook=list)) == [("a", "3"), ("b", "2")]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            *[st.none() | st.text()] * 2,
            st.none() | st.integers(-(2**31), 2**31 - 1),
            st.text(max_size=40),
        ),
        min_size=40,
    )
)
def test_encode_decode_round_trip(spark, payloads):
    payloads_df = (
        spark.createDataFrame(payloads, BOOKING_SCHEMA)
        .coalesce(1)
        .select(struct("*").alias("sent"))
    )
    encoded_df = payloads_df.withColumn(
        "msg_value", codec.encode(col("sent")).cast("binary")
    )
    for row in (
        decode(encoded_df, BOOKING_SCHEMA)
        .withColumn(
            "over", codec.exceeds_encoded_size(col("sent"), BOOKING_SCHEMA, 160)
        )
        .collect()
    ):
        assert row.payload == row.sent
        assert row.over == (len(row.msg_value) > 160)


def test_nested_json_strings_are_unwrapped_to_any_depth(spark):
    def wrap_as_json_string(text, depth):
        for _ in range(depth):
            text = '"' + text.replace("\\", "\\u005c").replace('"', "\\u0022") + '"'
        return text

    cases = [
        (wrap_as_json_string("{}", 60), 60, "{}"),
        (json.dumps(json.dumps('""')), 3, ""),
        ('"a" "b"', 0, '"a" "b"'),
    ]
    input_df = spark.createDataFrame([case[:1] for case in cases], "text string")
    actual = input_df.select(json_text.unwrap_strings(col("text"))).collect()
    assert [tuple(row[0]) for row in actual] == [case[1:] for case in cases]
