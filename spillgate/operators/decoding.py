"""Decode raw bytes into typed payloads in batch or streaming queries. Malformed values never fail the job."""

import operator
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    is_valid_utf8,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from spillgate.functions import codec, json_text
from spillgate.functions.columns import pushdown_barrier
from spillgate.functions.json_text import END_SENTINEL

DECODED = "decoded"
TOMBSTONE = "tombstone"
MALFORMED = "malformed"

_CORRUPT = "_corrupt"


def decode(
    records: DataFrame, schema: StructType, value: str = "msg_value"
) -> DataFrame:
    """Decode each value, adding its `state` and a `payload` that is null unless the state is `DECODED`.

    A null value or JSON `null` is a tombstone. A value decodes if it is UTF-8 text containing exactly one
    standard JSON object that matches the schema. Unknown fields are ignored, missing fields are null, and
    duplicate fields take their last value. String fields accept any JSON value as compact JSON text, with
    number literals preserved. Anything else is malformed.
    """
    *intermediate_cols, result = _decode_columns(schema, value)
    decoded = reduce(
        lambda df, column: df.select("*", column), intermediate_cols, records
    )
    return decoded.select(*records.columns, result)


def decode_leniently(records: DataFrame, schema: StructType) -> DataFrame:
    """Like `decode`, but coerce fractional numbers and digit strings in top-level integer fields.

    Fractions are truncated toward zero and empty strings become null. Only records that `decode` marks as
    malformed are reparsed, and the added `coerced` column flags those that are recovered.
    """
    int_fields = [field for field in schema if isinstance(field.dataType, IntegralType)]
    lenient_schema = StructType(
        [StructField(f.name, StringType()) if f in int_fields else f for f in schema]
    )
    strict_df = decode(records, schema).withColumnsRenamed(
        {"state": "_strict", "payload": "_typed"}
    )
    retry_df = strict_df.withColumn(
        "_again", when(col("_strict") == MALFORMED, col("msg_value"))
    )
    lenient_df = decode(retry_df, lenient_schema, "_again")

    text = when(col("state") == DECODED, col("msg_value").cast("string"))
    int_field_names = [field.name for field in int_fields]
    literals_df = lenient_df.withColumns(
        {
            "_outline": json_text.extract_fields(
                json_text.to_skeleton(text), int_field_names
            ),
            "_literals": json_text.extract_fields(
                json_text.quote_numbers(text), int_field_names
            ),
        }
    )
    fields = {name: col("payload")[name] for name in schema.names}
    conditions = [col("state") == DECODED]
    for field in int_fields:
        literal = col("_literals")[field.name]
        json_type = json_text.json_type(col("_outline")[field.name])
        fields[field.name] = _integer_text(literal, json_type).try_cast(field.dataType)
        conditions.append(
            literal.isNull()
            | (literal == "")
            | col("_repaired")[field.name].isNotNull()
        )

    coerced_payload = when(
        conditions[0], struct(*[column.alias(name) for name, column in fields.items()])
    )
    is_coerced = reduce(operator.and_, conditions)
    result = pushdown_barrier(
        state=when(is_coerced, DECODED).otherwise(col("_strict")),
        payload=when(is_coerced, col("_repaired")).otherwise(col("_typed")),
        coerced=is_coerced,
    )
    return literals_df.withColumn("_repaired", coerced_payload).select(
        *records.columns, result
    )


@cache
def _decode_columns(schema: StructType, value: str) -> list[Column]:
    """Return the intermediate columns in dependency order, followed by the state and payload expression."""
    text = col(value).cast("string")
    is_plain = col("_plain")
    parsed = col("_parsed")
    state = col("_state")
    columns = {
        "_plain": codec.is_plain_json(text, schema),
        "_parsed": when(~is_plain, _parse(text, schema)),
        "_state": when(is_plain, DECODED).otherwise(
            _decode_state(text, parsed, schema)
        ),
    }
    literals = json_text.parse_as(
        json_text.mark_numbers(text), codec.to_string_schema(schema)
    )
    columns["_marked"] = when(
        ~is_plain & (state == DECODED) & json_text.may_change_on_round_trip(text),
        literals,
    )

    def decode_field(field: StructField) -> Column:
        typed = codec.deduplicate_map_keys(
            get(parsed[END_SENTINEL], 0)[field.name], field.dataType
        )
        marked = codec.deduplicate_map_keys(col("_marked")[field.name], field.dataType)
        return codec.restore_number_literals(typed, marked, field.dataType).alias(
            field.name
        )

    payload = when(state == DECODED, struct(*map(decode_field, schema)))
    if codec.is_flat(schema):
        raw_fields = codec.extract_plain_fields(when(is_plain, col(value)), schema)
        columns.update(raw_fields)
        fields = [
            col(name).cast(field.dataType).alias(field.name)
            for name, field in zip(raw_fields, schema)
        ]
        payload = when(is_plain, struct(*fields)).otherwise(payload)
    intermediate_cols = [column.alias(name) for name, column in columns.items()]
    return [*intermediate_cols, pushdown_barrier(state=state, payload=payload)]


def _parse(text: Column, schema: StructType) -> Column:
    """Parse `{sentinel: [text, {sentinel: 0}]}`. Skip text without outer braces, as the parser would only throw."""
    has_braces = (text.startswith("{") & text.endswith("}")) | text.rlike(
        r"(?s)\A\s*+\{.*\}\s*+\z"
    )
    sanitized = when(
        json_text.may_have_long_names(text), json_text.split_long_names(text)
    ).otherwise(text)
    wrapped = concat(
        lit(f'{{"{END_SENTINEL}":['), sanitized, lit(f',{{"{END_SENTINEL}":0}}]}}')
    )
    element_schema = StructType([*schema, StructField(END_SENTINEL, IntegerType())])
    wrapper_schema = (
        StructType()
        .add(END_SENTINEL, ArrayType(element_schema))
        .add(_CORRUPT, StringType())
    )
    options = {**json_text.STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT}
    return when(
        has_braces & is_valid_utf8(text), from_json(wrapped, wrapper_schema, options)
    )


def _decode_state(text: Column, parsed: Column, schema: StructType) -> Column:
    is_tombstone = text.isNull() | text.rlike(r"\A[ \t\n\r]*+null[ \t\n\r]*+\z")
    is_complete = get(parsed[END_SENTINEL], 1)[END_SENTINEL].isNotNull()
    # The parser reports a type mismatch even when a later duplicate field overrides the bad value.
    is_mismatch_overridden = (
        codec.may_have_duplicate_fields(text, schema)
        & codec.matches_type(
            json_text.trim_whitespace(json_text.to_skeleton(text)), schema
        )
        & json_text.is_json(text)
    )
    return (
        when(parsed.isNull(), when(is_tombstone, TOMBSTONE).otherwise(MALFORMED))
        .when(
            is_complete & (parsed[_CORRUPT].isNull() | is_mismatch_overridden), DECODED
        )
        .otherwise(MALFORMED)
    )


def _integer_text(literal: Column, json_type: Column) -> Column:
    return when(json_text.is_integer(literal), literal).when(
        json_type == "number", codec.truncate_number(literal)
    )
