"""Column expressions for serializing and deserializing JSON payloads against a schema."""

import json
import operator
import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    forall,
    length,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    map_values,
    octet_length,
    regexp_extract,
    regexp_replace,
    rpad,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from spillgate.functions import json_text
from spillgate.functions.columns import bind, last_value

# Maximum number of digits guaranteed not to overflow each integer type.
_SAFE_DIGITS = {ByteType(): 2, ShortType(): 4, IntegerType(): 9, LongType(): 18}

# Matches a JSON string without escapes. Java tests a class of single characters with one table lookup, far
# faster than a union of ranges. Invalid UTF-8 bytes are decoded as U+FFFD, so they do not match.
_PLAIN_ASCII = (
    "["
    + re.escape("".join(c for c in map(chr, range(0x20, 0x7F)) if c not in '"\\'))
    + "]"
)
_PLAIN_STRING = rf'"{_PLAIN_ASCII}*(?:[\x7f-\ufffc]{_PLAIN_ASCII}*)*+"'

_MAX_FLAT_FIELDS = 16
_MAX_ESCAPE_LENGTH = len(r"\u001F")
_MAX_INTEGER_LENGTH = len(str(-(2**63)))


def encode(payload: Column) -> Column:
    """Serialize the payload to compact JSON, with fields in schema order and nulls included."""
    return to_json(payload, {"ignoreNullFields": "false"})


def exceeds_encoded_size(payload: Column, schema: StructType, max_bytes: int) -> Column:
    """Check whether the encoded payload is larger than `max_bytes`.

    A flat payload is only encoded if its worst-case size, with every string byte escaped, could reach the limit.
    """
    exceeds_limit = octet_length(encode(payload)) > max_bytes
    if not is_flat(schema):
        return exceeds_limit
    overhead = len("{}") + sum(
        len(f'"{name}":,') + _MAX_INTEGER_LENGTH for name in schema.names
    )
    strings = [
        payload[field.name] for field in schema if field.dataType == StringType()
    ]
    return (
        octet_length(concat_ws("", *strings))
        > (max_bytes - overhead) // _MAX_ESCAPE_LENGTH
    ) & exceeds_limit


def is_flat(schema: StructType) -> bool:
    """Check whether the schema has only a few string or integer fields, with names that need no escaping."""
    simple_types = {StringType(), *_SAFE_DIGITS}
    all_simple = all(
        f.dataType in simple_types and re.fullmatch(r"\w+", f.name, re.ASCII)
        for f in schema
    )
    return all_simple and len(schema) <= _MAX_FLAT_FIELDS


def is_plain_json(text: Column, schema: StructType) -> Column:
    """Check whether the text matches the output format of `encode`, with no nulls or escapes. Never returns null.

    Most producers write this format, and `extract_plain_fields` reads it in a third of the time a parser takes.
    """
    if not is_flat(schema):
        return lit(False)
    fields_pattern = ",".join(
        f'"{field.name}":{_plain_pattern(field.dataType)}' for field in schema
    )
    return text.rlike(r"\A\{" + fields_pattern + r"\}\z").eqNullSafe(True)


def extract_plain_fields(text: Column, schema: StructType) -> dict[str, Column]:
    """Extract field values as strings from text that satisfies `is_plain_json`.

    Add the returned columns one at a time, in schema order: each start position depends on the preceding columns.
    """
    columns = {}
    position = lit(1)
    for index, field in enumerate(schema):
        quote = '"' if field.dataType == StringType() else ""
        delimiter = quote or ("}" if field is schema[-1] else ",")
        prefix_length = len(f',"{field.name}":{quote}')
        remainder = substr(text.cast("binary"), position + prefix_length).cast("string")
        columns[f"_field{index}"] = substring_index(remainder, delimiter, 1)
        position = (
            position + (prefix_length + len(quote)) + octet_length(f"_field{index}")
        )
    return columns


def build_plain_skeleton(schema: StructType) -> str:
    """Build a skeleton with the field names and JSON types shared by all text that satisfies `is_plain_json`."""
    return json.dumps(
        {field.name: "" if field.dataType == StringType() else 0 for field in schema}
    )


def may_have_duplicate_fields(text: Column, schema: StructType) -> Column:
    """Run a cheap pre-check that is false only if the schema is flat and no integer field is duplicated."""
    if not is_flat(schema):
        return lit(True)
    quoted_names = [
        f'"{field.name}"' for field in schema if field.dataType != StringType()
    ]
    duplicate_checks = [substring_index(text, name, 2) != text for name in quoted_names]
    return reduce(operator.or_, duplicate_checks, text.contains(r"\u00"))


def matches_type(fragment: Column, data_type: DataType) -> Column:
    """Check whether a fragment of a JSON skeleton is known to conform to `data_type`.

    For duplicate keys, only the last value is checked. Null matches every type, and any value matches a string type.
    """
    if isinstance(data_type, StringType):
        return lit(True)
    if isinstance(data_type, StructType):
        checks = [
            matches_type(
                json_text.extract_fields(fragment, [f.name])[f.name], f.dataType
            )
            for f in data_type
        ]
        is_match = reduce(operator.and_, checks, fragment.startswith("{"))
    elif isinstance(data_type, MapType):
        entries = json_text.parse_members(fragment)
        is_match = fragment.startswith("{") & forall(
            entries["key"],
            lambda key: matches_type(last_value(entries, key), data_type.valueType),
        )
    elif isinstance(data_type, ArrayType):
        items = json_text.parse_array(fragment)
        is_match = fragment.startswith("[") & forall(
            items, lambda item: matches_type(item, data_type.elementType)
        )
    elif isinstance(data_type, NumericType):
        is_match = fragment.try_cast(data_type).isNotNull()
    elif isinstance(data_type, BooleanType):
        is_match = fragment.isin("true", "false")
    else:
        is_match = lit(False)
    return fragment.isNull() | is_match


def deduplicate_map_keys(value: Column, data_type: DataType) -> Column:
    """Recursively deduplicate map keys in a parsed value, keeping the last entry for each key."""
    if "map<" not in data_type.simpleString():
        return value
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: deduplicate_map_keys(item, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            deduplicate_map_keys(value[f.name], f.dataType).alias(f.name)
            for f in data_type
        ]
        return when(value.isNotNull(), struct(*fields))

    def keep_last_per_key(entries: Column) -> Column:
        keys = array_distinct(entries["key"])
        values = transform(
            keys,
            lambda key: deduplicate_map_keys(
                last_value(entries, key), data_type.valueType
            ),
        )
        return map_from_arrays(keys, values)

    return bind(json_text.rejoin_long_names(map_entries(value)), keep_last_per_key)


def to_string_schema(data_type: DataType) -> DataType:
    """Replace every scalar type with a string type, preserving the nesting and map key types."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, to_string_schema(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(to_string_schema(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(data_type.keyType, to_string_schema(data_type.valueType))
    return StringType()


def restore_number_literals(
    value: Column, marked: Column, data_type: DataType
) -> Column:
    """Restore the original number literals in string fields from a second, `marked` parse, where available.

    The parser converts a number in a string field through a double, so `1.10` would otherwise become `1.1`.
    """
    if isinstance(data_type, StringType):
        restored = json_text.strip_markers(marked)
    elif isinstance(data_type, StructType):
        fields = [
            restore_number_literals(value[f.name], marked[f.name], f.dataType).alias(
                f.name
            )
            for f in data_type
        ]
        restored = when(marked.isNotNull(), struct(*fields))
    elif isinstance(data_type, ArrayType):
        restored = zip_with(
            value,
            marked,
            lambda x, y: restore_number_literals(x, y, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        values = restore_number_literals(
            map_values(value), map_values(marked), ArrayType(data_type.valueType)
        )
        restored = map_from_arrays(map_keys(value), values)
    else:
        return value
    return coalesce(restored, value)


def truncate_number(number: Column) -> Column:
    """Truncate a JSON number literal toward zero, returning a string, or null if too long for any integer type.

    Operates on the digits, because a double would round 2147483647.99999999 up to the next integer.
    """
    sign, integer_part, fraction, exponent = (
        regexp_extract(number, r"\A(-?)([0-9]+)\.?([0-9]*)[eE]?(.*)\z", group)
        for group in (1, 2, 3, 4)
    )
    digits = regexp_replace(concat(integer_part, fraction), "^0+", "")
    integer_length = (
        length(digits)
        - length(fraction)
        + coalesce(exponent.try_cast("double"), lit(0))
    )
    truncated = concat(sign, rpad(digits, integer_length.try_cast("int"), "0"))
    return when((digits == "") | (integer_length <= 0), "0").when(
        integer_length < _MAX_INTEGER_LENGTH, truncated
    )


def _plain_pattern(data_type: DataType) -> str:
    if data_type == StringType():
        return _PLAIN_STRING
    return f"-?(?:0|[1-9][0-9]{{0,{_SAFE_DIGITS[data_type] - 1}}})"
