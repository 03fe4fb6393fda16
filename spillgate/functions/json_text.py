"""Strict JSON parsing and validation.

Spark's JSON functions are lenient: they accept single quotes, `NaN` and trailing content. Records that
only a lenient parser accepts must be dead-lettered, so these helpers add the missing checks.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    arrays_zip,
    btrim,
    concat,
    from_json,
    get,
    least,
    length,
    lit,
    map_entries,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    sqrt,
    struct,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}

# The parser stops at the end of the first value, so text is parsed as the first element of an array
# whose second element is this sentinel, which no record can contain. Trailing content then either
# causes a syntax error or displaces the sentinel from the second position.
END_SENTINEL = secrets.token_hex(8)

_WHITESPACE = " \t\n\r"

# Possessive quantifiers keep Java's regex engine from recursing, so strings can be of any length.
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = rf'\G((?:[^"0-9-]++|"{_STRING_BODY}")*+)(-?[0-9][0-9.eE+-]*+)'

# The parser rejects field names longer than 50,000 bytes, and the limit is not configurable.
_NAME_CHUNK_SIZE = 10_000
_CHARACTER = r'(?:[^"\\]|\\u[dD][89abAB]\w\w\\u\w{4}|\\u\w{4}|\\[^u])'


def decode_utf8(value: Column) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    return try_validate_utf8(value.cast("string"))


def trim_whitespace(text: Column) -> Column:
    """Trim leading and trailing JSON whitespace."""
    return btrim(text, lit(_WHITESPACE))


def parse_array(text: Column) -> Column:
    """Parse a JSON array, returning string elements unescaped and other elements as compact JSON."""
    return from_json(text, "array<string>", STRICT_JSON_OPTIONS)


def parse_members(text: Column) -> Column:
    """Parse a JSON object into `key`/`value` entries, preserving order and duplicate keys."""
    return rejoin_long_names(
        map_entries(
            from_json(
                split_long_names(text), "map<string, string>", STRICT_JSON_OPTIONS
            )
        )
    )


def extract_fields(text: Column, names: Sequence[str]) -> Column:
    """Extract the last occurrence of each named field into a struct, with values parsed as in `parse_array`."""
    return parse_as(
        text, StructType([StructField(name, StringType()) for name in names])
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse the first JSON value in the text as `data_type`, which can be any type."""
    array_json = concat(lit("["), split_long_names(text), lit("]"))
    return get(from_json(array_json, ArrayType(data_type), STRICT_JSON_OPTIONS), 0)


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one standard JSON value. Never returns null."""

    # The parser skips unknown fields at any depth, and only a single value is valid in both an object and an array.
    def reaches_sentinel(prefix: str, suffix: str) -> Column:
        wrapped = concat(
            lit(f'{{"":{prefix}'), text, lit(f'{suffix},"{END_SENTINEL}":0}}')
        )
        return extract_fields(wrapped, [END_SENTINEL])[END_SENTINEL].isNotNull()

    return reaches_sentinel("", "") & reaches_sentinel("[", "]")


def split_long_names(text: Column) -> Column:
    """Split each oversized field name across several fields; all but the last get a marker and a null value.

    Does not affect whether the text is valid JSON. `rejoin_long_names` and `strip_markers` undo the split.
    """
    chunk = f"{_CHARACTER}{{{_NAME_CHUNK_SIZE}}}+"
    skipped = rf'(?:[^"]++|"{_STRING_BODY}"(?!\s*+:)|"{_CHARACTER}{{0,{_NAME_CHUNK_SIZE}}}+")*+'
    pattern = rf'\G(?:(?!\A){chunk}|(?:\A|(?!\A){_STRING_BODY}"){skipped}"{chunk})'
    return regexp_replace(text, pattern, f'$0{END_SENTINEL}":null,"')


def may_have_long_names(text: Column) -> Column:
    """Run a cheap pre-check that is false only if `split_long_names` would be a no-op."""
    return octet_length(text) > _NAME_CHUNK_SIZE


def rejoin_long_names(entries: Column) -> Column:
    """Reassemble the field names split by `split_long_names` in an array of `key`/`value` entries."""
    separator = f"<{END_SENTINEL}>"
    keys = split(
        replace(array_join(entries["key"], separator), lit(END_SENTINEL + separator)),
        separator,
    )
    values = F.filter(entries, lambda entry: ~entry["key"].endswith(END_SENTINEL))[
        "value"
    ]
    was_split = array_size(values) < array_size(entries)
    return when(
        was_split, arrays_zip(keys.alias("key"), values.alias("value"))
    ).otherwise(entries)


def may_change_on_round_trip(text: Column) -> Column:
    """Run a cheap pre-check that is false only if the parser reserializes every fragment of the text unchanged."""
    return may_have_long_names(text) | text.rlike("[0-9][.eE]|-0[^0-9]")


def mark_numbers(text: Column) -> Column:
    """Replace each number in valid JSON with a marked string, which `strip_markers` restores to the literal."""
    return regexp_replace(text, _NUMBER, f'$1"{END_SENTINEL}$2{END_SENTINEL}"')


def strip_markers(fragment: Column) -> Column:
    """Remove number and split-name markers from a JSON fragment, restoring the original except for whitespace."""
    return regexp_replace(
        fragment,
        f'"?{END_SENTINEL}([0-9.eE+-]+?){END_SENTINEL}"?|{END_SENTINEL}":null,"',
        "$1",
    )


def empty_nested_containers(text: Column) -> Column:
    """Remove the contents of every object and array nested inside the top-level container of valid JSON."""

    def consume_token(acc: Column, token: Column) -> Column:
        depth = (
            acc["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        output = when(
            least(depth, acc["depth"]) <= 1, concat(acc["kept"], token)
        ).otherwise(acc["kept"])
        return struct(depth.alias("depth"), output.alias("kept"))

    tokens = regexp_extract_all(
        text, lit(rf'(?:[^"\[\]{{}}]++|"{_STRING_BODY}")++|.'), 0
    )
    return aggregate(
        tokens, struct(lit(0).alias("depth"), lit("").alias("kept")), consume_token
    )["kept"]


def to_skeleton(text: Column) -> Column:
    """Build a JSON skeleton by replacing every string value with an empty string, keeping field names.

    Parsed as strings, `12` and `"12"` are indistinguishable. In a skeleton they differ, so `json_type` can
    infer the type of any field or element.
    """
    return regexp_replace(
        text, rf'\G((?:[^"]++|"{_STRING_BODY}"\s*+:)*+)"{_STRING_BODY}"', '$1""'
    )


def is_integer(text: Column) -> Column:
    """Check whether the text is an optional minus sign followed by digits, with no length limit."""
    return text.rlike(r"\A-?[0-9]+\z")


def json_type(fragment: Column) -> Column:
    """Return the JSON type of a field or element parsed from the output of `to_skeleton`."""
    return (
        when(fragment.isNull(), "null")
        .when(fragment == "", "string")
        .when(fragment.startswith("{"), "object")
        .when(fragment.startswith("["), "array")
        .when(fragment.isin("true", "false"), "boolean")
        .when(is_integer(fragment), "integer")
        .otherwise("number")
    )


def quote_numbers(text: Column) -> Column:
    """Quote every number in valid JSON so that parsing does not lose precision."""
    return regexp_replace(text, _NUMBER, '$1"$2"')


def starts_with_quote(text: Column) -> Column:
    """Check whether the text starts with a double quote, ignoring leading whitespace."""
    return text.rlike(r'\A\s*+"')


def unwrap_strings(text: Column) -> Column:
    """Repeatedly decode a JSON string until the result is no longer a JSON string.

    Returns `struct<layers, text>`. Each encoding layer has to escape the quotes and backslashes of the
    inner layers, so `n` layers take at least `n * n` characters and the iteration limit is always sufficient.
    """

    def unwrap_layer(acc: Column, _: Column) -> Column:
        is_json_string = starts_with_quote(acc["text"]) & is_json(acc["text"])
        decoded = get(_parse_with_sentinel(acc["text"]), 0)
        return (
            when(acc["done"], acc)
            .when(is_json_string, make_state(acc["layers"] + 1, decoded, False))
            .otherwise(make_state(acc["layers"], acc["text"], True))
        )

    def make_state(layers: Column, current_text: Column, done: bool) -> Column:
        return struct(
            layers.alias("layers"), current_text.alias("text"), lit(done).alias("done")
        )

    max_layers = sqrt(length(text)).cast("int")
    initial_state = make_state(lit(0), text, False)
    return aggregate(
        sequence(lit(0), max_layers),
        initial_state,
        unwrap_layer,
        lambda acc: acc.dropFields("done"),
    )


def _parse_with_sentinel(text: Column) -> Column:
    return parse_array(concat(lit("["), text, lit(f',"{END_SENTINEL}"]')))
