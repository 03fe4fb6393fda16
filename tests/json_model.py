"""Pure-Python reference implementation of the JSON decoding rules, used to verify the Spark expressions."""

import json
import re
from decimal import Decimal

from pyspark.sql.types import ArrayType, IntegerType, MapType, StringType, StructType


class Number(Decimal):
    """A decimal that preserves its original JSON literal."""

    def __init__(self, literal):
        self.literal = literal


def decode_value(value, schema, lenient=False):
    """Decode one record value and return its decoding state and payload."""
    try:
        text = "null" if value is None else value.decode()
        parsed = json.loads(
            text, parse_constant=_raise_invalid, parse_float=Number, parse_int=Number
        )
        if lenient and isinstance(parsed, dict):
            parsed |= {
                f.name: _coerce_value(parsed.get(f.name))
                for f in schema
                if f.dataType == IntegerType()
            }
        return "tombstone" if parsed is None else "decoded", _convert_to_type(
            parsed, schema
        )
    except ValueError:
        return "malformed", None


def _raise_invalid(what):
    raise ValueError(what)


def _coerce_value(value):
    if isinstance(value, Decimal):
        return Number(str(int(value))) if value.copy_abs() < 2**64 else value
    if isinstance(value, str) and re.fullmatch("-?[0-9]+", value):
        return Number(value)
    return None if value == "" else value


def _compact(value):
    match value:
        case Number():
            return value.literal
        case list():
            return f"[{','.join(map(_compact, value))}]"
        case dict():
            return (
                "{"
                + ",".join(
                    f"{_compact(key)}:{_compact(item)}" for key, item in value.items()
                )
                + "}"
            )
    return json.dumps(value, ensure_ascii=False)


def _convert_to_type(value, data_type):
    match value, data_type:
        case None, _:
            return None
        case str(), StringType():
            return value
        case _, StringType():
            return _compact(value)
        case Number(), IntegerType() if (
            re.fullmatch("-?[0-9]+", value.literal) and -(2**31) <= value < 2**31
        ):
            return int(value)
        case dict(), StructType():
            return {
                field.name: _convert_to_type(value.get(field.name), field.dataType)
                for field in data_type
            }
        case dict(), MapType():
            return {
                key: _convert_to_type(item, data_type.valueType)
                for key, item in value.items()
            }
        case list(), ArrayType():
            return [_convert_to_type(item, data_type.elementType) for item in value]
    _raise_invalid(value)
