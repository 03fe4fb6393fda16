"""General column helpers."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    get,
    inline,
    lit,
    nullif,
    octet_length,
    reverse,
    struct,
    transform,
    xxhash64,
)


def reuse_constants(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize a column builder for calls without Column arguments, since each subexpression costs a JVM call."""
    cached_build = lru_cache(maxsize=1024)(build)

    @wraps(build)
    def wrapper(*args, **kwargs) -> Column:
        is_cacheable = not any(
            isinstance(arg, Column) for arg in (*args, *kwargs.values())
        )
        return (cached_build if is_cacheable else build)(*args, **kwargs)

    return wrapper


def pushdown_barrier(**columns: Column) -> Column:
    """Wrap columns in a single-row generator so that predicate pushdown cannot duplicate their expressions."""
    return inline(
        array(struct(*[column.alias(name) for name, column in columns.items()]))
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once, even when used inside higher-order functions."""
    return transform(array(value), lambda x: func(x))[0]


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number from 0 to 1, so results are stable across retries."""
    return xxhash64(*columns) / 2.0**64 + 0.5


def last_value(entries: Column, key: Column | str) -> Column:
    """Return the `value` of the last array entry with the given `key`, or null if there is none."""
    # Selecting the entry first and then its value breaks Spark's nested column pruning.
    reverse_position = array_position(reverse(entries["key"]), key).cast("int")
    return get(entries["value"], array_size(entries["key"]) - reverse_position)


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null, since an empty key or ID counts as missing."""
    return nullif(text, lit(""))


def value_bytes() -> Column:
    """Return the size of `msg_value` in bytes, or 0 if it is null."""
    return coalesce(octet_length("msg_value"), lit(0))
