"""Helpers for reading and appending to the `headers` array column, which allows duplicate keys and null values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_substr,
)

from spillgate.functions.columns import last_value, reuse_constants
from spillgate.functions.times import MILLISECOND, period_index

HEADERS_TYPE = "array<struct<key: string, value: string>>"

# Set by producers.
PRODUCER = "producer"
APP_VERSION = "app-version"
TRACE_ID = "trace-id"

# Appended to a dead letter, once for each failed attempt.
APPLICATION = "dlt-application"
ORIGINAL_TOPIC = "dlt-original-topic"
ORIGINAL_PARTITION = "dlt-original-partition"
ORIGINAL_OFFSET = "dlt-original-offset"
ORIGINAL_TIMESTAMP = "dlt-original-timestamp"
EXCEPTION_TYPE = "dlt-exception-type"
EXCEPTION_STAGE = "dlt-exception-stage"
EXCEPTION_MESSAGE = "dlt-exception-message"


@reuse_constants
def last(name: str) -> Column:
    """Return the value of the last header with the given name, even if that value is null."""
    return last_value(col("headers"), name)


def first(name: str) -> Column:
    """Return the value of the first header with the given name."""
    return get("headers.value", array_position("headers.key", name).cast("int") - 1)


def source_position() -> list[Column]:
    """Return the last attempt's `src_partition` and `src_offset`; each is null unless all digits and in range."""

    def extract_digits(name: str) -> Column:
        return regexp_substr(last(name), lit(r"\A[0-9]+\z"))

    return [
        extract_digits(ORIGINAL_PARTITION).try_cast("int").alias("src_partition"),
        extract_digits(ORIGINAL_OFFSET).try_cast("bigint").alias("src_offset"),
    ]


def attempt_count() -> Column:
    """Count how many times the record has been dead-lettered."""
    keys = col("headers.key")
    return coalesce(
        array_size(keys) - array_size(array_remove(keys, ORIGINAL_TOPIC)), lit(0)
    )


@reuse_constants
def with_failure() -> Column:
    """Append a failed record's source position and `error` details to its existing headers."""
    failure_headers = {
        ORIGINAL_TOPIC: col("topic"),
        ORIGINAL_PARTITION: col("src_partition"),
        ORIGINAL_OFFSET: col("src_offset"),
        ORIGINAL_TIMESTAMP: period_index("ts", MILLISECOND),
        EXCEPTION_TYPE: col("error.type"),
        EXCEPTION_STAGE: col("error.stage"),
        EXCEPTION_MESSAGE: col("error.message"),
    }
    keys = lit(list(failure_headers)).alias("key")
    values = array(*[value.cast("string") for value in failure_headers.values()]).alias(
        "value"
    )
    return concat(
        coalesce("headers", array().cast(HEADERS_TYPE)), arrays_zip(keys, values)
    )
