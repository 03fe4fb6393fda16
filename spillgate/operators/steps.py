"""Processing steps for a flow. Failures are recorded as column values rather than raised as exceptions.

Between `begin` and `conclude`, every row has a `verdict` column that is null while the record is pending.
The first step that filters or fails a record sets its verdict, and later steps skip evaluation for that
record. All steps are projections, so they work in both batch and streaming queries and never shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from spillgate.functions.columns import pushdown_barrier, reuse_constants

ACCEPTED = "accepted"
FILTERED = "filtered"
DEAD = "dead"

DESERIALIZATION = "deserialization"
PROCESSING = "processing"
PRODUCTION = "production"
PHASES = (DESERIALIZATION, PROCESSING, PRODUCTION)

SOURCE_STAGE = "source"
SINK_STAGE = "sink"

MALFORMED_PAYLOAD = "malformed_payload"
NULL_FIELD = "null_field"
RECORD_TOO_LARGE = "record_too_large"

ERROR_SCHEMA = "struct<phase: string, stage: string, type: string, message: string>"

Text = Column | str


def error(phase: Text, stage: Text, error_type: Text, message: Text) -> Column:
    """Build a struct for the `error` column. Plain strings are treated as literals."""
    return struct(*map(lit, (phase, stage, error_type, message))).cast(ERROR_SCHEMA)


def no_error() -> Column:
    """Return a typed null `error` for records that have not failed."""
    return lit(None).cast(ERROR_SCHEMA)


@reuse_constants
def failed(phase: str, stage: str, error_type: Text, message: Text) -> Column:
    """Build the verdict for a failed record, to be handled by the failure policy."""
    return _outcome_struct(DEAD, error(phase, stage, error_type, message))


def is_pending() -> Column:
    """Return whether the record has no verdict yet."""
    return col("verdict").isNull()


def has_status(status: str) -> Column:
    """Return whether the record's final status equals `status`."""
    return col("status") == status


def begin(records: DataFrame, verdict: Column | None = None) -> DataFrame:
    """Start a flow by initializing `new_key` from the source key, if any, and `verdict` (null means pending)."""
    key = col("msg_key") if "msg_key" in records.columns else lit(None).cast("string")
    null_verdict = lit(None).cast(f"struct<status: string, error: {ERROR_SCHEMA}>")
    return records.withColumns(
        {"new_key": key, "verdict": null_verdict if verdict is None else verdict}
    )


def settle(records: DataFrame, verdict: Column) -> DataFrame:
    """Set the verdict on pending records. A null verdict leaves the record pending."""
    return records.withColumn("verdict", coalesce("verdict", verdict))


def require(records: DataFrame, *fields: str, stage: str) -> DataFrame:
    """Fail records in which any of the given payload fields is null. This includes tombstones."""
    verdicts = [
        when(
            isnull(f"payload.{name}"),
            failed(PROCESSING, stage, NULL_FIELD, f"{name} is null"),
        )
        for name in fields
    ]
    return settle(records, coalesce(*verdicts))


def select_key(records: DataFrame, key: Column, *, stage: str) -> DataFrame:
    """Set `new_key` on pending records and fail those whose key evaluates to null."""
    null_key_verdict = failed(PROCESSING, stage, NULL_FIELD, "The key is null")
    keyed_df = records.withColumn("new_key", when(is_pending(), key.cast("string")))
    return settle(keyed_df, when(isnull("new_key"), null_key_verdict))


def reject(
    records: DataFrame, broken: Column, *, stage: str, error_type: str, message: Text
) -> DataFrame:
    """Fail records that violate a business rule, as indicated by the `broken` predicate."""
    return settle(records, when(broken, failed(PROCESSING, stage, error_type, message)))


def keep(records: DataFrame, wanted: Column, *, stage: str) -> DataFrame:
    """Mark records as filtered, rather than failed, when the `wanted` predicate is false.

    A null predicate does fail the record, whereas a SQL filter would silently drop it.
    """
    null_predicate_verdict = failed(
        PROCESSING, stage, NULL_FIELD, "The filter met a null"
    )
    filtered_verdict = _outcome_struct(FILTERED, no_error())
    return settle(
        records,
        when(wanted.isNull(), null_predicate_verdict).when(~wanted, filtered_verdict),
    )


def conclude(records: DataFrame) -> DataFrame:
    """End a flow by replacing `verdict` with `status` and `error`. Pending records are accepted."""
    other_columns = [name for name in records.columns if name != "verdict"]
    status = coalesce("verdict.status", lit(ACCEPTED))
    return records.select(
        *other_columns, pushdown_barrier(status=status, error=col("verdict.error"))
    )


def _outcome_struct(status: str, error_struct: Column) -> Column:
    return struct(lit(status).alias("status"), error_struct.alias("error"))
