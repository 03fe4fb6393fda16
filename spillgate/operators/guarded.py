"""Steps that run user-defined Python functions, where an exception fails one record rather than the job.

Records are passed to Python in Arrow batches. Column expressions are much faster, so use these steps only
for logic that Spark's built-in functions cannot express.
"""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from spillgate.operators import steps


def safe_call(
    func: Callable[[dict], Any], argument: Column, result_type: str
) -> Column:
    """Call `func` on each non-null struct and return `struct<result, error_type, error_message>`.

    An argument that cannot be converted to Python, or a result that does not match `result_type`, is reported
    as an error for that row. Batches are converted in bulk, falling back to row by row on failure.
    """
    outcome_type = StructType.fromDDL(
        f"result {result_type}, error_type string, error_message string"
    )
    arrow_type = to_arrow_type(outcome_type)

    def to_error(exception: Exception) -> dict:
        message = (
            (str(exception) or repr(exception))
            .encode(errors="backslashreplace")
            .decode()
        )
        return {"error_type": type(exception).__name__, "error_message": message}

    def try_call(value: dict | pa.Scalar | None) -> dict | None:
        try:
            value = value.as_py() if isinstance(value, pa.Scalar) else value
            return None if value is None else {"result": func(value)}
        except Exception as exception:
            return to_error(exception)

    def ensure_serializable(outcome: dict | None) -> dict | None:
        try:
            pa.scalar(outcome, arrow_type)
        except Exception as exception:
            return to_error(exception)
        return outcome

    @arrow_udf(outcome_type)
    def process_batch(values: pa.Array) -> pa.Array:
        try:
            arguments = _to_python(values)
        except (ValueError, OverflowError):
            arguments = values
        outcomes = [try_call(value) for value in arguments]
        try:
            return pa.array(outcomes, arrow_type)
        except (pa.ArrowException, ValueError, TypeError, OverflowError):
            return pa.array(
                [ensure_serializable(outcome) for outcome in outcomes], arrow_type
            )

    # Mark the UDF nondeterministic, or the optimizer may copy it into a filter and run the user's code twice.
    return process_batch.asNondeterministic()(argument)


def guarded_key(
    records: DataFrame, mapper: Callable[[str, dict], str], *, stage: str
) -> DataFrame:
    """Rekey records like `select_key`, using a Python function of each record's key and payload."""
    result_df = _call_on_pending(
        records, lambda row: mapper(row["new_key"], row["payload"]), "string", stage
    )
    return steps.select_key(result_df, col("_call.result"), stage=stage).drop("_call")


def guarded_keep(
    records: DataFrame, predicate: Callable[[str, dict], Any], *, stage: str
) -> DataFrame:
    """Filter records like `keep`, using a Python predicate on each record's key and payload."""

    def apply_predicate(row: dict) -> bool:
        return bool(predicate(row["new_key"], row["payload"]))

    result_df = _call_on_pending(records, apply_predicate, "boolean", stage)
    return steps.keep(result_df, col("_call.result"), stage=stage).drop("_call")


def _call_on_pending(
    records: DataFrame, func: Callable, result_type: str, stage: str
) -> DataFrame:
    # Spark evaluates Python UDFs regardless of an enclosing `when`, so pass null for records that are not pending.
    argument = when(steps.is_pending(), struct("new_key", "payload"))
    result_df = records.withColumn("_call", safe_call(func, argument, result_type))
    error_type = col("_call.error_type")
    message = col("_call.error_message")
    failure = steps.failed(steps.PROCESSING, stage, error_type, message)
    return steps.settle(result_df, when(error_type.isNotNull(), failure))


def _to_python(values: pa.Array) -> list:
    """Like `to_pylist`, but convert structs column by column, which is several times faster."""
    if not pa.types.is_struct(values.type):
        return values.to_pylist()
    field_names = values.type.names
    rows = zip(*map(_to_python, values.flatten()))
    valid_mask = values.is_valid().to_numpy(zero_copy_only=False)
    return [
        dict(zip(field_names, row)) if is_valid else None
        for row, is_valid in zip(rows, valid_mask)
    ]
