"""Batch and streaming Parquet readers with an explicit schema."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from spillgate.sinks.folders import Folder

BATCH_BYTES = 256 * 2**30


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns of `schema` from a Parquet file or folder, raising if any are missing."""
    columns = _validate_columns(spark, path, schema)
    return spark.read.schema(schema).parquet(path).select(*columns)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    batch_bytes: int | None = None,
    *extra_cols: Column,
) -> DataFrame:
    """Stream the columns of `schema`, plus `extra_cols`, from a Parquet file or a folder that receives new files.

    With `batch_bytes`, a backlog is processed in micro-batches of about that size, oldest files first.
    Without it, each micro-batch reads all new files. That is required when a job depends on offset order
    and file modification times may not follow that order.
    """
    columns = _validate_columns(spark, path, schema)
    reader = spark.readStream.schema(schema)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if Folder(spark, path).is_file():
        # The file source requires a folder or a glob, and the glob `{name}` matches a single file.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return reader.parquet(path).select(*columns, *extra_cols)


def _validate_columns(spark: SparkSession, path: str, schema: str) -> list[str]:
    """Return the column names of `schema`, raising if any are missing from the data.

    Spark reads a missing column as null, which would turn a whole log into tombstones.
    """
    expected_cols = StructType.fromDDL(schema).names
    try:
        actual_cols = spark.read.parquet(path).columns
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return expected_cols
        raise
    if missing_cols := [name for name in expected_cols if name not in actual_cols]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}")
    return expected_cols
