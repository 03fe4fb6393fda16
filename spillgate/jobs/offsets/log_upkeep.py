"""Offset auditing and log compaction for the stored copy of a topic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    max_by,
    regexp_extract_all,
    shiftright,
    struct,
)

from spillgate.operators.positions import (
    POSITION_COLUMNS,
    count_distinct_records,
    build_offset_bitmaps,
)
from spillgate.operators.running import OFFSET_BLOCK_BITS
from spillgate.sinks.folders import resolve_output_folder
from spillgate.sinks.tables import VersionedTable
from spillgate.sources.tables import BOOKING_RECORDS


def partition_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's offset range, gaps and duplicate rows.

    Statistics are computed from bitmaps of 64 offsets, then merged per block and finally per
    partition, so no task sorts a whole partition.
    """
    bitmaps = build_offset_bitmaps(
        BOOKING_RECORDS.read(spark, data_dir),
        [],
        F.min("src_offset").alias("first_offset"),
        F.max("src_offset").alias("last_offset"),
        count("*").alias("rows"),
    )
    gaps = regexp_extract_all(F.bin("marks"), lit("0+(?=1)"), 0)
    ranges = bitmaps.withColumns(
        {
            "records": bit_count("marks"),
            "gaps": array_size(gaps),
            "longest_gap": coalesce(length(array_max(gaps)), lit(0)),
        }
    )
    blocks = _merge_offset_ranges(
        ranges.withColumn("block", shiftright("first_offset", OFFSET_BLOCK_BITS)),
        "block",
    )
    return _merge_offset_ranges(blocks).select(
        "src_partition",
        "first_offset",
        "last_offset",
        "records",
        (col("rows") - col("records")).alias("repeated_rows"),
        "gaps",
        (col("last_offset") - col("first_offset") + 1 - col("records")).alias(
            "missing_offsets"
        ),
        "longest_gap",
    )


def compact_booking_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep only the latest record per partition and key, dropping keys whose latest record is a tombstone.

    Retained records are written unchanged. Records without a key cannot be compacted and are quarantined.
    """
    output_dir = resolve_output_folder(spark, output)
    records = BOOKING_RECORDS.read(spark, data_dir)
    VersionedTable(output_dir / "quarantine").replace(
        records.filter(isnull("msg_key")).distinct()
    )
    compacted = VersionedTable(output_dir / "compacted").replace(
        compact(records.filter(isnotnull("msg_key")))
    )
    return compacted.select(
        *POSITION_COLUMNS,
        "msg_key",
        "ts",
        F.hex("msg_value").alias("value_hex"),
        "versions"
    )


def compact(records: DataFrame) -> DataFrame:
    """Return the latest record per partition and key, unless it is a tombstone, with the key's `versions` count."""
    key_columns = ["src_partition", "msg_key"]
    value_columns = [name for name in records.columns if name not in key_columns]
    latest = (
        records.groupBy(*key_columns)
        .agg(max_by(struct(*value_columns), "src_offset").alias("last"))
        .select(*key_columns, "last.*")
    )
    version_counts = count_distinct_records(records, *key_columns).select(
        *key_columns, col("records").alias("versions")
    )
    return (
        latest.filter(isnotnull("msg_value"))
        .join(version_counts, key_columns)
        .select(*records.columns, "versions")
    )


def _merge_offset_ranges(ranges: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge disjoint offset ranges per partition and `extra_keys`, counting the gaps between them."""
    group_keys = ["src_partition", *extra_keys]
    previous_end = lag("last_offset").over(
        Window.partitionBy(*group_keys).orderBy("first_offset")
    )
    return (
        ranges.withColumn(
            "gap", coalesce(col("first_offset") - previous_end - 1, lit(0))
        )
        .groupBy(*group_keys)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("rows").alias("rows"),
            F.sum("records").alias("records"),
            (F.sum("gaps") + count_if(col("gap") > 0)).alias("gaps"),
            F.max(greatest("longest_gap", "gap")).alias("longest_gap"),
        )
    )
