"""Export and import dead letters as JSON Lines, for teams without access to the tables.

A key, value or header is written as `{"text": ...}` if it is valid UTF-8 and as `{"hex": ...}`
otherwise, so the format is both human-readable and lossless.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    isnull,
    lit,
    struct,
    timestamp_micros,
    to_json,
    transform,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from spillgate.functions import json_text
from spillgate.operators.decoding import decode
from spillgate.operators.positions import DLQ_POSITION_COLUMNS
from spillgate.sinks.folders import Folder, resolve_output_folder
from spillgate.sinks.tables import VersionedTable
from spillgate.sources.tables import DEAD_LETTERS

_BYTES_TYPE = "struct<text: string, hex: string>"
LINE_SCHEMA = (
    "dlq_topic string, dlq_partition int, dlq_offset bigint, epoch_micros bigint, "
    f"key {_BYTES_TYPE}, value {_BYTES_TYPE}, headers array<struct<key: string, value: {_BYTES_TYPE}>>"
)

log = logging.getLogger(__name__)


def dead_letter_export_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all dead letters as JSON Lines and reimport them to show that the round trip is lossless.

    Exported files are written to `<output>/export=N`, where the highest N is the latest export.
    """
    folder = resolve_output_folder(spark, output)
    staging_folder = (folder / "_staging").fresh("export")
    export_dead_letters(DEAD_LETTERS.read(spark, data_dir).distinct(), staging_folder)
    export_folder = staging_folder.move_to(
        folder / f"export={max(folder.numbers('export'), default=0) + 1}"
    )
    log.info("exported to %s", export_folder.path)
    imported_df = import_dead_letters(export_folder, folder / "imported")

    header_entries = transform(
        "headers", lambda h: concat_ws("=", coalesce(h["key"], lit("")), h["value"])
    )
    return imported_df.select(
        *DLQ_POSITION_COLUMNS,
        "ts",
        "msg_key",
        F.hex("msg_value").alias("value_hex"),
        array_size("headers").alias("header_count"),
        array_join(header_entries, "|").alias("header_text"),
    )


def export_dead_letters(dead_letters_df: DataFrame, export_folder: Folder) -> None:
    """Write one JSON line per dead letter to a new folder, partitioned by topic."""
    record = struct(
        *DLQ_POSITION_COLUMNS,
        unix_micros("ts").alias("epoch_micros"),
        _encode_bytes(col("msg_key")).alias("key"),
        _encode_bytes(col("msg_value")).alias("value"),
        _map_values(col("headers"), _encode_bytes).alias("headers"),
    )
    dead_letters_df.select("dlq_topic", to_json(record)).write.partitionBy(
        "dlq_topic"
    ).text(export_folder.path)


def import_dead_letters(export_folder: Folder, table_folder: Folder) -> DataFrame:
    """Load exported JSON lines into a table and return the imported dead letters.

    Malformed lines are quarantined with their file path in the table's `kind=unreadable` partition.
    """
    raw_df = export_folder.spark.read.option("recursiveFileLookup", "true").text(
        export_folder.path
    )
    lines_df = raw_df.select(
        col("value").alias("line"), col("_metadata.file_path").alias("file")
    )
    parsed_df = decode(lines_df, StructType.fromDDL(LINE_SCHEMA), "line").select(
        "line", "file", "payload.*"
    )

    hex_values = concat(
        array("key.hex", "value.hex"), coalesce("headers.value.hex", array())
    )
    has_invalid_hex = exists(
        hex_values, lambda hex_value: ~hex_value.rlike(r"\A(?:\p{XDigit}{2})*+\z")
    ).eqNullSafe(True)
    has_missing_fields = (
        isnull("dlq_topic")
        | isnull("dlq_partition")
        | isnull("dlq_offset")
        | isnull("epoch_micros")
    )
    is_malformed = has_invalid_hex | has_missing_fields
    records_df = parsed_df.select(
        *DLQ_POSITION_COLUMNS,
        timestamp_micros("epoch_micros").alias("ts"),
        _decode_bytes(col("key")).alias("msg_key"),
        _decode_bytes(col("value")).cast("binary").alias("msg_value"),
        _map_values(col("headers"), _decode_bytes).alias("headers"),
        when(is_malformed, struct("file", "line")).alias("source"),
        when(is_malformed, "unreadable").otherwise("letter").alias("kind"),
    )
    written_df = VersionedTable(table_folder, ["kind"]).replace(records_df)
    return written_df.filter(col("kind") == "letter").drop("source", "kind")


def _encode_bytes(content: Column) -> Column:
    text = json_text.decode_utf8(content)
    hex_value = when(text.isNull(), F.hex(content.cast("binary")))
    return when(content.isNotNull(), struct(text.alias("text"), hex_value.alias("hex")))


def _decode_bytes(packed: Column) -> Column:
    return coalesce(packed["text"], unhex(packed["hex"]).cast("string"))


def _map_values(entries: Column, convert: Callable[[Column], Column]) -> Column:
    def convert_entry(entry: Column) -> Column:
        return when(
            entry.isNotNull(),
            struct(entry["key"].alias("key"), convert(entry["value"]).alias("value")),
        )

    return transform(entries, convert_entry)
