"""Jobs that process the typed bookings in the outbox table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from spillgate.functions import codec
from spillgate.operators import steps
from spillgate.operators.guarded import guarded_keep, guarded_key
from spillgate.plans.deliveries import booking_payload, build_delivery_flow
from spillgate.sinks.folders import resolve_output_folder
from spillgate.sinks.tables import VersionedTable
from spillgate.sources.tables import BOOKING_OUTBOX

RACK_SLOTS = 120


def encode_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the outbox as ready-to-publish records, with the key and JSON value serialized as UTF-8 bytes."""
    records_df = BOOKING_OUTBOX.read(spark, data_dir).select(
        "booking_id",
        col("delivery_id").cast("binary").alias("key"),
        codec.encode(booking_payload()).cast("binary").alias("value"),
    )
    written_df = VersionedTable(
        resolve_output_folder(spark, output) / "records"
    ).replace(records_df)
    return written_df.select(
        "booking_id",
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("json_value"),
        octet_length("value").alias("value_bytes"),
    )


def validate_typed_bookings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Re-key, validate and filter the outbox, and quarantine invalid rows with their failure reason.

    Rows are written with all their columns, partitioned by status; the `status=dead` partition is the quarantine.
    """
    bookings_df = BOOKING_OUTBOX.read(spark, data_dir).withColumn(
        "payload", booking_payload()
    )
    outcomes_df = (
        build_delivery_flow(max_value_bytes=None)
        .typed_outcomes(bookings_df)
        .drop("payload")
    )
    written_df = VersionedTable(
        resolve_output_folder(spark, output) / "bookings", ["status"]
    ).replace(outcomes_df)
    return written_df.select(
        "booking_id",
        "status",
        "new_key",
        "error.stage",
        col("error.type").alias("error_type"),
    )


def fleet_number_key(key: str | None, booking: dict) -> str:
    """Build a key from the truck number (without its fleet prefix) and the delivery id. Raises on malformed ids."""
    return booking["truckId"].split("-", 1)[1] + ":" + booking["deliveryId"]


def fills_racks_evenly(key: str, booking: dict) -> bool:
    """Return whether the tire count evenly divides `RACK_SLOTS`. Raises if the count is null or zero."""
    return RACK_SLOTS % booking["numberOfTires"] == 0


def guarded_user_functions(
    spark: SparkSession,
    data_dir: str,
    mapper: Callable[[str | None, dict], str] = fleet_number_key,
    predicate: Callable[[str, dict], bool] = fills_racks_evenly,
) -> DataFrame:
    """Apply a Python key mapper and predicate; an exception fails only the booking that caused it."""
    return (
        BOOKING_OUTBOX.read(spark, data_dir)
        .select("booking_id", booking_payload().alias("payload"))
        .transform(steps.begin)
        .transform(guarded_key, mapper, stage="user-key")
        .transform(guarded_keep, predicate, stage="user-filter")
        .transform(steps.conclude)
        .select(
            "booking_id",
            "status",
            "new_key",
            "error.stage",
            col("error.type").alias("error_type"),
            col("error.message").alias("error_message"),
        )
    )
