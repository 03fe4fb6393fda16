"""The delivery flow: publish large tire bookings, keyed by delivery ID and truck ID."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, struct
from pyspark.sql.types import IntegerType, StringType, StructType

from spillgate.operators.routing import Rule, Rules, Topic
from spillgate.operators.steps import keep, reject, require, select_key
from spillgate.plans.flow import Flow

# The booking message schema and the corresponding table column names.
BOOKING_SCHEMA = (
    StructType()
    .add("deliveryId", StringType())
    .add("truckId", StringType())
    .add("numberOfTires", IntegerType())
    .add("destination", StringType())
)
BOOKING_COLUMNS = ("delivery_id", "truck_id", "number_of_tires", "destination")

# Consumers and operators depend on these topic names, stage names and error strings.
INPUT_TOPIC = "delivery-booked-topic"
OUTPUT_TOPIC = "filtered-delivery-booked-topic"
NULL_TIRES_DLQ = "null-number-of-tires-dlq-topic"
INVALID_DELIVERY_DLQ = "invalid-delivery-dlq-topic"
KEY_STAGE_DLQ = "select-key-processor-dlq-topic"
DEFAULT_DLQ = "default-dlq-topic"
KEY_STAGE = "select-key-processor"
FILTER_STAGE = "filter-tires-processor"
INVALID_DELIVERY = "invalid_delivery"
NEGATIVE_TIRES_MESSAGE = "Number of tires cannot be negative"

MIN_TIRES = 10
MAX_VALUE_BYTES = 512


def check_bookings(records: DataFrame, min_tires: int) -> DataFrame:
    """Re-key bookings, fail those with missing fields or negative tire counts, and filter out small loads."""
    tire_count = col("payload.numberOfTires")
    return (
        records.transform(require, "deliveryId", "truckId", stage=KEY_STAGE)
        .transform(
            select_key, concat("payload.deliveryId", "payload.truckId"), stage=KEY_STAGE
        )
        .transform(require, "numberOfTires", stage=FILTER_STAGE)
        .transform(
            reject,
            tire_count < 0,
            stage=FILTER_STAGE,
            error_type=INVALID_DELIVERY,
            message=NEGATIVE_TIRES_MESSAGE,
        )
        .transform(keep, tire_count >= min_tires, stage=FILTER_STAGE)
    )


def build_delivery_flow(
    min_tires: int = MIN_TIRES, max_value_bytes: int | None = MAX_VALUE_BYTES
) -> Flow:
    """Build the delivery flow with the given minimum tire count and value size limit."""
    return Flow(
        BOOKING_SCHEMA,
        partial(check_bookings, min_tires=min_tires),
        OUTPUT_TOPIC,
        max_value_bytes,
    )


DELIVERY_FLOW = build_delivery_flow()

# Step order determines which error a record gets; rule order determines where it is routed.
DELIVERY_RULES = Rules(
    (
        Rule("value", Topic(NULL_TIRES_DLQ), null_field="numberOfTires"),
        Rule("error_type", Topic(INVALID_DELIVERY_DLQ), error_type=INVALID_DELIVERY),
        Rule("stage", Topic(KEY_STAGE_DLQ), stage=KEY_STAGE),
    ),
    default=Topic(DEFAULT_DLQ, 0),
)


def route_bookings(records: DataFrame) -> DataFrame:
    """Process raw booking records and add their outcome and route using the delivery rules."""
    return DELIVERY_FLOW.route(DELIVERY_FLOW.outcomes(records), DELIVERY_RULES)


def booking_payload() -> Column:
    """Build a payload struct from a table's `BOOKING_COLUMNS`."""
    return struct(*BOOKING_COLUMNS).cast(BOOKING_SCHEMA)


def booking_columns() -> list[Column]:
    """Return the `payload` fields aliased to the names in `BOOKING_COLUMNS`."""
    return [
        col("payload")[field].alias(name)
        for field, name in zip(BOOKING_SCHEMA.names, BOOKING_COLUMNS)
    ]
