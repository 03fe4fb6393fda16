"""The record processing flow: decode, apply steps, validate size, route and encode."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, raise_error, when
from pyspark.sql.types import StructType

from spillgate.functions import codec
from spillgate.operators import steps
from spillgate.operators.decoding import MALFORMED, decode, decode_leniently
from spillgate.operators.outgoing import outgoing
from spillgate.operators.routing import Router, destination_of


@dataclass(frozen=True)
class Flow:
    """A per-record pipeline for a topic. It runs without a shuffle in both batch and streaming queries.

    Attributes:
        schema: The expected schema of the decoded payload.
        process: Applies the functions in `operators.steps` to records with a `payload`.
        output_topic: The topic for accepted records.
        max_value_bytes: The maximum encoded value size for the output topic, or None for no limit.
        filtered_topic: The topic for filtered records, or None to drop them.
        lenient: Whether integer fields also accept fractional numbers and strings of digits.
    """

    schema: StructType
    process: Callable[[DataFrame], DataFrame]
    output_topic: str
    max_value_bytes: int | None = None
    filtered_topic: str | None = None
    lenient: bool = False

    def outcomes(self, records: DataFrame) -> DataFrame:
        """Decode and process raw records, adding `state`, `payload`, `new_key`, `status` and `error`."""
        decoded_df = (decode_leniently if self.lenient else decode)(
            records, self.schema
        )
        message = "The value is not one JSON object of the expected shape"
        malformed_verdict = steps.failed(
            steps.DESERIALIZATION, steps.SOURCE_STAGE, steps.MALFORMED_PAYLOAD, message
        )
        return self._run(
            steps.begin(decoded_df, when(col("state") == MALFORMED, malformed_verdict))
        )

    def typed_outcomes(self, decoded_df: DataFrame) -> DataFrame:
        """Process rows that already have a `payload`, adding `new_key`, `status` and `error`."""
        return self._run(steps.begin(decoded_df))

    def route(self, outcomes_df: DataFrame, router: Router) -> DataFrame:
        """Add `route`, a `struct<topic, partition>` that is null for records with no destination."""
        route = when(
            steps.has_status(steps.ACCEPTED), destination_of(self.output_topic)
        )
        route = route.when(
            steps.has_status(steps.DEAD), router.destination(outcomes_df)
        )
        if self.filtered_topic is not None:
            route = route.otherwise(destination_of(self.filtered_topic))
        return outcomes_df.withColumn("route", route)

    def encode(self, routed_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
        """Convert routed records to outgoing rows. Valid records use `new_key` and their JSON-encoded payload."""
        return outgoing(
            routed_df, col("new_key"), codec.encode(col("payload")), *extra_columns
        )

    def outgoing(self, outcomes_df: DataFrame, router: Router) -> DataFrame:
        """Return the rows to write for these outcomes. A failed record without a route fails the write."""
        routed_df = self.route(outcomes_df, router).filter(
            isnotnull("route") | isnotnull("error")
        )
        missing_route_error = when(
            isnotnull("error"),
            raise_error("a failed record has no route; give its phase a policy"),
        )
        return self.encode(
            routed_df.withColumn("route", coalesce("route", missing_route_error))
        )

    def apply(self, records: DataFrame, router: Router) -> DataFrame:
        """Run the flow end to end, from raw records to outgoing rows."""
        return self.outgoing(self.outcomes(records), router)

    def _run(self, initialized_df: DataFrame) -> DataFrame:
        processed_df = self.process(initialized_df)
        if self.max_value_bytes is not None:
            payload_type = processed_df.schema["payload"].dataType
            is_too_large = codec.exceeds_encoded_size(
                col("payload"), payload_type, self.max_value_bytes
            )
            message = f"The encoded value is longer than {self.max_value_bytes} bytes"
            too_large_verdict = steps.failed(
                steps.PRODUCTION, steps.SINK_STAGE, steps.RECORD_TOO_LARGE, message
            )
            processed_df = steps.settle(
                processed_df, when(is_too_large, too_large_verdict)
            )
        return steps.conclude(processed_df)
