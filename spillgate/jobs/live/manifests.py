"""Buffers truck manifests until the deliveries for all their stops are booked."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from spillgate.functions.columns import null_if_empty
from spillgate.operators.joins import salted_join
from spillgate.operators.outgoing import OUTGOING_SCHEMA
from spillgate.operators.positions import POSITION_COLUMNS
from spillgate.operators.routing import Topic
from spillgate.operators.steps import DEAD, FILTERED, has_status
from spillgate.plans.deliveries import DEFAULT_DLQ, DELIVERY_FLOW, route_bookings
from spillgate.plans.manifests import MANIFEST_FLOW
from spillgate.sinks.folders import resolve_output_folder
from spillgate.sinks.topics import Step, TopicTables
from spillgate.sources.tables import BOOKING_RECORDS, MANIFEST_RECORDS
from spillgate.streaming.runner import run_batches, storing
from spillgate.streaming.tables import KeyedTable

RELEASED = "released"
HELD = "held"

_POSITION_SCHEMA = "src_partition int, src_offset bigint"
_STATES_SCHEMA = f"{_POSITION_SCHEMA}, out_key string, state string, booked_stops int, failed_stops int, unknown_stops int"


def manifests_await_bookings_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Buffer each valid manifest until all of its stops have a valid booking, then publish it.

    Failed records from both streams are dead-lettered. The `held` table stores pending manifests, and `awaited`
    their unbooked deliveries. A batch re-evaluates only the manifests whose deliveries changed status.
    Returns each manifest's state and how many of its stops are booked, have only failed bookings, or have none.
    """
    folder = resolve_output_folder(spark, output)
    position_key = list(POSITION_COLUMNS)
    topics = TopicTables(folder / "topics")
    processed = KeyedTable(
        folder / "handled",
        f"is_manifest boolean, {_POSITION_SCHEMA}",
        ["is_manifest", *position_key],
    )
    deliveries = KeyedTable(
        folder / "deliveries", "delivery_id string, is_booked boolean", ["delivery_id"]
    )
    held_manifests = KeyedTable(
        folder / "held", f"{OUTGOING_SCHEMA}, stops array<string>", position_key
    )
    awaited_deliveries = KeyedTable(
        folder / "awaited",
        f"{_POSITION_SCHEMA}, delivery_id string",
        [*position_key, "delivery_id"],
    )
    manifest_states = KeyedTable(folder / "states", _STATES_SCHEMA, position_key)

    def process_batch(records: DataFrame, batch_id: int) -> None:
        with storing() as materialize:
            batch_records = materialize(records)
            delivery_updates = materialize(
                _find_delivery_updates(
                    batch_records, deliveries.lookup(batch_records, batch_id)
                )
            )
            deliveries.upsert(batch_id, delivery_updates)

            outgoing_rows = batch_records.filter(isnotnull("out_topic"))
            unprocessed = outgoing_rows.join(
                processed.lookup(outgoing_rows, batch_id), processed.key, "left_anti"
            )
            new_records = materialize(unprocessed.dropDuplicates(processed.key))
            affected_stops = materialize(
                awaited_deliveries.lookup(
                    delivery_updates, batch_id, by=["delivery_id"]
                )
            )
            new_outgoing_rows = new_records.drop("is_manifest", "delivery_id")
            manifests = materialize(
                new_outgoing_rows.filter(isnull("error")).unionByName(
                    held_manifests.lookup(affected_stops, batch_id)
                )
            )

            exploded_stops = manifests.select(
                *position_key, explode("stops").alias("delivery_id")
            )
            stops = materialize(
                salted_join(
                    exploded_stops,
                    deliveries.lookup(exploded_stops, batch_id + 1),
                    ["delivery_id"],
                    position_key,
                    "left",
                )
            )
            unbooked_stops = (
                stops.filter("is_booked is not true").drop("is_booked").distinct()
            )
            released_manifests = manifests.join(
                unbooked_stops, position_key, "left_anti"
            )

            topics.write(
                new_outgoing_rows.filter(isnotnull("error"))
                .unionByName(released_manifests)
                .drop("stops"),
                Step(1, batch_id),
            )
            held_manifests.upsert(
                batch_id,
                manifests.join(unbooked_stops, position_key, "left_semi"),
                replacing=affected_stops,
            )
            awaited_deliveries.upsert(
                batch_id, unbooked_stops, replacing=affected_stops
            )
            manifest_states.upsert(batch_id, _compute_manifest_states(manifests, stops))
            processed.upsert(batch_id, new_records)

    bookings = _process_bookings(BOOKING_RECORDS.stream(spark, data_dir))
    manifests = _process_manifests(MANIFEST_RECORDS.stream(spark, data_dir))
    run_batches(
        bookings.unionByName(manifests, allowMissingColumns=True),
        folder / "checkpoint",
        process_batch,
        every,
    )
    return manifest_states.read()


def _process_bookings(records: DataFrame) -> DataFrame:
    """Return outgoing rows with their `delivery_id`. Only failed rows have a topic and serialized bytes."""
    routed = route_bookings(records).withColumns(
        {name: when(has_status(DEAD), col(name)) for name in ("route", "headers")}
    )
    delivery_id = null_if_empty(coalesce("payload.deliveryId", "msg_key")).alias(
        "delivery_id"
    )
    return DELIVERY_FLOW.encode(routed, lit(False).alias("is_manifest"), delivery_id)


def _process_manifests(records: DataFrame) -> DataFrame:
    routed = MANIFEST_FLOW.route(
        MANIFEST_FLOW.outcomes(records).filter(~has_status(FILTERED)),
        Topic(DEFAULT_DLQ),
    )
    return MANIFEST_FLOW.encode(
        routed,
        lit(True).alias("is_manifest"),
        col("payload.stops.deliveryId").alias("stops"),
    )


def _find_delivery_updates(
    batch_records: DataFrame, existing_deliveries: DataFrame
) -> DataFrame:
    """Return the deliveries that receive their first booking, or their first valid booking, in this batch."""
    bookings = batch_records.filter(isnotnull("delivery_id"))
    booking_status = bookings.groupBy("delivery_id").agg(
        F.max(isnull("error")).alias("is_booked")
    )
    joined = booking_status.join(
        existing_deliveries.withColumnRenamed("is_booked", "was_booked"),
        "delivery_id",
        "left",
    )
    return joined.filter("was_booked is null or is_booked > was_booked").drop(
        "was_booked"
    )


def _compute_manifest_states(manifests: DataFrame, stops: DataFrame) -> DataFrame:
    stop_categories = {
        "booked_stops": True,
        "failed_stops": False,
        "unknown_stops": None,
    }
    count_exprs = [
        count_if(col("is_booked").eqNullSafe(value)).cast("int").alias(name)
        for name, value in stop_categories.items()
    ]
    with_counts = manifests.join(
        stops.groupBy(*POSITION_COLUMNS).agg(*count_exprs),
        list(POSITION_COLUMNS),
        "left",
    ).fillna(0, list(stop_categories))
    state = when(col("booked_stops") == size("stops"), RELEASED).otherwise(HELD)
    return with_counts.withColumns(
        {"out_key": col("out_key").cast("string"), "state": state}
    )
