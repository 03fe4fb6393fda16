"""Table definitions for the delivery system. Each is a file or folder named `<name>.parquet` in the data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from spillgate.sources.logs import MESSAGE_SCHEMA, RECORD_SCHEMA
from spillgate.sources.parquet import BATCH_BYTES, read_stream, read_table

MAX_SETTINGS_ROWS = 10_000


@dataclass(frozen=True)
class Table:
    """A source table whose size grows with traffic."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_table(spark, self.path(data_dir), self.schema)

    def stream(
        self, spark: SparkSession, data_dir: str, *, order_matters: bool = False
    ) -> DataFrame:
        return read_stream(
            spark,
            self.path(data_dir),
            self.schema,
            None if order_matters else BATCH_BYTES,
        )


class SettingsTable(Table):
    """A small, manually maintained configuration table that jobs compile into column expressions."""

    def rows(self, spark: SparkSession, data_dir: str) -> list[Row]:
        rows = self.read(spark, data_dir).take(MAX_SETTINGS_ROWS + 1)
        if len(rows) > MAX_SETTINGS_ROWS:
            raise ValueError(
                f"{self.name} has over {MAX_SETTINGS_ROWS} rows, too many for settings"
            )
        return rows


_BOOKING_SCHEMA = (
    "delivery_id string, truck_id string, number_of_tires int, destination string"
)
_DLQ_POSITION_SCHEMA = "dlq_topic string, dlq_partition int, dlq_offset bigint"

BOOKING_RECORDS = Table("booking_records", RECORD_SCHEMA)
MANIFEST_RECORDS = Table("manifest_records", RECORD_SCHEMA)
BOOKING_OUTBOX = Table(
    "booking_outbox", f"booking_id bigint, booked_at timestamp, {_BOOKING_SCHEMA}"
)
DELIVERY_SNAPSHOT = Table(
    "delivery_snapshot", f"delivery_key string, {_BOOKING_SCHEMA}, updated_at timestamp"
)
DEAD_LETTERS = Table("dead_letters", f"{_DLQ_POSITION_SCHEMA}, {MESSAGE_SCHEMA}")
TRIAGE_DECISIONS = Table(
    "triage_decisions",
    f"decision_id bigint, {_DLQ_POSITION_SCHEMA}, decided_at timestamp, verdict string, "
    "fix_delivery_id string, fix_truck_id string, fix_number_of_tires int, fix_destination string",
)
FAILURE_REPORTS = Table(
    "failure_reports",
    "failure_id bigint, retry_of bigint, failed_at timestamp, application_id string, "
    f"src_partition int, src_offset bigint, msg_key string, payload struct<{_BOOKING_SCHEMA}>, "
    "value_bytes int, phase string, stage string, error_type string, error_message string",
)
OFFSET_COMMITS = Table(
    "offset_commits",
    "commit_id bigint, committed_at timestamp, application_id string, src_partition int, next_offset bigint",
)
WRITE_RESTRICTIONS = Table(
    "write_restrictions",
    "restriction_id bigint, topic string, application_id string, reason string, max_records bigint, "
    "starts_at timestamp, ends_at timestamp",
)

ROUTING_RULES = SettingsTable(
    "routing_rules",
    "rule_id bigint, rule_set string, rule_rank int, on_phase string, on_stage string, "
    "on_error_type string, on_null_field string, dest_topic string, dest_partition int",
)
TOPIC_SETTINGS = SettingsTable(
    "topic_settings",
    "topic string, partition_count int, max_value_bytes int, retention_hours int, fallback_topic string",
)
APP_SETTINGS = SettingsTable(
    "app_settings",
    "application_id string, on_deserialization string, on_processing string, on_production string, "
    "dlq_topic string",
)
