"""Test helpers for building input rows and tables and comparing results."""

import json
import math
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from spillgate.jobs.sql import equivalent_sql

START = datetime(2025, 3, 3, tzinfo=timezone.utc)

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_HEADERS_TYPE = pa.list_(pa.struct({"key": _TEXT, "value": _TEXT}))
_MESSAGE_FIELDS = {
    "ts": _TIME,
    "msg_key": _TEXT,
    "msg_value": pa.binary(),
    "headers": _HEADERS_TYPE,
}
_RECORD_FIELDS = {
    "topic": _TEXT,
    "src_partition": _INT,
    "src_offset": _LONG,
    **_MESSAGE_FIELDS,
}
_DLQ_POSITION_FIELDS = {"dlq_topic": _TEXT, "dlq_partition": _INT, "dlq_offset": _LONG}
_BOOKING_FIELDS = {
    "delivery_id": _TEXT,
    "truck_id": _TEXT,
    "number_of_tires": _INT,
    "destination": _TEXT,
}


def _string_fields(*names):
    return dict.fromkeys(names, _TEXT)


COLUMNS = {
    "booking_records": _RECORD_FIELDS,
    "manifest_records": _RECORD_FIELDS,
    "booking_outbox": {"booking_id": _LONG, "booked_at": _TIME, **_BOOKING_FIELDS},
    "delivery_snapshot": {
        "delivery_key": _TEXT,
        **_BOOKING_FIELDS,
        "updated_at": _TIME,
    },
    "dead_letters": {**_DLQ_POSITION_FIELDS, **_MESSAGE_FIELDS},
    "triage_decisions": {
        "decision_id": _LONG,
        **_DLQ_POSITION_FIELDS,
        "decided_at": _TIME,
        "verdict": _TEXT,
    }
    | {f"fix_{name}": dtype for name, dtype in _BOOKING_FIELDS.items()},
    "failure_reports": {
        "failure_id": _LONG,
        "retry_of": _LONG,
        "failed_at": _TIME,
        "application_id": _TEXT,
    }
    | {
        "src_partition": _INT,
        "src_offset": _LONG,
        "msg_key": _TEXT,
        "payload": pa.struct(_BOOKING_FIELDS),
    }
    | {
        "value_bytes": _INT,
        **_string_fields("phase", "stage", "error_type", "error_message"),
    },
    "offset_commits": {
        "commit_id": _LONG,
        "committed_at": _TIME,
        "application_id": _TEXT,
    }
    | {"src_partition": _INT, "next_offset": _LONG},
    "routing_rules": {"rule_id": _LONG, "rule_set": _TEXT, "rule_rank": _INT}
    | {
        **_string_fields(
            "on_phase", "on_stage", "on_error_type", "on_null_field", "dest_topic"
        ),
        "dest_partition": _INT,
    },
    "topic_settings": {"topic": _TEXT, "partition_count": _INT, "max_value_bytes": _INT}
    | {"retention_hours": _INT, "fallback_topic": _TEXT},
    "app_settings": _string_fields(
        "application_id",
        "on_deserialization",
        "on_processing",
        "on_production",
        "dlq_topic",
    ),
    "write_restrictions": {
        "restriction_id": _LONG,
        **_string_fields("topic", "application_id", "reason"),
    }
    | {"max_records": _LONG, "starts_at": _TIME, "ends_at": _TIME},
}


def booking(tires=18, delivery="DV-1", truck="TK-1", destination="Norhaven"):
    fields = {
        "deliveryId": delivery,
        "truckId": truck,
        "numberOfTires": tires,
        "destination": destination,
    }
    return json.dumps(fields, separators=(",", ":"), ensure_ascii=False).encode()


def make_record(offset, value, *, partition=0, key="DV-1", minute=None, headers=None):
    ts = START + timedelta(minutes=offset if minute is None else minute)
    return dict(
        zip(
            _RECORD_FIELDS,
            ("delivery-booked-topic", partition, offset, ts, key, value, headers),
        )
    )


def make_dead_letter(
    offset, value, *, topic="default-dlq-topic", key="DV-1", minute=0, headers=None
):
    ts = START + timedelta(minutes=minute)
    return dict(
        zip(COLUMNS["dead_letters"], (topic, 0, offset, ts, key, value, headers))
    )


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), pa.schema(COLUMNS[name]))


def make_records_df(spark, values):
    """Build a DataFrame of booking records from the given values, with consecutive offsets starting at 0."""
    return spark.createDataFrame(
        make_arrow_table(
            "booking_records", (make_record(*pair) for pair in enumerate(values))
        )
    )


def write_tables(data_dir, **tables):
    """Append one Parquet file to each named table and return the data directory."""
    for name, rows in tables.items():
        table_path = Path(data_dir, f"{name}.parquet")
        table_path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows), table_path / f"{uuid.uuid4().hex}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def collect_tuples(df, *columns):
    """Collect the rows of a DataFrame as sorted tuples, with nulls first."""
    return _sorted_rows(df.select(*columns or "*").toArrow())


def assert_matches_sql(result_df, job, data_dir):
    """Assert that the result has the same schema and rows as the job's equivalent SQL run in DuckDB."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.sql(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        expected = pa.table(conn.sql(equivalent_sql(job)))
    actual = result_df.toArrow()
    assert _normalized_schema(actual) == _normalized_schema(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _normalized_schema(table):
    return [
        (field.name, str(field.type).replace(", tz=UTC", "")) for field in table.schema
    ]


def _sorted_rows(table):
    def normalize_timezone(value):
        return (
            value.replace(tzinfo=timezone.utc) if isinstance(value, datetime) else value
        )

    rows = [
        tuple(map(normalize_timezone, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]
    return sorted(
        rows, key=lambda row: [(value is not None, _sort_key(value)) for value in row]
    )


def _sort_key(value):
    return repr(value) if isinstance(value, (list, dict)) else value


def _values_match(got, wanted):
    both_floats = isinstance(got, float) and isinstance(wanted, float)
    return math.isclose(got, wanted, rel_tol=1e-9) if both_floats else got == wanted
