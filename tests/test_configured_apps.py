"""Tests for the record counts of configured applications, with edge-case rows and reruns."""

from spillgate import jobs
from spillgate.plans.deliveries import OUTPUT_TOPIC
from tests.support import (
    COLUMNS,
    assert_matches_sql,
    booking,
    make_record,
    collect_tuples,
    write_tables,
)


def make_app_settings(*rows):
    return [dict(zip(COLUMNS["app_settings"], row)) for row in rows]


def test_configured_applications_count_edge_case_rows_across_reruns(
    spark, folder, tmp_path
):
    app_settings = make_app_settings(
        ("all", "publisher", "rules", "fixed", "dlq"),
        ("some", None, "rules", "fixed", None),
    )
    write_tables(tmp_path, app_settings=app_settings)
    first_batch = [
        make_record(1, booking(), key=None),
        make_record(2, booking(2)),
        make_record(3, None),
        make_record(1, b"", partition=1),
    ]
    second_batch = [
        make_record(4, booking()),
        make_record(5, b"?"),
        make_record(6, booking()),
        make_record(2, booking(), partition=1),
    ]
    for batch in (first_batch * 2, second_batch, []):
        data_dir = write_tables(tmp_path, booking_records=batch)
        counts_df = jobs.deliveries_configured_apps(spark, data_dir, folder.path)
        assert_matches_sql(counts_df, "deliveries_configured_apps", data_dir)


def test_unwritten_booking_is_not_counted_as_accepted(spark, folder, tmp_path):
    write_tables(
        tmp_path,
        app_settings=make_app_settings(("app", "rules", "rules", "rules", None)),
    )
    null_position_rows = [
        make_record(1, booking()) | {column: None}
        for column in ("src_partition", "src_offset")
    ]
    for batch in (
        [make_record(5, booking()), *null_position_rows],
        [make_record(4, booking())],
    ):
        counts_df = jobs.deliveries_configured_apps(
            spark, write_tables(tmp_path, booking_records=batch), folder.path
        )
        assert collect_tuples(counts_df) == [("app", "accepted", OUTPUT_TOPIC, -1, 1)]
