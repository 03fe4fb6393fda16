"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from spillgate import cli, jobs
from tests.support import assert_matches_sql, make_record, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in jobs.__all__)


def test_option_types_match_job_parameter_types():
    parse = cli.build_parser().parse_args
    assert parse(
        ["dead_letter_backlog_age", "in", "--as-of", "2025-01-02"]
    ).as_of == datetime(2025, 1, 2)
    assert parse(["read_dead_letters", "in", "--topics", "a", "b"]).topics == ["a", "b"]
    assert parse(["top_failing_trucks", "in", "--per-day", "3"]).per_day == 3


def test_save_option_writes_result(spark, folder, small_data):
    assert cli.main(["destination_counts", small_data, "--save", folder.path]) == 0
    assert_matches_sql(folder.read(), "destination_counts", small_data)


def test_stopped_application_exits_with_error(tmp_path, capsys):
    data_dir = write_tables(tmp_path, booking_records=[make_record(7, None)])
    assert cli.main(["deliveries_fail_fast_stream", data_dir]) == 1
    assert "partition 0, offset 7: null_field" in capsys.readouterr().err
