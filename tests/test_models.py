"""The models beat a naive baseline on held-out data and handle missing training data."""

from collections import Counter
from datetime import timedelta
from itertools import product

import pytest

from spillgate import jobs
from spillgate.sinks.tables import VersionedTable
from tests.support import (
    START,
    booking,
    make_dead_letter,
    read_rows,
    make_record,
    collect_tuples,
    write_tables,
)

MINUTES_PER_DAY = 24 * 60


def test_verdict_model_beats_majority_class_baseline(spark, folder, medium_data):
    rows = jobs.triage_verdict_model(spark, medium_data, folder.path).collect()
    labelled_rows = [row for row in rows if row.actual_verdict]
    accuracy = sum(
        row.actual_verdict == row.predicted_verdict for row in labelled_rows
    ) / len(labelled_rows)
    assert (
        accuracy
        >= max(Counter(row.actual_verdict for row in labelled_rows).values())
        / len(labelled_rows)
        + 0.15
    )
    assert all(0 <= row.confidence <= 1 for row in rows)
    assert tuple(VersionedTable(folder / "quality").read().first()) == (
        len(labelled_rows),
        pytest.approx(accuracy),
    )


@pytest.mark.parametrize(
    "old_verdict, suggestion", [(None, (None, None)), ("discard", ("discard", 1.0))]
)
def test_held_out_verdicts_do_not_leak_into_training(
    spark, tmp_path, old_verdict, suggestion
):
    dead_letters = [
        make_dead_letter(0, None, minute=-30 * MINUTES_PER_DAY),
        make_dead_letter(1, None),
    ]
    decisions = [
        {
            **row,
            "decision_id": row["dlq_offset"],
            "decided_at": START,
            "verdict": verdict,
        }
        for row, verdict in zip(dead_letters, [old_verdict, "replay"])
    ]
    result_df = jobs.triage_verdict_model(
        spark,
        write_tables(tmp_path, dead_letters=dead_letters, triage_decisions=decisions),
    )
    assert collect_tuples(result_df) == [
        ("default-dlq-topic", 0, 1, "replay", *suggestion)
    ]


def test_tires_model_beats_median_baseline(spark, folder, medium_data):
    rows = jobs.missing_tires_model(spark, medium_data, folder.path).collect()
    errors = [
        abs(row.actual_tires - row.suggested_tires)
        for row in rows
        if row.actual_tires is not None
    ]
    metrics = VersionedTable(folder / "quality").read().first()
    assert (metrics.held_out, metrics.mean_error) == (
        len(errors),
        pytest.approx(sum(errors) / len(errors)),
    )
    assert metrics.mean_error <= 0.7 * metrics.mean_error_of_median
    assert all(0 <= row.suggested_tires <= 1_000 for row in rows)


@pytest.mark.parametrize(
    "old_tires, suggestion", [(1_001, None), (20, pytest.approx(20))]
)
def test_tires_model_predicts_for_unseen_trucks_unless_training_set_is_empty(
    spark, tmp_path, old_tires, suggestion
):
    old_records = [
        make_record(0, booking(old_tires)),
        make_record(1, b"{}"),
        make_record(2, None),
    ]
    new_records = [
        make_record(n, booking(tires, truck="new"), minute=30 * MINUTES_PER_DAY)
        for n, tires in [(3, 500), (3, 500), (4, -1)]
    ]
    result_df = jobs.missing_tires_model(
        spark, write_tables(tmp_path, booking_records=old_records + new_records)
    )
    assert collect_tuples(result_df) == [
        (0, 1, None, suggestion),
        (0, 3, 500, suggestion),
    ]


def test_clusters_recover_known_causes(spark, tmp_path):
    causes = [
        (
            "sink_timeout",
            "no answer from node-{} in time\n\tat made.up.Sender(line 3)",
            None,
        ),
        ("null_field", "field 'f{}' is unset", {"delivery_id": "D"}),
        ("internal_error", "slot {} lies outside the buffer", {"number_of_tires": -1}),
    ]
    reports = [
        {
            "failure_id": 3 * n + cause_id,
            "failed_at": START + timedelta(hours=n),
            "payload": payload,
        }
        | {
            "error_type": error_type if n % 10 else None,
            "error_message": (template if n % 7 else template.upper()).format(n),
        }
        for cause_id, (error_type, template, payload) in enumerate(causes)
        for n in range(50)
    ]
    clusters_df = jobs.failure_cause_clusters(
        spark, write_tables(tmp_path, failure_reports=reports * 2)
    )
    actual = collect_tuples(
        clusters_df, "on_error_type", "failures", "rule_recall", "rule_precision"
    )
    assert actual == sorted((error_type, 50, 0.9, 1.0) for error_type, _, _ in causes)


def test_many_causes_cluster_separately_even_if_only_a_deep_stack_frame_differs(
    spark, tmp_path
):
    names = ["".join(chars) for chars in product("abcde", "fghij", "klmnop")]
    stack_trace = "\n\tat made.up.Top(line {n})" * 9
    templates = [f"the {name} store failed on item {{n}}" for name in names]
    templates += [
        f"it broke{stack_trace}\n\tat made.up.{caller}(line {{n}})"
        for caller in ("Reader", "Writer", "Step1", "Step2")
    ]
    reports = [
        {
            "failure_id": 5 * cause_id + n,
            "failed_at": START,
            "error_type": "internal_error",
            "error_message": template.format(n=n),
        }
        for cause_id, template in enumerate(templates)
        for n in range(5)
    ]
    clusters_df = jobs.failure_cause_clusters(
        spark, write_tables(tmp_path, failure_reports=reports)
    )
    assert collect_tuples(clusters_df, "cluster_id", "failures") == [
        (5 * cause_id, 5) for cause_id in range(154)
    ]


def test_errors_that_spike_together_form_one_cluster(spark, tmp_path):
    peak_hours = {"no answer": 5, "batch expired": 5, "disk full": 30}
    events = [
        (message, hour)
        for message, peak_hour in peak_hours.items()
        for hour in [0, 50, *[peak_hour] * 20]
    ] + [(None, 5)]
    reports = [
        {
            "failure_id": n,
            "failed_at": START + timedelta(hours=hour),
            "error_type": "sink_timeout",
            "error_message": message,
        }
        for n, (message, hour) in enumerate([*events, ("no answer", 5)])
    ]
    clusters_df = jobs.failure_cause_clusters(
        spark, write_tables(tmp_path, failure_reports=reports)
    )
    assert collect_tuples(clusters_df, "typical_pattern", "failures") == [
        ("disk full", 22),
        ("no answer", 46),
    ]


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
def test_every_report_is_in_one_cluster(spark, request, data):
    data_dir = request.getfixturevalue(data)
    failure_ids = {row["failure_id"] for row in read_rows(data_dir, "failure_reports")}
    clusters = jobs.failure_cause_clusters(spark, data_dir).collect()
    assert sum(row.failures for row in clusters) == len(failure_ids)
    assert {row.example_id for row in clusters} <= failure_ids
