"""Tests that estimates and samples stay within their error bounds of the exact results."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from spillgate import jobs
from spillgate.functions.times import utc_date
from spillgate.jobs.estimates.summaries import estimate_affected_keys
from spillgate.plans.deliveries import route_bookings
from spillgate.sinks.tables import VersionedTable
from spillgate.sources.tables import BOOKING_RECORDS
from tests.support import (
    booking,
    make_dead_letter,
    make_record,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module", params=["medium_data", "awkward_data", "empty_data"])
def log(request, spark):
    """Return a data directory and the (status, topic, day, key) of each record in its booking log."""
    data_dir = request.getfixturevalue(request.param)
    routed_df = route_bookings(BOOKING_RECORDS.read(spark, data_dir))
    return data_dir, collect_tuples(
        routed_df, "status", "route.topic", utc_date("ts"), "msg_key"
    )


def test_affected_key_estimates_are_within_tolerance(spark, log):
    data_dir, rows = log
    keys_by_group = defaultdict(list)
    for _, topic, day, key in (row for row in rows if row[0] == "dead"):
        keys_by_group[topic, day].append(key)
        keys_by_group[topic, None].append(key)
    estimates = collect_tuples(jobs.approx_affected_keys(spark, data_dir))
    assert len(estimates) == len(keys_by_group)
    for topic, day, dead_letter_count, approx_keys in estimates:
        assert dead_letter_count == len(keys_by_group[topic, day])
        assert approx_keys == pytest.approx(
            len(set(keys_by_group[topic, day]) - {None}), rel=0.05
        )


def test_date_range_is_estimated_from_stored_sketches(spark, folder, tmp_path):
    rows = [
        make_record(day * 9 + n, b"?", key=f"k{day + n}", minute=day * 1_440)
        for day in range(4)
        for n in range(3)
    ]
    jobs.approx_affected_keys(
        spark, write_tables(tmp_path, booking_records=rows), folder.path
    )
    sketches_df = VersionedTable(folder / "daily_sketches").read()
    assert collect_tuples(
        estimate_affected_keys(sketches_df, date(2025, 3, 4), date(2025, 3, 5))
    ) == [("default-dlq-topic", 6, 4)]


def assert_finds_hot_keys(spark, data_dir, exact_counts):
    estimates = dict(collect_tuples(jobs.approx_hot_keys(spark, data_dir)))
    total = exact_counts.total()
    assert {key for key, count in exact_counts.items() if count >= 0.01 * total} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert abs(estimate - exact_counts[key]) <= 0.005 * total <= exact_counts[key]


def test_finds_hot_keys(spark, log):
    data_dir, rows = log
    assert_finds_hot_keys(
        spark,
        data_dir,
        Counter(row[3] for row in rows if row[0] == "dead" and row[3] is not None),
    )


def test_finds_hot_keys_when_cardinality_exceeds_counter_capacity(spark, tmp_path):
    keys = [
        "" if n % 100 == 0 else "rare" if n % 250 == 1 else f"k{n}"
        for n in range(40_000)
    ]
    for file_index in range(3):
        write_tables(
            tmp_path,
            booking_records=[
                make_record(n, None, key=keys[n])
                for n in range(file_index, len(keys), 3)
            ],
        )
    assert_finds_hot_keys(spark, str(tmp_path), Counter(keys))


def test_dry_run_estimates_are_within_tolerance(spark, log):
    data_dir, rows = log
    exact_counts = Counter(topic or "dropped" for _, topic, _, _ in rows)
    estimates = collect_tuples(jobs.sampled_dry_run(spark, data_dir))
    assert len(estimates) == 6
    for destination, sampled_count, estimated_count in estimates:
        assert estimated_count == 10 * sampled_count
        assert (
            abs(estimated_count - exact_counts[destination])
            <= 15 * exact_counts[destination] ** 0.5
        )


def test_dry_run_is_reproducible_and_samples_duplicates_independently(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, booking_records=[make_record(1, booking(3))] * 5_000
    )
    baseline, same_seed_result, other_seed_result = (
        collect_tuples(jobs.sampled_dry_run(spark, data_dir, seed=seed))
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed_result != other_seed_result
    assert sum(estimated_count for _, _, estimated_count in baseline) == pytest.approx(
        5_000, rel=0.2
    )


def test_examples_sample_up_to_five_dead_letters_per_group(spark, awkward_data):
    groups = defaultdict(set)
    columns = "dlq_topic", "error_type", "dlq_partition", "dlq_offset", "msg_key"
    for row in collect_tuples(jobs.read_dead_letters(spark, awkward_data), *columns):
        groups[row[:2]].add(row[2:])
    examples = collect_tuples(jobs.dead_letter_examples(spark, awkward_data))
    for group_key, dead_letters in groups.items():
        sampled_rows = [row for row in examples if row[:2] == group_key]
        assert [(row[2], row[6]) for row in sampled_rows] == [
            (n + 1, len(dead_letters)) for n in range(min(5, len(dead_letters)))
        ]
        assert len({row[3:6] for row in sampled_rows} & dead_letters) == len(
            sampled_rows
        )


def test_examples_depend_on_seed_but_not_row_order(spark, tmp_path):
    dead_letters = [make_dead_letter(offset, None) for offset in range(40)]
    forward_dir = write_tables(tmp_path / "forward", dead_letters=dead_letters)
    backward_dir = write_tables(
        tmp_path / "backward", dead_letters=dead_letters[::-1] + dead_letters[:9]
    )
    runs = [(forward_dir, 1), (backward_dir, 1), (forward_dir, 2)]
    baseline, reordered_result, other_seed_result = (
        collect_tuples(jobs.dead_letter_examples(spark, data_dir, seed=seed))
        for data_dir, seed in runs
    )
    assert baseline == reordered_result != other_seed_result
