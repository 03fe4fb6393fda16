"""Small test tables packed with edge cases that are rare in real data.

All data is synthetic, including the corrupted values. Timestamps and offsets are drawn from
small sets of values to produce many ties and many rows exactly on a boundary.
"""

import json
from datetime import timedelta
from random import Random

from tests.support import COLUMNS, START, booking

KEYS = ["HOT"] * 6 + [None, "", " HOT", "hot", "é", "a", "b", "c", "d", "e", "f", "g"]
VALID_VALUES = [
    booking(),
    booking(10, "12", "3"),
    booking(41, "1", "23"),
    booking(2**31 - 1, "123", ""),
    booking(9, truck="🚚"),
    booking(0, destination=None),
    booking(3, destination="x" * 600),
    booking(12, destination="x" * 438),
    booking(25, destination='say "}" \\ \x1f / é'),
    b' {"numberOfTires":"x", "truckId":7, "deliveryId":true, "numberOfTires":11, "destination":{"a": [1]}}\n',
    b'{"deliveryId":"D","truckId":"T","numberOfT\\u0069res":15,"Destination":1.5,"":null,"n":[]}',
]
INVALID_VALUES = [
    booking(-1),
    booking(-4, truck="￿"),
    booking(-4, truck="🚚"),
    booking(None, truck=""),
    booking(-1, delivery=None),
    booking(5, truck=None),
    booking(12, destination="x" * 439),
    booking(-1, None, None, "é" * 300),
    None,
    b" null ",
    b"{}",
]
MALFORMED_VALUES = [
    *(
        booking(tires)
        for tires in ("12", "-3", "", " 7", 12.7, -0.5, True, [1], 2**31, 10**30)
    ),
    *(booking() + suffix for suffix in (b"x", b",0]", b"]", b"}", booking())),
    booking()[:30],
    booking().replace(b'"', b"'"),
    booking().replace(b"Nor", b"\xe9"),
    b'{"numberOfTires":5,"numberOfTires":"x"}',
    b'{"a":1,}',
    b'{"a":NaN}',
    b"",
    b" \r\n",
    b"[]",
    b'""',
    b'"null"',
    json.dumps(booking().decode()).encode(),
    json.dumps(json.dumps(" " + json.dumps(booking(-2).decode()))).encode(),
]
ERROR_TYPES = [
    "sink_timeout",
    "lookup_unavailable",
    "invalid_delivery",
    "null_field",
    "INVALID_DELIVERY",
    None,
]
STAGES = ["select-key-processor", "filter-tires-processor", " sink", None]
APPLICATIONS = ["dispatch-routed", "dispatch-publisher", "night/shift 100%"]
DLQ_TOPICS = ["default-dlq-topic"] * 3 + [
    "invalid-delivery-dlq-topic",
    "unlisted/topic",
    "",
]

# Close to the word and block boundaries of offset bitmaps, and to the 32-bit limit.
FIRST_OFFSETS = {0: 0, 1: 65_500, 2: 2**32 - 40, 7: 1_000, 40: 131_000}


def generate_tables(seed=0):
    rng = Random(seed)
    records = _generate_records(rng)
    dead_letters = _generate_dead_letters(rng)
    return {
        "booking_records": _with_duplicates(rng, records),
        "manifest_records": [],
        "dead_letters": _with_duplicates(rng, dead_letters),
        "failure_reports": _with_duplicates(rng, _generate_failure_reports(rng)),
        "triage_decisions": _generate_triage_decisions(rng, dead_letters),
        "offset_commits": _generate_offset_commits(rng, records),
        "booking_outbox": [
            {"booking_id": n, "booked_at": START, **_random_booking_fields(rng)}
            for n in range(80)
        ],
        "delivery_snapshot": [
            {
                "delivery_key": key,
                **_random_booking_fields(rng),
                "updated_at": START + timedelta(days=days),
            }
            for key, days in [("DV-1TK-1", 0), ("123", 99), ("untouched", 1), ("", 2)]
        ],
        "routing_rules": _rows(
            "routing_rules",
            (9, "current", 1, None, None, None, "number_of_tires", "a", None),
            (3, "current", 1, "processing", None, None, "truck_id", "b", -7),
            (4, "current", 0, None, None, None, "Truck_Id", "c", 1),
            (5, "current", 2, None, "select-key-processor", "null_field", None, "d", 2),
            (6, "all", 1, None, None, None, None, "e", 0),
            (7, "all", 2, "production", None, None, None, "f", 0),
        ),
        "topic_settings": _rows(
            "topic_settings",
            ("filtered-delivery-booked-topic", 3, 512, 1, None),
            ("default-dlq-topic", 4, 100, 24, "default-dlq-topic"),
            ("invalid-delivery-dlq-topic", 0, 0, None, "roomy"),
            ("null-number-of-tires-dlq-topic", 2, 99, 2**31 - 1, "missing"),
            ("roomy", 1, None, None, "default-dlq-topic"),
        ),
        "write_restrictions": _rows(
            "write_restrictions",
            (
                3,
                "filtered-delivery-booked-topic",
                None,
                "quota_exceeded",
                5,
                START,
                None,
            ),
            (
                2,
                "filtered-delivery-booked-topic",
                "dispatch-fixed",
                "sink_timeout",
                None,
                START,
                START + timedelta(1),
            ),
            (
                1,
                "filtered-delivery-booked-topic",
                None,
                "access_denied",
                None,
                START + timedelta(1),
                START,
            ),
            (
                4,
                "default-dlq-topic",
                "dispatch-routed",
                "quota_exceeded",
                30,
                START,
                None,
            ),
            (5, "default-dlq-topic", None, "quota_exceeded", 2**32, START, None),
        ),
        "app_settings": _rows(
            "app_settings",
            ("night/shift 100%", "publisher", "rules", "publisher", "review"),
            ("..", "fixed", "fixed", "Fixed", ""),
            ("no-topic", "rules", "publisher", None, None),
        ),
    }


def _rows(table, *values):
    return [dict(zip(COLUMNS[table], row)) for row in values]


def _with_duplicates(rng, rows):
    all_rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(all_rows, len(all_rows))


def _random_timestamp(rng, days):
    minutes = rng.choice([0, 0, 10, 15, 20, 59, 60, 61, 540])
    micros = rng.choice([0, 0, 0, -1, 1, 1500])
    return START + timedelta(
        days=rng.choice(days), minutes=minutes, microseconds=micros
    )


def _random_booking_fields(rng):
    return {
        "delivery_id": rng.choice(["DV-1", "", " 7", None]),
        "truck_id": rng.choice(["TK-1", "TK-2-B", "-", "9", None]),
        "number_of_tires": rng.choice([None, -(2**31), -8, 0, 7, 9, 10, 24]),
        "destination": rng.choice([None, "", 'a"b\\c/\n\x00\x7f 🚚', "x" * 600]),
    }


def _random_sender_headers(rng):
    names = rng.choices(
        ["producer", "producer", "app-version", "trace-id", "Producer", None],
        k=rng.randrange(4),
    )
    return [
        {"key": name, "value": rng.choice(["p", "p", "q", "a", "", None])}
        for name in names
    ]


def _generate_records(rng):
    rows = []
    for partition, offset in FIRST_OFFSETS.items():
        for i in range(3 if partition == 7 else 120):
            offset += rng.choice([1] * 30 + [2, 3, 70, 1_100, 66_000])
            bad_values = INVALID_VALUES if i < 30 else INVALID_VALUES + MALFORMED_VALUES
            should_fail = rng.random() < (
                0 if i < 10 else 0.25 if partition == 40 else 0.55
            )
            value = rng.choice(bad_values if should_fail else VALID_VALUES)
            days = [0] if partition == 7 else [-20_200, 0] + [i // 15] * 20
            headers = rng.choice(
                [None, _random_sender_headers(rng), _random_sender_headers(rng)]
            )
            rows.append(
                (
                    "in",
                    partition,
                    offset,
                    _random_timestamp(rng, days),
                    rng.choice(KEYS),
                    value,
                    headers,
                )
            )
    return _rows("booking_records", *rows)


def _generate_dead_letters(rng):
    rows = []
    for offset in range(200):
        headers = _random_sender_headers(rng)
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3, 4])):
            attempt_headers = {
                "dlt-application": rng.choice(APPLICATIONS),
                "dlt-original-topic": rng.choice(["in", "in", "", None]),
                "dlt-original-partition": rng.choice(
                    ["0", "0", "00", "1", "+1", "1\n", "2147483648", "٣"]
                ),
                "dlt-original-offset": rng.choice(
                    ["1", "2", "3", "4294967296", " 1", "9" * 20, None]
                ),
                "dlt-exception-type": rng.choice(ERROR_TYPES),
                "dlt-exception-stage": rng.choice(STAGES),
                "dlt-exception-message": "line one|=\nline two",
            }
            headers += [
                {"key": name, "value": value}
                for name, value in attempt_headers.items()
                if rng.random() < 0.9
            ]
        value = rng.choice(VALID_VALUES * 2 + INVALID_VALUES + MALFORMED_VALUES)
        position = rng.choice(DLQ_TOPICS), offset % 2, offset // 2
        ts = _random_timestamp(rng, [-9, -7, -1, -1, 0, 7])
        rows.append(
            (*position, ts, rng.choice(KEYS), value, headers or rng.choice([None, []]))
        )
    return _rows("dead_letters", *rows)


def _generate_triage_decisions(rng, dead_letters):
    return [
        {
            **dead_letter,
            "decision_id": i * 7 % 400,
            "dlq_offset": dead_letter["dlq_offset"] + rng.choice([0] * 9 + [1_000]),
            "decided_at": dead_letter["ts"]
            + timedelta(days=rng.choice([0, 1]), microseconds=rng.randint(-1, 1)),
            "verdict": rng.choice(
                ["repair", "repair", "replay", "discard", "Repair", None]
            ),
            **{
                f"fix_{name}": value
                for name, value in _random_booking_fields(rng).items()
            },
        }
        for i, dead_letter in enumerate(rng.choices(dead_letters, k=300))
    ]


def _generate_failure_reports(rng):
    messages = [
        "bad 'a1' at 12\n\tat x.y(3)",
        "bad '' at 7",
        "it's 'x' or -3\r\n",
        "\n1",
        "",
        "٣ 'a\nb'",
        None,
    ]
    rows = [
        (
            i,
            rng.choice([i - 1] * 12 + [None, 0, i, i + 1, -5]),
            _random_timestamp(rng, [0, 0, 1]),
            rng.choice(APPLICATIONS),
            rng.randrange(2),
            rng.choice([1, 2, 3, 4, 2**32]),
            rng.choice(KEYS),
            rng.choice(
                [None, {}, _random_booking_fields(rng), _random_booking_fields(rng)]
            ),
            rng.choice([None, 0, 99, 100, 101]),
            rng.choice(["processing", "production", " Processing", "", None]),
            rng.choice(STAGES),
            rng.choice(ERROR_TYPES),
            rng.choice(messages),
        )
        for i in range(250)
    ]
    return _rows("failure_reports", *rows)


def _generate_offset_commits(rng, records):
    rows = [
        (
            i * 7 % 100,
            _random_timestamp(rng, [0, 3, 7]),
            rng.choice(APPLICATIONS[: 1 if record["src_partition"] == 40 else 3]),
            record["src_partition"],
            record["src_offset"] + rng.choice([0, 1, 1, 30, -5_000, 10**7]),
        )
        for i, record in enumerate(
            rng.choices([row for row in records if row["src_partition"] != 7], k=90)
        )
    ]
    return _rows(
        "offset_commits",
        *rows,
        (100, START, "idle", 99, 5),
        (101, START, "idle", 99, 2),
    )
