"""Generators for small input tables with dense edge-case coverage.

All data, including the corrupted payloads, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta

from tests.rows import at
from viewtally.functions.times import DAY, HOUR, MICROSECOND, MINUTE, SECOND
from viewtally.queries import instants
from viewtally.schemas import METRICS

VIDEOS = ["hot_video_1"] * 8 + [
    "HOT_VIDEO_1",
    "-----------",
    *(f"video_{n:05d}" for n in range(12)),
]
USERS = [
    None,
    "",
    " ",
    "\uff5e",
    "\U0001f3ac",
    "Ann",
    "ann",
    *["bot"] * 8,
    *"abcdefghijklmnop",
]
REFERRERS = [
    None,
    "",
    "  ",
    " Feed ",
    "\tfeed",
    "HTTPS://WWW.Site.test:8080/a?b",
    "http://www.www.site.test#x",
    "https://",
    "http://www./",
    "https://\u0130.test/a\nb",
    "ftp://site.test/",
    "http\u017f://site.test",
]
EDGE_CASE_FIELDS = [
    {"video_id": None},
    {"video_id": "hot_video_1\n"},
    {"video_id": "hot_video_1\r"},
    {"event_timestamp": 1710460800250},
    {"event_timestamp": 1710460800250000000},
    {"event_timestamp": 1710460800.0},
    {"event_timestamp": 1710460800.5},
    {"event_timestamp": "1710460800"},
    {"event_timestamp": -1},
    {"event_timestamp": True},
    {"event_timestamp": 1e30},
    {"event_type": "LIKE", "country_code": "de"},
    {"event_type": "LI\u212aE"},
    {"event_type": "subscribe"},
    {"device_type": "console"},
    {"device_type": "TV", "user_id": None},
    {"watch_time": -0.5},
    {"watch_time": "3"},
    {"metadata": None},
    {"metadata": []},
    {"metadata": {}},
    {"metadata": {"os": None, "Os": 1, "": [1]}},
    {"Video_ID": 1, "a.b": {"c": None}, "\u00e9": False},
]
EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"[]",
    b"null",
    b"7",
    b'"x"',
    b'{"a":1e999}',
    b'{"a":"\xe9"}',
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all seven input tables, keyed by table name."""
    rng = random.Random(seed)
    events = _generate_events(rng)
    return {
        "raw_events": events,
        "event_messages": _generate_messages(rng, events),
        "event_batches": _generate_batches(rng),
        "hourly_history": _generate_history(rng),
        "metrics_snapshot": _generate_snapshot(rng),
        "metric_changes": _generate_changes(rng),
        "request_log": _generate_requests(rng),
    }


def _random_time_near(rng: random.Random, *anchors: datetime) -> datetime:
    """Return a random anchor timestamp with an offset (possibly zero) that exercises time boundaries."""
    offset_seconds = rng.choice(
        [0, 0, 1, 30, 60, 299, 300, 360, 1800, 1801, 3600]
    ) * rng.choice([-1, 1])
    return (
        rng.choice(anchors)
        + offset_seconds * SECOND
        + rng.choice([0, 0, 0, 0, -1, 1]) * MICROSECOND
    )


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * 12
    rng.shuffle(rows)
    return rows


def _generate_events(rng: random.Random) -> list[dict]:
    anchors = [instants.SNAPSHOT_TIME] * 6 + [
        instants.SNAPSHOT_TIME - DAY,
        instants.CLEANUP_TIME - 7 * DAY,
        instants.EVENTS_START,
        at("00:00:00", "1970-01-01"),
    ]
    rows = []
    for _ in range(900):
        event_time = _random_time_near(rng, *anchors)
        metadata = {
            "browser": rng.choice([None, ""]),
            "os": None,
            "referrer": rng.choice(REFERRERS),
        }
        rows.append(
            {
                "video_id": rng.choice(VIDEOS),
                "event_timestamp": event_time,
                "event_type": rng.choice(
                    ["view"] * 6 + ["like"] * 4 + ["comment", "share", "VIEW"]
                ),
                "user_id": rng.choice(USERS),
                "watch_time": rng.choice(
                    [None, None, 0.0, 0.25, 5.0, 29.5, 60.0, 300.0, 86400.0]
                ),
                "country_code": rng.choice([None, "", "US", "us", "DE"]),
                "device_type": rng.choice([None, "tv", "TV", "mobile"]),
                "playback_quality": rng.choice([None, None, "720p", "1080p"]),
                "metadata": rng.choice([None, metadata, metadata]),
                "received_at": _random_time_near(
                    rng,
                    event_time,
                    event_time,
                    event_time,
                    instants.SNAPSHOT_TIME - DAY,
                ),
            }
        )
    burst_event = rows[0] | {"event_type": "like", "user_id": "bot"}
    burst_start = burst_event["event_timestamp"]
    rows += [
        burst_event | {"event_timestamp": burst_start + step * 30 * SECOND}
        for step in range(14)
    ]
    return _add_duplicates(rng, rows)


def _generate_raw_event(rng: random.Random, event_time: datetime) -> dict:
    fields = {
        "video_id": rng.choice(VIDEOS),
        "event_timestamp": int(event_time.timestamp()),
        "event_type": rng.choice(["view", "view", "like", "share"]),
        "user_id": rng.choice(USERS),
        "watch_time": rng.choice([None, 0, 0.5, 12]),
        "country_code": rng.choice([None, "US", "US\n"]),
        "metadata": rng.choice([None, {"os": "e1e999"}, {"referrer": 'say "NaN",]'}]),
    }
    non_null_fields = {
        name: value for name, value in fields.items() if value is not None
    }
    return non_null_fields | (
        rng.choice(EDGE_CASE_FIELDS) if rng.random() < 0.3 else {}
    )


def _generate_messages(rng: random.Random, events: list[dict]) -> list[dict]:
    messages = [(payload, instants.LOG_END) for payload in EDGE_CASE_PAYLOADS]
    for _ in range(400):
        event_time = _random_time_near(
            rng, instants.LOG_END, instants.LOG_END - 5 * MINUTE, instants.SNAPSHOT_TIME
        )
        text = json.dumps(
            _generate_raw_event(rng, event_time), ensure_ascii=rng.random() < 0.5
        )
        text += rng.choice([""] * 20 + ["\r\n", "]", " x", ",0]"])
        messages += [
            (text.encode(), _random_time_near(rng, event_time))
            for _ in range(rng.choice([1, 1, 1, 2]))
        ]
    for row in events[:150]:
        fields = {name: value for name, value in row.items() if value is not None}
        fields["event_timestamp"] = int(row["event_timestamp"].timestamp())
        fields["metadata"] = {
            k: v for k, v in (row["metadata"] or {}).items() if v is not None
        }
        messages.append(
            (json.dumps(fields, default=str).encode(), instants.SNAPSHOT_TIME)
        )
    rows = [
        {"message_id": i - 5, "publish_time": publish_time, "payload": payload}
        for i, (payload, publish_time) in enumerate(rng.sample(messages, len(messages)))
    ]
    return _add_duplicates(rng, rows)


def _generate_batches(rng: random.Random) -> list[dict]:
    bodies = [
        None,
        "",
        "[]",
        " [ ] ",
        "{}",
        "[1,]",
        '[{"a":1,"a":2}]',
        "[null, 1, []]",
        "[] []",
    ]
    for _ in range(25):
        events = [
            _generate_raw_event(rng, instants.LOG_END) for _ in range(rng.randint(1, 6))
        ]
        bodies.append(json.dumps(events + events[:1]))
    batch_ids = [f"batch-{i}" for i in range(len(bodies))]
    batches = list(zip(batch_ids, bodies)) + [
        (rng.choice(batch_ids[-8:]), rng.choice(bodies)) for _ in range(16)
    ]
    timestamps = [instants.LOG_END, instants.LOG_END - SECOND]
    return [
        {"batch_id": batch_id, "stored_at": rng.choice(timestamps), "body": body}
        for batch_id, body in batches
    ]


def _generate_history(rng: random.Random) -> list[dict]:
    anchors = [
        instants.HISTORY_FIRST_HOUR,
        instants.HISTORY_LAST_HOUR,
        at("00:00:00", "2024-02-10"),
    ]
    rows_by_key = {}
    for _ in range(300):
        hour = (
            rng.choice([*anchors, at("12:00:00", "2023-11-05")])
            + rng.randint(-2, 2) * HOUR
        )
        hour += rng.choice([timedelta(0)] * 9 + [30 * MINUTE])
        key = (rng.choice(VIDEOS), hour, hour + rng.randint(1, 3) * HOUR)
        rows_by_key[key] = dict(zip(["video_id", "hour_start", "written_at"], key)) | {
            "unique_views": rng.randint(0, 9),
            "likes": rng.randint(0, 3),
            "total_watch_time": rng.choice([None, 0.0, 7.25, 1e12]),
            "unique_users": rng.randint(1, 9),
            "countries_reached": rng.randint(0, 40),
            "engagement_rate": rng.choice([0.0, 0.5, 3.0]),
            "avg_watch_time": rng.choice([None, None, 0.0, 11.5]),
        }
    return _add_duplicates(rng, list(rows_by_key.values()))


def _generate_metrics(rng: random.Random) -> dict:
    def generate_value(name: str) -> int | float:
        value = rng.randint(-2, 5)
        return value if METRICS[name].typeName() == "long" else value / 4

    non_null_rate = rng.choice([0.0, 0.2, 0.5, 1.0])
    return {
        name: generate_value(name) if rng.random() < non_null_rate else None
        for name in METRICS
    }


def _generate_snapshot(rng: random.Random) -> list[dict]:
    now = instants.SNAPSHOT_TIME
    expiry_times = [
        None,
        now,
        now + MICROSECOND,
        now - HOUR,
        now + 15 * MINUTE,
        instants.LOG_END,
    ]
    video_ids = sorted(set(VIDEOS))[::2] + [f"stored_{i}" for i in range(14)]
    return [
        {
            "video_id": v,
            **_generate_metrics(rng),
            "expires_at": rng.choice(expiry_times),
        }
        for v in video_ids
    ]


def _generate_changes(rng: random.Random) -> list[dict]:
    anchors = [
        instants.SNAPSHOT_TIME,
        instants.SNAPSHOT_TIME + 15 * MINUTE,
        instants.LOG_END,
    ]
    return [
        {
            "seq": seq,
            "video_id": rng.choice(VIDEOS),
            "op_ts": _random_time_near(rng, *anchors),
            "op": rng.choice(["set"] * 3 + ["incr"] * 6 + ["SET", "expire", "read"]),
            "ttl_seconds": rng.choice([None, 0, 1, 30, 60, 300, -60]),
            **_generate_metrics(rng),
        }
        for seq in rng.sample(range(-1000, 1000), 700)
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    anchors = [
        instants.SNAPSHOT_TIME,
        instants.SNAPSHOT_TIME + 15 * MINUTE,
        instants.LOG_END,
    ]
    bounds = [
        at("00:00:00", "1960-01-01"),
        instants.HISTORY_FIRST_HOUR,
        at("00:00:00", "2024-02-10"),
        instants.HISTORY_LAST_HOUR,
        at("00:00:00", "2200-01-01"),
    ]
    return [
        {
            "request_id": request_id,
            "request_ts": _random_time_near(rng, *anchors),
            "endpoint": rng.choice(
                ["current"] * 4 + ["historical"] * 4 + ["health", "Current"]
            ),
            "video_id": rng.choice(
                [*VIDEOS, None, "", "stored_1", "stored_2", "hot_video_1 "]
            ),
            "start_time": (
                None if rng.random() < 0.05 else _random_time_near(rng, *bounds[:-1])
            ),
            "end_time": (
                None if rng.random() < 0.05 else _random_time_near(rng, *bounds[1:])
            ),
            "latency_ms": rng.choice([None, 0.0, 0.5, 1000.0, 1000.0, 1000.5, 3000.0]),
            "is_error": rng.random() < 0.02,
        }
        for request_id in range(600)
    ]
