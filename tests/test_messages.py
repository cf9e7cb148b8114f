"""Tests for strict parsing and validation. All payloads, including the corrupted ones, are synthetic."""

import json
import math
import random

import pytest
from pyspark.sql.functions import col

from tests.comparing import collect_sorted_rows
from tests.rows import A, make_input_df, make_message, make_payload
from viewtally.jobs.ingest import require_compatible_schema
from viewtally.operators import messages
from viewtally.schemas import EVENT_SCHEMA


def make_payload_without(field: str) -> bytes:
    return json.dumps(
        {k: v for k, v in json.loads(make_payload()).items() if k != field}
    ).encode()


VALIDATION_CASES = [
    (make_payload(), None),
    (
        make_payload(
            user_id="u1", watch_time=1.5, country_code="ZZ", metadata={"os": "x"}
        ),
        None,
    ),
    (make_payload(extra=1, metadata={"extra": [1]}), None),
    (make_payload(event_timestamp=0, watch_time=0, user_id=""), None),
    (make_payload(event_timestamp=1704103200.0), None),
    (make_payload(event_timestamp=253402300799), None),
    (make_payload(country_code="US\n"), None),
    (make_payload(user_id="1e999, NaN]"), None),
    (b" \t" + make_payload() + b"\r\n", None),
    (make_payload().replace(b"video_id", b"video\\u005fid"), None),
    (make_payload_without("video_id"), "required:video_id"),
    (make_payload_without("event_timestamp"), "required:event_timestamp"),
    (make_payload_without("event_type"), "required:event_type"),
    (make_payload().replace(b"video_id", b"Video_id"), "required:video_id"),
    (make_payload(video_id="ten_chars_"), "pattern:video_id"),
    (make_payload(video_id=12345678901), "type:video_id"),
    (make_payload(video_id=None), "type:video_id"),
    (make_payload(event_timestamp="1704103200"), "type:event_timestamp"),
    (make_payload(event_timestamp=1.5), "type:event_timestamp"),
    (make_payload(event_timestamp=True), "type:event_timestamp"),
    (make_payload(event_timestamp=-1), "minimum:event_timestamp"),
    (make_payload(event_timestamp=253402300800), "range:event_timestamp"),
    (make_payload(event_timestamp=10**50), "range:event_timestamp"),
    (make_payload(event_type="VIEW"), "enum:event_type"),
    (make_payload(user_id=None), "type:user_id"),
    (make_payload(watch_time=-0.1), "minimum:watch_time"),
    (make_payload(country_code="us"), "pattern:country_code"),
    (make_payload(country_code="US\r"), "pattern:country_code"),
    (make_payload(country_code="US\n\n"), "pattern:country_code"),
    (make_payload(device_type="watch"), "enum:device_type"),
    (make_payload(playback_quality="4k"), "enum:playback_quality"),
    (make_payload(metadata="x"), "type:metadata"),
    (make_payload(metadata={"os": 7}), "type:metadata.os"),
    (make_payload(event_type="x", video_id="x"), "pattern:video_id"),
    (b"[1]", "type:$"),
    (b"null", "type:$"),
    (None, "malformed_json"),
    (b"", "malformed_json"),
    (b'{"video_id":', "malformed_json"),
    (b"{'video_id':1}", "malformed_json"),
    (b'{"a":1} x', "malformed_json"),
    (b'{"a":1},0]', "malformed_json"),
    (b'{"a":1,"\\u0061":2}', "malformed_json"),
    (b'{"a":[{"b":1,"b":1}]}', "malformed_json"),
    (b'{"watch_time":NaN}', "malformed_json"),
    (b'{"a":[-1E+0400]}', "malformed_json"),
    (b'{"a":' + b"9" * 400 + b"}", "malformed_json"),
    (b"\xef\xbb\xbf" + make_payload(), "malformed_json"),
    (b'{"a":"\xed\xa0\x80"}', "malformed_json"),
]


def make_messages_df(spark, payloads):
    return make_input_df(
        spark,
        "event_messages",
        (make_message(i, payload) for i, payload in enumerate(payloads)),
    )


def collect_validation_errors(spark, payloads, schema=EVENT_SCHEMA):
    validated_df = messages.validate_events(make_messages_df(spark, payloads), schema)
    return [row.error for row in validated_df.orderBy("message_id").collect()]


def is_strict_json(payload: bytes) -> bool:
    def require_unique_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")

    def require_finite(text):
        if not math.isfinite(float(text)):
            raise ValueError("not a finite number")

    number_hooks = dict.fromkeys(
        ["parse_float", "parse_int", "parse_constant"], require_finite
    )
    try:
        json.loads(
            payload.decode("utf-8"),
            object_pairs_hook=require_unique_keys,
            **number_hooks,
        )
    except ValueError:
        return False
    return True


def test_first_violation_is_reported(spark):
    payloads = [payload for payload, _ in VALIDATION_CASES]
    assert (
        list(zip(payloads, collect_validation_errors(spark, payloads)))
        == VALIDATION_CASES
    )


def test_well_formed_matches_strict_parser_on_fuzzed_payloads(spark):
    rng = random.Random(7)
    seeds = [
        make_payload(metadata={"os": "x", "o": [1.5e30, None]}),
        b'[1,"\\u00e9",{}]',
        b"12",
        b'"a"',
    ]
    mutations = [
        bytes([byte]) for byte in b"{}[]\",:\\'eE09.-+ \n\x00\x0c\xc3\xff/"
    ] + [b"", b"s"]
    payloads = []
    for _ in range(4000):
        payload = rng.choice(seeds)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(payload))
            payload = (
                payload[:offset]
                + rng.choice(mutations)
                + payload[offset + rng.randint(0, 1) :]
            )
        payloads.append(payload)

    parsed = (
        messages.parse_events(make_messages_df(spark, payloads))
        .orderBy("message_id")
        .collect()
    )
    assert [
        p for p, row in zip(payloads, parsed) if row.well_formed != is_strict_json(p)
    ] == []


def test_long_strings_are_fully_validated(spark):
    long_text = '1e999 \\"' * 50_000
    valid_payload = make_payload(note=long_text)
    overflow_payload = make_payload(note=long_text)[:-1] + b',"n":1e999}'
    assert collect_validation_errors(spark, [valid_payload, overflow_payload]) == [
        None,
        "malformed_json",
    ]


def test_validates_payloads_exceeding_parser_limits(spark):
    def nest_json(inner, depth=1200):
        return '[{"a":' * (depth // 2) + inner + "}]" * (depth // 2)

    key, digits = "k" * 60_000, "3" * 1200
    valid = [
        f'"x":{nest_json("1")}',
        f'"x":-0.{digits}',
        f'"{key}" :1,"{key}s":2',
        f'"x":{nest_json("[]", 40_000)}',
    ]
    valid += [
        '"x":' + nest_json('["]]", {}, [1], ' + nest_json("null") + "]", depth)
        for depth in (496, 498, 998)
    ]
    malformed = [
        f'"x":{nest_json(inner)}'
        for inner in ("", "1,", '{"b":1,"b":2}', "[1}", "1e999", "1[]", '"open')
    ]
    malformed += [
        f'"x":{nest_json("1")[:-1]}',
        f'"x":{nest_json("1")}}},[{{"y":1',
        f'"x":0{digits}',
        f'"x":{digits}',
    ]
    malformed += [
        f'"{key}":1,"\\u006b{key[1:]}":2',
        f'"{key}\n":1',
        f'"{key}\\x":1',
        f'"x":0.{digits}.1',
    ]
    payloads = [
        make_payload()[:-1] + f",{extra}}}".encode() for extra in valid + malformed
    ]
    assert collect_validation_errors(spark, payloads) == [None] * len(valid) + [
        "malformed_json"
    ] * len(malformed)

    high_precision_payload = (
        make_payload()[:-1] + f',"watch_time":0.{digits}}}'.encode()
    )
    assert (
        messages.parse_events(make_messages_df(spark, [high_precision_payload]))
        .first()
        .watch_time
        == 1 / 3
    )


def test_parsing_does_not_coerce_types(spark):
    values = [7, 7.0, 7.5, "7", True, None, 2**63 - 1, 2**63]
    payloads = [
        make_payload(event_timestamp=value, user_id=value, watch_time=value)
        for value in values
    ]
    parsed = (
        messages.parse_events(make_messages_df(spark, payloads))
        .orderBy("message_id")
        .collect()
    )
    assert [r.event_timestamp for r in parsed] == [
        7,
        7,
        None,
        None,
        None,
        None,
        2**63 - 1,
        None,
    ]
    assert [r.user_id for r in parsed] == [
        None,
        None,
        None,
        "7",
        None,
        None,
        None,
        None,
    ]
    assert [r.watch_time for r in parsed] == [
        7.0,
        7.0,
        7.5,
        None,
        None,
        None,
        2.0**63,
        2.0**63,
    ]


def test_every_message_is_either_valid_or_rejected(spark):
    validated_df = messages.validate_messages(
        make_messages_df(spark, [payload for payload, _ in VALIDATION_CASES])
    )
    valid_df = messages.valid_events(validated_df)
    rejected_df = messages.select_rejected_messages(validated_df)
    ids = [
        row.message_id
        for df in (valid_df, rejected_df)
        for row in df.select("message_id").collect()
    ]
    assert sorted(ids) == list(range(len(VALIDATION_CASES)))
    assert valid_df.filter(col("video_id") != A).isEmpty()


def test_validates_against_custom_schema(spark):
    schema = {
        "properties": {
            "score": {"type": ["number", "null"], "maximum": 5},
            "tag": {"minLength": 2, "maxLength": 3},
            "mode": {"enum": ["on"]},
            "a.b": {"required": ["c"]},
        }
    }
    cases = {
        b"[]": None,
        b'{"score":null,"tag":1,"a.b":3}': None,
        b'{"score":"9"}': "type:score",
        b'{"score":5.5}': "maximum:score",
        b'{"tag":"x"}': "minLength:tag",
        b'{"tag":"wxyz"}': "maxLength:tag",
        b'{"mode":1}': "enum:mode",
        b'{"a.b":{}}': "required:a.b.c",
    }
    assert collect_validation_errors(spark, cases, schema) == list(cases.values())


@pytest.mark.parametrize("schema", [{"oneOf": []}, {"type": "text"}, {"enum": [1]}])
def test_rejects_unsupported_schema_rules(spark, schema):
    with pytest.raises(ValueError):
        collect_validation_errors(spark, [make_payload()], schema)


def test_ingestion_rejects_incompatible_schema():
    require_compatible_schema(EVENT_SCHEMA)
    with pytest.raises(ValueError, match="event_timestamp"):
        require_compatible_schema(
            EVENT_SCHEMA | {"required": ["video_id", "event_type"]}
        )


def test_event_time_field_is_configurable(spark):
    result_df = messages.assign_event_time(
        make_messages_df(spark, [make_payload(sent=60), make_payload()]), "sent"
    )
    assert [
        (str(event_time), source)
        for _, event_time, source in collect_sorted_rows(result_df)
    ] == [
        ("1970-01-01 00:01:00", "payload"),
        ("2024-01-01 10:00:00", "arrival"),
    ]
