"""Tests for message decoding against Python's JSON parser. The malformed payloads are synthetic."""

import json
import math
import random
import struct

from gapwatch.functions.json_messages import decode_messages, encode_messages
from gapwatch.plans.messages import find_rejected_messages
from gapwatch.schemas import LONG, MESSAGE_SCHEMA, RISK_SCHEMA, STRING, schema
from tests.helpers import assert_same_rows, make_dataframe, collect_rows

PAYLOADS = schema(number=LONG, payload=STRING)
VALID_PAYLOAD = '{"id": 7, "risk": 2.5, "average_velocity": 25, "min_ttc": -1e1}'
EDGE_CASE_PAYLOADS = [
    VALID_PAYLOAD,
    VALID_PAYLOAD.replace(" ", ""),
    f" \n{VALID_PAYLOAD}\t",
    VALID_PAYLOAD + " trailing",
    VALID_PAYLOAD + VALID_PAYLOAD,
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
    VALID_PAYLOAD + ',{"end":""}]}',
    VALID_PAYLOAD + '],"more":[{}',
    f"[{VALID_PAYLOAD}]",
    VALID_PAYLOAD[:-1],
    VALID_PAYLOAD[:-1] + ",}",
    VALID_PAYLOAD.replace('"', "'"),
    VALID_PAYLOAD.upper(),
    VALID_PAYLOAD.replace("7", "7.0"),
    VALID_PAYLOAD.replace("7", "7e0"),
    VALID_PAYLOAD.replace("7", "07"),
    VALID_PAYLOAD.replace("7", '"7"'),
    VALID_PAYLOAD.replace("7", "true"),
    VALID_PAYLOAD.replace("7", str(2**63)),
    VALID_PAYLOAD.replace("7", str(-(2**63))),
    VALID_PAYLOAD.replace("2.5", "1" + "0" * 30),
    '{"risk": 1e999, "id": 1}',
    '{"id": 1, "id": 2, "risk": 1, "risk": "x", "min_ttc": null, "min_ttc": 3}',
    '{"id": 1, "id": "1"}',
    '{"\\u0069d": 1, "risk": "Na\\u004e", "other": {"id": 9, "risk": [1, "\\"INF"]}}',
    '{"id": 1, "note": "' + "ü\\n" * 20_000 + '"}',
    *(
        VALID_PAYLOAD.replace("2.5", token)
        for token in ("NaN", "Infinity", "-Infinity", "nan", "-NaN")
    ),
    *(
        VALID_PAYLOAD.replace("2.5", token)
        for token in ("+Infinity", "INF", "-INF", "+INF", ".5", "5.")
    ),
    *(
        VALID_PAYLOAD.replace("2.5", f'"{token}"')
        for token in ("NaN", "-Infinity", "INF", "2.5", "", " NaN")
    ),
    VALID_PAYLOAD.replace("2.5", '"\\"NaN\\""'),
    *("", " ", "null", "17", '"text"', "[]", "{}", None),
]


def decode_with_python(payload: str | None) -> tuple:
    try:
        body = json.loads(payload)
    except (TypeError, ValueError):
        body = None
    if not isinstance(body, dict):
        return (False, None, None, None, None)

    def parse_double(value):
        is_number = type(value) in (int, float) or value in (
            "NaN",
            "Infinity",
            "-Infinity",
        )
        return float(value) if is_number else None

    vehicle_id = body.get("id")
    is_long = type(vehicle_id) is int and -(2**63) <= vehicle_id < 2**63
    return (
        True,
        vehicle_id if is_long else None,
        *(parse_double(body.get(key)) for key in RISK_SCHEMA.names[1:]),
    )


def assert_decodes_like_python(spark, payloads):
    decoded_df = decode_messages(
        make_dataframe(spark, enumerate(payloads), PAYLOADS), RISK_SCHEMA
    )
    assert_same_rows(
        decoded_df, [(n, p, *decode_with_python(p)) for n, p in enumerate(payloads)]
    )


def test_edge_case_payloads(spark):
    assert_decodes_like_python(spark, EDGE_CASE_PAYLOADS)


def test_fuzzed_payloads(spark):
    rng = random.Random(3)
    seed_payloads = [
        VALID_PAYLOAD,
        '{"x": ["a\\"b", {"id": 1}], "id": 3, "risk": "NaN", "min_ttc": -Infinity}',
    ]
    insertions = [*'"\\{}[],: .e-+0\n', "", "", '"id":', "null", "NaN"]
    payloads = []
    for _ in range(20_000):
        payload = rng.choice(seed_payloads)
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(payload) + 1)
            suffix = payload[offset + rng.randint(0, 2) :]
            payload = payload[:offset] + rng.choice(insertions) + suffix
        payloads.append(payload)
    assert_decodes_like_python(spark, payloads)


def test_encode_decode_round_trip_is_lossless(spark):
    rng = random.Random(4)
    doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(2000)]
    doubles += [None, math.nan, math.inf, -math.inf, -0.0, 5e-324, 1e-5]
    rows = [
        (rng.getrandbits(64) - 2**63, v, rng.choice([v, None]), 1.0) for v in doubles
    ]
    decoded_df = decode_messages(
        encode_messages(make_dataframe(spark, rows, RISK_SCHEMA), RISK_SCHEMA),
        RISK_SCHEMA,
    )
    assert sorted(
        map(repr, collect_rows(decoded_df.select(*RISK_SCHEMA.names)))
    ) == sorted(map(repr, rows))
    assert all(
        list(json.loads(row.payload)) == RISK_SCHEMA.names
        for row in decoded_df.collect()
    )


def test_rejections_include_reason_and_exclude_filtered_messages(spark):
    def make_messages_df(*payloads):
        rows = [
            {"message_id": n, "payload": payload} for n, payload in enumerate(payloads)
        ]
        return make_dataframe(spark, rows, MESSAGE_SCHEMA)

    summaries_df = make_messages_df(
        '{"id": 1, "average_velocity": 30, "min_ttc": 0, "max_ttc": 0}',
        '{"id": 1, "average_velocity": 30, "min_ttc": 2}',
        '{"id": 1, "average_velocity": 30, "min_ttc": 0, "max_ttc": 5}',
        '{"id": 1, "average_velocity": 30, "min_ttc": 0}',
        '{"id": 14}',
    )
    risks_df = make_messages_df(VALID_PAYLOAD.replace("2.5", "NaN"), None, "nope")
    assert_same_rows(
        find_rejected_messages(summaries_df, risks_df).drop("payload"),
        [
            ("summary", 2, "min_ttc is 0 but max_ttc is not"),
            ("summary", 3, "min_ttc is 0 but max_ttc is not"),
            ("summary", 4, "average_velocity is missing or has the wrong type"),
            ("risk", 1, "empty payload"),
            ("risk", 2, "not one well-formed JSON object"),
        ],
    )
