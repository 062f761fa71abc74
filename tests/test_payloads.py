"""Test JSON payload validation against Python's strict parser, mostly on malformed input."""

from __future__ import annotations

import json

import pytest

from fairdays.operators.forecasts import FORECAST_BODY_SCHEMA
from fairdays.operators.geocodes import CANDIDATES_SCHEMA
from fairdays.operators.payloads import parse_payload
from fairdays.runtime import DUPLICATE_JSON_KEYS_CONF
from tests.builders import table

FORECAST = '{"list":[{"dt":1}]}'
PLACES = '[{"lat":1.5,"lon":2.5}]'
IRREGULAR_PAYLOAD = '{"list":[{"dt":1,"dt":2,"visibility":"far"}]}'
VALUES = [
    FORECAST,
    PLACES,
    IRREGULAR_PAYLOAD,
    '[{"lat":"x","lat":1}]',
    "[]",
    "null",
    "7",
    '"text"',
]
PAYLOAD_SUFFIXES = [
    "",
    " \n",
    ',"cod":"200"',
    "]",
    "}",
    "]}",
    ",",
    " 1",
    ",{}",
    '],"parts":[{},{}',
    "//",
]
MALFORMED_PAYLOADS = [
    "",
    " ",
    "[",
    "{'a':1}",
    '{"dt":NaN}',
    '{"dt":01}',
    '{"a":1,}',
    '"a\tb"',
    "<html>",
]


def is_valid_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False
    return True


@pytest.mark.parametrize(
    "schema", [FORECAST_BODY_SCHEMA, CANDIDATES_SCHEMA], ids=["forecast", "lookup"]
)
def test_well_formed_payload_is_exactly_one_json_value(spark, schema):
    truncated = [
        value[:length] for value in (FORECAST, PLACES) for length in range(len(value))
    ]
    payloads = [
        *(value + suffix for value in VALUES for suffix in PAYLOAD_SUFFIXES),
        *MALFORMED_PAYLOADS,
        *truncated,
    ]
    parsed = parse_payload(
        table(spark, "payload string", zip(payloads)), schema
    ).collect()
    assert [
        row.payload for row in parsed if row.well_formed != is_valid_json(row.payload)
    ] == []


def test_duplicate_key_uses_last_value_regardless_of_session_config(spark):
    session = spark.newSession()
    session.conf.set(DUPLICATE_JSON_KEYS_CONF, "false")
    payloads_df = table(
        session,
        "payload string",
        zip([IRREGULAR_PAYLOAD, IRREGULAR_PAYLOAD.replace('"far"', "9")]),
    )
    entries = [
        row.body.list[0]
        for row in parse_payload(payloads_df, FORECAST_BODY_SCHEMA).collect()
    ]
    assert [(entry.dt, entry.visibility) for entry in entries] == [(2, None), (2, 9)]
