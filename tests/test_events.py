"""Tests for parsing event topic messages. Payloads are synthetic, and many are deliberately malformed."""

from datetime import datetime

from haulbook.sources.events import from_kafka, parse_events
from tests.support.results import assert_same_rows, values

VALID_PAYLOAD = '{"newStatus":"Delivered","timestamp":"2025-03-09T02:30:00.25Z"}'


def parse(office, payloads, **headers):
    headers = {
        "event_type": "OrderStatusChanged",
        "order_id": 1,
        "shipment_id": 1,
    } | headers
    return parse_events(
        office(bus_events=[headers | {"payload": payload} for payload in payloads])[
            "bus_events"
        ]
    )


def test_payload_must_be_a_single_json_object(office):
    payloads = [
        None,
        "",
        "null",
        "12",
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD[:-1],
        f"{VALID_PAYLOAD} x",
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        f"{VALID_PAYLOAD}]",
    ]
    payloads += [
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD.replace("}", ",}"),
        VALID_PAYLOAD.replace("}", ',"x":NaN}'),
    ]
    assert values(parse(office, payloads), "reason") == ["bad_json"] * len(payloads)


def test_ignores_formatting_and_extra_or_duplicate_fields(office):
    extras = [
        '"trace":{"a":[1,{"a":2}]}',
        '"newStatus":"Delivered"',
        '"_seal":"1"',
        '"NEWSTATUS":"x"',
    ]
    payloads = [
        f" \n{VALID_PAYLOAD}\t",
        VALID_PAYLOAD.replace("Z", "+00:00"),
        *(VALID_PAYLOAD.replace("}", f",{extra}}}") for extra in extras),
    ]
    expected = (None, "Delivered", datetime(2025, 3, 9, 2, 30, 0, 250_000))
    assert values(parse(office, payloads), "reason", "new_status", "event_time") == [
        expected
    ] * len(payloads)


def test_rejects_invalid_or_non_utc_timestamps(office):
    timestamps = [
        "2025-02-29T00:00:00Z",
        "2025-01-01T24:00:00Z",
        "2025-01-01T00:00:60Z",
        "2025-01-01 00:00:00Z",
    ]
    timestamps += [
        "2025-01-01T00:00:00",
        "2025-01-01T00:00:00+01:00",
        "2025-01-01T00:00:00.1234567Z",
        r"2025-01-01T00:00:00Z\n",
    ]
    payloads = [
        f'{{"newStatus":"Lost","timestamp":"{timestamp}"}}' for timestamp in timestamps
    ]
    assert values(parse(office, payloads), "reason") == ["bad_timestamp"] * len(
        payloads
    )


def test_reports_first_applicable_rejection_reason(office):
    assert values(
        parse(office, ["x", "{}"], event_type=None, order_id=None), "reason"
    ) == ["bad_json", "unknown_type"]
    assert values(
        parse(office, ["{}"], event_type="ShipmentFailed", shipment_id=None), "reason"
    ) == ["missing_id"]
    order_events_df = parse(
        office, [VALID_PAYLOAD, VALID_PAYLOAD.replace("Del", "del")], shipment_id=None
    )
    assert values(order_events_df, "reason") == [None, "bad_status"]


def test_fast_path_matches_full_json_parser(office):
    payloads = [
        f'{{"previousStatus":{previous},"newStatus":"{status}","timestamp":"{timestamp}"}}{suffix}'
        for previous in ["null", '""', '"Pending"', '"newStatus"']
        for status in ["Delivered", "", "timestamp", r"Deliver\u0065d"]
        for timestamp in [
            "2025-03-09T02:30:00Z",
            "2025-03-09T02:30:00.5+00:00",
            "2025-02-30T00:00:00Z",
            "",
        ]
        for suffix in ["", "}"]
    ]
    compact_df, indented_df = (
        parse(office, [indent + payload for payload in payloads]).drop("payload")
        for indent in ("", " ")
    )
    assert set(values(compact_df, "reason")) == {
        None,
        "bad_json",
        "bad_timestamp",
        "bad_status",
    }
    assert_same_rows(compact_df.collect(), indented_df.collect())


def test_type_mismatch_nulls_only_the_affected_field(office):
    raw_values = [
        ("-12", "false"),
        ('"12"', '"true"'),
        ("12.0", "1"),
        ("2147483648", "null"),
        ("[1]", "{}"),
    ]
    payloads = [
        f'{{"actualMiles":{miles},"orderRequeued":{flag},"podPath":"\\u00e9"}}'
        for miles, flag in raw_values
    ]
    events_df = parse(office, payloads, event_type="ShipmentCompleted")
    assert values(events_df, "actual_miles", "order_requeued", "pod_path") == [
        (-12, False, "é"),
        *[(None, None, "é")] * 4,
    ]


def test_converts_kafka_records_to_messages(spark):
    headers = [
        ("event_id", b"7"),
        ("published_at", b"2025-09-30T10:00:00"),
        ("order_id", b"x"),
        ("event_id", b"8"),
    ]
    schema = "value binary, headers array<struct<key: string, value: binary>>"
    messages_df = from_kafka(
        spark.createDataFrame([(VALID_PAYLOAD.encode(), headers)], schema)
    )
    assert messages_df.collect() == [
        (8, datetime(2025, 9, 30, 10), None, None, None, None, None, VALID_PAYLOAD)
    ]
