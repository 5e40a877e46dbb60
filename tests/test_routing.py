"""Test message decoding and validation. The malformed messages are synthetic test data."""

import base64
import re
from itertools import product

from creditweir.events.routing import decode_deliveries, route
from creditweir.sources import schemas
from creditweir.sources.inputs import land_deliveries, read_landed_deliveries
from tests.made_up import ABSENT, BASE_TIME, make_delivery, make_envelope, payload
from tests.support import assert_same_rows, make_df, collect_rows

MISSING_ENVELOPE_KEY_PREFIX = "campo obrigatório ausente no envelope: "
MISSING_PAYLOAD_KEY_PREFIX = "campo obrigatório ausente no payload: "


def route_deliveries(spark, deliveries):
    return collect_rows(
        route(decode_deliveries(make_df(spark, deliveries, schemas.DELIVERY)))
    )


def assert_routing_errors(spark, cases):
    rows = route_deliveries(
        spark, [make_delivery(index, body) for index, body in enumerate(cases)]
    )
    assert {
        row["payload"]: (row["error_stage"], row["error_message"]) for row in rows
    } == cases


def test_validation_reports_first_missing_key(spark):
    incomplete_payload = payload(document=ABSENT, status=ABSENT)
    expected_errors = {
        make_envelope(
            ABSENT, incomplete_payload, event_type=ABSENT
        ): MISSING_ENVELOPE_KEY_PREFIX
        + "event_id",
        make_envelope("1", payload(), entity_id=ABSENT): MISSING_ENVELOPE_KEY_PREFIX
        + "entity_id",
        make_envelope("1", payload(), event_type=ABSENT): MISSING_ENVELOPE_KEY_PREFIX
        + "event_type",
        make_envelope("1", ABSENT): MISSING_ENVELOPE_KEY_PREFIX + "payload",
        make_envelope("1", payload(evaluation_id=ABSENT)): MISSING_PAYLOAD_KEY_PREFIX
        + "id",
        make_envelope(
            "1", incomplete_payload, event_timestamp="soon"
        ): MISSING_PAYLOAD_KEY_PREFIX
        + "document",
        make_envelope("1", payload(issuer_id=ABSENT)): MISSING_PAYLOAD_KEY_PREFIX
        + "issuer_id",
        make_envelope("1", payload(status=ABSENT)): MISSING_PAYLOAD_KEY_PREFIX
        + "status",
    }
    assert_routing_errors(
        spark, {body: ("validation", error) for body, error in expected_errors.items()}
    )


def test_non_object_json_fails_with_missing_key_error(spark):
    bodies = ["[1]", "null", '"event_id"', "7", f"[{make_envelope('1', payload())}]"]
    payloads = [
        None,
        3,
        "id document issuer_id status",
        ["id", "document", "issuer_id", "status"],
    ]
    assert_routing_errors(
        spark,
        dict.fromkeys(bodies, ("validation", MISSING_ENVELOPE_KEY_PREFIX + "event_id"))
        | {
            make_envelope("1", value): ("validation", MISSING_PAYLOAD_KEY_PREFIX + "id")
            for value in payloads
        },
    )


def test_null_and_empty_values_pass_validation(spark):
    bodies = [
        make_envelope(
            None, payload(evaluation_id=None, document=None, status=""), event_type=None
        ),
        make_envelope("1", payload(issuer_id={}), event_timestamp=None, unknown=[1]),
    ]
    assert_routing_errors(spark, dict.fromkeys(bodies, (None, None)))


def test_malformed_json_and_invalid_timestamps_are_rejected(spark):
    valid_body = make_envelope("1", payload())
    malformed_bodies = [
        valid_body[:-1],
        valid_body + " x",
        valid_body.replace('"', "'"),
        " ",
    ]
    invalid_timestamp_bodies = [
        make_envelope("1", payload(), event_timestamp=ts) for ts in ("soon", "", 5, {})
    ]
    assert_routing_errors(
        spark,
        dict.fromkeys(malformed_bodies, ("json_parse", "invalid json"))
        | dict.fromkeys(
            invalid_timestamp_bodies, ("processing", "invalid event_timestamp")
        ),
    )


def test_undecodable_data_is_preserved_verbatim(spark):
    missing = [None, ""]
    malformed = ["e30", "e3 0=", "e30=\n", "_-8=", "/w==", "====", "A===", "e=0="]
    rows = route_deliveries(
        spark, [make_delivery(1, data=data) for data in missing + malformed]
    )
    assert {row["error_stage"] for row in rows} == {"decode"}
    assert {row["payload"]: row["error_message"] for row in rows} == {
        **dict.fromkeys(missing, "missing message.data"),
        **dict.fromkeys(malformed, "invalid encoding"),
    }


def test_only_padded_standard_base64_of_utf8_is_decoded(spark):
    def decode_in_python(data):
        if len(data) % 4 or not re.fullmatch("[A-Za-z0-9+/]+={0,2}", data):
            return None
        try:
            return base64.b64decode(data).decode()
        except UnicodeDecodeError:
            return None

    candidates = [
        "".join(chars) for n in range(1, 9) for chars in product("Q= ", repeat=n)
    ]
    candidates += ["w6k=", "7aCA", "wIA=", "QQ\u00a0=", "Qé=="]
    deliveries_df = make_df(
        spark, [make_delivery(1, data=data) for data in candidates], schemas.DELIVERY
    )
    bodies = {
        row["data"]: row["body"]
        for row in collect_rows(decode_deliveries(deliveries_df))
    }
    assert bodies == {data: decode_in_python(data) for data in candidates}


def test_headers_are_extracted_from_invalid_events(spark):
    body = make_envelope(42, payload(status=ABSENT), event_timestamp=BASE_TIME)
    [row] = route_deliveries(spark, [make_delivery(1, body)])
    assert [row[name] for name in schemas.HEADERS.names] == [
        "42",
        "a",
        "UPDATE",
        BASE_TIME,
    ]


def test_landed_deliveries_round_trip_through_json_lines(
    spark, awkward_tables, tmp_path
):
    deliveries = awkward_tables["push_deliveries"] + [
        make_delivery(
            999, data="é\n\\", publish_time=BASE_TIME.replace(microsecond=123456)
        )
    ]
    landing_dir = f"{tmp_path}/landing"
    land_deliveries(make_df(spark, deliveries, schemas.DELIVERY), landing_dir)
    assert_same_rows(
        collect_rows(read_landed_deliveries(spark, landing_dir)), deliveries
    )
