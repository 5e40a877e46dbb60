import json

from creditweir.streaming.queries import outbox_to_topic, publish_webhooks
from tests.made_up import BASE_TIME, make_timestamp
from tests.support import append_input_rows, index_by_key


def test_envelopes_preserve_nulls_unicode_and_microseconds(spark, tmp_path):
    outbox = [
        {
            "event_id": "1",
            "entity_id": 'a"}',
            "event_type": "INSERT",
            "event_timestamp": make_timestamp(microseconds=7),
            "payload": '{\n "id": 5, "city": "S\\u00e3o"}',
        },
        {"event_id": "2", "payload": '{"id": "cut off', "processed": True},
    ]
    messages = index_by_key(
        outbox_to_topic(spark, append_input_rows(tmp_path, outbox_events=outbox)),
        "event_id",
    )
    assert json.loads(messages["1"]["body"]) == {
        "event_id": "1",
        "entity_id": 'a"}',
        "event_type": "INSERT",
        "event_timestamp": "2025-03-31T22:00:00.000007Z",
        "payload": {"id": 5, "city": "São"},
    }
    assert "São" in messages["1"]["body"]
    assert messages["1"]["evaluation_id"] == "5"
    assert json.loads(messages["2"]["body"]) == {
        "event_id": "2",
        **dict.fromkeys(["entity_id", "event_type", "event_timestamp", "payload"]),
    }


def test_only_valid_non_empty_json_is_published(spark, tmp_path):
    empty = ["{}", " { }\n", "[]", "null", "false", '""', "0", "-0.0", "0e5"]
    # Synthetic malformed request bodies.
    unparseable = [None, "", "  ", "{'a': 1}", '{"a": 1', '{"a": 1} x', "a=1&b=2"]
    published = [
        "[null]",
        '"0"',
        '" "',
        "true",
        "0.01",
        '{\n"aviso": "a\\u00e7ão"}',
        "7",
        "7",
    ]
    bodies = [*published, *empty, *unparseable]
    requests = [
        {"request_id": n, "received_at": BASE_TIME, "body": b}
        for n, b in enumerate(bodies)
    ]

    data_dir = append_input_rows(tmp_path, webhook_requests=requests)
    responses = index_by_key(publish_webhooks(spark, data_dir), "request_id")

    accepted = [responses.pop(request_id) for request_id in range(len(published))]
    assert [json.loads(r["message"]) for r in accepted] == [
        json.loads(b) for b in published
    ]
    assert not any("\n" in r["message"] or "\\u" in r["message"] for r in accepted)
    assert len({r["message_id"] for r in accepted}) == len(published)
    for response in responses.values():
        assert list(response.values())[2:] == ["rejected", "empty body", None, None]
