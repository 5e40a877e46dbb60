"""Builders for test events and tables. All IDs, tax numbers and malformed texts are synthetic."""

import base64
import json
import random
from datetime import datetime, timedelta, timezone

from creditweir.events.versions import VERSION_KEY_COLUMNS
from creditweir.sources.schemas import PAYLOAD_FIELDS

BASE_TIME = datetime(2025, 3, 31, 22, 0, tzinfo=timezone.utc)
ABSENT = object()

_REQUIRED_DEFAULTS = {
    "evaluation_id": "a",
    "document": "00000000001",
    "issuer_id": "1",
    "status": "PENDING",
}
_STAGES = ("raw_insert", "staging_merge", "analytics_refresh", "ml_refresh")


def make_timestamp(**offset):
    return BASE_TIME + timedelta(**offset)


def make_rows(columns, *rows, **defaults):
    """Build row dicts for the space-separated columns, filling omitted values from ``defaults``."""
    return [defaults | dict(zip(columns.split(), row)) for row in rows]


def payload(**columns):
    """Build a payload with the four required keys and the given staging columns at their JSON paths."""
    root = {}
    for name, value in (_REQUIRED_DEFAULTS | columns).items():
        if value is ABSENT:
            continue
        *parents, leaf = PAYLOAD_FIELDS[name].path.split(".")[1:]
        node = root
        for segment in parents:
            is_list = segment.endswith("[0]")
            node = (
                node.setdefault(segment[:-3], [{}])[0]
                if is_list
                else node.setdefault(segment, {})
            )
        node[leaf] = value.isoformat() if isinstance(value, datetime) else value
    return root


def make_envelope(event_id, event_payload, **overrides):
    """Wrap a payload in an event envelope and serialize it to JSON."""
    entity_id = event_payload.get("id") if isinstance(event_payload, dict) else None
    fields = {"event_id": event_id, "entity_id": entity_id, "event_type": "UPDATE"}
    fields |= {"payload": event_payload} | overrides
    envelope = {key: value for key, value in fields.items() if value is not ABSENT}
    return json.dumps(envelope, ensure_ascii=False, default=datetime.isoformat)


def make_delivery(delivery_id, text=None, data=None, **message_fields):
    """Build a push delivery of the text, received ``delivery_id`` seconds after ``BASE_TIME``."""
    data = data if text is None else base64.b64encode(text.encode()).decode()
    return {
        "delivery_id": delivery_id,
        "received_at": make_timestamp(seconds=delivery_id),
        "message": {
            "data": data,
            "message_id": f"m{delivery_id}",
            "publish_time": BASE_TIME,
        }
        | message_fields,
    }


def make_raw_row(event_id, published_at, **columns):
    event_payload = payload(**columns)
    return {
        "event_id": event_id,
        "entity_id": event_payload.get("id"),
        "event_type": "UPDATE",
        "payload": make_envelope(event_id, event_payload),
        "published_at": published_at,
    }


class EdgeCaseTables:
    """Generate all seven input tables from low-cardinality value sets.

    This makes ties, boundary values, nulls and duplicates common. The data is also skewed: one
    evaluation and one borrower each account for a third of their table.
    """

    def __init__(self, seed):
        self._random = random.Random(seed)
        self.tables = {
            "outbox_events": [self._outbox_row(i) for i in range(150)],
            "webhook_requests": [self._request(i) for i in range(60)],
            "push_deliveries": self._deliveries(),
            "raw_events": self._with_copies(self._raw_rows()),
            "staged_evaluations": self._with_copies(
                [self._staged_row(i) for i in range(400)]
            ),
            "quarantined_events": self._with_copies(
                [self._quarantined_row(i) for i in range(80)]
            ),
            "audit_log": self._with_copies([self._audit_row(i) for i in range(700)]),
        }
        # Add audit rows on both sides of two date boundaries: start of 27 April and end of 3 May.
        boundary_times = [
            make_timestamp(days=day, hours=2, microseconds=us)
            for day in (26, 33)
            for us in (-1, 0)
        ]
        for i, timestamp in enumerate(boundary_times, 700):
            self.tables["audit_log"].append(
                self._audit_row(i) | {"created_at": timestamp}
            )

    def _pick(self, *values):
        return self._random.choice(values)

    def _mostly(self, value, *alternatives):
        return (
            value if self._random.random() < 0.88 else self._pick(None, *alternatives)
        )

    def _with_copies(self, rows):
        return rows + self._random.sample(rows, len(rows) // 10)

    def _instant(self, *hours):
        return make_timestamp(
            hours=self._pick(*(hours or (0, 1, 24, 25))),
            minutes=self._pick(0, 0, 10, 30, 60),
            microseconds=self._pick(0, 0, 0, 1, -1, 1900),
        )

    def _evaluation(self, evaluation_id):
        document = self._pick(
            "hot", *(f"{self._random.randrange(60):011d}" for _ in range(2))
        )
        started_at = self._instant(0)
        values = {
            "issuer_id": self._pick("1", "1", "2", "10"),
            "status": self._pick(
                "APPROVED", "DENIED", "DENIED", "PENDING", "PENDING", "denied "
            ),
            "creation_timestamp": self._instant(-1500, -720, -24, 0, 0, 1),
            "update_timestamp": self._instant(-720, -24, 0, 0, 1, 24),
            "borrower_cpf": self._mostly(document, "000.000.000-01"),
            "borrower_id": self._mostly(f"{self._random.randrange(900):011d}", ""),
            "store_city": self._pick("Águas Claras", "Águas Claras", "{x}", "[y]"),
            "store_state": self._pick("SP", "sp"),
            "retailer_id": str(self._random.randrange(14)),
            "retailer_issuer_id": self._pick("1", "2"),
            "retailer_category_id": self._pick("7", "8"),
            "store_id": str(self._random.randrange(12)),
            "bvs_score": self._pick(-1, 0, 99, 100, 550, 999, 1000, 9999),
            "bvs_reason": self._pick("LOW", "DEBT"),
            "decision_approved": self._pick("S", "S", "N", "N", "s"),
            "decision_text": self._pick("não", "Z", "linha\nnova", "😀", "～"),
            "conventional_score": self._pick(0.0, 0.1, 0.3, 0.7, 1.0, 1.5, -0.25),
            "evaluation_start_ts": started_at,
            "evaluation_end_ts": started_at
            + timedelta(microseconds=self._pick(-1900, 999, 7e7, 2e8)),
            "source_uuid": f"u{self._random.randrange(1000)}",
            "source_timestamp": self._pick(1, 2, 3),
        }
        return {
            "evaluation_id": self._mostly(evaluation_id),
            "document": self._mostly(document, ""),
            **{name: self._mostly(value) for name, value in values.items()},
        }

    def _entity(self):
        return self._pick(
            "e0", *(f"e{self._random.randrange(280, 340)}" for _ in range(2))
        )

    def _payload(self, evaluation):
        mistyped_fields = (
            self._mostly({}, {"bvs_score": 612.5}, {"store_id": [1]}, {"issuer_id": 2})
            or {}
        )
        event_payload = payload(**(evaluation | mistyped_fields))
        retailer = event_payload["evaluation_request"]["retailer"]
        retailer["categories"] += self._pick(
            [], [{"id": "7"}, {"id": 9}], ["x", {"id": {}}]
        )
        if self._random.random() < 0.2:
            event_payload["evaluation_response"] = self._pick(None, "", [], {})
        return event_payload

    def _text(self):
        event_payload = self._payload(self._evaluation(self._entity()))
        envelope = make_envelope(
            self._mostly(str(self._random.randrange(60)), 7),
            self._mostly(event_payload, payload(document=ABSENT), [event_payload]),
            event_timestamp=self._mostly(BASE_TIME, ABSENT, "soon"),
        )
        return (
            self._mostly(envelope, envelope[:-1], f"{envelope} x", f"[{envelope}]")
            or "not json"
        )

    def _headers(self):
        return {
            "event_id": self._mostly(str(self._random.randrange(40))),
            "entity_id": self._mostly(self._pick("e0", "e0", "e0", "E0")),
            "event_type": self._mostly("UPDATE"),
        }

    def _outbox_row(self, index):
        payload_json = json.dumps(self._payload(self._evaluation(self._entity())))
        return self._headers() | {
            "event_id": str(index),
            "event_timestamp": (
                make_timestamp(minutes=20 * index - 50) if index else None
            ),
            "payload": self._mostly(
                payload_json, '"text"', "{", json.dumps(payload(status=ABSENT))
            ),
        }

    def _request(self, request_id):
        edge_case_body = self._pick(
            None, "", "{}", " [ ] ", "0.0", "false", '""', '" "', "[null]", "17"
        )
        return {
            "request_id": request_id,
            "received_at": BASE_TIME,
            "body": self._pick(edge_case_body, self._text()),
        }

    def _deliveries(self):
        texts = [self._text() for _ in range(120)]
        well_formed = [
            make_delivery(
                i,
                self._pick(*texts),
                message_id=self._mostly("m"),
                publish_time=publish_time,
            )
            for i, publish_time in enumerate(
                self._mostly(BASE_TIME, make_timestamp(days=-90)) for _ in range(200)
            )
        ]
        malformed = [
            make_delivery(200 + i, data=data)
            for i, data in enumerate([None, "", "e30", "e30", "e3 0=", "/w==", "===="])
        ]
        return [*well_formed, *malformed, make_delivery(300) | {"message": None}]

    def _raw_rows(self):
        """Generate raw events in which no two distinct rows tie on every ordering column."""
        rows, seen_keys = [], set()
        for _ in range(500):
            evaluation, headers = self._evaluation(self._entity()), self._headers()
            published_at = self._instant(0, 1, 2, 26, 25)
            version = [evaluation[name] for name in VERSION_KEY_COLUMNS]
            row_keys = {(published_at, *version), (published_at, *headers.values())}
            if seen_keys.isdisjoint(row_keys):
                seen_keys |= row_keys
                envelope = make_envelope(headers["event_id"], self._payload(evaluation))
                event_timestamp = self._mostly(self._instant(0, 1, 25))
                timestamps = {
                    "event_timestamp": event_timestamp,
                    "published_at": published_at,
                }
                rows.append(headers | timestamps | {"payload": envelope})
        return [*rows, {"payload": "not json", "published_at": make_timestamp(days=-3)}]

    def _staged_row(self, index):
        evaluation = self._evaluation(f"e{self._random.randrange(320)}")
        return evaluation | {"ingested_at": make_timestamp(seconds=index)}

    def _quarantined_row(self, index):
        return self._headers() | {
            "payload": self._text(),
            "error_stage": self._pick(
                "processing", "processing", "json_parse", "validation"
            ),
            "error_message": self._pick(
                f"timeout after {index} ms", "linha 1\nlinha ٢"
            ),
            "quarantined_at": make_timestamp(minutes=3 * index),
        }

    def _audit_row(self, index):
        failure = ("ERROR", self._mostly("processing", "validation") or "decode")
        status, stage = self._pick(failure, *(("SUCCESS", stage) for stage in _STAGES))
        return self._headers() | {
            "audit_id": f"id{index}",
            "status": status,
            "stage": stage,
            "message": f"note {index}",
            "created_at": self._instant(0, 1, 2, 3, 24),
        }
