"""Consumer side: decode and validate each delivery, reporting the first error found.

All transformations are row-level, support batch and streaming, and never raise on malformed input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditweir.events.envelopes import build_header_exprs
from creditweir.functions.casts import decode_base64, is_padded_base64
from creditweir.functions.json_values import JsonReader, with_pushdown_barrier
from creditweir.operators.grouping import alias_expressions
from creditweir.sources import schemas

# Required event keys in validation order, and the error message templates used when a key
# is missing.
REQUIRED_ENVELOPE_KEYS = ("event_id", "entity_id", "event_type", "payload")
REQUIRED_PAYLOAD_KEYS = ("id", "document", "issuer_id", "status")
MISSING_ENVELOPE_KEY = "campo obrigatório ausente no envelope: {key}"
MISSING_PAYLOAD_KEY = "campo obrigatório ausente no payload: {key}"

INVALID_TIMESTAMP = "invalid event_timestamp"

IS_ACCEPTED = "error_stage IS NULL"
IS_REJECTED = "error_stage IS NOT NULL"

_REASON_BY_PATH = {
    **{key: MISSING_ENVELOPE_KEY.format(key=key) for key in REQUIRED_ENVELOPE_KEYS},
    **{
        f"payload.{key}": MISSING_PAYLOAD_KEY.format(key=key)
        for key in REQUIRED_PAYLOAD_KEYS
    },
}


def decode_deliveries(deliveries: DataFrame) -> DataFrame:
    """Flatten and decode push deliveries, setting either ``body`` or ``decode_error``."""
    error_expr = f"""CASE WHEN coalesce(data, '') = '' THEN 'missing message.data'
        WHEN text IS NULL OR NOT {is_padded_base64('data', 'text')} THEN 'invalid encoding' END"""
    flattened = deliveries.selectExpr("delivery_id", "received_at", "message.*")
    return flattened.selectExpr(
        "*", with_pushdown_barrier(decode_base64("data"), "text")
    ).selectExpr(
        "* EXCEPT (text)",
        f"if({error_expr} IS NULL, text, NULL) AS body",
        f"{error_expr} AS decode_error",
    )


def receive_messages(
    messages: DataFrame, received_at: str = "current_timestamp()"
) -> DataFrame:
    """Map topic messages, which have no transport encoding, to the decoded delivery schema."""
    return messages.selectExpr(
        "xxhash64(message_id) AS delivery_id",
        f"{received_at} AS received_at",
        "body AS data",
        "body",
        "string(NULL) AS decode_error",
    )


def route(deliveries: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Extract headers from decoded deliveries and tag invalid ones with an error stage and message.

    ``payload`` holds the full body, or the raw data if decoding failed. ``data_digest`` identifies
    distinct rejected messages. The staging columns in ``fields`` are extracted in the same pass.
    """
    selected_fields = {name: schemas.PAYLOAD_FIELDS[name] for name in fields}
    reader = JsonReader(
        "body",
        [
            *schemas.HEADERS.names,
            *_REASON_BY_PATH,
            *(f.path for f in selected_fields.values()),
        ],
    )
    validated = reader.parse(deliveries).selectExpr(
        "*", with_pushdown_barrier(_build_validation_error_expr(reader), "fault")
    )
    return validated.selectExpr(
        "delivery_id",
        "received_at",
        *build_header_exprs(reader),
        "coalesce(body, data) AS payload",
        "fault.*",
        "if(fault IS NULL, NULL, sha2(data, 256)) AS data_digest",
        *alias_expressions(
            **{name: reader.value(*field) for name, field in selected_fields.items()}
        ),
    )


def _build_validation_error_expr(reader: JsonReader) -> str:
    """Build SQL for the first failure's stage and message. Null-valued keys count as present."""
    has_invalid_timestamp = (
        f"{reader.has_value('event_timestamp')} "
        f"AND {reader.value('event_timestamp', 'timestamp')} IS NULL"
    )
    checks = [
        ("decode_error IS NOT NULL", "decode", "decode_error"),
        (f"NOT {reader.is_json()}", "json_parse", "'invalid json'"),
        *(
            (f"NOT {reader.has_key(path)}", "validation", f"'{reason}'")
            for path, reason in _REASON_BY_PATH.items()
        ),
        (has_invalid_timestamp, "processing", f"'{INVALID_TIMESTAMP}'"),
    ]
    branches = " ".join(
        f"WHEN {condition} THEN struct('{stage}' AS error_stage, {message} AS error_message)"
        for condition, stage, message in checks
    )
    return f"CASE {branches} END"
