"""Producer side: convert outbox rows and webhook requests to topic messages."""

from pyspark.sql import DataFrame

from creditweir.functions.casts import is_full_match
from creditweir.functions.json_values import (
    JsonReader,
    with_pushdown_barrier,
    is_json,
    to_json_object,
    to_single_line_json,
)
from creditweir.operators.grouping import alias_expressions
from creditweir.sources import schemas

# JSON values treated as empty: {}, [], null, false, "" and any representation of zero.
_EMPTY_JSON_PATTERN = r'\s*(\{\s*\}|\[\s*\]|null|false|""|-?0(\.0+)?([eE][+-]?\d+)?)\s*'
_WEBHOOK_MESSAGE_ID = "concat('webhook-', request_id)"


def build_outbox_messages(outbox: DataFrame) -> DataFrame:
    """Build one message per outbox row, with an envelope body of four headers and the payload.

    The payload is embedded as is, or as JSON null if it is not valid JSON. All other validation
    is left to the consumer, which records the events it rejects.
    """
    headers_expr = f"trim(TRAILING '}}' FROM {to_json_object(*schemas.HEADERS.names)})"
    payload_expr = f"CASE WHEN {is_json('payload')} THEN {to_single_line_json('payload')} ELSE 'null' END"
    return outbox.selectExpr(
        "concat('outbox-', event_id) AS message_id",
        "current_timestamp() AS publish_time",
        f"""concat({headers_expr}, ',"payload":', {payload_expr}, '}}') AS body""",
    )


def build_header_exprs(reader: JsonReader) -> list[str]:
    """Build select expressions for the four envelope headers parsed by ``reader``."""
    header_types = {
        header.name: header.dataType.simpleString() for header in schemas.HEADERS
    }
    return alias_expressions(
        **{
            name: reader.value(name, sql_type)
            for name, sql_type in header_types.items()
        }
    )


def extract_envelope_headers(messages: DataFrame) -> DataFrame:
    """Return each message body with its parsed headers and evaluation id."""
    id_path = schemas.PAYLOAD_FIELDS["evaluation_id"].path
    reader = JsonReader("body", [*schemas.HEADERS.names, id_path])
    return reader.parse(messages).selectExpr(
        *build_header_exprs(reader), f"{reader.value(id_path)} AS evaluation_id", "body"
    )


def build_webhook_messages(requests: DataFrame) -> DataFrame:
    """Build one message per request whose body is a non-empty JSON value."""
    has_content = (
        f"{is_json('body')} AND NOT {is_full_match('body', _EMPTY_JSON_PATTERN)}"
    )
    flagged_requests = requests.selectExpr(
        "*", with_pushdown_barrier(has_content, "has_content")
    )
    return flagged_requests.filter("has_content").selectExpr(
        f"{_WEBHOOK_MESSAGE_ID} AS message_id",
        "current_timestamp() AS publish_time",
        f"{to_single_line_json('body')} AS body",
    )


def build_webhook_responses(
    requests: DataFrame, published_messages: DataFrame
) -> DataFrame:
    """Build the response to each request based on whether its message exists in the topic."""
    expected_messages = requests.selectExpr(
        "request_id", "received_at", f"{_WEBHOOK_MESSAGE_ID} AS message_id"
    )
    return expected_messages.join(published_messages, "message_id", "left").selectExpr(
        "request_id",
        "received_at",
        "if(body IS NULL, 'rejected', 'published') AS outcome",
        "if(body IS NULL, 'empty body', NULL) AS error",
        "if(body IS NULL, NULL, message_id) AS message_id",
        "body AS message",
    )
