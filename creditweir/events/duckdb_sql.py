"""DuckDB SQL fragments for reference queries that independently verify the Spark jobs.

The queries require a view named after each input table and a session time zone of UTC.
"""

from creditweir.sources.schemas import PAYLOAD_FIELDS

_CAST_PATTERNS = {
    "bigint": "[-+]?[0-9]+",
    "double": "[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?",
    "timestamp": "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    "([ T]([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]{1,6})?(Z|[-+][0-9]{2}(:[0-9]{2})?)?)?",
}
_DUCKDB_TYPES = {"bigint": "BIGINT", "double": "DOUBLE", "timestamp": "TIMESTAMPTZ"}


def extract_json_value(json_expr: str, path: str, sql_type: str = "string") -> str:
    """Return SQL for the scalar at a JSON path, which is null if missing or malformed."""
    text_expr = f"""CASE WHEN json_type({json_expr}, '$.{path}') NOT IN ('OBJECT', 'ARRAY')
        THEN json_extract_string({json_expr}, '$.{path}') END"""
    if sql_type == "string":
        return text_expr
    return f"""CASE WHEN regexp_full_match({text_expr}, '{_CAST_PATTERNS[sql_type]}')
        THEN try_cast({text_expr} AS {_DUCKDB_TYPES[sql_type]}) END"""


def elapsed_ms(start: str, end: str) -> str:
    """Return SQL for the whole milliseconds between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) // 1000)"


def percentile(value_expr: str, percent: int) -> str:
    """Return SQL for the nearest-rank percentile of a group's values."""
    return (
        f"list_sort(list({value_expr}))[({percent} * count({value_expr}) + 99) // 100]"
    )


def select_latest_per_key(
    relation: str, arrival_order: str, key: str = "evaluation_id"
) -> str:
    """Return a subquery for the latest version per key, breaking ties by earliest arrival."""
    return f"""(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY
        update_timestamp DESC NULLS LAST, source_timestamp DESC NULLS LAST, {arrival_order}) = 1)"""


def is_same_event(left: str, right: str) -> str:
    """Return a predicate matching duplicate events on headers, plus payload if the id is null."""
    return f"""{left}.event_id IS NOT DISTINCT FROM {right}.event_id
        AND {left}.entity_id IS NOT DISTINCT FROM {right}.entity_id
        AND {left}.event_type IS NOT DISTINCT FROM {right}.event_type
        AND ({left}.event_id IS NOT NULL OR {left}.payload = {right}.payload)"""


FIELD_NAMES = ", ".join(PAYLOAD_FIELDS)
_FIELDS = ", ".join(
    f"{extract_json_value('doc', *field)} AS {name}"
    for name, field in PAYLOAD_FIELDS.items()
)


def route_messages(messages: str) -> str:
    """Return SQL that derives headers, fields and the first error from body and decode_error."""
    missing_key_branches = " ".join(
        f"""WHEN NOT json_exists(doc, '$.{prefix}{key}')
            THEN ['validation', 'campo obrigatório ausente no {section}: {key}']"""
        for section, prefix, keys in (
            ("envelope", "", ("event_id", "entity_id", "event_type", "payload")),
            ("payload", "payload.", ("id", "document", "issuer_id", "status")),
        )
        for key in keys
    )
    return f"""(
        SELECT *, {extract_json_value('doc', 'event_id')} AS event_id,
            {extract_json_value('doc', 'entity_id')} AS entity_id,
            {extract_json_value('doc', 'event_type')} AS event_type,
            {extract_json_value('doc', 'event_timestamp', 'timestamp')} AS event_timestamp,
            CASE WHEN decode_error IS NOT NULL THEN ['decode', decode_error]
                WHEN doc IS NULL THEN ['json_parse', 'invalid json']
                {missing_key_branches}
                WHEN json_type(doc, '$.event_timestamp') != 'NULL' AND event_timestamp IS NULL
                    THEN ['processing', 'invalid event_timestamp'] END AS fault,
            fault[1] AS error_stage, fault[2] AS error_message, {_FIELDS}
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM {messages}))"""


DURATION_MS = elapsed_ms("evaluation_start_ts", "evaluation_end_ts")
MONTH = "date_trunc('month', update_timestamp)::DATE"
CALENDAR_FEATURES = """hour(update_timestamp) AS event_hour, dayofweek(update_timestamp) + 1 AS day_of_week,
    month(update_timestamp) AS event_month"""
ONLINE_COLUMNS = f"""evaluation_id, document, issuer_id, store_city, store_state, retailer_id,
    retailer_category_id, bvs_score, conventional_score, {CALENDAR_FEATURES}, update_timestamp"""
APPROVAL_AGGS = "count(*) AS total_evaluations, count(*) FILTER (status = 'APPROVED') AS total_approved"
COUNT_AGGS = f"{APPROVAL_AGGS}, count(*) FILTER (status = 'DENIED') AS total_denied"
AVG_AGGS = f"""avg(bvs_score) AS avg_bvs_score, avg(conventional_score) AS avg_conventional_score,
    avg({DURATION_MS}) AS avg_duration_ms"""
DAILY_GROUP_COLUMNS = "update_timestamp::DATE AS reference_date, issuer_id, store_state, store_city, status"

RAW_DOCUMENTS = (
    "(SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM raw_events)"
)
RAW_VERSIONS = f"(SELECT *, {_FIELDS} FROM {RAW_DOCUMENTS})"
VERSIONS_WITH_ID = f"(FROM {RAW_VERSIONS} WHERE evaluation_id IS NOT NULL)"
LATEST_RAW_VERSIONS = select_latest_per_key(VERSIONS_WITH_ID, "published_at")
LATEST_STAGING_VERSIONS = select_latest_per_key(
    "(FROM staged_evaluations WHERE evaluation_id IS NOT NULL)", "ingested_at"
)

OPEN_AND_DECISION_TIMES = f"""(
    WITH versions AS (FROM {VERSIONS_WITH_ID} WHERE update_timestamp IS NOT NULL)
    SELECT *, (
        SELECT min(update_timestamp) FROM versions v
        WHERE v.evaluation_id = o.evaluation_id AND status IN ('APPROVED', 'DENIED')
            AND update_timestamp >= opened_at) AS decided_at
    FROM (SELECT evaluation_id, min(update_timestamp) AS opened_at
        FROM versions WHERE status = 'PENDING' GROUP BY ALL) o)"""

DECODED_DELIVERIES = """(
    SELECT *,
        CASE WHEN regexp_full_match(data, '[A-Za-z0-9+/]+={0,2}') AND length(data) % 4 = 0
            THEN try(decode(from_base64(data))) END AS body,
        CASE WHEN coalesce(data, '') = '' THEN 'missing message.data'
            WHEN body IS NULL THEN 'invalid encoding' END AS decode_error,
        coalesce(body, data) AS payload
    FROM (SELECT delivery_id, received_at, unnest(message) FROM push_deliveries))"""
ROUTED_DELIVERIES = route_messages(DECODED_DELIVERIES)
ACCEPTED_DELIVERIES = f"(FROM {ROUTED_DELIVERIES} WHERE error_stage IS NULL)"

_OUTBOX_ENVELOPES = """(
    SELECT event_timestamp AS sent_at, NULL::VARCHAR AS decode_error,
        json_object('event_id', event_id, 'entity_id', entity_id, 'event_type', event_type,
            'payload', try_cast(payload AS JSON))::VARCHAR AS body
    FROM outbox_events)"""
VALID_OUTBOX_VERSIONS = (
    f"(FROM {route_messages(_OUTBOX_ENVELOPES)} WHERE error_stage IS NULL)"
)
