"""DuckDB batch queries that compute each streaming job's final result over the full input.

Run-dependent columns (processing time, message IDs, JSON whitespace) are excluded.
"""

from creditweir.events.duckdb_sql import (
    ACCEPTED_DELIVERIES,
    AVG_AGGS,
    DAILY_GROUP_COLUMNS,
    FIELD_NAMES,
    VERSIONS_WITH_ID,
    LATEST_RAW_VERSIONS,
    ONLINE_COLUMNS,
    OPEN_AND_DECISION_TIMES,
    RAW_VERSIONS,
    VALID_OUTBOX_VERSIONS,
    COUNT_AGGS,
    extract_json_value,
    select_latest_per_key,
)
from creditweir.plans.duckdb_sql import INGEST_RAW_EVENTS, QUARANTINE_REJECTED_MESSAGES
from creditweir.sources.schemas import PAYLOAD_FIELDS

_STORED_CANDIDATES = f"SELECT {FIELD_NAMES}, 'stored' AS origin, ingested_at AS since FROM staged_evaluations"
_STORED_FIRST_ORDER = "origin, since, " + ", ".join(
    f"{name} DESC NULLS LAST" for name in PAYLOAD_FIELDS
)
_STREAM_TIME = "(SELECT max(published_at) FROM raw_events)"

OUTBOX_TO_TOPIC = f"""
    SELECT event_id, entity_id, event_type, event_timestamp,
        {extract_json_value('try_cast(payload AS JSON)', 'id')} AS evaluation_id
    FROM outbox_events"""

PUBLISH_WEBHOOKS = """
    SELECT request_id, received_at, if(has_content, 'published', 'rejected') AS outcome,
        if(has_content, NULL, 'empty body') AS error
    FROM (
        SELECT *, try(json(body))::VARCHAR AS compact,
            compact NOT IN ('{}', '[]', 'null', 'false', '""')
                AND try_cast(compact AS DOUBLE) IS DISTINCT FROM 0 AS has_content
        FROM webhook_requests)"""

CONSUME_DELIVERIES = f"""
    WITH candidates AS (
        {_STORED_CANDIDATES} UNION ALL SELECT {FIELD_NAMES}, 'stream', received_at FROM {ACCEPTED_DELIVERIES})
    SELECT {FIELD_NAMES} FROM {select_latest_per_key('candidates', _STORED_FIRST_ORDER)}"""

CONSUME_CONTINUOUSLY = f"""
    WITH candidates AS (
        SELECT {FIELD_NAMES}, 1 AS origin, ingested_at AS since FROM staged_evaluations
        UNION ALL SELECT {FIELD_NAMES}, 2, published_at FROM {RAW_VERSIONS}
        UNION ALL SELECT {FIELD_NAMES}, 3, received_at FROM {ACCEPTED_DELIVERIES}),
    logged AS (
        SELECT entity_id FROM raw_events UNION ALL SELECT entity_id FROM ({INGEST_RAW_EVENTS})),
    rejected AS (
        SELECT entity_id FROM quarantined_events
        UNION ALL SELECT entity_id FROM ({QUARANTINE_REJECTED_MESSAGES}))
    SELECT evaluation_id, issuer_id, status, update_timestamp, source_timestamp, source_uuid,
        list_position(['N', 'S'], decision_approved)::BIGINT - 1 AS target_approved,
        (SELECT count(*) FROM logged WHERE entity_id IS NOT DISTINCT FROM evaluation_id)
            AS raw_rows,
        (SELECT count(*) FROM rejected WHERE entity_id IS NOT DISTINCT FROM evaluation_id)
            AS quarantine_rows
    FROM {select_latest_per_key('candidates', _STORED_FIRST_ORDER)}"""

# Assumes all deliveries arrive in a single micro-batch, which is therefore the one that fails.
CONSUME_WITH_RESTART = f"""
    WITH accepted AS {ACCEPTED_DELIVERIES}
    SELECT DISTINCT e.event_id, e.entity_id, e.event_type, 1::BIGINT AS raw_rows,
        4::BIGINT AS success_audits, 1::BIGINT AS failure_audits, 1::BIGINT AS failure_quarantines,
        s.status AS staged_status, s.update_timestamp AS staged_update_timestamp
    FROM accepted e LEFT JOIN {select_latest_per_key('accepted', 'received_at')} s ON s.evaluation_id = e.entity_id
    WHERE e.event_id IS NOT NULL"""

OUTBOX_TO_LAYERS = f"""
    SELECT {DAILY_GROUP_COLUMNS}, {COUNT_AGGS}, {AVG_AGGS}
    FROM {select_latest_per_key(VALID_OUTBOX_VERSIONS, 'sent_at')} GROUP BY ALL"""

STREAM_LATE_EVENT_UPSERT = f"""
    WITH candidates AS (
        SELECT *, count(*) FILTER (origin = 'stream') OVER (PARTITION BY evaluation_id) AS arrivals
        FROM ({_STORED_CANDIDATES}
            UNION ALL SELECT {FIELD_NAMES}, 'stream', published_at FROM {VERSIONS_WITH_ID}))
    SELECT evaluation_id, document, issuer_id, status, update_timestamp, source_timestamp,
        source_uuid, origin, arrivals
    FROM {select_latest_per_key('candidates', _STORED_FIRST_ORDER)} WHERE arrivals > 0"""

STREAM_DAILY_ANALYTICS = f"""
    SELECT {DAILY_GROUP_COLUMNS}, {COUNT_AGGS}, {AVG_AGGS} FROM {LATEST_RAW_VERSIONS} GROUP BY ALL"""

STREAM_ONLINE_FEATURES = f"SELECT {ONLINE_COLUMNS} FROM {LATEST_RAW_VERSIONS}"

STREAM_DEDUP_DELIVERIES = """
    SELECT DISTINCT message.message_id, message.publish_time, message.data
    FROM push_deliveries WHERE message.message_id IS NOT NULL"""

STREAM_ERROR_RATE = """
    SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
        count(*) FILTER (stage = 'raw_insert') AS accepted,
        count(*) FILTER (stage = 'json_parse') AS parse_errors,
        count(*) FILTER (stage = 'validation') AS validation_errors,
        count(*) FILTER (stage = 'processing') AS processing_errors,
        count(*) FILTER (status = 'ERROR') / count(*) AS error_rate
    FROM (
        SELECT *, time_bucket(INTERVAL 15 MINUTES, created_at)
            - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM (SELECT DISTINCT * FROM audit_log)
        WHERE (status = 'SUCCESS' AND stage = 'raw_insert')
            OR (status = 'ERROR' AND stage IN ('json_parse', 'validation', 'processing')))
    GROUP BY window_start"""

STREAM_DELIVERY_CHECK = f"""
    SELECT *, CASE WHEN first_published_at <= due_at THEN 'on_time'
        WHEN first_published_at IS NOT NULL THEN 'late'
        WHEN {_STREAM_TIME} > due_at THEN 'overdue' ELSE 'waiting' END AS delivery_state
    FROM (
        SELECT event_id, o.event_timestamp + INTERVAL 10 MINUTES AS due_at,
            min(published_at) AS first_published_at
        FROM outbox_events o LEFT JOIN raw_events USING (event_id)
        WHERE o.event_timestamp IS NOT NULL GROUP BY ALL)"""

STREAM_BORROWER_BURSTS = f"""
    WITH gaps AS (
        SELECT *, creation_timestamp > lag(creation_timestamp)
            OVER (PARTITION BY document ORDER BY creation_timestamp) + INTERVAL 30 MINUTES AS opens
        FROM {VERSIONS_WITH_ID} WHERE creation_timestamp IS NOT NULL AND document != ''),
    sessions AS (
        SELECT *, count(*) FILTER (opens)
            OVER (PARTITION BY document ORDER BY creation_timestamp) AS session_no
        FROM gaps)
    SELECT document, min(creation_timestamp) AS burst_start, max(creation_timestamp) AS burst_end,
        count(DISTINCT evaluation_id) AS evaluations, count(DISTINCT store_id) AS stores,
        count(DISTINCT issuer_id) AS issuers
    FROM sessions GROUP BY document, session_no HAVING evaluations > 1"""

STREAM_DECISION_TIMEOUTS = f"""
    SELECT evaluation_id, opened_at, opened_at + INTERVAL 24 HOURS AS due_at, decided_at
    FROM {OPEN_AND_DECISION_TIMES}
    WHERE due_at < {_STREAM_TIME} AND (decided_at IS NULL OR decided_at > due_at)"""

STREAM_APPROVAL_SCORING = f"""
    SELECT evaluation_id, update_timestamp,
        list_position(['N', 'S'], decision_approved) - 1 AS target_approved
    FROM {LATEST_RAW_VERSIONS}"""
