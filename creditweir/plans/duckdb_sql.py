"""DuckDB SQL equivalents of the batch jobs, excluding columns that hold the run timestamp."""

from creditweir.events.duckdb_sql import (
    ACCEPTED_DELIVERIES,
    AVG_AGGS,
    CALENDAR_FEATURES,
    DAILY_GROUP_COLUMNS,
    DECODED_DELIVERIES,
    DURATION_MS,
    FIELD_NAMES,
    LATEST_RAW_VERSIONS,
    ONLINE_COLUMNS,
    RAW_VERSIONS,
    ROUTED_DELIVERIES,
    VALID_OUTBOX_VERSIONS,
    COUNT_AGGS,
    select_latest_per_key,
    route_messages,
    is_same_event,
)
from creditweir.sources.schemas import PAYLOAD_FIELDS

_HEADERS = "event_id, entity_id, event_type, event_timestamp"
_EVENT = "event_id, entity_id, event_type, CASE WHEN event_id IS NULL THEN payload END"
_REPLACES = """n.evaluation_id = o.evaluation_id AND CASE
    WHEN n.update_timestamp = o.update_timestamp THEN n.source_timestamp > o.source_timestamp
    ELSE n.update_timestamp > o.update_timestamp END"""
_MERGE = f"""
    WITH offered AS (SELECT {FIELD_NAMES} FROM {select_latest_per_key(RAW_VERSIONS, 'published_at')}),
    stored AS (SELECT {FIELD_NAMES} FROM staged_evaluations),
    outgoing AS (SELECT o.* FROM stored o JOIN offered n ON {_REPLACES}),
    incoming AS (
        SELECT n.* FROM stored o JOIN offered n ON {_REPLACES}
        UNION ALL FROM offered ANTI JOIN stored USING (evaluation_id)),
    merged AS ((FROM stored EXCEPT ALL FROM outgoing) UNION ALL FROM incoming)"""

DECODE_PUSH_MESSAGES = f"""
    SELECT delivery_id, message_id, publish_time, body, strlen(body) AS body_bytes,
        decode_error AS error
    FROM {DECODED_DELIVERIES}"""

ROUTE_MESSAGES = f"""
    SELECT delivery_id, {_HEADERS}, if(fault IS NULL, 'raw', 'quarantine') AS destination,
        error_stage, error_message
    FROM {ROUTED_DELIVERIES}"""

FLATTEN_RAW_EVENTS = f"SELECT event_id, published_at, {FIELD_NAMES} FROM {RAW_VERSIONS}"

ANALYTICS_DETAIL = (
    f"SELECT *, {DURATION_MS} AS evaluation_duration_ms FROM staged_evaluations"
)

ANALYTICS_DAILY = f"""
    SELECT {DAILY_GROUP_COLUMNS}, {COUNT_AGGS}, {AVG_AGGS}
    FROM {select_latest_per_key(RAW_VERSIONS, 'published_at')} GROUP BY ALL"""

REFRESH_ANALYTICS = f"""
    SELECT {DAILY_GROUP_COLUMNS}, {COUNT_AGGS}, {AVG_AGGS} FROM staged_evaluations GROUP BY ALL"""

ANALYTICS_KPIS = f"""
    SELECT {COUNT_AGGS}, total_approved / nullif(total_evaluations, 0) AS approval_rate, {AVG_AGGS}
    FROM staged_evaluations"""

REFRESH_ML = f"""
    SELECT * EXCLUDE (bvs_status, bvs_reason, bvs_timestamp, decision_text, decision_score_code,
            evaluation_start_ts, evaluation_end_ts, source_uuid, source_timestamp, ingested_at,
            decision_approved),
        decision_approved,
        list_position(['N', 'S'], decision_approved)::BIGINT - 1 AS target_approved,
        {DURATION_MS} AS evaluation_duration_ms, {CALENDAR_FEATURES}, ingested_at
    FROM staged_evaluations"""

ML_TRAINING_ROWS = f"SELECT * FROM ({REFRESH_ML}) WHERE decision_approved IN ('S', 'N')"

ML_ONLINE_FEATURES = f"SELECT {ONLINE_COLUMNS} FROM staged_evaluations"

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in PAYLOAD_FIELDS
)
MERGE_CHANGE_FEED = f"""
    SELECT n.evaluation_id,
        CASE WHEN o.evaluation_id IS NULL THEN 'insert' WHEN {_REPLACES} THEN 'update'
            ELSE 'keep' END AS merge_action,
        o.status AS old_status, n.status AS new_status,
        o.update_timestamp AS old_update_timestamp, n.update_timestamp AS new_update_timestamp,
        CASE WHEN merge_action = 'update' THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns
    FROM {LATEST_RAW_VERSIONS} n LEFT JOIN staged_evaluations o ON o.evaluation_id = n.evaluation_id"""

CREATE_BASE_TABLES = """
    SELECT table_name, instant::DATE AS partition_date, count(*) AS row_count,
        min(instant) AS first_at, max(instant) AS last_at
    FROM (SELECT 'raw' AS table_name, published_at AS instant FROM raw_events
        UNION ALL SELECT 'staging', update_timestamp FROM staged_evaluations
        UNION ALL SELECT 'quarantine', quarantined_at FROM quarantined_events
        UNION ALL SELECT 'audit', created_at FROM audit_log)
    GROUP BY ALL"""

INGEST_RAW_EVENTS = f"""
    SELECT {_HEADERS}, payload, received_at AS published_at
    FROM {ACCEPTED_DELIVERIES} d ANTI JOIN raw_events r ON {is_same_event('d', 'r')}
    QUALIFY row_number() OVER (PARTITION BY {_EVENT} ORDER BY received_at, delivery_id) = 1"""

QUARANTINE_REJECTED_MESSAGES = f"""
    SELECT {_HEADERS}, payload, error_stage, error_message, min(received_at) AS quarantined_at
    FROM {ROUTED_DELIVERIES} d
    ANTI JOIN quarantined_events q
        ON d.payload IS NOT DISTINCT FROM q.payload AND d.error_stage = q.error_stage
    WHERE error_stage IS NOT NULL GROUP BY ALL"""

DEDUP_RAW_EVENTS = f"""
    SELECT *, count(*) OVER event AS copies, count(DISTINCT payload) OVER event AS payload_variants,
        max(published_at) OVER event AS last_published_at
    FROM raw_events WINDOW event AS (PARTITION BY {_EVENT})
    QUALIFY row_number() OVER (event ORDER BY published_at) = 1"""

REBUILD_STAGING_FROM_RAW = (
    f"SELECT {FIELD_NAMES} FROM {select_latest_per_key(RAW_VERSIONS, 'published_at')}"
)

MERGE_RAW_INTO_STAGING = f"{_MERGE} SELECT * FROM merged"

INCREMENTAL_DAILY_REFRESH = f"""{_MERGE},
    touched AS (SELECT {DAILY_GROUP_COLUMNS} FROM outgoing UNION SELECT {DAILY_GROUP_COLUMNS} FROM incoming),
    facts AS (
        SELECT *, true AS is_touched FROM touched
        UNION ALL BY NAME SELECT {DAILY_GROUP_COLUMNS}, count(*) AS previous_total FROM stored GROUP BY ALL
        UNION ALL BY NAME SELECT {DAILY_GROUP_COLUMNS}, {COUNT_AGGS}, {AVG_AGGS} FROM merged GROUP BY ALL)
    SELECT reference_date, issuer_id, store_state, store_city, status,
        coalesce(max(COLUMNS('.*total.*')), 0) AS '\\0', max(COLUMNS('avg_.*')) AS '\\0'
    FROM facts GROUP BY ALL HAVING bool_or(is_touched)"""

CONSUME_BATCH_WITH_AUDIT = f"""
    SELECT event_id, entity_id, event_type, 'SUCCESS' AS status,
        unnest(['raw_insert', 'staging_merge', 'analytics_refresh', 'ml_refresh']) AS stage,
        unnest(['evento gravado na raw', 'merge executado com sucesso',
            'camada analítica atualizada', 'camada ml atualizada']) AS message
    FROM (SELECT DISTINCT {_EVENT} FROM {ACCEPTED_DELIVERIES})
    UNION ALL
    SELECT DISTINCT ON (data) event_id, entity_id, event_type, 'ERROR', error_stage, error_message
    FROM {ROUTED_DELIVERIES} WHERE error_stage IS NOT NULL"""

_UNLOGGED_VERSIONS = f"""(
    FROM {VALID_OUTBOX_VERSIONS}
    ANTI JOIN raw_events USING (event_id) ANTI JOIN quarantined_events USING (event_id)
    WHERE evaluation_id IS NOT NULL)"""
BACKFILL_FROM_OUTBOX = f"""
    WITH offered AS (SELECT {FIELD_NAMES} FROM {select_latest_per_key(_UNLOGGED_VERSIONS, 'sent_at')})
    SELECT *, 'insert' AS merge_action
    FROM offered ANTI JOIN staged_evaluations USING (evaluation_id)
    UNION ALL SELECT *, 'update' FROM offered n SEMI JOIN staged_evaluations o ON {_REPLACES}"""

_PROCESSING_FAILURES = """(
    SELECT payload, payload AS body, NULL::VARCHAR AS decode_error, quarantined_at
    FROM quarantined_events WHERE error_stage = 'processing')"""
REPLAY_QUARANTINE = f"""
    SELECT {_HEADERS}, payload, quarantined_at AS first_failed_at, count(*) OVER event AS failures
    FROM {route_messages(_PROCESSING_FAILURES)} q ANTI JOIN raw_events r ON {is_same_event('q', 'r')}
    WHERE fault IS NULL WINDOW event AS (PARTITION BY {_EVENT})
    QUALIFY row_number() OVER (event ORDER BY quarantined_at) = 1"""

_LOGS = {
    "raw": ("raw_events", "published_at"),
    "quarantine": ("quarantined_events", "quarantined_at"),
    "audit": ("audit_log", "created_at"),
}
COMPACT_LOGS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, {timestamp_col}::DATE AS partition_date, count(*) AS row_count,
        count(DISTINCT entry) AS distinct_rows,
        min({timestamp_col}) AS first_at, max({timestamp_col}) AS last_at
    FROM {source} entry GROUP BY ALL"""
    for name, (source, timestamp_col) in _LOGS.items()
)

READ_DATE_RANGE = """
    SELECT table_name, row_time::DATE AS partition_date, row_time, record_id, status
    FROM (
        SELECT unnest(['staging', 'detail', 'features']) AS table_name,
            update_timestamp AS row_time, evaluation_id AS record_id, status
        FROM staged_evaluations
        UNION ALL SELECT 'online', update_timestamp, evaluation_id, NULL FROM staged_evaluations
        UNION ALL SELECT 'raw', published_at, entity_id, NULL FROM raw_events
        UNION ALL SELECT 'quarantine', quarantined_at, entity_id, NULL FROM quarantined_events
        UNION ALL SELECT 'audit', created_at, entity_id, status FROM audit_log)
    WHERE partition_date BETWEEN '2025-04-27' AND '2025-05-03'"""


def _layer_totals_sql(phase: str, staging: str) -> str:
    id_count = "count(DISTINCT evaluation_id)"
    approved_count = "count(*) FILTER (status = 'APPROVED')"
    log_totals_sql = " UNION ALL ".join(
        f"SELECT '{name}', count(*), count(DISTINCT entity_id), NULL FROM {source}"
        for name, (source, _) in _LOGS.items()
    )
    return f"""SELECT '{phase}' AS phase, * FROM (
        SELECT unnest(['staging', 'detail', 'features']) AS table_name, count(*) AS row_count,
            {id_count} AS distinct_ids, {approved_count} AS approved FROM {staging}
        UNION ALL SELECT 'training', count(*), {id_count}, {approved_count}
            FROM {staging} WHERE decision_approved IN ('S', 'N')
        UNION ALL SELECT 'online', count(*), {id_count}, NULL FROM {staging}
        UNION ALL SELECT 'kpis', 1, NULL, {approved_count} FROM {staging}
        UNION ALL SELECT 'daily', (SELECT count(*) FROM (SELECT DISTINCT {DAILY_GROUP_COLUMNS}
            FROM {staging})), NULL, {approved_count} FROM {staging}
        UNION ALL {log_totals_sql})"""


QUERY_LAYERS_IN_SQL = f"""{_MERGE}
    {_layer_totals_sql('before', 'stored')} UNION ALL {_layer_totals_sql('after', 'merged')}"""
