"""DuckDB SQL versions of the monitoring reports, written for readability rather than scale."""

from creditweir.events.duckdb_sql import (
    RAW_DOCUMENTS,
    RAW_VERSIONS,
    elapsed_ms,
    percentile,
)
from creditweir.sources.schemas import PAYLOAD_FIELDS

_EVENT = "event_id, entity_id, event_type"
_STAGES = "['raw_insert', 'staging_merge', 'analytics_refresh', 'ml_refresh']"
_FAILED = "status = 'ERROR' AND stage = 'processing'"
_LOG_ENTRIES = f"""(
    SELECT {_EVENT}, published_at AS logged_at, 'raw' AS log_name, 'raw_insert' AS stage,
        NULL AS status, NULL AS audit_id
    FROM raw_events
    UNION ALL SELECT {_EVENT}, quarantined_at, 'quarantine', error_stage, NULL, NULL
    FROM quarantined_events
    UNION ALL SELECT {_EVENT}, created_at, 'audit', stage, status, audit_id FROM audit_log)"""

LATE_EVENT_REPORT = f"""
    WITH versions AS (
        SELECT event_type, published_at, evaluation_id, update_timestamp,
            {elapsed_ms('event_timestamp', 'published_at')} AS lag_ms
        FROM {RAW_VERSIONS})
    SELECT published_at::DATE AS arrival_date, event_type, count(*) AS arrivals,
        count(*) FILTER (lag_ms > 60000) AS over_minute,
        count(*) FILTER (lag_ms > 3600000) AS over_hour,
        count(*) FILTER (lag_ms > 86400000) AS over_day, max(lag_ms) AS max_lag_ms,
        count(*) FILTER (EXISTS (
            FROM versions n WHERE n.evaluation_id = v.evaluation_id
                AND n.published_at < v.published_at AND n.update_timestamp > v.update_timestamp))
            AS superseded
    FROM versions v GROUP BY arrival_date, event_type"""

OUTBOX_RECONCILIATION = f"""
    SELECT event_id, entity_id,
        CASE WHEN raw_rows = 1 THEN 'ingested' WHEN raw_rows > 1 THEN 'duplicated'
            WHEN quarantine_rows > 0 THEN 'quarantined' ELSE 'missing' END AS outcome,
        raw_rows, quarantine_rows, first_published_at,
        {elapsed_ms('event_timestamp', 'first_published_at')} AS lag_ms
    FROM (
        SELECT *, (SELECT count(*) FROM raw_events WHERE event_id = o.event_id) AS raw_rows,
            (SELECT count(*) FROM quarantined_events WHERE event_id = o.event_id)
                AS quarantine_rows,
            (SELECT min(published_at) FROM raw_events WHERE event_id = o.event_id)
                AS first_published_at
        FROM outbox_events o)"""

AUDIT_RECONCILIATION = f"""
    SELECT {_EVENT}, stage, if(count(audit_id) = 0, 'audit_missing', 'log_missing') AS problem,
        count(*) - count(audit_id) AS log_rows, count(DISTINCT audit_id) AS audit_entries,
        min(logged_at) AS first_seen_at
    FROM {_LOG_ENTRIES}
    WHERE event_id IS NOT NULL
        AND (log_name != 'audit' OR status = 'ERROR'
            OR (status = 'SUCCESS' AND stage = 'raw_insert'))
    GROUP BY {_EVENT}, stage HAVING least(log_rows, audit_entries) = 0"""

ENTITY_TRACE = f"""
    SELECT entity_id, row_number() OVER steps AS step_no, logged_at, log_name, stage, event_id,
        {elapsed_ms('lag(logged_at) OVER steps', 'logged_at')} AS gap_ms
    FROM (SELECT DISTINCT entity_id, logged_at, log_name, stage, event_id FROM {_LOG_ENTRIES})
    WHERE entity_id IS NOT NULL
    WINDOW steps AS (
        PARTITION BY entity_id ORDER BY logged_at, log_name, stage, event_id NULLS FIRST)"""

UNFINISHED_EVENTS = f"""
    WITH events AS (
        SELECT {_EVENT}, list(if(status = 'SUCCESS', stage, '')) AS done,
            count(DISTINCT audit_id) FILTER ({_FAILED}) AS failures,
            last(message ORDER BY created_at, audit_id) FILTER ({_FAILED}) AS last_error,
            max(created_at) AS last_seen_at
        FROM audit_log WHERE event_id IS NOT NULL GROUP BY ALL
        HAVING NOT bool_or(status = 'ERROR' AND stage IN ('json_parse', 'validation')))
    SELECT {_EVENT}, missing[1] AS first_missing_stage, 4 - len(missing) AS stages_done, failures,
        last_error, last_seen_at
    FROM (
        SELECT *, list_filter({_STAGES}, lambda s: NOT list_contains(done, s)) AS missing
        FROM events)
    WHERE len(missing) > 0"""

AUDIT_STAGE_LATENCY = f"""
    WITH finishes AS (
        SELECT to_json([{_EVENT}]) AS event, stage, list_position({_STAGES}, stage) AS place,
            min(created_at) AS finished
        FROM audit_log WHERE status = 'SUCCESS' AND event_id IS NOT NULL GROUP BY ALL)
    SELECT finished::DATE AS finish_date, stage, count(*) AS event_count, avg(took) AS avg_ms,
        {percentile('took', 50)} AS p50_ms, {percentile('took', 95)} AS p95_ms, max(took) AS max_ms
    FROM (
        SELECT b.*, {elapsed_ms('a.finished', 'b.finished')} AS took
        FROM finishes a JOIN finishes b ON a.event = b.event AND a.place + 1 = b.place
        WHERE b.finished >= a.finished)
    GROUP BY ALL"""

PROCESSING_OUTAGES = f"""
    WITH entries AS (
        SELECT DISTINCT audit_id, entity_id, time_bucket(INTERVAL 10 MINUTES, created_at) AS slot,
            {_FAILED} AS failed
        FROM audit_log WHERE failed OR (status = 'SUCCESS' AND stage = 'ml_refresh')),
    bad AS (SELECT slot FROM entries GROUP BY slot HAVING 2 * sum(failed::INT) >= count(*)),
    starts AS (
        SELECT slot AS outage_start FROM bad WHERE slot - INTERVAL 10 MINUTES NOT IN (FROM bad))
    SELECT outage_start, max(slot) + INTERVAL 10 MINUTES AS outage_end,
        count(*) FILTER (failed) AS failures, count(*) FILTER (NOT failed) AS completions,
        count(DISTINCT entity_id) FILTER (failed) AS entities_hit
    FROM entries JOIN bad USING (slot) ASOF JOIN starts ON slot >= outage_start GROUP BY ALL"""

_FIELD_PROFILES = " UNION ALL ".join(
    f"""SELECT published_at::DATE AS arrival_date, '{name}' AS column_name,
        count(*) FILTER (json_type(doc, '$.{field.path}') IS NULL) AS absent,
        count(*) FILTER (json_type(doc, '$.{field.path}') = 'NULL') AS json_null,
        count(*) - absent - json_null - count({name}) AS unreadable, count({name}) AS readable
    FROM versions GROUP BY arrival_date""" for name, field in PAYLOAD_FIELDS.items()
)
PAYLOAD_FIELD_PROFILE = (
    f"WITH versions AS MATERIALIZED {RAW_VERSIONS} {_FIELD_PROFILES}"
)

PAYLOAD_SCHEMA_DRIFT = f"""
    WITH RECURSIVE nodes AS (
        SELECT row_number() OVER () AS row_no, published_at, '$' AS json_path, doc::JSON AS node
        FROM {RAW_DOCUMENTS} WHERE doc IS NOT NULL
        UNION ALL
        SELECT row_no, published_at, json_path || coalesce('.' || unnest(json_keys(node)), '[]'),
            unnest(json_extract(node, '$.*') || json_extract(node, '$[*]'))
        FROM nodes)
    SELECT json_path,
        CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(coalesce(json_type(node), 'null')) END AS json_type,
        count(DISTINCT row_no) AS row_count, min(published_at) AS first_seen_at,
        max(published_at) AS last_seen_at,
        first_seen_at::DATE > (SELECT min(r.published_at)::DATE FROM raw_events r) AS is_new
    FROM nodes GROUP BY 1, 2"""

QUARANTINE_DAILY_REPORT = """
    SELECT *, row_count / (
        (SELECT count(*) FROM quarantined_events WHERE quarantined_at::DATE = quarantine_date)
        + (SELECT count(*) FROM raw_events WHERE published_at::DATE = quarantine_date)
    ) AS traffic_share
    FROM (
        SELECT quarantined_at::DATE AS quarantine_date, error_stage,
            regexp_replace(error_message, '[0-9]+', '#', 'g') AS error_pattern,
            count(*) AS row_count, count(DISTINCT payload) AS distinct_messages,
            count(DISTINCT entity_id) AS distinct_entities, min(quarantined_at) AS first_at
        FROM quarantined_events GROUP BY ALL)"""

STAGING_QUALITY_CHECKS = """
    WITH totals AS (
        SELECT count(*) AS checked_rows, count(*) - count(evaluation_id) AS id_missing,
            count(*) FILTER (copies > 1) AS id_repeated,
            count(*) FILTER (update_timestamp IS NULL OR source_timestamp IS NULL)
                AS version_missing,
            count(*) - count(*) FILTER (document SIMILAR TO '[0-9]{11}') AS document_malformed,
            count(*) FILTER (borrower_cpf != document) AS cpf_mismatch,
            count(*) FILTER (retailer_issuer_id != issuer_id) AS issuer_mismatch,
            count(*) FILTER (update_timestamp < creation_timestamp) AS update_before_creation,
            count(*) FILTER (evaluation_end_ts < evaluation_start_ts) AS end_before_start
        FROM (SELECT *, count(evaluation_id) OVER (PARTITION BY evaluation_id) AS copies
            FROM staged_evaluations))
    SELECT check_name, checked_rows, failed_rows,
        failed_rows / nullif(checked_rows, 0) AS failed_share
    FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE checked_rows)
        INTO NAME check_name VALUE failed_rows)"""

REDELIVERY_REPORT = f"""
    SELECT received_at::DATE AS received_date, count(*) AS deliveries,
        count(*) FILTER (attempt = 1) AS new_messages, avg((attempt > 1)::INT) AS redelivery_rate,
        max(same_day) AS most_deliveries, avg(transit) FILTER (attempt = 1) AS avg_transit_ms,
        max(transit) FILTER (attempt = 1) AS max_transit_ms
    FROM (
        SELECT received_at, {elapsed_ms('publish_time', 'received_at')} AS transit,
            row_number() OVER (PARTITION BY message_id, publish_time ORDER BY received_at) attempt,
            count(*) OVER (PARTITION BY message_id, publish_time, received_at::DATE) AS same_day
        FROM (SELECT received_at, unnest(message) FROM push_deliveries)
        WHERE message_id IS NOT NULL)
    GROUP BY ALL"""

_CONFLICTING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in PAYLOAD_FIELDS
)
CONFLICTING_VERSIONS = f"""
    SELECT evaluation_id, update_timestamp, source_timestamp, count(*) AS row_count,
        min(published_at) AS first_published_at,
        concat_ws(',', {_CONFLICTING_COLUMNS}) AS conflicting_columns
    FROM {RAW_VERSIONS} WHERE evaluation_id IS NOT NULL
    GROUP BY ALL HAVING conflicting_columns != ''"""
