"""Map each entry point that has a SQL equivalent to its DuckDB reference query."""

from creditweir.analytics import duckdb_sql as analytics_sql
from creditweir.analytics import queries as analytics
from creditweir.monitoring import duckdb_sql as monitoring_sql
from creditweir.monitoring import queries as monitoring
from creditweir.plans import duckdb_sql as batch_sql
from creditweir.plans import queries as batch
from creditweir.streaming import duckdb_sql as streaming_sql
from creditweir.streaming import queries as streaming

SQL_BY_QUERY = {
    batch.analytics_daily: batch_sql.ANALYTICS_DAILY,
    batch.analytics_detail: batch_sql.ANALYTICS_DETAIL,
    batch.analytics_kpis: batch_sql.ANALYTICS_KPIS,
    batch.backfill_from_outbox: batch_sql.BACKFILL_FROM_OUTBOX,
    batch.compact_logs: batch_sql.COMPACT_LOGS,
    batch.consume_batch_with_audit: batch_sql.CONSUME_BATCH_WITH_AUDIT,
    batch.create_base_tables: batch_sql.CREATE_BASE_TABLES,
    batch.decode_push_messages: batch_sql.DECODE_PUSH_MESSAGES,
    batch.dedup_raw_events: batch_sql.DEDUP_RAW_EVENTS,
    batch.flatten_raw_events: batch_sql.FLATTEN_RAW_EVENTS,
    batch.incremental_daily_refresh: batch_sql.INCREMENTAL_DAILY_REFRESH,
    batch.ingest_raw_events: batch_sql.INGEST_RAW_EVENTS,
    batch.merge_change_feed: batch_sql.MERGE_CHANGE_FEED,
    batch.merge_raw_into_staging: batch_sql.MERGE_RAW_INTO_STAGING,
    batch.ml_online_features: batch_sql.ML_ONLINE_FEATURES,
    batch.ml_training_rows: batch_sql.ML_TRAINING_ROWS,
    batch.quarantine_rejected_messages: batch_sql.QUARANTINE_REJECTED_MESSAGES,
    batch.query_layers_in_sql: batch_sql.QUERY_LAYERS_IN_SQL,
    batch.read_date_range: batch_sql.READ_DATE_RANGE,
    batch.rebuild_staging_from_raw: batch_sql.REBUILD_STAGING_FROM_RAW,
    batch.refresh_analytics: batch_sql.REFRESH_ANALYTICS,
    batch.refresh_ml: batch_sql.REFRESH_ML,
    batch.replay_quarantine: batch_sql.REPLAY_QUARANTINE,
    batch.route_messages: batch_sql.ROUTE_MESSAGES,
    streaming.consume_continuously: streaming_sql.CONSUME_CONTINUOUSLY,
    streaming.consume_deliveries: streaming_sql.CONSUME_DELIVERIES,
    streaming.consume_with_restart: streaming_sql.CONSUME_WITH_RESTART,
    streaming.outbox_to_layers: streaming_sql.OUTBOX_TO_LAYERS,
    streaming.outbox_to_topic: streaming_sql.OUTBOX_TO_TOPIC,
    streaming.publish_webhooks: streaming_sql.PUBLISH_WEBHOOKS,
    streaming.stream_approval_scoring: streaming_sql.STREAM_APPROVAL_SCORING,
    streaming.stream_borrower_bursts: streaming_sql.STREAM_BORROWER_BURSTS,
    streaming.stream_daily_analytics: streaming_sql.STREAM_DAILY_ANALYTICS,
    streaming.stream_decision_timeouts: streaming_sql.STREAM_DECISION_TIMEOUTS,
    streaming.stream_dedup_deliveries: streaming_sql.STREAM_DEDUP_DELIVERIES,
    streaming.stream_delivery_check: streaming_sql.STREAM_DELIVERY_CHECK,
    streaming.stream_error_rate: streaming_sql.STREAM_ERROR_RATE,
    streaming.stream_late_event_upsert: streaming_sql.STREAM_LATE_EVENT_UPSERT,
    streaming.stream_online_features: streaming_sql.STREAM_ONLINE_FEATURES,
    analytics.borrower_cohorts: analytics_sql.BORROWER_COHORTS,
    analytics.borrower_history_features: analytics_sql.BORROWER_HISTORY_FEATURES,
    analytics.borrower_identity_clusters: analytics_sql.BORROWER_IDENTITY_CLUSTERS,
    analytics.borrower_latest_features: analytics_sql.BORROWER_LATEST_FEATURES,
    analytics.daily_status_snapshots: analytics_sql.DAILY_STATUS_SNAPSHOTS,
    analytics.denial_reasons: analytics_sql.DENIAL_REASONS,
    analytics.denial_risk_propagation: analytics_sql.DENIAL_RISK_PROPAGATION,
    analytics.duration_percentiles: analytics_sql.DURATION_PERCENTILES,
    analytics.evaluation_version_history: analytics_sql.EVALUATION_VERSION_HISTORY,
    analytics.issuer_approval_trend: analytics_sql.ISSUER_APPROVAL_TREND,
    analytics.kpi_rollup: analytics_sql.KPI_ROLLUP,
    analytics.label_status_agreement: analytics_sql.LABEL_STATUS_AGREEMENT,
    analytics.reapplication_after_denial: analytics_sql.REAPPLICATION_AFTER_DENIAL,
    analytics.retailer_category_kpis: analytics_sql.RETAILER_CATEGORY_KPIS,
    analytics.score_band_approval: analytics_sql.SCORE_BAND_APPROVAL,
    analytics.score_discrimination: analytics_sql.SCORE_DISCRIMINATION,
    analytics.score_drift: analytics_sql.SCORE_DRIFT,
    analytics.status_transitions: analytics_sql.STATUS_TRANSITIONS,
    analytics.store_approval_outliers: analytics_sql.STORE_APPROVAL_OUTLIERS,
    analytics.time_to_decision: analytics_sql.TIME_TO_DECISION,
    analytics.top_retailers_by_state: analytics_sql.TOP_RETAILERS_BY_STATE,
    monitoring.audit_reconciliation: monitoring_sql.AUDIT_RECONCILIATION,
    monitoring.audit_stage_latency: monitoring_sql.AUDIT_STAGE_LATENCY,
    monitoring.conflicting_versions: monitoring_sql.CONFLICTING_VERSIONS,
    monitoring.entity_trace: monitoring_sql.ENTITY_TRACE,
    monitoring.late_event_report: monitoring_sql.LATE_EVENT_REPORT,
    monitoring.outbox_reconciliation: monitoring_sql.OUTBOX_RECONCILIATION,
    monitoring.payload_field_profile: monitoring_sql.PAYLOAD_FIELD_PROFILE,
    monitoring.payload_schema_drift: monitoring_sql.PAYLOAD_SCHEMA_DRIFT,
    monitoring.processing_outages: monitoring_sql.PROCESSING_OUTAGES,
    monitoring.quarantine_daily_report: monitoring_sql.QUARANTINE_DAILY_REPORT,
    monitoring.redelivery_report: monitoring_sql.REDELIVERY_REPORT,
    monitoring.staging_quality_checks: monitoring_sql.STAGING_QUALITY_CHECKS,
    monitoring.unfinished_events: monitoring_sql.UNFINISHED_EVENTS,
}
