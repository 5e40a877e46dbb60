"""Entry points for the monitoring reports. Each reads its input tables from ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from creditweir.monitoring import (
    arrivals,
    audit_trail,
    payloads,
    quality,
    reconciliation,
)
from creditweir.sources.inputs import read_table, read_table_for_parsing


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and out-of-order events per day."""
    return arrivals.summarize_late_events(
        read_table_for_parsing(spark, data_dir, "raw_events")
    )


def approx_ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag from event time to the raw log, per day and overall."""
    return arrivals.estimate_lag_quantiles(read_table(spark, data_dir, "raw_events"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the evaluations, borrowers and stores that are hot keys in the raw log."""
    return arrivals.find_hot_keys(read_table_for_parsing(spark, data_dir, "raw_events"))


def outbox_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each outbox event as ingested, duplicated, quarantined or missing."""
    return reconciliation.reconcile_outbox_with_logs(
        read_table(spark, data_dir, "outbox_events"),
        read_table(spark, data_dir, "raw_events"),
        read_table(spark, data_dir, "quarantined_events"),
    )


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw or quarantined events with no matching audit entry, and vice versa."""
    return reconciliation.reconcile_logs_with_audit(
        read_table(spark, data_dir, "raw_events"),
        read_table(spark, data_dir, "quarantined_events"),
        read_table(spark, data_dir, "audit_log"),
    )


def entity_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an ordered timeline for each evaluation from the raw, quarantine and audit logs."""
    return reconciliation.timelines(
        read_table(spark, data_dir, "raw_events"),
        read_table(spark, data_dir, "quarantined_events"),
        read_table(spark, data_dir, "audit_log"),
    )


def unfinished_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events that did not complete all four stages, with the first missing stage of each."""
    return audit_trail.find_unfinished_events(read_table(spark, data_dir, "audit_log"))


def audit_stage_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily latency of the merge stage and each refresh stage."""
    return audit_trail.compute_stage_latency(read_table(spark, data_dir, "audit_log"))


def processing_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which the consumer failed at least as often as it succeeded."""
    return audit_trail.detect_outages(read_table(spark, data_dir, "audit_log"))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that were absent, null or failed to cast, per day and staging column."""
    return payloads.profile_fields(
        read_table_for_parsing(spark, data_dir, "raw_events")
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path and type that producers send, and when each first appeared."""
    return payloads.discover_json_paths(
        read_table_for_parsing(spark, data_dir, "raw_events")
    )


def quarantine_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarantined rows by day, stage and error pattern, with their daily traffic share."""
    return quality.summarize_quarantine(
        read_table(spark, data_dir, "quarantined_events"),
        read_table(spark, data_dir, "raw_events"),
    )


def staging_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows that fail uniqueness, completeness, format or consistency checks."""
    return quality.run_staging_checks(read_table(spark, data_dir, "staged_evaluations"))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic's redelivery rate and delivery latency per day."""
    return arrivals.summarize_deliveries(read_table(spark, data_dir, "push_deliveries"))


def conflicting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that share an evaluation version key but have conflicting values."""
    return quality.find_version_conflicts(
        read_table_for_parsing(spark, data_dir, "raw_events")
    )
