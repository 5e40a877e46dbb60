"""Reconciliation checks and entity timelines for the outbox and the three log tables."""

from pyspark.sql import DataFrame

from creditweir.functions.temporal import elapsed_ms
from creditweir.operators.grouping import aggregate
from creditweir.operators.hot_keys import apply_by_key_size
from creditweir.operators.running import (
    RunningAggregate,
    with_running,
    with_running_unsliced,
)
from creditweir.sources import schemas


def reconcile_outbox_with_logs(
    outbox: DataFrame, raw: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Classify each outbox event as ingested, duplicated, quarantined or missing."""
    log_entries = raw.selectExpr("event_id", "published_at", "true AS in_raw").union(
        quarantine.selectExpr("event_id", "NULL", "false")
    )
    event_stats = aggregate(
        log_entries,
        ["event_id"],
        in_raw="count_if(in_raw)",
        in_quarantine="count_if(NOT in_raw)",
        first_published_at="min(published_at)",
    )
    return outbox.join(event_stats, "event_id", "left").selectExpr(
        "event_id",
        "entity_id",
        """CASE WHEN in_raw = 1 THEN 'ingested' WHEN in_raw > 1 THEN 'duplicated'
            WHEN in_quarantine > 0 THEN 'quarantined' ELSE 'missing' END AS outcome""",
        "coalesce(in_raw, 0) AS raw_rows",
        "coalesce(in_quarantine, 0) AS quarantine_rows",
        "first_published_at",
        f"{elapsed_ms('event_timestamp', 'first_published_at')} AS lag_ms",
    )


def reconcile_logs_with_audit(
    raw: DataFrame, quarantine: DataFrame, audit: DataFrame
) -> DataFrame:
    """Return the (event, stage) pairs missing from either the logs or the audit trail."""
    log_audits = audit.filter(
        "status = 'ERROR' OR (status = 'SUCCESS' AND stage = 'raw_insert')"
    )
    group_keys = [*schemas.EVENT.names, "stage"]
    counts = aggregate(
        _union_log_entries(raw, quarantine, log_audits).filter("event_id IS NOT NULL"),
        group_keys,
        log_rows="count_if(log_name != 'audit')",
        audit_entries="count(DISTINCT audit_id)",
        first_seen_at="min(logged_at)",
    )
    return counts.filter("log_rows = 0 OR audit_entries = 0").selectExpr(
        *group_keys,
        "if(audit_entries = 0, 'audit_missing', 'log_missing') AS problem",
        "log_rows",
        "audit_entries",
        "first_seen_at",
    )


def timelines(
    raw: DataFrame, quarantine: DataFrame, audit: DataFrame, hot_above: int = 10_000
) -> DataFrame:
    """Number each entity's distinct log entries in order and add the time between entries."""
    order = ["logged_at", "log_name", "stage", "event_id"]
    measures = {
        "earlier_steps": RunningAggregate("sum", "1"),
        "previous_at": RunningAggregate("max", "logged_at"),
    }

    def transform_regular_keys(rows: DataFrame) -> DataFrame:
        deduplicated = rows.repartition("entity_id").distinct()
        return with_running_unsliced(deduplicated, ["entity_id"], order, **measures)

    def transform_hot_keys(rows: DataFrame) -> DataFrame:
        # A batch's audit entries share one timestamp, so time slices would not split a hot key.
        return with_running(rows.distinct(), ["entity_id"], order, **measures)

    entries = _union_log_entries(raw, quarantine, audit).filter("entity_id IS NOT NULL")
    steps = apply_by_key_size(
        entries.select("entity_id", *order),
        "entity_id",
        hot_above,
        transform_regular_keys,
        transform_hot_keys,
    )
    return steps.selectExpr(
        "entity_id",
        "earlier_steps + 1 AS step_no",
        *order,
        f"{elapsed_ms('previous_at', 'logged_at')} AS gap_ms",
    )


def _union_log_entries(
    raw: DataFrame, quarantine: DataFrame, audit: DataFrame
) -> DataFrame:
    """Union the raw, quarantine and audit logs under a common schema."""

    def normalize_log(
        log: DataFrame,
        log_name: str,
        stage_expr: str,
        time_column: str,
        audit_id_expr: str,
    ) -> DataFrame:
        return log.selectExpr(
            *schemas.EVENT.names,
            f"'{log_name}' AS log_name",
            f"{stage_expr} AS stage",
            f"{time_column} AS logged_at",
            f"string({audit_id_expr}) AS audit_id",
        )

    return (
        normalize_log(raw, "raw", "'raw_insert'", "published_at", "NULL")
        .union(
            normalize_log(
                quarantine, "quarantine", "error_stage", "quarantined_at", "NULL"
            )
        )
        .union(normalize_log(audit, "audit", "stage", "created_at", "audit_id"))
    )
