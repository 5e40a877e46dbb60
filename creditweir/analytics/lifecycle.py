"""Evaluation lifecycle reports, built from the versions in the raw event log."""

from pyspark.sql import DataFrame

from creditweir.events.versions import (
    HAS_ID_AND_TIMESTAMP,
    VERSION_COLUMNS,
    VERSION_KEY_COLUMNS,
    flatten,
)
from creditweir.functions.evaluation import IS_DECIDED, PENDING
from creditweir.functions.temporal import earliness, elapsed_ms
from creditweir.operators.distributions import describe_integers
from creditweir.operators.grouping import aggregate, top_row_per_key, alias_expressions
from creditweir.operators.joins import lookup_join
from creditweir.operators.running import RunningAggregate, running_aggregates_over_time
from creditweir.sources.scratch import materialize

STATUS_FIELDS = ("evaluation_id", "update_timestamp", "status")
STATUS_EVENT_FILTER = f"{HAS_ID_AND_TIMESTAMP} AND ({PENDING} OR {IS_DECIDED})"


def build_version_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 evaluation history with contiguous, non-overlapping intervals."""
    tracked_fields = [
        "issuer_id",
        "status",
        "bvs_score",
        "conventional_score",
        "decision_approved",
    ]
    versions = _with_next_version(
        raw, tracked_fields, earlier_versions=RunningAggregate("sum", "1")
    )
    return versions.selectExpr(
        "evaluation_id",
        "earlier_versions + 1 AS version_no",
        "update_timestamp AS valid_from",
        "successor.update_timestamp AS valid_to",
        "successor IS NULL AS is_current",
        *tracked_fields,
    )


def compute_status_transitions(raw: DataFrame) -> DataFrame:
    """Compute the count and average duration of each status transition per issuer."""
    transitions = _with_next_version(raw, ["issuer_id", "status"]).filter(
        "successor IS NOT NULL AND NOT status <=> successor.status"
    )
    return aggregate(
        transitions,
        alias_expressions(
            issuer_id="successor.issuer_id",
            from_status="status",
            to_status="successor.status",
        ),
        transitions="count(*)",
        evaluations="count(DISTINCT evaluation_id)",
        avg_wait_ms=f"avg({elapsed_ms('update_timestamp', 'successor.update_timestamp')})",
    )


def _with_next_version(
    raw: DataFrame, fields: list[str], **measures: RunningAggregate
) -> DataFrame:
    """Deduplicate by evaluation and update time, and add the next version as ``successor``."""

    def deduplicate_versions(versions: DataFrame) -> DataFrame:
        order_by = ["source_timestamp", earliness("published_at")]
        return top_row_per_key(
            versions, ["evaluation_id", "update_timestamp"], order_by
        )

    return running_aggregates_over_time(
        materialize(
            flatten(raw, [*VERSION_KEY_COLUMNS, *fields]).filter(HAS_ID_AND_TIMESTAMP)
        ),
        "evaluation_id",
        "update_timestamp",
        deduplicate_versions,
        successor=RunningAggregate(
            "min", f"struct(update_timestamp, {', '.join(fields)})", "after"
        ),
        **measures,
    )


def get_open_and_decision_times(status_events: DataFrame) -> DataFrame:
    """Return each evaluation's first pending time and the first decision time at or after it."""
    open_times = aggregate(
        status_events.filter(PENDING),
        ["evaluation_id"],
        opened_at="min(update_timestamp)",
    )
    decision_filter = f"{IS_DECIDED} AND update_timestamp >= opened_at"
    return aggregate(
        lookup_join(status_events, open_times, ["evaluation_id"]),
        ["evaluation_id", "opened_at"],
        decided_at=f"min(update_timestamp) FILTER (WHERE {decision_filter})",
    )


def compute_time_to_decision(raw: DataFrame) -> DataFrame:
    """Compute opened and decided counts and time-to-decision percentiles by open date."""
    status_events = materialize(
        flatten(raw, STATUS_FIELDS, keep=()).filter(STATUS_EVENT_FILTER)
    )
    decision_times = get_open_and_decision_times(status_events).selectExpr(
        "*", "to_date(opened_at) AS opened_date"
    )
    wait_stats = describe_integers(
        decision_times, ["opened_date"], elapsed_ms("opened_at", "decided_at"), (50, 95)
    )
    return wait_stats.selectExpr(
        "opened_date",
        *alias_expressions(opened="row_count", decided="value_count"),
        *alias_expressions(p50_wait_ms="p50", p95_wait_ms="p95", max_wait_ms="maximum"),
    )


def build_daily_snapshots(raw: DataFrame) -> DataFrame:
    """Count evaluations per issuer and status as known at the end of each day in the log.

    Each state change emits -1 for the old group and +1 for the new one. Snapshots are the running
    sum of those deltas, which avoids a replay per day. Windows run over days, never over events.
    """
    group_by = "issuer_id, status"
    state_struct = (
        f"struct({', '.join(VERSION_COLUMNS)}, {earliness('published_at')}, {group_by})"
    )
    latest_per_day = aggregate(
        flatten(raw, [*VERSION_KEY_COLUMNS, "issuer_id", "status"]).filter(
            "evaluation_id IS NOT NULL"
        ),
        ["evaluation_id", "to_date(published_at) AS day"],
        offered=f"max({state_struct})",
    )
    previous_state = """max(offered) OVER (PARTITION BY evaluation_id ORDER BY day
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    deltas = (
        latest_per_day.selectExpr("*", f"{previous_state} AS held")
        .filter("held IS NULL OR offered > held")
        .selectExpr("day", "stack(2, offered, 1, held, -1) AS (state, change)")
        .filter("state IS NOT NULL")
        .selectExpr("day", "state.issuer_id", "state.status", "change")
    )
    daily_window = f"OVER (PARTITION BY {group_by} ORDER BY day)"
    return (
        aggregate(deltas, ["issuer_id", "status", "day"], change="sum(change)")
        .withColumn("last_day", raw.selectExpr("to_date(max(published_at))").scalar())
        .selectExpr(
            "*",
            f"sum(change) {daily_window} AS evaluations",
            f"coalesce(lead(day) {daily_window} - 1, last_day) AS unchanged_until",
        )
        .filter("evaluations > 0")
        .selectExpr(
            "explode(sequence(day, unchanged_until)) AS snapshot_date",
            "issuer_id",
            "status",
            "evaluations",
        )
    )
