"""Consumer health reports from the audit log: unfinished events, stage latency and outages."""

from itertools import pairwise

from pyspark.sql import DataFrame

from creditweir.events.log_entries import STAGES
from creditweir.functions.temporal import SECONDS_PER_MINUTE, elapsed_ms, to_time_bucket
from creditweir.operators.distributions import describe_integers
from creditweir.operators.grouping import aggregate, alias_expressions
from creditweir.operators.joins import lookup_join
from creditweir.sources import schemas
from creditweir.sources.scratch import materialize

_FAILURE = "status = 'ERROR' AND stage = 'processing'"
_REJECTION = "status = 'ERROR' AND stage IN ('json_parse', 'validation')"
_COMPLETION = f"status = 'SUCCESS' AND stage = '{STAGES[-1]}'"
_FINISH_TIMES = {
    stage: f"min(created_at) FILTER (WHERE status = 'SUCCESS' AND stage = '{stage}')"
    for stage in STAGES
}
_OUTAGE_SLOT_SECONDS = 10 * SECONDS_PER_MINUTE


def find_unfinished_events(audit: DataFrame) -> DataFrame:
    """Return events with an incomplete stage. Rejected messages are terminal and excluded."""
    event_keys = schemas.EVENT.names
    entries = audit.filter("event_id IS NOT NULL")
    progress = aggregate(
        entries,
        event_keys,
        rejected=f"any({_REJECTION})",
        last_seen_at="max(created_at)",
        **_FINISH_TIMES,
    )
    when_clauses = " ".join(f"WHEN {stage} IS NULL THEN '{stage}'" for stage in STAGES)
    unfinished = progress.selectExpr(
        "*", f"CASE {when_clauses} END AS first_missing_stage"
    ).filter("first_missing_stage IS NOT NULL AND NOT rejected")
    failures = aggregate(
        entries.filter(_FAILURE),
        event_keys,
        failures="count(DISTINCT audit_id)",
        last_error="max_by(message, struct(created_at, audit_id))",
    )
    return lookup_join(unfinished, failures, event_keys, "left").selectExpr(
        *event_keys,
        "first_missing_stage",
        " + ".join(f"bigint({stage} IS NOT NULL)" for stage in STAGES)
        + " AS stages_done",
        "coalesce(failures, 0) AS failures",
        "last_error",
        "last_seen_at",
    )


def compute_stage_latency(audit: DataFrame) -> DataFrame:
    """Compute daily stage latency: the time between first successes of consecutive stages."""
    finish_times = aggregate(
        audit.filter("event_id IS NOT NULL AND status = 'SUCCESS'"),
        schemas.EVENT.names,
        **_FINISH_TIMES,
    )
    stack_args = ", ".join(
        f"'{stage}', {prev_stage}, {stage}" for prev_stage, stage in pairwise(STAGES)
    )
    intervals = (
        finish_times.selectExpr(
            f"stack({len(STAGES) - 1}, {stack_args}) AS (stage, began, finished)"
        )
        .filter("finished >= began")
        .selectExpr("*", "to_date(finished) AS finish_date")
    )
    group_keys = ["finish_date", "stage"]
    return describe_integers(
        intervals, group_keys, elapsed_ms("began", "finished"), (50, 95)
    ).selectExpr(
        *group_keys,
        *alias_expressions(event_count="row_count", avg_ms="mean"),
        *alias_expressions(p50_ms="p50", p95_ms="p95", max_ms="maximum"),
    )


def detect_outages(audit: DataFrame) -> DataFrame:
    """Find runs of consecutive ten-minute slots with failures > 0 and failures >= completions."""
    count_aggs = {"failures": "sum(failures)", "completions": "sum(completions)"}
    entries = audit.filter(f"({_FAILURE}) OR ({_COMPLETION})").selectExpr(
        "audit_id",
        f"{to_time_bucket('created_at', _OUTAGE_SLOT_SECONDS)} AS slot",
        f"if({_FAILURE}, entity_id, NULL) AS entity_hit",
        f"int({_FAILURE}) AS failures",
        f"int({_COMPLETION}) AS completions",
    )
    slot_entity_counts = materialize(
        aggregate(entries.distinct(), ["slot", "entity_hit"], **count_aggs)
    )
    # Gaps and islands: slot - row_number() is constant across consecutive slots. The unpartitioned
    # window is safe because a year has at most 52,704 slots.
    outage_slots = (
        aggregate(slot_entity_counts, ["slot"], **count_aggs)
        .filter("failures >= completions")
        .selectExpr("slot", "slot - row_number() OVER (ORDER BY slot) AS outage")
    )
    return aggregate(
        lookup_join(slot_entity_counts, outage_slots, ["slot"]),
        ["outage"],
        outage_start=f"timestamp_seconds(min(slot) * {_OUTAGE_SLOT_SECONDS})",
        outage_end=f"timestamp_seconds((max(slot) + 1) * {_OUTAGE_SLOT_SECONDS})",
        **count_aggs,
        entities_hit="count(DISTINCT entity_hit)",
    ).drop("outage")
