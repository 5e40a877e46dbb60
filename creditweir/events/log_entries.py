"""Build raw log, quarantine and audit entries from routed messages.

Each entry has a deterministic key derived from its content and is appended only if that key is not
already in the log. This makes redeliveries, reruns and replayed micro-batches idempotent.
"""

from collections.abc import Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditweir.events.routing import IS_ACCEPTED, IS_REJECTED
from creditweir.functions.temporal import earliness
from creditweir.operators.grouping import top_row_per_key
from creditweir.operators.joins import filter_new_keys
from creditweir.sources import schemas
from creditweir.sources.tables import LogTable
from creditweir.sources.warehouse import EVENT_DIGEST, TEXT_DIGEST

# Consumer stages in execution order, mapped to the audit message logged on success.
STAGE_MESSAGES = {
    "raw_insert": "evento gravado na raw",
    "staging_merge": "merge executado com sucesso",
    "analytics_refresh": "camada analítica atualizada",
    "ml_refresh": "camada ml atualizada",
}
STAGES = tuple(STAGE_MESSAGES)

_UUID_GROUPS_PATTERN = "(.{8})(.{4})(.{4})(.{4})(.{12}).*"


class Outcome(NamedTuple):
    """The result of a stage, shared by all events in a batch."""

    status: str
    stage: str
    message: str
    created_at: datetime

    @classmethod
    def success(cls, stage: str) -> "Outcome":
        """Create a SUCCESS outcome for ``stage`` with the current timestamp."""
        return cls("SUCCESS", stage, STAGE_MESSAGES[stage], datetime.now(timezone.utc))

    @classmethod
    def failure(cls, error: Exception) -> "Outcome":
        """Create an ERROR outcome from the exception message, stripping any JVM stack trace."""
        message = str(error).partition("\n\tat ")[0].strip() or type(error).__name__
        return cls("ERROR", "processing", message, datetime.now(timezone.utc))


def event_key(digest_expr: str = EVENT_DIGEST) -> str:
    """Build the deduplication key expression: headers, plus a payload digest if the id is null."""
    return (
        f"struct(event_id, entity_id, event_type, {digest_expr} AS text) AS event_key"
    )


def deduplicate_events(routed: DataFrame, **aggs: str) -> DataFrame:
    """Return the earliest delivery of each accepted event, with its ``event_key``."""
    accepted = routed.filter(IS_ACCEPTED).selectExpr(
        event_key(), *schemas.HEADERS.names, "payload", "received_at", "delivery_id"
    )
    rank_exprs = [earliness("received_at"), "~delivery_id"]
    return top_row_per_key(accepted, ["event_key"], rank_exprs, **aggs)


def get_new_raw_entries(events: DataFrame, raw: LogTable) -> DataFrame:
    """Return the deduplicated events not yet in the raw log, checking its full history."""
    new_events = filter_new_keys(
        events, raw.read_with_digest().selectExpr(event_key("digest")), "event_key"
    )
    return new_events.withColumnRenamed("received_at", "published_at")


def get_new_quarantine_entries(routed: DataFrame, quarantine: LogTable) -> DataFrame:
    """Return rejected messages not yet quarantined, deduplicated by payload and error stage."""
    rejected = routed.filter(IS_REJECTED).withColumnRenamed(
        "received_at", "quarantined_at"
    )
    entries = rejected.selectExpr(
        _build_quarantine_key_expr(TEXT_DIGEST), *schemas.QUARANTINE.names
    )
    deduplicated = top_row_per_key(
        entries, ["quarantine_key"], [earliness("quarantined_at")]
    )
    existing_keys = quarantine.read_with_digest().selectExpr(
        _build_quarantine_key_expr("digest")
    )
    return filter_new_keys(deduplicated, existing_keys, "quarantine_key")


def mark_as_failed(events: DataFrame, failure: Outcome) -> DataFrame:
    """Mark valid events as rejected after a processing failure."""
    return events.withColumns(
        {"error_stage": F.lit(failure.stage), "error_message": F.lit(failure.message)}
    )


def build_rejection_audits(routed: DataFrame) -> DataFrame:
    """Build one ERROR audit entry per distinct rejected message."""
    rejected = routed.filter(IS_REJECTED).selectExpr(
        "data_digest",
        *schemas.EVENT.names,
        "error_stage AS stage",
        "error_message AS message",
    )
    entries = rejected.distinct().selectExpr(
        "*", "'ERROR' AS status", "current_timestamp() AS created_at"
    )
    return _with_audit_id(entries, "data_digest")


def build_stage_audits(events: DataFrame, outcomes: Sequence[Outcome]) -> DataFrame:
    """Build one audit entry per deduplicated event and stage outcome."""
    outcome_structs = [
        F.struct(
            *(F.lit(value).alias(name) for name, value in outcome._asdict().items())
        )
        for outcome in outcomes
    ]
    entries = events.select(
        "event_key", "event_key.*", F.inline(F.array(*outcome_structs))
    )
    return _with_audit_id(entries, "event_key")


def get_new_audit_entries(entries: DataFrame, audit: LogTable) -> DataFrame:
    """Return the entries not yet in the audit trail."""
    return filter_new_keys(entries, audit.read(), "audit_id")


def _build_quarantine_key_expr(digest_expr: str) -> str:
    return f"struct({digest_expr} AS text, error_stage) AS quarantine_key"


def _with_audit_id(entries: DataFrame, key_column: str) -> DataFrame:
    """Add a UUID-formatted ``audit_id`` by hashing ``key_column``, status and stage."""
    digest_expr = f"sha2(to_json(struct({key_column}, status, stage)), 256)"
    audit_id_expr = (
        f"regexp_replace({digest_expr}, '{_UUID_GROUPS_PATTERN}', '$1-$2-$3-$4-$5')"
    )
    return entries.selectExpr("*", f"{audit_id_expr} AS audit_id").selectExpr(
        *schemas.AUDIT.names
    )
