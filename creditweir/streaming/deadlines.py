"""Streaming timeout detection for undecided evaluations and undelivered events.

Stream time is the maximum ``published_at`` seen so far. It is committed together with the rows
it applies to.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from creditweir.analytics.lifecycle import (
    STATUS_FIELDS,
    STATUS_EVENT_FILTER,
    get_open_and_decision_times,
)
from creditweir.events.versions import flatten
from creditweir.functions.evaluation import PENDING
from creditweir.operators.grouping import aggregate
from creditweir.operators.incremental import refresh_incrementally
from creditweir.operators.joins import lookup_join, filter_by_batch_keys
from creditweir.operators.merge import MergeRule, merge_into
from creditweir.sources import schemas
from creditweir.sources.scratch import Scratch
from creditweir.sources.tables import Layout, LogTable, SnapshotTable
from creditweir.streaming.runner import build_foreach_batch_writer

_DECISION_TIMEOUT = "INTERVAL 24 HOURS"
_DELIVERY_TIMEOUT = "INTERVAL 10 MINUTES"

_DECISION_STATE_SCHEMA = schemas.struct(
    evaluation_id="string",
    opened_at="timestamp",
    due_at="timestamp",
    decided_at="timestamp",
)
_DECISION_STATE_MERGE_RULE = MergeRule(
    "evaluation_id",
    "NOT (new.opened_at = old.opened_at AND new.decided_at <=> old.decided_at)",
)
_DELIVERY_MATCH_SCHEMA = schemas.struct(
    event_id="string", due_at="timestamp", first_published_at="timestamp"
)
_DELIVERY_MATCH_LAYOUT = Layout(
    schemas.struct(_DELIVERY_MATCH_SCHEMA, filed_at="timestamp"),
    "filed_at",
    ("event_id",),
)
_DELIVERY_MATCH_MERGE_RULE = MergeRule(
    "event_id",
    "NOT (new.due_at <=> old.due_at AND new.first_published_at <=> old.first_published_at)",
)


class DecisionTimeouts:
    """Alerts for evaluations that were not decided within 24 hours of becoming pending.

    A late event can move the open time earlier, or supply an on-time decision that retracts the
    alert. Each affected evaluation is therefore recomputed from its pending and decided status
    events. State is partitioned by due date, so advancing stream time scans only the elapsed days.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        status_layout = Layout(schemas.select_fields(schemas.STAGING, *STATUS_FIELDS))
        self._marks = LogTable(spark, f"{root}/decision_marks", status_layout)
        self._waits = SnapshotTable(
            spark, f"{root}/decision_waits", Layout(_DECISION_STATE_SCHEMA, "due_at")
        )
        self._alerts = SnapshotTable(
            spark, f"{root}/decision_alerts", Layout(_DECISION_STATE_SCHEMA, "due_at")
        )

    def writer(self, raw_events: DataFrame) -> DataStreamWriter:
        """Return a stream writer that updates the timeout alerts from raw events."""
        versions = flatten(raw_events, STATUS_FIELDS)
        tables = [self._waits, self._alerts]
        return build_foreach_batch_writer(
            versions, self._root, "decision_alerts", self._apply, tables
        )

    def read(self) -> DataFrame:
        """Return the alerts that have not been retracted."""
        return self._alerts.read()

    def _apply(self, versions: DataFrame, _batch_id: int) -> None:
        with Scratch(self._waits.spark) as scratch:
            versions = scratch.materialize(versions)
            new_events = versions.filter(STATUS_EVENT_FILTER).drop("published_at")
            existing_events = filter_by_batch_keys(
                self._marks.read(), new_events, ["evaluation_id"]
            )
            decision_times = scratch.materialize(
                get_open_and_decision_times(existing_events.unionByName(new_events))
            )
            updates = decision_times.selectExpr(
                "*", f"opened_at + {_DECISION_TIMEOUT} AS due_at"
            )
            merge_into(self._waits, updates, _DECISION_STATE_MERGE_RULE)
            self._marks.append(_prune_status_events(new_events, decision_times))
            self._raise_alerts(
                _compute_next_stream_time(self._alerts, versions, "published_at")
            )

    def _raise_alerts(self, stream_time: int | None) -> None:
        previous_time = _get_stream_time(self._alerts)
        elapsed_days = [
            day
            for day in self._waits.days()
            if _format_partition_date(previous_time)
            <= day
            <= _format_partition_date(stream_time)
        ]
        timeout_condition = f"due_at < {_instant(stream_time)} AND (decided_at IS NULL OR decided_at > due_at)"
        refresh_incrementally(
            self._alerts,
            self._waits,
            lambda df: df.filter(timeout_condition),
            also_days=elapsed_days if stream_time != previous_time else (),
            stream_time=stream_time,
        )


class DeliveryCheck:
    """Track whether each outbox event reached the raw log within ten minutes.

    A stream-stream outer join requires watermarks, but either stream can lag arbitrarily here.
    Instead, both streams upsert into one row per event ID, which holds whichever side arrives first.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._matches = SnapshotTable(
            spark, f"{root}/delivery_matches", _DELIVERY_MATCH_LAYOUT
        )

    def writer(
        self, outbox_events: DataFrame, raw_events: DataFrame
    ) -> DataStreamWriter:
        """Return a stream writer that matches outbox events to raw events by event ID."""
        sent = outbox_events.selectExpr(
            "event_id", f"event_timestamp + {_DELIVERY_TIMEOUT} AS due_at"
        )
        received = raw_events.select("event_id", "published_at")
        events = sent.unionByName(received, allowMissingColumns=True)
        return build_foreach_batch_writer(
            events, self._root, "delivery_matches", self._apply, [self._matches]
        )

    def read(self) -> DataFrame:
        """Return the delivery state of every outbox event that has a timestamp."""
        sent = self._matches.read().filter("due_at IS NOT NULL")
        return sent.selectExpr(
            *_DELIVERY_MATCH_SCHEMA.names,
            f"""CASE WHEN first_published_at <= due_at THEN 'on_time'
                WHEN first_published_at > due_at THEN 'late'
                WHEN {_instant(_get_stream_time(self._matches))} > due_at THEN 'overdue'
                ELSE 'waiting' END AS delivery_state""",
        )

    def _apply(self, events: DataFrame, _batch_id: int) -> None:
        with Scratch(self._matches.spark) as scratch:
            events = scratch.materialize(events)
            stream_time = _compute_next_stream_time(
                self._matches, events, "published_at"
            )
            new_events = events.filter("event_id IS NOT NULL").toDF(
                *_DELIVERY_MATCH_SCHEMA.names
            )
            existing_matches = filter_by_batch_keys(
                self._matches.read().drop("filed_at"), new_events, ["event_id"]
            )
            min_aggs = {
                name: f"min({name})" for name in ("due_at", "first_published_at")
            }
            merged_matches = aggregate(
                existing_matches.union(new_events), ["event_id"], **min_aggs
            )
            updates = merged_matches.selectExpr(
                "*", "coalesce(due_at, first_published_at) AS filed_at"
            )
            merge_into(
                self._matches,
                updates,
                _DELIVERY_MATCH_MERGE_RULE,
                stream_time=stream_time,
            )


def _prune_status_events(
    status_events: DataFrame, decision_times: DataFrame
) -> DataFrame:
    """Drop status events later than the evaluation's corresponding open or decision time.

    These times can only move earlier, so later events never affect the result. Pruning them keeps
    the state bounded for an evaluation that is updated indefinitely.
    """
    cutoff_expr = f"if({PENDING}, opened_at, decided_at)"
    relevant_events = lookup_join(
        status_events, decision_times, ["evaluation_id"], "left"
    ).filter(f"{cutoff_expr} IS NULL OR update_timestamp <= {cutoff_expr}")
    return relevant_events.select(*STATUS_FIELDS).distinct()


def _get_stream_time(table: SnapshotTable) -> int | None:
    """Return the table's last committed stream time, in microseconds since the epoch."""
    return table.version().notes.get("stream_time")


def _compute_next_stream_time(
    table: SnapshotTable, batch_df: DataFrame, timestamp_col: str
) -> int | None:
    max_time_expr = (
        f"greatest(max({timestamp_col}), {_instant(_get_stream_time(table))})"
    )
    return batch_df.selectExpr(f"unix_micros({max_time_expr})").first()[0]


def _instant(micros: int | None) -> str:
    return "timestamp(NULL)" if micros is None else f"timestamp_micros({micros})"


def _format_partition_date(micros: int | None) -> str:
    """Format epoch microseconds as a partition date. ``None`` maps to "", which sorts first."""
    return (
        "" if micros is None else str(date(1970, 1, 1) + timedelta(microseconds=micros))
    )
