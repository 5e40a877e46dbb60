"""Detect borrowers who request several evaluations in quick succession."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from creditweir.events.versions import flatten
from creditweir.functions.evaluation import HAS_DOCUMENT
from creditweir.functions.temporal import SECONDS_PER_MINUTE, to_time_bucket
from creditweir.operators.grouping import aggregate
from creditweir.operators.joins import filter_by_batch_keys
from creditweir.sources import schemas
from creditweir.sources.scratch import Scratch
from creditweir.sources.tables import (
    Layout,
    LogTable,
    SnapshotTable,
    day_partition_expr,
    distinct_days,
)
from creditweir.streaming.runner import build_foreach_batch_writer

_GAP_SECONDS = 30 * SECONDS_PER_MINUTE
_REQUEST_SCHEMA = schemas.select_fields(
    schemas.STAGING,
    "document",
    "creation_timestamp",
    "evaluation_id",
    "store_id",
    "issuer_id",
)
_BURST_SCHEMA = schemas.struct(
    document="string",
    burst_start="timestamp",
    burst_end="timestamp",
    evaluations="bigint",
    stores="bigint",
    issuers="bigint",
)
_SLOT_KEY = ["document", "slot"]


class BorrowerBursts:
    """Sessionize requests by borrower (30-minute gap) and keep sessions with multiple evaluations.

    A late request can extend a session or merge two, so all requests are retained, partitioned by
    day. Sessions affected by a micro-batch are recomputed from the partitions they span.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._requests = LogTable(
            spark,
            f"{root}/burst_requests",
            Layout(_REQUEST_SCHEMA, "creation_timestamp", ("document",)),
        )
        self._bursts = SnapshotTable(
            spark, f"{root}/bursts", Layout(_BURST_SCHEMA, "burst_start", ("document",))
        )

    def writer(self, raw_events: DataFrame) -> DataStreamWriter:
        """Return a stream writer that updates the bursts from raw events."""
        requests = flatten(raw_events, _REQUEST_SCHEMA.names, keep=()).filter(
            f"evaluation_id IS NOT NULL AND creation_timestamp IS NOT NULL AND {HAS_DOCUMENT}"
        )
        return build_foreach_batch_writer(
            requests, self._root, "bursts", self._apply, [self._bursts]
        )

    def read(self) -> DataFrame:
        """Return all bursts detected so far, including open sessions."""
        return self._bursts.read()

    def _apply(self, requests: DataFrame, _batch_id: int) -> None:
        with Scratch(self._bursts.spark) as scratch:
            new_requests = scratch.materialize(requests.distinct())
            slotted_requests, affected_slots = self._touched_sessions(
                new_requests, scratch
            )
            recomputed_bursts = aggregate(
                slotted_requests.join(affected_slots, _SLOT_KEY),
                ["document", "burst_start", "burst_end"],
                evaluations="count(DISTINCT evaluation_id)",
                stores="count(DISTINCT store_id)",
                issuers="count(DISTINCT issuer_id)",
            ).filter("evaluations > 1")

            affected_days = distinct_days(
                affected_slots,
                day_partition_expr(f"timestamp_seconds(slot * {_GAP_SECONDS})"),
            )
            existing_bursts = _with_slot(
                self._bursts.read(affected_days), "burst_start"
            )
            unchanged_bursts = existing_bursts.join(
                affected_slots, _SLOT_KEY, "left_anti"
            ).drop("slot")
            self._bursts.replace_days(
                unchanged_bursts.unionByName(recomputed_bursts), affected_days
            )
            self._requests.append(new_requests)

    def _touched_sessions(
        self, new_requests: DataFrame, scratch: Scratch
    ) -> tuple[DataFrame, DataFrame]:
        """Return the new and nearby requests with their time slots, and the affected sessions' slots.

        The scan widens until no affected session is within one slot of an unread day partition.
        """
        stored_days = set(self._requests.days())
        scanned_days = set()
        slot_radius = 1
        affected_slots = _with_slot(new_requests, "creation_timestamp")
        while True:
            scanned_days |= stored_days and stored_days & _days_around(
                affected_slots, slot_radius
            )
            existing_requests = filter_by_batch_keys(
                self._requests.read(scanned_days), new_requests, ["document"]
            )
            flagged_requests = existing_requests.selectExpr(
                "*", "false AS is_new"
            ).union(new_requests.selectExpr("*", "true"))
            slotted_requests = _with_slot(flagged_requests, "creation_timestamp")
            affected_slots = scratch.materialize(
                _slots_of_touched_sessions(slotted_requests)
            )
            if (
                scanned_days == stored_days
                or stored_days & _days_around(affected_slots, 1) <= scanned_days
            ):
                return slotted_requests, affected_slots
            slot_radius *= 16


def _days_around(slots: DataFrame, slot_radius: int) -> set[str]:
    """Return the day partitions within ``slot_radius`` slots of the given slots."""
    first_day_expr, last_day_expr = (
        f"to_date(timestamp_seconds((slot + {offset}) * {_GAP_SECONDS}))"
        for offset in (-slot_radius, slot_radius)
    )
    date_ranges = slots.selectExpr(
        f"{first_day_expr} AS first", f"{last_day_expr} AS last"
    ).distinct()
    return distinct_days(
        date_ranges.selectExpr("explode(sequence(first, last)) AS day"),
        day_partition_expr("day"),
    )


def _with_slot(df: DataFrame, timestamp_col: str) -> DataFrame:
    return df.selectExpr("*", f"{to_time_bucket(timestamp_col, _GAP_SECONDS)} AS slot")


def _slots_of_touched_sessions(requests: DataFrame) -> DataFrame:
    """Return the slots of every session that contains a new request, with the session's bounds.

    The slot length equals the session gap, so a slot never spans two sessions. The window functions
    can therefore run over a borrower's slots, whose count is bounded by the time range, instead of
    over individual requests.
    """
    borrower_window = "OVER (PARTITION BY document ORDER BY slot)"
    session_window = "OVER (PARTITION BY document, session)"
    return (
        aggregate(
            requests,
            _SLOT_KEY,
            first_at="min(creation_timestamp)",
            last_at="max(creation_timestamp)",
            is_new="any(is_new)",
        )
        .selectExpr(
            "*",
            f"first_at > lag(last_at) {borrower_window} + INTERVAL {_GAP_SECONDS} SECONDS AS opens",
        )
        .selectExpr("*", f"count_if(opens) {borrower_window} AS session")
        .selectExpr(
            *_SLOT_KEY,
            f"min(first_at) {session_window} AS burst_start",
            f"max(last_at) {session_window} AS burst_end",
            f"any(is_new) {session_window} AS touched",
        )
        .filter("touched")
        .drop("touched")
    )
