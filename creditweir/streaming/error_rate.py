"""Count rejections and failures in sliding windows over the audit stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from creditweir.operators.grouping import aggregate
from creditweir.operators.joins import filter_new_keys
from creditweir.sources import schemas
from creditweir.sources.scratch import Scratch
from creditweir.sources.tables import (
    Layout,
    LogTable,
    SnapshotTable,
    day_partition_expr,
    distinct_days,
)
from creditweir.streaming.runner import is_batch_committed, build_foreach_batch_writer

_WINDOW = "window(created_at, '1 hour', '15 minutes')"
# Maps each counter to the (status, stage) of the audit entries it counts.
_COUNTERS = {
    "accepted": ("SUCCESS", "raw_insert"),
    "parse_errors": ("ERROR", "json_parse"),
    "validation_errors": ("ERROR", "validation"),
    "processing_errors": ("ERROR", "processing"),
}
_WINDOW_BOUNDS_SCHEMA = schemas.struct(window_start="timestamp", window_end="timestamp")
_WINDOW_COUNTS_LAYOUT = Layout(
    schemas.struct(_WINDOW_BOUNDS_SCHEMA, **dict.fromkeys(_COUNTERS, "bigint"))
)
_COUNTED_IDS_LAYOUT = Layout(
    schemas.select_fields(schemas.AUDIT, "audit_id", "created_at"), "created_at"
)


class ErrorRate:
    """Audit counts in one-hour windows that slide every 15 minutes, deduplicated by audit ID.

    Duplicate entries share a timestamp, so counted IDs are partitioned by day and each
    micro-batch is checked only against the partitions for its own dates.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._counted = LogTable(
            spark, f"{root}/error_rate_entries", _COUNTED_IDS_LAYOUT
        )
        self._windows = SnapshotTable(
            spark, f"{root}/error_rate_windows", _WINDOW_COUNTS_LAYOUT
        )

    def writer(self, audit_log: DataFrame) -> DataStreamWriter:
        """Return a stream writer that updates the window counts from audit entries."""
        when_clauses = " ".join(
            f"WHEN status = '{status}' AND stage = '{stage}' THEN '{name}'"
            for name, (status, stage) in _COUNTERS.items()
        )
        entries = audit_log.selectExpr(
            "audit_id", "created_at", f"CASE {when_clauses} END AS counter"
        )
        matched_entries = entries.filter("counter IS NOT NULL")
        return build_foreach_batch_writer(
            matched_entries, self._root, "error_rate", self._apply, [self._windows]
        )

    def read(self) -> DataFrame:
        """Return the counts and error rate of every non-empty window, including open windows."""
        total_errors_expr = "parse_errors + validation_errors + processing_errors"
        return self._windows.read().selectExpr(
            "*",
            f"({total_errors_expr}) / (accepted + {total_errors_expr}) AS error_rate",
        )

    def _apply(self, entries: DataFrame, batch_id: int) -> None:
        with Scratch(self._windows.spark) as scratch:
            distinct_entries = scratch.materialize(entries.distinct())
            counted_ids = self._counted.read(
                distinct_days(distinct_entries, day_partition_expr("created_at"))
            )
            new_entries = filter_new_keys(distinct_entries, counted_ids, "audit_id")
            # Commit the counts first: once the IDs are stored, a retry finds no new entries.
            if not is_batch_committed(self._windows, batch_id):
                self._windows.replace(self._with_added(new_entries), batch_id=batch_id)
            self._counted.append(new_entries)

    def _with_added(self, entries: DataFrame) -> DataFrame:
        increments = entries.selectExpr(f"{_WINDOW} AS span", "counter").selectExpr(
            "span.start AS window_start",
            "span.end AS window_end",
            *(f"bigint(counter = '{name}') AS {name}" for name in _COUNTERS),
        )
        return aggregate(
            self._windows.read().unionByName(increments),
            _WINDOW_BOUNDS_SCHEMA.names,
            **{name: f"sum({name})" for name in _COUNTERS},
        )
