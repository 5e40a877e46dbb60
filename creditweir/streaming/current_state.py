"""Streaming upserts that keep one row per evaluation and handle late and out-of-order events.

The target table serves as the state store. Each micro-batch is deduplicated to the latest version
per evaluation and compared with the table's key columns. Only affected day partitions are rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from creditweir.events.versions import (
    ALL_FIELDS,
    VERSION_COLUMNS,
    VERSION_KEY_COLUMNS,
    get_latest_raw_versions,
    build_latest_version_rule,
)
from creditweir.functions.temporal import earliness
from creditweir.operators.bloom import apply_bloom_filter
from creditweir.operators.grouping import top_row_per_key
from creditweir.operators.incremental import refresh_incrementally
from creditweir.operators.merge import merge_into
from creditweir.plans.layers import DAILY_INPUTS, daily_rows, feature_select_exprs
from creditweir.sources import schemas, warehouse
from creditweir.sources.scratch import Scratch
from creditweir.sources.tables import (
    Layout,
    SnapshotTable,
    day_partition_expr,
    distinct_days,
)
from creditweir.streaming.runner import (
    is_batch_committed,
    build_foreach_batch_writer,
    select_payloads,
)

# Break ties between equal versions by earliest publish time, regardless of read order.
NEWEST_THEN_FIRST_PUBLISHED = build_latest_version_rule(earliness("{row}.published_at"))
# Columns a table must store, in addition to update_timestamp, to support this merge rule.
TIE_BREAKER_SCHEMA = schemas.struct(source_timestamp="bigint", published_at="timestamp")


class EvaluationState:
    """The latest full record of each evaluation, with its origin and event count."""

    _LAYOUT = Layout(
        schemas.struct(
            schemas.select_fields(schemas.STAGING, *ALL_FIELDS),
            origin="string",
            known_since="timestamp",
            arrivals="bigint",
        ),
        warehouse.STAGING.partition_by,
        warehouse.STAGING.cluster_by,
    )

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._table = SnapshotTable(spark, f"{root}/evaluation_state", self._LAYOUT)

    def seed(self, staging: DataFrame) -> None:
        """Initialize the state from the staged rows, unless it already exists.

        Duplicate rows for an evaluation ID remain until its first event arrives.
        """
        initial_state = staging.selectExpr(
            "*", "'stored' AS origin", "ingested_at AS known_since", "0L AS arrivals"
        )
        self._table.seed(initial_state)

    def writer(self, raw_events: DataFrame) -> DataStreamWriter:
        """Return a stream writer that upserts raw events into the state table."""
        return build_foreach_batch_writer(
            select_payloads(raw_events),
            self._root,
            "evaluation_state",
            self._apply,
            [self._table],
        )

    def read(self) -> DataFrame:
        """Return the current state."""
        return self._table.read()

    def _apply(self, raw_events: DataFrame, batch_id: int) -> None:
        table = self._table
        if is_batch_committed(table, batch_id):
            return
        latest_versions = get_latest_raw_versions(
            raw_events, ALL_FIELDS, arrivals="count(*)"
        ).selectExpr(
            "* EXCEPT (published_at)",
            "'stream' AS origin",
            "published_at AS known_since",
        )
        with Scratch(table.spark) as scratch:
            updates = scratch.materialize(latest_versions)
            updated_ids = updates.select("evaluation_id")

            def get_merge_candidates(target: DataFrame) -> DataFrame:
                return target.join(
                    updated_ids, "evaluation_id", "left_semi"
                ).unionByName(updates)

            probable_matches = apply_bloom_filter(
                table.read(), updated_ids, ["evaluation_id"]
            )
            affected_days = distinct_days(
                get_merge_candidates(probable_matches),
                day_partition_expr("update_timestamp"),
            )
            existing_rows = table.read(affected_days)
            rank_exprs = [
                *VERSION_COLUMNS,
                "origin = 'stored'",
                earliness("known_since"),
            ]
            merged_rows = top_row_per_key(
                get_merge_candidates(existing_rows),
                ["evaluation_id"],
                rank_exprs,
                total="sum(arrivals)",
            ).selectExpr("* EXCEPT (arrivals, total)", "total AS arrivals")
            unchanged_rows = existing_rows.join(
                updated_ids, "evaluation_id", "left_anti"
            )
            table.replace_days(
                unchanged_rows.unionByName(merged_rows),
                affected_days,
                batch_id=batch_id,
            )


class OnlineFeatures:
    """The online feature table for inference, updated directly from the event stream."""

    _LAYOUT = Layout(
        schemas.struct(schemas.ONLINE, TIE_BREAKER_SCHEMA),
        warehouse.ONLINE.partition_by,
        warehouse.ONLINE.cluster_by,
    )
    _FIELDS = [name for name in schemas.ONLINE.names if name in ALL_FIELDS]

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._table = SnapshotTable(spark, f"{root}/live_online", self._LAYOUT)

    def writer(self, raw_events: DataFrame) -> DataStreamWriter:
        """Return a stream writer that upserts features computed from raw events."""
        return build_foreach_batch_writer(
            select_payloads(raw_events),
            self._root,
            "live_online",
            self._apply,
            [self._table],
        )

    def read(self) -> DataFrame:
        """Return the features to serve, without the tie-breaker columns."""
        return self._table.read().drop(*TIE_BREAKER_SCHEMA.names)

    def _apply(self, raw_events: DataFrame, _batch_id: int) -> None:
        latest_versions = get_latest_raw_versions(raw_events, self._FIELDS)
        features = latest_versions.selectExpr(
            *feature_select_exprs(self._LAYOUT.schema.names)
        )
        merge_into(self._table, features, NEWEST_THEN_FIRST_PUBLISHED)


class DailyAnalytics:
    """The daily aggregate table, refreshed incrementally from the event stream.

    A windowed count would be incorrect because an update removes an evaluation from its previous
    day and group. Instead, each evaluation's contribution is stored, and both its previous and new
    days are re-aggregated.
    """

    _CONTRIBUTIONS = Layout(
        schemas.struct(
            schemas.select_fields(schemas.STAGING, *VERSION_KEY_COLUMNS, *DAILY_INPUTS),
            published_at="timestamp",
        ),
        "update_timestamp",
    )

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._evaluations = SnapshotTable(
            spark, f"{root}/live_daily_inputs", self._CONTRIBUTIONS
        )
        self._daily = SnapshotTable(spark, f"{root}/live_daily", warehouse.DAILY)

    def writer(self, raw_events: DataFrame) -> DataStreamWriter:
        """Return a stream writer that updates the daily aggregates from raw events."""
        tables = [self._evaluations, self._daily]
        return build_foreach_batch_writer(
            select_payloads(raw_events), self._root, "live_daily", self._apply, tables
        )

    def read(self) -> DataFrame:
        """Return the current daily aggregates."""
        return self._daily.read()

    def _apply(self, raw_events: DataFrame, _batch_id: int) -> None:
        merge_into(
            self._evaluations,
            get_latest_raw_versions(raw_events, DAILY_INPUTS),
            NEWEST_THEN_FIRST_PUBLISHED,
        )
        refresh_incrementally(
            self._daily, self._evaluations, daily_rows, "reference_date"
        )
