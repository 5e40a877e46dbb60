"""Process a batch of incoming events through all ten warehouse tables."""

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from creditweir.events import log_entries
from creditweir.events.log_entries import STAGES, Outcome
from creditweir.events.routing import IS_ACCEPTED, route
from creditweir.events.versions import (
    ALL_FIELDS,
    VERSION_COLUMNS,
    to_staging_rows,
    build_latest_version_rule,
)
from creditweir.functions.temporal import earliness
from creditweir.operators.grouping import top_row_per_key
from creditweir.operators.merge import MergeRule, deduplicate_by_key, merge_into
from creditweir.plans.layers import update_analytics, update_derived, update_ml
from creditweir.plans.staging import build_staging_from_raw
from creditweir.session import run_concurrently
from creditweir.sources import schemas
from creditweir.sources.scratch import Scratch
from creditweir.sources.tables import SnapshotTable
from creditweir.sources.warehouse import STAGING, Warehouse

logger = logging.getLogger(__name__)

# The precedence column is hidden from staging readers. It breaks ties between equal versions from
# different batches. Rows loaded by other jobs lack it and are never replaced by an equal version.
_RANKED_STAGING = replace(
    STAGING, schema=schemas.struct(STAGING.schema, precedence="bigint")
)
_HIGHEST_PRECEDENCE = 2**63 - 1
_MERGE_RULE = build_latest_version_rule(
    f"coalesce({{row}}.precedence, {_HIGHEST_PRECEDENCE})"
)
_STORED_RANK = [
    *VERSION_COLUMNS,
    f"coalesce(precedence, {_HIGHEST_PRECEDENCE})",
    earliness("ingested_at"),
]
_NULL_PRECEDENCE = "bigint(NULL) AS precedence"
# Committed with the consumer's writes. Writes by other jobs clear it, as they may duplicate IDs.
_ONE_ROW_PER_ID = {"one_row_per_id": 1}


class Consumer:
    """Applies incoming events to a warehouse, for both batch and streaming jobs.

    Every step is idempotent, so a batch can be retried after a failure at any point. Staging ends
    up with one row per ID, regardless of which job loaded it. Ties between equal versions go to
    the row with the earlier ``first_by`` value.

    To detect duplicates of any age, each batch scans the key columns of the three logs.
    """

    def __init__(self, warehouse: Warehouse, first_by: str = "received_at"):
        self.warehouse = warehouse
        self._staging = SnapshotTable(
            warehouse.spark, warehouse.staging.path, _RANKED_STAGING
        )
        self._first_by = first_by

    def seed(self, seed_rows: DataFrame) -> None:
        """Initialise staging with the latest row for each ID, unless the table already exists."""
        latest = top_row_per_key(
            seed_rows.selectExpr("*", _NULL_PRECEDENCE), ["evaluation_id"], _STORED_RANK
        )
        self._staging.seed(latest, **_ONE_ROW_PER_ID)

    def catch_up(self) -> None:
        """Merge existing raw events into staging and refresh the derived tables.

        For equal versions, existing staging rows take precedence, followed by raw log rows and then
        events that arrive later.
        """
        incoming = build_staging_from_raw(self.warehouse.raw.read()).selectExpr(
            "*", _NULL_PRECEDENCE
        )
        self._merge(incoming, build_latest_version_rule(precedence="0"))
        update_derived(self.warehouse)

    def consume(self, batch: DataFrame) -> None:
        """Quarantine rejected events, run the rest through the four stages, and audit the results.

        If a stage raises, the batch's events are also quarantined and audited as processing
        failures, and the error is re-raised. Earlier stages are not rolled back.
        """
        spark = self.warehouse.spark
        with Scratch(spark) as scratch:
            routed = scratch.materialize(route(batch, ALL_FIELDS))
            events = scratch.materialize(log_entries.deduplicate_events(routed))
            outcomes: list[Outcome] = []
            try:
                run_concurrently(
                    spark,
                    lambda: self._run_stages(routed, events, outcomes.append),
                    lambda: self._quarantine(routed),
                )
            except Exception as error:
                outcomes.append(Outcome.failure(error))
                self._quarantine(log_entries.mark_as_failed(events, outcomes[-1]))
                raise
            finally:
                self._audit(routed, events, outcomes)

    def append_raw(self, events: DataFrame) -> None:
        """Append the events that are not already in the raw log."""
        raw = self.warehouse.raw
        raw.append(log_entries.get_new_raw_entries(events, raw))

    def merge_staging(self, accepted: DataFrame) -> None:
        """Upsert the latest accepted version of each evaluation into staging.

        Events already in the raw log are included, since a previous attempt at this batch may have
        logged them and then failed before the merge.
        """
        precedence = f"coalesce({earliness(self._first_by)}, -{_HIGHEST_PRECEDENCE}) AS precedence"
        versions = accepted.selectExpr(*ALL_FIELDS, precedence)
        latest = top_row_per_key(
            versions, ["evaluation_id"], [*VERSION_COLUMNS, "precedence"]
        )
        self._merge(to_staging_rows(latest, "precedence"), _MERGE_RULE)

    def refresh_analytics(self) -> None:
        """Refresh the detail, daily and KPI tables."""
        update_analytics(self.warehouse)

    def refresh_ml(self) -> None:
        """Refresh the feature, training and online tables."""
        update_ml(self.warehouse)

    def _run_stages(
        self,
        routed: DataFrame,
        events: DataFrame,
        record_outcome: Callable[[Outcome], None],
    ) -> None:
        steps = (
            lambda: self.append_raw(events),
            lambda: self.merge_staging(routed.filter(IS_ACCEPTED)),
            self.refresh_analytics,
            self.refresh_ml,
        )
        for stage, step in zip(STAGES, steps, strict=True):
            step()
            logger.info("stage %s finished", stage)
            record_outcome(Outcome.success(stage))

    def _quarantine(self, routed: DataFrame) -> None:
        quarantine = self.warehouse.quarantine
        quarantine.append(log_entries.get_new_quarantine_entries(routed, quarantine))

    def _audit(
        self, routed: DataFrame, events: DataFrame, outcomes: list[Outcome]
    ) -> None:
        entries = log_entries.build_rejection_audits(routed)
        if outcomes:
            entries = entries.unionByName(
                log_entries.build_stage_audits(events, outcomes)
            )
        audit = self.warehouse.audit
        audit.append(log_entries.get_new_audit_entries(entries, audit))

    def _merge(self, incoming: DataFrame, rule: MergeRule) -> None:
        staging = self._staging
        if staging.days() and staging.version().notes != _ONE_ROW_PER_ID:
            deduplicate_by_key(
                staging, "evaluation_id", _STORED_RANK, **_ONE_ROW_PER_ID
            )
        merge_into(staging, incoming, rule, **_ONE_ROW_PER_ID)
