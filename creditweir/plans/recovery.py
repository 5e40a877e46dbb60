"""Backfill and replay jobs for events that never reached the raw log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditweir.events import log_entries
from creditweir.events.envelopes import build_outbox_messages
from creditweir.events.log_entries import Outcome
from creditweir.events.routing import IS_ACCEPTED, receive_messages, route
from creditweir.events.versions import (
    ALL_FIELDS,
    UPSERT_IF_NEWER,
    to_staging_rows,
    get_latest_versions,
)
from creditweir.operators.joins import filter_new_keys
from creditweir.operators.merge import merge_with_changes
from creditweir.session import run_concurrently
from creditweir.sources import schemas
from creditweir.sources.scratch import Scratch, materialize
from creditweir.sources.tables import Layout, SnapshotTable
from creditweir.sources.warehouse import Warehouse

_RECOVERED_LAYOUT = Layout(schemas.struct(schemas.RAW, failures="bigint"))


def backfill(warehouse: Warehouse, outbox: DataFrame) -> DataFrame:
    """Backfill outbox events missing from raw and quarantine; return the changed staging rows.

    The staging merge runs before the log appends. The logs mark an event as processed, so a run
    interrupted between the two steps is completed by the next run.
    """
    raw = warehouse.raw.read()
    quarantine = warehouse.quarantine.read()
    logged_ids = raw.select("event_id").unionByName(quarantine.select("event_id"))
    messages = receive_messages(
        build_outbox_messages(filter_new_keys(outbox, logged_ids, "event_id"))
    )
    with Scratch(warehouse.spark) as scratch:
        routed = scratch.materialize(route(messages, ALL_FIELDS))
        versions = routed.filter(
            f"{IS_ACCEPTED} AND evaluation_id IS NOT NULL"
        ).selectExpr(*ALL_FIELDS, "event_timestamp")
        merge_source = to_staging_rows(get_latest_versions(versions, "event_timestamp"))
        changes = merge_with_changes(
            warehouse.staging, merge_source, UPSERT_IF_NEWER, materialize
        )

        valid = routed.filter(IS_ACCEPTED).withColumnRenamed(
            "received_at", "published_at"
        )
        invalid = log_entries.get_new_quarantine_entries(routed, warehouse.quarantine)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.raw.append(valid),
            lambda: warehouse.quarantine.append(invalid),
        )
    return changes.selectExpr(*ALL_FIELDS, "merge_action")


def replay_failures(warehouse: Warehouse, quarantine: DataFrame) -> DataFrame:
    """Replay, audit and return valid events missing from raw because of a processing failure.

    Each payload is revalidated. Malformed and invalid messages are never retried, and no rows are
    removed from quarantine. The events reach staging with the next merge from raw. They are
    checkpointed before the raw and audit appends, so the next run can resume an interrupted replay.
    """
    failed = quarantine.filter("error_stage = 'processing'").selectExpr(
        "event_id AS message_id", "quarantined_at", "payload AS body"
    )
    routed = route(receive_messages(failed, received_at="quarantined_at"))
    valid = log_entries.deduplicate_events(routed, failures="count(*)")
    checkpoint = SnapshotTable(
        warehouse.spark, f"{warehouse.root}/last_replay", _RECOVERED_LAYOUT
    )

    def read_checkpoint() -> DataFrame:
        return checkpoint.read().selectExpr(log_entries.event_key(), "*")

    with Scratch(warehouse.spark) as scratch:
        missing_from_raw = log_entries.get_new_raw_entries(
            scratch.materialize(valid), warehouse.raw
        )
        recovered = new_events = scratch.materialize(missing_from_raw)
        if checkpoint.version().notes.get("unfinished"):
            pending_events = filter_new_keys(read_checkpoint(), new_events, "event_key")
            recovered = new_events.unionByName(pending_events, allowMissingColumns=True)
        checkpoint.replace(recovered, unfinished=1)
        warehouse.raw.append(
            new_events.withColumn("published_at", F.current_timestamp())
        )

    audit_entries = log_entries.build_stage_audits(
        read_checkpoint(), [Outcome.success("raw_insert")]
    )
    warehouse.audit.append(
        log_entries.get_new_audit_entries(audit_entries, warehouse.audit)
    )
    checkpoint.annotate(unfinished=0)
    return checkpoint.read().withColumnRenamed("published_at", "first_failed_at")
