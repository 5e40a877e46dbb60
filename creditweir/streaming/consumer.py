"""The streaming consumer, and a recovery drill that verifies it can restart after a stage fails."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from creditweir.events.routing import INVALID_TIMESTAMP, decode_deliveries
from creditweir.events.versions import VERSION_COLUMNS
from creditweir.operators.grouping import aggregate
from creditweir.operators.joins import lookup_join
from creditweir.plans.consumer import Consumer
from creditweir.plans.layers import get_kpi_sums_table
from creditweir.sources import schemas
from creditweir.sources.folders import Folder
from creditweir.sources.inputs import stream_table
from creditweir.sources.warehouse import Warehouse
from creditweir.streaming.runner import (
    run_available_now,
    build_foreach_batch_writer,
    running,
)

_REPLAY_POLL_SECONDS = 0.05
_DRILL_ERROR = "recovery drill: the staging merge was made to fail"


def consumer_stream(
    consumer: Consumer, messages: DataFrame, source_name: str
) -> DataStreamWriter:
    """Return a writer that runs the consumer on each micro-batch, checkpointed per ``source_name``."""
    warehouse = consumer.warehouse
    return build_foreach_batch_writer(
        messages,
        warehouse.root,
        f"consumer-{source_name}",
        lambda batch_df, _batch_id: consumer.consume(batch_df),
        [*warehouse.tables().values(), get_kpi_sums_table(warehouse)],
    )


def continuous_consumer_stream(warehouse: Warehouse, data_dir: str) -> DataStreamWriter:
    """Catch up with the raw log, then return a writer that consumes deliveries from ``data_dir``."""
    consumer = Consumer(warehouse)
    consumer.catch_up()
    messages = decode_deliveries(
        stream_table(warehouse.spark, data_dir, "push_deliveries")
    )
    return consumer_stream(consumer, messages, "deliveries")


def consume_day_by_day(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Replay deliveries through one running consumer, one UTC day of ``received_at`` at a time."""
    inbox = Folder(warehouse.spark, f"{warehouse.root}/inbox")
    pending_dir = inbox.new_name("deliveries")
    deliveries_by_day = deliveries.selectExpr("*", "to_date(received_at) AS day").hint(
        "rebalance", "day"
    )
    deliveries_by_day.write.parquet(
        f"{inbox.path}/{pending_dir}", partitionBy="day", compression="zstd"
    )
    inbox.make(f"push_deliveries.parquet/{pending_dir}")
    with running(
        continuous_consumer_stream(warehouse, inbox.path), _REPLAY_POLL_SECONDS
    ) as query:
        for partition in inbox.names(f"{pending_dir}/day=*"):
            inbox.move(
                f"{pending_dir}/{partition}",
                f"push_deliveries.parquet/{pending_dir}/{partition}",
            )
            # Wait twice: the first call may return after a file listing that began before the move.
            query.processAllAvailable()
            query.processAllAvailable()
    inbox.remove_own(pending_dir)


def evaluation_ledger(warehouse: Warehouse) -> DataFrame:
    """Return each staged evaluation with its label and its raw and quarantine row counts."""
    staging_cols = [
        "evaluation_id",
        "issuer_id",
        "status",
        *VERSION_COLUMNS,
        "source_uuid",
    ]
    raw_ids, quarantined_ids = (
        table.read().selectExpr(
            "entity_id AS evaluation_id", f"{table is warehouse.raw} AS is_raw"
        )
        for table in (warehouse.raw, warehouse.quarantine)
    )
    count_aggs = {
        "raw_rows": "count_if(is_raw)",
        "quarantine_rows": "count_if(NOT is_raw)",
    }
    counts = aggregate(raw_ids.union(quarantined_ids), ["evaluation_id"], **count_aggs)
    labels = warehouse.features.read().select("evaluation_id", "target_approved")
    labelled = lookup_join(
        warehouse.staging.read().select(*staging_cols),
        labels,
        ["evaluation_id"],
        "left",
    )
    return lookup_join(labelled, counts, ["evaluation_id"], "left").fillna(
        0, list(count_aggs)
    )


class _FailingMergeConsumer(Consumer):
    def merge_staging(self, accepted: DataFrame) -> None:
        if not accepted.isEmpty():
            raise RuntimeError(_DRILL_ERROR)


def run_recovery_drill(
    warehouse: Warehouse, messages: DataFrame, source_name: str
) -> None:
    """Inject a failure into the first staging merge, then restart the stream and run to completion."""
    try:
        run_available_now(
            consumer_stream(_FailingMergeConsumer(warehouse), messages, source_name)
        )
    except StreamingQueryException as error:
        if _DRILL_ERROR not in str(error):
            raise
    run_available_now(consumer_stream(Consumer(warehouse), messages, source_name))


def build_event_ledger(warehouse: Warehouse) -> DataFrame:
    """Return each raw event that has an ID, with its log row counts and its entity's staged state."""
    event_cols = schemas.EVENT.names
    audit_kind_expr = """CASE WHEN status = 'SUCCESS' THEN 'success_audits'
        WHEN stage = 'processing' THEN 'failure_audits' END"""
    # A valid event can share its headers with a message rejected for an invalid timestamp.
    failures = warehouse.quarantine.read().filter(
        f"error_stage = 'processing' AND error_message != '{INVALID_TIMESTAMP}'"
    )
    audit_entries = warehouse.audit.read().filter(f"message != '{INVALID_TIMESTAMP}'")
    entries = (
        warehouse.raw.read()
        .selectExpr(*event_cols, "'raw_rows' AS kind")
        .union(audit_entries.selectExpr(*event_cols, audit_kind_expr))
        .union(failures.selectExpr(*event_cols, "'failure_quarantines'"))
        .filter("event_id IS NOT NULL")
    )
    kinds = ("raw_rows", "success_audits", "failure_audits", "failure_quarantines")
    counts = aggregate(
        entries, event_cols, **{kind: f"count_if(kind = '{kind}')" for kind in kinds}
    )
    staged = warehouse.staging.read().selectExpr(
        "evaluation_id AS entity_id",
        "status AS staged_status",
        "update_timestamp AS staged_update_timestamp",
    )
    return (
        counts.filter("raw_rows > 0")
        .join(staged, "entity_id", "left")
        .selectExpr(*event_cols, *kinds, "staged_status", "staged_update_timestamp")
    )
