"""Batch job entry points.

Each job reads its input tables from ``data_dir``. Output tables are written under ``output_dir``,
which defaults to a new folder in the cluster's checkpoint directory. Incrementally updated tables
are seeded from ``data_dir`` on the first run; later runs continue from the stored state.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditweir.events.routing import IS_ACCEPTED, decode_deliveries, route
from creditweir.events.versions import flatten
from creditweir.plans import (
    ingestion,
    inspection,
    layers,
    maintenance,
    recovery,
    staging,
)
from creditweir.plans.consumer import Consumer
from creditweir.session import run_concurrently
from creditweir.sources import schemas
from creditweir.sources.inputs import (
    BASE_TABLES,
    land_deliveries,
    load_base_tables,
    read_landed_deliveries,
    read_table,
    read_table_for_parsing,
)
from creditweir.sources.scratch import Scratch, resolve_output_folder
from creditweir.sources.tables import SnapshotTable
from creditweir.sources.warehouse import DAILY_BY_DAY, Warehouse


def decode_push_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded body or the decode error of each push delivery."""
    return decode_deliveries(read_table(spark, data_dir, "push_deliveries")).selectExpr(
        "delivery_id",
        "message_id",
        "publish_time",
        "body",
        "bigint(octet_length(body)) AS body_bytes",
        "decode_error AS error",
    )


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's destination (raw or quarantine), headers and first error."""
    return route(
        decode_deliveries(read_table_for_parsing(spark, data_dir, "push_deliveries"))
    ).selectExpr(
        "delivery_id",
        *schemas.HEADERS.names,
        f"if({IS_ACCEPTED}, 'raw', 'quarantine') AS destination",
        "error_stage",
        "error_message",
    )


def flatten_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each raw envelope into a typed evaluation version."""
    return flatten(
        read_table_for_parsing(spark, data_dir, "raw_events"),
        keep=("event_id", "published_at"),
    )


def analytics_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged evaluation with its duration."""
    return layers.detail_rows(read_table(spark, data_dir, "staged_evaluations"))


def analytics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily aggregates from the latest version of each evaluation in the raw log."""
    return layers.daily_rows(
        staging.build_staging_from_raw(
            read_table_for_parsing(spark, data_dir, "raw_events")
        )
    )


def analytics_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, approval rate, and average scores and duration over all of staging."""
    return layers.kpi_row(read_table(spark, data_dir, "staged_evaluations"))


def ml_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled feature rows."""
    staged = read_table(spark, data_dir, "staged_evaluations")
    return layers.training_rows(layers.feature_rows(staged))


def ml_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inference features for each staged evaluation."""
    staged = read_table(spark, data_dir, "staged_evaluations")
    return layers.online_rows(layers.feature_rows(staged))


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next merge's action (insert, update or keep) and changed columns per row."""
    return staging.build_change_feed(
        read_table_for_parsing(spark, data_dir, "raw_events"),
        read_table(spark, data_dir, "staged_evaluations"),
    )


def inspect_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 1,000 rows from each of the ten tables as JSON.

    Derived tables are read from storage if ``data_dir`` is a warehouse that contains them.
    """
    base = {
        name: read_table(spark, data_dir, source)
        for source, name in BASE_TABLES.items()
    }
    derived = layers.derive_tables(base["staging"])
    tables = Warehouse(spark, data_dir).tables()
    stored = {name: tables[name].read() for name in derived if tables[name].exists()}
    return inspection.preview(spark, base | derived | stored)


def create_base_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recreate and load raw, staging, quarantine and audit, then report their partitions."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    load_base_tables(warehouse, data_dir, afresh=True)
    return inspection.partition_report(warehouse.base_tables())


def compact_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload the three logs in six-hour batches, compact them, and report file counts per day."""
    logs = Warehouse(spark, resolve_output_folder(spark, output_dir)).logs()

    def load_in_batches(source: str, name: str) -> None:
        df = read_table(spark, data_dir, source)
        log = logs[name]
        log.create()
        for batch_index in range(4):
            log.append(
                df.filter(f"hour({log.layout.partition_by}) div 6 = {batch_index}")
            )

    loads = [
        partial(load_in_batches, source, name)
        for source, name in BASE_TABLES.items()
        if name in logs
    ]
    run_concurrently(spark, *loads)
    return maintenance.compact_and_report(spark, logs)


def query_layers_in_sql(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all ten tables and reconcile them in SQL before and after a merge."""
    warehouse = _rebuild_warehouse(spark, data_dir, output_dir)
    totals_before = inspection.layer_totals(warehouse, "before")
    staging.merge_raw(warehouse.staging, warehouse.raw.read())
    layers.update_derived(warehouse)
    return totals_before.union(inspection.layer_totals(warehouse, "after"))


def read_date_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_date: date = date(2025, 4, 27),
    last_date: date = date(2025, 5, 3),
) -> DataFrame:
    """Rebuild the warehouse and read a date range from its date-partitioned tables."""
    warehouse = _rebuild_warehouse(spark, data_dir, output_dir)
    return inspection.read_records_between(warehouse, first_date, last_date)


def ingest_raw_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the deliveries as JSON Lines and append the new valid events to the raw log."""
    warehouse = _seed_warehouse(spark, data_dir, output_dir, "raw")
    with Scratch(spark) as scratch:
        landing_path = scratch.new_path()
        land_deliveries(
            read_table_for_parsing(spark, data_dir, "push_deliveries"), landing_path
        )
        return ingestion.append_accepted(
            warehouse.raw, read_landed_deliveries(spark, landing_path)
        )


def quarantine_rejected_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append rejected deliveries to the quarantine table, skipping those already present."""
    warehouse = _seed_warehouse(spark, data_dir, output_dir, "quarantine")
    deliveries = read_table_for_parsing(spark, data_dir, "push_deliveries")
    return ingestion.append_rejected(warehouse.quarantine, deliveries)


def dedup_raw_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the raw log with an occurrence count per event."""
    path = f"{resolve_output_folder(spark, output_dir)}/raw_deduplicated"
    table = SnapshotTable(spark, path, ingestion.DEDUPLICATED_RAW)
    table.replace(ingestion.deduplicate_raw(read_table(spark, data_dir, "raw_events")))
    return table.read()


def rebuild_staging_from_raw(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite staging with the latest version of each evaluation in the raw log."""
    table = Warehouse(spark, resolve_output_folder(spark, output_dir)).staging
    table.replace(
        staging.build_staging_from_raw(
            read_table_for_parsing(spark, data_dir, "raw_events")
        )
    )
    return table.read()


def merge_raw_into_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newer versions from the raw log into staging and return the merged table."""
    table = _seed_warehouse(spark, data_dir, output_dir, "staging").staging
    staging.merge_raw(table, read_table_for_parsing(spark, data_dir, "raw_events"))
    return table.read()


def incremental_daily_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the raw log, rewrite only changed daily partitions, and report the affected groups."""
    warehouse = _seed_warehouse(spark, data_dir, output_dir, "staging")
    daily = SnapshotTable(spark, f"{warehouse.root}/daily_by_day", DAILY_BY_DAY)
    raw = read_table_for_parsing(spark, data_dir, "raw_events")
    return staging.merge_and_update_daily(warehouse.staging, daily, raw)


def refresh_analytics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the detail, daily and KPI tables, and return the daily table."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    layers.rebuild_analytics(
        warehouse, read_table(spark, data_dir, "staged_evaluations")
    )
    return warehouse.daily.read()


def refresh_ml(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the feature, training and online tables, and return the features."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    layers.rebuild_ml(warehouse, read_table(spark, data_dir, "staged_evaluations"))
    return warehouse.features.read()


def consume_batch_with_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all deliveries into the ten tables as one batch and return the audit trail."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    Consumer(warehouse).consume(
        decode_deliveries(read_table_for_parsing(spark, data_dir, "push_deliveries"))
    )
    return warehouse.audit.read()


def backfill_from_outbox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill outbox events missing from raw and quarantine; return the changed staging rows."""
    warehouse = _seed_warehouse(
        spark, data_dir, output_dir, "raw", "quarantine", "staging"
    )
    return recovery.backfill(
        warehouse, read_table_for_parsing(spark, data_dir, "outbox_events")
    )


def replay_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay valid events that were quarantined by a processing failure and never reached raw."""
    warehouse = _seed_warehouse(spark, data_dir, output_dir, "raw")
    return recovery.replay_failures(
        warehouse, read_table(spark, data_dir, "quarantined_events")
    )


def _seed_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None, *names: str
) -> Warehouse:
    """Return the warehouse after loading any of the named base tables that do not exist yet."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    load_base_tables(warehouse, data_dir, *names)
    return warehouse


def _rebuild_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    """Return the warehouse after reloading the base tables and refreshing the derived tables."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    load_base_tables(warehouse, data_dir, afresh=True)
    layers.update_derived(warehouse)
    return warehouse
