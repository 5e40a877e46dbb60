"""Derive the current state of each evaluation from the raw log and report merge changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditweir.events.versions import (
    ALL_FIELDS,
    UPSERT_IF_NEWER,
    to_staging_rows,
    flatten,
    get_latest_raw_versions,
    get_latest_versions,
)
from creditweir.functions.evaluation import AVG_AGGS, COUNT_AGGS
from creditweir.operators.bloom import apply_bloom_filter
from creditweir.operators.grouping import aggregate
from creditweir.operators.incremental import refresh_incrementally
from creditweir.operators.joins import filter_new_keys
from creditweir.operators.merge import merge_into, merge_with_changes
from creditweir.plans.layers import DAILY_GROUP, daily_rows
from creditweir.sources import schemas
from creditweir.sources.scratch import materialize
from creditweir.sources.tables import SnapshotTable


def build_staging_from_raw(raw: DataFrame) -> DataFrame:
    """Return the latest version of each evaluation in the raw log, treating null ids as one key.

    Each payload is a full snapshot, so the event type is ignored, even for DELETE.
    """
    return to_staging_rows(get_latest_versions(flatten(raw), "published_at"))


def merge_raw(staging: SnapshotTable, raw: DataFrame) -> None:
    """Upsert the raw log into staging. Only strictly newer versions replace existing rows."""
    merge_into(staging, build_staging_from_raw(raw), UPSERT_IF_NEWER)


def build_change_feed(raw: DataFrame, staging: DataFrame) -> DataFrame:
    """Return the action a merge into staging would take for each evaluation in the raw log.

    Staging is only scanned. A Bloom filter drops most of its unmatched rows before the shuffle.
    """
    new = materialize(get_latest_raw_versions(raw, ALL_FIELDS)).alias("new")
    old = apply_bloom_filter(staging, new, ["evaluation_id"]).alias("old")
    diff_exprs = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in ALL_FIELDS
    )
    # Join matches and inserts separately: an outer join could not split a skewed staging key.
    matched = old.join(new, UPSERT_IF_NEWER.same_key()).selectExpr(
        "new.evaluation_id",
        f"if({UPSERT_IF_NEWER.replaces}, 'update', 'keep') AS merge_action",
        "old.status AS old_status",
        "new.status AS new_status",
        "old.update_timestamp AS old_update_timestamp",
        "new.update_timestamp AS new_update_timestamp",
        f"if({UPSERT_IF_NEWER.replaces}, concat_ws(',', {diff_exprs}), NULL) AS changed_columns",
    )
    inserted = filter_new_keys(new, staging, "evaluation_id").selectExpr(
        "evaluation_id",
        "'insert' AS merge_action",
        "status AS new_status",
        "update_timestamp AS new_update_timestamp",
    )
    return matched.unionByName(inserted, allowMissingColumns=True)


def merge_and_update_daily(
    staging: SnapshotTable, daily: SnapshotTable, raw: DataFrame
) -> DataFrame:
    """Merge the raw log into staging and rewrite the affected partitions of the daily table.

    Returns each daily group that lost or gained a row, with its previous count and updated
    measures. A group that became empty is reported with zero counts.
    """
    refresh_incrementally(daily, staging, daily_rows, "reference_date")
    old_staging_version = staging.version()
    old_daily_version = daily.version()
    changes = merge_with_changes(
        staging, build_staging_from_raw(raw), UPSERT_IF_NEWER, materialize
    )
    refresh_incrementally(daily, staging, daily_rows, "reference_date")

    changed_days = staging.days_changed(old_staging_version.number, staging.version())
    was_replaced = UPSERT_IF_NEWER.same_key() & F.expr(UPSERT_IF_NEWER.replaces)
    old_rows = staging.read(changed_days, old_staging_version).alias("old")
    old_groups = old_rows.join(
        changes.alias("new"), was_replaced, "left_semi"
    ).selectExpr(*DAILY_GROUP)
    affected_groups = old_groups.unionByName(
        changes.selectExpr(*DAILY_GROUP)
    ).selectExpr("*", "true AS touched")

    group_cols = schemas.DAILY_GROUP.names
    previous_totals = daily.read(changed_days, old_daily_version).selectExpr(
        *group_cols, "total_evaluations AS previous_total"
    )
    combined = affected_groups.unionByName(
        previous_totals, allowMissingColumns=True
    ).unionByName(daily.read(changed_days), allowMissingColumns=True)
    report = aggregate(
        combined,
        group_cols,
        touched="any(touched)",
        **{
            name: f"coalesce(max({name}), 0)"
            for name in ("previous_total", *COUNT_AGGS)
        },
        **{name: f"max({name})" for name in AVG_AGGS},
    )
    return report.filter("touched").drop("touched")
