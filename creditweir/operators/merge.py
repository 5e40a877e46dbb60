"""Conditional upserts that insert new keys and fully replace outdated rows, without deletes."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditweir.operators.bloom import apply_bloom_filter
from creditweir.operators.grouping import aggregate, top_row_per_key
from creditweir.operators.joins import (
    broadcast_if_small,
    lookup_join,
    filter_by_batch_keys,
)
from creditweir.sources.scratch import Scratch
from creditweir.sources.tables import (
    Corrections,
    SnapshotTable,
    day_partition_expr,
    days_within_row_limit,
    distinct_days,
    days_predicate,
    count_rows_per_day,
)

# A day partition is rewritten once its corrections exceed this fraction of its rows.
_MAX_CORRECTED_SHARE = 0.2
# Every read broadcasts the corrected keys. Above this limit, the most corrected days are rewritten.
_MAX_CORRECTIONS = 1_000_000
# A rewritten partition stays in one file up to this row count, the size of a corrections file.
_MAX_UNSPLIT_ROWS = 50_000


@dataclass(frozen=True)
class MergeRule:
    """Defines when an incoming row replaces an existing row with the same ``key``.

    ``replaces`` is a predicate over ``new.<column>`` and ``old.<column>``; null counts as false.
    """

    key: str
    replaces: str
    null_keys_match: bool = True

    def same_key(self) -> Column:
        """Return the join condition between the DataFrames aliased ``old`` and ``new``."""
        equality_op = "<=>" if self.null_keys_match else "="
        return F.expr(f"old.{self.key} {equality_op} new.{self.key}")


def plan_merge(table: SnapshotTable, offered: DataFrame, rule: MergeRule) -> DataFrame:
    """Return the rows of ``offered`` (at most one per key) that would change the table.

    ``merge_action`` is 'insert' or 'update'. ``touched_days`` lists the partitions of the incoming
    row and of the rows it replaces. ``shares_key`` is true if the table may contain duplicates of
    the key after the merge. Otherwise, ``replaced_at`` is the replaced row's partition column value.

    Only the columns the rule needs are read from the table, and only rows that may match an
    incoming key are shuffled.
    """
    day_column = table.layout.partition_by
    candidates = apply_bloom_filter(table.read(), offered, [rule.key])
    matches = aggregate(
        candidates.alias("old").join(offered.alias("new"), rule.same_key()),
        [f"new.{rule.key} AS {rule.key}"],
        _vacated=f"collect_set({day_partition_expr('old.' + day_column)}) FILTER (WHERE {rule.replaces})",
        _rivals="count(*)",
        replaced_at=f"max(old.{day_column})",
    )
    is_unmatchable = "false" if rule.null_keys_match else f"{rule.key} IS NULL"
    return (
        lookup_join(offered, matches, [rule.key], "left")
        .filter("_vacated IS NULL OR size(_vacated) > 0")
        .selectExpr(
            "* EXCEPT (_vacated, _rivals)",
            f"coalesce(_rivals > 1, {is_unmatchable}) AS shares_key",
            "if(_vacated IS NULL, 'insert', 'update') AS merge_action",
            f"array_append(coalesce(_vacated, array()), {day_partition_expr(day_column)}) AS touched_days",
        )
    )


def apply_merge(
    table: SnapshotTable, changes: DataFrame, rule: MergeRule, **notes: int | None
) -> None:
    """Apply the changes from ``plan_merge``, modifying only the affected day partitions.

    A row with a unique key is removed by key and day without being read. Existing rows are re-read
    only for duplicate keys, since some of those rows may need to be retained.
    """
    day_column = table.layout.partition_by
    added = changes.filter("merge_action = 'insert' OR NOT shares_key").to(
        table.layout.schema
    )
    with Scratch(table.spark) as scratch:
        conflicts = scratch.materialize(
            changes.filter("merge_action = 'update' OR shares_key")
        )
        unique_key_changes = conflicts.filter("NOT shares_key")
        duplicate_key_changes = conflicts.filter("shares_key")
        removed = unique_key_changes.selectExpr(
            rule.key, f"replaced_at AS {day_column}"
        )
        if days := distinct_days(duplicate_key_changes, "explode(touched_days)"):
            revisions = scratch.materialize(
                _plan_row_revisions(table, days, duplicate_key_changes, rule)
            )
            removed = removed.union(revisions.select("_before.*"))
            added = added.unionByName(revisions.select("_after.*"))
        _replace_rows(table, rule.key, removed, added, **notes)


def merge_with_changes(
    table: SnapshotTable,
    offered: DataFrame,
    rule: MergeRule,
    materialize: Callable[[DataFrame], DataFrame],
    **notes: int | None,
) -> DataFrame:
    """Upsert one row per key and return the changes, persisted with ``materialize``."""
    changes = materialize(plan_merge(table, materialize(offered), rule))
    apply_merge(table, changes, rule, **notes)
    return changes


def merge_into(
    table: SnapshotTable, offered: DataFrame, rule: MergeRule, **notes: int | None
) -> None:
    """Upsert one row per key into the table and commit ``notes`` as version metadata."""
    if not table.days():
        table.replace(offered, **notes)
        return
    with Scratch(table.spark) as scratch:
        merge_with_changes(table, offered, rule, scratch.materialize, **notes)


def deduplicate_by_key(
    table: SnapshotTable, key: str, rank_by: Sequence[str], **notes: int | None
) -> None:
    """Keep only the row with the highest ``rank_by`` for each duplicate key, including null.

    Only partitions that contain duplicate keys are modified.
    """
    key_counts = aggregate(table.read(), [key], copies="count(*)")
    with Scratch(table.spark) as scratch:
        duplicate_keys = scratch.materialize(
            key_counts.filter("copies > 1").select(key)
        )
        duplicates = lookup_join(
            apply_bloom_filter(table.read(), duplicate_keys, [key]),
            duplicate_keys,
            [key],
            "left_semi",
        )
        duplicates = scratch.materialize(duplicates)
        _replace_rows(
            table, key, duplicates, top_row_per_key(duplicates, [key], rank_by), **notes
        )


def _plan_row_revisions(
    table: SnapshotTable, days: set[str], changes: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return the before and after state of existing rows that match a change on key and day."""
    day_column = table.layout.partition_by
    updates = changes.filter("merge_action = 'update'").to(table.layout.schema)
    replacements = updates.selectExpr("*", "struct(*) AS _row").alias("new")
    affected_keys = changes.selectExpr(rule.key, "explode(touched_days) AS _day")
    existing = table.read(days).selectExpr(
        "*", f"{day_partition_expr(day_column)} AS _day"
    )
    return (
        filter_by_batch_keys(existing, affected_keys, [rule.key, "_day"])
        .drop("_day")
        .alias("old")
        .join(replacements, rule.same_key() & F.expr(rule.replaces), "left")
        .selectExpr(
            f"struct(old.{rule.key}, old.{day_column}) AS _before",
            "coalesce(new._row, struct(old.*)) AS _after",
        )
    )


def _replace_rows(
    table: SnapshotTable,
    key: str,
    removed: DataFrame,
    added: DataFrame,
    **notes: int | None,
) -> None:
    """Remove and add rows, rewriting heavily changed days and storing corrections for the rest.

    ``removed`` must include every existing row that shares a key and day with a removed or added
    row. Only its key and partition columns are used.
    """
    day_column = table.layout.partition_by
    removed = removed.select(key, day_column)
    change_counts = count_rows_per_day(
        removed.union(added.select(key, day_column)), day_column
    )
    if not change_counts:
        table.annotate(**notes)
        return
    pending_counts = Counter(table.version().corrected_days) + Counter(change_counts)
    corrected_days = _select_days_to_correct(table, pending_counts)
    rewritten_days = pending_counts.keys() - corrected_days.keys()
    is_corrected = days_predicate(day_column, corrected_days)
    is_rewritten = days_predicate(day_column, rewritten_days)

    keys_to_remove = broadcast_if_small(
        removed.filter(is_rewritten),
        sum(change_counts.get(day, 0) for day in rewritten_days),
    )
    rows = table.without(table.read(rewritten_days), keys_to_remove, key).unionByName(
        added.filter(is_rewritten)
    )

    # Rebalance so the new corrections are filtered in parallel, even if few tasks write them.
    removed, added = (
        df.filter(is_corrected).hint("rebalance") for df in (removed, added)
    )
    if prior_corrections := table.corrections(corrected_days):
        added = added.unionByName(
            table.without(prior_corrections.added, F.broadcast(removed), key)
        )
        removed = removed.unionByName(prior_corrections.withdrawn)
    newly_corrected_days = corrected_days.keys() & change_counts.keys()
    corrections = (
        Corrections(key, removed, added, corrected_days)
        if newly_corrected_days
        else None
    )
    max_row_counts = Counter(table.rows_in_files(rewritten_days)) + Counter(
        {d: pending_counts[d] for d in rewritten_days}
    )
    small_days = days_within_row_limit(max_row_counts, _MAX_UNSPLIT_ROWS)
    table.replace_days(
        rows, rewritten_days, corrections, unsplit_days=small_days, **notes
    )


def _select_days_to_correct(
    table: SnapshotTable, pending_counts: dict[str, int]
) -> dict[str, int]:
    """Return the change counts for days with too few changes to justify a partition rewrite."""
    partition_sizes = table.rows_in_files(pending_counts)
    selected, remaining_budget = {}, _MAX_CORRECTIONS
    for change_ratio, day in sorted(
        (pending_counts[day] / size, day) for day, size in partition_sizes.items()
    ):
        if (
            change_ratio <= _MAX_CORRECTED_SHARE
            and pending_counts[day] <= remaining_budget
        ):
            selected[day] = pending_counts[day]
            remaining_budget -= pending_counts[day]
    return selected
