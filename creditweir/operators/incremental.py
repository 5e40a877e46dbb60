"""Incrementally refresh a derived table by recomputing only the day partitions that changed."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditweir.sources.tables import SnapshotTable, day_partition_expr

Derivation = Callable[[DataFrame], DataFrame]


def refresh_incrementally(
    target: SnapshotTable,
    source: SnapshotTable,
    derive: Derivation,
    day_column: str | None = None,
    also_days: Collection[str] = (),
    summary: SnapshotTable | None = None,
    **notes: int | None,
) -> None:
    """Refresh ``target`` so that it equals ``derive(source)``.

    The target records the last source version it processed, so it can catch up after a crash. Each
    target day must depend only on the same source day. An unpartitioned target needs ``day_column``
    to refresh incrementally; without it, or if the source is unpartitioned, the target is fully
    rebuilt. ``also_days`` are recomputed even if they are unchanged in the source.

    ``summary`` is an optional table derived from the same source, with each row's day in a ``day``
    column. If given, ``derive`` receives its rows instead, and the target advances only to the
    source version that the summary has processed.
    """

    def derive_days(days: Collection[str] | None = None) -> DataFrame:
        if summary is None:
            return derive(source.read(days, current_version))
        rows = summary.read()
        return derive(rows if days is None else rows.filter(F.col("day").isin(*days)))

    current_version = source.version(
        summary.version().notes["source_version"] if summary else None
    )
    synced_version = target.version().notes.get("source_version")
    notes["source_version"] = current_version.number
    is_source_unpartitioned = not source.layout.partition_by
    if synced_version is None or (
        is_source_unpartitioned
        and source.version(synced_version).folder != current_version.folder
    ):
        target.replace(derive_days(), **notes)
        return

    days = source.days_changed(synced_version, current_version).union(also_days)
    if not days:
        target.annotate(**notes)
    elif target.layout.partition_by:
        target.replace_days(derive_days(days), days, **notes)
    elif day_column:
        unchanged_rows = target.read().filter(
            ~F.expr(day_partition_expr(day_column)).isin(*days)
        )
        target.replace(unchanged_rows.unionByName(derive_days(days)), **notes)
    else:
        target.replace(derive_days(), **notes)


def follow_rows(
    target: SnapshotTable, source: SnapshotTable, derive: Derivation
) -> None:
    """Like ``refresh_incrementally``, for a row-wise map or filter that preserves key and day.

    Partitions that only received corrections in the source are not rewritten; ``derive`` is applied
    to the corrections instead. Rewritten partitions are shuffled only if they span multiple source
    files.
    """
    current_version = source.version()
    synced_version = target.version().notes.get("source_version")
    if synced_version is None:
        days = {*current_version.day_folders, *target.days()}
    elif source.days_changed(synced_version, current_version):
        days = source.days_rewritten(synced_version, current_version)
    else:
        target.annotate(source_version=current_version.number)
        return

    if corrections := source.corrections(version=current_version):
        corrections = corrections._replace(added=derive(corrections.added))
    single_file_days = source.days_in_one_file(days)
    base_version = current_version.uncorrected()
    multi_file_rows, single_file_rows = (
        derive(source.read(subset, base_version))
        for subset in (days - single_file_days, single_file_days)
    )
    target.replace_days(
        multi_file_rows,
        days,
        corrections,
        single_file_rows,
        source_version=current_version.number,
    )
