"""Test that small late-arriving changes apply correctly without rewriting date partitions."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from creditweir import Warehouse
from creditweir.events.versions import UPSERT_IF_NEWER
from creditweir.operators import bloom, merge
from creditweir.operators.merge import deduplicate_by_key, merge_into
from creditweir.plans.layers import (
    daily_rows,
    derive_tables,
    update_analytics,
    update_derived,
)
from creditweir.sources import schemas
from tests.made_up import BASE_TIME, make_timestamp
from tests.support import assert_same_rows, make_df, collect_rows, count_rows_read

DAYS = (1, 2, 3, None)


def make_staging_row(evaluation_id, day, source_timestamp=1, status="DENIED"):
    return {
        "evaluation_id": evaluation_id,
        "update_timestamp": None if day is None else make_timestamp(days=day),
        "source_timestamp": source_timestamp,
        "status": status,
        "bvs_status": status,
        "ingested_at": BASE_TIME,
    }


HISTORY = [make_staging_row(f"{day}-{n}", day) for day in DAYS for n in range(100)]


def build_expected_history(*rows):
    return list({r["evaluation_id"]: r for r in (*HISTORY, *rows)}.values())


def upsert_rows(table, *rows):
    merge_into(table, make_df(table.spark, rows, schemas.STAGING), UPSERT_IF_NEWER)


def count_rows_on_disk(path):
    return sum(
        pq.read_metadata(file).num_rows for file in Path(path).rglob("*.parquet")
    )


def assert_layers_match_staging(warehouse):
    for name, expected_df in derive_tables(warehouse.staging.read()).items():
        actual_df = warehouse.tables()[name].read()
        assert actual_df.schema == warehouse.tables()[name].layout.schema
        assert_same_rows(
            collect_rows(actual_df),
            collect_rows(expected_df.to(actual_df.schema).drop("generated_at")),
        )


@pytest.fixture
def warehouse(spark, tmp_path):
    seeded_warehouse = Warehouse(spark, str(tmp_path))
    seeded_warehouse.staging.replace(make_df(spark, HISTORY, schemas.STAGING))
    return seeded_warehouse


def test_late_changes_propagate_to_all_layers_without_rewriting_partitions(warehouse):
    update_derived(warehouse)
    initial_row_count = count_rows_on_disk(warehouse.root)
    first_batch = [
        make_staging_row("1-0", 2, 1, "APPROVED"),
        make_staging_row("2-0", 2, 2, "PENDING"),
        make_staging_row("3-0", 9),
    ]
    upsert_rows(warehouse.staging, *first_batch, make_staging_row("undated", None))
    update_derived(warehouse)
    assert count_rows_on_disk(warehouse.root) - initial_row_count < 100

    second_batch = [
        make_staging_row("1-0", 3, 1, "PENDING"),
        make_staging_row("2-0", 2, 3),
    ]
    third_batch = [make_staging_row("1-0", 9)]
    upsert_rows(warehouse.staging, *second_batch)
    upsert_rows(warehouse.staging, *third_batch)
    for table in warehouse.tables().values():
        table.remove_superseded()
    update_derived(warehouse)
    expected = build_expected_history(
        *first_batch, make_staging_row("undated", None), *second_batch, *third_batch
    )
    assert_same_rows(collect_rows(warehouse.sql("FROM staging")), expected)
    assert warehouse.detail.read(["2025-04-01"]).count() == 99
    assert_layers_match_staging(warehouse)


def test_partition_is_rewritten_when_accumulated_corrections_exceed_threshold(
    warehouse,
):
    update_derived(warehouse)
    changes = [
        make_staging_row("2-0", 2, 2),
        *(make_staging_row(f"1-{n}", 1, 2, "APPROVED") for n in range(12)),
    ]
    upsert_rows(warehouse.staging, *changes[:7])
    update_derived(warehouse)
    assert warehouse.staging.version().corrected_days == {
        "2025-04-01": 12,
        "2025-04-02": 2,
    }
    upsert_rows(warehouse.staging, *changes[7:])
    update_derived(warehouse)
    assert warehouse.online.version().corrected_days == {"2025-04-02": 2}
    assert_same_rows(
        collect_rows(warehouse.staging.read()), build_expected_history(*changes)
    )
    assert_layers_match_staging(warehouse)


def test_partitions_are_rewritten_when_total_corrections_exceed_limit(
    warehouse, monkeypatch
):
    monkeypatch.setattr(merge, "_MAX_CORRECTIONS", 5)
    changes = [
        make_staging_row("1-0", 1, 2),
        make_staging_row("1-1", 1, 2),
        make_staging_row("2-0", 2, 2),
    ]
    upsert_rows(warehouse.staging, *changes)
    assert warehouse.staging.version().corrected_days == {"2025-04-02": 2}
    assert_same_rows(
        collect_rows(warehouse.staging.read()), build_expected_history(*changes)
    )


def test_corrections_preserve_null_and_duplicate_keys_until_deduplication(
    spark, warehouse
):
    table = warehouse.staging
    edge_case_rows = [
        make_staging_row(None, 1),
        make_staging_row("a", 1),
        make_staging_row("a", 1),
        make_staging_row("a", 2, 9),
    ]
    table.replace(make_df(spark, HISTORY + edge_case_rows, schemas.STAGING))
    initial_row_count = count_rows_on_disk(table.path)
    upsert_rows(table, make_staging_row(None, 1, 2), make_staging_row("a", 2, 5))
    merged_rows = [
        make_staging_row(None, 1),
        make_staging_row(None, 1, 2),
        make_staging_row("a", 2, 5),
        make_staging_row("a", 2, 5),
        make_staging_row("a", 2, 9),
    ]
    assert_same_rows(collect_rows(table.read()), HISTORY + merged_rows)

    deduplicate_by_key(table, "evaluation_id", ["source_timestamp"])
    assert_same_rows(
        collect_rows(table.read()),
        [*HISTORY, make_staging_row(None, 1, 2), make_staging_row("a", 2, 9)],
    )
    assert count_rows_on_disk(table.path) - initial_row_count < 50


def test_correction_only_merge_scans_partitions_once(spark, warehouse):
    changes = [make_staging_row(f"{day}-0", day, 2) for day in (1, 2, 3)]
    rows_read = count_rows_read(spark, lambda: upsert_rows(warehouse.staging, *changes))
    assert len(HISTORY) <= rows_read < 1.25 * len(HISTORY)
    assert_same_rows(
        collect_rows(warehouse.staging.read()), build_expected_history(*changes)
    )


def test_merge_handles_unique_duplicate_and_null_keys_in_one_batch(
    spark, warehouse, monkeypatch
):
    # Shrink the Bloom filter to force false positives.
    monkeypatch.setattr(bloom, "_WORDS", 1)
    monkeypatch.setattr(bloom, "_BITS_PER_KEY", 1)
    monkeypatch.setattr(merge, "_MAX_CORRECTED_SHARE", 10)
    table = warehouse.staging
    duplicate_key_rows = [
        make_staging_row(f"twice-{n}", 1, source_ts)
        for n in range(60)
        for source_ts in (1, 9)
    ]
    table.replace(
        make_df(
            spark,
            [*HISTORY, *duplicate_key_rows, make_staging_row(None, 1)],
            schemas.STAGING,
        )
    )

    unique_key_updates = [make_staging_row(f"1-{n}", 1, 5) for n in range(30)]
    duplicate_key_updates = [make_staging_row(f"twice-{n}", 1, 5) for n in range(60)]
    upsert_rows(
        table, *unique_key_updates, *duplicate_key_updates, make_staging_row(None, 1, 5)
    )
    expected = [
        *build_expected_history(*unique_key_updates),
        *duplicate_key_updates,
        *duplicate_key_rows[1::2],
        make_staging_row(None, 1),
        make_staging_row(None, 1, 5),
    ]
    assert_same_rows(collect_rows(table.read()), expected)

    version = table.version()
    upsert_rows(table)
    assert table.version() == version


def test_correction_that_clears_label_removes_row_from_training_table(spark, warehouse):
    labelled_rows = [row | {"decision_approved": "S"} for row in HISTORY]
    warehouse.staging.replace(make_df(spark, labelled_rows, schemas.STAGING))
    upsert_rows(
        warehouse.staging, make_staging_row("1-0", 1, 2), make_staging_row("2-0", 3)
    )
    update_derived(warehouse)
    assert warehouse.training.read().count() == len(HISTORY) - 2
    assert_layers_match_staging(warehouse)


def test_withdrawn_and_added_corrections_are_scanned_separately(spark, warehouse):
    upsert_rows(
        warehouse.staging,
        make_staging_row("1-0", 1, 2),
        make_staging_row("2-0", 3),
        make_staging_row("new", 3),
    )
    corrections = warehouse.staging.corrections()
    assert count_rows_read(spark, corrections.withdrawn.collect) == 2
    assert count_rows_read(spark, corrections.added.collect) == 3


def test_corrections_are_applied_when_not_partitioned_by_kind(spark, warehouse):
    table = warehouse.staging
    changes = [
        make_staging_row("1-0", 1, 2),
        make_staging_row("2-0", 3),
        make_staging_row(None, None),
    ]
    upsert_rows(table, *changes)
    version = table.version()
    corrections_df = spark.read.parquet(
        f"{table.path}/{version.correction_folder}"
    ).drop("kind")
    corrections_df.coalesce(1).write.parquet(f"{table.path}/together")
    actual_df = table.read(version=replace(version, correction_folder="together"))
    assert_same_rows(collect_rows(actual_df), build_expected_history(*changes))


def test_merge_splits_only_large_rewritten_partitions(warehouse, settings, monkeypatch):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(merge, "_MAX_UNSPLIT_ROWS", 120, raising=False)
    new_rows = [
        make_staging_row(f"new-{day}-{n}", day) | {"document": str(n)}
        for day in (3, 4)
        for n in range(90)
    ]
    upsert_rows(warehouse.staging, *new_rows)
    assert warehouse.staging.days_in_one_file(["2025-04-03", "2025-04-04"]) == {
        "2025-04-04"
    }
    assert_same_rows(
        collect_rows(warehouse.staging.read()), build_expected_history(*new_rows)
    )


def test_daily_table_and_kpis_share_one_scan_of_staging(spark, warehouse):
    # The limit allows a second scan to build the detail table.
    assert count_rows_read(spark, lambda: update_analytics(warehouse)) < 2.1 * len(
        HISTORY
    )
    assert collect_rows(warehouse.kpis.read())[0]["total_evaluations"] == len(HISTORY)


def test_kpis_weight_edge_case_rows_correctly_when_daily_sums_are_missing(
    spark, warehouse
):
    scored_rows = [
        make_staging_row(None, None, status=None)
        | {"bvs_score": 900, "conventional_score": 0.5},
        *[make_staging_row("twice", 1, status="APPROVED") | {"bvs_score": 100}] * 2,
        make_staging_row("overflow", 2)
        | {"bvs_score": 7, "conventional_score": float("inf")},
    ]
    staging = warehouse.staging
    staging.replace(make_df(spark, HISTORY + scored_rows, schemas.STAGING))
    warehouse.daily.replace(
        daily_rows(staging.read()), source_version=staging.version().number
    )
    update_derived(warehouse)
    assert_layers_match_staging(warehouse)

    upsert_rows(
        staging,
        make_staging_row("overflow", 3),
        make_staging_row("undated", None) | {"conventional_score": 0.25},
    )
    update_derived(warehouse)
    assert collect_rows(warehouse.kpis.read())[0]["avg_conventional_score"] == 0.375
    assert_layers_match_staging(warehouse)


def test_kpis_read_daily_aggregates_only_for_changed_days(spark, warehouse):
    city_rows = [
        make_staging_row(f"city-{n}", 30) | {"store_city": str(n)} for n in range(1000)
    ]
    warehouse.staging.replace(make_df(spark, city_rows, schemas.STAGING))
    update_analytics(warehouse)
    upsert_rows(
        warehouse.staging,
        *(make_staging_row(f"new-{day}", day) for day in (None, *range(1, 60, 4))),
    )
    # The limit allows for copying the daily table once.
    assert count_rows_read(spark, lambda: update_analytics(warehouse)) < 1.2 * len(
        city_rows
    )
    assert collect_rows(warehouse.kpis.read())[0]["total_evaluations"] == 1016
