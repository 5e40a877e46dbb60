import pytest

from creditweir import Warehouse
from creditweir.events.versions import UPSERT_IF_NEWER, build_latest_version_rule
from creditweir.operators.merge import merge_into
from creditweir.plans import queries
from creditweir.plans.layers import daily_rows
from creditweir.sources import schemas
from creditweir.sources.tables import SnapshotTable
from creditweir.sources.warehouse import DAILY_BY_DAY
from tests.made_up import BASE_TIME, make_timestamp, make_raw_row
from tests.support import (
    append_input_rows,
    assert_same_rows,
    index_by_key,
    make_df,
    collect_rows,
)

NEWEST_WINS = build_latest_version_rule(precedence="0")
# Each case holds the target and source (day, source_timestamp), then whether the target row
# is replaced under UPSERT_IF_NEWER (strict comparison) and NEWEST_WINS (total order).
MERGE_CASES = {
    "newer": ((1, 9), (2, 1), True, True),
    "older": ((2, 1), (1, 9), False, False),
    "tie won on source": ((1, 1), (1, 2), True, True),
    "tie lost on source": ((1, 2), (1, 1), False, False),
    "full tie": ((1, 1), (1, 1), False, False),
    "stored undated": ((None, 1), (1, 1), False, True),
    "offered undated": ((1, 1), (None, 9), False, False),
    "both undated": ((None, 1), (None, 2), False, True),
    "stored without source": ((1, None), (1, 1), False, True),
    "newer without source": ((1, 1), (2, None), True, True),
}


def version(evaluation_id, day, source_timestamp, status):
    return {
        "evaluation_id": evaluation_id,
        "update_timestamp": None if day is None else make_timestamp(days=day),
        "source_timestamp": source_timestamp,
        "status": status,
        "ingested_at": BASE_TIME,
    }


def build_merged_table(spark, root, target_rows, source_rows, rule):
    table = Warehouse(spark, str(root)).staging
    table.seed(make_df(spark, target_rows, schemas.STAGING))
    merge_into(table, make_df(spark, source_rows, schemas.STAGING), rule)
    return table


@pytest.mark.parametrize("rule, verdict", [(UPSERT_IF_NEWER, 2), (NEWEST_WINS, 3)])
def test_only_newer_versions_replace_target_rows(spark, tmp_path, rule, verdict):
    target_rows = [version(name, *case[0], "old") for name, case in MERGE_CASES.items()]
    source_rows = [version(name, *case[1], "new") for name, case in MERGE_CASES.items()]
    target_rows.append(version("only stored", 1, 1, "old"))
    source_rows.append(version("only offered", 1, 1, "new"))
    rows = index_by_key(
        build_merged_table(spark, tmp_path, target_rows, source_rows, rule).read(),
        "evaluation_id",
    )
    assert {name: row["status"] for name, row in rows.items()} == {
        **{
            name: "new" if case[verdict] else "old"
            for name, case in MERGE_CASES.items()
        },
        "only stored": "old",
        "only offered": "new",
    }


@pytest.mark.parametrize(
    "rule, statuses", [(UPSERT_IF_NEWER, ["new", "old"]), (NEWEST_WINS, ["new"])]
)
def test_null_ids_match_only_under_total_order_rule(spark, tmp_path, rule, statuses):
    target_rows = [version(None, 1, 1, "old")]
    source_rows = [version(None, 2, 1, "new")]
    table = build_merged_table(spark, tmp_path, target_rows, source_rows, rule)
    assert sorted(row["status"] for row in collect_rows(table.read())) == statuses


def test_duplicate_target_rows_are_compared_individually_and_not_deleted(
    spark, tmp_path
):
    target_rows = [version("a", day, 1, f"day {day}") for day in (1, 1, 3)]
    table = build_merged_table(
        spark, tmp_path, target_rows, [version("a", 2, 1, "day 2")], UPSERT_IF_NEWER
    )
    assert sorted(row["status"] for row in collect_rows(table.read())) == [
        "day 2",
        "day 2",
        "day 3",
    ]


def test_only_changed_partitions_are_rewritten(spark, tmp_path):
    target_rows = [version("moves", 1, 1, "old"), version("stays", 5, 1, "old")]
    source_rows = [version("moves", 2, 1, "new"), version("stays", 4, 1, "too old")]
    table = build_merged_table(
        spark, tmp_path, target_rows, source_rows, UPSERT_IF_NEWER
    )
    assert table.days_changed(1, table.version()) == {"2025-04-01", "2025-04-02"}
    assert table.read(["2025-04-01"]).isEmpty()


def test_merge_replaces_entire_row_and_is_idempotent(spark, tmp_path):
    target_rows = [
        version("a", 1, 1, "old") | {"store_id": "9"},
        version("b", 3, 1, "old"),
    ]
    raw_rows = [
        make_raw_row(
            name, BASE_TIME, evaluation_id=name, update_timestamp=make_timestamp(days=2)
        )
        for name in "ab"
    ]
    data_dir = append_input_rows(
        tmp_path / "in", staged_evaluations=target_rows, raw_events=raw_rows
    )

    first_run, second_run = (
        index_by_key(
            queries.merge_raw_into_staging(spark, data_dir, f"{tmp_path}/out"),
            "evaluation_id",
        )
        for _ in range(2)
    )
    assert (
        first_run["a"]["store_id"] is None and first_run["a"]["ingested_at"] > BASE_TIME
    )
    assert first_run["b"]["ingested_at"] == BASE_TIME
    assert second_run == first_run


def test_incremental_daily_table_matches_full_rebuild(spark, awkward_dir, tmp_path):
    queries.incremental_daily_refresh(spark, awkward_dir, str(tmp_path))
    daily_table = SnapshotTable(spark, f"{tmp_path}/daily_by_day", DAILY_BY_DAY)
    rebuilt_df = daily_rows(Warehouse(spark, str(tmp_path)).staging.read())
    assert_same_rows(collect_rows(daily_table.read()), collect_rows(rebuilt_df))
