from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from creditweir import Warehouse
from creditweir.monitoring.queries import audit_reconciliation
from creditweir.plans.layers import update_derived
from creditweir.plans.queries import create_base_tables, merge_change_feed
from creditweir.sources import folders, schemas, scratch, tables
from creditweir.sources.folders import Folder
from creditweir.sources.inputs import load_base_tables
from creditweir.sources.tables import Layout, LogTable, SnapshotTable
from creditweir.streaming.queries import stream_error_rate
from tests.made_up import make_timestamp
from tests.statements import SQL_BY_QUERY
from tests.support import (
    append_input_rows,
    assert_same_rows,
    make_df,
    collect_rows,
    count_rows_read,
    run_sql,
)

EVENT_SCHEMA = schemas.struct(name="string", happened_at="timestamp")
LAYOUT = Layout(EVENT_SCHEMA, "happened_at", ("name",))


def make_events_df(spark, **days):
    rows = [
        {"name": n, "happened_at": None if d is None else make_timestamp(days=d)}
        for n, d in days.items()
    ]
    return make_df(spark, rows, EVENT_SCHEMA)


def names(df):
    return "".join(sorted(row["name"] for row in collect_rows(df)))


def files(table):
    return {Path(urlparse(file).path) for file in table.read().inputFiles()}


@pytest.fixture
def table(spark, tmp_path):
    snapshot = SnapshotTable(spark, str(tmp_path), LAYOUT)
    snapshot.replace(make_events_df(spark, c=1, a=1, b=1, d=2, e=None))
    return snapshot


def test_rows_are_partitioned_by_utc_day_and_sorted_within_files(table):
    names_by_partition = {
        f.parent.name: pq.ParquetFile(f).read()["name"].to_pylist()
        for f in files(table)
    }
    assert names_by_partition == {
        "partition_date=2025-04-01": ["a", "b", "c"],
        "partition_date=2025-04-02": ["d"],
        "partition_date=__HIVE_DEFAULT_PARTITION__": ["e"],
    }
    assert table.read().schema == EVENT_SCHEMA
    assert names(table.read(["2025-04-02", "2030-01-01"])) == "d"


@pytest.mark.parametrize("name", ["string(id % 1000)", "'all alike'"])
def test_large_partition_is_split_into_files_by_sort_key_range(
    spark, table, settings, name
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(80_000, numPartitions=8)
    table.replace(
        df.selectExpr(f"{name} AS name", "timestamp_seconds(0) AS happened_at")
    )
    names_per_file = sorted(
        pq.ParquetFile(file).read()["name"].to_pylist() for file in files(table)
    )
    assert max(map(len, names_per_file)) <= 20_000
    assert sum(names_per_file, []) == sorted(sum(names_per_file, []))


def test_derived_tables_range_shuffle_only_large_partitions(
    spark, tmp_path, settings, monkeypatch
):
    def repartition_spy(df, *args):
        shuffled_row_counts.append(df.count())
        return original_repartition(df, *args)

    def read_statuses_per_file(table, day):
        partition_files = [
            file for file in files(table) if file.parent.name.endswith(day)
        ]
        return sorted(
            pq.ParquetFile(file).read()["status"].to_pylist()
            for file in partition_files
        )

    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(tables, "_MAX_LIGHT_DAY_ROWS", 300, raising=False)
    staged_rows = [
        {
            "document": str(n),
            "status": str(n % 7),
            "update_timestamp": make_timestamp(days=1 + (n >= 300)),
        }
        for n in range(700)
    ]
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    load_base_tables(
        warehouse,
        append_input_rows(tmp_path / "in", staged_evaluations=staged_rows),
        "staging",
    )
    dataframe_cls = type(spark.range(0))
    shuffled_row_counts = []
    original_repartition = dataframe_cls.repartitionByRange
    monkeypatch.setattr(dataframe_cls, "repartitionByRange", repartition_spy)
    update_derived(warehouse)

    assert shuffled_row_counts == [400, 400, 400]
    for table in (warehouse.detail, warehouse.features):
        assert read_statuses_per_file(table, "04-01") == [
            sorted(row["status"] for row in staged_rows[:300])
        ]
        statuses_per_file = read_statuses_per_file(table, "04-02")
        assert len(statuses_per_file) > 1 and sum(statuses_per_file, []) == sorted(
            row["status"] for row in staged_rows[300:]
        )


@pytest.mark.parametrize("days", [[], [None], [1], [None, *range(1, 20)]])
def test_small_partitions_are_written_without_sampling(spark, table, days):
    day_by_name = {f"{day}-{n}": day for day in days for n in (3, 1, 2)}
    events_df = scratch.materialize(make_events_df(spark, **day_by_name))
    small_partitions = table.light_days(events_df)
    assert count_rows_read(
        spark, lambda: table.replace(events_df, small_partitions)
    ) == len(day_by_name)
    names_per_file = [
        pq.ParquetFile(file).read()["name"].to_pylist() for file in files(table)
    ]
    assert sorted(names_per_file) == sorted(
        [f"{day}-{n}" for n in (1, 2, 3)] for day in days
    )


def test_read_dates_prunes_partitions(table):
    df = table.read_dates(date(2025, 4, 2), date(9999, 1, 1))
    assert names(df) == "d" and len(df.inputFiles()) == 1
    assert names(table.read_dates(date(2020, 1, 1), date(2025, 3, 31))) == ""


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = make_events_df(spark, x=1, y=2).selectExpr(
        "if(name = 'y', raise_error('made to fail'), name) AS name", "happened_at"
    )
    with pytest.raises(Exception, match="made to fail"):
        table.replace(failing_df)
    assert names(table.read()) == "abcde"
    table.replace(make_events_df(spark, z=1))
    assert names(table.read()) == "z"


def test_replace_days_preserves_files_in_other_partitions(spark, table):
    files_before = files(table)
    initial_version = table.version()
    table.replace_days(make_events_df(spark, f=3), ["2025-04-02", "2025-04-03"])
    assert names(table.read()) == "abcef"
    assert len(files_before & files(table)) == 2
    assert table.days_changed(initial_version.number, table.version()) == {
        "2025-04-02",
        "2025-04-03",
    }
    assert names(table.read(version=initial_version)) == "abcde"


def test_replace_days_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="2025-04-01"):
        table.replace_days(make_events_df(spark, f=1), ["2025-04-02"])
    assert names(table.read()) == "abcde"


def test_superseded_folders_contain_all_stale_files_and_no_current_files(spark, table):
    files_before = files(table)
    table.replace_days(make_events_df(spark, f=2), ["2025-04-02"])
    files_before |= files(table)
    table.replace_days(make_events_df(spark, g=2), ["2025-04-02"])
    superseded_files = {
        f
        for folder in table.superseded_folders()
        for f in Path(folder).rglob("*.parquet")
    }
    assert superseded_files == files_before - files(table)


def test_remove_superseded_deletes_only_stale_files_from_current_run(
    spark, table, monkeypatch
):
    def list_files_on_disk():
        return set(Path(table.path).rglob("*.parquet"))

    previous_run_files = files(table)
    monkeypatch.setattr(folders, "_own_folders", set())
    for name in "xyz":
        table.replace(make_events_df(spark, **{name: 1}))
    table.remove_superseded(keep_versions=1)
    assert names(table.read(version=table.version(3))) == "y"
    assert len(list_files_on_disk() - previous_run_files) == 2
    table.remove_superseded()
    assert list_files_on_disk() == previous_run_files | files(table)


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    def fail_publish(_version):
        raise OSError("made to fail")

    log = LogTable(spark, str(tmp_path), LAYOUT)
    log.append(make_events_df(spark, b=1, c=2))
    log.append(make_events_df(spark, b=1, a=1))
    files_before = files(log)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(log, "_publish", fail_publish)
        log.compact()
    assert names(log.read()) == "abbc"

    assert log.compact() == {"2025-04-01"}
    assert names(log.read()) == "abbc" and len(files_before & files(log)) == 1
    assert set(tmp_path.rglob("*.parquet")) == files(log) and len(files(log)) == 2
    assert log.compact() == set()

    log.append(make_events_df(spark, d=2, e=3))
    assert names(log.read()) == names(
        spark.read.parquet(log.location(), recursiveFileLookup=True)
    )
    assert log.compact() == {"2025-04-02"}
    assert names(log.read()) == "abbcde"


def test_sql_joins_latest_table_versions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.raw.append(make_df(spark, [{"entity_id": "a"}], schemas.RAW))
    query = "SELECT status AS name FROM Staging JOIN raw ON entity_id = evaluation_id"
    for status in ("old", "new"):
        row = {"evaluation_id": "a", "status": status}
        warehouse.staging.replace(make_df(spark, [row], schemas.STAGING))
        assert names(warehouse.sql(query)) == status
    for name, table in warehouse.tables().items():
        assert warehouse.sql(f"FROM {name}").schema == table.layout.schema


def test_append_and_read_returns_only_appended_rows(spark, tmp_path):
    log = LogTable(spark, str(tmp_path), LAYOUT)
    log.append(make_events_df(spark, a=1))
    files_before = files(log)
    days = ["2025-04-01", "2025-04-02"]
    assert names(log.append_and_read(make_events_df(spark), days)) == ""
    assert names(log.append_and_read(make_events_df(spark, b=1, c=2), days)) == "bc"
    assert names(log.read()) == "abc"
    assert files_before < files(log)


def test_append_ignores_uncommitted_files_from_interrupted_write(spark, tmp_path):
    log = LogTable(spark, str(tmp_path), LAYOUT)
    log.append(make_events_df(spark, a=1))
    [data_file] = files(log)
    orphaned_task_dir = (
        data_file.parents[1]
        / "_temporary/0/task_1_0001_m_000000"
        / data_file.parent.name
    )
    orphaned_task_dir.mkdir(parents=True)
    (orphaned_task_dir / "part-0.parquet").write_bytes(data_file.read_bytes())
    log.append(make_events_df(spark, b=1))
    assert names(log.read()) == "ab"


def test_warehouse_serves_as_input_for_reports_and_streams(
    spark, awkward_dir, tmp_path
):
    create_base_tables(spark, awkward_dir, str(tmp_path))
    for query in (audit_reconciliation, merge_change_feed, stream_error_rate):
        assert_same_rows(
            collect_rows(query(spark, str(tmp_path))),
            run_sql(awkward_dir, SQL_BY_QUERY[query]),
        )


def test_create_truncates_table_but_create_missing_preserves_rows(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create_missing()
    for table in warehouse.tables().values():
        assert table.read().schema == table.layout.schema and table.read().isEmpty()

    warehouse.raw.append(
        make_df(
            spark, [{"payload": "{}", "published_at": make_timestamp()}], schemas.RAW
        )
    )
    warehouse.create_missing()
    assert warehouse.raw.read().count() == 1
    warehouse.raw.create()
    assert warehouse.raw.read().isEmpty()


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "première")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    assert folder.read_text("note") == "première"


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    retained_df = scratch.materialize(spark.range(3))
    with scratch.Scratch(spark) as scoped_scratch:
        temp_file = Path(
            urlparse(scoped_scratch.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert temp_file.is_relative_to(checkpoint_dir) and temp_file.exists()
    assert not temp_file.exists()
    assert retained_df.count() == 3

    (checkpoint_dir / "step-of-another-run").mkdir()
    scratch.release_intermediates(spark)
    assert list(checkpoint_dir.glob("step-*")) == [
        checkpoint_dir / "step-of-another-run"
    ]


def test_scratch_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda _key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(spark, "step")
