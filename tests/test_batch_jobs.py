"""Tests for the output tables and idempotency of the batch jobs."""

import json
from collections import Counter, defaultdict

import pytest

from creditweir import Warehouse
from creditweir.plans import layers, queries
from creditweir.sources.inputs import read_table
from creditweir.sources.tables import LogTable
from tests.made_up import make_timestamp
from tests.statements import SQL_BY_QUERY
from tests.support import append_input_rows, assert_same_rows, collect_rows, run_sql


@pytest.mark.parametrize(
    "job, log, source",
    [
        (queries.ingest_raw_events, "raw", "raw_events"),
        (queries.quarantine_rejected_messages, "quarantine", "quarantined_events"),
    ],
)
def test_append_preserves_existing_rows_and_is_idempotent(
    spark, awkward_dir, tmp_path, job, log, source
):
    appended = collect_rows(job(spark, awkward_dir, str(tmp_path)))
    assert job(spark, awkward_dir, str(tmp_path)).isEmpty()
    stored_df = Warehouse(spark, str(tmp_path)).tables()[log].read()
    assert_same_rows(
        collect_rows(stored_df),
        collect_rows(read_table(spark, awkward_dir, source)) + appended,
    )


@pytest.mark.parametrize(
    "job, others",
    [
        (queries.create_base_tables, {}),
        (
            queries.refresh_analytics,
            {"detail": queries.analytics_detail, "kpis": queries.analytics_kpis},
        ),
        (
            queries.refresh_ml,
            {
                "training": queries.ml_training_rows,
                "online": queries.ml_online_features,
            },
        ),
    ],
)
def test_rerun_overwrites_all_output_tables(spark, awkward_dir, tmp_path, job, others):
    job(spark, awkward_dir, str(tmp_path))
    rerun_df = job(spark, awkward_dir, str(tmp_path))
    assert_same_rows(collect_rows(rerun_df), run_sql(awkward_dir, SQL_BY_QUERY[job]))
    tables = Warehouse(spark, str(tmp_path)).tables()
    for name, query in others.items():
        assert_same_rows(
            collect_rows(tables[name].read()), run_sql(awkward_dir, SQL_BY_QUERY[query])
        )


def test_backfill_accounts_for_every_outbox_event(
    spark, awkward_dir, awkward_tables, tmp_path
):
    changes = collect_rows(
        queries.backfill_from_outbox(spark, awkward_dir, str(tmp_path))
    )
    warehouse = Warehouse(spark, str(tmp_path))
    rows_after = {
        name: collect_rows(table.read())
        for name, table in warehouse.base_tables().items()
    }

    def count_by_event_id(*logs):
        return Counter(row.get("event_id") for log in logs for row in log)

    counts_before = count_by_event_id(
        awkward_tables["raw_events"], awkward_tables["quarantined_events"]
    )
    missing_ids = (
        count_by_event_id(awkward_tables["outbox_events"]).keys() - counts_before.keys()
    )
    assert count_by_event_id(
        rows_after["raw"], rows_after["quarantine"]
    ) - counts_before == Counter(missing_ids)
    staged_keys = {
        (row["evaluation_id"], row["source_uuid"]) for row in rows_after["staging"]
    }
    assert {
        (row["evaluation_id"], row["source_uuid"]) for row in changes
    } <= staged_keys

    assert queries.backfill_from_outbox(spark, awkward_dir, str(tmp_path)).isEmpty()
    for name, table in warehouse.base_tables().items():
        assert_same_rows(collect_rows(table.read()), rows_after[name])


def test_replay_logs_and_audits_each_event_once(
    spark, awkward_dir, awkward_tables, tmp_path
):
    recovered = collect_rows(
        queries.replay_quarantine(spark, awkward_dir, str(tmp_path))
    )
    assert queries.replay_quarantine(spark, awkward_dir, str(tmp_path)).isEmpty()

    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.raw.read().count() == len(awkward_tables["raw_events"]) + len(
        recovered
    )
    audit_fields = {"status": "SUCCESS", "stage": "raw_insert"}
    expected = [audit_fields | {"event_id": row["event_id"]} for row in recovered]
    assert_same_rows(collect_rows(warehouse.audit.read()), expected)


@pytest.mark.parametrize("log", ["raw", "audit"])
def test_rerun_completes_interrupted_replay(
    spark, awkward_dir, tmp_path, monkeypatch, log
):
    original_append = LogTable.append

    def append_or_fail(table, df):
        if table.path.endswith(log):
            raise OSError("made to fail")
        original_append(table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(LogTable, "append", append_or_fail)
        queries.replay_quarantine(spark, awkward_dir, str(tmp_path))
    recovered = collect_rows(
        queries.replay_quarantine(spark, awkward_dir, str(tmp_path))
    )

    assert_same_rows(
        recovered, run_sql(awkward_dir, SQL_BY_QUERY[queries.replay_quarantine])
    )
    warehouse = Warehouse(spark, str(tmp_path))
    appended_count = (
        warehouse.raw.read().count()
        - read_table(spark, awkward_dir, "raw_events").count()
    )
    assert appended_count == warehouse.audit.read().count() == len(recovered)


def test_failed_feature_write_leaves_all_ml_tables_unchanged(
    spark, awkward_dir, tmp_path
):
    queries.refresh_ml(spark, awkward_dir, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    # Only the feature table reads store_id for unlabeled rows, so only its write fails.
    failing_df = read_table(spark, awkward_dir, "staged_evaluations").selectExpr(
        "* EXCEPT (store_id)",
        "if(decision_approved IS NULL, raise_error('made to fail'), store_id) AS store_id",
    )
    with pytest.raises(Exception, match="made to fail"):
        layers.rebuild_ml(warehouse, failing_df)
    tables = (warehouse.features, warehouse.training, warehouse.online)
    assert [table.version().number for table in tables] == [1, 1, 1]


def test_backfill_number_parsing_is_unaffected_by_unicode_escapes(spark, tmp_path):
    outbox = [
        {
            "event_id": str(n),
            "event_timestamp": make_timestamp(),
            "payload": f"""{{"id": "{n}", "document": "{letter}", "issuer_id": 1.50, "status": null,
                "datastream_metadata": {{"source_timestamp": 612.0}}}}""",
        }
        for n, letter in enumerate(["é", r"\u00e9"])
    ]
    empty_tables = dict.fromkeys(
        ["raw_events", "quarantined_events", "staged_evaluations"], ()
    )
    result_df = queries.backfill_from_outbox(
        spark, append_input_rows(tmp_path, outbox_events=outbox, **empty_tables)
    )
    expected = {"document": "é", "issuer_id": "1.50", "source_timestamp": None}
    assert_same_rows(collect_rows(result_df), [expected] * 2)


def test_preview_returns_up_to_1000_complete_rows_per_table(spark, sample_dir):
    row_numbers_by_table = defaultdict(list)
    for row in collect_rows(queries.inspect_layer_tables(spark, sample_dir)):
        assert len(json.loads(row["row_json"])) == row["column_count"]
        row_numbers_by_table[row["table_name"], row["column_count"]].append(
            row["row_no"]
        )

    column_counts = {"raw": 6, "staging": 27, "quarantine": 8, "audit": 8, "detail": 28}
    column_counts |= {
        "daily": 11,
        "kpis": 8,
        "features": 23,
        "training": 23,
        "online": 13,
    }
    row_counts = {
        "kpis": 1,
        "quarantine": read_table(spark, sample_dir, "quarantined_events").count(),
    }
    assert {
        table: sorted(row_numbers)
        for table, row_numbers in row_numbers_by_table.items()
    } == {
        (name, num_cols): list(range(1, row_counts.get(name, 1000) + 1))
        for name, num_cols in column_counts.items()
    }


def test_warehouse_preview_shows_stored_tables(spark, awkward_dir, empty_dir, tmp_path):
    queries.create_base_tables(spark, empty_dir, str(tmp_path))
    queries.refresh_ml(spark, awkward_dir, str(tmp_path))
    preview_rows = collect_rows(queries.inspect_layer_tables(spark, str(tmp_path)))
    assert {row["table_name"] for row in preview_rows} == {
        "kpis",
        "features",
        "training",
        "online",
    }
