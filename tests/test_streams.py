"""Test that streams match batch results regardless of input batching, ordering, restarts and replays."""

import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from creditweir import Warehouse
from creditweir.events.routing import decode_deliveries
from creditweir.plans import duckdb_sql as batch_sql
from creditweir.plans.layers import daily_rows, derive_tables
from creditweir.plans.queries import create_base_tables
from creditweir.sources.inputs import stream_table
from creditweir.streaming import queries, runner
from creditweir.streaming.consumer import (
    build_event_ledger,
    run_recovery_drill,
    continuous_consumer_stream,
)
from tests.made_up import (
    make_timestamp,
    make_delivery,
    make_envelope,
    payload,
    make_raw_row,
)
from tests.statements import SQL_BY_QUERY
from tests.support import (
    append_input_rows,
    assert_same_rows,
    index_by_key,
    collect_rows,
    run_sql,
)

NUM_INPUT_BATCHES = 2
ORDER_INDEPENDENT_QUERIES = [
    queries.outbox_to_topic,
    queries.publish_webhooks,
    queries.stream_approval_scoring,
    queries.stream_borrower_bursts,
    queries.stream_daily_analytics,
    queries.stream_decision_timeouts,
    queries.stream_dedup_deliveries,
    queries.stream_delivery_check,
    queries.stream_error_rate,
    queries.stream_late_event_upsert,
    queries.stream_online_features,
]


class StreamHarness:
    """Append input and run a stream over all available data, reusing the same output directory."""

    def __init__(self, spark, job, folder):
        self.data_dir = f"{folder}/in"
        self.output_dir = f"{folder}/out"
        self._run = lambda: job(spark, self.data_dir, self.output_dir)

    def __call__(self, **tables):
        append_input_rows(self.data_dir, **tables)
        return self._run()

    def lose_last_commit(self):
        """Delete each checkpoint's last commit to simulate a crash between a batch's writes and its commit."""
        for commits_dir in Path(self.output_dir).glob("progress/*/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", ORDER_INDEPENDENT_QUERIES)
def test_out_of_order_micro_batches_with_replay_match_batch_result(
    spark, awkward_tables, tmp_path, job
):
    harness = StreamHarness(spark, job, tmp_path)
    append_input_rows(
        harness.data_dir, staged_evaluations=awkward_tables["staged_evaluations"]
    )
    stream_inputs = {
        name: random.Random(2).sample(rows, len(rows))
        for name, rows in awkward_tables.items()
        if name != "staged_evaluations" and re.search(rf"\b{name}\b", SQL_BY_QUERY[job])
    }
    for batch_index in range(NUM_INPUT_BATCHES):
        harness(
            **{
                name: rows[batch_index::NUM_INPUT_BATCHES]
                for name, rows in stream_inputs.items()
            }
        )
    harness.lose_last_commit()
    assert_same_rows(
        collect_rows(harness()), run_sql(harness.data_dir, SQL_BY_QUERY[job])
    )


def test_consumer_resumes_without_data_loss_or_duplicates(
    spark, awkward_tables, tmp_path
):
    harness = StreamHarness(spark, queries.consume_deliveries, tmp_path)
    deliveries = awkward_tables["push_deliveries"]
    harness(
        push_deliveries=deliveries[:90],
        staged_evaluations=awkward_tables["staged_evaluations"],
    )
    harness(push_deliveries=deliveries[90:])
    harness.lose_last_commit()
    staging_df = harness(raw_events=[], quarantined_events=[])

    assert_same_rows(
        collect_rows(staging_df),
        run_sql(harness.data_dir, SQL_BY_QUERY[queries.consume_deliveries]),
    )
    warehouse = Warehouse(spark, harness.output_dir)
    for log_table, reference_sql in [
        (warehouse.raw, batch_sql.INGEST_RAW_EVENTS),
        (warehouse.quarantine, batch_sql.QUARANTINE_REJECTED_MESSAGES),
        (warehouse.audit, batch_sql.CONSUME_BATCH_WITH_AUDIT),
    ]:
        assert_same_rows(
            collect_rows(log_table.read()), run_sql(harness.data_dir, reference_sql)
        )
    assert_same_rows(
        collect_rows(warehouse.daily.read()), collect_rows(daily_rows(staging_df))
    )


def assert_layers_match_staging(warehouse):
    for name, expected_df in derive_tables(warehouse.staging.read()).items():
        actual_df = warehouse.tables()[name].read()
        assert_same_rows(
            collect_rows(actual_df), collect_rows(expected_df.drop("generated_at"))
        )


def test_consumer_deduplicates_tables_created_by_another_job(
    spark, awkward_dir, tmp_path
):
    create_base_tables(spark, awkward_dir, str(tmp_path))
    staging_df = queries.consume_deliveries(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        collect_rows(staging_df),
        run_sql(awkward_dir, SQL_BY_QUERY[queries.consume_deliveries]),
    )
    assert_layers_match_staging(Warehouse(spark, str(tmp_path)))


def test_continuous_consumer_processes_batches_expires_old_versions_and_resumes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "KEPT_BATCHES", 2)
    warehouse = Warehouse(spark, f"{tmp_path}/out")

    def consume(event_ids):
        with runner.running(
            continuous_consumer_stream(warehouse, f"{tmp_path}/in"), 0.05
        ) as query:
            for n in event_ids:
                event_payload = payload(
                    update_timestamp=make_timestamp(seconds=n), decision_approved="S"
                )
                append_input_rows(
                    tmp_path / "in",
                    push_deliveries=[
                        make_delivery(n, make_envelope(str(n), event_payload))
                    ],
                )
                while warehouse.audit.read().count() < 4 * n:
                    query.processAllAvailable()

    consume(range(1, 10))
    consume([10])
    row_counts = {
        name: table.read().count() for name, table in warehouse.tables().items()
    }
    assert row_counts == dict.fromkeys(row_counts, 1) | {
        "raw": 10,
        "audit": 40,
        "quarantine": 0,
    }
    assert collect_rows(warehouse.staging.read())[0][
        "update_timestamp"
    ] == make_timestamp(seconds=10)
    assert_layers_match_staging(warehouse)
    assert len(list(tmp_path.glob("out/staging/v*"))) == 3


def test_polling_streams_run_concurrently_until_one_is_stopped(
    spark, awkward_tables, tmp_path
):
    data_dir = f"{tmp_path}/in"
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            queries.outbox_to_layers, spark, data_dir, warehouse.root, 0.1
        )
        while len(spark.streams.active) < 2 and not future.done():
            time.sleep(0.1)
        append_input_rows(data_dir, outbox_events=awkward_tables["outbox_events"])
        while not warehouse.audit.days() and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active[:1]:
            query.stop()
        assert_same_rows(
            collect_rows(future.result()),
            run_sql(data_dir, SQL_BY_QUERY[queries.outbox_to_layers]),
        )
    assert not spark.streams.active


def test_end_to_end_pipeline_logs_each_outbox_row_exactly_once(
    spark, awkward_tables, tmp_path
):
    harness = StreamHarness(spark, queries.outbox_to_layers, tmp_path)
    outbox = awkward_tables["outbox_events"]
    first_run_rows = collect_rows(harness(outbox_events=outbox))
    assert_same_rows(collect_rows(harness()), first_run_rows)
    warehouse = Warehouse(spark, harness.output_dir)
    raw_count = warehouse.raw.read().count()
    quarantine_count = warehouse.quarantine.read().count()
    assert raw_count + quarantine_count == len(outbox)
    assert warehouse.audit.read().count() == 4 * raw_count + quarantine_count


def test_recovery_drill_injects_failure_into_only_one_batch(spark, tmp_path):
    for event_id in (1, 2):
        body = make_envelope(str(event_id), payload(evaluation_id=f"e{event_id}"))
        append_input_rows(
            tmp_path / "in", push_deliveries=[make_delivery(event_id, body)]
        )
    deliveries_df = stream_table(
        spark, f"{tmp_path}/in", "push_deliveries", files_per_batch=1
    )
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    run_recovery_drill(warehouse, decode_deliveries(deliveries_df), "deliveries")

    count_columns = (
        "raw_rows",
        "success_audits",
        "failure_audits",
        "failure_quarantines",
    )
    event_counts = sorted(
        [row[name] for name in count_columns]
        for row in collect_rows(build_event_ledger(warehouse))
    )
    assert event_counts == [[1, 4, 0, 0], [1, 4, 1, 1]]


def test_timeout_alert_fires_and_is_retracted_by_late_arriving_decision(
    spark, tmp_path
):
    harness = StreamHarness(spark, queries.stream_decision_timeouts, tmp_path)

    def ingest_and_get_alerts(published_at, **columns):
        alerts_df = harness(raw_events=[make_raw_row("1", published_at, **columns)])
        return list(index_by_key(alerts_df, "evaluation_id"))

    assert (
        ingest_and_get_alerts(
            make_timestamp(hours=24), update_timestamp=make_timestamp()
        )
        == []
    )
    assert ingest_and_get_alerts(make_timestamp(days=3), evaluation_id=None) == ["a"]
    assert (
        ingest_and_get_alerts(
            make_timestamp(days=2),
            update_timestamp=make_timestamp(hours=24),
            status="DENIED",
        )
        == []
    )


def test_late_arriving_open_event_is_matched_to_earlier_decision(spark, tmp_path):
    harness = StreamHarness(spark, queries.stream_decision_timeouts, tmp_path)

    def ingest_and_get_alert_times(**days_by_status):
        status_events = [
            make_raw_row(
                "1",
                make_timestamp(days=40),
                status=status,
                update_timestamp=make_timestamp(days=day),
            )
            for status, days in days_by_status.items()
            for day in days
        ]
        [alert] = collect_rows(harness(raw_events=status_events))
        return alert["opened_at"], alert["decided_at"]

    assert ingest_and_get_alert_times(
        PENDING=range(5, 30), DENIED=[3, *range(7, 30)]
    ) == (make_timestamp(days=5), make_timestamp(days=7))
    assert ingest_and_get_alert_times(PENDING=[1]) == (
        make_timestamp(days=1),
        make_timestamp(days=3),
    )


def test_delivery_state_transitions_from_waiting_to_overdue_to_late(spark, tmp_path):
    harness = StreamHarness(spark, queries.stream_delivery_check, tmp_path)

    def ingest_and_get_state(**tables):
        return index_by_key(harness(**tables), "event_id")["1"]["delivery_state"]

    outbox = [{"event_id": "1", "event_timestamp": make_timestamp()}]
    assert ingest_and_get_state(outbox_events=outbox, raw_events=[]) == "waiting"
    assert (
        ingest_and_get_state(raw_events=[make_raw_row(None, make_timestamp(days=2))])
        == "overdue"
    )
    assert (
        ingest_and_get_state(
            raw_events=[make_raw_row("1", make_timestamp(minutes=10, microseconds=1))]
        )
        == "late"
    )


def test_late_arriving_request_merges_two_bursts_across_midnight(spark, tmp_path):
    harness = StreamHarness(spark, queries.stream_borrower_bursts, tmp_path)

    def ingest_and_get_bursts(*minutes):
        requests = [
            make_raw_row(
                str(m),
                make_timestamp(),
                evaluation_id=f"e{m}",
                creation_timestamp=make_timestamp(minutes=m),
            )
            for m in minutes
        ]
        bursts = collect_rows(harness(raw_events=requests))
        return sorted(
            (row["burst_start"], row["burst_end"], row["evaluations"]) for row in bursts
        )

    assert ingest_and_get_bursts(80, 90, 150, 155) == [
        (make_timestamp(minutes=80), make_timestamp(minutes=90), 2),
        (make_timestamp(minutes=150), make_timestamp(minutes=155), 2),
    ]
    assert ingest_and_get_bursts(120) == [
        (make_timestamp(minutes=80), make_timestamp(minutes=155), 5)
    ]
    # Sessions longer than a day are also counted in full.
    assert ingest_and_get_bursts(*range(180, 6000, 30))[0][2] == 199
    assert ingest_and_get_bursts(6000) == [
        (make_timestamp(minutes=80), make_timestamp(minutes=6000), 200)
    ]
