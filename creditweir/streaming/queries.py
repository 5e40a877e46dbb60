"""Entry points that run each streaming job over the available input and return its output.

Tables and checkpoints are stored under ``output_dir``, which defaults to a new subdirectory of the
cluster's checkpoint directory. Rerunning a job with the same directory processes only new files.
If ``poll_seconds`` is set, the job polls for new files at that interval until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from creditweir.events.envelopes import (
    extract_envelope_headers,
    build_outbox_messages,
    build_webhook_messages,
    build_webhook_responses,
)
from creditweir.events.routing import decode_deliveries, receive_messages
from creditweir.events.versions import VERSION_COLUMNS
from creditweir.models import approval
from creditweir.models.store import ModelStore
from creditweir.plans.consumer import Consumer
from creditweir.sources.inputs import (
    load_base_tables,
    read_table,
    stream_table,
    stream_table_for_parsing,
)
from creditweir.sources.scratch import resolve_output_folder
from creditweir.sources.topic import Topic
from creditweir.sources.warehouse import Warehouse
from creditweir.streaming.bursts import BorrowerBursts
from creditweir.streaming.consumer import (
    consume_day_by_day,
    consumer_stream,
    evaluation_ledger,
    build_event_ledger,
    run_recovery_drill,
)
from creditweir.streaming.current_state import (
    DailyAnalytics,
    EvaluationState,
    OnlineFeatures,
)
from creditweir.streaming.deadlines import DecisionTimeouts, DeliveryCheck
from creditweir.streaming.deduplication import DeduplicatedMessageLog
from creditweir.streaming.error_rate import ErrorRate
from creditweir.streaming.runner import PollInterval, run_streams
from creditweir.streaming.scoring import ApprovalScores


def outbox_to_topic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: PollInterval = None,
) -> DataFrame:
    """Publish one envelope per outbox row and return the topic's messages with parsed headers."""
    topic = Topic(spark, resolve_output_folder(spark, output_dir), "outbox")
    messages = build_outbox_messages(
        stream_table_for_parsing(spark, data_dir, "outbox_events")
    )
    run_streams([topic.writer(messages)], poll_seconds)
    return extract_envelope_headers(topic.read())


def publish_webhooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: PollInterval = None,
) -> DataFrame:
    """Publish every webhook body that is non-empty JSON, and return each request's outcome."""
    topic = Topic(spark, resolve_output_folder(spark, output_dir), "webhooks")
    # List the input files first so that requests arriving mid-run are not reported as rejected.
    requests = read_table(spark, data_dir, "webhook_requests")
    messages = build_webhook_messages(
        stream_table_for_parsing(spark, data_dir, "webhook_requests")
    )
    run_streams([topic.writer(messages)], poll_seconds)
    return build_webhook_responses(requests, topic.read())


def consume_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: PollInterval = None,
) -> DataFrame:
    """Seed staging if needed, consume deliveries into all ten tables and return the staging table."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    consumer = Consumer(warehouse)
    if not warehouse.staging.exists():
        consumer.seed(read_table(spark, data_dir, "staged_evaluations"))
    messages = decode_deliveries(
        stream_table_for_parsing(spark, data_dir, "push_deliveries")
    )
    run_streams([consumer_stream(consumer, messages, "deliveries")], poll_seconds)
    return warehouse.staging.read()


def consume_continuously(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the historical tables, then replay deliveries day by day through one running consumer."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    load_base_tables(warehouse, data_dir)
    consume_day_by_day(warehouse, read_table(spark, data_dir, "push_deliveries"))
    return evaluation_ledger(warehouse)


def consume_with_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a merge failure and restart, and return each event's row counts and staged state."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    messages = decode_deliveries(
        stream_table_for_parsing(spark, data_dir, "push_deliveries")
    )
    run_recovery_drill(warehouse, messages, "deliveries")
    return build_event_ledger(warehouse)


def outbox_to_layers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: PollInterval = None,
) -> DataFrame:
    """Run the end-to-end pipeline (outbox to topic to all ten tables) and return the daily table."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    warehouse.create_missing()
    topic = Topic(spark, warehouse.root, "outbox")
    messages = build_outbox_messages(
        stream_table_for_parsing(spark, data_dir, "outbox_events")
    )
    consumer = Consumer(warehouse, first_by="event_timestamp")
    consumer_writer = consumer_stream(
        consumer, receive_messages(topic.subscribe()), "outbox"
    )
    run_streams([topic.writer(messages), consumer_writer], poll_seconds)
    return warehouse.daily.read()


def stream_late_event_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: PollInterval = None,
) -> DataFrame:
    """Upsert out-of-order events into the staged state and return evaluations that received events."""
    state = EvaluationState(spark, resolve_output_folder(spark, output_dir))
    state.seed(read_table(spark, data_dir, "staged_evaluations"))
    run_streams(
        [state.writer(stream_table_for_parsing(spark, data_dir, "raw_events"))],
        poll_seconds,
    )
    output_cols = (
        "evaluation_id",
        "document",
        "issuer_id",
        "status",
        *VERSION_COLUMNS,
        "source_uuid",
    )
    return (
        state.read()
        .filter("arrivals > 0")
        .selectExpr(*output_cols, "origin", "arrivals")
    )


def stream_daily_analytics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: PollInterval = None,
) -> DataFrame:
    """Incrementally refresh the daily aggregates from the event stream."""
    daily = DailyAnalytics(spark, resolve_output_folder(spark, output_dir))
    run_streams(
        [daily.writer(stream_table_for_parsing(spark, data_dir, "raw_events"))],
        poll_seconds,
    )
    return daily.read()


def stream_online_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: PollInterval = None,
) -> DataFrame:
    """Update the online feature table from the event stream."""
    features = OnlineFeatures(spark, resolve_output_folder(spark, output_dir))
    run_streams(
        [features.writer(stream_table_for_parsing(spark, data_dir, "raw_events"))],
        poll_seconds,
    )
    return features.read()


def stream_dedup_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: PollInterval = None,
) -> DataFrame:
    """Deduplicate push deliveries and return the unique messages."""
    message_log = DeduplicatedMessageLog(
        spark, resolve_output_folder(spark, output_dir)
    )
    run_streams(
        [message_log.writer(stream_table(spark, data_dir, "push_deliveries"))],
        poll_seconds,
    )
    return message_log.read()


def stream_error_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: PollInterval = None,
) -> DataFrame:
    """Count accepted events and errors in sliding one-hour windows."""
    error_rate = ErrorRate(spark, resolve_output_folder(spark, output_dir))
    run_streams(
        [error_rate.writer(stream_table(spark, data_dir, "audit_log"))], poll_seconds
    )
    return error_rate.read()


def stream_delivery_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: PollInterval = None,
) -> DataFrame:
    """Classify each outbox event as on time, late, overdue or waiting."""
    delivery_check = DeliveryCheck(spark, resolve_output_folder(spark, output_dir))
    outbox_events = stream_table(spark, data_dir, "outbox_events")
    run_streams(
        [
            delivery_check.writer(
                outbox_events, stream_table(spark, data_dir, "raw_events")
            )
        ],
        poll_seconds,
    )
    return delivery_check.read()


def stream_borrower_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: PollInterval = None,
) -> DataFrame:
    """Detect borrowers who request several evaluations in quick succession."""
    bursts = BorrowerBursts(spark, resolve_output_folder(spark, output_dir))
    run_streams(
        [bursts.writer(stream_table_for_parsing(spark, data_dir, "raw_events"))],
        poll_seconds,
    )
    return bursts.read()


def stream_decision_timeouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: PollInterval = None,
) -> DataFrame:
    """Raise an alert for each evaluation that stays undecided for more than 24 hours."""
    timeouts = DecisionTimeouts(spark, resolve_output_folder(spark, output_dir))
    run_streams(
        [timeouts.writer(stream_table_for_parsing(spark, data_dir, "raw_events"))],
        poll_seconds,
    )
    return timeouts.read()


def stream_approval_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    poll_seconds: PollInterval = None,
) -> DataFrame:
    """Score incoming evaluations. The first run trains the model on staging data and saves it."""
    root = resolve_output_folder(spark, output_dir)
    model_store = ModelStore(spark, f"{root}/scoring_model")
    if not model_store.exists():
        model_store.save(
            approval.train(read_table(spark, data_dir, "staged_evaluations"))
        )
    scores = ApprovalScores(spark, root)
    run_streams(
        [
            scores.writer(
                stream_table_for_parsing(spark, data_dir, "raw_events"),
                model_store.load(),
            )
        ],
        poll_seconds,
    )
    return scores.read()
