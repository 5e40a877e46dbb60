"""Helpers for building and running Structured Streaming queries."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from creditweir.sources.tables import Table

PollInterval = float | None

# Vacuum interval in micro-batches, and the number of table versions retained for in-flight queries.
KEPT_BATCHES = 20


def build_foreach_batch_writer(
    stream_df: DataFrame,
    root: str,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
    tables_to_vacuum: Sequence[Table] = (),
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with each micro-batch and its ID.

    Checkpoints are stored under ``root``. The last batch is replayed after a failure, so
    ``process_batch`` must be idempotent. ``tables_to_vacuum`` lists the tables in which it leaves
    superseded data, which is removed periodically.
    """

    def process_and_vacuum(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, batch_id)
        if (batch_id + 1) % KEPT_BATCHES == 0:
            for table in tables_to_vacuum:
                table.remove_superseded(KEPT_BATCHES)

    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{root}/progress/{job_name}"
    )
    return writer.foreachBatch(process_and_vacuum)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data available since the last checkpoint, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def running(writer: DataStreamWriter, poll_seconds: float) -> Iterator[StreamingQuery]:
    """Run a query for the duration of a ``with`` block, triggering every ``poll_seconds``."""
    query = writer.trigger(
        processingTime=f"{round(1000 * poll_seconds)} milliseconds"
    ).start()
    try:
        yield query
    finally:
        query.stop()


def run_streams(
    writers: Sequence[DataStreamWriter], poll_seconds: PollInterval = None
) -> None:
    """Run the streams sequentially on available data, or concurrently if ``poll_seconds`` is set.

    Concurrent streams run until the process is interrupted, or any query fails or is stopped.
    """
    if poll_seconds is None:
        for writer in writers:
            run_available_now(writer)
        return
    with ExitStack() as stack:
        queries = [
            stack.enter_context(running(writer, poll_seconds)) for writer in writers
        ]
        while not any(query.awaitTermination(1) for query in queries):
            continue


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the table's latest commit recorded this batch, so a replay must be skipped."""
    return table.version().notes.get("batch_id") == batch_id


def select_payloads(raw: DataFrame) -> DataFrame:
    """Select payload and publish time, since Spark cannot prune columns across ``foreachBatch``."""
    return raw.select("payload", "published_at")
