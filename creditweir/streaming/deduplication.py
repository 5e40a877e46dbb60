"""Deduplicate at-least-once deliveries so that each message is written exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from creditweir.operators.joins import filter_new_keys
from creditweir.sources import schemas
from creditweir.sources.scratch import Scratch
from creditweir.sources.tables import (
    Layout,
    LogTable,
    day_partition_expr,
    distinct_days,
)
from creditweir.streaming.runner import build_foreach_batch_writer

_MESSAGE_KEY = (
    "struct(message_id, publish_time, sha2(data, 256) AS digest) AS message_key"
)
_LAYOUT = Layout(
    schemas.select_fields(schemas.PUSH_MESSAGE, "message_id", "publish_time", "data"),
    "publish_time",
    ("message_id",),
)


class DeduplicatedMessageLog:
    """An append-only message log that also serves as the deduplication state.

    A redelivery keeps its original publish time, so it maps to the same day partition however late
    it arrives. Each micro-batch therefore reads only the partitions for its own publish dates.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._log = LogTable(spark, f"{root}/unique_messages", _LAYOUT)

    def writer(self, deliveries: DataFrame) -> DataStreamWriter:
        """Return a stream writer that deduplicates push deliveries, dropping null message IDs."""
        messages = deliveries.select("message.*").filter("message_id IS NOT NULL")
        return build_foreach_batch_writer(
            messages, self._root, "unique_messages", self._apply
        )

    def read(self) -> DataFrame:
        """Return all deduplicated messages."""
        return self._log.read()

    def _apply(self, messages: DataFrame, _batch_id: int) -> None:
        with Scratch(self._log.spark) as scratch:
            distinct_messages = scratch.materialize(
                messages.distinct().selectExpr("*", _MESSAGE_KEY)
            )
            existing_messages = self._log.read(
                distinct_days(distinct_messages, day_partition_expr("publish_time"))
            )
            self._log.append(
                filter_new_keys(
                    distinct_messages,
                    existing_messages.selectExpr(_MESSAGE_KEY),
                    "message_key",
                )
            )
