"""A file-backed message topic stored as UTF-8 JSON Lines, one message per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from creditweir.functions.json_values import TIMESTAMP_FORMAT
from creditweir.session import configure
from creditweir.sources import schemas
from creditweir.sources.folders import Folder
from creditweir.sources.inputs import file_stream


class Topic:
    """A named topic under ``root``, with one publishing stream and any number of subscribers."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self._spark = configure(spark)
        self._messages = f"{root}/topics/{name}"
        self._progress = f"{root}/progress/publisher-{name}"

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        """Build a stream writer that appends messages exactly once via Spark's file sink."""
        return (
            messages_df.selectExpr(*schemas.TOPIC_MESSAGE.names)
            .writeStream.format("json")
            .option("path", self._messages)
            .option("checkpointLocation", self._progress)
            .option("timestampFormat", TIMESTAMP_FORMAT)
        )

    def read(self) -> DataFrame:
        """Read all committed messages."""
        return self._spark.read.json(self._messages, schema=schemas.TOPIC_MESSAGE)

    def subscribe(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream committed messages, splitting any backlog into bounded micro-batches."""
        # Create the sink's commit log folder so that a subscriber can start before the publisher.
        Folder(self._spark, self._messages).make("_spark_metadata")
        return file_stream(self._spark, schemas.TOPIC_MESSAGE, files_per_batch).json(
            self._messages
        )
