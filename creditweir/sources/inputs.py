"""Readers for the input tables.

A data folder stores each table as a Parquet file or folder named ``<name>.parquet``. A warehouse
root can also be used as the data folder for its four base tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from creditweir.functions.json_values import TIMESTAMP_FORMAT
from creditweir.session import run_concurrently, configure
from creditweir.sources import schemas
from creditweir.sources.folders import Folder
from creditweir.sources.tables import LogTable, Table
from creditweir.sources.warehouse import Warehouse

INPUT_SCHEMAS = {
    "outbox_events": schemas.OUTBOX,
    "webhook_requests": schemas.WEBHOOK_REQUEST,
    "push_deliveries": schemas.DELIVERY,
    "raw_events": schemas.RAW,
    "staged_evaluations": schemas.STAGING,
    "quarantined_events": schemas.QUARANTINE,
    "audit_log": schemas.AUDIT,
}
# Maps input table names to the corresponding warehouse table names.
BASE_TABLES = {
    "raw_events": "raw",
    "staged_evaluations": "staging",
    "quarantined_events": "quarantine",
    "audit_log": "audit",
}

# Cap the micro-batch size per core so that a restart during a backlog reprocesses minutes of
# work, not days.
_BATCH_BYTES_PER_CORE = 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    if table := _find_warehouse_table(spark, data_dir, name):
        return table.read()
    return (
        configure(spark)
        .read.schema(INPUT_SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream, including files added later."""
    reader = file_stream(spark, INPUT_SCHEMAS[name], files_per_batch)
    table = _find_warehouse_table(spark, data_dir, name)
    # The streaming file source rejects a single-file path, but accepts a glob that matches it.
    path = (
        table.location()
        if isinstance(table, LogTable)
        else f"{data_dir}/{{{name}.parquet}}"
    )
    return reader.parquet(path, recursiveFileLookup=True)


def file_stream(
    spark: SparkSession, schema: StructType, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a file stream reader with a bounded micro-batch size and no file age limit."""
    reader = configure(spark).readStream.schema(schema)
    # By default, Spark skips files modified more than a week before the newest file.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)


def load_base_tables(
    warehouse: Warehouse, data_dir: str, *names: str, afresh: bool = False
) -> None:
    """Load the named base tables (default: all), skipping existing ones unless ``afresh``."""

    def load_table(source: str, table: Table) -> None:
        if afresh or not table.exists():
            df = read_table(warehouse.spark, data_dir, source)
            if afresh:
                table.create()
            # Derived tables can process single-file staging partitions without a shuffle.
            table.replace(
                df, table.light_days(df) if table is warehouse.staging else ()
            )

    tables = warehouse.base_tables()
    selected = {
        source: name
        for source, name in BASE_TABLES.items()
        if name in names or not names
    }
    run_concurrently(
        warehouse.spark,
        *(partial(load_table, s, tables[name]) for s, name in selected.items()),
    )


def read_table_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, repartitioning if needed to parallelize JSON parsing."""
    return repartition_if_few_row_groups(
        read_table(spark, data_dir, name), data_dir, name
    )


def stream_table_for_parsing(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Stream an input table, repartitioning if needed to parallelize JSON parsing."""
    return repartition_if_few_row_groups(
        stream_table(spark, data_dir, name), data_dir, name
    )


def land_deliveries(deliveries_df: DataFrame, folder: str) -> None:
    """Write push deliveries to a new folder as JSON Lines, preserving their values."""
    deliveries_df.write.json(folder, timestampFormat=TIMESTAMP_FORMAT)


def read_landed_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read push deliveries from JSON Lines. A malformed line yields a row with a null message."""
    return configure(spark).read.json(
        folder, schema=schemas.DELIVERY, mode="PERMISSIVE"
    )


def _find_warehouse_table(
    spark: SparkSession, data_dir: str, name: str
) -> Table | None:
    if name not in BASE_TABLES or Folder(spark, data_dir).contains(f"{name}.parquet"):
        return None
    table = Warehouse(spark, data_dir).tables()[BASE_TABLES[name]]
    return table if table.exists() else None


def repartition_if_few_row_groups(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition a single-file table that has too few row groups to use half of the cores.

    Each row group is read by one task, and parsing costs several times more than the shuffle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    num_row_groups = Folder(spark, data_dir).row_groups(f"{name}.parquet")
    return (
        df.repartition(cores) if num_row_groups and num_row_groups < cores / 2 else df
    )
