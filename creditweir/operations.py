"""Entry points for operating and querying an existing warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditweir.plans import inspection, maintenance
from creditweir.sources.warehouse import Warehouse
from creditweir.streaming.consumer import continuous_consumer_stream
from creditweir.streaming.runner import run_streams


def run_consumer(
    spark: SparkSession, data_dir: str, warehouse_dir: str, poll_seconds: float = 10
) -> DataFrame:
    """Merge existing raw events, then consume new deliveries until interrupted."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.create_missing()
    run_streams([continuous_consumer_stream(warehouse, data_dir)], poll_seconds)
    return inspection.layer_totals(warehouse, "stopped")


def sql(spark: SparkSession, warehouse_dir: str, query: str) -> DataFrame:
    """Run a SQL query that can reference any of the ten warehouse tables by name."""
    return Warehouse(spark, warehouse_dir).sql(query)


def read_dates(
    spark: SparkSession,
    warehouse_dir: str,
    table: str,
    first_date: date,
    last_date: date,
) -> DataFrame:
    """Read a table's rows for a UTC date range, scanning only the matching partitions."""
    return (
        Warehouse(spark, warehouse_dir)
        .tables()[table]
        .read_dates(first_date, last_date)
    )


def compact(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compact small files in the three logs. No other job may write or stream them concurrently."""
    return maintenance.compact_and_report(spark, Warehouse(spark, warehouse_dir).logs())


def superseded_folders(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """List the folders from earlier runs that are no longer needed by any table."""
    tables = Warehouse(spark, warehouse_dir).tables()
    folders = [
        (name, path)
        for name, table in tables.items()
        for path in table.superseded_folders()
    ]
    return spark.createDataFrame(folders, "table_name string, folder string")
