"""Small-file compaction for a warehouse that receives many small loads."""

from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from creditweir.functions.json_values import to_json_object
from creditweir.operators.grouping import aggregate
from creditweir.session import run_concurrently
from creditweir.sources.tables import LogTable, day_partition_expr

_FILE_COUNTS = pa.schema(
    {
        "table_name": pa.string(),
        "day": pa.string(),
        "files_before": pa.int64(),
        "files_after": pa.int64(),
        "bytes_after": pa.int64(),
    }
)


def compact_and_report(spark: SparkSession, logs: Mapping[str, LogTable]) -> DataFrame:
    """Compact the logs and report row statistics and before/after file counts per partition."""
    usage_before = {name: log.usage() for name, log in logs.items()}
    run_concurrently(spark, *(log.compact for log in logs.values()))
    file_counts = [
        dict(
            zip(
                _FILE_COUNTS.names,
                (name, day, usage_before[name][day].files, *usage_after),
                strict=True,
            )
        )
        for name, log in logs.items()
        for day, usage_after in log.usage().items()
    ]
    file_stats = spark.createDataFrame(pa.Table.from_pylist(file_counts, _FILE_COUNTS))
    row_stats = reduce(
        DataFrame.union, (_summarize_log_by_day(*item) for item in logs.items())
    )
    keyed_row_stats = row_stats.selectExpr(
        "*", f"{day_partition_expr('partition_date')} AS day"
    )
    return keyed_row_stats.join(file_stats, ["table_name", "day"]).drop("day")


def _summarize_log_by_day(name: str, log: LogTable) -> DataFrame:
    timestamp_col = log.layout.partition_by
    # Count distinct rows by hash to avoid shuffling their full contents.
    digest_expr = f"sha2({to_json_object('*')}, 256) AS digest"
    return aggregate(
        log.read().selectExpr(f"'{name}' AS table_name", timestamp_col, digest_expr),
        ["table_name", f"to_date({timestamp_col}) AS partition_date"],
        row_count="count(*)",
        distinct_rows="count(DISTINCT digest)",
        first_at=f"min({timestamp_col})",
        last_at=f"max({timestamp_col})",
    )
