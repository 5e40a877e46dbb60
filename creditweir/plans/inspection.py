"""Post-load table inspection: partition statistics, reconciliation totals and previews."""

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from creditweir.functions.evaluation import APPROVED
from creditweir.functions.json_values import to_json_object
from creditweir.operators.grouping import aggregate
from creditweir.session import run_concurrently
from creditweir.sources.tables import Table
from creditweir.sources.warehouse import Warehouse

_FILTERED_BY_DATE = (
    "raw",
    "staging",
    "quarantine",
    "audit",
    "detail",
    "features",
    "online",
)


def partition_report(tables: Mapping[str, Table]) -> DataFrame:
    """Return the row count and timestamp range of each non-empty daily partition."""
    timestamp_dfs = [
        table.read().selectExpr(f"'{name}'", table.layout.partition_by)
        for name, table in tables.items()
    ]
    return aggregate(
        reduce(DataFrame.union, timestamp_dfs).toDF("table_name", "instant"),
        ["table_name", "to_date(instant) AS partition_date"],
        row_count="count(*)",
        first_at="min(instant)",
        last_at="max(instant)",
    )


def layer_totals(warehouse: Warehouse, phase: str) -> DataFrame:
    """Count each table's current rows, distinct ids and approvals, labelled with ``phase``.

    When the layers are in sync, these totals reconcile between staging and its derived tables.
    """

    def build_totals_sql(name: str, table: Table) -> str:
        columns = table.layout.schema.names
        id_col = _record_id_column(table)
        approved_count = "NULL"
        if "total_approved" in columns:
            approved_count = "coalesce(sum(total_approved), 0)"
        elif id_col == "evaluation_id" and "status" in columns:
            approved_count = f"count_if({APPROVED})"
        id_count = f"count(DISTINCT {id_col})" if id_col else "NULL"
        return f"""SELECT '{phase}' AS phase, '{name}' AS table_name, count(*) AS row_count,
            {id_count} AS distinct_ids, {approved_count} AS approved FROM {name}"""

    return warehouse.sql(
        " UNION ALL ".join(
            build_totals_sql(*item) for item in warehouse.tables().items()
        )
    )


def read_records_between(
    warehouse: Warehouse, first_date: date, last_date: date
) -> DataFrame:
    """Return the timestamp, id and status of dashboard table rows within a UTC date range."""

    def read_records(name: str) -> DataFrame:
        table = warehouse.tables()[name]
        return table.read_dates(first_date, last_date).selectExpr(
            f"'{name}' AS table_name",
            f"to_date({table.layout.partition_by}) AS partition_date",
            f"{table.layout.partition_by} AS row_time",
            f"{_record_id_column(table)} AS record_id",
            (
                "status"
                if "status" in table.layout.schema.names
                else "string(NULL) AS status"
            ),
        )

    return reduce(DataFrame.union, map(read_records, _FILTERED_BY_DATE))


def preview(
    spark: SparkSession, tables: Mapping[str, DataFrame], max_rows: int = 1000
) -> DataFrame:
    """Return up to ``max_rows`` arbitrary rows per table, numbered and serialized as JSON objects.

    Each sample is collected separately so Spark stops scanning partitions once it has enough rows.
    A limit in the middle of a plan would read that many rows from every partition of the table.
    """

    def collect_sample(name: str, df: DataFrame) -> pa.Table:
        json_rows = df.selectExpr(
            f"'{name}' AS table_name",
            f"{len(df.columns)}L AS column_count",
            f"{to_json_object('*')} AS row_json",
        )
        sample = json_rows.limit(max_rows).toArrow()
        return sample.add_column(
            1, "row_no", pa.array(range(1, len(sample) + 1), pa.int64())
        )

    samples = run_concurrently(
        spark, *(partial(collect_sample, *item) for item in tables.items())
    )
    # Combine the chunks because Spark stops reading an Arrow table at its first empty chunk.
    return spark.createDataFrame(pa.concat_tables(samples).combine_chunks())


def _record_id_column(table: Table) -> str | None:
    """Return the name of the column that holds the evaluation id, or None if there is none."""
    return next(
        (n for n in ("evaluation_id", "entity_id") if n in table.layout.schema.names),
        None,
    )
