"""Helpers for building small test tables and comparing results."""

import json
import math
import tempfile
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from creditweir.sources.inputs import INPUT_SCHEMAS


def make_arrow_table(rows, schema):
    """Build an Arrow table from row dicts, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_input_rows(data_dir, **tables):
    """Append one Parquet file to each named input table and return the data directory."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a temporary file and rename it so a running stream never reads a partial file.
        pq.write_table(
            make_arrow_table(rows, INPUT_SCHEMAS[name]), table_dir / "_draft"
        )
        (table_dir / "_draft").rename(table_dir / f"{uuid.uuid4()}.parquet")
    return str(data_dir)


def collect_rows(df):
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def index_by_key(df, key):
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def count_rows_read(spark, action):
    """Run the action and count the rows that tasks read from files, using Spark's event log."""
    jvm = spark._jvm
    jvm_sc = spark.sparkContext._jsc.sc()
    conf = jvm_sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        jvm_sc.listenerBus().waitUntilEmpty()
        jvm_sc.addSparkListener(listener)
        try:
            action()
            jvm_sc.listenerBus().waitUntilEmpty()
        finally:
            jvm_sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the input tables in ``data_dir`` and return its rows as dicts."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_same_rows(actual, expected, tolerance=1e-7):
    """Assert that the rows match in any order, comparing only the columns in ``expected``."""
    assert len(actual) == len(expected)
    columns = list(expected[0]) if expected else []
    for actual_row, expected_row in zip(
        _sort_rows(actual, columns), _sort_rows(expected, columns), strict=True
    ):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in columns
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        }
        assert not differences, expected_row


def _sort_rows(rows, columns):
    def sort_key(row):
        values = [row[name] for name in columns]
        non_floats = [str(value) for value in values if not isinstance(value, float)]
        return non_floats, [
            f"{value:.5e}" for value in values if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
