"""Compare each entry point with its DuckDB reference query on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from creditweir.analytics.reapplications import reapplications
from creditweir.analytics.store_risk import store_risk
from creditweir.cli import discover_commands
from creditweir.monitoring.reconciliation import timelines
from creditweir.sources.inputs import read_table
from tests.statements import SQL_BY_QUERY
from tests.support import assert_same_rows, collect_rows, run_sql

QUERIES_WITHOUT_SQL = [
    query for query in discover_commands().values() if query not in SQL_BY_QUERY
]


@pytest.fixture(scope="module", params=SQL_BY_QUERY)
def results(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run one query and its reference SQL on all three datasets concurrently."""

    def run_spark_and_duckdb(data_dir):
        return collect_rows(request.param(spark, data_dir)), run_sql(
            data_dir, SQL_BY_QUERY[request.param]
        )

    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}
    with ThreadPoolExecutor() as pool:
        return {
            dataset: pool.submit(run_spark_and_duckdb, path)
            for dataset, path in data_dirs.items()
        }


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_result_matches_reference_sql(results, tables):
    assert_same_rows(*results[tables].result())


@pytest.mark.parametrize("hot_above", [0, 80])
@pytest.mark.parametrize(
    "name, report, inputs",
    [
        ("reapplication_after_denial", reapplications, ["staged_evaluations"]),
        ("denial_risk_propagation", store_risk, ["staged_evaluations"]),
        ("entity_trace", timelines, ["raw_events", "quarantined_events", "audit_log"]),
    ],
)
def test_hot_key_path_matches_reference_sql(
    spark, awkward_dir, name, report, inputs, hot_above
):
    result_df = report(
        *(read_table(spark, awkward_dir, table) for table in inputs), hot_above
    )
    assert_same_rows(
        collect_rows(result_df),
        run_sql(awkward_dir, SQL_BY_QUERY[discover_commands()[name]]),
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_reference_sql_returns_rows_on_edge_case_tables(awkward_dir, query):
    assert run_sql(awkward_dir, SQL_BY_QUERY[query])


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_handle_empty_tables(spark, empty_dir, query):
    kpi_row_count = 1 if query.__name__ == "inspect_layer_tables" else 0
    assert len(collect_rows(query(spark, empty_dir))) == kpi_row_count
