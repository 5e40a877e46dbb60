"""Test approximate reports against exact results, with enough rows to put sketches in estimation mode."""

from collections import Counter, defaultdict
from datetime import timedelta
from operator import itemgetter

import pytest

from creditweir.analytics import duckdb_sql
from creditweir.analytics.queries import (
    approx_distinct_borrowers,
    approx_issuer_overlap,
)
from creditweir.monitoring.queries import approx_hot_keys, approx_ingest_lag_quantiles
from creditweir.plans.duckdb_sql import FLATTEN_RAW_EVENTS
from tests.made_up import make_timestamp, make_raw_row
from tests.support import append_input_rows, index_by_key, collect_rows, run_sql


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    borrowers_by_issuer = {
        "1": range(200_000),
        "2": range(150_000, 260_000),
        "3": range(300_000, 300_050),
    }
    staged_rows = [
        {
            "issuer_id": issuer,
            "document": str(n),
            "update_timestamp": make_timestamp(days=n % 3 * 20),
        }
        for issuer, borrower_ids in borrowers_by_issuer.items()
        for n in borrower_ids
    ]

    def make_skewed_key(n):
        key_matches = {"a third": n % 3 == 0, "1%": n % 99 == 1, "0.4%": n % 249 == 2}
        return next(
            (name for name, is_match in key_matches.items() if is_match), str(n)
        )

    raw_rows = [
        make_raw_row(
            str(n),
            make_timestamp(seconds=n),
            evaluation_id=make_skewed_key(n),
            document=None,
            store_id=make_skewed_key(n + 1),
        )
        | {
            "event_timestamp": make_timestamp(
                seconds=n, milliseconds=500 - n * n % 100_003
            )
        }
        for n in range(60_000)
    ]
    return append_input_rows(
        tmp_path_factory.mktemp("crowded"),
        staged_evaluations=staged_rows,
        raw_events=raw_rows,
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_by_key(approx_rows, exact_rows, *key_columns):
    left, right = (
        {itemgetter(*key_columns)(row): row for row in rows}
        for rows in (approx_rows, exact_rows)
    )
    assert left.keys() == right.keys()
    return [(left[k], right[k]) for k in right]


def test_distinct_borrowers_are_within_five_percent(spark, data_dir):
    approx_rows = collect_rows(approx_distinct_borrowers(spark, data_dir))
    exact_rows = run_sql(data_dir, duckdb_sql.EXACT_DISTINCT_BORROWERS)
    for estimate, exact in pair_by_key(
        approx_rows, exact_rows, "issuer_id", "reference_date"
    ):
        assert estimate["total_evaluations"] == exact["total_evaluations"]
        for name in ("borrowers_1d", "borrowers_30d"):
            assert estimate[name] == pytest.approx(exact[name], rel=0.05, abs=2)


def test_issuer_overlap_is_within_two_percent_of_the_union(spark, data_dir):
    approx_rows = collect_rows(approx_issuer_overlap(spark, data_dir))
    exact_rows = run_sql(data_dir, duckdb_sql.EXACT_ISSUER_OVERLAP)
    for estimate, exact in pair_by_key(approx_rows, exact_rows, "issuer_a", "issuer_b"):
        tolerance = max(2, 0.02 * exact["either_borrowers"])
        for name in ("either_borrowers", "shared_borrowers"):
            assert abs(estimate[name] - exact[name]) <= tolerance
        assert 0 <= estimate["shared_borrowers"] <= estimate["either_borrowers"]


def test_hot_keys_are_detected_and_infrequent_keys_are_excluded(spark, data_dir):
    versions = run_sql(data_dir, FLATTEN_RAW_EVENTS)
    key_columns = ("evaluation_id", "document", "store_id")
    counts = Counter(
        (k, row[k]) for row in versions for k in key_columns if row[k] is not None
    )
    hot_keys = {
        (r["key_name"], r["key_value"]): r
        for r in collect_rows(approx_hot_keys(spark, data_dir))
    }

    total = len(versions)
    assert {
        key for key, count in counts.items() if count >= 0.01 * total
    } <= hot_keys.keys()
    for key, row in hot_keys.items():
        assert counts[key] >= 0.005 * total and row["total_rows"] == total
        assert abs(row["estimated_rows"] - counts[key]) <= 0.005 * total


def test_lag_quantiles_are_within_rank_error_bound(spark, data_dir):
    lags_by_day = defaultdict(list)
    for row in run_sql(data_dir, "FROM raw_events WHERE event_timestamp IS NOT NULL"):
        lag_ms = int(
            (row["published_at"] - row["event_timestamp"]) / timedelta(milliseconds=1)
        )
        for day in (row["published_at"].date(), None):
            lags_by_day[day].append(lag_ms)

    report = index_by_key(approx_ingest_lag_quantiles(spark, data_dir), "arrival_date")
    assert report.keys() == lags_by_day.keys()
    for day, values in lags_by_day.items():
        size = len(values)
        assert (report[day]["arrivals"], report[day]["max_lag_ms"]) == (
            size,
            max(values),
        )
        for percentile in (50, 95, 99):
            ranked = enumerate(sorted(values), start=1)
            acceptable_lags = [
                v
                for rank, v in ranked
                if abs(rank - percentile * size / 100) <= 0.002 * size + 1
            ]
            assert report[day][f"p{percentile}_lag_ms"] in acceptable_lags
