"""Test each business report on small edge-case inputs against hand-calculated results."""

import math
from datetime import date

from creditweir.analytics import queries
from tests.made_up import (
    make_timestamp,
    make_envelope,
    payload,
    make_raw_row,
    make_rows,
)

JANUARY, MARCH, APRIL = (date(2025, month, 1) for month in (1, 3, 4))
HOUR_MS = 3_600_000
PLACEHOLDER_DOCUMENT = "00000000000"


def make_staging_input(columns, *rows, **common_values):
    defaults = {
        "issuer_id": "1",
        "update_timestamp": make_timestamp(),
        "ingested_at": make_timestamp(),
    }
    return {"staged_evaluations": make_rows(columns, *rows, **defaults | common_values)}


def make_raw_input(columns, *rows):
    versions = make_rows(columns, *rows, published_at=make_timestamp())
    return {
        "raw_events": [
            make_raw_row(str(n), **version) for n, version in enumerate(versions)
        ]
    }


def make_april_date(day):
    return date(2025, 4, day)


def test_cohorts_count_calendar_months_and_skip_empty_documents(expect):
    tables = make_staging_input(
        "document creation_timestamp status",
        ("a", make_timestamp(days=-59), "APPROVED"),
        ("a", make_timestamp(days=-30), "approved"),
        ("b", make_timestamp(days=-80), None),
        ("c", make_timestamp(hours=2), None),
        ("", make_timestamp(), "APPROVED"),
    )
    expected = [
        (JANUARY, 0, 2, 2, 1, 1.0),
        (JANUARY, 2, 2, 1, 0, 0.5),
        (APRIL, 0, 1, 1, 0, 1.0),
    ]
    expect(queries.borrower_cohorts, tables, expected)


def test_history_includes_window_boundary_and_excludes_same_timestamp_denials(expect):
    after_window_ts = make_timestamp(hours=720, microseconds=1)
    tables = make_staging_input(
        "evaluation_id creation_timestamp issuer_id status update_timestamp",
        ("a", make_timestamp(), "1", "DENIED", make_timestamp(hours=24)),
        ("b", make_timestamp(hours=24), "2", None, None),
        ("c", after_window_ts, "2", None, None),
        document="d",
    )
    expected = [
        ("a", "d", make_timestamp(), 0, 0, 0, 0, 0, None),
        ("b", "d", make_timestamp(hours=24), 1, 1, 1, 1, 0, 24 * HOUR_MS),
        ("c", "d", after_window_ts, 2, 0, 1, 1, 1, 696 * HOUR_MS),
    ]
    expect(queries.borrower_history_features, tables, expected)


def test_identity_clusters_link_through_accounts_but_not_placeholders(expect):
    edges = [
        "ax",
        "bx",
        "by",
        "cy",
        "dz",
        ("d", ""),
        ("x", ""),
        *zip([PLACEHOLDER_DOCUMENT] * 2, "yz"),
    ]
    expected = [
        *((document, "a", 3, 2) for document in "abc"),
        ("d", "d", 1, 1),
        ("x", "x", 1, 0),
    ]
    expect(
        queries.borrower_identity_clusters,
        make_staging_input("document borrower_id", *edges),
        expected,
    )


def test_latest_features_break_ties_by_id_and_preserve_null_scores(expect):
    rows = [("a", "1", 500), ("b", "1", None), ("c", None, 700)]
    tables = make_staging_input(
        "evaluation_id issuer_id bvs_score", *rows, document="d"
    )
    expect(
        queries.borrower_latest_features,
        tables,
        [("b", "d", "1", *[None] * 6, 22, 2, 3, make_timestamp())],
    )


def test_snapshots_forward_fill_missing_days_and_ignore_stale_versions(expect):
    tables = make_raw_input(
        "published_at update_timestamp status",
        (make_timestamp(days=1), make_timestamp(hours=1), "PENDING"),
        (make_timestamp(days=3), make_timestamp(hours=3), "APPROVED"),
        (make_timestamp(days=4), make_timestamp(hours=2), "DENIED"),
    )
    statuses = enumerate(["PENDING", "PENDING", "APPROVED", "APPROVED"], 1)
    expect(
        queries.daily_status_snapshots,
        tables,
        [(make_april_date(d), "1", s, 1) for d, s in statuses],
    )


def test_denial_reasons_break_text_frequency_ties_lexicographically(expect):
    tables = make_staging_input(
        "status bvs_reason document decision_text",
        ("DENIED", "LOW", "d", "a"),
        ("DENIED", "LOW", "d", "Z"),
        ("DENIED", "LOW", "", None),
        ("DENIED", None, None, None),
        ("denied", "LOW", "e", "a"),
    )
    expected = [
        (MARCH, "1", "LOW", 3, 1, 0.75, "Z"),
        (MARCH, "1", None, 1, 0, 0.25, None),
    ]
    expect(queries.denial_reasons, tables, expected)


def test_risk_propagates_between_stores_through_shared_borrower(expect):
    rows = [
        ("s", "a", "DENIED"),
        ("t", "a", "APPROVED"),
        ("t", PLACEHOLDER_DOCUMENT, "DENIED"),
    ]
    tables = make_staging_input(
        "store_id document status", *rows, ("t", "b", "PENDING")
    )
    expect(
        queries.denial_risk_propagation,
        tables,
        [("s", 1, 1.0, 0.75), ("t", 1, 0.0, 0.25)],
    )


def test_duration_percentiles_are_observed_values_truncated_toward_zero(expect):
    rows = [("1", make_timestamp(milliseconds=n)) for n in range(1, 21)]
    rows += [("1", None), ("2", make_timestamp(microseconds=-1900)), (None, None)]
    expected = [
        (MARCH, "1", 21, 20, 10, 19, 20, 20),
        (MARCH, "2", 1, 1, -1, -1, -1, -1),
        (MARCH, None, 1, 0, None, None, None, None),
    ]
    tables = make_staging_input(
        "issuer_id evaluation_end_ts", *rows, evaluation_start_ts=make_timestamp()
    )
    expect(queries.duration_percentiles, tables, expected)


def test_version_history_builds_validity_intervals_without_forward_fill(expect):
    tables = make_raw_input(
        "update_timestamp source_timestamp status bvs_score",
        (make_timestamp(days=1), 1, "APPROVED", None),
        (make_timestamp(), 2, "PENDING", 600),
        (make_timestamp(), None, "overruled", 1),
        (None, 9, "undated", 1),
    )
    expected = [
        (
            "a",
            1,
            make_timestamp(),
            make_timestamp(days=1),
            False,
            "1",
            "PENDING",
            600,
            None,
            None,
        ),
        ("a", 2, make_timestamp(days=1), None, True, "1", "APPROVED", None, None, None),
    ]
    expect(queries.evaluation_version_history, tables, expected)


def test_approval_trend_uses_seven_calendar_day_window(expect):
    rows = [
        (make_timestamp(days=1), "APPROVED"),
        (make_timestamp(days=1), "DENIED"),
        (make_timestamp(days=9), "APPROVED"),
    ]
    expected = [
        ("1", make_april_date(1), 2, 1, 2, 0.5, None),
        *(("1", make_april_date(day), 0, 0, 2, 0.5, None) for day in range(2, 8)),
        ("1", make_april_date(8), 0, 0, 0, None, 0.5),
        ("1", make_april_date(9), 1, 1, 1, 1.0, 0.5),
    ]
    expect(
        queries.issuer_approval_trend,
        make_staging_input("update_timestamp status", *rows),
        expected,
    )


def test_rollup_averages_rows_and_distinguishes_null_city_from_subtotal(expect):
    rows = [("X", "APPROVED", 100), ("X", "DENIED", 200), (None, "PENDING", 900)]
    total = (3, 1, 1, 1 / 3, 400.0, None, None)
    group_keys = (MARCH, "1", "SP")
    expected = [
        *(
            (level, *group_keys[:level], *[None] * (4 - level), *total)
            for level in range(4)
        ),
        (4, *group_keys, "X", 2, 1, 1, 0.5, 150.0, None, None),
        (4, *group_keys, None, 1, 0, 0, 0.0, 900.0, None, None),
    ]
    tables = make_staging_input("store_city status bvs_score", *rows, store_state="SP")
    expect(queries.kpi_rollup, tables, expected)


def test_label_status_agreement_is_case_sensitive(expect):
    rows = [("APPROVED", "S")] * 2 + [
        ("DENIED", "N"),
        ("APPROVED", "N"),
        ("DENIED", "S"),
    ]
    tables = make_staging_input(
        "status decision_approved issuer_id", *rows, ("APPROVED", "s", "2")
    )
    expected = [(MARCH, "1", 2, 1, 1, 1, 0, 0.6), (MARCH, "2", 0, 0, 0, 0, 1, None)]
    expect(queries.label_status_agreement, tables, expected)


def test_reapplication_is_strictly_after_denial_and_within_thirty_days(expect):
    tables = make_staging_input(
        "evaluation_id document status creation_timestamp",
        ("denied", "d", "DENIED", make_timestamp(hours=1)),
        ("same instant", "d", "PENDING", make_timestamp()),
        ("b", "d", "PENDING", make_timestamp(hours=720)),
        ("B", "d", "APPROVED", make_timestamp(hours=720)),
        ("given up", "e", "DENIED", None),
        ("too late", "e", "PENDING", make_timestamp(hours=720, microseconds=1)),
    )
    expected = [
        ("denied", "1", make_timestamp(), "B", "1", "APPROVED", 720 * HOUR_MS),
        ("given up", "1", make_timestamp(), None, None, None, None),
    ]
    expect(queries.reapplication_after_denial, tables, expected)


def test_evaluation_is_counted_once_per_category(expect):
    def make_event(evaluation_id, status, score, categories):
        content = payload(evaluation_id=evaluation_id, status=status, bvs_score=score)
        content["evaluation_request"] = {"retailer": {"categories": categories}}
        return {
            "payload": make_envelope("1", content),
            "published_at": make_timestamp(),
        }

    rows = [
        make_event("a", "APPROVED", 100, [{"id": "x"}, {"id": "y"}, {"id": "x"}]),
        make_event("b", "DENIED", 300, [{"id": "y"}]),
        make_event("c", "DENIED", None, []),
    ]
    expected = [
        ("x", 1, 1, 1, 1.0, 100.0),
        ("y", 2, 1, 1, 0.5, 200.0),
        (None, 1, 0, 0, 0.0, None),
    ]
    expect(queries.retailer_category_kpis, {"raw_events": rows}, expected)


def test_top_band_includes_1000_and_invalid_scores_have_null_band(expect):
    rows = [
        (1000, "APPROVED"),
        (900, "DENIED"),
        (99, "DENIED"),
        (0, None),
        (1001, "APPROVED"),
    ]
    expected = [
        ("1", 900, 2, 1, 0.5, 0.5, 0.5),
        ("1", 0, 2, 0, 0.0, 1.0, 0.25),
        ("1", None, 1, 1, 1.0, None, None),
    ]
    expect(
        queries.score_band_approval,
        make_staging_input("bvs_score status", *rows),
        expected,
    )


def test_discrimination_gives_ties_half_weight_and_skips_nan(expect):
    rows = [
        ("S", 3, 0.5),
        ("S", 2, None),
        ("N", 2, math.nan),
        ("N", 1, None),
        ("n", 9, 0.1),
    ]
    expected = [
        ("1", "bvs_score", 2, 2, 0.875, 0.5),
        ("1", "conventional_score", 1, 0, None, None),
    ]
    tables = make_staging_input("decision_approved bvs_score conventional_score", *rows)
    expect(queries.score_discrimination, tables, expected)


def test_drift_clamps_scores_and_requires_previous_month(expect):
    rows = [
        (make_timestamp(), -1, 0.95),
        (make_timestamp(days=1), 9999, 1.5),
        (make_timestamp(days=70), 5, 0.5),
    ]
    expected = [
        ("1", APRIL, "bvs_score", 1, 1, 2 * math.log(3) / 6.5),
        ("1", APRIL, "conventional_score", 1, 1, 0.0),
    ]
    tables = make_staging_input("update_timestamp bvs_score conventional_score", *rows)
    expect(queries.score_drift, tables, expected)


def test_transitions_skip_unchanged_status_and_treat_null_as_status(expect):
    status_by_hour = {0: "PENDING", 1: "PENDING", 2: None, 4: "PENDING", 7: None}
    tables = make_raw_input(
        "update_timestamp status",
        *((make_timestamp(hours=h), s) for h, s in status_by_hour.items()),
    )
    expected = [
        ("1", "PENDING", None, 2, 1, 2.0 * HOUR_MS),
        ("1", None, "PENDING", 1, 1, 2.0 * HOUR_MS),
    ]
    expect(queries.status_transitions, tables, expected)


def test_outliers_exceed_three_standard_deviations(expect):
    rows = (
        [("kind", "APPROVED")] * 16
        + [("strict", "DENIED")] * 9
        + [("rest", "DENIED")] * 7
    )
    tables = make_staging_input(
        "store_id status bvs_score", *rows, ("alone", "DENIED", 0), bvs_score=500
    )
    expected = [
        ("kind", 16, 16, 8.0, 4.0, True),
        ("strict", 9, 0, 4.5, -3.0, False),
        ("rest", 7, 0, 3.5, -2.645751, False),
        ("alone", 1, 0, 0.0, None, False),
    ]
    expect(queries.store_approval_outliers, tables, expected)


def test_time_to_decision_is_measured_from_pending_status(expect):
    tables = make_raw_input(
        "evaluation_id status update_timestamp",
        ("a", "DENIED", make_timestamp(hours=-1)),
        ("a", "PENDING", make_timestamp()),
        ("a", "APPROVED", make_timestamp(hours=5)),
        ("at once", "PENDING", make_timestamp()),
        ("at once", "DENIED", make_timestamp()),
        ("open", "PENDING", make_timestamp(hours=2)),
        ("never pending", "DENIED", make_timestamp()),
    )
    expected = [
        (date(2025, 3, 31), 2, 2, 0, 5 * HOUR_MS, 5 * HOUR_MS),
        (APRIL, 1, 0, None, None, None),
    ]
    expect(queries.time_to_decision, tables, expected)


def test_top_retailers_use_share_of_all_approvals_and_break_ties_lexicographically(
    expect,
):
    rows = [
        (retailer, "APPROVED", "s")
        for retailer in ("9", "9", "9", "10", "2", "3", "4", "5")
    ]
    rows += [("9", "DENIED", None), ("1", "DENIED", "s")]
    tied_retailers = enumerate(["10", "2", "3", "4"], 2)
    expected = [
        (MARCH, "SP", 1, "9", 4, 3, 1, 0.375),
        *(
            (MARCH, "SP", rank, retailer, 1, 1, 1, 0.125)
            for rank, retailer in tied_retailers
        ),
    ]
    tables = make_staging_input("retailer_id status store_id", *rows, store_state="SP")
    expect(queries.top_retailers_by_state, tables, expected)
