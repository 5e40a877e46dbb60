"""Compare models with simple baselines on held-out data and check for data leakage."""

import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from creditweir.events.duckdb_sql import LATEST_RAW_VERSIONS, LATEST_STAGING_VERSIONS
from creditweir.models import queries
from creditweir.streaming.queries import stream_approval_scoring
from tests.made_up import make_timestamp
from tests.support import (
    append_input_rows,
    assert_same_rows,
    index_by_key,
    collect_rows,
    run_sql,
)

CUTOFF = datetime(2025, 4, 1, tzinfo=timezone.utc)
LABELS = {"S": 1, "N": 0}


def extract_column(rows, name):
    return np.array([row[name] for row in rows], dtype=float)


def get_labelled_rows(rows):
    decided_rows = (row for row in rows if row["decision_approved"] in LABELS)
    return [row | {"label": LABELS[row["decision_approved"]]} for row in decided_rows]


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


def fit_logistic_regression(features, labels, penalty):
    weights = np.zeros(features.shape[1])
    ridge = np.diag(penalty)
    for _ in range(30):
        p = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T @ (features * (p * (1 - p))[:, None]) + ridge
        weights -= np.linalg.solve(hessian, features.T @ (p - labels) + ridge @ weights)
    return weights


def assert_log_loss_near_baseline(train_rows, test_rows, scores):
    def build_features(rows):
        bvs_scores = [
            row["bvs_score"] if row["bvs_score"] in range(1001) else 500 for row in rows
        ]
        return np.array([[1, bvs_score / 1000] for bvs_score in bvs_scores])

    assert scores.keys() == {row["evaluation_id"] for row in test_rows}
    assert all(0 <= row["approval_probability"] <= 1 for row in scores.values())
    train_rows, test_rows = get_labelled_rows(train_rows), get_labelled_rows(test_rows)
    weights = fit_logistic_regression(
        build_features(train_rows), extract_column(train_rows, "label"), [0, 0]
    )
    baseline = log_loss(
        extract_column(test_rows, "label"),
        1 / (1 + np.exp(-build_features(test_rows) @ weights)),
    )
    predicted = extract_column(
        [scores[row["evaluation_id"]] for row in test_rows], "approval_probability"
    )
    assert log_loss(extract_column(test_rows, "label"), predicted) <= 1.03 * baseline


@pytest.fixture(scope="module")
def staged(sample_dir):
    return run_sql(sample_dir, "FROM staged_evaluations")


@pytest.fixture(scope="module")
def past_and_later(sample_dir):
    rows = run_sql(
        sample_dir, f"FROM {LATEST_STAGING_VERSIONS} WHERE update_timestamp IS NOT NULL"
    )
    train_rows = [row for row in rows if row["update_timestamp"] < CUTOFF]
    return train_rows, [row for row in rows if row["update_timestamp"] >= CUTOFF]


def test_approval_model_holdout_log_loss_is_near_baseline(
    spark, sample_dir, past_and_later
):
    scores = index_by_key(queries.approval_model(spark, sample_dir), "evaluation_id")
    assert_log_loss_near_baseline(*past_and_later, scores)


def test_probabilities_are_calibrated_within_sampling_error(
    spark, sample_dir, past_and_later
):
    bands = collect_rows(queries.approval_model_calibration(spark, sample_dir))
    labels = extract_column(get_labelled_rows(past_and_later[1]), "label")
    sizes = extract_column(bands, "evaluations")
    observed = extract_column(bands, "observed_rate")
    predicted = extract_column(bands, "predicted_rate")
    assert (sizes.sum(), sizes @ observed) == pytest.approx((len(labels), labels.sum()))
    assert np.floor(predicted * 10) / 10 == pytest.approx(
        extract_column(bands, "probability_from")
    )
    assert all(
        abs(observed - predicted) < 4 * np.sqrt(predicted * (1 - predicted) / sizes)
    )


def test_stream_scoring_log_loss_is_near_baseline(spark, sample_dir, staged):
    scores = index_by_key(stream_approval_scoring(spark, sample_dir), "evaluation_id")
    assert_log_loss_near_baseline(
        staged, run_sql(sample_dir, f"FROM {LATEST_RAW_VERSIONS}"), scores
    )


def test_bureau_score_estimate_beats_mean_baseline(spark, sample_dir, past_and_later):
    estimates = collect_rows(queries.bureau_score_estimation(spark, sample_dir))
    train_rows, test_rows = past_and_later
    assert len(estimates) == len(test_rows)
    assert all(0 <= row["estimated_score"] <= 1000 for row in estimates)

    mean = np.mean(
        [row["bvs_score"] for row in train_rows if row["bvs_score"] in range(1001)]
    )
    known_score_rows = [row for row in estimates if row["known_score"] is not None]
    actual_scores = extract_column(known_score_rows, "known_score")
    error = np.linalg.norm(
        extract_column(known_score_rows, "estimated_score") - actual_scores
    )
    assert error <= 0.85 * np.linalg.norm(mean - actual_scores)


@pytest.mark.parametrize(
    "query, result",
    [
        (queries.approval_model, ["evaluation_id", "approval_probability"]),
        (queries.bureau_score_estimation, ["evaluation_id", "estimated_score"]),
    ],
)
def test_holdout_labels_do_not_leak_into_model(
    spark, awkward_dir, awkward_tables, tmp_path, query, result
):
    label_override = (
        {"decision_approved": "N"}
        if query is queries.approval_model
        else {"bvs_score": 3}
    )
    altered_rows = [
        row | label_override if (row["update_timestamp"] or CUTOFF) >= CUTOFF else row
        for row in awkward_tables["staged_evaluations"]
    ]
    altered_dir = append_input_rows(tmp_path, staged_evaluations=altered_rows)
    original_predictions, altered_predictions = (
        collect_rows(query(spark, d).select(*result))
        for d in (awkward_dir, altered_dir)
    )
    assert (
        original_predictions
        and np.isfinite(extract_column(original_predictions, result[1])).all()
    )
    assert_same_rows(original_predictions, altered_predictions, tolerance=1e-6)


def test_models_predict_midpoint_without_training_data(spark, tmp_path):
    holdout_row = {"evaluation_id": "a", "update_timestamp": CUTOFF}
    data_dir = append_input_rows(tmp_path, staged_evaluations=[holdout_row])
    assert queries.approval_model(spark, data_dir).first()[-1] == pytest.approx(0.5)
    assert queries.bureau_score_estimation(spark, data_dir).first()[
        -1
    ] == pytest.approx(500)


def test_backtest_trains_on_earlier_months_and_beats_base_rate(
    spark, sample_dir, staged
):
    rows = [row for row in get_labelled_rows(staged) if row["update_timestamp"]]
    months = np.array([row["update_timestamp"].date().replace(day=1) for row in rows])
    labels = extract_column(rows, "label")

    report = index_by_key(
        queries.approval_model_backtest(spark, sample_dir), "test_month"
    )

    assert sorted(report) == sorted(set(months))[1:]
    for month, result in report.items():
        train_labels = labels[months < month]
        test_labels = labels[months == month]
        assert (result["training_rows"], result["test_rows"]) == (
            len(train_labels),
            len(test_labels),
        )
        assert result["baseline_log_loss"] == pytest.approx(
            log_loss(test_labels, train_labels.mean())
        )
        if min(len(train_labels), len(test_labels)) >= 400:
            assert (
                result["log_loss"] < 0.9 * result["baseline_log_loss"]
                and result["auc"] > 0.75
            )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_scorecards_match_reference_logistic_regression(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    valid_score_filter = (
        "bvs_score BETWEEN 0 AND 1000 AND conventional_score BETWEEN 0 AND 1"
    )
    rows = get_labelled_rows(
        run_sql(data_dir, f"FROM staged_evaluations WHERE {valid_score_filter}")
    )
    scorecards = index_by_key(queries.approval_scorecard(spark, data_dir), "issuer_id")

    assert scorecards.keys() == {row["issuer_id"] for row in rows} - {None}
    for issuer, scorecard in scorecards.items():
        issuer_rows = [row for row in rows if row["issuer_id"] == issuer]
        features = np.array(
            [
                [1, row["bvs_score"] / 1000, row["conventional_score"]]
                for row in issuer_rows
            ]
        )
        actual_weights = [
            scorecard["intercept"],
            scorecard["bvs_weight"],
            scorecard["conventional_weight"],
        ]
        expected_weights = fit_logistic_regression(
            features, extract_column(issuer_rows, "label"), [0, 1, 1]
        )
        assert actual_weights == pytest.approx(expected_weights, abs=1e-8)
        assert scorecard["training_rows"] == len(issuer_rows)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_store_segments_converge_with_low_inertia(spark, request, tables):
    stores = collect_rows(
        queries.store_segments(spark, request.getfixturevalue(tables))
    )
    feature_names = ("approval_rate", "avg_bvs_score", "avg_duration_ms")
    features = np.column_stack([extract_column(stores, name) for name in feature_names])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = extract_column(stores, "segment").astype(int)
    assert set(segments) == {0, 1, 2, 3}

    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == segments) >= 0.95
    assert (
        squared_distances[np.arange(len(points)), segments].sum()
        <= 0.6 * (points**2).sum()
    )


@pytest.mark.parametrize("scores", [[5], [5, 5, 5], [1, 2, 3, 1000, *[1000] * 200]])
def test_every_distinct_store_profile_gets_a_segment(spark, tmp_path, scores):
    timestamps = {
        "evaluation_start_ts": make_timestamp(),
        "evaluation_end_ts": make_timestamp(seconds=1),
    }
    rows = [
        {"store_id": str(n), "bvs_score": score} | timestamps
        for n, score in enumerate(scores)
    ]
    stores = collect_rows(
        queries.store_segments(
            spark, append_input_rows(tmp_path, staged_evaluations=rows)
        )
    )
    assert {store["segment"] for store in stores} == set(range(len(set(scores))))


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, sample_dir, staged, tmp_path
):
    days = collect_rows(queries.daily_volume_forecast(spark, sample_dir))
    valid_rows = [
        row for row in staged if row["creation_timestamp"] and row["issuer_id"]
    ]
    issuer_dates = [
        (row["issuer_id"], row["creation_timestamp"].date()) for row in valid_rows
    ]
    assert len(days) == 28 * len({issuer for issuer, _ in issuer_dates})
    for day in days:
        weeks_ahead = (day["forecast_date"] - CUTOFF.date()).days // 7 + 1
        same_weekday = day["forecast_date"] - timedelta(weeks=weeks_ahead)
        assert day["actual_volume"] == issuer_dates.count(
            (day["issuer_id"], day["forecast_date"])
        )
        assert day["naive_volume"] == issuer_dates.count(
            (day["issuer_id"], same_weekday)
        )

    actual, naive, forecast = (
        extract_column(days, f"{k}_volume") for k in ("actual", "naive", "forecast")
    )
    assert (
        forecast.min() >= 0
        and np.abs(forecast - actual).mean() < np.abs(naive - actual).mean()
    )

    train_rows = [row for row in valid_rows if row["creation_timestamp"] < CUTOFF]
    train_only_forecast_df = queries.daily_volume_forecast(
        spark, append_input_rows(tmp_path, staged_evaluations=train_rows)
    )
    assert_same_rows(days, collect_rows(train_only_forecast_df.drop("actual_volume")))


def test_forecast_covers_dormant_and_new_issuers(spark, tmp_path):
    rows = [
        {"issuer_id": name, "creation_timestamp": CUTOFF + timedelta(days=offset)}
        for name, offset in [("dormant", -400), ("new", -1), ("future", 3)]
    ]
    forecast_df = queries.daily_volume_forecast(
        spark, append_input_rows(tmp_path, staged_evaluations=rows)
    )
    expected_volumes = {"dormant": 0, "new": 1}
    days = collect_rows(forecast_df)
    assert {day["issuer_id"] for day in days} == expected_volumes.keys()
    for day in days:
        assert day["forecast_volume"] == pytest.approx(
            expected_volumes[day["issuer_id"]], abs=0.03
        )


def test_six_month_old_volumes_affect_forecast(spark, tmp_path):
    def forecast_total_volume(old_volume):
        rows = [
            {"issuer_id": "1", "creation_timestamp": CUTOFF - timedelta(days=age)}
            for age in range(1, 200)
            for _ in range(old_volume if age > 150 else 10)
        ]
        data_dir = append_input_rows(
            tmp_path / str(old_volume), staged_evaluations=rows
        )
        days = collect_rows(queries.daily_volume_forecast(spark, data_dir))
        return extract_column(days, "forecast_volume").sum()

    assert forecast_total_volume(10) == pytest.approx(280)
    assert forecast_total_volume(1) > 300


def test_borrower_anomaly_score_increases_with_daily_request_count(spark, tmp_path):
    request_counts = {"flood": 300, "busy": 9, "eight": 8, "two": 2} | {
        str(n): 1 for n in range(500)
    }
    rows = [
        {"evaluation_id": f"{name} {n}", "document": name, "store_id": str(n)}
        | {"creation_timestamp": make_timestamp()}
        for name, count in request_counts.items()
        for n in range(count)
    ]
    queue_df = queries.unusual_evaluations(
        spark, append_input_rows(tmp_path, staged_evaluations=rows)
    )
    ranked_rows = collect_rows(queue_df.orderBy("review_rank"))
    anomaly_scores = {
        row["evaluation_id"].split()[0]: row["borrower_surprise"] for row in ranked_rows
    }
    assert list(anomaly_scores)[:4] == ["flood", "busy", "eight", "two"]
    assert (
        anomaly_scores["flood"]
        > anomaly_scores["busy"]
        > anomaly_scores["eight"]
        > anomaly_scores["two"]
        > 0
    )
    assert anomaly_scores["0"] == 0


def test_injected_anomalies_rank_first_in_review_queue(spark, tmp_path):
    rng = random.Random(6)

    def make_evaluation(name, score, **overrides):
        created_at = make_timestamp(hours=14 + rng.randrange(4))
        return {
            "evaluation_id": name,
            "document": name,
            "store_id": name,
            "status": "APPROVED" if score >= 500 else "DENIED",
            "decision_approved": "S" if score >= 500 else "N",
            "bvs_score": score,
            "conventional_score": score / 1000,
            "creation_timestamp": created_at,
            "evaluation_start_ts": make_timestamp(),
            "evaluation_end_ts": make_timestamp(milliseconds=rng.randrange(600, 1800)),
        } | overrides

    anomalies = [
        make_evaluation("scores", 850, conventional_score=0.02),
        make_evaluation("outcome", 150, status="APPROVED"),
        make_evaluation("duration", 650, evaluation_end_ts=make_timestamp(seconds=-5)),
        make_evaluation("hour", 650, creation_timestamp=make_timestamp(hours=5)),
        *(
            make_evaluation(
                f"borrower {n}",
                650,
                document="busy",
                creation_timestamp=make_timestamp(hours=14),
            )
            for n in range(4)
        ),
    ]
    normal_rows = [
        make_evaluation(f"e{n}", rng.randrange(50, 1000, 100)) for n in range(1500)
    ]
    data_dir = append_input_rows(
        tmp_path, staged_evaluations=anomalies + normal_rows + normal_rows[:9]
    )

    queue = index_by_key(queries.unusual_evaluations(spark, data_dir), "review_rank")

    assert sorted(queue) == list(range(1, len(anomalies) + len(normal_rows) + 1))
    for rank in range(1, len(anomalies) + 1):
        assert queue[rank]["evaluation_id"].startswith(queue[rank]["main_reason"])
    assert (
        queue[len(anomalies)]["surprise"]
        > 5
        > 2
        > queue[len(anomalies) + 1]["surprise"]
    )
