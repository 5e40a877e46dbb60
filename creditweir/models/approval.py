"""Predict the probability of bureau approval from features available at inference time."""

from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from creditweir.functions.evaluation import (
    LABEL,
    UPDATE_MONTH,
    VALID_BUREAU_SCORE,
    VALID_CONVENTIONAL_SCORE,
)
from creditweir.models.features import (
    CONVENTIONAL_LOG_ODDS,
    build_feature_stages,
    with_prior,
)
from creditweir.operators.distributions import compute_auc_ks
from creditweir.operators.grouping import aggregate
from creditweir.operators.logistic import fit_logistic_per_group
from creditweir.session import run_concurrently
from creditweir.sources import schemas
from creditweir.sources.scratch import Scratch, materialize
from creditweir.sources.tables import empty_dataframe

_CATEGORICAL_COLUMNS = ("issuer_id",)
# The score features use a large scale, so regularization only shrinks the offsets of small issuers.
_NUMERIC_FEATURES = {
    "bureau_points": f"if({VALID_BUREAU_SCORE}, (bvs_score - 500) / 10, 0)",
    "lender_points": f"10 * {CONVENTIONAL_LOG_ODDS}",
    "no_bureau_score": f"if({VALID_BUREAU_SCORE}, 0, 1)",
    "lender_points_alone": f"if({VALID_BUREAU_SCORE}, 0, 3 * {CONVENTIONAL_LOG_ODDS})",
}
_INPUT_COLUMNS = ("bvs_score", "conventional_score", *_CATEGORICAL_COLUMNS)
STAGING_COLUMNS = (*_INPUT_COLUMNS, "decision_approved")

_L2_PENALTY = 25.0
_PROBABILITY_FLOOR = 1e-15
_BACKTEST_SCHEMA = schemas.struct(
    test_month="date",
    training_rows="bigint",
    test_rows="bigint",
    baseline_log_loss="double",
    log_loss="double",
    auc="double",
)


def train(staging: DataFrame, labelled_count: int | None = None) -> PipelineModel:
    """Fit a pipeline of feature stages and ridge logistic regression on the labelled rows."""
    examples = staging.selectExpr(*_INPUT_COLUMNS, f"{LABEL} AS label").filter(
        "label IS NOT NULL"
    )
    num_examples = examples.count() if labelled_count is None else labelled_count
    # MLlib averages the loss, so divide the penalty by the row count to keep the prior fixed.
    classifier = LogisticRegression(
        regParam=_L2_PENALTY / max(num_examples, 1), standardization=False, tol=1e-4
    )
    stages = [
        *build_feature_stages(_NUMERIC_FEATURES, _CATEGORICAL_COLUMNS),
        classifier,
    ]
    return Pipeline(stages=stages).fit(with_prior(examples, "label", (0, 1)))


def score(model: PipelineModel, staging: DataFrame) -> DataFrame:
    """Add ``approval_probability`` and, for comparison only, the ``target_approved`` label."""
    scored = model.transform(staging)
    return scored.withColumn(
        "approval_probability", vector_to_array("probability")[1]
    ).selectExpr(
        *staging.columns, f"{LABEL} AS target_approved", "approval_probability"
    )


def compute_calibration(scores: DataFrame) -> DataFrame:
    """Compare predicted and observed approval rates for labelled rows in ten probability bins."""
    probability_bin = "least(floor(approval_probability * 10), 9) / 10"
    return aggregate(
        scores.filter("target_approved IS NOT NULL"),
        [f"{probability_bin} AS probability_from"],
        evaluations="count(*)",
        predicted_rate="avg(approval_probability)",
        observed_rate="avg(target_approved)",
        brier_score="avg(pow(approval_probability - target_approved, 2))",
    )


class _Fold(NamedTuple):
    test_month: date
    training_rows: int
    training_share: float


def backtest(staging: DataFrame, max_concurrent_fits: int = 3) -> DataFrame:
    """Run a walk-forward backtest, evaluating each month with a model trained on all prior months.

    Each running fit caches its training data, so ``max_concurrent_fits`` bounds memory usage.
    """
    spark = staging.sparkSession
    labelled = staging.filter(
        f"update_timestamp IS NOT NULL AND {LABEL} IS NOT NULL"
    ).selectExpr(*STAGING_COLUMNS, f"{UPDATE_MONTH} AS test_month")
    with Scratch(spark) as scratch:
        by_month = scratch.materialize(
            labelled.hint("rebalance", "test_month"), "test_month"
        )
        folds = _build_folds(by_month)
        if not folds:
            return empty_dataframe(spark, _BACKTEST_SCHEMA)
        fold_jobs = [partial(_predict, by_month, fold) for fold in folds]
        fold_predictions = run_concurrently(
            spark, *fold_jobs, at_once=max_concurrent_fits
        )
        predictions = materialize(reduce(DataFrame.union, fold_predictions))
    losses = aggregate(
        predictions,
        ["test_month", "training_rows"],
        test_rows="count(*)",
        baseline_log_loss=_mean_log_loss("training_share"),
        log_loss=_mean_log_loss("approval_probability"),
    )
    ranking_metrics = compute_auc_ks(
        predictions, ["test_month"], "approval_probability", "target_approved"
    )
    return losses.join(ranking_metrics, "test_month").selectExpr(
        *_BACKTEST_SCHEMA.names
    )


def _build_folds(labelled: DataFrame) -> list[_Fold]:
    """Build one fold for each month whose prior months contain both classes.

    Only one row per calendar month is collected to the driver.
    """
    monthly_counts = aggregate(
        labelled, ["test_month"], rows="count(*)", ones=f"sum({LABEL})"
    )
    folds = []
    training_rows = 0
    training_positives = 0
    for month, rows, positives in sorted(monthly_counts.collect()):
        if 0 < training_positives < training_rows:
            folds.append(
                _Fold(month, training_rows, training_positives / training_rows)
            )
        training_rows += rows
        training_positives += positives
    return folds


def _predict(labelled: DataFrame, fold: _Fold) -> DataFrame:
    test_start = f"DATE '{fold.test_month.isoformat()}'"
    model = train(labelled.filter(f"test_month < {test_start}"), fold.training_rows)
    return score(model, labelled.filter(f"test_month = {test_start}")).selectExpr(
        "test_month",
        f"{fold.training_rows}L AS training_rows",
        f"{fold.training_share}D AS training_share",
        "target_approved",
        "approval_probability",
    )


def _mean_log_loss(probability: str) -> str:
    likelihood = f"if(target_approved = 1, {probability}, 1 - {probability})"
    return f"-avg(ln(greatest({likelihood}, {_PROBABILITY_FLOOR})))"


def fit_scorecards(staging: DataFrame) -> DataFrame:
    """Fit a logistic regression per issuer, with an intercept and a weight for each of the two scores."""
    examples = staging.filter(
        f"issuer_id IS NOT NULL AND {LABEL} IS NOT NULL "
        f"AND {VALID_BUREAU_SCORE} AND {VALID_CONVENTIONAL_SCORE}"
    )
    features = ["bvs_score / 1000", "conventional_score"]
    return fit_logistic_per_group(examples, "issuer_id", features, LABEL).selectExpr(
        "* EXCEPT (coefficients)",
        "coefficients[0] AS intercept",
        "coefficients[1] AS bvs_weight",
        "coefficients[2] AS conventional_weight",
    )
