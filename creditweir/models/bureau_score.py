"""Estimate the bureau score from the lender's own data, as a fallback when it is unavailable."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from creditweir.functions.evaluation import VALID_BUREAU_SCORE, VALID_CONVENTIONAL_SCORE
from creditweir.models.features import (
    CONVENTIONAL_LOG_ODDS,
    build_feature_stages,
    with_prior,
)

_CATEGORICAL_COLUMNS = ("issuer_id",)
_NUMERIC_FEATURES = {
    "lender_points": f"10 * {CONVENTIONAL_LOG_ODDS}",
    "no_lender_score": f"if({VALID_CONVENTIONAL_SCORE}, 0, 1)",
}
_INPUT_COLUMNS = ("conventional_score", *_CATEGORICAL_COLUMNS)
STAGING_COLUMNS = (*_INPUT_COLUMNS, "bvs_score")

_KNOWN_SCORE = f"if({VALID_BUREAU_SCORE}, bvs_score, NULL)"
_SHRINKAGE_ROWS = 25


def train(staging: DataFrame) -> PipelineModel:
    """Fit a ridge regression on the lender's score, with a per-issuer offset."""
    labeled = staging.selectExpr(*_INPUT_COLUMNS, f"{_KNOWN_SCORE} AS label").filter(
        "label IS NOT NULL"
    )
    train_df = with_prior(labeled, "label", (400, 600))
    row_count, label_stddev = train_df.selectExpr("count(*)", "stddev(label)").first()
    # An offset estimated from _SHRINKAGE_ROWS rows is shrunk by half. MLlib divides the penalty by
    # the label's standard deviation and averages the loss, so regParam compensates for both.
    regression = LinearRegression(
        regParam=_SHRINKAGE_ROWS * label_stddev / row_count,
        standardization=False,
        solver="l-bfgs",
        tol=1e-4,
    )
    stages = [
        *build_feature_stages(_NUMERIC_FEATURES, _CATEGORICAL_COLUMNS),
        regression,
    ]
    return Pipeline(stages=stages).fit(train_df)


def estimate(model: PipelineModel, staging: DataFrame) -> DataFrame:
    """Return each evaluation's estimated score, along with the actual bureau score if valid."""
    return model.transform(staging).selectExpr(
        "evaluation_id",
        f"{_KNOWN_SCORE} AS known_score",
        "least(greatest(prediction, 0D), 1000D) AS estimated_score",
    )
