"""Entry points for the models. Each reads the staging table from ``data_dir``.

Models with a ``cutoff`` are trained on data before that UTC date and applied to the rest.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditweir.events.versions import get_latest_staging_versions
from creditweir.models import anomalies, approval, bureau_score, forecast, segments
from creditweir.models.store import ModelStore
from creditweir.sources.inputs import read_table
from creditweir.sources.scratch import materialize, resolve_output_folder

DEFAULT_CUTOFF = date(2025, 4, 1)


def approval_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small, explainable logistic scorecard on the two scores for each issuer."""
    return approval.fit_scorecards(read_table(spark, data_dir, "staged_evaluations"))


def approval_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train and save the approval model, then reload it and score the holdout evaluations."""
    train_df, holdout_df = _split_at(spark, data_dir, approval.STAGING_COLUMNS, cutoff)
    store = ModelStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/approval_model"
    )
    store.save(approval.train(train_df))
    scored = approval.score(store.load(), holdout_df)
    return scored.select("evaluation_id", "target_approved", "approval_probability")


def approval_model_calibration(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compare predicted and observed approval rates per probability band on the holdout set."""
    train_df, holdout_df = _split_at(spark, data_dir, approval.STAGING_COLUMNS, cutoff)
    return approval.compute_calibration(
        approval.score(approval.train(train_df), holdout_df)
    )


def approval_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the approval model with monthly retraining and report performance per month."""
    return approval.backtest(read_table(spark, data_dir, "staged_evaluations"))


def bureau_score_estimation(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate bureau scores for the holdout evaluations from the lender's own data."""
    train_df, holdout_df = _split_at(
        spark, data_dir, bureau_score.STAGING_COLUMNS, cutoff
    )
    return bureau_score.estimate(bureau_score.train(train_df), holdout_df)


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by approval rate, applicant score and evaluation time."""
    return segments.segment_stores(read_table(spark, data_dir, "staged_evaluations"))


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each issuer's daily evaluation count over a four-week horizon."""
    return forecast.forecast_volumes(
        read_table(spark, data_dir, "staged_evaluations"), cutoff
    )


def unusual_evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all evaluations for manual review by how anomalous they are."""
    return anomalies.build_review_queue(
        read_table(spark, data_dir, "staged_evaluations")
    )


def _split_at(
    spark: SparkSession, data_dir: str, columns: Sequence[str], cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split the latest evaluation versions by update time: before the cutoff, and on or after it."""
    staging = read_table(spark, data_dir, "staged_evaluations")
    evaluations = materialize(get_latest_staging_versions(staging, columns))
    before_cutoff = f"update_timestamp < DATE '{cutoff.isoformat()}'"
    return evaluations.filter(before_cutoff), evaluations.filter(f"NOT {before_cutoff}")
