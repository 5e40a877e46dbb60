"""Entry points for the business reports. Each reads its input tables from ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from creditweir.analytics import (
    borrowers,
    identities,
    lifecycle,
    portfolio,
    reach,
    scores,
)
from creditweir.analytics.borrower_history import compute_history_features
from creditweir.analytics.reapplications import reapplications
from creditweir.analytics.store_risk import store_risk
from creditweir.sources.inputs import read_table, read_table_for_parsing
from creditweir.sources.scratch import resolve_output_folder
from creditweir.sources.tables import SnapshotTable


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return executive KPIs at every rollup level: overall, month, issuer, state and city."""
    return portfolio.compute_kpi_rollup(
        read_table(spark, data_dir, "staged_evaluations")
    )


def issuer_approval_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issuer's daily volume and 7-day approval rate, with the prior week's rate."""
    return portfolio.compute_approval_trend(
        read_table(spark, data_dir, "staged_evaluations")
    )


def top_retailers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five retailers by approvals for each state and month."""
    return portfolio.get_top_retailers(
        read_table(spark, data_dir, "staged_evaluations")
    )


def denial_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly denials and borrowers by issuer and reason, with the top decision text."""
    return portfolio.count_denials_by_reason(
        read_table(spark, data_dir, "staged_evaluations")
    )


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact duration percentiles per issuer and month, as averages hide tail latency."""
    return portfolio.compute_duration_percentiles(
        read_table(spark, data_dir, "staged_evaluations")
    )


def retailer_category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approval KPIs by category, including all of each retailer's categories."""
    return portfolio.compute_category_kpis(
        read_table_for_parsing(spark, data_dir, "raw_events")
    )


def evaluation_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of each evaluation as validity intervals (SCD Type 2)."""
    return lifecycle.build_version_history(
        read_table_for_parsing(spark, data_dir, "raw_events")
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status transition counts and average durations, including decision reversals."""
    return lifecycle.compute_status_transitions(
        read_table_for_parsing(spark, data_dir, "raw_events")
    )


def time_to_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decision counts and wait times by the date evaluations first became pending."""
    return lifecycle.compute_time_to_decision(
        read_table_for_parsing(spark, data_dir, "raw_events")
    )


def daily_status_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return evaluation counts per issuer and status as known at the end of each day."""
    return lifecycle.build_daily_snapshots(
        read_table_for_parsing(spark, data_dir, "raw_events")
    )


def borrower_latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inference features from the latest evaluation per issuer and borrower."""
    return borrowers.get_latest_features(
        read_table(spark, data_dir, "staged_evaluations")
    )


def borrower_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly borrower retention and approvals by month of first application."""
    return borrowers.compute_cohorts(read_table(spark, data_dir, "staged_evaluations"))


def borrower_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time borrower history features as of each evaluation's request time."""
    return compute_history_features(read_table(spark, data_dir, "staged_evaluations"))


def reapplication_after_denial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denials with the issuer and status of the next application within 30 days, if any."""
    return reapplications(read_table(spark, data_dir, "staged_evaluations"))


def borrower_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tax IDs by shared accounts to find duplicate identities and fraud rings."""
    return identities.build_identity_clusters(
        read_table(spark, data_dir, "staged_evaluations")
    )


def denial_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each store's risk by propagating denial rates through shared borrowers."""
    return store_risk(read_table(spark, data_dir, "staged_evaluations"))


def score_band_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approval rates by bureau score band and the applicant pass rate at each cutoff."""
    return scores.compute_approval_by_band(
        read_table(spark, data_dir, "staged_evaluations")
    )


def store_approval_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stores whose approvals deviate significantly from what applicant scores predict."""
    return scores.detect_store_outliers(
        read_table(spark, data_dir, "staged_evaluations")
    )


def label_status_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the training label and the status used in the KPIs."""
    return scores.compute_label_agreement(
        read_table(spark, data_dir, "staged_evaluations")
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each issuer's score distributions."""
    return scores.compute_score_drift(read_table(spark, data_dir, "staged_evaluations"))


def score_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each score separates the labels per issuer, using exact AUC and KS."""
    return scores.compute_auc_and_ks(read_table(spark, data_dir, "staged_evaluations"))


def approx_issuer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of borrowers shared by each pair of issuers."""
    return reach.estimate_issuer_overlap(
        read_table(spark, data_dir, "staged_evaluations")
    )


def approx_distinct_borrowers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch per issuer and day, then estimate daily and 30-day distinct borrowers."""
    path = f"{resolve_output_folder(spark, output_dir)}/borrower_sketches"
    sketch_table = SnapshotTable(spark, path, reach.DAILY_SKETCHES_LAYOUT)
    sketch_table.replace(
        reach.build_daily_sketches(read_table(spark, data_dir, "staged_evaluations"))
    )
    return reach.estimate_rolling_borrowers(sketch_table.read())
