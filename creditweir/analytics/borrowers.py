"""Borrower features and cohorts. Borrowers are identified by ``document``, their tax ID."""

from pyspark.sql import DataFrame

from creditweir.events.versions import VERSION_COLUMNS
from creditweir.functions.evaluation import APPROVED, HAS_DOCUMENT
from creditweir.functions.temporal import earliness, truncate_to_month
from creditweir.operators.grouping import aggregate, top_row_per_key
from creditweir.plans.layers import feature_select_exprs
from creditweir.sources import schemas


def get_latest_features(staging: DataFrame) -> DataFrame:
    """Return the online features from the latest evaluation per issuer and borrower."""
    features = staging.filter(f"issuer_id IS NOT NULL AND {HAS_DOCUMENT}").selectExpr(
        *feature_select_exprs(schemas.ONLINE.names), "source_timestamp", "ingested_at"
    )
    order_by = [*VERSION_COLUMNS, "evaluation_id", earliness("ingested_at")]
    latest = top_row_per_key(features, ["issuer_id", "document"], order_by)
    return latest.selectExpr(*schemas.ONLINE.names)


def compute_cohorts(staging: DataFrame) -> DataFrame:
    """Compute monthly borrower retention and approvals by month of first application."""
    active_months = aggregate(
        staging.filter(f"creation_timestamp IS NOT NULL AND {HAS_DOCUMENT}"),
        ["document", f"{truncate_to_month('creation_timestamp')} AS month"],
        approved=f"any({APPROVED})",
    ).selectExpr("*", "min(month) OVER (PARTITION BY document) AS cohort_month")
    cohort_activity = aggregate(
        active_months,
        ["cohort_month", "bigint(months_between(month, cohort_month)) AS months_since"],
        active_borrowers="count(*)",
        approved_borrowers="count_if(approved)",
    )
    # Every borrower is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = "max(active_borrowers) OVER (PARTITION BY cohort_month)"
    return cohort_activity.selectExpr(
        "cohort_month",
        "months_since",
        f"{cohort_size} AS cohort_size",
        "active_borrowers",
        "approved_borrowers",
        f"active_borrowers / {cohort_size} AS return_rate",
    )
