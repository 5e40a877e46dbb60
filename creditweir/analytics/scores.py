"""Analytics on bureau and lender scores and their relationship to credit decisions."""

from pyspark.sql import DataFrame

from creditweir.functions.evaluation import (
    APPROVED,
    IS_DECIDED,
    DENIED,
    LABEL,
    SCORE_BAND,
    UPDATE_MONTH,
    VALID_BUREAU_SCORE,
)
from creditweir.operators.distributions import compute_auc_ks
from creditweir.operators.grouping import aggregate
from creditweir.operators.joins import lookup_join

_SCORE_BAND_EXPR = f"{SCORE_BAND} AS score_band"
_MONTH = f"{UPDATE_MONTH} AS reference_month"
_OUTLIER_Z_THRESHOLD = 3
# Ten equal-width bins plus one for missing scores. Each bin gets a pseudocount of 0.5 to
# avoid log(0) when it is empty.
_DRIFT_BINS = 11
_BIN_PRIOR = 0.5


def compute_approval_by_band(staging: DataFrame) -> DataFrame:
    """Compute approval rates per issuer and bureau score band, with cumulative cutoff metrics."""
    band_counts = aggregate(
        staging,
        ["issuer_id", _SCORE_BAND_EXPR],
        total_evaluations="count(*)",
        total_approved=f"count_if({APPROVED})",
    )
    partition_by = "PARTITION BY issuer_id, score_band IS NULL"
    cumulative_window = f"OVER ({partition_by} ORDER BY score_band DESC)"
    cumulative_count = (
        f"if(score_band IS NULL, NULL, sum(total_evaluations) {cumulative_window})"
    )
    return band_counts.selectExpr(
        "*",
        "total_approved / total_evaluations AS approval_rate",
        f"{cumulative_count} / sum(total_evaluations) OVER ({partition_by}) AS share_at_or_above",
        f"sum(total_approved) {cumulative_window} / {cumulative_count} AS approval_rate_at_or_above",
    )


def detect_store_outliers(staging: DataFrame) -> DataFrame:
    """Flag stores whose approvals deviate from those expected for their issuer and band mix."""
    segment_counts = aggregate(
        staging.filter(
            f"{IS_DECIDED} AND store_id IS NOT NULL AND {VALID_BUREAU_SCORE}"
        ),
        ["store_id", "issuer_id", _SCORE_BAND_EXPR],
        decided="count(*)",
        approved=f"count_if({APPROVED})",
    )
    peer_keys = ["issuer_id", "score_band"]
    peer_rates = aggregate(segment_counts, peer_keys, p="sum(approved) / sum(decided)")
    store_stats = aggregate(
        lookup_join(segment_counts, peer_rates, peer_keys),
        ["store_id"],
        decided="sum(decided)",
        approved="sum(approved)",
        expected_approved="sum(decided * p)",
        deviation="sqrt(sum(decided * p * (1 - p)))",
    )
    return store_stats.selectExpr(
        "* EXCEPT (deviation)",
        "round(try_divide(approved - expected_approved, deviation), 6) AS z_score",
    ).selectExpr(
        "*", f"coalesce(abs(z_score) > {_OUTLIER_Z_THRESHOLD}, false) AS is_outlier"
    )


def compute_label_agreement(staging: DataFrame) -> DataFrame:
    """Compute agreement between the bureau decision and the final status per month and issuer."""
    counts = aggregate(
        staging,
        [_MONTH, "issuer_id"],
        both_yes=f"count_if({APPROVED} AND {LABEL} = 1)",
        both_no=f"count_if({DENIED} AND {LABEL} = 0)",
        approved_against_label=f"count_if({APPROVED} AND {LABEL} = 0)",
        denied_against_label=f"count_if({DENIED} AND {LABEL} = 1)",
        row_count="count(*)",
    )
    comparable_count = (
        "(both_yes + both_no + approved_against_label + denied_against_label)"
    )
    return counts.selectExpr(
        "* EXCEPT (row_count)",
        f"row_count - {comparable_count} AS not_comparable",
        f"try_divide(both_yes + both_no, {comparable_count}) AS agreement_rate",
    )


def compute_score_drift(staging: DataFrame) -> DataFrame:
    """Compute the month-over-month population stability index (PSI) of both scores per issuer."""
    scaled = staging.filter(
        "issuer_id IS NOT NULL AND update_timestamp IS NOT NULL"
    ).selectExpr(
        "issuer_id",
        _MONTH,
        """stack(2, 'bvs_score', bvs_score / 100,
            'conventional_score', nanvl(conventional_score * 10, NULL)) AS (score_name, tenths)""",
    )
    binned = scaled.selectExpr(
        "*",
        f"if(tenths IS NULL, {_DRIFT_BINS - 1}, floor(least(greatest(tenths, 0), 9))) AS bin",
    )
    bin_shares = ", ".join(
        f"(count_if(bin = {bin_index}) + {_BIN_PRIOR}D) / (count(*) + {_DRIFT_BINS * _BIN_PRIOR}D)"
        for bin_index in range(_DRIFT_BINS)
    )
    group_keys = ["issuer_id", "reference_month", "score_name"]
    monthly_histograms = aggregate(
        binned, group_keys, row_count="count(*)", shares=f"array({bin_shares})"
    )
    lag_expr = """lag(struct(reference_month, row_count, shares))
        OVER (PARTITION BY issuer_id, score_name ORDER BY reference_month)"""
    psi_terms = "zip_with(shares, previous.shares, (a, b) -> (a - b) * ln(a / b))"
    return (
        monthly_histograms.selectExpr("*", f"{lag_expr} AS previous")
        .filter("add_months(previous.reference_month, 1) = reference_month")
        .selectExpr(
            *group_keys,
            "row_count",
            "previous.row_count AS previous_row_count",
            f"aggregate({psi_terms}, 0D, (total, term) -> total + term) AS psi",
        )
    )


def compute_auc_and_ks(staging: DataFrame) -> DataFrame:
    """Compute the exact AUC and KS statistic of each score against the label, per issuer."""
    # Keep the bureau score as an integer: a double loses precision and would tie very large values.
    scores = staging.selectExpr(
        "issuer_id",
        f"{LABEL} AS label",
        """stack(2, 'bvs_score', bvs_score, double(NULL),
            'conventional_score', bigint(NULL), nanvl(conventional_score, NULL))
            AS (score_name, whole, fractional)""",
    ).filter("label IS NOT NULL AND (whole IS NOT NULL OR fractional IS NOT NULL)")
    return compute_auc_ks(
        scores, ["issuer_id", "score_name"], "struct(whole, fractional)", "label"
    )
