"""Approximate distinct borrower counts using mergeable sketches."""

from pyspark.sql import DataFrame

from creditweir.functions.evaluation import HAS_DOCUMENT
from creditweir.operators.grouping import aggregate, build_partial_sketches
from creditweir.sources import schemas
from creditweir.sources.scratch import materialize
from creditweir.sources.tables import Layout

# Log2 of the sketch sizes, giving standard errors of 0.8% (HLL) and 0.4% (theta).
_HLL_PRECISION = 14
_THETA_PRECISION = 16
_TRAILING_DAYS = 30

DAILY_SKETCHES_LAYOUT = Layout(
    schemas.struct(
        issuer_id="string",
        day="date",
        total_evaluations="bigint",
        borrowers_sketch="binary",
    )
)


def build_daily_sketches(staging: DataFrame) -> DataFrame:
    """Build a HyperLogLog borrower sketch per issuer and day, mergeable over any date range."""
    return aggregate(
        staging.filter(
            f"issuer_id IS NOT NULL AND update_timestamp IS NOT NULL AND {HAS_DOCUMENT}"
        ),
        ["issuer_id", "to_date(update_timestamp) AS day"],
        total_evaluations="count(*)",
        borrowers_sketch=f"hll_sketch_agg(document, {_HLL_PRECISION})",
    )


def estimate_rolling_borrowers(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 30-day distinct borrowers for each day an issuer is active."""
    exploded_sketches = sketches.selectExpr(
        "*", f"explode(sequence(day, day + {_TRAILING_DAYS - 1})) AS reference_date"
    )
    same_day_filter = "FILTER (WHERE day = reference_date)"
    return aggregate(
        exploded_sketches,
        ["issuer_id", "reference_date"],
        total_evaluations=f"max(total_evaluations) {same_day_filter}",
        borrowers_1d=f"max(hll_sketch_estimate(borrowers_sketch)) {same_day_filter}",
        borrowers_30d="hll_sketch_estimate(hll_union_agg(borrowers_sketch))",
    ).filter("total_evaluations IS NOT NULL")


def estimate_issuer_overlap(staging: DataFrame) -> DataFrame:
    """Estimate the borrower union and intersection sizes for each pair of issuers.

    Staging is aggregated to one theta sketch per issuer in a single pass, so the self-join runs
    only on sketches and produces one pair per output row.
    """
    partial_sketches = build_partial_sketches(
        staging.filter(f"issuer_id IS NOT NULL AND {HAS_DOCUMENT}"),
        ["issuer_id"],
        sketch=f"theta_sketch_agg(document, {_THETA_PRECISION})",
    )
    merge_expr = f"theta_union_agg(sketch, {_THETA_PRECISION})"
    sketches = aggregate(partial_sketches, ["issuer_id"], sketch=merge_expr)
    indexed_sketches = materialize(
        sketches.selectExpr("*", "row_number() OVER (ORDER BY issuer_id) place")
    )
    right_sketches = indexed_sketches.filter("place > 1").selectExpr(
        "issuer_id AS issuer_b",
        "sketch AS sketch_b",
        "explode(sequence(1, place - 1)) AS place",
    )
    union_size = (
        f"theta_sketch_estimate(theta_union(sketch, sketch_b, {_THETA_PRECISION}))"
    )
    intersection_size = "theta_sketch_estimate(theta_intersection(sketch, sketch_b))"
    return indexed_sketches.join(right_sketches, "place").selectExpr(
        "issuer_id AS issuer_a",
        "issuer_b",
        f"{union_size} AS either_borrowers",
        f"least({intersection_size}, {union_size}) AS shared_borrowers",
    )
