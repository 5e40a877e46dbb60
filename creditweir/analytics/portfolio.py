"""Volume, approval and duration metrics by period, issuer, location and retailer.

All staged rows are counted, consistent with the dashboard tables. Text values are not normalized.
"""

from pyspark.sql import DataFrame

from creditweir.events.versions import (
    VERSION_KEY_COLUMNS,
    build_field_exprs,
    get_latest_versions,
    build_payload_reader,
)
from creditweir.functions.evaluation import (
    APPROVAL_RATE,
    APPROVED,
    DENIED,
    DURATION_MS,
    KPI_PARTIAL_AGGS,
    KPI_FINAL_AGGS,
    UPDATE_MONTH,
    COUNT_AGGS,
)
from creditweir.operators.distributions import describe_integers
from creditweir.operators.grouping import aggregate, columns, alias_expressions
from creditweir.operators.joins import lookup_join
from creditweir.sources.schemas import PAYLOAD_FIELDS

_MONTH = f"{UPDATE_MONTH} AS reference_month"
_APPROVAL_AGGS = {
    name: COUNT_AGGS[name] for name in ("total_evaluations", "total_approved")
}


def compute_kpi_rollup(staging: DataFrame) -> DataFrame:
    """Roll up KPIs overall and by month, issuer, state and city, identified by ``drill_level``."""
    dimensions = ["reference_month", "issuer_id", "store_state", "store_city"]
    # Pre-aggregate to the finest grain, because a rollup duplicates its input once per level.
    preaggregated = aggregate(staging, [_MONTH, *dimensions[1:]], **KPI_PARTIAL_AGGS)
    drill_level = f"bigint({len(dimensions)} - bit_count(grouping_id()))"
    measures = columns(*alias_expressions(drill_level=drill_level, **KPI_FINAL_AGGS))
    return (
        preaggregated.rollup(*dimensions)
        .agg(*measures)
        .selectExpr("drill_level", *dimensions, *KPI_FINAL_AGGS)
    )


def compute_approval_trend(staging: DataFrame) -> DataFrame:
    """Compute current and prior-week 7-day approval rates per issuer and day, filling date gaps."""
    active_days = aggregate(
        staging.filter("issuer_id IS NOT NULL AND update_timestamp IS NOT NULL"),
        ["issuer_id", "to_date(update_timestamp) AS day"],
        **_APPROVAL_AGGS,
    )
    next_active_day = "lead(day) OVER (PARTITION BY issuer_id ORDER BY day)"
    all_days = (
        active_days.selectExpr(
            "*", f"coalesce({next_active_day} - 1, day) AS quiet_until"
        )
        .selectExpr("*", "explode(sequence(day, quiet_until)) AS reference_date")
        .selectExpr(
            "issuer_id",
            "reference_date",
            *(
                f"if(reference_date = day, {name}, 0) AS {name}"
                for name in _APPROVAL_AGGS
            ),
        )
    )
    daily_window = "PARTITION BY issuer_id ORDER BY reference_date"
    window_7d = f"OVER ({daily_window} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
    rate_7d = f"try_divide(sum(total_approved) {window_7d}, sum(total_evaluations) {window_7d})"
    return all_days.selectExpr(
        "*",
        f"sum(total_evaluations) {window_7d} AS evaluations_7d",
        f"{rate_7d} AS approval_rate_7d",
    ).selectExpr(
        "*", f"lag(approval_rate_7d, 7) OVER ({daily_window}) AS previous_rate_7d"
    )


def get_top_retailers(staging: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top retailers by approvals per month and state, with their share of approvals."""
    market_keys = ["reference_month", "store_state"]
    valid_rows = staging.filter(
        "update_timestamp IS NOT NULL AND store_state IS NOT NULL AND retailer_id IS NOT NULL"
    ).selectExpr("*", _MONTH)
    retailers = aggregate(
        valid_rows,
        [*market_keys, "retailer_id"],
        **_APPROVAL_AGGS,
        stores="count(DISTINCT store_id)",
    )
    # Spark pushes the top-N limit below the shuffle. Adding a window sum here would prevent that.
    rank_window = f"PARTITION BY {', '.join(market_keys)} ORDER BY total_approved DESC, retailer_id"
    top_retailers = (
        retailers.filter("total_approved > 0")
        .selectExpr("*", f"row_number() OVER ({rank_window}) AS place")
        .filter(f"place <= {top_n}")
    )
    market_totals = aggregate(
        valid_rows.filter(APPROVED), market_keys, market_approved="count(*)"
    )
    return top_retailers.join(market_totals, market_keys).selectExpr(
        *market_keys,
        "bigint(place) AS rank_no",
        "retailer_id",
        *_APPROVAL_AGGS,
        "stores",
        "total_approved / market_approved AS approved_share",
    )


def count_denials_by_reason(staging: DataFrame) -> DataFrame:
    """Count denials by month, issuer and bureau reason, with the most frequent decision text."""
    issuer_month_keys = ["reference_month", "issuer_id"]
    group_keys = [*issuer_month_keys, "bvs_reason"]
    denied = staging.filter(DENIED).selectExpr("*", _MONTH)
    text_counts = aggregate(denied, [*group_keys, "decision_text"], uses="count(*)")
    mode_expr = (
        "min(struct(-uses, decision_text)) FILTER (WHERE decision_text IS NOT NULL)"
    )
    reasons = aggregate(
        text_counts, group_keys, denials="sum(uses)", most_used=mode_expr
    )
    totals = aggregate(text_counts, issuer_month_keys, all_denials="sum(uses)")
    borrowers = aggregate(
        denied, group_keys, borrowers="count(DISTINCT nullif(document, ''))"
    )
    return lookup_join(
        lookup_join(reasons, borrowers, group_keys), totals, issuer_month_keys
    ).selectExpr(
        *group_keys,
        "denials",
        "borrowers",
        "denials / all_denials AS denial_share",
        "most_used.decision_text AS usual_text",
    )


def compute_duration_percentiles(staging: DataFrame) -> DataFrame:
    """Compute exact p50, p95, p99 and maximum evaluation durations per month and issuer."""
    group_keys = ["reference_month", "issuer_id"]
    duration_stats = describe_integers(
        staging.selectExpr("*", _MONTH), group_keys, DURATION_MS, (50, 95, 99)
    )
    return duration_stats.selectExpr(
        *group_keys,
        *alias_expressions(
            total_evaluations="row_count", timed_evaluations="value_count"
        ),
        *alias_expressions(p50_ms="p50", p95_ms="p95", p99_ms="p99", max_ms="maximum"),
    )


def compute_category_kpis(raw: DataFrame) -> DataFrame:
    """Compute approval KPIs for all of a retailer's categories; staging keeps only the first."""
    fields = [*VERSION_KEY_COLUMNS, "status", "bvs_score", "retailer_category_id"]
    reader = build_payload_reader(fields)
    all_categories = reader.values(PAYLOAD_FIELDS["retailer_category_id"].path)
    versions = reader.parse(raw).selectExpr(
        "published_at",
        *build_field_exprs(reader, fields),
        f"array_distinct(array_compact({all_categories})) AS categories",
    )
    latest = get_latest_versions(
        versions.filter("evaluation_id IS NOT NULL"), "published_at"
    )
    return aggregate(
        latest.selectExpr("*", "explode_outer(categories) AS category_id"),
        ["category_id"],
        total_evaluations="count(*)",
        as_first_category="count_if(category_id = retailer_category_id)",
        total_approved=COUNT_AGGS["total_approved"],
        approval_rate=APPROVAL_RATE,
        avg_bvs_score="avg(bvs_score)",
    )
