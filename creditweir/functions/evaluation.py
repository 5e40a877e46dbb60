"""The business vocabulary: what counts as approved, labelled or a borrower, stated once."""

from creditweir.functions.temporal import elapsed_ms, truncate_to_month

APPROVED = "status = 'APPROVED'"
DENIED = "status = 'DENIED'"
PENDING = "status = 'PENDING'"
IS_DECIDED = "status IN ('APPROVED', 'DENIED')"

HAS_DOCUMENT = "document != ''"
# Stores enter eleven zeros when they lack the tax number, so that value links unrelated people.
HAS_REAL_DOCUMENT = "document NOT IN ('', '00000000000')"

VALID_BUREAU_SCORE = "bvs_score BETWEEN 0 AND 1000"
VALID_CONVENTIONAL_SCORE = "conventional_score BETWEEN 0 AND 1"
SCORE_BAND = (
    f"CASE WHEN {VALID_BUREAU_SCORE} THEN least(bvs_score div 100, 9) * 100 END"
)

# The bureau's verdict is S (sim) or N (não). It may contradict the status.
LABEL = "CASE decision_approved WHEN 'S' THEN 1L WHEN 'N' THEN 0L END"
DURATION_MS = elapsed_ms("evaluation_start_ts", "evaluation_end_ts")
UPDATE_MONTH = truncate_to_month("update_timestamp")

CALENDAR_FEATURES = {
    "event_hour": "bigint(hour(update_timestamp))",
    "day_of_week": "bigint(dayofweek(update_timestamp))",
    "event_month": "bigint(month(update_timestamp))",
}

COUNT_AGGS = {
    "total_evaluations": "count(*)",
    "total_approved": f"count_if({APPROVED})",
    "total_denied": f"count_if({DENIED})",
}
AVG_METRICS = {
    "bvs_score": "bvs_score",
    "conventional_score": "conventional_score",
    "duration_ms": DURATION_MS,
}
AVG_AGGS = {f"avg_{name}": f"avg({value})" for name, value in AVG_METRICS.items()}
APPROVAL_RATE = f"try_divide(count_if({APPROVED}), count(*))"
KPI_AGGS = {**COUNT_AGGS, "approval_rate": APPROVAL_RATE, **AVG_AGGS}

# The KPIs in two steps: sums that add up across groups, and the KPIs of any union of such groups.
KPI_PARTIAL_AGGS = {
    **COUNT_AGGS,
    **{f"sum_{name}": f"sum(double({value}))" for name, value in AVG_METRICS.items()},
    **{f"count_{name}": f"count({value})" for name, value in AVG_METRICS.items()},
}
# Spelled like this, the averages share their aggregates with the sums, which then cost nothing.
SUM_BASED_AVG_AGGS = {
    f"avg_{name}": f"try_divide(sum(double({value})), count({value}))"
    for name, value in AVG_METRICS.items()
}
KPI_FINAL_AGGS = {
    **{name: f"coalesce(sum({name}), 0)" for name in COUNT_AGGS},
    "approval_rate": "try_divide(sum(total_approved), sum(total_evaluations))",
    **{
        f"avg_{name}": f"try_divide(sum(sum_{name}), sum(count_{name}))"
        for name in AVG_METRICS
    },
}
