"""Point-in-time borrower features, computed as of each evaluation's request time."""

from pyspark.sql import DataFrame

from creditweir.events.versions import get_latest_staging_versions
from creditweir.functions.evaluation import DENIED, HAS_DOCUMENT
from creditweir.functions.temporal import SECONDS_PER_DAY, elapsed_ms
from creditweir.operators.grouping import aggregate
from creditweir.operators.joins import lookup_join
from creditweir.operators.running import RunningAggregate, slice_by_minute, with_running
from creditweir.sources.scratch import materialize

_ONE_DAY_INTERVAL = f"INTERVAL {SECONDS_PER_DAY} SECONDS"
_THIRTY_DAY_INTERVAL = f"INTERVAL {30 * SECONDS_PER_DAY} SECONDS"
_COUNTERS = ("prior_total", "prior_1d", "prior_30d", "issuers_30d", "known_denials")
_TIMELINE_KEYS = ["document", "instant"]


def compute_history_features(staging: DataFrame) -> DataFrame:
    """Compute features for each evaluation from the borrower's strictly earlier requests.

    To prevent data leakage, a denial counts only after both its request and decision times.
    """
    required_columns = ["document", "issuer_id", "status", "creation_timestamp"]
    requests = materialize(
        get_latest_staging_versions(staging, required_columns)
        .filter(f"creation_timestamp IS NOT NULL AND {HAS_DOCUMENT}")
        .selectExpr(
            "evaluation_id",
            "document",
            "issuer_id",
            "creation_timestamp AS instant",
            f"""CASE WHEN {DENIED} AND update_timestamp IS NOT NULL
                THEN greatest(creation_timestamp, update_timestamp) END AS denial_known_at""",
        )
    )
    return _compute_rolling_counts(requests).selectExpr(
        "evaluation_id",
        "document",
        "instant AS creation_timestamp",
        *_COUNTERS,
        f"{elapsed_ms('previous_request', 'instant')} AS since_previous_ms",
    )


def _compute_rolling_counts(requests: DataFrame) -> DataFrame:
    """Compute rolling counts with a sweep line, avoiding pairwise comparisons on long histories.

    Each request emits +1 when it enters a window and -1 when it expires, so each feature is the
    running sum of those deltas.
    """
    deltas = _compute_request_deltas(requests).union(_compute_issuer_deltas(requests))
    delta_aggs = {
        f"{name}_change": f"sum(if(counter = '{name}', change, 0))"
        for name in _COUNTERS
    }
    timeline = with_running(
        aggregate(deltas, _TIMELINE_KEYS, **delta_aggs),
        ["document"],
        ["instant"],
        slice_by_minute("instant"),
        previous_request=RunningAggregate(
            "max", "if(prior_total_change > 0, instant, NULL)"
        ),
        **{name: RunningAggregate("sum", f"{name}_change") for name in _COUNTERS},
    )
    return lookup_join(
        requests,
        timeline.filter("prior_total_change > 0").drop(*delta_aggs),
        _TIMELINE_KEYS,
    )


def _compute_request_deltas(requests: DataFrame) -> DataFrame:
    deltas_expr = f"""stack(6,
        'prior_total', instant, 1,
        'prior_1d', instant, 1,
        'prior_1d', instant + {_ONE_DAY_INTERVAL}, -1,
        'prior_30d', instant, 1,
        'prior_30d', instant + {_THIRTY_DAY_INTERVAL}, -1,
        'known_denials', denial_known_at, 1) AS (counter, instant, change)"""
    return requests.selectExpr("document", deltas_expr).filter("instant IS NOT NULL")


def _compute_issuer_deltas(requests: DataFrame) -> DataFrame:
    """Emit distinct-issuer count deltas. An issuer expires 30 days after the last request to it."""
    daily_bounds = aggregate(
        requests.filter("issuer_id IS NOT NULL"),
        ["document", "issuer_id", "to_date(instant) AS day"],
        first_at="min(instant)",
        last_at="max(instant)",
    )
    next_start = "lead(first_at) OVER (PARTITION BY document, issuer_id ORDER BY day)"
    intervals = daily_bounds.selectExpr(
        "*", f"least(last_at + {_THIRTY_DAY_INTERVAL}, {next_start}) AS ends_at"
    )
    return intervals.selectExpr(
        "document",
        "'issuers_30d' AS counter",
        "stack(2, first_at, 1, ends_at, -1) AS (instant, change)",
    )
