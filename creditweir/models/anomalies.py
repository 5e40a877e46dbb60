"""Build a review queue of evaluations ranked by anomaly score, with the main reason for each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditweir.events.versions import get_latest_staging_versions
from creditweir.functions.evaluation import (
    APPROVED,
    DENIED,
    DURATION_MS,
    HAS_REAL_DOCUMENT,
    LABEL,
    SCORE_BAND,
    VALID_CONVENTIONAL_SCORE,
)
from creditweir.operators.grouping import aggregate, alias_expressions
from creditweir.operators.joins import lookup_join
from creditweir.operators.running import RunningAggregate, with_running
from creditweir.sources.scratch import materialize

_USED_COLUMNS = (
    "document",
    "issuer_id",
    "store_id",
    "status",
    "decision_approved",
    "bvs_score",
    "conventional_score",
    "creation_timestamp",
    "evaluation_start_ts",
    "evaluation_end_ts",
)
_BUREAU_DECILE = f"{SCORE_BAND} div 100"
_LENDER_DECILE = (
    f"if({VALID_CONVENTIONAL_SCORE}, least(floor(conventional_score * 10), 9), NULL)"
)
_OUTCOME = f"CASE WHEN {APPROVED} THEN 1 WHEN {DENIED} THEN 0 ELSE 2 END * 3 + coalesce({LABEL}, 2)"
_DURATION_LOG_BUCKET = f"if({DURATION_MS} < 0, 0, 1 + ceil(log2({DURATION_MS} + 1)))"
_BORROWER_DAY_KEY = ["document", "day"]

# Each aspect pairs an observed value with the context it is conditioned on. Both are null or a code
# below 99, so an aspect never has more than 10,000 cells and its lookup table is safe to broadcast.
_CODES = 100
_ASPECTS = {
    "scores": (_LENDER_DECILE, _BUREAU_DECILE),
    "outcome": (_OUTCOME, _BUREAU_DECILE),
    "duration": (_DURATION_LOG_BUCKET, "0"),
    "hour": (
        "hour(creation_timestamp)",
        "int(dayofweek(creation_timestamp) IN (1, 7))",
    ),
}
_REASONS = (*_ASPECTS, "borrower")


def build_review_queue(staging: DataFrame) -> DataFrame:
    """Rank all evaluations by total surprisal, and report each aspect's contribution.

    An aspect's surprisal measures, in bits, how much rarer the observed value is than the mode for
    its context: for example, an approval at a very low score, conflicting scores, or a request at an
    unusual hour. Borrower surprisal grows with the number of requests and distinct stores that day.
    A typical evaluation scores about 0.
    """
    cells = materialize(_assign_cells(staging))
    cell_surprisal = materialize(_compute_cell_surprisal(cells))
    scored = lookup_join(cells, _score_borrower_days(cells), _BORROWER_DAY_KEY, "left")
    scored = scored.fillna(0.0, "borrower_surprise")
    for aspect in _ASPECTS:
        aspect_lookup = cell_surprisal.filter(f"aspect = '{aspect}'").drop("aspect")
        scored = scored.join(
            F.broadcast(aspect_lookup.toDF(aspect, f"{aspect}_surprise")), aspect
        )

    surprisal_columns = [f"{aspect}_surprise" for aspect in _REASONS]
    reason_structs = ", ".join(
        f"struct({aspect}_surprise AS bits, '{aspect}' AS aspect)"
        for aspect in _REASONS
    )
    id_columns = ["evaluation_id", "issuer_id", "store_id"]
    totals = scored.selectExpr(
        *id_columns,
        *surprisal_columns,
        f"-({' + '.join(surprisal_columns)}) AS typicality",
        f"greatest({reason_structs}).aspect AS main_reason",
    )
    ranked = with_running(
        totals, [], ["typicality", "evaluation_id"], ahead=RunningAggregate("sum", "1")
    )
    return ranked.selectExpr(
        "ahead + 1 AS review_rank",
        *id_columns,
        "-typicality AS surprise",
        "main_reason",
        *surprisal_columns,
    )


def _assign_cells(staging: DataFrame) -> DataFrame:
    """Assign each evaluation to one (context, observed value) cell per aspect."""
    null_code = _CODES - 1
    cell_exprs = {
        aspect: f"int(coalesce({context}, {null_code}) * {_CODES} + coalesce({observed}, {null_code}))"
        for aspect, (observed, context) in _ASPECTS.items()
    }
    id_columns = ["evaluation_id", "issuer_id", "store_id", "document"]
    return get_latest_staging_versions(staging, _USED_COLUMNS).selectExpr(
        *id_columns,
        "to_date(creation_timestamp) AS day",
        *alias_expressions(**cell_exprs),
    )


def _score_borrower_days(cells: DataFrame) -> DataFrame:
    """Compute the surprisal of each borrower-day with more than one request.

    The score is -log2 of the request count's tail probability, plus log2 of the distinct store count.
    The probability is measured over borrower-days, so a burst cannot inflate its own frequency.
    """
    borrower_days = aggregate(
        cells.filter(f"{HAS_REAL_DOCUMENT} AND day IS NOT NULL"),
        _BORROWER_DAY_KEY,
        requests="count(*)",
        stores="greatest(count(DISTINCT store_id), 1)",
    )
    tail_counts = with_running(
        aggregate(borrower_days, ["requests"], alike="count(*)"),
        [],
        ["requests"],
        "requests div 1024",
        busier=RunningAggregate("sum", "alike", "after"),
        total=RunningAggregate("sum", "alike", "all"),
    )
    return lookup_join(
        borrower_days.filter("requests > 1"), tail_counts, ["requests"]
    ).selectExpr(
        *_BORROWER_DAY_KEY,
        "log2(total / (alike + busier)) + log2(stores) AS borrower_surprise",
    )


def _compute_cell_surprisal(cells: DataFrame) -> DataFrame:
    occurrences = cells.unpivot([], list(_ASPECTS), "aspect", "cell")
    counts = aggregate(occurrences, ["aspect", "cell"], size="count(*)")
    mode_count = f"max(size) OVER (PARTITION BY aspect, cell div {_CODES})"
    return counts.selectExpr("aspect", "cell", f"log2({mode_count} / size) AS surprise")
