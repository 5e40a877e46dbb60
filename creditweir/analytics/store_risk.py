"""Denial risk propagation between stores through shared borrowers.

A store's risk is half its own denial rate plus half the mean risk of its borrowers. A borrower's
risk is derived from their stores in the same way. Substituting the second definition into the first
gives one equation per store:

    risk = base + weight * (sum over its shared borrowers of the mean risk of their stores)

A single-store borrower only feeds risk back to that store. This contribution is solved in closed
form in ``base`` and ``weight``, so most borrowers are excluded from the iteration.
"""

import math

from pyspark.sql import DataFrame

from creditweir.functions.evaluation import IS_DECIDED, DENIED, HAS_REAL_DOCUMENT
from creditweir.operators.grouping import aggregate
from creditweir.operators.joins import broadcast_if_small, lookup_join
from creditweir.sources.scratch import Scratch, materialize

_TRIAL_ITERATIONS = 4
# Each iteration halves the error twice: from store to borrower, then from borrower to store.
_ERROR_REDUCTION_FACTOR = 4


def store_risk(
    staging: DataFrame, hot_above: int = 10_000, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each store's borrower count, denial rate and risk, accurate to ``tolerance``."""
    decisions = staging.filter(
        f"{IS_DECIDED} AND store_id IS NOT NULL AND {HAS_REAL_DOCUMENT}"
    )
    store_borrower_counts = aggregate(
        decisions,
        ["store_id", "document"],
        decided="count(*)",
        denied=f"count_if({DENIED})",
    )
    borrower_stats = aggregate(
        store_borrower_counts,
        ["document"],
        stores="count(*)",
        borrower_rate="sum(denied) / sum(decided)",
    )
    with Scratch(staging.sparkSession) as scratch:
        edges = scratch.materialize(
            lookup_join(store_borrower_counts, borrower_stats, ["document"])
        )
        stores = materialize(_build_store_equations(edges))
        solver = _FixedPointIteration(edges, stores, hot_above, scratch)

        # The change over a few trial iterations bounds the error and determines how many remain.
        initial_risks = stores.selectExpr("store_id", "denial_rate AS risk")
        trial_risks = scratch.materialize(
            solver.apply(initial_risks, _TRIAL_ITERATIONS)
        )
        max_delta = (
            trial_risks.join(stores, "store_id")
            .selectExpr("max(abs(risk - denial_rate))")
            .first()[0]
        )
        error_bound = (max_delta or 0) / (
            _ERROR_REDUCTION_FACTOR**_TRIAL_ITERATIONS - 1
        )
        remaining_iterations = math.ceil(
            math.log(max(error_bound / tolerance, 1), _ERROR_REDUCTION_FACTOR)
        )
        risks = materialize(solver.apply(trial_risks, remaining_iterations))
    return stores.join(risks, "store_id", "left").selectExpr(
        "store_id", "borrowers", "denial_rate", "coalesce(risk, base) AS risk"
    )


def _build_store_equations(edges: DataFrame) -> DataFrame:
    stores = aggregate(
        edges,
        ["store_id"],
        borrowers="count(*)",
        denial_rate="sum(denied) / sum(decided)",
        widest_borrower="max(stores)",
        borrower_rate="avg(borrower_rate)",
        not_reflected="1 - count_if(stores = 1) / count(*) / 4",
    )
    return stores.selectExpr(
        "*",
        "(denial_rate / 2 + borrower_rate / 4) / not_reflected AS base",
        "1 / (4 * borrowers * not_reflected) AS weight",
    )


class _FixedPointIteration:
    """Iterative solver for the risk equations of stores that share a borrower."""

    def __init__(
        self, edges: DataFrame, stores: DataFrame, hot_above: int, scratch: Scratch
    ):
        self._store_count, self._has_hot_borrower = stores.selectExpr(
            "count(*)", f"any(widest_borrower > {hot_above})"
        ).first()
        shared_edges = edges.filter("stores > 1").select("store_id", "document")
        coefficients = stores.select("store_id", "base", "weight")
        self._links = scratch.materialize(
            lookup_join(shared_edges, coefficients, ["store_id"])
        )

    def apply(self, risks: DataFrame, iterations: int) -> DataFrame:
        """Return the store risks after the given number of iterations."""
        for _ in range(iterations):
            edges_with_means = self._with_borrower_means(
                broadcast_if_small(risks, self._store_count)
            )
            risks = aggregate(
                edges_with_means,
                ["store_id"],
                risk="max(base) + sum(weight * mean_risk)",
            )
        return risks

    def _with_borrower_means(self, risks: DataFrame) -> DataFrame:
        if self._has_hot_borrower:
            edge_risks = lookup_join(self._links, risks, ["store_id"])
            borrower_means = aggregate(edge_risks, ["document"], mean_risk="avg(risk)")
            return lookup_join(self._links, borrower_means, ["document"])
        # All iterations reuse this shuffle, provided the risks are small enough to broadcast.
        edge_risks = lookup_join(
            self._links.repartition("document"), risks, ["store_id"]
        )
        return edge_risks.selectExpr(
            "*", "avg(risk) OVER (PARTITION BY document) AS mean_risk"
        )
