"""Fit a small ridge logistic regression per group, for all groups at once, using Newton's method.

MLlib fits one model per call, and a grouped pandas UDF would load an entire group into one task.
Here each step is a single aggregation of gradients and Hessians for all groups.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from creditweir.operators.grouping import aggregate, alias_expressions
from creditweir.operators.joins import broadcast_if_small, lookup_join
from creditweir.sources.scratch import Scratch, materialize

_STEPS_PER_PASS = 4
_MAX_PASSES = 25
_TOLERANCE = 1e-6


def fit_logistic_per_group(
    rows: DataFrame, key: str, features: Sequence[str], label: str
) -> DataFrame:
    """Fit a model on two or three feature expressions for each group with both labels (1 and 0).

    Returns the key, ``training_rows``, ``positives`` and ``coefficients`` (intercept first). The
    coefficients minimise the total log loss plus an L2 penalty of half the sum of squared weights.
    The intercept is not penalised.
    """
    num_params = len(features) + 1
    feature_exprs = alias_expressions(
        **{f"x{i}": f"double({x})" for i, x in enumerate(["1", *features])}
    )
    with Scratch(rows.sparkSession) as scratch:
        training_data = scratch.materialize(
            aggregate(
                rows,
                [key, *feature_exprs],
                trials="count(*)",
                ones=f"count_if({label} = 1)",
            )
        )
        models = scratch.materialize(
            _init_intercept_only(training_data, key, num_params)
        )
        group_count = models.count()
        for _ in range(_MAX_PASSES):
            for _ in range(_STEPS_PER_PASS):
                rows_with_model = lookup_join(
                    training_data, broadcast_if_small(models, group_count), [key]
                )
                models = _newton_step(
                    _compute_derivatives(rows_with_model, key, num_params),
                    key,
                    num_params,
                )
            models = scratch.materialize(models)
            if models.where(f"coalesce(movement > {_TOLERANCE}, true)").isEmpty():
                return materialize(
                    models.select(key, "training_rows", "positives", "coefficients")
                )
    raise ArithmeticError("the logistic fit did not converge")


def _init_intercept_only(
    training_data: DataFrame, key: str, num_params: int
) -> DataFrame:
    initial_params = f"array(ln(ones / zeros){', 0D' * (num_params - 1)})"
    return (
        aggregate(training_data, [key], ones="sum(ones)", zeros="sum(trials - ones)")
        .where("ones > 0 AND zeros > 0")
        .selectExpr(
            key,
            *alias_expressions(
                coefficients=initial_params,
                best=initial_params,
                best_loss="double('Infinity')",
            ),
        )
    )


def _compute_derivatives(
    rows_with_model: DataFrame, key: str, num_params: int
) -> DataFrame:
    """Compute each group's current penalised loss, gradient ``g<i>`` and Hessian ``h<i><j>``."""
    log_odds = " + ".join(f"coefficients[{i}] * x{i}" for i in range(num_params))
    scored = rows_with_model.selectExpr("*", f"{log_odds} AS z").selectExpr(
        "*", "1 / (1 + exp(-z)) AS p"
    )
    penalty = " + ".join(f"pow(coefficients[{i}], 2) / 2" for i in range(1, num_params))
    gradient = {
        f"g{i}": f"sum((trials * p - ones) * x{i}) + {int(i > 0)} * coefficients[{i}]"
        for i in range(num_params)
    }
    hessian = {
        f"h{i}{j}": f"sum(trials * p * (1 - p) * x{i} * x{j}) + {int(i == j > 0)}"
        for i, j in combinations_with_replacement(range(num_params), 2)
    }
    return aggregate(
        scored,
        [key, "coefficients", "best", "best_loss"],
        training_rows="sum(trials)",
        positives="sum(ones)",
        loss=f"sum(trials * (greatest(z, 0) + log1p(exp(-abs(z)))) - ones * z) + {penalty}",
        **gradient,
        **hessian,
    )


def _newton_step(derivatives: DataFrame, key: str, num_params: int) -> DataFrame:
    """Take a Newton step using Cramer's rule, or halve the previous step if the loss increased."""
    hessian = [
        [f"h{min(i, j)}{max(i, j)}" for j in range(num_params)]
        for i in range(num_params)
    ]
    gradient = [f"g{i}" for i in range(num_params)]
    deltas = {
        f"d{i}": f"try_divide({_determinant([*hessian[:i], gradient, *hessian[i + 1:]])}, "
        f"{_determinant(hessian)})"
        for i in range(num_params)
    }
    updated_params = ", ".join(f"coefficients[{i}] - d{i}" for i in range(num_params))
    backtracked_params = ", ".join(
        f"(coefficients[{i}] + best[{i}]) / 2" for i in range(num_params)
    )
    improved = "loss <= best_loss * (1 + 1e-10)"
    return derivatives.selectExpr("*", *alias_expressions(**deltas)).selectExpr(
        key,
        "training_rows",
        "positives",
        f"if({improved}, array({updated_params}), array({backtracked_params})) AS coefficients",
        f"if({improved}, coefficients, best) AS best",
        f"if({improved}, loss, best_loss) AS best_loss",
        f"if({improved}, {' + '.join(f'abs({d})' for d in deltas)}, NULL) AS movement",
    )


def _determinant(matrix: list[list[str]]) -> str:
    if len(matrix) == 1:
        return matrix[0][0]
    terms = [
        f"{'-' if j % 2 else '+'} {entry} * "
        + _determinant([row[:j] + row[j + 1 :] for row in matrix[1:]])
        for j, entry in enumerate(matrix[0])
    ]
    return f"({' '.join(terms)})"
