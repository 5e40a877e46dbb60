"""Exact rank statistics for groups of any size, using cumulative counts over distinct values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditweir.operators.grouping import aggregate
from creditweir.operators.running import RunningAggregate, with_running

# A slice holds at most 2**16 distinct integers.
_SLICE_BITS = 16


def describe_integers(
    rows: DataFrame, keys: Sequence[str], value_expr: str, percents: Sequence[int]
) -> DataFrame:
    """Compute ``row_count``, ``value_count``, ``mean``, ``maximum`` and ``p<percent>`` per group.

    Percentiles use the nearest-rank method: the smallest value with at least that percentage of
    non-null values at or below it. Spark's built-in exact percentiles would hold all of a group's
    values in one task's memory.
    """
    value_counts = aggregate(
        rows, [*keys, f"{value_expr} AS value"], row_count="count(*)"
    )
    cumulative_counts = with_running(
        value_counts.selectExpr("*", "if(value IS NULL, 0, row_count) AS weight"),
        keys,
        ["value"],
        f"shiftright(value, {_SLICE_BITS})",
        below=RunningAggregate("sum", "weight"),
        total=RunningAggregate("sum", "weight", "all"),
    )
    percentiles = {
        f"p{percent}": f"min(value) FILTER (WHERE 100 * (below + weight) >= {percent} * total)"
        for percent in percents
    }
    return aggregate(
        cumulative_counts,
        keys,
        row_count="sum(row_count)",
        value_count="max(total)",
        mean="try_divide(sum(double(value) * weight), max(total))",
        maximum="max(value)",
        **percentiles,
    )


def compute_auc_ks(
    rows: DataFrame, keys: Sequence[str], score: str, label: str
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` and ``ks`` of a score per group.

    ``label`` is 1 or 0, and tied scores get half credit in the AUC. Both statistics are null if
    either class is missing.
    """
    label_counts = aggregate(
        rows,
        [*keys, f"{score} AS threshold"],
        ones=f"count_if({label} = 1)",
        zeros=f"count_if({label} = 0)",
    )
    cumulative_counts = with_running(
        label_counts,
        keys,
        ["threshold"],
        ones_below=RunningAggregate("sum", "ones"),
        zeros_below=RunningAggregate("sum", "zeros"),
        all_ones=RunningAggregate("sum", "ones", "all"),
        all_zeros=RunningAggregate("sum", "zeros", "all"),
    )
    cdf_diff = "try_divide(ones_below + ones, all_ones) - try_divide(zeros_below + zeros, all_zeros)"
    return aggregate(
        cumulative_counts,
        keys,
        positives="sum(ones)",
        negatives="sum(zeros)",
        auc="try_divide(sum(ones * (zeros_below + zeros / 2)), double(sum(ones)) * sum(zeros))",
        ks=f"max(abs({cdf_diff}))",
    )
