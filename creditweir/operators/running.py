"""Ordered window aggregates that handle skew by splitting a key's rows across tasks.

A plain window sorts all rows of a key on one core. Here they are split into consecutive slices.
One window runs within each slice, a second runs over one summary row per slice, and every row
combines its within-slice result with the aggregate from the other slices.

Row numbers are running sums of 1. The previous row (lag) is the running maximum of a struct that
starts with the ordering columns, and the next row (lead) is its minimum over the following rows.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from creditweir.functions.temporal import SECONDS_PER_MINUTE, to_time_bucket
from creditweir.operators.grouping import aggregate, alias_expressions
from creditweir.operators.hot_keys import Transform, apply_by_key_size
from creditweir.sources.scratch import materialize

_ROWS_PER_SLICE = 2048
_MAX_UNSLICED_ROWS = 10_000
_COMBINE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


class RunningAggregate(NamedTuple):
    """An aggregate over a key's rows strictly before the current row, strictly after it, or all.

    For an empty window frame, the sum is 0 and the minimum and maximum are null.
    """

    function: Literal["sum", "min", "max"]
    value: str
    over: Literal["before", "after", "all"] = "before"


def slice_by_minute(time_column: str) -> str:
    """Return a per-minute slice expression for rows whose timestamps are unique within a key.

    This bounds both window levels regardless of row count: a slice has at most one row per
    microsecond in a minute, and a key has at most one summary row per calendar minute.
    """
    return to_time_bucket(time_column, SECONDS_PER_MINUTE)


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slices: str | None = None,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, sorted by ``order`` (ascending, nulls first).

    Rows must be unique on ``keys`` and ``order``. ``slices`` is an integer expression that is
    non-decreasing along ``order``. If omitted, the rows are globally sorted and materialized once,
    which costs an extra pass but works for any data distribution.
    """
    if slices is None:
        rows = _with_position(rows, [*keys, *order])
        order, slices = ["_position"], f"_position div {_ROWS_PER_SLICE}"
    slice_id = f"struct(struct({', '.join(keys)}) AS owner, {slices} AS place)"
    # Spark's sort compares a short prefix first. Structs have none, so sort by a hash first.
    sliced = rows.selectExpr(
        "*", f"{slice_id} AS _slice", f"xxhash64({slice_id}) AS _hash"
    )

    summaries = aggregate(
        sliced,
        ["_slice"],
        **{name: f"{m.function}({m.value})" for name, m in measures.items()},
    )
    partition_by = "xxhash64(_slice.owner), _slice.owner"
    outer_windows = {
        f"_outer_{name}": _window_expr(
            m._replace(value=name), partition_by, ["_slice.place"]
        )
        for name, m in measures.items()
    }
    cross_slice_aggs = summaries.selectExpr(
        "xxhash64(_slice) AS _hash", "_slice", *alias_expressions(**outer_windows)
    )
    non_null_aggs = cross_slice_aggs.filter(
        " OR ".join(f"{name} IS NOT NULL" for name in outer_windows)
    )

    inner_windows = {
        f"_inner_{name}": _window_expr(m, "_hash, _slice", order)
        for name, m in measures.items()
        if m.over != "all"
    }
    return (
        sliced.selectExpr("*", *alias_expressions(**inner_windows))
        .join(non_null_aggs, ["_hash", "_slice"], "left")
        .selectExpr(
            "*",
            *alias_expressions(
                **{name: _combine_expr(name, m) for name, m in measures.items()}
            ),
        )
        .drop("_hash", "_slice", "_position", *inner_windows, *outer_windows)
    )


def with_running_unsliced(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Like ``with_running``, but with a single shuffle, for keys known to fit in one task."""
    windows = {
        name: _COMBINE_TEMPLATES[m.function].format(
            _window_expr(m, ", ".join(keys), order), "NULL"
        )
        for name, m in measures.items()
    }
    return rows.selectExpr("*", *alias_expressions(**windows))


def running_aggregates_over_time(
    rows: DataFrame,
    key: str,
    time_column: str,
    deduplicate: Transform,
    **measures: RunningAggregate,
) -> DataFrame:
    """Reduce a stored table to one row per key and timestamp, and add running aggregates over time.

    A regular key has about as many distinct minutes as rows, so slicing it has no benefit. Regular
    keys use a single shuffle for both steps, and only hot keys are sliced by minute.
    """

    def transform_regular_keys(regular_rows: DataFrame) -> DataFrame:
        deduplicated = deduplicate(regular_rows.repartition(key))
        return with_running_unsliced(deduplicated, [key], [time_column], **measures)

    def transform_hot_keys(hot_rows: DataFrame) -> DataFrame:
        deduplicated = deduplicate(hot_rows)
        return with_running(
            deduplicated, [key], [time_column], slice_by_minute(time_column), **measures
        )

    return apply_by_key_size(
        rows, key, _MAX_UNSLICED_ROWS, transform_regular_keys, transform_hot_keys
    )


def _with_position(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a ``_position`` column that increases along ``order``.

    The result is materialized because range partition bounds are sampled and may vary between runs.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        ordered.selectExpr("*", "monotonically_increasing_id() AS _position")
    )


def _window_expr(
    measure: RunningAggregate, partition_by: str, order: Sequence[str]
) -> str:
    agg_expr = f"{measure.function}({measure.value})"
    if measure.over == "all":
        return f"{agg_expr} OVER (PARTITION BY {partition_by})"
    # Spark recomputes an UNBOUNDED FOLLOWING frame for every row, so reverse the sort instead.
    direction = "ASC" if measure.over == "before" else "DESC"
    order_by = ", ".join(f"{column} {direction}" for column in order)
    return (
        f"{agg_expr} OVER (PARTITION BY {partition_by} ORDER BY {order_by} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )


def _combine_expr(name: str, measure: RunningAggregate) -> str:
    if measure.over == "all":
        return f"_outer_{name}"
    return _COMBINE_TEMPLATES[measure.function].format(
        f"_inner_{name}", f"_outer_{name}"
    )
