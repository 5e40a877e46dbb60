"""Handle data skew by processing hot keys separately from regular keys."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from creditweir.operators.grouping import aggregate
from creditweir.operators.joins import broadcast_if_small, lookup_join
from creditweir.sources.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]


def apply_by_key_size(
    rows: DataFrame, key: str, hot_above: int, regular_fn: Transform, hot_fn: Transform
) -> DataFrame:
    """Apply ``hot_fn`` to keys with more than ``hot_above`` rows and ``regular_fn`` to the rest.

    The two transforms must be logically equivalent. ``regular_fn`` may process a key in a single
    task because its row count has been checked, so only hot keys incur the extra shuffles needed
    to split a key across tasks.
    """
    key_counts = aggregate(rows, [key], size="count(*)")
    hot_keys = materialize(key_counts.filter(f"size > {hot_above}").select(key))
    hot_key_count = hot_keys.count()
    if not hot_key_count:
        return regular_fn(rows)
    hot_keys = broadcast_if_small(hot_keys, hot_key_count)
    regular_rows, hot_rows = (
        lookup_join(rows, hot_keys, [key], how) for how in ("left_anti", "left_semi")
    )
    return regular_fn(regular_rows).unionByName(hot_fn(hot_rows))
