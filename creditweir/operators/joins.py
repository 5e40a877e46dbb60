"""Joins that tolerate key skew.

A side is broadcast only after a size check, either here by row count or by Spark against
``spark.sql.autoBroadcastJoinThreshold``. Otherwise both sides are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditweir.operators.bloom import apply_bloom_filter

_MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the limit. Assumes narrow rows."""
    return F.broadcast(rows) if row_count <= _MAX_BROADCAST_ROWS else rows


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with at most one row per key, using null-safe equality.

    Adaptive query execution only splits a skewed partition if both sides come directly from a
    shuffle, which is not the case after an aggregation on the join key. A null-safe join
    partitions on derived keys, so both sides always get their own shuffle.
    """
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined = rows.join(
        lookup.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined.drop(*key_aliases.values())


def filter_by_batch_keys(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi join a large table to the keys in ``batch``, with a Bloom filter to reduce shuffling."""
    return lookup_join(
        apply_bloom_filter(existing, batch, keys),
        batch.select(*keys).distinct(),
        keys,
        "left_semi",
    )


def filter_new_keys(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the rows whose non-null ``key`` is not in ``existing``, which may be much larger.

    A plain anti join would shuffle all of ``existing``. A Bloom filter on the incoming keys drops
    nearly all non-matching rows first, so the large table is only scanned.
    """
    return rows.join(
        apply_bloom_filter(existing.select(key), rows, [key]).distinct(),
        key,
        "left_anti",
    )
