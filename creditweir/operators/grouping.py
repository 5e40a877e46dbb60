"""Aggregation helpers. All combine map-side, so a hot key shuffles only one row per task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SKETCH_PARTS = 512


def alias_expressions(**expressions: str) -> list[str]:
    """Build SQL select expressions of the form ``expression AS name``."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to ``Column`` objects."""
    return [F.expr(expression) for expression in expressions]


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by the SQL expressions in ``keys`` and compute the named aggregate expressions."""
    return rows.groupBy(*columns(*keys)).agg(*columns(*alias_expressions(**measures)))


def build_partial_sketches(
    rows: DataFrame, keys: Sequence[str], /, **sketches: str
) -> DataFrame:
    """Build a bounded number of partial sketches per key for the caller to merge.

    Intended for low-cardinality keys. Every task emits a full sketch per key, and a single reducer
    cannot merge the output of a million tasks.
    """
    salt_expr = f"spark_partition_id() % {_SKETCH_PARTS} AS _part"
    return aggregate(
        rows.selectExpr("*", salt_expr), [*keys, "_part"], **sketches
    ).drop("_part")


def top_row_per_key(
    rows: DataFrame, keys: Sequence[str], rank_by: Sequence[str], /, **measures: str
) -> DataFrame:
    """Return the row with the highest ``rank_by`` per key, plus aggregates over the key's rows.

    Nulls rank lowest, and null keys form their own group. Ties are broken by row content, so the
    result is deterministic when a partition is recomputed.
    """
    value_columns = ", ".join(name for name in rows.columns if name not in keys)
    top_row_expr = (
        f"max(struct({', '.join(rank_by)}, struct({value_columns}) AS content))"
    )
    return aggregate(rows, keys, _best=top_row_expr, **measures).selectExpr(
        *keys, "_best.content.*", *measures
    )
