"""The six tables derived from staging: three for dashboards and three for machine learning."""

from functools import partial

from pyspark.sql import DataFrame

from creditweir.functions.evaluation import (
    AVG_AGGS,
    SUM_BASED_AVG_AGGS,
    CALENDAR_FEATURES,
    DURATION_MS,
    KPI_PARTIAL_AGGS,
    KPI_AGGS,
    KPI_FINAL_AGGS,
    LABEL,
    COUNT_AGGS,
)
from creditweir.operators.grouping import aggregate, alias_expressions
from creditweir.operators.incremental import (
    Derivation,
    refresh_incrementally,
    follow_rows,
)
from creditweir.session import run_concurrently
from creditweir.sources import schemas
from creditweir.sources.tables import Layout, SnapshotTable, day_partition_expr
from creditweir.sources.warehouse import Warehouse

_UPDATE_DAY = "to_date(update_timestamp) AS reference_date"
DAILY_GROUP = [_UPDATE_DAY, *schemas.DAILY_GROUP.names[1:]]
DAILY_INPUTS = [
    *schemas.DAILY_GROUP.names[1:],
    "bvs_score",
    "conventional_score",
    "evaluation_start_ts",
    "evaluation_end_ts",
]
_COMPUTED_FEATURES = {
    "target_approved": LABEL,
    "evaluation_duration_ms": DURATION_MS,
    **CALENDAR_FEATURES,
}
# Incremental refreshes also store the partial sums for daily averages, hidden from readers.
_SUM_COLUMNS = schemas.select_fields(
    schemas.DAILY_SUMS, *(name for name in KPI_PARTIAL_AGGS if name not in COUNT_AGGS)
)
_DAILY_WITH_SUMS = Layout(schemas.struct(schemas.DAILY, _SUM_COLUMNS, day="string"))


def detail_rows(staging: DataFrame) -> DataFrame:
    """Add the evaluation duration to each staging row. Negative durations are kept."""
    return staging.selectExpr("*", f"{DURATION_MS} AS evaluation_duration_ms")


def daily_rows(staging: DataFrame, **measures: str) -> DataFrame:
    """Compute counts, averages and extra ``measures`` by update day, issuer, state, city, status."""
    return aggregate(staging, DAILY_GROUP, **(COUNT_AGGS | AVG_AGGS | measures))


def kpi_row(staging: DataFrame) -> DataFrame:
    """Compute one row of KPIs. The approval rate's denominator includes undecided evaluations."""
    return aggregate(staging, [], generated_at="current_timestamp()", **KPI_AGGS)


def feature_select_exprs(columns: list[str]) -> list[str]:
    """Build the select expressions that derive the given feature columns from staging."""
    return alias_expressions(
        **{name: _COMPUTED_FEATURES.get(name, name) for name in columns}
    )


def feature_rows(staging: DataFrame) -> DataFrame:
    """Compute the model features and label for each staging row."""
    return staging.selectExpr(*feature_select_exprs(schemas.FEATURES.names))


def training_rows(features: DataFrame) -> DataFrame:
    """Return the labelled feature rows. ``status`` and ``decision_approved`` leak the label."""
    return features.filter("target_approved IS NOT NULL")


def online_rows(features: DataFrame) -> DataFrame:
    """Select the feature columns that a model may use at inference time."""
    return features.select(*schemas.ONLINE.names)


def derive_tables(staging: DataFrame) -> dict[str, DataFrame]:
    """Build the six derived DataFrames from staging, keyed by table name."""
    features = feature_rows(staging)
    return {
        **{name: derive(staging) for name, derive in _FROM_STAGING.items()},
        "features": features,
        **{name: derive(features) for name, derive in _FROM_FEATURES.items()},
    }


_FROM_STAGING = {"detail": detail_rows, "daily": daily_rows, "kpis": kpi_row}
_FROM_FEATURES = {"training": training_rows, "online": online_rows}


def rebuild_analytics(warehouse: Warehouse, staging: DataFrame) -> None:
    """Fully rebuild the detail, daily and KPI tables from the given staging rows."""
    _replace_all(warehouse, _FROM_STAGING, staging)


def rebuild_ml(warehouse: Warehouse, staging: DataFrame) -> None:
    """Fully rebuild the feature table, then rebuild the training and online tables from it."""
    warehouse.features.replace(feature_rows(staging))
    _replace_all(warehouse, _FROM_FEATURES, warehouse.features.read())


def update_analytics(warehouse: Warehouse) -> None:
    """Incrementally refresh the analytics layer, reading only changed staging partitions."""
    run_concurrently(
        warehouse.spark,
        partial(follow_rows, warehouse.detail, warehouse.staging, detail_rows),
        lambda: _update_kpis(warehouse, _update_daily(warehouse)),
    )


def update_ml(warehouse: Warehouse) -> None:
    """Incrementally refresh the ML layer, reading only changed staging partitions."""
    tables = warehouse.tables()
    features = warehouse.features
    follow_rows(features, warehouse.staging, feature_rows)
    updates = [
        partial(follow_rows, tables[name], features, derive)
        for name, derive in _FROM_FEATURES.items()
    ]
    run_concurrently(warehouse.spark, *updates)


def update_derived(warehouse: Warehouse) -> None:
    """Refresh the analytics and ML layers concurrently."""
    updates = [partial(update, warehouse) for update in (update_analytics, update_ml)]
    run_concurrently(warehouse.spark, *updates)


def get_kpi_sums_table(warehouse: Warehouse) -> SnapshotTable:
    """Return the intermediate table of daily partial sums that roll up into the overall KPIs."""
    return SnapshotTable(
        warehouse.spark, f"{warehouse.root}/kpi_sums", Layout(schemas.DAILY_SUMS)
    )


def _replace_all(
    warehouse: Warehouse, derivations: dict[str, Derivation], df: DataFrame
) -> None:
    tables = warehouse.tables()
    writes = [
        partial(tables[name].replace, derive(df))
        for name, derive in derivations.items()
    ]
    run_concurrently(warehouse.spark, *writes)


def _update_daily(warehouse: Warehouse) -> SnapshotTable:
    """Incrementally refresh the daily table and return it with its partial sum columns exposed."""
    daily = SnapshotTable(warehouse.spark, warehouse.daily.path, _DAILY_WITH_SUMS)
    days_missing_sums = (
        () if "with_sums" in daily.version().notes else warehouse.staging.days()
    )
    measures = (
        KPI_PARTIAL_AGGS
        | SUM_BASED_AVG_AGGS
        | {"day": day_partition_expr("update_timestamp")}
    )
    derive = partial(daily_rows, **measures)
    refresh_incrementally(
        daily,
        warehouse.staging,
        derive,
        "reference_date",
        days_missing_sums,
        with_sums=1,
    )
    return daily


def _update_kpis(warehouse: Warehouse, daily: SnapshotTable) -> None:
    sums = get_kpi_sums_table(warehouse)
    refresh_incrementally(
        sums, warehouse.staging, _daily_sums, "reference_date", summary=daily
    )
    refresh_incrementally(warehouse.kpis, sums, _kpi_row_from_sums)


def _daily_sums(daily: DataFrame) -> DataFrame:
    return aggregate(
        daily, ["reference_date"], **{name: f"sum({name})" for name in KPI_PARTIAL_AGGS}
    )


def _kpi_row_from_sums(sums: DataFrame) -> DataFrame:
    return aggregate(sums, [], generated_at="current_timestamp()", **KPI_FINAL_AGGS)
