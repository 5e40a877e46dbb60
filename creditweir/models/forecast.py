"""Daily evaluation volume forecasts, for planning capacity and bureau costs."""

from datetime import date

from pyspark.sql import DataFrame

from creditweir.operators.grouping import aggregate, alias_expressions
from creditweir.operators.joins import lookup_join
from creditweir.sources.scratch import materialize

_HALF_LIFE_DAYS = 8 * 7
# The prior assumes no weekday seasonality and no growth, and has the weight of one evaluation.
_PRIOR = 1


def forecast_volumes(
    staging: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast each issuer's daily volume from ``start_date``, with actual and naive volumes.

    The forecast is the issuer's level times a weekday factor times a linear trend. Weekday factors
    and the trend are pooled across issuers, since a small issuer's daily counts are mostly noise.
    The full history is used, exponentially weighted with an eight-week half-life. The naive
    forecast repeats the last week of history.
    """
    start_date_sql = f"DATE '{start_date.isoformat()}'"
    series = materialize(_build_daily_series(staging, start_date_sql, horizon_days))
    history = series.filter("day < 0")
    factor_expr = (
        f"(sum(weight * volume) + {_PRIOR}) / (sum(weight * level) + {_PRIOR})"
    )
    weekday_factors = aggregate(history, ["weekday"], factor=factor_expr)

    def with_baseline(df: DataFrame) -> DataFrame:
        return lookup_join(df, weekday_factors, ["weekday"], "left").selectExpr(
            "*", "level * coalesce(factor, 1) AS baseline", "day - mid_history AS age"
        )

    growth_denominator = (
        f"sum(weight * baseline * age * age) + {_PRIOR * _HALF_LIFE_DAYS**2}"
    )
    growth = with_baseline(history).selectExpr(
        f"sum(weight * (volume - baseline) * age) / ({growth_denominator})"
    )
    return (
        with_baseline(series.filter("day >= 0"))
        .withColumn("growth", growth.scalar())
        .selectExpr(
            "issuer_id",
            f"{start_date_sql} + day AS forecast_date",
            "volume AS actual_volume",
            "naive_volume",
            "baseline * greatest(1 + growth * age, 0) AS forecast_volume",
        )
    )


def _build_daily_series(
    staging: DataFrame, start_date_sql: str, horizon_days: int
) -> DataFrame:
    """Build a zero-filled daily series per issuer with history; the horizon starts at day 0."""
    evaluations = staging.filter(
        f"issuer_id IS NOT NULL AND creation_timestamp < {start_date_sql} + {horizon_days}"
    )
    day_expr = f"datediff(creation_timestamp, {start_date_sql}) AS day"
    issuer_volumes = aggregate(
        aggregate(evaluations, ["issuer_id", day_expr], volume="count(*)"),
        ["issuer_id"],
        since="min(day)",
        volumes="map_from_entries(collect_list(struct(day, volume)))",
    )
    return (
        issuer_volumes.filter("since < 0")
        .selectExpr("*", f"explode(sequence(since, {horizon_days - 1})) AS day")
        .selectExpr(
            "issuer_id",
            "day",
            "pmod(day, 7) AS weekday",
            f"if(day < 0, pow(2, day / {_HALF_LIFE_DAYS}), 0) AS weight",
            "coalesce(try_element_at(volumes, day), 0) AS volume",
            "coalesce(try_element_at(volumes, pmod(day, 7) - 7), 0) AS naive_volume",
        )
        .selectExpr(
            "*",
            *alias_expressions(
                level=_issuer_mean("volume"), mid_history=_issuer_mean("day")
            ),
        )
    )


def _issuer_mean(column: str) -> str:
    issuer_window = "OVER (PARTITION BY issuer_id)"
    return f"sum(weight * {column}) {issuer_window} / sum(weight) {issuer_window}"
