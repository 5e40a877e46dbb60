"""Ingestion metrics for the raw log: lag, out-of-order events, redeliveries and key skew."""

from pyspark.sql import DataFrame

from creditweir.events.versions import HAS_ID_AND_TIMESTAMP, flatten
from creditweir.functions.temporal import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    elapsed_ms,
)
from creditweir.operators.grouping import (
    aggregate,
    columns,
    alias_expressions,
    build_partial_sketches,
)
from creditweir.operators.joins import lookup_join
from creditweir.operators.running import RunningAggregate, running_aggregates_over_time
from creditweir.sources.scratch import materialize

_LAG_MS = elapsed_ms("event_timestamp", "published_at")
_ARRIVAL_DATE = "to_date(published_at) AS arrival_date"
_LATE_SECONDS = {
    "over_minute": SECONDS_PER_MINUTE,
    "over_hour": SECONDS_PER_HOUR,
    "over_day": SECONDS_PER_DAY,
}

# This sketch size bounds the quantile rank error at about 0.04% of the row count.
_QUANTILE_SKETCH_SIZE = 8192

_MONITORED_KEYS = ("evaluation_id", "document", "store_id")
_HOT_KEY_MIN_SHARE = 0.0075
# This many counters keeps the count error below 0.1% of the total row count.
_SKETCH_COUNTERS = 4096


def summarize_late_events(raw: DataFrame) -> DataFrame:
    """Count late and out-of-order rows per arrival date and event type."""
    group_keys = [_ARRIVAL_DATE, "event_type"]
    lag_stats = aggregate(
        raw,
        group_keys,
        arrivals="count(*)",
        **{
            name: f"count_if({_LAG_MS} > {seconds * 1000})"
            for name, seconds in _LATE_SECONDS.items()
        },
        max_lag_ms=f"max({_LAG_MS})",
    )
    out_of_order_counts = aggregate(
        _find_out_of_order_rows(raw), group_keys, overtaken="count(*)"
    )
    return lookup_join(
        lag_stats, out_of_order_counts, ["arrival_date", "event_type"], "left"
    ).selectExpr("* EXCEPT (overtaken)", "coalesce(overtaken, 0) AS superseded")


def _find_out_of_order_rows(raw: DataFrame) -> DataFrame:
    """Return rows that arrived strictly after a strictly newer version of the same evaluation."""
    flattened = flatten(
        raw, ["evaluation_id", "update_timestamp"], keep=["published_at", "event_type"]
    )
    versions = materialize(flattened.filter(HAS_ID_AND_TIMESTAMP))
    arrival_keys = ["evaluation_id", "published_at"]
    min_max_aggs = {
        "oldest": "min(update_timestamp)",
        "newest": "max(update_timestamp)",
    }
    stale_arrivals = running_aggregates_over_time(
        versions,
        *arrival_keys,
        lambda df: aggregate(df, arrival_keys, **min_max_aggs),
        already_known=RunningAggregate("max", "newest"),
    ).filter("already_known > oldest")
    return lookup_join(versions, stale_arrivals, arrival_keys).filter(
        "already_known > update_timestamp"
    )


def estimate_lag_quantiles(raw: DataFrame) -> DataFrame:
    """Estimate lag percentiles per arrival date, plus an overall rollup row with a null date."""
    lags = raw.filter("event_timestamp IS NOT NULL").selectExpr(
        _ARRIVAL_DATE, f"{_LAG_MS} AS lag"
    )
    partial_sketches = build_partial_sketches(
        lags,
        ["arrival_date"],
        arrivals="count(*)",
        max_lag_ms="max(lag)",
        sketch=f"kll_sketch_agg_bigint(lag, {_QUANTILE_SKETCH_SIZE})",
    )
    merge_aggs = {
        "arrivals": "sum(arrivals)",
        "max_lag_ms": "max(max_lag_ms)",
        "sketch": f"kll_merge_agg_bigint(sketch, {_QUANTILE_SKETCH_SIZE})",
    }
    daily_sketches = aggregate(partial_sketches, ["arrival_date"], **merge_aggs)
    quantiles = {
        f"p{percent}_lag_ms": f"kll_sketch_get_quantile_bigint(sketch, {percent / 100}D)"
        for percent in (50, 95, 99)
    }
    return (
        daily_sketches.rollup("arrival_date")
        .agg(*columns(*alias_expressions(**merge_aggs)))
        .selectExpr(
            "arrival_date", "arrivals", *alias_expressions(**quantiles), "max_lag_ms"
        )
    )


def summarize_deliveries(deliveries: DataFrame) -> DataFrame:
    """Summarize redeliveries and first-delivery latency per received date."""
    valid_deliveries = deliveries.filter("message.message_id IS NOT NULL").selectExpr(
        "message.message_id", "message.publish_time", "received_at"
    )
    daily_message_stats = aggregate(
        valid_deliveries,
        ["message_id", "publish_time", "to_date(received_at) AS received_date"],
        deliveries="count(*)",
        received_at="min(received_at)",
    )
    is_first = (
        "received_at = min(received_at) OVER (PARTITION BY message_id, publish_time)"
    )
    transit_ms = f"if(is_first, {elapsed_ms('publish_time', 'received_at')}, NULL)"
    return aggregate(
        daily_message_stats.selectExpr("*", f"{is_first} AS is_first"),
        ["received_date"],
        deliveries="sum(deliveries)",
        new_messages="count_if(is_first)",
        redelivery_rate="1 - count_if(is_first) / sum(deliveries)",
        most_deliveries="max(deliveries)",
        avg_transit_ms=f"avg({transit_ms})",
        max_transit_ms=f"max({transit_ms})",
    )


def find_hot_keys(raw: DataFrame) -> DataFrame:
    """Find hot keys, including every key with at least 1% of the rows and none below 0.5%.

    Builds a fixed-size frequent-items sketch for each key column in a single pass.
    """
    keys = flatten(raw, _MONITORED_KEYS, keep=()).unpivot(
        [], None, "key_name", "key_value"
    )
    partial_sketches = build_partial_sketches(
        keys,
        ["key_name"],
        total_rows="count(*)",
        sketch=f"approx_top_k_accumulate(key_value, {_SKETCH_COUNTERS})",
    )
    merged_sketches = aggregate(
        partial_sketches,
        ["key_name"],
        total_rows="sum(total_rows)",
        sketch=f"approx_top_k_combine(sketch, {_SKETCH_COUNTERS})",
    )
    top_k_expr = f"approx_top_k_estimate(sketch, {int(1 / _HOT_KEY_MIN_SHARE) + 1})"
    return merged_sketches.selectExpr(
        "key_name", f"inline({top_k_expr}) AS (key_value, estimated_rows)", "total_rows"
    ).filter(
        f"key_value IS NOT NULL AND estimated_rows >= {_HOT_KEY_MIN_SHARE} * total_rows"
    )
