"""Jobs that append new records to a single log table or deduplicate it."""

from pyspark.sql import DataFrame

from creditweir.events.log_entries import (
    deduplicate_events,
    event_key,
    get_new_quarantine_entries,
    get_new_raw_entries,
)
from creditweir.events.routing import IS_REJECTED, decode_deliveries, route
from creditweir.functions.temporal import earliness
from creditweir.operators.grouping import aggregate, top_row_per_key
from creditweir.sources import schemas, warehouse
from creditweir.sources.scratch import Scratch
from creditweir.sources.tables import (
    Layout,
    LogTable,
    day_partition_expr,
    distinct_days,
)

DEDUPLICATED_RAW = Layout(
    schemas.struct(
        schemas.RAW,
        copies="bigint",
        payload_variants="bigint",
        last_published_at="timestamp",
    ),
    warehouse.RAW.partition_by,
    warehouse.RAW.cluster_by,
)


def append_accepted(raw: LogTable, deliveries: DataFrame) -> DataFrame:
    """Append valid events not yet in the raw log and return the appended rows as stored."""
    with Scratch(raw.spark) as scratch:
        events = scratch.materialize(
            deduplicate_events(route(decode_deliveries(deliveries)))
        )
        days = distinct_days(events, day_partition_expr("received_at"))
        return raw.append_and_read(get_new_raw_entries(events, raw), days)


def append_rejected(quarantine: LogTable, deliveries: DataFrame) -> DataFrame:
    """Append rejected messages not yet in quarantine and return the appended rows as stored."""
    with Scratch(quarantine.spark) as scratch:
        rejected = scratch.materialize(
            route(decode_deliveries(deliveries)).filter(IS_REJECTED)
        )
        days = distinct_days(rejected, day_partition_expr("received_at"))
        return quarantine.append_and_read(
            get_new_quarantine_entries(rejected, quarantine), days
        )


def deduplicate_raw(raw: DataFrame) -> DataFrame:
    """Return the earliest raw row per event, with counts of its copies and distinct payloads."""
    keyed = raw.selectExpr(event_key(), "*")
    earliest = top_row_per_key(
        keyed,
        ["event_key"],
        [earliness("published_at")],
        copies="count(*)",
        last_published_at="max(published_at)",
    )
    # Count distinct hashes in a separate aggregation so full payloads are shuffled only once.
    variant_counts = aggregate(
        keyed, ["event_key"], payload_variants="count(DISTINCT sha2(payload, 256))"
    )
    return earliest.join(variant_counts, "event_key").selectExpr(
        *DEDUPLICATED_RAW.schema.names
    )
