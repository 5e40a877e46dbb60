"""Data quality reports on quarantined events and on bad records that passed validation."""

from pyspark.sql import DataFrame

from creditweir.events.versions import ALL_FIELDS, VERSION_KEY_COLUMNS, flatten
from creditweir.functions.casts import is_full_match
from creditweir.operators.grouping import aggregate
from creditweir.operators.joins import lookup_join

_ROW_CHECKS = {
    "id_missing": "evaluation_id IS NULL",
    "version_missing": "update_timestamp IS NULL OR source_timestamp IS NULL",
    "document_malformed": f"document IS NULL OR NOT {is_full_match('document', '[0-9]{11}')}",
    "cpf_mismatch": "borrower_cpf != document",
    "issuer_mismatch": "retailer_issuer_id != issuer_id",
    "update_before_creation": "update_timestamp < creation_timestamp",
    "end_before_start": "evaluation_end_ts < evaluation_start_ts",
}


def summarize_quarantine(quarantine: DataFrame, raw: DataFrame) -> DataFrame:
    """Summarize quarantined rows by date, stage and error message (with numbers masked)."""
    date_expr = "to_date(quarantined_at) AS quarantine_date"
    errors = aggregate(
        quarantine,
        [
            date_expr,
            "error_stage",
            "regexp_replace(error_message, '[0-9]+', '#') AS error_pattern",
        ],
        row_count="count(*)",
        distinct_messages="count(DISTINCT sha2(payload, 256))",
        distinct_entities="count(DISTINCT entity_id)",
        first_at="min(quarantined_at)",
    )
    arrivals = quarantine.selectExpr(date_expr).union(
        raw.selectExpr("to_date(published_at)")
    )
    daily_traffic = aggregate(arrivals, ["quarantine_date"], traffic="count(*)")
    return lookup_join(errors, daily_traffic, ["quarantine_date"]).selectExpr(
        "* EXCEPT (traffic)", "row_count / traffic AS traffic_share"
    )


def find_version_conflicts(raw: DataFrame) -> DataFrame:
    """Find version keys logged with different values, and list the conflicting columns.

    The merge has no tiebreaker for these rows, so the staged result depends on arrival order.
    """
    value_cols = [name for name in ALL_FIELDS if name not in VERSION_KEY_COLUMNS]
    # Compare hashes to keep the aggregation state small and fixed-size regardless of string length.
    conflict_exprs = ", ".join(
        f"if(min(xxhash64({name})) < max(xxhash64({name})), '{name}', NULL)"
        for name in value_cols
    )
    return aggregate(
        flatten(raw).filter("evaluation_id IS NOT NULL"),
        VERSION_KEY_COLUMNS,
        row_count="count(*)",
        first_published_at="min(published_at)",
        conflicting_columns=f"concat_ws(',', {conflict_exprs})",
    ).filter("conflicting_columns != ''")


def run_staging_checks(staging: DataFrame) -> DataFrame:
    """Count failing rows per quality check. Upstream validation only checks that keys exist."""
    duplicate_count = (
        aggregate(
            staging.filter("evaluation_id IS NOT NULL"),
            ["evaluation_id"],
            copies="count(*)",
        )
        .filter("copies > 1")
        .selectExpr("coalesce(sum(copies), 0)")
    )
    totals = aggregate(
        staging,
        [],
        checked_rows="count(*)",
        **{name: f"count_if({condition})" for name, condition in _ROW_CHECKS.items()},
    ).withColumn("id_repeated", duplicate_count.scalar())
    return totals.unpivot("checked_rows", None, "check_name", "failed_rows").selectExpr(
        "check_name",
        "checked_rows",
        "failed_rows",
        "try_divide(failed_rows, checked_rows) AS failed_share",
    )
