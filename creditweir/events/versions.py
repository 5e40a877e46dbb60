"""Flatten envelopes into typed evaluation versions and define how versions are ordered."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditweir.functions.json_values import JsonReader
from creditweir.functions.temporal import earliness
from creditweir.operators.grouping import top_row_per_key, alias_expressions
from creditweir.operators.merge import MergeRule
from creditweir.sources.schemas import PAYLOAD_FIELDS

ALL_FIELDS = tuple(PAYLOAD_FIELDS)
VERSION_COLUMNS = ("update_timestamp", "source_timestamp")
VERSION_KEY_COLUMNS = ("evaluation_id", *VERSION_COLUMNS)
HAS_ID_AND_TIMESTAMP = "evaluation_id IS NOT NULL AND update_timestamp IS NOT NULL"

# SQL null semantics: a null version neither replaces nor is replaced, and a null id never matches.
UPSERT_IF_NEWER = MergeRule(
    key="evaluation_id",
    replaces="""if(new.update_timestamp = old.update_timestamp,
        new.source_timestamp > old.source_timestamp,
        new.update_timestamp > old.update_timestamp)""",
    null_keys_match=False,
)


def build_latest_version_rule(precedence: str) -> MergeRule:
    """Build a merge rule with a total order: null versions sort oldest and null ids are equal.

    Streaming needs this because SQL null semantics make results depend on micro-batch boundaries.
    ``precedence`` is a tiebreaker expression over ``{row}.<column>``; the greater value wins.
    """
    rank_template = f"struct({{row}}.update_timestamp, {{row}}.source_timestamp, {precedence} AS precedence)"
    return MergeRule(
        "evaluation_id",
        f"{rank_template.format(row='new')} > {rank_template.format(row='old')}",
    )


def build_payload_reader(fields: Sequence[str]) -> JsonReader:
    """Build a reader that extracts the given staging columns from the raw log's ``payload``."""
    return JsonReader("payload", [PAYLOAD_FIELDS[name].path for name in fields])


def build_field_exprs(reader: JsonReader, fields: Sequence[str]) -> list[str]:
    """Build select expressions for the given staging columns."""
    return alias_expressions(
        **{name: reader.value(*PAYLOAD_FIELDS[name]) for name in fields}
    )


def flatten(
    raw: DataFrame,
    fields: Sequence[str] = ALL_FIELDS,
    keep: Sequence[str] = ("published_at",),
) -> DataFrame:
    """Extract the staging columns in ``fields`` from each row, retaining the columns in ``keep``.

    Each payload is parsed once, for these fields only. Missing or malformed values become null.
    """
    reader = build_payload_reader(fields)
    return reader.parse(raw).selectExpr(*keep, *build_field_exprs(reader, fields))


def get_latest_versions(
    versions: DataFrame, *arrival_columns: str, **aggs: str
) -> DataFrame:
    """Return the full row of each evaluation's latest version; ties go to the earliest arrival."""
    rank_exprs = [*VERSION_COLUMNS, *map(earliness, arrival_columns)]
    return top_row_per_key(versions, ["evaluation_id"], rank_exprs, **aggs)


def get_latest_raw_versions(
    raw: DataFrame, fields: Sequence[str], **aggs: str
) -> DataFrame:
    """Return the given fields from the latest raw version of each non-null evaluation id."""
    versions = flatten(raw, [*VERSION_KEY_COLUMNS, *fields]).filter(
        "evaluation_id IS NOT NULL"
    )
    return get_latest_versions(versions, "published_at", **aggs)


def get_latest_staging_versions(
    staging: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the latest row per non-null id, as staging enforces no unique key."""
    required_columns = dict.fromkeys([*VERSION_KEY_COLUMNS, "ingested_at", *columns])
    versions = staging.filter("evaluation_id IS NOT NULL").selectExpr(*required_columns)
    return get_latest_versions(versions, "ingested_at")


def to_staging_rows(versions: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the staging columns and ``extra_exprs``, with the current time as ``ingested_at``."""
    return versions.selectExpr(
        *ALL_FIELDS, "current_timestamp() AS ingested_at", *extra_exprs
    )
