"""Payload profiling: completeness of known fields and JSON path discovery for schema drift."""

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditweir.events.versions import ALL_FIELDS, build_payload_reader
from creditweir.functions.json_values import mask_json_values
from creditweir.operators.grouping import aggregate
from creditweir.sources.schemas import PAYLOAD_FIELDS

_STATES = ("absent", "json_null", "unreadable", "readable")
_ABSENT, _JSON_NULL, _UNREADABLE, _READABLE = range(len(_STATES))


def profile_fields(raw: DataFrame) -> DataFrame:
    """Count absent, null, unreadable and readable values per arrival date and staging column."""
    reader = build_payload_reader(ALL_FIELDS)
    state_exprs = [f"""CASE WHEN {reader.value(*field)} IS NOT NULL THEN {_READABLE}
            WHEN {reader.has_value(field.path)} THEN {_UNREADABLE}
            WHEN {reader.has_key(field.path)} THEN {_JSON_NULL}
            ELSE {_ABSENT} END""" for field in PAYLOAD_FIELDS.values()]
    # State combinations have low cardinality, so pre-aggregate by combination before exploding.
    combination_counts = aggregate(
        reader.parse(raw),
        [
            "to_date(published_at) AS arrival_date",
            f"array({', '.join(state_exprs)}) AS states",
        ],
        row_count="count(*)",
    )
    name_literals = ", ".join(f"'{name}'" for name in PAYLOAD_FIELDS)
    column_states = combination_counts.selectExpr(
        "*",
        f"explode(map_from_arrays(array({name_literals}), states)) AS (column_name, state)",
    )
    return aggregate(
        column_states,
        ["arrival_date", "column_name"],
        **{
            name: f"sum(if(state = {code}, row_count, 0))"
            for code, name in enumerate(_STATES)
        },
    )


def discover_json_paths(raw: DataFrame) -> DataFrame:
    """List all JSON paths and types at any depth, flagging those new since the log's first day.

    Payloads that differ only in their values are identical once the values are masked. Rows are
    grouped by masked payload first, so each distinct structure is parsed only once.
    """
    structures = aggregate(
        raw,
        [f"{mask_json_values('payload')} AS skeleton"],
        row_count="count(*)",
        first_seen_at="min(published_at)",
        last_seen_at="max(published_at)",
    )
    paths = aggregate(
        structures.select("*", F.inline(_extract_typed_paths(F.col("skeleton")))),
        ["json_path", "json_type"],
        row_count="sum(row_count)",
        first_seen_at="min(first_seen_at)",
        last_seen_at="max(last_seen_at)",
    )
    first_day = raw.selectExpr("to_date(min(published_at))").scalar()
    return paths.withColumn("is_new", F.to_date("first_seen_at") > first_day)


def _extract_typed_paths(json_col: Column) -> Column:
    """Return the distinct paths and types in each JSON string, or an empty array if it is invalid.

    The helpers are nested so they are pickled by value and run on executors without this package.
    """
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    token_pattern = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"?|[^"\[\]{}]+|.', re.DOTALL)

    def parse_nodes(text: str) -> list:
        """Parse JSON into a flat list of its objects and arrays, followed by the root value.

        Nested containers are replaced by ``[index]`` references into the list, so deeply nested
        input cannot hit the recursion limit.
        """
        parse = json.JSONDecoder(parse_constant=reject_constant).decode
        nodes, stack = [], [[]]
        for token in token_pattern.findall(text):
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(token)
            if token in ("]", "}") and len(stack) > 1:
                nodes.append(parse("".join(stack.pop())))
                stack[-1].append(f"[{len(nodes) - 1}]")
        return [*nodes, parse("".join(stack[-1]))]

    def extract_paths(text: str | None) -> list[dict[str, str]]:
        try:
            nodes = parse_nodes(text or "")
        except ValueError:
            return []
        typed_paths, stack = set(), [("$", nodes[-1])]
        while stack:
            path, value = stack.pop()
            value = nodes[value[0]] if isinstance(value, list) else value
            typed_paths.add(
                (
                    path.encode(errors="replace").decode(),
                    json_types.get(type(value), "number"),
                )
            )
            if isinstance(value, dict):
                stack += [(f"{path}.{key}", member) for key, member in value.items()]
            elif isinstance(value, list):
                stack += [(f"{path}[]", element) for element in value]
        return [
            {"json_path": path, "json_type": json_type}
            for path, json_type in typed_paths
        ]

    @F.pandas_udf("array<struct<json_path: string, json_type: string>>")
    def extract_paths_udf(batch: pd.Series) -> pd.Series:
        return batch.map(extract_paths)

    return extract_paths_udf(json_col)
