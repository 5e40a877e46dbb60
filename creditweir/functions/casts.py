"""Strict string conversions that return null for malformed values instead of raising or coercing.

Spark's casts are lenient: they accept ``2025`` and ``18:05:41`` as timestamps and ``1d`` as a
double. Strings are therefore validated against a pattern before casting.
"""

_CAST_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?",
    "timestamp": (
        r"(?!0000)\d{4}-\d\d-\d\d"
        r"([ T]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d(:\d\d)?)?)?"
    ),
}


def is_full_match(text_expr: str, pattern: str) -> str:
    """Return a predicate that checks whether the entire string matches ``pattern``."""
    return rf"{text_expr} RLIKE r'\A{pattern}\z'"


def strict_cast(text_expr: str, sql_type: str) -> str:
    """Cast a string to ``bigint``, ``double`` or ``timestamp``, yielding null if malformed."""
    is_well_formed = is_full_match(text_expr, _CAST_PATTERNS[sql_type])
    return f"CASE WHEN {is_well_formed} THEN try_cast({text_expr} AS {sql_type}) END"


def decode_base64(encoded: str) -> str:
    """Decode standard base64 to a UTF-8 string, yielding null if either encoding is invalid."""
    return f"try_validate_utf8(string(try_to_binary({encoded}, 'base64')))"


def is_padded_base64(encoded: str, decoded: str) -> str:
    """Return a predicate that checks ``encoded`` is correctly padded and has no whitespace.

    Spark's decoder tolerates both errors, but comparing encoded and decoded lengths detects either.
    """
    padding_length = f"int(endswith({encoded}, '=')) + int(endswith({encoded}, '=='))"
    return f"3L * octet_length({encoded}) = 4L * (octet_length({decoded}) + {padding_length})"
