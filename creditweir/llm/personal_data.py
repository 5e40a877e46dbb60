"""Detect and redact PII using only built-in Spark functions, row by row and without a shuffle.

A regex finds candidate spans, a validator checks them, and nearby context words raise or lower
their scores. PII types with an ambiguous format need supporting context to reach the threshold.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditweir.llm.checksums import passes_luhn, passes_mod_11, passes_mod_97
from creditweir.llm.columns import (
    bind_variables,
    to_sql_literal,
    build_prefix_scan,
    with_struct_fields,
)

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2
# Words suggesting that a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = "order|invoice|serial|version|release|tracking|isbn|sku"


class Recognizer(NamedTuple):
    """Detection rule for one PII type.

    ``pattern`` must not match the empty string. ``context`` is a regex alternation of supporting
    words. ``confirm`` is a SQL predicate over ``match`` and its ``digits``. ``clue`` is a cheap
    prefilter regex that must occur in every match; texts without it are skipped.
    """

    kind: str
    pattern: str
    score: float
    context: str
    confirm: str = "true"
    clue: str = "[0-9]"


_CARD_CONTEXT_WORDS = (
    "card|visa|mastercard|amex|credit|debit|karte|kreditkarte|carte|tarjeta|cartão"
)
_PHONE_CONTEXT_WORDS = (
    "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono|telefone"
)
_GROUPED_DIGITS_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"

# Possessive quantifiers, and lookbehinds that prevent matches from starting mid-run, keep matching
# linear and avoid stack overflows on arbitrarily long runs of digits or letters.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        context="e-?mail|mailto|contact|courriel|correo",
        clue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        score=0.7,
        context="ip|ipv4|host|client|server",
        confirm="forall(split(match, '[.]'), part -> try_cast(part AS INT) <= 255)",
    ),
    Recognizer(
        "card",
        _GROUPED_DIGITS_PATTERN,
        score=0.8,
        context=_CARD_CONTEXT_WORDS,
        confirm=f"length(digits) >= 16 AND length(digits) <= 19 AND {passes_luhn('digits')}",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        score=0.7,
        context=_PHONE_CONTEXT_WORDS,
        confirm="length(digits) >= 8 AND length(digits) <= 15",
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        score=0.9,
        context="iban|account|bank|konto|compte|cuenta|conta",
        confirm="length(replace(match, ' ')) >= 15 AND "
        + passes_mod_97("replace(match, ' ')"),
    ),
    Recognizer(
        "short_card",
        _GROUPED_DIGITS_PATTERN,
        score=0.4,
        context=_CARD_CONTEXT_WORDS,
        confirm=f"length(digits) IN (13, 14, 15) AND {passes_luhn('digits')}",
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        score=0.3,
        context=_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "cpf",
        r"\b[0-9]{3}\.?[0-9]{3}\.?[0-9]{3}-?[0-9]{2}\b",
        score=0.4,
        context="cpf|documento|contribuinte|taxpayer",
        confirm=passes_mod_11("digits"),
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        score=0.3,
        context="ssn|social security",
        confirm="match NOT RLIKE '^(000|666|9)|-00-|0000$'",
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        score=0.2,
        context="token|secret|password|passwd|bearer|(?:api|access)[ _-]?key",
        confirm="digits != '' AND match RLIKE '[A-Za-z]'",
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``spans``: all PII matches in ``text``, with ``kind``, ``start``, ``end`` and ``score``.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans are ordered by
    recognizer, then by start. Matches of one type are leftmost and non-overlapping; substrings of a
    match that fails validation are not retried. At the default threshold, context cannot suppress
    an email, ip, card, phone or iban match. Null or empty text has no spans. Duplicate rows are
    scanned independently.
    """
    prefilters = sorted({recognizer.clue for recognizer in recognizers})
    recognizer_exprs = (
        f"if(has_clue[{prefilters.index(r.clue)}], {_build_spans_expr(r)}, NULL)"
        for r in recognizers
    )
    candidates_expr = bind_variables(
        f"flatten(array_compact(array({', '.join(recognizer_exprs)})))",
        has_clue=f"array({', '.join(f'text RLIKE {to_sql_literal(pattern)}' for pattern in prefilters)})",
    )
    spans_expr = f"filter({candidates_expr}, span -> span.score >= {min_score}D)"
    return with_struct_fields(docs, F.expr(f"struct({spans_expr} AS spans)"))


def redact(docs: DataFrame) -> DataFrame:
    """Add ``redacted``: the ``text`` with each of its ``spans`` replaced by a tag like ``<EMAIL>``.

    Overlapping spans are merged and use the first span's tag. Null text stays null.
    """
    gap_expr = "transform(sequence(done, span.start - 1), place -> symbols[place])"
    gap_and_tag_expr = bind_variables(
        f"if(span.start >= done, concat_ws('', if(span.start > done, {gap_expr}, NULL), span.tag), '')",
        done="coalesce(get(reached, i - 1), 0)",
    )
    segments_expr = f"transform(ordered, (span, i) -> {gap_and_tag_expr})"
    tagged_span_expr = "struct(span.start AS start, span.end AS end, '<' || upper(span.kind) || '>' AS tag)"
    redacted_expr = bind_variables(
        f"concat_ws('', {segments_expr}, substr(text, element_at(reached, -1) + 1))",
        symbols="split(text, '')",
        ordered=f"sort_array(transform(spans, span -> {tagged_span_expr}))",
        reached=build_prefix_scan("ordered.end", "greatest({}, {})"),
    )
    return docs.withColumn(
        "redacted", F.expr(f"if(size(spans) > 0, {redacted_expr}, text)")
    )


def _build_spans_expr(recognizer: Recognizer) -> str:
    """Build SQL for a recognizer's spans, or null if none match. Invalid matches get a null score.

    Spark does not return match offsets, so they are derived from the lengths of the matches and
    the gaps between them. The gaps also provide the context for scoring.
    """
    pattern = to_sql_literal(recognizer.pattern)
    is_valid_expr = bind_variables(
        recognizer.confirm, digits="regexp_replace(match, '[^0-9]', '')"
    )
    span_expr = f"""struct({to_sql_literal(recognizer.kind)} AS kind, ends[i] - length(match) AS start,
        ends[i] AS end, if({is_valid_expr}, {_build_score_expr(recognizer)}, NULL) AS score)"""
    spans_expr = bind_variables(
        f"transform(matches, (match, i) -> {span_expr})",
        gaps=f"split(text, {pattern})",
        steps="transform(matches, (match, i) -> length(gaps[i]) + length(match))",
        ends=build_prefix_scan("steps", "{} + {}"),
    )
    matches_expr = f"regexp_extract_all(text, {pattern}, 0)"
    return bind_variables(
        f"if(size(matches) > 0, {spans_expr}, NULL)", matches=matches_expr
    )


def _build_score_expr(recognizer: Recognizer) -> str:
    context_expr = f"concat(right(gaps[i], {CONTEXT_CHARS}), ' ', left(gaps[i + 1], {CONTEXT_CHARS}))"

    def build_context_match_expr(words: str) -> str:
        whole_word_pattern = to_sql_literal(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})")
        return f"int({context_expr} RLIKE {whole_word_pattern})"

    bonus_expr = f"{CONTEXT_BONUS} * {build_context_match_expr(recognizer.context)}"
    penalty_expr = f"{NEGATIVE_CONTEXT_PENALTY} * {build_context_match_expr(NEGATIVE_CONTEXT_WORDS)}"
    return f"double(least({recognizer.score} + {bonus_expr} - {penalty_expr}, 1))"
