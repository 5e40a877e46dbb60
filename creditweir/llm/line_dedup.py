"""Remove the lines that many documents share, such as menus and notices, with built-ins only.

Lines travel as hashes and positions. A text is moved at most once, to meet the positions that it
loses.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditweir.llm.columns import (
    DOC_KEY_COLUMNS,
    with_doc_key,
    bind_variables,
    to_sql_literal,
    flatten_doc_structs,
)
from creditweir.operators.grouping import aggregate
from creditweir.operators.joins import lookup_join
from creditweir.session import configure
from creditweir.sources.scratch import Scratch, materialize

_LINES = r"split(coalesce(text, ''), '\n')"
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def dedup_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """Add ``kept_text``, the ``text`` without its common lines, ``n_lines`` and ``n_dropped``.

    Lines end at a line feed. A line's key is the line without ASCII white space at its ends and
    with A to Z in lower case. It is common if it has ``min_chars`` code points and stands in
    ``min_documents`` documents; then it goes from all of them, the first included.

    A null or empty text is one empty line, and a text that loses all lines becomes empty. Rows
    with the same ``doc_id``, null or not, and the same text count as one document and all stay.
    """
    return flatten_doc_structs(_rebuild_texts(docs, min_documents, min_chars))


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_chars: int = 1
) -> DataFrame:
    """All rows, with the ``kept_text`` of ``dedup_lines`` as their ``text``; null stays null."""
    text = F.when(F.col("text").isNotNull(), F.col("added.kept_text"))
    rebuilt = _rebuild_texts(docs, min_documents, min_chars)
    return rebuilt.select(F.col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def _rebuild_texts(docs: DataFrame, min_documents: int, min_chars: int) -> DataFrame:
    rows = with_doc_key(docs)
    # The positions grow with the corpus and are far larger in memory than on disk: no broadcast.
    losses = _find_common_line_positions(rows, min_documents, min_chars).hint("merge")
    reassembled = bind_variables(
        r"""struct(array_join(transform(kept, i -> lines[i]), '\n') AS kept_text,
            bigint(size(lines)) AS n_lines, bigint(size(lines) - size(kept)) AS n_dropped)""",
        lines=_LINES,
        kept="array_except(sequence(0, size(lines) - 1), coalesce(positions, array()))",
    )
    return lookup_join(rows, losses, DOC_KEY_COLUMNS, "left").withColumn(
        "added", F.expr(reassembled)
    )


def _find_common_line_positions(
    rows: DataFrame, min_documents: int, min_chars: int
) -> DataFrame:
    """The ``positions`` of the common lines, for each document that has any."""
    # 128 bits, since 64 would confuse some of a trillion lines.
    digest = "struct(xxhash64(key) AS low, xxhash64(1, key) AS high)"
    hashed = bind_variables(
        f"if(length(left(key, {min_chars})) >= {min_chars}, {digest}, NULL)",
        stripped=f"btrim(line, {to_sql_literal(_WHITE_SPACE)})",
        key=_lowercase_ascii("stripped"),
    )
    exploded = rows.selectExpr(
        *DOC_KEY_COLUMNS,
        f"posexplode(transform({_LINES}, line -> {hashed})) AS (position, hash)",
    )
    halves = ["low", "high"]
    with Scratch(configure(rows.sparkSession)) as scratch:
        occurrences = scratch.materialize(
            exploded.filter("hash IS NOT NULL").select(
                *DOC_KEY_COLUMNS, "position", "hash.*"
            )
        )
        spread = aggregate(
            occurrences.drop("position").distinct(), halves, documents="count(*)"
        )
        common = scratch.materialize(
            spread.filter(f"documents >= {min_documents}").select(halves)
        )
        found = lookup_join(occurrences, common, halves, "left_semi")
        return materialize(
            aggregate(found, DOC_KEY_COLUMNS, positions="collect_set(position)")
        )


def _lowercase_ascii(text: str) -> str:
    """Lower-casing is much faster than translating, and the same on plain ASCII."""
    translated = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"if(octet_length({text}) = length({text}), lower({text}), {translated})"
