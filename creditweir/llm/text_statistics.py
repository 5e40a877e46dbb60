"""Compute word, symbol and repetition counts, and detect each text's dominant Unicode script."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from creditweir.llm.arrays import (
    Ragged,
    iter_bounded_slices,
    factorize_rows,
    iter_ngram_chunks,
)
from creditweir.llm.words import (
    Words,
    byte_class,
    code_points,
    match_byte_class,
    sliding_windows,
)

NO_SCRIPT = "None"
# Letter patterns by script; later entries override earlier ones. Han includes Japanese kana.
SCRIPTS = {
    "Other": r"\p{L}",
    "Latin": r"\p{Latin}",
    "Cyrillic": r"\p{Cyrillic}",
    "Greek": r"\p{Greek}",
    "Hebrew": r"\p{Hebrew}",
    "Arabic": r"\p{Arabic}",
    "Devanagari": r"\p{Devanagari}",
    "Thai": r"\p{Thai}",
    "Hangul": r"\p{Hangul}",
    "Han": r"[\p{Han}\p{Hiragana}\p{Katakana}]",
}

_SYMBOLS = byte_class(rb"[#*$%&|<>]")
_REPEAT_WINDOW = 5
_WORDS_PER_STEP = 2**13
_CHARS_PER_STEP = 2**17


def compute_basic_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Count words, word code points, symbols, duplicate lines and repeated words per text."""
    text_bytes = Ragged.from_binary(texts)
    word_lengths = pc.utf8_length(words.vocabulary.cast(pa.large_string())).to_numpy()
    symbol_text_indices = text_bytes.owners_at(
        np.flatnonzero(match_byte_class(text_bytes.values, _SYMBOLS))
    )
    chunks = iter_bounded_slices(words.ids.lengths, _WORDS_PER_STEP)
    return {
        "n_words": words.ids.lengths,
        "word_chars": words.ids.sums(word_lengths[words.ids.values]),
        "n_symbols": np.bincount(symbol_text_indices, minlength=len(texts)),
        "n_dup_lines": list(
            map(_count_duplicate_lines, texts.cast(pa.large_binary()).to_pylist())
        ),
        "n_repeat_words": np.concatenate(
            [_count_repeated_words(words.ids[chunk]) for chunk in chunks]
        ),
    }


def detect_dominant_scripts(texts: pa.Array) -> np.ndarray:
    """Return the script with the most letters in each text, breaking ties by ``SCRIPTS`` order."""
    script_names = np.array([NO_SCRIPT, *SCRIPTS])
    letter_counts = np.zeros((len(texts), len(script_names)), np.int64)
    for chars, _ in iter_ngram_chunks(code_points(texts), 0, 0, _CHARS_PER_STEP):
        flat_indices = (
            chars.owners() * len(script_names) + _build_script_lookup()[chars.values]
        )
        letter_counts += np.bincount(
            flat_indices, minlength=letter_counts.size
        ).reshape(letter_counts.shape)
    letter_counts[:, 0] = 0
    return script_names[letter_counts.argmax(axis=1)]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Ragged) -> np.ndarray:
    """Count the words covered by an n-gram that occurs more than once in the same text."""
    windows = sliding_windows(words, _REPEAT_WINDOW)
    text_indices = windows.owners().astype(np.int32)
    ngram_ids = factorize_rows(np.column_stack([windows.values, text_indices]))
    repeat_indices = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    repeat_starts = (
        repeat_indices + (words.starts - windows.starts)[text_indices[repeat_indices]]
    )
    newly_covered = np.minimum(
        np.diff(repeat_starts, prepend=-_REPEAT_WINDOW), _REPEAT_WINDOW
    )
    return np.bincount(text_indices[repeat_indices], newly_covered, len(words)).astype(
        np.int64
    )


@cache
def _build_script_lookup() -> np.ndarray:
    chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    script_ids = np.zeros(len(chars), np.uint8)
    for script_id, pattern in enumerate(SCRIPTS.values(), 1):
        for match in regex.finditer(f"{pattern}+", chars):
            script_ids[match.start() : match.end()] = script_id
    return script_ids
