"""Split batches of UTF-8 texts into words and sliding windows without per-word Python objects."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditweir.llm.arrays import Ragged, concat_ranges

PADDING = -1


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table of the bytes that match a regex, for use with ``match_byte_class``."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_WHITE_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


class Words(NamedTuple):
    """Each text's words, dictionary-encoded as indices into the batch's ``vocabulary``."""

    ids: Ragged
    vocabulary: pa.Array


def match_byte_class(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a ``byte_class``."""
    return np.frombuffer(bytearray(data).translate(lookup_table), bool)


def code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text."""
    utf32_bytes = str(Ragged.from_binary(texts).values, "utf-8").encode("utf-32-le")
    return Ragged.from_lengths(
        np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(texts).to_numpy()
    )


def split_words(texts: Ragged, word_bytes: bytes = NOT_WHITE_SPACE) -> Words:
    """Split each text into maximal runs of ``word_bytes``."""
    in_word = match_byte_class(texts.values, word_bytes)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = Ragged.from_lengths(texts.values[in_word], ends - starts)
    return _dictionary_encode(words, np.searchsorted(starts, texts.offsets))


def split_before(texts: Ragged, split_mask: np.ndarray) -> Words:
    """Split each text before every byte flagged in ``split_mask``, without dropping any bytes."""
    is_boundary = np.append(split_mask, True)
    is_boundary[texts.offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _dictionary_encode(
        Ragged(texts.values, word_offsets), np.searchsorted(word_offsets, texts.offsets)
    )


def sliding_windows(words: Ragged, width: int) -> Ragged:
    """Return each text's sliding windows of ``width`` word ids as the rows of a matrix.

    A non-empty text with fewer than ``width`` words yields one window, right-padded with ``PADDING``.
    """
    window_counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    padded = np.append(words.values, np.full(width, PADDING, words.values.dtype))
    windows = np.lib.stride_tricks.sliding_window_view(padded, width)[
        concat_ranges(words.starts, window_counts)
    ]
    result = Ragged.from_lengths(windows, window_counts)
    for length in range(1, width):
        windows[result.starts[words.lengths == length], length:] = PADDING
    return result


def _dictionary_encode(words: Ragged, text_offsets: np.ndarray) -> Words:
    encoded = words.to_binary().dictionary_encode()
    return Words(Ragged(encoded.indices.to_numpy(), text_offsets), encoded.dictionary)
