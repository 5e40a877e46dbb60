"""Compute prediction by partial matching (PPM) code lengths with method C and full exclusion.

Each byte is encoded in the longest known context. If it was never seen in that context, the model
encodes an escape and backs off to the next shorter context, excluding the bytes already ruled out
(Moffat, "Implementing the PPM Data Compression Scheme", 1990).

An n-gram is a context plus the next byte, packed into an integer as a sentinel 1 bit followed by
the bytes in order. Shifting out the last byte gives the context; the empty context is 1.
"""

from collections.abc import Iterator

import numpy as np

from creditweir.llm.arrays import Ragged, group_sorted_keys, iter_ngram_chunks

MAX_ORDER = 5

# Pads the context before the start of a text. This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF
_BYTES_PER_STEP = 2**22


class ContextTree:
    """PPM model for one language, storing each context's byte and escape costs in bits.

    For every n-gram, the counts must also include its suffix without the first byte.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        sort_order = np.argsort(grams)
        self._grams = grams[sort_order]
        counts = counts[sort_order]
        nodes = group_sorted_keys(self._grams >> 8)
        self._contexts = nodes.values[nodes.starts]
        totals = nodes.sums(counts) + nodes.lengths
        self._byte_bits = np.log2(totals[nodes.owners()] / counts)

        # The model is static, so the bytes an escape excludes from the shorter context are known
        # up front. The remaining probabilities scale by a constant, folded into the escape cost.
        backoff_probs = np.full(len(counts), 1 / 256)
        has_context = nodes.values > 1
        suffix_indices = np.searchsorted(
            self._grams, _drop_first_byte(self._grams[has_context])
        )
        backoff_probs[has_context] = (
            counts[suffix_indices] / totals[nodes.owners_at(suffix_indices)]
        )
        self._escape_bits = np.log2(
            totals / nodes.lengths * (1 - nodes.sums(backoff_probs))
        )

    def bits(self, histories: np.ndarray, max_order: int) -> np.ndarray:
        """Return the code length of each history's last byte, given the preceding bytes."""
        bits = np.zeros(len(histories))
        pending = np.flatnonzero(ends_within_text(histories))
        for order in range(max_order, -1, -1):
            grams = get_last_bytes(histories[pending], order + 1)
            indices, gram_found = _search_sorted(self._grams, grams)
            bits[pending[gram_found]] += self._byte_bits[indices[gram_found]]
            pending = pending[~gram_found]
            indices, context_found = _search_sorted(
                self._contexts, grams[~gram_found] >> 8
            )
            bits[pending[context_found]] += self._escape_bits[indices[context_found]]
        bits[pending] += 8
        return bits


def iter_histories(texts: Ragged, max_order: int) -> Iterator[Ragged]:
    """Yield chunks of per-text histories, each packing a byte and the ``max_order`` before it."""
    for chunk, lagged_bytes in iter_ngram_chunks(
        texts, max_order, _PADDING_BYTE, _BYTES_PER_STEP
    ):
        packed = np.zeros((len(chunk.values), 8), np.uint8)
        for lag, values in enumerate(lagged_bytes):
            packed[:, lag] = values
        yield Ragged(packed.view("<i8").ravel(), chunk.offsets)


def ends_within_text(histories: np.ndarray) -> np.ndarray:
    """Return a mask of the histories that end in a text byte rather than padding."""
    return histories & 0xFF != _PADDING_BYTE


def get_last_bytes(histories, num_bytes: int):
    """Return the last ``num_bytes`` of each history as an n-gram. Accepts an array or a Column."""
    return histories % 256**num_bytes + 256**num_bytes


def _drop_first_byte(grams: np.ndarray) -> np.ndarray:
    bit_lengths = np.frexp(grams)[1].astype(np.int64)
    return get_last_bytes(grams, bit_lengths // 8 - 1)


def _search_sorted(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(sorted_keys, keys).clip(max=len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == keys
