"""Length-limited canonical Huffman codes with vectorized encoding and decoding."""

from functools import cached_property

import numpy as np

from creditweir.llm.arrays import group_sorted_keys

MAX_CODE_BITS = 24


def compute_limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal prefix code lengths of at most ``max_bits``, with 0 for unused symbols.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). When frequencies tie, the
    lower symbol never gets the shorter code.
    """
    symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(symbols) > 2**max_bits:
        raise ValueError(
            f"{len(symbols)} symbols cannot have codes of at most {max_bits} bits"
        )
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(symbols) < 2:
        lengths[symbols] = 1
        return lengths

    weights = np.zeros(0, np.int64)
    is_leaf_by_level = []
    for _ in range(max_bits):
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        weights = np.concatenate([counts[symbols], packages])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        is_leaf_by_level.append(order < len(symbols))
    n_selected = 2 * len(symbols) - 2
    for is_leaf in reversed(is_leaf_by_level):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[symbols[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code for the given code lengths, ordered by length and then by symbol.

    Bits are stored most significant first. A checkpoint records the bit offset of every
    ``block_size`` symbols, so each block can be decoded independently.
    """

    def __init__(self, lengths: np.ndarray, block_size: int):
        self.lengths = np.asarray(lengths, np.uint8)
        self.block_size = block_size
        self._width = int(self.lengths.max(initial=1))
        by_length = np.argsort(self.lengths, kind="stable")
        self._symbols = by_length[self.lengths[by_length] > 0]
        # An n-bit code is a prefix of 2^(width - n) bit strings of length `width`.
        self._shares = 1 << (self._width - self.lengths[self._symbols].astype(np.int64))

    def pack(self, symbols: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Encode symbols and return the checkpoints and the bitstream, padded to 32-bit words."""
        symbols = symbols.astype(np.intp)
        lengths = self.lengths[symbols]
        if not lengths.all():
            raise ValueError("a symbol has no code")
        bit_offsets = np.cumsum(lengths, dtype=np.uint64) - lengths
        # Shift each code into the 64-bit window that starts at the word containing its first bit.
        shifted_codes = self._left_aligned[symbols] >> (bit_offsets & 31)
        word_pairs = np.add.reduceat(
            shifted_codes, group_sorted_keys(bit_offsets >> 5).starts
        )
        words = np.zeros(len(word_pairs) + 1, ">u4")
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)
        return bit_offsets[:: self.block_size].astype(np.int64), words.tobytes()

    def unpack(self, checkpoints: np.ndarray, data: bytes) -> np.ndarray:
        """Decode the blocks at the given checkpoints, in that order.

        A partial last block is padded with arbitrary symbols. Decoding is vectorized across
        blocks, with one table lookup per symbol.
        """
        words = np.frombuffer(data + bytes(4), ">u4").astype(np.int64)
        word_pairs = words[:-1] << 32 | words[1:]
        bit_offsets = checkpoints.copy()
        entries = np.empty((self.block_size, len(bit_offsets)), np.int32)
        for step in range(self.block_size):
            lookahead = word_pairs.take(bit_offsets >> 5, mode="clip") >> (
                64 - self._width - (bit_offsets & 31)
            )
            entries[step] = self._table[lookahead & (len(self._table) - 1)]
            bit_offsets += entries[step] & 31
        return entries.T.ravel() >> 5

    @cached_property
    def _left_aligned(self) -> np.ndarray:
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._symbols] = np.cumsum(self._shares) - self._shares
        return codes << (64 - self._width)

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table mapping each ``width``-bit string to ``first_symbol * 32 + code_length``."""
        entries = np.repeat(
            self._symbols << 5 | self.lengths[self._symbols], self._shares
        )
        return np.resize(entries, 1 << self._width).astype(np.int32)
