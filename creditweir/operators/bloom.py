"""A DataFrame-based Bloom filter for pre-filtering a large table before a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditweir.operators.grouping import aggregate

# Maximum number of 64-bit words in the filter table. Caps it at 64 MB regardless of key count.
_WORDS = 2**22
_BITS_PER_KEY = 4


def apply_bloom_filter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose keys may be in ``build_side``, without shuffling ``rows``.

    There are no false negatives, including for null keys. The false positive rate stays under 1%
    for up to 20 million keys and grows beyond that, which slows a subsequent exact join but does
    not affect its result. Key types must match on both sides.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"shiftrightunsigned({key_hash}, 32) % {_WORDS}"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    bloom_filter = aggregate(
        build_side, [f"{word_index} AS _word"], _bits=f"bit_or({bit_mask})"
    )
    might_contain = F.expr(f"_word = {word_index} AND (({bit_mask}) & ~_bits) = 0")
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")
