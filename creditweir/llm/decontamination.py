"""Detect benchmark contamination in training documents using suffix arrays over the documents.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it
for every suffix of every benchmark item. Documents are never shuffled. Items are streamed in blocks
from shared storage for each shard, so they do not need to fit in one machine's memory.

The benchmark is scanned once per shard. For a benchmark of many megabytes, increase
``shard_bytes`` towards its size, as far as Python worker memory allows.

Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditweir.llm.arrays import Ragged, count_by_key
from creditweir.llm.columns import with_struct_fields
from creditweir.llm.files import locate
from creditweir.llm.suffix_arrays import SuffixArray
from creditweir.llm.tasks import (
    BATCH_BYTES,
    Batches,
    make_batched_udf,
    to_list_array,
    prepare_session,
    iter_text_slices,
    sanitize_text,
)
from creditweir.llm.words import Words, byte_class, split_words
from creditweir.operators.grouping import aggregate
from creditweir.sources.scratch import materialize

_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_OVERLAP_SCHEMA = """n_words long, n_hit long, item_ids array<string>,
    matches array<struct<start: long, length: long>>"""
_ITEMS_PER_BLOCK = 2048


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: float = 5,
    shard_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the overlap between each full ``text`` and the benchmark (``item_id``, ``text``).

    A match is at least ``window`` consecutive words of an item, or all words of a shorter item.
    ``matches`` lists the maximal matches by zero-based word offset and length. ``item_ids`` lists
    the matched items as sorted strings, and ``n_hit`` counts the words covered. A text is
    ``contaminated`` if ``n_hit`` is nonzero and at least ``min_hit_percent`` of its ``n_words``.

    Null or empty text on either side has no words and never matches. Item ids are deduplicated,
    and a null id is reported as the empty string. Duplicate rows are evaluated independently.
    """
    item_files = _materialize_items(benchmark)
    overlap_udf = make_batched_udf(
        lambda texts: _compute_overlap(texts, item_files, window),
        _OVERLAP_SCHEMA,
        shard_bytes,
    )
    is_contaminated = F.expr(
        f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"
    )
    return with_struct_fields(docs, overlap_udf(sanitize_text())).withColumn(
        "contaminated", is_contaminated
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows that ``find_contamination`` flags with these options; other rows are unchanged."""
    packed = docs.select(F.struct("*").alias("row"), "text")
    flagged = find_contamination(packed, benchmark, **options)
    return flagged.filter("NOT contaminated").select("row.*")


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, shard_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return the longest exact match for each ``item_id`` that shares a word with the corpus.

    The columns are ``length``, ``item_start``, ``doc_id`` and ``doc_start``. Ties on length are
    broken by the last three in ascending order, with null ids first.
    """
    item_files = _materialize_items(benchmark)

    def search_partition(batches: Batches) -> Batches:
        for batch in batches:
            batch = batch.sort_by("doc_id", null_placement="at_start")
            for shard_slice in iter_text_slices(batch["text"], shard_bytes):
                yield from _find_longest_in_shard(batch[shard_slice], item_files)

    shard_matches = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).mapInArrow(
        search_partition,
        "item_id string, length long, item_start long, doc_id long, doc_start long",
    )
    best_match = (
        "min(struct(-length, struct(length, item_start, doc_id, doc_start) AS run)).run"
    )
    return aggregate(shard_matches, ["item_id"], best=best_match).select(
        "item_id", "best.*"
    )


def _materialize_items(benchmark: DataFrame) -> list[str]:
    prepare_session(benchmark.sparkSession)
    items = benchmark.select(
        sanitize_text("item_id").alias("item_id"), sanitize_text().alias("text")
    )
    return materialize(items).inputFiles()


def _words(texts: pa.Array) -> Words:
    return split_words(Ragged.from_binary(pc.ascii_lower(texts)), _WORD_BYTES)


def _iter_item_blocks(
    item_files: list[str], shard: Words
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Yield item ids and words encoded with the shard's vocabulary; unknown words map to -1."""
    for filesystem, path in map(locate, item_files):
        with pq.ParquetFile(path, filesystem=filesystem) as parquet_file:
            for block in parquet_file.iter_batches(_ITEMS_PER_BLOCK, use_threads=False):
                words = _words(block["text"])
                word_ids = (
                    pc.index_in(words.vocabulary, shard.vocabulary)
                    .fill_null(-1)
                    .to_numpy()
                )
                yield block["item_id"], Ragged(
                    word_ids[words.ids.values], words.ids.offsets
                )


def _compute_overlap(texts: pa.Array, item_files: list[str], window: int) -> dict:
    shard = _words(texts)
    suffixes = SuffixArray(shard.ids)
    max_lengths = np.zeros(len(suffixes.order), np.int64)
    item_ids = [set() for _ in range(len(texts))]
    for ids, items in _iter_item_blocks(item_files, shard):
        block_item_ids = ids.to_pylist()
        item_indices = items.owners()
        min_lengths = np.minimum(items.lengths, window)[item_indices]
        for length, starts, low, high in suffixes.search(items):
            if not (is_match := min_lengths[starts] <= length).any():
                continue
            # Suffixes with the same prefix share a range, and distinct ranges are disjoint.
            low, first_indices, range_ids = np.unique(
                low[is_match], return_index=True, return_inverse=True
            )
            occurrences = suffixes.occurrences(low, high[is_match][first_indices])
            max_lengths[occurrences.values] = np.maximum(
                max_lengths[occurrences.values], length
            )
            if (is_new := min_lengths[starts[is_match]] == length).any():
                texts_by_range = _deduplicate_per_row(
                    occurrences, suffixes.texts.owners_at(occurrences.values)
                )
                for item_idx, text_idx in _iter_item_text_pairs(
                    item_indices[starts[is_match][is_new]],
                    range_ids[is_new],
                    texts_by_range,
                ):
                    item_ids[text_idx].add(block_item_ids[item_idx])
    fields = {"n_words": shard.ids.lengths, "item_ids": list(map(sorted, item_ids))}
    return fields | _compute_match_coverage(suffixes.texts, max_lengths)


def _deduplicate_per_row(rows: Ragged, values: np.ndarray) -> Ragged:
    row_indices, distinct_values = np.divmod(
        count_by_key(rows.owners() << 32 | values)[0], 2**32
    )
    return Ragged.from_lengths(
        distinct_values, np.bincount(row_indices, minlength=len(rows))
    )


def _iter_item_text_pairs(
    item_indices: np.ndarray, range_ids: np.ndarray, texts_by_range: Ragged
) -> Iterator[tuple[int, int]]:
    """Return the distinct (item, text) index pairs that share a matched suffix array range."""
    item_indices, range_ids = np.divmod(
        count_by_key(item_indices << 32 | range_ids)[0], 2**32
    )
    texts = texts_by_range.take(range_ids)
    return zip(
        *np.divmod(
            count_by_key(item_indices[texts.owners()] << 32 | texts.values)[0], 2**32
        )
    )


def _compute_match_coverage(texts: Ragged, max_lengths: np.ndarray) -> dict:
    """Compute maximal matches and covered word counts from the longest match at each word."""
    starts = np.flatnonzero(max_lengths)
    ends = starts + max_lengths[starts]
    prev_max_ends = np.maximum.accumulate(np.append(0, ends))[:-1]
    is_maximal = ends > prev_max_ends
    starts = starts[is_maximal]
    ends = ends[is_maximal]
    prev_max_ends = prev_max_ends[is_maximal]
    starts_by_text = Ragged(starts, np.searchsorted(starts, texts.offsets))
    spans = [starts - texts.starts[starts_by_text.owners()], ends - starts]
    return {
        "n_hit": starts_by_text.sums(ends - np.maximum(starts, prev_max_ends)),
        "matches": to_list_array(
            starts_by_text, pa.StructArray.from_arrays(spans, ["start", "length"])
        ),
    }


def _find_longest_in_shard(docs: pa.RecordBatch, item_files: list[str]) -> Batches:
    shard = _words(docs["text"])
    suffixes = SuffixArray(shard.ids)
    for ids, items in _iter_item_blocks(item_files, shard):
        best_matches = np.zeros((4, len(items)), np.int64)
        for length, starts, low, high in suffixes.search(items):
            matched, first_indices = np.unique(
                items.owners_at(starts), return_index=True
            )
            best_matches[0, matched] = length
            best_matches[1:, matched] = (
                starts[first_indices] - items.starts[matched],
                low[first_indices],
                high[first_indices],
            )
        matched = np.flatnonzero(best_matches[0])
        lengths, item_starts, low, high = best_matches[:, matched]
        positions = np.array(
            [suffixes.order[lo:hi].min() for lo, hi in zip(low, high)], np.int64
        )
        doc_indices = suffixes.texts.owners_at(positions)
        yield pa.record_batch(
            {
                "item_id": ids.take(matched),
                "length": lengths,
                "item_start": item_starts,
                "doc_id": docs["doc_id"].take(doc_indices),
                "doc_start": positions - suffixes.texts.starts[doc_indices],
            }
        )
