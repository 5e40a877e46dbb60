"""Generate near-duplicate candidates with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each text has one label of MinHash values per tree, and similar texts share long label prefixes.
The sorted labels form an implicit trie. The search starts with the full label and progressively
shortens the prefix, comparing only texts that are not yet in the same connected component. Large
near-duplicate clusters are therefore merged through adjacent entries at long prefixes, while less
similar pairs are found at shorter prefixes, down to the length required for the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditweir.llm.arrays import (
    Ragged,
    iter_bounded_slices,
    concat_ranges,
    group_sorted_keys,
    hash_splitmix64,
    merge_components,
)
from creditweir.llm.tasks import Batches, to_list_array
from creditweir.llm.tiles import assign_blocks, map_tiles
from creditweir.operators.grouping import aggregate
from creditweir.operators.joins import lookup_join
from creditweir.sources.scratch import Scratch

_SHINGLES_PER_STEP = 2**15
_PAIRS_PER_STEP = 2**17
# Prune a pair only if its sketch similarity is this many standard deviations below the threshold.
_SKETCH_MARGIN = 5


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters, including the target recall for pairs at the similarity threshold.

    Subtrees with more than ``block_texts`` texts are split into tiles and searched in parallel.
    """

    threshold: float = 0.8
    target_recall: float = 0.9999
    trees: int = 32
    depth: int = 12
    block_texts: int = 4096

    def recall(self, prefix: int) -> float:
        """Return the probability that a pair at the threshold collides at this prefix length."""
        return 1 - (1 - self.threshold**prefix) ** self.trees

    def shortest_prefix(self) -> int:
        """Return the prefix length at which the search reaches the target recall and stops."""
        for prefix in range(self.depth, 0, -1):
            if self.recall(prefix) >= self.target_recall:
                return prefix
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.target_recall}"
        )

    def sign(self, shingles: Ragged) -> dict[str, pa.Array]:
        """Compute MinHash signatures: ``labels`` (a byte per hash) and ``sketch`` (a bit each)."""
        num_hashes = self.trees * self.depth
        # Shingles are already hashed, so multiplying by an odd number is an adequate permutation.
        multipliers = (
            hash_splitmix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        non_empty = np.flatnonzero(shingles.lengths)
        keys = Ragged.from_lengths(
            shingles.values.astype(np.uint32), shingles.lengths[non_empty]
        )
        minhashes = np.zeros((num_hashes, len(shingles)), np.uint64)
        for chunk in iter_bounded_slices(keys.lengths, _SHINGLES_PER_STEP):
            values, starts = keys[chunk].values, keys[chunk].starts
            minhashes[:, non_empty[chunk]] = [
                np.minimum.reduceat(values * m, starts) for m in multipliers
            ]
        labels = hash_splitmix64(minhashes.T).astype(np.uint8)
        bits = np.pad(labels & 1, [(0, 0), (0, -num_hashes % 64)])
        sketches = np.packbits(bits).view(np.int64).reshape(len(bits), -1)
        return {
            "labels": _matrix_to_ragged(labels).to_binary(),
            "sketch": to_list_array(_matrix_to_ragged(sketches)),
        }

    def links(self, texts: DataFrame, scratch: Scratch) -> DataFrame:
        """Return ``text_id`` pairs that connect candidate duplicates, given texts with signatures.

        A cluster of n near duplicates produces about n edges per tree rather than all pairs.
        """
        min_prefix = self.shortest_prefix()
        subtree_keys = [
            F.xxhash64(
                F.lit(tree), F.substring("labels", tree * self.depth + 1, min_prefix)
            )
            for tree in range(self.trees)
        ]
        entries = texts.select(
            "text_id", F.posexplode(F.array(*subtree_keys)).alias("tree", "group")
        )
        candidate_groups = aggregate(entries, ["group"], entries="count(*)").filter(
            "entries > 1"
        )
        label_expr = (
            f"substring(labels, tree * {self.depth} + 1, {self.depth}) AS label"
        )
        members = scratch.materialize(
            lookup_join(entries, candidate_groups, ["group"])
            .join(texts, "text_id")
            .selectExpr("text_id", "group", "entries", "sketch", label_expr)
        )
        members = self._with_pivots(members, scratch)
        blocks = assign_blocks(members.drop("partner"), f"1 / {self.block_texts}")
        tile_edges = map_tiles(
            blocks, ["label"], self._climb, "text_id long, partner long"
        )
        return tile_edges.union(
            members.filter("settled").select("text_id", "partner")
        ).distinct()

    def _with_pivots(self, members: DataFrame, scratch: Scratch) -> DataFrame:
        """Pick a pivot for each oversized subtree and mark texts similar to it as ``settled``."""
        skewed_members = members.filter(f"entries > {self.block_texts}")
        label_counts = aggregate(
            skewed_members,
            ["group", "label"],
            n="count(*)",
            text="min(struct(text_id, sketch))",
        )
        pivots = aggregate(label_counts, ["group"], pivot="max(struct(n, text)).text")
        bit_counts_expr = (
            "zip_with(sketch, pivot.sketch, (own, other) -> bit_count(own ^ other))"
        )
        hamming_expr = f"aggregate({bit_counts_expr}, 0, (total, bits) -> total + bits)"
        return lookup_join(
            members, scratch.materialize(pivots), ["group"], "left"
        ).selectExpr(
            "* EXCEPT (entries, pivot)",
            "pivot.text_id AS partner",
            f"({hamming_expr} <= {self._max_differing_bits()}) IS TRUE AS settled",
        )

    def _climb(self, entries: pa.RecordBatch, tiles: Ragged) -> Batches:
        labels = Ragged.from_binary(entries["label"]).values.reshape(len(entries), -1)
        sketches = (
            np.asarray(entries["sketch"].flatten())
            .view(np.uint64)
            .reshape(len(entries), -1)
        )
        text_ids, text_indices = np.unique(entries["text_id"], return_inverse=True)
        # The longest common prefix (LCP) of each entry and its predecessor defines the trie.
        lcp = np.append(0, (labels[1:] == labels[:-1]).cumprod(axis=1).sum(axis=1))
        lcp[tiles.starts] = 0
        roots = np.arange(len(text_ids))

        def merge_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            hamming_distances = np.bitwise_count(sketches[left] ^ sketches[right]).sum(
                axis=1
            )
            is_similar = hamming_distances <= self._max_differing_bits()
            return merge_components(
                roots, text_indices[left[is_similar]], text_indices[right[is_similar]]
            )

        for prefix in range(self.depth, self.shortest_prefix() - 1, -1):
            branch_points = np.flatnonzero(lcp == prefix)
            roots = merge_similar(branch_points - 1, branch_points)
            node = np.cumsum(lcp < prefix)
            branch = np.cumsum(lcp <= prefix)
            candidates = np.flatnonzero(np.isin(node, node[branch_points]))
            for left, right in _iter_unconnected_pairs(
                candidates, node, roots[text_indices]
            ):
                is_cross_branch = branch[left] != branch[right]
                roots = merge_similar(left[is_cross_branch], right[is_cross_branch])
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"text_id": text_ids[non_roots], "partner": text_ids[roots[non_roots]]}
        )

    def _max_differing_bits(self) -> float:
        num_bits = self.trees * self.depth
        mismatch_prob = (1 - self.threshold) / 2
        return num_bits * mismatch_prob + _SKETCH_MARGIN * math.sqrt(
            num_bits * mismatch_prob * (1 - mismatch_prob)
        )


def _iter_unconnected_pairs(
    entries: np.ndarray, node: np.ndarray, root: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all entry pairs in the same trie node but different components, in bounded chunks."""
    entries = entries[np.lexsort((root[entries], node[entries]))]
    nodes = group_sorted_keys(node[entries])
    components = group_sorted_keys(node[entries], root[entries])
    starts = np.repeat(components.ends, components.lengths)
    counts = np.repeat(nodes.ends, nodes.lengths) - starts
    for chunk in iter_bounded_slices(counts, _PAIRS_PER_STEP):
        yield np.repeat(entries[chunk], counts[chunk]), entries[
            concat_ranges(starts[chunk], counts[chunk])
        ]


def _matrix_to_ragged(matrix: np.ndarray) -> Ragged:
    return Ragged.from_lengths(matrix.ravel(), [matrix.shape[1]] * len(matrix))
