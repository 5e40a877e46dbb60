"""Prune pairwise comparisons within a candidate group using Jaccard similarity bounds.

Each bound assigns every text a fraction. The similarity of two texts is bounded by the mediant of
their fractions, which lies between the two, so one check per text covers all pairs.

- Lower bound: a text missing m of the centroid's c shingles, with e extra shingles, gets
  (c - 2m) / (c + 2e). Texts whose fractions meet the threshold are all linked as near-duplicates.
- Upper bound: a text with n shingles, p of them unique to it, gets (n - p) / (n + p). No two texts
  whose fractions are below the threshold are linked.

Both bounds are tight for pages that fill the same template slots with unique values.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditweir.llm.arrays import Ragged, count_by_key
from creditweir.llm.shingles import hash_shingles
from creditweir.llm.tasks import to_list_array
from creditweir.operators.grouping import aggregate
from creditweir.operators.joins import lookup_join
from creditweir.sources.scratch import Scratch


def find_prunable_texts(
    texts: DataFrame, shingle_words: int, threshold: float, scratch: Scratch
) -> DataFrame:
    """Return the ``text_id`` of texts that do not need to be compared with each other.

    Expects the output of ``tiles.assign_blocks``. If at least half of a group is near its centroid,
    those texts are marked ``linked``. In other groups, texts with enough unique shingles are marked
    as not linked.
    """
    lower_bound = "try_divide(held - lacked, held + lacked + 2L * size(extras))"
    scored = scratch.materialize(
        _compare_to_centroids(texts, shingle_words).selectExpr(
            "text_id",
            "group",
            "extras",
            "held + size(extras) AS shingles",
            f"({lower_bound} >= {threshold}D) IS TRUE AS near",
        )
    )
    group_flags = aggregate(scored, ["group"], linked="2 * count_if(near) >= count(*)")
    flagged = lookup_join(scored, group_flags, ["group"])
    linked = flagged.filter("linked AND near").select("text_id", "linked")
    return scratch.materialize(
        linked.union(_find_dissimilar_texts(flagged.filter("NOT linked"), threshold))
    )


def _find_dissimilar_texts(texts: DataFrame, threshold: float) -> DataFrame:
    """Find texts with too many unique shingles to match each other. Requires complete groups."""
    extras = texts.selectExpr("text_id", "shingles", "explode(extras) AS shingle")
    shingle_stats = aggregate(
        extras,
        ["shingle"],
        holders="count(*)",
        text_id="min(text_id)",
        shingles="min(shingles)",
    )
    return (
        aggregate(
            shingle_stats.filter("holders = 1"), ["text_id", "shingles"], own="count(*)"
        )
        .filter(f"(shingles - own) / (shingles + own) < {threshold}D")
        .selectExpr("text_id", "false AS linked")
    )


def _compare_to_centroids(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compare each text's shingles with its group's centroid.

    ``held`` and ``lacked`` count the centroid shingles present in and missing from the text, and
    ``extras`` lists its other shingles. The centroid is the set of shingles found in most texts of
    the group's first block. A poor centroid only leaves more texts for pairwise comparison.
    """

    def build_shingle_sets(batch: pa.Array) -> list[np.ndarray]:
        shingles = hash_shingles(batch, shingle_words)
        hashes_by_text = np.split(shingles.values.view(np.int64), shingles.starts[1:])
        return [count_by_key(hashes)[0] for hashes in hashes_by_text]

    def compute_centroid(block: pa.Table) -> pa.Table:
        shingles, doc_freqs = count_by_key(
            np.concatenate(build_shingle_sets(block["text"].combine_chunks()))
        )
        centroid = shingles[2 * doc_freqs > len(block)]
        group_columns = {"group": block["group"][:1], "blocks": block["blocks_met"][:1]}
        return pa.table(group_columns | {"centre": [centroid.tobytes()]})

    @F.arrow_udf("held long, lacked long, extras array<long>")
    def diff_against_centroid(batch: pa.Array, centroids: pa.Array) -> pa.Array:
        n_shared, n_missing, extras = [], [], []
        for shingles, centroid_bytes in zip(
            build_shingle_sets(batch), centroids.to_pylist()
        ):
            centroid = np.frombuffer(centroid_bytes, np.int64)
            extras.append(np.setdiff1d(shingles, centroid, assume_unique=True))
            n_shared.append(len(shingles) - len(extras[-1]))
            n_missing.append(len(centroid) - n_shared[-1])
        extras_array = to_list_array(
            Ragged.from_lengths(np.concatenate(extras), list(map(len, extras)))
        )
        return pa.StructArray.from_arrays(
            [n_shared, n_missing, extras_array], ["held", "lacked", "extras"]
        )

    first_blocks = texts.filter("block = 0").groupBy("group")
    centroids = first_blocks.applyInArrow(
        compute_centroid, "group long, blocks long, centre binary"
    )
    block_centroids = centroids.selectExpr(
        "group", "centre", "explode(sequence(0, blocks - 1)) AS block"
    )
    return texts.join(block_centroids, ["group", "block"]).select(
        "text_id", "group", F.inline(F.array(diff_against_centroid("text", "centre")))
    )
