"""Self-join documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical words, so exact duplicates add no further work.
2. Build an LSH forest over the text signatures to connect likely matches into candidate groups.
3. Re-read only the candidate texts and compute exact similarities within each group, in tiles.
   Skip pairs within any subset that is proven to be all similar or all dissimilar.

There are no false positives. A link (a similar pair) is missed only if the forest has no path
between its two texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditweir.llm.arrays import Ragged, merge_components
from creditweir.llm.columns import DOC_KEY_COLUMNS, with_doc_key, with_struct_fields
from creditweir.llm.crowds import find_prunable_texts
from creditweir.llm.lsh_forest import LshForest
from creditweir.llm.shingles import (
    hash_shingles,
    compute_jaccard_matrix,
    build_shingle_sets,
)
from creditweir.llm.tasks import (
    Batches,
    make_batched_udf,
    prepare_session,
    sanitize_text,
)
from creditweir.llm.tiles import assign_blocks, map_tiles
from creditweir.operators.bloom import apply_bloom_filter
from creditweir.operators.components import connected_components
from creditweir.operators.grouping import aggregate
from creditweir.operators.joins import broadcast_if_small, lookup_join
from creditweir.sources.scratch import Scratch, materialize

_SIGNATURE_SCHEMA = "wording binary, size long, labels binary, sketch array<long>"
_SIGNATURE_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose Jaccard similarity meets the LSH forest's threshold.

    Shingles are ``shingle_words`` words long and ignore case and whitespace differences. Texts
    without words are duplicates of each other, and null texts have no links. Every row counts as a
    document, so repeated rows are duplicates of each other. When selecting the lowest ``doc_id``,
    nulls sort last and ties are broken by a hash of the text.

    Each task compares blocks of about ``block_texts`` texts or ``block_shingles`` shingles at once.
    """

    forest: LshForest = LshForest()
    shingle_words: int = 5
    block_texts: int = 512
    block_shingles: int = 2**19

    def classes(self, docs: DataFrame) -> DataFrame:
        """Cluster near-duplicates and return each row's ``doc_id``, ``class_id`` and ``n_links``.

        ``class_id`` is the lowest ID in the row's connected component, including its own.
        ``n_links`` is the number of other rows it is similar to, including exact duplicates.
        """
        return self._verdicts(docs).selectExpr(
            "doc_id", "leader.doc_id AS class_id", "n_links"
        )

    def one_per_class(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one unchanged row per cluster, keeping the lowest ``doc_id``."""
        linked = aggregate(
            self._verdicts(docs).filter("n_links > 0"),
            DOC_KEY_COLUMNS,
            leads="any(leader.doc_id <=> doc_id AND leader.fingerprint = fingerprint)",
            repeats="count(*)",
        )
        duplicates = materialize(linked.filter("NOT leads OR repeats > 1"))
        keyed_docs = with_doc_key(docs)
        deduped = lookup_join(
            keyed_docs,
            broadcast_if_small(duplicates, duplicates.count()),
            DOC_KEY_COLUMNS,
            "left_anti",
        )
        if not (repeated_leaders := duplicates.filter("leads")).isEmpty():
            leader_rows = lookup_join(
                keyed_docs, repeated_leaders, DOC_KEY_COLUMNS, "left_semi"
            )
            distinct_leaders = aggregate(
                leader_rows, DOC_KEY_COLUMNS, doc="min_by(doc, to_json(doc))"
            )
            deduped = deduped.select("doc").union(distinct_leaders.select("doc"))
        return deduped.select("doc.*")

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``jaccard`` for each similar pair of distinct texts.

        Exact duplicates are represented by their lowest ``doc_id``. A cluster of n near-duplicates
        still produces about n^2/2 pairs, so prefer ``classes`` for a full corpus.
        """
        with Scratch(prepare_session(docs.sparkSession)) as scratch:
            texts = self._distinct_texts(self._signed(docs, scratch), scratch)
            candidates = self._candidates(docs, texts, scratch)
            known_dissimilar = self._settled(candidates, scratch).filter("NOT linked")
            blocks = self._in_blocks(candidates, known_dissimilar)
            id_type = candidates.schema["doc_id"].dataType.simpleString()
            schema = f"left_id {id_type}, right_id {id_type}, jaccard double"
            return materialize(map_tiles(blocks, ["block"], self._list_pairs, schema))

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        """Return each row's document key, cluster representative (``leader``) and ``n_links``."""
        with Scratch(prepare_session(docs.sparkSession)) as scratch:
            signatures = self._signed(docs, scratch)
            texts = self._distinct_texts(signatures, scratch)
            link_counts = self._link_counts(
                self._candidates(docs, texts, scratch), scratch
            )
            roots = connected_components(
                link_counts.select("text_id", "partner").distinct(), scratch
            )
            linked = scratch.materialize(
                texts.join(
                    aggregate(link_counts, ["text_id"], links="sum(links)"),
                    "text_id",
                    "left",
                )
                .filter("copies > 1 OR links > 0")
                .join(roots.withColumnRenamed("node", "text_id"), "text_id", "left")
                .selectExpr(
                    "wording",
                    "first",
                    "coalesce(root, text_id) AS root",
                    "copies - 1 + coalesce(links, 0) AS n_links",
                )
            )
            with_leaders = lookup_join(
                linked, aggregate(linked, ["root"], leader="min(first)"), ["root"]
            )
            return materialize(
                lookup_join(signatures, with_leaders, ["wording"], "left").selectExpr(
                    "row.doc_id",
                    "row.fingerprint",
                    "coalesce(leader, row) AS leader",
                    "coalesce(n_links, 0) AS n_links",
                )
            )

    def _signed(self, docs: DataFrame, scratch: Scratch) -> DataFrame:
        """Compute each ``row``'s signature and word digest (``wording``, null for null text)."""

        def compute_signatures(texts: pa.Array) -> dict:
            shingles = hash_shingles(texts, self.shingle_words)
            digests = list(
                map(xxhash.xxh3_128_digest, np.asarray(shingles.to_binary()))
            )
            return self.forest.sign(shingles) | {
                "wording": digests,
                "size": shingles.lengths,
            }

        signature_udf = make_batched_udf(
            compute_signatures, _SIGNATURE_SCHEMA, _SIGNATURE_BATCH_BYTES
        )
        row_expr = "struct(doc_id IS NULL AS unknown, doc_id, fingerprint) AS row"
        keyed_docs = with_doc_key(docs).selectExpr(row_expr, "text")
        signatures = with_struct_fields(keyed_docs, signature_udf(sanitize_text()))
        digest_expr = "if(text IS NULL, NULL, wording) AS wording"
        return scratch.materialize(
            signatures.selectExpr("* EXCEPT (text, wording)", digest_expr)
        )

    def _distinct_texts(self, signatures: DataFrame, scratch: Scratch) -> DataFrame:
        """Deduplicate by ``wording``, materializing to keep the arbitrary ``text_id`` stable."""
        texts = aggregate(
            signatures.filter("wording IS NOT NULL"),
            ["wording", "size", "labels", "sketch"],
            first="min(row)",
            copies="count(*)",
        )
        return scratch.materialize(
            texts.withColumn("text_id", F.monotonically_increasing_id())
        )

    def _candidates(
        self, docs: DataFrame, texts: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return the texts that have an LSH candidate match, with their ``group`` and content."""
        components = connected_components(self.forest.links(texts, scratch), scratch)
        grouped = components.union(components.select("root", "root").distinct()).toDF(
            "text_id", "group"
        )
        members = scratch.materialize(
            grouped.join(texts, "text_id").select(
                "text_id", "group", "size", "copies", "first.*"
            )
        )
        prefiltered = apply_bloom_filter(
            with_doc_key(docs), members, DOC_KEY_COLUMNS
        ).withColumn("text", sanitize_text())
        matched = lookup_join(prefiltered, members, DOC_KEY_COLUMNS)
        return scratch.materialize(
            matched.select(
                "text_id", "doc_id", "group", "size", "copies", "text"
            ).distinct()
        )

    def _in_blocks(
        self, candidates: DataFrame, prunable: DataFrame | None = None
    ) -> DataFrame:
        """Assign blocks using metadata only, as text content must never be partitioned by group."""
        prunable = candidates.limit(0) if prunable is None else prunable
        flags = prunable.selectExpr("text_id", "true AS settled")
        members = (
            candidates.drop("text")
            .join(flags, "text_id", "left")
            .fillna(False, "settled")
        )
        weight_expr = f"greatest(1 / {self.block_texts}, size / {self.block_shingles})"
        return assign_blocks(members, weight_expr).join(
            candidates.select("text_id", "text"), "text_id"
        )

    def _settled(self, candidates: DataFrame, scratch: Scratch) -> DataFrame:
        """Find texts in multi-block groups whose mutual links need no pairwise comparison."""
        large_groups = self._in_blocks(candidates).filter("blocks_met > 1")
        return find_prunable_texts(
            large_groups, self.shingle_words, self.forest.threshold, scratch
        )

    def _link_counts(self, candidates: DataFrame, scratch: Scratch) -> DataFrame:
        """Return partial ``links`` counts per text, with ``partner`` edges spanning each cluster."""
        prunable = self._settled(candidates, scratch)
        blocks = self._in_blocks(candidates, prunable)
        schema = "text_id long, partner long, links long"
        computed_counts = map_tiles(blocks, ["block"], self._summarise, schema)

        clique_members = candidates.join(prunable.filter("linked"), "text_id")
        cliques = aggregate(
            clique_members, ["group"], partner="min(text_id)", total="sum(copies)"
        )
        inferred_counts = lookup_join(clique_members, cliques, ["group"]).selectExpr(
            "text_id", "partner", "total - copies AS links"
        )
        return scratch.materialize(computed_counts.union(inferred_counts))

    def _links(
        self, batch: pa.RecordBatch, tiles: Ragged
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the left and right row indices and similarities of the links each tile owns."""
        shingle_sets = build_shingle_sets(batch["text"], self.shingle_words)
        in_low = np.asarray(batch["block"]) == np.asarray(batch["low_block"])
        in_high = np.asarray(batch["block"]) == np.asarray(batch["high_block"])
        for start, end, n_low, n_high in zip(
            tiles.starts, tiles.ends, tiles.sums(in_low), tiles.sums(in_high)
        ):
            high_offset = end - start - n_high
            similarity = compute_jaccard_matrix(
                shingle_sets[start:end], slice(0, n_low), slice(high_offset, None)
            )
            left, right = np.nonzero(
                np.triu(similarity >= self.forest.threshold, 1 - high_offset)
            )
            yield start + left, start + high_offset + right, similarity[left, right]

    def _summarise(self, batch: pa.RecordBatch, tiles: Ragged) -> Batches:
        """Yield the linked row count and local component root (``partner``) per text and tile."""
        duplicate_counts = np.asarray(batch["copies"])
        text_ids = np.asarray(batch["text_id"])
        link_counts = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        by_tile = zip(tiles.starts, tiles.ends, self._links(batch, tiles))
        for start, end, (left, right, _) in by_tile:
            np.add.at(link_counts, left, duplicate_counts[right])
            np.add.at(link_counts, right, duplicate_counts[left])
            roots[start:end] = start + merge_components(
                np.arange(end - start), left - start, right - start
            )
        rows = pa.record_batch(
            {"text_id": text_ids, "partner": text_ids[roots], "links": link_counts}
        )
        yield rows.filter(link_counts > 0)

    def _list_pairs(self, batch: pa.RecordBatch, tiles: Ragged) -> Batches:
        left, right, jaccard = map(np.concatenate, zip(*self._links(batch, tiles)))
        doc_ids = batch["doc_id"]
        yield pa.record_batch(
            {
                "left_id": doc_ids.take(left),
                "right_id": doc_ids.take(right),
                "jaccard": jaccard,
            }
        )
