"""Corpus preprocessing pipeline: filter, clean, deduplicate, decontaminate and tokenize documents.

Each stage consumes the full output of the previous stage. All stages except the last preserve
their input columns, including any extra ones. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditweir.llm.byte_bpe import encode_texts
from creditweir.llm.decontamination import drop_contaminated
from creditweir.llm.fertility import drop_low_quality
from creditweir.llm.inputs import read_corpus_table, read_documents
from creditweir.llm.jaccard_join import JaccardJoin
from creditweir.llm.line_dedup import drop_common_lines
from creditweir.sources.scratch import Scratch, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute ``n_chars`` if present.

    No rows are dropped. Text with all its lines removed becomes empty, and null text stays null.
    """
    cleaned = drop_common_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the least ``doc_id`` of each group of near duplicates, and a repeated row once.

    Texts without words form one group. Null texts all stay.
    """
    return JaccardJoin().one_per_class(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their content in the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode text as ``token_ids`` and flag whether it round-trips, treating null as empty."""
    return encode_texts(docs, verify=True).select(
        "doc_id", "n_tokens", "token_ids", "lossless"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_common_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory, so losing an executor
    recomputes at most part of one stage. Only the final output is retained.
    """
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
