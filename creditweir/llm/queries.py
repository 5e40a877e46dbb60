"""Entry points that apply each operator to a full table and return one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditweir.llm.byte_bpe import decode_ids, encode_texts
from creditweir.llm.decontamination import find_contamination
from creditweir.llm.fertility import evaluate_quality
from creditweir.llm.inputs import read_corpus_table, read_documents
from creditweir.llm.jaccard_join import JaccardJoin
from creditweir.llm.language_id import identify_language, train_language_models
from creditweir.llm.line_dedup import dedup_lines
from creditweir.llm.personal_data import find_personal_data
from creditweir.llm.token_files import read_token_files, write_token_files
from creditweir.llm.toxicity import score_toxicity, train_toxicity_model
from creditweir.llm.web_archive import fetch_pages, write_archive
from creditweir.sources.scratch import resolve_output_folder

_END_OF_DOCUMENT_ID = 2
_BASIC_PII_TYPES = ("email", "ip", "card", "phone")


def fertility_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts, tokeniser fertility and the quality filter result for each document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fertility_cols = [
        "piece_chars_per_token",
        "bpe_chars_per_token",
        "byte_fallback_share",
    ]
    return evaluate_quality(docs).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "reason",
        "script",
        *fertility_cols,
        "token_entropy",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with compression models trained without the holdout set."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _is_holdout())
    models = train_language_models(docs.filter("NOT held_out"))
    return identify_language(docs, models).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the basic PII types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(items, ",")

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASIC_PII_TYPES
        ),
        F.sha2(format_spans(filter_spans(*_BASIC_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def huffman_token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token ids to compressed files and read back each document's location and checksum."""
    output_path = f"{resolve_output_folder(spark, output_dir)}/tokens"
    write_token_files(read_documents(spark, data_dir), output_path, _END_OF_DOCUMENT_ID)
    return read_token_files(spark, output_path, with_ids=False)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout set."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _is_holdout())
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_holdout())
    scored_docs = score_toxicity(docs, train_toxicity_model(docs, train_labels))
    return scored_docs.select("doc_id", "held_out", "score", "predicted")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to an indexed web archive and read each one back by URL."""
    pages = read_corpus_table(spark, data_dir, "pages")
    output_path = f"{resolve_output_folder(spark, output_dir)}/archive"
    write_archive(pages, output_path)
    payload_size = F.length("payload").cast("long").alias("payload_bytes")
    return fetch_pages(pages, output_path).select(
        "page_id", payload_size, "payload_digest", "record_type", "refers_to"
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove common lines and return each document's line counts and remaining-text digest."""
    return dedup_lines(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's verbatim benchmark overlap and a digest of the matching item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return JaccardJoin().classes(read_documents(spark, data_dir))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    return decode_ids(encode_texts(read_documents(spark, data_dir))).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_holdout() -> Column:
    """Return a predicate selecting a deterministic 25% holdout set for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
