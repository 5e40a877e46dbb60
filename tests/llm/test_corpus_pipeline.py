import random

import pytest

import corpus_pipeline
from tests.llm.corpus import make_benchmark_df, make_documents_df, collect_sorted

WORDS = """time year people way day man thing woman life child world school state family student
group country problem hand part place case week company system program question work government
number night point home water room mother area money story fact month lot right study book eye job
word business issue side kind head house service friend father power hour game line end member law
car city community name president team minute idea kid body information back parent face level
office door health person art war history party result change morning reason research""".split()
FOOTER = "All rights reserved"


def generate_text(seed, num_words=120):
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


def write_input_tables(spark, data_dir, docs_df):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_benchmark_df(spark, [generate_text(99, 30), None]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def docs(spark):
    text_by_id = {
        doc_id: f"{generate_text(doc_id)}\n{FOOTER}" for doc_id in range(10)
    } | {
        None: generate_text(50),
        10: None,
        11: "spam and more spam " * 20,
        12: f"{generate_text(3)} indeed",
        13: f"{generate_text(13)} {generate_text(99, 30)}",
        14: generate_text(14, 100_000),
    }
    ids = [*text_by_id, 5]
    texts = [*text_by_id.values(), text_by_id[5]]
    extra_columns = dict.fromkeys(
        ["n_chars", "kept", "row", "doc", "token_ids"], [0] * len(ids)
    )
    return make_documents_df(
        spark, texts, ids, lang=["en"] + [None] * (len(ids) - 1), **extra_columns
    )


def test_each_stage_cleans_documents_and_preserves_schema(spark, docs, tmp_path):
    data_dir, df, ids_by_stage = write_input_tables(spark, tmp_path, docs), docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, df, data_dir).write.parquet(f"{data_dir}/{name}")
        df = spark.read.parquet(f"{data_dir}/{name}")
        assert df.dtypes == docs.dtypes
        ids_by_stage[name] = [row["doc_id"] for row in collect_sorted(df)]
    ids_with_duplicate = [None, *range(6), *range(5, 10), 12, 13, 14]
    assert ids_by_stage == {
        "quality_rules": ids_with_duplicate,
        "line_dedup": ids_with_duplicate,
        "near_duplicates": [None, *range(10), 13, 14],
        "decontamination": [None, *range(10), 14],
    }
    first_doc = collect_sorted(df)[1]
    assert (first_doc["text"], first_doc["n_chars"], first_doc["kept"]) == (
        generate_text(0),
        len(generate_text(0)),
        0,
    )


def test_end_to_end_run_produces_lossless_token_ids(spark, docs, tmp_path):
    rows = collect_sorted(
        corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, docs))
    )
    assert [row["doc_id"] for row in rows] == [None, *range(10), 14]
    assert all(
        row["lossless"] and row["n_tokens"] == len(row["token_ids"]) > 0 for row in rows
    )


def test_handles_empty_input(spark, docs, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, docs.limit(0))
        ).count()
        == 0
    )
