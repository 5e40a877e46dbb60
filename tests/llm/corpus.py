"""Small test corpora and helpers. All texts are synthetic."""

import os
import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "word",
    "Same text, twice.",
    "Same text, twice.",
    "it's  they'll\t\tWE'RE   x \n y\r\n\r\nz  ",
    "naïve İstanbul ǅ STRASSE ß \u00a0 a\u00a0 b \u2003 c\u3000 \u0085 d \x1c e",
    "汉字没有空格。😀😀 👩\u200d👩\u200d👧 e\u0301",
    "nul\x00byte <|endoftext|> 12,345.67 ...!!! \x0b\x0c",
]


def make_documents_df(spark, texts, ids=None, num_partitions=3, **extra_columns):
    """Build a DataFrame of ``doc_id``, ``text`` and any extra columns. IDs default to 0, 1, ..."""
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    } | extra_columns
    return spark.createDataFrame(pa.table(columns)).coalesce(num_partitions)


def make_benchmark_df(spark, texts, ids=None):
    return make_documents_df(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def collect_sorted(df):
    """Collect the rows in ascending ``doc_id`` order, nulls first."""
    return sorted(
        collect_rows(df),
        key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0),
    )


def generate_random_words(seed, count, vocabulary=100_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def read_sample_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_corpus_sql(data_dir, sql):
    """Run a DuckDB query on the documents and benchmark tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
