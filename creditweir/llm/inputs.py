"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from creditweir.session import configure
from creditweir.sources.inputs import repartition_if_few_row_groups


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows and columns of ``<name>.parquet``, which may be a file or a directory."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning across cores if it is a single small file."""
    return repartition_if_few_row_groups(
        read_corpus_table(spark, data_dir, "documents"), data_dir, "documents"
    )
