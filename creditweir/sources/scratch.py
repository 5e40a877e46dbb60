"""Intermediate results materialized to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from creditweir.session import is_local
from creditweir.sources.folders import NO_CHECKSUM_FILES, Folder

_STEP = "step"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path below ``spark.checkpoint.dir``."""
    shared_folder = _shared_folder(spark)
    return f"{shared_folder.path}/{shared_folder.new_name(prefix)}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return the job's output folder: ``output_dir`` if given, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to Parquet and read it back, truncating its lineage.

    The files remain until ``release_intermediates``, as the caller's result may still read them.
    Use ``Scratch`` for short-lived results.
    """
    spark = rows.sparkSession
    return _write_and_read(spark, rows, new_scratch_path(spark, _STEP))


def release_intermediates(spark: SparkSession) -> None:
    """Delete this run's ``materialize`` output. Call only once no result depends on it."""
    shared_folder = _shared_folder(spark)
    for name in shared_folder.names(f"{_STEP}-*"):
        shared_folder.remove_own(name)


class Scratch:
    """Context manager for a temporary folder of intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._shared = _shared_folder(spark)
        self._name = self._shared.new_name("scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info) -> None:
        self._shared.remove_own(self._name)

    def new_path(self) -> str:
        """Return a unique path that is deleted when the context exits."""
        return f"{self._shared.path}/{self._name}/{uuid.uuid4().hex}"

    def materialize(
        self, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Eagerly materialize a DataFrame; the result is valid until the context exits."""
        return _write_and_read(self._spark, rows, self.new_path(), partition_by)


def _write_and_read(
    spark: SparkSession, rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    writer = rows.write.options(**NO_CHECKSUM_FILES)
    writer.parquet(path, partitionBy=partition_by, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> Folder:
    return Folder(spark, _shared_root(spark).rstrip("/"))


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="creditweir-"))
    return sc.getCheckpointDir()
