"""Run Python code over texts on the executors, in Arrow batches of bounded size."""

import io
import sys
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from importlib import resources
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from creditweir.llm.arrays import Ragged, iter_bounded_slices, group_sorted_keys
from creditweir.session import configure
from creditweir.sources.folders import Folder
from creditweir.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 4 * 2**20

_PACKAGE = __package__.partition(".")[0]
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_upload_lock = threading.Lock()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Configure the session and ship the package to its executors if not already added."""
    # Spark ends a batch only after it exceeds the limit, so leave headroom to avoid tiny slices.
    max_bytes = spark.conf.get(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES * 9 // 10))
    configure(spark).conf.set(_BATCH_BYTES_CONFIG_KEY, max_bytes)
    zip_name = f"{_PACKAGE}.zip"
    with _upload_lock:
        if not any(
            path.endswith(f"/{zip_name}") for path in spark.sparkContext.listFiles
        ):
            folder = Folder(spark, new_scratch_path(spark, "library"))
            folder.publish(zip_name, _zip_library())
            spark.sparkContext.addPyFile(f"{folder.path}/{zip_name}")
    return spark


def sanitize_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def make_batched_udf(
    func: Callable[[pa.Array], Any], return_type: str, batch_bytes: int = BATCH_BYTES
) -> Callable[[Column], Column]:
    """Wrap a function that processes a batch of texts as an Arrow UDF.

    ``func`` receives at most ``batch_bytes`` of text, or a single oversized text. It must return an
    array of the SQL type ``return_type`` or, for a struct, a mapping of field names to arrays.
    """
    sql_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(sql_type)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            _coalesce_batches(batches, batch_bytes)
            if batch_bytes > BATCH_BYTES
            else batches
        ):
            for chunk in iter_text_slices(texts, batch_bytes):
                yield to_arrow_array(func(texts[chunk]), arrow_type)

    return F.arrow_udf(evaluate, sql_type)


def iter_text_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices holding at most ``max_bytes`` of text or a single oversized text."""
    return iter_bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def to_arrow_array(result: Any, arrow_type: pa.DataType) -> pa.Array:
    """Convert ``result`` to an Arrow array of the given type. Mappings become struct arrays."""
    if isinstance(result, Mapping):
        fields = [
            to_arrow_array(result[field.name], field.type) for field in arrow_type
        ]
        return pa.StructArray.from_arrays(fields, fields=list(arrow_type))
    return pa.array(result, arrow_type)


def to_list_array(rows: Ragged, values: pa.Array | None = None) -> pa.Array:
    """Convert rows to an Arrow list array, optionally using ``values`` with the same offsets."""
    return pa.ListArray.from_arrays(
        rows.offsets, rows.values if values is None else values
    )


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield each row of the batches as a dict."""
    for batch in batches:
        yield from batch.to_pylist()


def batch_rows(rows: Iterable[dict], schema: pa.Schema | None = None) -> Batches:
    """Buffer rows into record batches of bounded size."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(map(sys.getsizeof, row.values()))
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Rebatch input sorted by integer keys so that no group is split across batches.

    Yields each batch with its group boundaries. Groups must be of bounded size.
    """

    def with_groups(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, Ragged]:
        return batch, group_sorted_keys(*(np.asarray(batch[key]) for key in keys))

    carryover = []
    for batch in filter(len, batches):
        batch, groups = with_groups(pa.concat_batches([*carryover, batch]))
        if last_group_start := groups.starts[-1]:
            yield with_groups(batch[:last_group_start])
        carryover = [batch[last_group_start:]]
    yield from map(with_groups, carryover)


def _coalesce_batches(
    batches: Iterator[pa.Array], max_bytes: int
) -> Iterator[pa.Array]:
    """Concatenate consecutive batches while their combined size fits within ``max_bytes``."""
    buffer, buffered_bytes = [], 0
    for texts in batches:
        if buffer and buffered_bytes + texts.nbytes > max_bytes:
            yield pa.concat_arrays(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(texts)
        buffered_bytes += texts.nbytes
    if buffer:
        yield pa.concat_arrays(buffer)


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    folders = [(_PACKAGE, resources.files(_PACKAGE))]
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        while folders:
            path, folder = folders.pop()
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{path}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
    return buffer.getvalue()
