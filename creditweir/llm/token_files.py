"""Store a tokenized corpus in compressed binary files that support random access.

Directory layout:

- ``code.json``: the Huffman code length of each token id, and the number of tokens per block.
- ``ids/part-*.huff``: segments of whole documents, in ascending ``doc_id`` order. Each segment has
  its checkpoints as little-endian 64-bit integers, then the encoded tokens, then a CRC-32 of both.
- ``index``: one Parquet row per segment with its file location, global token offset and documents.
  It is written last, so a directory without it is incomplete.
"""

import json
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from creditweir.llm.arrays import Ragged
from creditweir.llm.files import PartFile, RangeReader
from creditweir.llm.huffman import HuffmanCode, compute_limited_code_lengths
from creditweir.llm.json_tokenizer import JsonTokenizer
from creditweir.llm.tasks import (
    Batches,
    make_batched_udf,
    to_list_array,
    prepare_session,
    iter_text_slices,
    sanitize_text,
)
from creditweir.llm.vocabularies import read_vocabulary
from creditweir.operators.grouping import aggregate
from creditweir.operators.running import RunningAggregate, with_running
from creditweir.sources.folders import Folder
from creditweir.sources.scratch import Scratch

_SEGMENT_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
    }
)
_SEGMENT_BYTES = 2**23


def write_token_files(
    docs: DataFrame,
    folder: str,
    eos_id: int,
    tokenizer_file: str = "byte_bpe_50k.json",
    max_code_bits: int = 18,
    block_size: int = 512,
    tokens_per_file: int = 2**25,
) -> None:
    """Tokenize each ``text`` in full, append ``eos_id``, and write the token ids to a new folder.

    The Huffman code is built from corpus-wide token counts. A null or empty text yields only the
    EOS token. No rows are dropped: a null ``doc_id`` sorts first, and ties are ordered by content.
    """
    spark = prepare_session(docs.sparkSession)
    target = Folder(spark, folder)
    tokenizer = JsonTokenizer(read_vocabulary(spark, tokenizer_file))
    vocab_size = max(tokenizer.vocabulary_size, eos_id + 1)
    id_type = np.min_scalar_type(vocab_size - 1)
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> pa.Array:
        ids = broadcast_tokenizer.value.encode(texts)
        ids_with_eos = np.insert(ids.values.astype(id_type), ids.ends, eos_id)
        return Ragged.from_lengths(ids_with_eos, ids.lengths + 1).to_binary()

    with Scratch(spark) as scratch:
        ids = make_batched_udf(encode, "binary")(sanitize_text()).alias("ids")
        encoded = scratch.materialize(docs.select(F.col("doc_id").cast("long"), ids))
        counts = _count_ids(encoded, vocab_size, id_type)
        code = HuffmanCode(
            compute_limited_code_lengths(counts, max_code_bits), block_size
        )
        code_metadata = {"lengths": code.lengths.tolist(), "block_size": block_size}
        target.publish("code.json", json.dumps(code_metadata).encode())

        num_files = max(
            spark.sparkContext.defaultParallelism,
            -(-int(counts.sum()) // tokens_per_file),
        )
        write_partition = partial(_write_segments, f"{target.uri()}/ids", code, id_type)
        segments = scratch.materialize(
            encoded.repartitionByRange(num_files, "doc_id", F.crc32("ids"))
            .sortWithinPartitions("doc_id", F.crc32("ids"), "ids")
            .mapInArrow(write_partition, from_arrow_schema(_SEGMENT_SCHEMA))
        )
        index = with_running(
            segments, [], ["offset"], "part", start=RunningAggregate("sum", "n_tokens")
        )
        index.write.parquet(f"{folder}/index")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode a folder into ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``token_ids``.

    ``start`` is the document's global token offset. The checksum covers its token ids as
    little-endian 32-bit integers. Pass ``with_ids=False`` to verify files without returning the ids.
    """
    ids_uri, code, index = _open_token_store(spark, folder)

    def decode_partition(batches: Batches) -> Batches:
        for segment, checkpoints, data in _load_segments(batches, ids_uri, code):
            values = code.unpack(checkpoints, data)[: segment["n_tokens"]].astype(
                "<i4", copy=False
            )
            ids = Ragged.from_lengths(values, segment["doc_tokens"])
            columns = {
                "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                "start": segment["start"] + ids.starts,
                "n_tokens": ids.lengths,
                "ids_crc32": [
                    zlib.crc32(tokens) for tokens in np.split(values, ids.starts[1:])
                ],
            }
            yield pa.record_batch(
                columns | {"token_ids": to_list_array(ids)} if with_ids else columns
            )

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    num_partitions = max(
        spark.sparkContext.defaultParallelism, index.select("file").distinct().count()
    )
    return index.repartition(num_partitions).mapInArrow(
        decode_partition, schema + ", token_ids array<int>" * with_ids
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as one row of ``start`` and ``token_ids`` per segment.

    Only blocks that overlap the range are decoded. Positions past the end of the corpus are ignored.
    """
    ids_uri, code, index = _open_token_store(spark, folder)

    def decode_partition(batches: Batches) -> Batches:
        for segment, checkpoints, data in _load_segments(batches, ids_uri, code):
            low, high = np.clip(
                np.array([start, stop]) - segment["start"], 0, segment["n_tokens"]
            )
            first_block, offset = divmod(low, code.block_size)
            decoded = code.unpack(
                checkpoints[first_block : -(-high // code.block_size)], data
            )
            ids = Ragged.from_lengths(
                decoded[offset : offset + high - low], [high - low]
            )
            yield pa.record_batch(
                {"start": [segment["start"] + low], "token_ids": to_list_array(ids)}
            )

    overlapping = index.where(
        f"greatest(start, {start}) < least(start + n_tokens, {stop})"
    )
    repartitioned = overlapping.repartition(spark.sparkContext.defaultParallelism)
    return repartitioned.drop("doc_ids", "doc_tokens").mapInArrow(
        decode_partition, "start long, token_ids array<int>"
    )


def _count_ids(encoded: DataFrame, vocab_size: int, id_type: np.dtype) -> np.ndarray:
    def count_tokens(batches: Batches) -> Batches:
        frequencies = np.zeros(vocab_size, np.int64)
        for batch in batches:
            frequencies += np.bincount(
                _unpack_token_ids(batch["ids"], id_type).values, minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(frequencies), "uses": frequencies[frequencies > 0]}
        )

    partial_counts = encoded.select("ids").mapInArrow(
        count_tokens, "id long, uses long"
    )
    totals = aggregate(partial_counts, ["id"], uses="sum(uses)").toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _unpack_token_ids(column: pa.Array, id_type: np.dtype) -> Ragged:
    data = Ragged.from_binary(column)
    return Ragged(data.values.view(id_type), data.offsets // id_type.itemsize)


def _write_segments(
    uri: str, code: HuffmanCode, id_type: np.dtype, batches: Batches
) -> Batches:
    file, segments = None, []
    for batch in batches:
        for row_slice in iter_text_slices(batch["ids"], _SEGMENT_BYTES):
            ids = _unpack_token_ids(batch["ids"][row_slice], id_type)
            checkpoints, data = code.pack(ids.values)
            content = checkpoints.astype("<i8").tobytes() + data
            file = file or PartFile(uri, ".huff")
            segments.append(
                file.append(content + _checksum(content))
                | {
                    "n_tokens": len(ids.values),
                    "doc_ids": batch["doc_id"][row_slice].to_pylist(),
                    "doc_tokens": ids.lengths,
                }
            )
    if file:
        location = {"part": TaskContext.get().partitionId(), "file": file.publish()}
        yield pa.RecordBatch.from_pylist(
            [location | segment for segment in segments], _SEGMENT_SCHEMA
        )


def _open_token_store(
    spark: SparkSession, folder: str
) -> tuple[str, HuffmanCode, DataFrame]:
    source = Folder(prepare_session(spark), folder)
    code = HuffmanCode(**json.loads(source.read("code.json")))
    return f"{source.uri()}/ids", code, spark.read.parquet(f"{folder}/index")


def _load_segments(
    index_batches: Batches, uri: str, code: HuffmanCode
) -> Iterator[tuple[dict, np.ndarray, bytes]]:
    """Verify each segment's checksum and yield its index row, checkpoints and encoded tokens."""
    with RangeReader(uri) as reader:
        for batch in index_batches:
            for segment in batch.to_pylist():
                raw = reader.read(segment["file"], segment["offset"], segment["length"])
                content = raw[:-4]
                if _checksum(content) != raw[-4:]:
                    raise OSError(
                        f"{segment['file']} is damaged after byte {segment['offset']}"
                    )
                num_blocks = -(-segment["n_tokens"] // code.block_size)
                yield segment, np.frombuffer(content, "<i8", num_blocks), content[
                    8 * num_blocks :
                ]


def _checksum(content: bytes) -> bytes:
    return zlib.crc32(content).to_bytes(4, "little")
