import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from creditweir.llm import queries
from creditweir.llm.huffman import HuffmanCode, compute_limited_code_lengths
from creditweir.llm.json_tokenizer import JsonTokenizer
from creditweir.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_random_words,
    read_sample_rows,
    get_tokenizer_path,
)
from tests.support import collect_rows

EOS_TOKEN_ID = 2


def load_reference_encoder(name):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return load_reference_encoder("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def by_pieces():
    return JsonTokenizer(get_tokenizer_path("byte_bpe_50k.json").read_bytes())


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=8), st.integers(3, 5))
def test_length_limited_code_is_optimal(counts, max_length):
    counts = np.sort(counts)[::-1]
    candidates = itertools.combinations_with_replacement(
        range(1, max_length + 1), len(counts)
    )
    min_bits = min(
        counts @ lengths for lengths in candidates if sum(0.5**n for n in lengths) <= 1
    )
    lengths = compute_limited_code_lengths(counts, max_length)
    assert (
        lengths.max() <= max_length
        and (0.5**lengths).sum() == 1
        and counts @ lengths == min_bits
    )


def test_codes_are_canonical_and_infeasible_length_limit_raises():
    checkpoints, data = HuffmanCode([2, 1, 0, 3, 3], block_size=2).pack(
        np.array([0, 1, 3, 4])
    )
    assert f"{int.from_bytes(data[:2], 'big'):016b}".startswith("10" "0" "110" "111")
    assert checkpoints.tolist() == [0, 3]
    with pytest.raises(ValueError):
        compute_limited_code_lengths(np.ones(9, int), 3)


@settings(deadline=None)
@given(st.lists(st.integers(0, 39), min_size=1), st.integers(1, 9), st.booleans())
def test_blocks_decode_independently(symbols, block_size, is_skewed):
    counts = 2 ** np.arange(40) if is_skewed else np.bincount(symbols)
    code = HuffmanCode(compute_limited_code_lengths(counts, 18), block_size)
    checkpoints, data = code.pack(np.array(symbols))
    decoded = np.concatenate(
        [code.unpack(np.array([bit_offset]), data) for bit_offset in checkpoints]
    )
    assert decoded[: len(symbols)].tolist() == symbols
    assert code.unpack(checkpoints, data)[: len(symbols)].tolist() == symbols


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("as'l1 .\n\t\x1cé\u00a0\u2003—汉", max_size=20), min_size=1, max_size=5
    )
)
def test_splitting_texts_preserves_token_ids(encode, by_pieces, texts):
    ids = by_pieces.encode(pa.array(texts))
    ids_per_text = np.split(ids.values, ids.starts[1:])
    assert [token_ids.tolist() for token_ids in ids_per_text] == list(
        map(encode, texts)
    )


def test_other_tokenizer_types_encode_unsplit_texts():
    name = "word_bpe_49k.json"
    text = EDGE_CASE_TEXTS[7]
    ids = JsonTokenizer(get_tokenizer_path(name).read_bytes()).encode(pa.array([text]))
    assert ids.values.tolist() == load_reference_encoder(name)(text)


def test_edge_case_rows_round_trip_in_order_and_support_range_reads(
    spark, encode, tmp_path
):
    texts = [
        "no id",
        *EDGE_CASE_TEXTS,
        " ".join(generate_random_words(0, 100_000)),
        "again",
        "again",
    ]
    doc_ids = [None, *range(-3, len(texts) - 6), 99, 99]
    output_dir = str(tmp_path / "token files")
    docs_df = make_documents_df(
        spark, texts[::-1], doc_ids[::-1], start=["own"] * len(doc_ids)
    )
    write_token_files(
        docs_df.withColumn("ids", docs_df.start),
        output_dir,
        EOS_TOKEN_ID,
        block_size=16,
    )

    rows = collect_rows(read_token_files(spark, output_dir).orderBy("start"))
    expected = [[*encode(text), EOS_TOKEN_ID] for text in texts]
    assert [(row["doc_id"], row["token_ids"]) for row in rows] == list(
        zip(doc_ids, expected)
    )
    assert [row["start"] for row in rows] == [
        0,
        *itertools.accumulate(map(len, expected[:-1])),
    ]
    all_tokens = list(itertools.chain(*expected))
    for start, stop in ((5, 1234), (len(all_tokens) - 3, len(all_tokens) + 50), (7, 7)):
        chunks = collect_rows(
            read_token_range(spark, output_dir, start, stop).orderBy("start")
        )
        assert [
            token for chunk in chunks for token in chunk["token_ids"]
        ] == all_tokens[start:stop]

    largest_file = max(
        tmp_path.glob("*/ids/*.huff"), key=lambda file: file.stat().st_size
    )
    assert largest_file.stat().st_size < 2 * len(all_tokens)
    # Simulate file corruption.
    largest_file.write_bytes(largest_file.read_bytes()[::-1])
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, output_dir).collect()


def test_empty_input_writes_empty_output_that_cannot_be_overwritten(spark, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path), EOS_TOKEN_ID)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, ["text"]), str(tmp_path), EOS_TOKEN_ID
        )


def test_sample_documents_round_trip(spark, encode, sample_dir):
    rows = collect_sorted(queries.huffman_token_files(spark, sample_dir))
    start = 0
    docs = sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    for doc, row in zip(docs, rows, strict=True):
        ids = np.array([*encode(doc["text"]), EOS_TOKEN_ID], "<u4")
        assert list(row.values()) == [doc["doc_id"], start, len(ids), zlib.crc32(ids)]
        start += len(ids)
