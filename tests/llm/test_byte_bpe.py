import base64
import hashlib

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from creditweir.llm import queries
from creditweir.llm.arrays import Ragged
from creditweir.llm.byte_bpe import (
    MULTILINGUAL_RANKS,
    SPLIT_PATTERN,
    ByteBpe,
    decode_ids,
    encode_texts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    read_sample_rows,
    get_tokenizer_path,
)
from tests.support import index_by_key, collect_rows


@pytest.fixture(scope="module")
def plain():
    lines = map(
        bytes.split, get_tokenizer_path(MULTILINGUAL_RANKS).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def in_tiny_chunks():
    return ByteBpe(get_tokenizer_path(MULTILINGUAL_RANKS).read_bytes(), chunk_chars=2)


@settings(deadline=None, max_examples=500)
@given(st.text("as'l1² .$\n\t\x1cé\u0301\u0085\u00a0—汉。", max_size=40))
def test_chunking_preserves_token_ids(plain, in_tiny_chunks, text):
    assert in_tiny_chunks.encode(text) == plain.encode_ordinary(text)


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, plain):
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(EDGE_CASE_TEXTS[1:]) * 2000,
        "ab" * 100_000,
        " " * 100_000 + "x",
    ]
    docs_df = make_documents_df(spark, texts, token_ids=texts, decoded=texts)
    for text, row in zip(
        texts, collect_sorted(decode_ids(encode_texts(docs_df))), strict=True
    ):
        assert row["token_ids"] == plain.encode_ordinary(text or "")
        assert (row["n_tokens"], row["decoded"]) == (
            len(row["token_ids"]),
            (text or "").encode(),
        )


def test_encodes_whitespace_run_too_long_for_tiktoken(in_tiny_chunks):
    text = "a" + " " * 1_200_000 + "b"
    decoded = in_tiny_chunks.decode(Ragged.from_lists([in_tiny_chunks.encode(text)]))
    assert decoded.values.tobytes() == text.encode()


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(spark, plain, in_tiny_chunks):
    lead_byte_id = plain.encode_single_token(b"\xc3")
    tokens_df = spark.createDataFrame(
        [([lead_byte_id],), ([],), (None,)], "token_ids array<int>"
    )
    assert [row["decoded"] for row in collect_rows(decode_ids(tokens_df))] == [
        b"\xc3",
        b"",
        b"",
    ]
    with pytest.raises(ValueError):
        in_tiny_chunks.decode(Ragged.from_lists([[plain.n_vocab]]))


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    docs_df = make_documents_df(spark, ["same"] * 2, [None] * 2)
    first, second = collect_rows(encode_texts(docs_df))
    assert first == second
    assert decode_ids(encode_texts(docs_df.limit(0))).count() == 0


def test_report_hashes_token_ids_and_decoded_bytes(spark, plain, sample_dir):
    report = index_by_key(queries.byte_bpe_round_trip(spark, sample_dir), "doc_id")
    for doc in read_sample_rows(sample_dir, "documents"):
        token_ids = plain.encode_ordinary(doc["text"])
        contents = (",".join(map(str, token_ids)), doc["text"])
        digests = [hashlib.sha256(content.encode()).hexdigest() for content in contents]
        assert list(report[doc["doc_id"]].values())[1:] == [len(token_ids), *digests]
