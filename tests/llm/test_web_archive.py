import base64
import gzip
import hashlib
import re
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from creditweir.llm import queries
from creditweir.llm.capture_index import build_url_key
from creditweir.llm.web_archive import fetch_pages, write_archive
from tests.llm.corpus import read_sample_rows
from tests.support import index_by_key, collect_rows

FETCH_TIME = datetime(2025, 3, 4, 5, 6, 7, tzinfo=timezone.utc)
PAGES = [
    (5, "https://example.org/b", "<p>same</p>"),
    (3, "https://blog.example.org/a", "<p>same</p>"),
    (None, "https://example.org:8080/c", "<p>same</p>"),
    (1, None, None),
    (2, "", ""),
    (6, "https://example.org/b/deep", "é\r\n\r\nWARC/1.1\r\n\r\n"),
    (7, "https://examples.org/x y\r\nWARC-Type: revisit\u2028ü", "long " * 1_000_000),
    *[(100 + i, "http://busy.example.net/", f"version {i}") for i in range(40)],
]


def make_pages_df(spark, rows):
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(3)
    return pages_df.withColumns(
        dict.fromkeys(["payload", "content", "first"], F.lit("own"))
    )


def make_urls_df(spark, *urls):
    return spark.createDataFrame([(url,) for url in urls], "url string").coalesce(1)


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf_key, "false")
    try:
        pages_df = make_pages_df(spark, PAGES)
        write_archive(
            pages_df,
            str(archive_dir),
            FETCH_TIME,
            bytes_per_file=4000,
            lines_per_block=3,
        )
    finally:
        spark.conf.unset(coalesce_conf_key)
    return archive_dir


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    expected_keys = {
        "https://WWW.Example.org": "org,example)/",
        "http://me:x@a.example.org:80/P?b=2&a=1#top": "org,example,a)/p?a=1&b=2",
        "https://example.org:80/a b": "org,example:80)/a%20b",
        "example.org./?": "org,example)/",
    }
    rows = collect_rows(
        make_urls_df(spark, *expected_keys).withColumn(
            "key", build_url_key(F.col("url"))
        )
    )
    assert {row["url"]: row["key"] for row in rows} == expected_keys


def test_pages_round_trip_with_deduplicated_payloads(spark, archive):
    rows = index_by_key(
        fetch_pages(make_pages_df(spark, PAGES), str(archive)), "page_id"
    )
    assert len(rows) == len(PAGES)
    for page_id, _, html in PAGES:
        refers_to = {5: 3, None: 3, 2: 1}.get(page_id)
        expected = {
            "record_type": "revisit" if refers_to else "response",
            "refers_to": refers_to,
            "payload": (html or "").encode(),
            "payload_digest": digest(html),
            "captured_at": FETCH_TIME,
        }
        assert expected.items() <= rows[page_id].items()


def test_archive_files_are_valid_warc(archive):
    headers = []
    for file in archive.glob("warc/*"):
        remaining = gzip.decompress(file.read_bytes())
        assert remaining.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        while remaining:
            raw_header, remaining = remaining.split(b"\r\n\r\n", 1)
            headers.append(dict(re.findall(rb"\r\n([\w-]+): ([^\r]*)", raw_header)))
            length = int(headers[-1][b"Content-Length"])
            assert remaining[length : length + 4] == b"\r\n\r\n"
            remaining = remaining[length + 4 :]
    types_by_id = {
        header[b"WARC-Record-ID"]: header[b"WARC-Type"] for header in headers
    }
    referenced_types = [
        types_by_id[header[b"WARC-Refers-To"]]
        for header in headers
        if b"WARC-Profile" in header
    ]
    assert len(types_by_id) == len(headers) and referenced_types == [b"response"] * 3


def test_index_is_sorted_across_shards_and_block_index_is_sparse(archive):
    shards = [
        gzip.decompress(file.read_bytes())
        for file in sorted(archive.glob("index/*.gz"))
    ]
    lines = b"".join(shards).splitlines()
    assert len(lines) == len(PAGES) and lines == sorted(lines)
    assert sum(b"busy" in shard for shard in shards) > 1
    entry_count = sum(
        file.read_text().count("\n") for file in archive.glob("index/*.idx")
    )
    assert entry_count < len(lines) / 2


@pytest.mark.parametrize(
    "match, urls, page_ids",
    [
        (
            "exact",
            ["http://www.example.org/b#x", "https://example.org/b", "zzz.zz", "a.aa"],
            {5},
        ),
        ("prefix", ["example.org/b", "example.org/b/d"], {5, 6}),
        ("domain", ["https://example.org/anything"], {3, 5, 6, None}),
    ],
)
def test_fetches_pages_by_exact_prefix_or_domain_match(
    spark, archive, match, urls, page_ids
):
    fetched_df = fetch_pages(make_urls_df(spark, *urls), str(archive), match)
    assert set(index_by_key(fetched_df, "page_id")) == page_ids


def test_small_payloads_and_duplicate_rows_are_stored_as_responses(spark, tmp_path):
    rows = [
        (1, "a", "abc"),
        (2, "b", "abc"),
        (3, "c", "abcd"),
        (3, "c", "abcd"),
        (3, "d", "abcd"),
    ]
    pages_df = make_pages_df(spark, rows)
    write_archive(pages_df, str(tmp_path), min_revisit_bytes=4)
    fetched = collect_rows(fetch_pages(pages_df, str(tmp_path)).orderBy("url"))
    assert [row["record_type"] for row in fetched] == ["response"] * 4 + ["revisit"]


def test_small_revisits_respect_records_per_file_and_round_trip(spark, tmp_path):
    pages_df = make_pages_df(
        spark, [(n, f"example.org/{n}", "same") for n in range(100)]
    )
    write_archive(pages_df, str(tmp_path), records_per_file=7)
    file_contents = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("warc/*")
    ]
    assert max(content.count(b"\nWARC-Target-URI") for content in file_contents) == 7
    fetched = index_by_key(fetch_pages(pages_df, str(tmp_path)), "page_id")
    assert [fetched[n]["refers_to"] for n in range(100)] == [None] + [0] * 99


def test_empty_archive_returns_no_pages_and_cannot_be_overwritten(spark, tmp_path):
    write_archive(make_pages_df(spark, []), str(tmp_path))
    assert fetch_pages(make_urls_df(spark, "example.org"), str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_archive(make_pages_df(spark, PAGES), str(tmp_path))


def test_sample_pages_round_trip(spark, sample_dir):
    rows = index_by_key(queries.archived_pages(spark, sample_dir), "page_id")
    for page in read_sample_rows(sample_dir, "pages"):
        row = rows.pop(page["page_id"])
        assert row["payload_bytes"] == len(page["html"].encode())
        assert row["payload_digest"] == digest(page["html"])
    assert not rows
