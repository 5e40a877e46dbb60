"""A two-level index that maps URLs to the locations of their captures in web archives.

The lower level has one line per capture, ``key timestamp json`` (CDXJ), globally sorted and stored
in gzip blocks. The upper level is a sparse directory with the first key, last key and byte range of
each block. Both levels are sharded, with one shard per sort task. A lookup binary-searches the
directory, reads only the matching blocks, and binary-searches those.
"""

import gzip
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import islice
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditweir.llm.files import PartFile, RangeReader
from creditweir.llm.tasks import Batches, batch_rows, prepare_session, iter_rows
from creditweir.sources.folders import Folder

MatchType = Literal["exact", "prefix", "domain"]

PLACEHOLDER_URL = "about:blank"

# Captures the scheme, host, port, path and query of a URL; userinfo and fragment are skipped.
_URL_PATTERN = (
    r"^(?:([a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
)


def clean_url(url: Column) -> Column:
    """Sanitise a URL for a header or index line: strip control characters and escape spaces."""
    stripped = F.trim(
        F.regexp_replace(F.make_valid_utf8(url.cast("string")), r"\p{Cntrl}", "")
    )
    return F.coalesce(
        F.nullif(F.regexp_replace(stripped, " ", "%20"), F.lit("")),
        F.lit(PLACEHOLDER_URL),
    )


def build_url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts pages by site, like ``org,example,blog)/post?a=1&b=2``.

    The key ignores scheme, userinfo, a leading ``www``, a default port, the fragment, case and
    query parameter order.
    """
    scheme, host, port, path, query = _parse_url(url)
    is_default_port = (port == ":") | (
        port == F.when(scheme == "https", ":443").otherwise(":80")
    )
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat_ws(
        "",
        _reverse_host(host),
        F.when(~is_default_port, port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query != "", F.concat(F.lit("?"), sorted_query)),
    )


def write_capture_index(
    captures: DataFrame, folder: str, lines_per_block: int = 1000
) -> None:
    """Index rows that have a ``url`` and a 14-digit ``timestamp``, storing all columns.

    The full line is the sort key, so the captures of a hot URL are spread over several shards.
    """
    uri = Folder(prepare_session(captures.sparkSession), folder).uri()
    fields = F.to_json(F.struct(*captures.drop("timestamp").columns))
    line = F.concat_ws(" ", build_url_key(F.col("url")), "timestamp", fields).alias(
        "line"
    )
    lines = (
        captures.select(line).repartitionByRange("line").sortWithinPartitions("line")
    )
    shards = lines.mapInArrow(
        partial(_write_shard, uri, lines_per_block),
        "first_key string, last_key string, blocks string, directory string",
    )
    shards.write.parquet(f"{folder}/shards")


def search_index(urls: DataFrame, folder: str, match: MatchType = "exact") -> DataFrame:
    """Return ``url_key``, ``timestamp`` and JSON ``fields`` for captures matching any ``url``.

    ``exact`` matches equal keys, ``prefix`` matches by key prefix, and ``domain`` matches the host
    and all its subdomains. Each capture is returned once, even if several URLs match it.
    """
    spark = prepare_session(urls.sparkSession)
    uri = Folder(spark, folder).uri()
    # Safe to collect: one row per writer task, which is less than Spark's own per-task metadata.
    shards = spark.read.parquet(f"{folder}/shards").collect()
    broadcast_shards = spark.sparkContext.broadcast(sorted(map(tuple, shards)))
    prefixes = urls.select(
        F.explode(_build_search_prefixes(F.col("url"), match)).alias("prefix")
    ).distinct()
    # Sort by prefix so each task only reads the directories of a few adjacent shards.
    candidate_blocks = prefixes.orderBy("prefix").mapInArrow(
        lambda batches: batch_rows(_find_blocks(uri, broadcast_shards.value, batches)),
        "file string, offset long, length long, prefix string",
    )
    lines = (
        candidate_blocks.hint("rebalance", "file", "offset")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(
            lambda batches: batch_rows(_find_lines(uri, batches)), "line string"
        )
    )
    parts = F.split("line", " ", 3)
    return (lines if match == "exact" else lines.distinct()).select(
        parts[0].alias("url_key"), parts[1].alias("timestamp"), parts[2].alias("fields")
    )


def _parse_url(url: Column) -> list[Column]:
    return [
        F.regexp_extract(F.lower(clean_url(url)), _URL_PATTERN, group)
        for group in range(1, 6)
    ]


def _reverse_host(host: Column) -> Column:
    labels = F.split(F.regexp_replace(host, r"^www[0-9]*\.|\.$", ""), r"\.")
    return F.array_join(F.reverse(labels), ",")


def _build_search_prefixes(url: Column, match: MatchType) -> Column:
    """Build the array of prefixes that matching index lines start with."""
    base_key, suffixes = {
        "exact": (build_url_key(url), [" "]),
        "prefix": (build_url_key(url), [""]),
        "domain": (_reverse_host(_parse_url(url)[1]), [")", ",", ":"]),
    }[match]
    return F.array(*(F.concat(base_key, F.lit(suffix)) for suffix in suffixes))


def _write_shard(uri: str, lines_per_block: int, batches: Batches) -> Batches:
    lines = (row["line"] for row in iter_rows(batches))
    block_file, entries = None, []
    while block := list(islice(lines, lines_per_block)):
        block_file = block_file or PartFile(uri, ".cdxj.gz")
        location = block_file.append(
            gzip.compress("\n".join([*block, ""]).encode(), 6, mtime=0)
        )
        first_key, last_key = (
            line[: line.index(" ") + 1] for line in (block[0], block[-1])
        )
        entries.append(
            (first_key, last_key, str(location["offset"]), str(location["length"]))
        )
    if block_file:
        directory = PartFile(uri, ".idx")
        directory.append("".join("\t".join(entry) + "\n" for entry in entries).encode())
        key_range = {"first_key": entries[0][0], "last_key": entries[-1][1]}
        files = {"blocks": block_file.publish(), "directory": directory.publish()}
        yield pa.RecordBatch.from_pylist([key_range | files])


def _find_blocks(uri: str, shards: Sequence[tuple], batches: Batches) -> Iterator[dict]:
    with RangeReader(uri) as reader:

        @lru_cache(4)
        def read_directory(name: str) -> list[list[str]]:
            return [line.split("\t") for line in _decode_lines(reader.read(name))]

        for row in iter_rows(batches):
            for _, _, file, name in _find_overlapping_entries(shards, row["prefix"]):
                for _, _, offset, length in _find_overlapping_entries(
                    read_directory(name), row["prefix"]
                ):
                    yield {
                        "file": file,
                        "offset": int(offset),
                        "length": int(length),
                    } | row


def _find_lines(uri: str, batches: Batches) -> Iterator[dict]:
    with RangeReader(uri) as reader:

        @lru_cache(1)
        def read_block(*location) -> list[tuple[str, str]]:
            return [
                (line, line)
                for line in _decode_lines(gzip.decompress(reader.read(*location)))
            ]

        for row in iter_rows(batches):
            lines = read_block(row["file"], row["offset"], row["length"])
            yield from (
                {"line": line}
                for line, _ in _find_overlapping_entries(lines, row["prefix"])
            )


def _find_overlapping_entries(
    entries: Sequence[Sequence[str]], prefix: str
) -> Sequence[Sequence[str]]:
    """Search sorted ``(first_key, last_key, ...)`` entries for ranges overlapping the prefix."""
    low = bisect_left(entries, prefix, key=lambda entry: entry[1])
    high = bisect_right(entries, prefix, low, key=lambda entry: entry[0][: len(prefix)])
    return entries[low:high]


def _decode_lines(content: bytes) -> list[str]:
    return content.decode().split("\n")[:-1]
