"""Store web pages in WARC files with deduplicated payloads, and fetch them by URL.

An archive is a folder with data files in ``warc`` and a capture index in ``index``. The index only
references files written by successful tasks, and is complete once its ``shards`` table exists.
"""

from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from creditweir.llm import warc_records as warc
from creditweir.llm.capture_index import (
    MatchType,
    clean_url,
    search_index,
    write_capture_index,
)
from creditweir.llm.files import PartFile, RangeReader
from creditweir.llm.tasks import Batches, batch_rows, prepare_session, iter_rows
from creditweir.operators.grouping import aggregate
from creditweir.operators.joins import lookup_join
from creditweir.sources.folders import Folder
from creditweir.sources.scratch import Scratch

_RECORD_LOCATION = pa.struct(
    {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_WRITTEN_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "record_type": pa.string(),
        "digest": pa.string(),
        "record": _RECORD_LOCATION,
        "shared_content": pa.binary(),
    }
)
_INDEXED_SCHEMA = pa.schema({"record": _RECORD_LOCATION, "original": _RECORD_LOCATION})
_FETCHED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_BYTES_PER_READER = 2**22


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    bytes_per_file: int = 2**29,
    lines_per_block: int = 1000,
    records_per_file: int = 50_000,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes
    the response and the rest become revisits. Null ids sort last and ties are broken by URL;
    identical rows produce identical records. A null ``html`` becomes an empty payload, and a missing
    URL becomes ``about:blank``. Records are dated ``captured_at``, which defaults to now.

    Files roll over at ``bytes_per_file`` or ``records_per_file``. The latter bounds task memory:
    record locations are buffered until the file is complete, and revisits add little to its size.
    """
    spark = prepare_session(pages.sparkSession)
    target = Folder(spark, folder)
    if target.contains("index/shards"):
        raise FileExistsError(f"{folder} holds an archive already")
    capture_time = (captured_at or datetime.now()).astimezone(timezone.utc)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        clean_url(F.col("url")).alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    payload_groups = aggregate(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes),
        ["content"],
        first="min(struct(page_id IS NULL AS unknown, page_id, url))",
        copies="count(*)",
    )
    write_partition = partial(
        _write_files,
        f"{target.uri()}/warc",
        f"{capture_time:%FT%TZ}",
        bytes_per_file,
        records_per_file,
    )
    with Scratch(spark) as scratch:
        duplicate_groups = scratch.materialize(
            payload_groups.where("copies > 1").drop("copies")
        )
        records = lookup_join(hashed_pages, duplicate_groups, ["content"], "left")
        written = scratch.materialize(
            records.mapInArrow(write_partition, from_arrow_schema(_WRITTEN_SCHEMA))
        )
        captures = _with_original_locations(written).withColumn(
            "timestamp", F.lit(f"{capture_time:%Y%m%d%H%M%S}")
        )
        write_capture_index(captures, f"{folder}/index", lines_per_block)


def fetch_pages(urls: DataFrame, folder: str, match: MatchType = "exact") -> DataFrame:
    """Look up each ``url`` in the archive's index and read only the matching records.

    Returns one row per record: ``page_id``, ``url``, ``captured_at``, ``record_type``,
    ``refers_to``, ``payload_digest`` and ``payload``. Revisits resolve to the original payload.
    A null URL matches pages stored without a URL, and an unknown URL returns no rows. A payload
    digest mismatch fails the job.
    """
    uri = f"{Folder(urls.sparkSession, folder).uri()}/warc"
    fields = F.from_json("fields", from_arrow_schema(_INDEXED_SCHEMA))
    locations = search_index(urls, f"{folder}/index", match).select(
        F.inline(F.array(fields))
    )
    # Index rows are far smaller than the records they reference, so partitions must not be coalesced.
    num_partitions = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        locations.repartition(
            num_partitions,
            "record.file",
            F.expr(f"record.offset div {_BYTES_PER_READER}"),
        )
        .sortWithinPartitions("record.file", "record.offset")
        .mapInArrow(
            lambda batches: batch_rows(_read_records(uri, batches), _FETCHED_SCHEMA),
            from_arrow_schema(_FETCHED_SCHEMA),
        )
        .withColumn("captured_at", F.col("captured_at").cast("timestamp"))
    )


def _write_files(
    uri: str, date: str, max_bytes: int, max_pages: int, batches: Batches
) -> Batches:
    pages = iter_rows(batches)
    while written := _write_file(uri, date, max_bytes, islice(pages, max_pages)):
        yield from batch_rows(written, _WRITTEN_SCHEMA)


def _write_file(
    uri: str, date: str, max_bytes: int, pages: Iterator[dict]
) -> list[dict]:
    """Write pages to one file until it is full, and return each record's metadata and location."""
    file, written = None, []
    for page in pages:
        digest = warc.payload_digest(page["payload"])
        capture = warc.Capture(page["page_id"], page["url"], date, digest)
        canonical_page = page["first"] or page
        canonical_capture = capture._replace(
            page_id=canonical_page["page_id"], url=canonical_page["url"]
        )
        original = None if canonical_capture == capture else canonical_capture
        if not file:
            file = PartFile(uri, ".warc.gz")
            file.append(warc.build_warcinfo_record(capture))
        written.append(
            {
                "url": capture.url,
                "record_type": warc.REVISIT if original else warc.RESPONSE,
                "digest": digest,
                "record": file.append(
                    warc.build_page_record(capture, page["payload"], original)
                ),
                "shared_content": page["content"] if page["first"] else None,
            }
        )
        if file.size >= max_bytes:
            break
    file_name = file and file.publish()
    for row in written:
        row["record"]["file"] = file_name
    return written


def _with_original_locations(written: DataFrame) -> DataFrame:
    """Add the original record's location to each revisit, avoiding a second index lookup on fetch."""
    is_revisit = F.col("record_type") == warc.REVISIT
    responses = written.where(~is_revisit)
    originals = aggregate(
        responses.where("shared_content IS NOT NULL"),
        ["shared_content"],
        original="min(record)",
    )
    revisits = lookup_join(written.where(is_revisit), originals, ["shared_content"])
    return responses.unionByName(revisits, allowMissingColumns=True).drop(
        "shared_content"
    )


def _read_records(uri: str, batches: Batches) -> Iterator[dict]:
    with RangeReader(uri) as record_reader, RangeReader(uri) as original_reader:
        for locations in iter_rows(batches):
            record = response = warc.parse_record(
                record_reader.read(*locations["record"].values())
            )
            if locations["original"]:
                response = warc.parse_record(
                    original_reader.read(*locations["original"].values())
                )
            if warc.payload_digest(response.payload) != record.capture.digest:
                raise OSError(
                    f"the payload of {record.capture.url} does not have its digest"
                )
            yield {
                "page_id": record.capture.page_id,
                "url": record.capture.url,
                "captured_at": record.capture.date,
                "record_type": record.record_type,
                "refers_to": None if response is record else response.capture.page_id,
                "payload_digest": record.capture.digest,
                "payload": response.payload,
            }
