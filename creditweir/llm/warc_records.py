"""Build and parse WARC 1.1 records, each stored as a separate gzip member for random access."""

import base64
import gzip
import hashlib
import uuid
from typing import NamedTuple

RESPONSE, REVISIT = "response", "revisit"

_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """Metadata for one capture of a page. ``digest`` is the base32 SHA-1 of its payload."""

    page_id: int | None
    url: str
    date: str
    digest: str

    @property
    def record_id(self) -> str:
        """A deterministic id, so a revisit can reference a record that is not yet written."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, self))).urn}>"


class Record(NamedTuple):
    """A parsed WARC record. Revisit records have an empty payload."""

    record_type: str
    capture: Capture
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_warcinfo_record(first_capture: Capture) -> bytes:
    """Build a file's leading ``warcinfo`` record, deriving its id and date from the first capture."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": first_capture._replace(
            digest=f"info {first_capture.digest}"
        ).record_id,
        "WARC-Date": first_capture.date,
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(
        headers, b"software: creditweir\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    capture: Capture, payload: bytes, original: Capture | None
) -> bytes:
    """Build a response record, or a revisit record if ``original`` already stores the payload."""
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.url,
        "WARC-Payload-Digest": f"sha1:{capture.digest}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _SAME_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.url,
            "WARC-Refers-To-Date": original.date,
        }
    http_headers = _encode_headers(
        "HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8"}, len(payload)
    )
    return _compress_record(
        headers, http_headers if original else http_headers + payload
    )


def parse_record(gzip_member: bytes) -> Record:
    """Parse a response or revisit record from a single gzip member."""
    raw_headers, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    capture = Capture(
        int(headers["Page-ID"]) if "Page-ID" in headers else None,
        headers["WARC-Target-URI"],
        headers["WARC-Date"],
        headers["WARC-Payload-Digest"].removeprefix("sha1:"),
    )
    block = body[: int(headers["Content-Length"])]
    return Record(headers["WARC-Type"], capture, block.partition(_BLANK_LINE)[2])


def _compress_record(headers: dict, block: bytes) -> bytes:
    return gzip.compress(
        _encode_headers("WARC/1.1", headers, len(block)) + block + _BLANK_LINE,
        4,
        mtime=0,
    )


def _encode_headers(start_line: str, headers: dict, content_length: int) -> bytes:
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    lines = [start_line, *fields, f"Content-Length: {content_length}"]
    return "\r\n".join(lines).encode() + _BLANK_LINE
