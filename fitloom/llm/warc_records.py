"""WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

VERSION_LINE = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
GZIP_WINDOW_BITS = 31
# Custom header fields, which the standard allows other readers to ignore.
PAGE_ID_HEADER = "WARC-Page-ID"
ORIGINAL_PAGE_ID_HEADER = "WARC-Refers-To-Page-ID"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
FALLBACK_URL = "about:blank"
UNSAFE_HEADER_PATTERN = r"[\x00-\x20\x7f]"


class Record(NamedTuple):
    """A WARC record's header fields and content block."""

    fields: Mapping[str, object]
    block: bytes

    def compressed(self, level: int) -> bytes:
        """Serialise and gzip the record, recomputing its length and block digest. Null fields are omitted."""
        fields = {
            **self.fields,
            "WARC-Block-Digest": compute_warc_digest(self.block),
            "Content-Length": len(self.block),
        }
        content = b"".join(
            [VERSION_LINE, _serialise_fields(fields), b"\r\n", self.block, BLANK_LINE]
        )
        return zlib.compress(content, level, GZIP_WINDOW_BITS)


def compute_warc_digest(content: bytes) -> str:
    """Return the SHA-1 digest of `content` in WARC header format."""
    return _format_digest(hashlib.sha1(content, usedforsecurity=False).digest())


def record_id(name: str) -> str:
    """Derive a deterministic record id from a unique name."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def build_warcinfo_record(name: str, date: str) -> Record:
    """Build the warcinfo record that starts a file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(name),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return Record(
        fields,
        _serialise_fields({"software": "fitloom", "format": "WARC File Format 1.1"}),
    )


def build_page_record(page: Mapping, payload: bytes, date: str) -> Record:
    """Build a response record with the payload, or a revisit with only HTTP headers if the page has an `original`."""
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id(f"{date} {page['name']}"),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        PAGE_ID_HEADER: page["page_id"],
        "WARC-Payload-Digest": (
            _format_digest(page["sha1"]) if original else compute_warc_digest(payload)
        ),
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": record_id(f"{date} {original['name']}"),
            "WARC-Refers-To-Target-URI": (
                None if original["url"] is None else _format_target_uri(original["url"])
            ),
            "WARC-Refers-To-Date": date,
            ORIGINAL_PAGE_ID_HEADER: original["page_id"],
        }
    http_headers = _serialise_fields(
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": page["payload_bytes"],
        }
    )
    return Record(
        fields,
        b"".join(
            [
                b"HTTP/1.1 200 OK\r\n",
                http_headers,
                b"\r\n",
                b"" if original else payload,
            ]
        ),
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a decompressed stream, raising an error on a malformed record or block digest mismatch."""
    while version := stream.readline():
        if version != VERSION_LINE:
            raise ValueError(f"A WARC record starts with {version[:40]!r}.")
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        fields = _parse_fields(b"".join(lines))
        block = stream.read(int(fields["Content-Length"]))
        if (
            stream.read(len(BLANK_LINE)) != BLANK_LINE
            or compute_warc_digest(block) != fields["WARC-Block-Digest"]
        ):
            raise ValueError(f"The WARC record {fields['WARC-Record-ID']} is damaged.")
        yield Record(fields, block)


def describe_page(record: Record) -> dict:
    """Parse a `build_page_record` record into a page row, raising an error if a response's payload digest is wrong."""
    fields = record.fields
    is_response = record.fields["WARC-Type"] == "response"
    http_header, _, payload = record.block.partition(BLANK_LINE)
    if is_response and compute_warc_digest(payload) != fields["WARC-Payload-Digest"]:
        raise ValueError(
            f"The payload of the WARC record {fields['WARC-Record-ID']} does not match its digest."
        )
    return {
        "page_id": int(fields[PAGE_ID_HEADER]) if PAGE_ID_HEADER in fields else None,
        "payload_bytes": int(
            _parse_fields(http_header.partition(b"\r\n")[2])["Content-Length"]
        ),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": fields["WARC-Type"],
        "refers_to": (
            int(fields[ORIGINAL_PAGE_ID_HEADER])
            if ORIGINAL_PAGE_ID_HEADER in fields
            else None
        ),
        "url": fields["WARC-Target-URI"],
        "payload": payload if is_response else None,
    }


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _format_target_uri(url: str) -> str:
    return (
        re.sub(UNSAFE_HEADER_PATTERN, lambda match: quote(match[0]), url)
        or FALLBACK_URL
    )


def _serialise_fields(fields: Mapping[str, object]) -> bytes:
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ).encode()


def _parse_fields(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode().split("\r\n") if line)
