"""Web archive record formats: legacy ARC (versions 1 and 2) and WARC 1.1."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO

# Record header patterns by ARC version. Legacy crawlers left spaces in URLs and content types.
_COMMON_FIELDS = rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{12}|\d{14}) (?P<type>\S.*?)"
_ARC_HEADERS = {
    b"1": re.compile(_COMMON_FIELDS + rb" (?P<length>\d{1,18})\r?\n"),
    b"2": re.compile(
        _COMMON_FIELDS
        + rb" (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+|-) (?P<file>\S+)"
        + rb" (?P<length>\d{1,18})\r?\n"
    ),
}
_HTTP_HEAD = re.compile(rb"HTTP/\d(?:\.\d)? +\d{3}.*?\n\r?\n", re.DOTALL)
_LINE_ENDS = (b"\n", b"\r\n")
_MAX_LINE_BYTES = 2**24
_READ_CHUNK_BYTES = 2**24


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record whose header starts at byte offset `position` in the uncompressed file."""

    position: int
    url: str
    ip_address: str
    captured_at: datetime
    content_type: str
    content: bytes


@dataclass(frozen=True)
class CorruptRecord:
    """A file segment, starting at byte offset `position`, that could not be parsed as a valid record."""

    position: int
    problem: str


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord | CorruptRecord]:
    """Yield an ARC file's records, including the version block. Resume at the next header after a corrupt record."""
    header_pattern = _ARC_HEADERS[b"1"]
    is_corrupt = False
    position = 0
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            is_version_block = line.startswith(b"filedesc:")
            fields = (
                _ARC_HEADERS[b"1"] if is_version_block else header_pattern
            ).fullmatch(line)
            captured_at = fields and _parse_arc_timestamp(fields["date"])
            content = terminator = b""
            if captured_at:
                content = _read_chunked(stream, int(fields["length"]))
                # ARC writers differ on whether a version block's length includes the trailing blank line.
                terminator = (
                    b"" if is_version_block else stream.readline(_MAX_LINE_BYTES)
                )
                is_corrupt = len(content) < int(fields["length"]) or terminator not in (
                    b"",
                    *_LINE_ENDS,
                )
                if is_version_block and not (
                    header_pattern := _ARC_HEADERS.get(content.partition(b" ")[0])
                ):
                    yield CorruptRecord(position, "unknown version")
                    return
                url, ip, content_type = (
                    fields[name].decode(errors="replace")
                    for name in ("url", "ip", "type")
                )
                record = ArcRecord(
                    position, url, ip, captured_at, content_type, content
                )
                yield CorruptRecord(position, "wrong length") if is_corrupt else record
            elif line not in _LINE_ENDS and not is_corrupt:
                is_corrupt = True
                yield CorruptRecord(position, "unreadable header")
            position += len(line) + len(content) + len(terminator)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield CorruptRecord(position, "broken compression")


def split_http_response(content: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head (status line and headers) and payload. Treat other content as payload."""
    head = _HTTP_HEAD.match(content)
    return (head[0], content[head.end() :]) if head else (b"", content)


def compute_digest(data: bytes) -> str:
    """Return a Base32-encoded SHA-1 digest with the `sha1:` prefix, as WARC tools expect."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_warc_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block's digest and length to the given headers."""
    headers = {
        **headers,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": str(len(block)),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {' '.join(value.split())}" for name, value in headers.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and content block. Raise ValueError on corrupt input."""
    while line := stream.readline():
        if line in _LINE_ENDS:
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot begin with {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) and line not in _LINE_ENDS:
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        length = int(headers.get("content-length", -1))
        digest = headers.get("warc-block-digest", "")
        block = _read_chunked(stream, length)
        if len(block) != length or (
            digest.startswith("sha1:") and digest != compute_digest(block)
        ):
            raise ValueError(
                f"WARC record {headers.get('warc-record-id')} does not match its length or digest"
            )
        yield headers, block


def _parse_arc_timestamp(digits: bytes) -> datetime | None:
    try:
        parts = [int(digits[start : start + 2]) for start in range(4, len(digits), 2)]
        return datetime(int(digits[:4]), *parts, tzinfo=timezone.utc)
    except ValueError:
        return None


def _read_chunked(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length cannot trigger a huge upfront allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
