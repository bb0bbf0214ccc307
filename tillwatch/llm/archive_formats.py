"""Web archive record I/O for legacy ARC (versions 1 and 2) and WARC 1.1."""

import gzip
import io
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from hashlib import sha1
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem

# Record header fields, keyed by ARC version.
ARC_FIELDS = {
    1: ("URL", "IP-address", "Archive-date", "Content-type", "Archive-length"),
    2: (
        *(
            "URL",
            "IP-address",
            "Archive-date",
            "Content-type",
            "Result-code",
            "Checksum",
        ),
        *("Location", "Offset", "Filename", "Archive-length"),
    ),
}

_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_BYTES = 1 << 20
# Old crawlers left spaces in URLs and content types, so the pattern anchors on the date field.
_ARC_LINE = re.compile(r"(.+?) (\S+) (\d{8,17}) (.*) (\d+)\r?\n")
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")


class CorruptArchiveError(ValueError):
    """Raised when an archive is malformed or truncated."""


class ArcRecord(NamedTuple):
    offset: int
    """Byte offset of the header line in the uncompressed file."""
    fields: dict[str, str]
    block: bytes


class WarcRecord(NamedTuple):
    headers: dict[str, str]
    """Header values keyed by lowercase name."""
    block: bytes


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped Spark URI to a filesystem and path, percent-encoding it for Arrow."""
    return FileSystem.from_uri(quote(uri, safe=":/@"))


@contextmanager
def open_archive(uri: str) -> Iterator[BinaryIO]:
    """Open a file as a stream, decompressing it if it is gzipped."""
    filesystem, path = _resolve_uri(uri)
    with filesystem.open_input_stream(path, compression=None) as file:
        stream = io.BufferedReader(file, _CHUNK_BYTES)
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2)[:2] == _GZIP_MAGIC
            else stream
        )


@contextmanager
def create_archive(folder: str, name: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it on success, so that task retries are safe."""
    filesystem, path = _resolve_uri(folder)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as file:
        yield file
    filesystem.move(temp_path, f"{path}/{name}")


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record as its own gzip member, so that readers can seek to any record."""
    return gzip.compress(record, level, mtime=0)


def digest(content: bytes) -> str:
    return b32encode(sha1(content).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a response into its HTTP header section (empty if absent) and payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _HTTP_HEADER_END.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the ``Name: value`` lines after the start line into a dict keyed by lowercase name."""
    unfolded = re.sub(r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip() for name, colon, value in fields if colon}


def warc_date(arc_date: str) -> str:
    """Convert an ARC date (GMT, normally 14 digits) to ISO 8601, zero-padding missing digits."""
    digits = arc_date.ljust(14, "0")
    parts_after_year = (int(digits[i : i + 2]) for i in range(4, 14, 2))
    return f"{datetime(int(digits[:4]), *parts_after_year).isoformat()}Z"


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length > 0:
        chunks.append(stream.read(min(length, _CHUNK_BYTES)))
        if not chunks[-1]:
            raise CorruptArchiveError(
                f"the file ends {length} bytes before a record's declared length"
            )
        length -= len(chunks[-1])
    return b"".join(chunks)


def _parse_arc_fields(match: re.Match, version: int) -> dict[str, str]:
    url, ip_address, date, middle_fields, length = match.groups()
    names = ARC_FIELDS[version]
    values = [url, ip_address, date, *middle_fields.rsplit(" ", len(names) - 5), length]
    if len(values) != len(names):
        raise CorruptArchiveError(
            f"not a header line of ARC version {version}: {match[0][:80]!r}"
        )
    return dict(zip(names, values))


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield all ARC records, including the ``filedesc:`` records that set the format version."""
    version, offset = None, 0
    while raw_line := stream.readline(_CHUNK_BYTES):
        block = b""
        if raw_line.strip():
            match = _ARC_LINE.fullmatch(raw_line.decode(errors="replace"))
            if not match:
                raise CorruptArchiveError(f"no ARC header line at offset {offset}")
            block = _read_block(stream, int(match[5]))
            if raw_line.startswith(b"filedesc:"):
                version = next(
                    (v for v in ARC_FIELDS if block.startswith(b"%d " % v)), None
                )
            if version is None:
                raise CorruptArchiveError("no version block of ARC version 1 or 2")
            yield ArcRecord(offset, _parse_arc_fields(match, version), block)
        offset += len(raw_line) + len(block)


def read_warc(stream: BinaryIO) -> Iterator[WarcRecord]:
    while line := stream.readline(_CHUNK_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"not the start of a WARC record: {line[:80]!r}")
        header_lines = [line]
        while header_lines[-1].strip():
            header_lines.append(stream.readline(_CHUNK_BYTES))
        headers = parse_headers(b"".join(header_lines))
        if not headers.get("content-length", "").isdigit():
            raise CorruptArchiveError("a WARC record without a length")
        yield WarcRecord(headers, _read_block(stream, int(headers["content-length"])))


def format_warc(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block digest and length and omitting ``None`` headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)
