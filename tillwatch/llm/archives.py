"""Convert legacy ARC files to WARC with payload deduplication, and read WARC files.

Tasks stream files directly from and to shared storage, one record at a time. Only an index of
digests is shuffled, never the payloads. Paths are URIs that ``pyarrow.fs`` can open.
"""

import gzip
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import groupby, islice
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.filesystem import Folder
from tillwatch.llm.archive_formats import (
    ArcRecord,
    create_archive,
    digest,
    format_warc,
    gzip_member,
    open_archive,
    parse_headers,
    read_arc,
    read_warc,
    split_http,
    warc_date,
)
from tillwatch.operators.joins import HotKeys, lookup_join
from tillwatch.operators.ranking import top_n_per_group
from tillwatch.scratch import materialize
from tillwatch.session import get_shuffle_partitions

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CORRUPTION_ERRORS = (ValueError, EOFError, zlib.error, gzip.BadGzipFile)
_ROWS_PER_BATCH = 256

_CAPTURES_SCHEMA = """
    path string, offset long, record_id string, url string, date string,
    http_headers map<string, string>, payload_bytes long, payload_digest string
"""
_RECORDS_SCHEMA = """
    path string, record_type string, record_id string, url string, date string, refers_to string,
    http_headers map<string, string>, payload_bytes long, payload_digest string, intact boolean,
    payload binary
"""
_CONVERSIONS_SCHEMA = (
    "source string, path string, records long, revisits long, damage string"
)


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], ddl: str
) -> DataFrame:
    """Stream each partition's rows through ``func``."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(func(row for batch in batches for row in batch.to_pylist()))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return df.mapInArrow(map_partition, ddl)


def _map_files(
    files: DataFrame, func: Callable[[str], Iterable[dict]], ddl: str
) -> DataFrame:
    paths = files.select("path").dropna().distinct()
    repartitioned = paths.repartition(get_shuffle_partitions(files.sparkSession))
    return _map_rows(
        repartitioned, lambda rows: (out for r in rows for out in func(r["path"])), ddl
    )


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` of each file in a folder or matching a glob."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def _record_id(path: str, record: ArcRecord) -> str:
    """Build a deterministic record ID from the file path and record offset."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{record.offset}').urn}>"


def _select_headers(head: bytes, names: Sequence[str]) -> list[tuple[str, str]]:
    headers = parse_headers(head) if names else {}
    return [(name, headers[name]) for name in names if name in headers]


def _read_captures(path: str, http_headers: Sequence[str]) -> Iterator[dict]:
    """Yield metadata for each HTTP response in an ARC file.

    Stops silently at the first corrupt record, which the conversion step reports.
    """
    with open_archive(path) as stream, suppress(*_CORRUPTION_ERRORS):
        for record in read_arc(stream):
            date = warc_date(record.fields["Archive-date"])
            head, payload = split_http(record.block)
            if head:
                yield {
                    "path": path,
                    "offset": record.offset,
                    "record_id": _record_id(path, record),
                    "url": record.fields["URL"],
                    "date": date,
                    "http_headers": _select_headers(head, http_headers),
                    "payload_bytes": len(payload),
                    "payload_digest": digest(payload),
                }


def _arc_to_warc_record(
    path: str, record: ArcRecord, warcinfo_id: str, original: dict | None
) -> bytes:
    """Convert an ARC record to WARC, as a revisit if it duplicates the payload of ``original``."""
    url = record.fields["URL"]
    ip_address = record.fields["IP-address"]
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(path, record),
        "WARC-Date": warc_date(record.fields["Archive-date"]),
    }
    if url.startswith("filedesc:"):
        return format_warc({**headers, "Content-Type": "text/plain"}, record.block)

    head, payload = split_http(record.block)
    declared_type = record.fields["Content-type"].replace(
        "no-type", "application/octet-stream"
    )
    headers |= {
        "WARC-Type": "response" if head else "resource",
        "WARC-Warcinfo-ID": warcinfo_id,
        "WARC-Target-URI": url.replace(" ", "%20"),
        "WARC-IP-Address": None if ip_address in ("-", "0", "0.0.0.0") else ip_address,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http;msgtype=response" if head else declared_type,
    }
    if original is None:
        return format_warc(headers, record.block)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"].replace(" ", "%20"),
        "WARC-Refers-To-Date": original["date"],
    }
    return format_warc(headers, head)


def _convert_arc_file(
    path: str, revisits: Iterator[dict], folder: str, gzip_level: int
) -> dict:
    """Convert one ARC file and return a summary. ``revisits`` must be sorted by offset."""
    stem = PurePosixPath(path).name.removesuffix(".gz").removesuffix(".arc")
    name = f"{stem}-{uuid.uuid5(uuid.NAMESPACE_URL, path).hex[:12]}.warc.gz"
    summary = {"source": path, "path": f"{folder}/{name}", "records": 0, "revisits": 0}
    revisit, warcinfo_id = next(revisits, None), None
    with open_archive(path) as stream, create_archive(folder, name) as output:
        try:
            for record in read_arc(stream):
                original = None
                if revisit and revisit["offset"] == record.offset:
                    original, revisit = revisit["original"], next(revisits, None)
                if record.fields["URL"].startswith("filedesc:"):
                    warcinfo_id = _record_id(path, record)
                output.write(
                    gzip_member(
                        _arc_to_warc_record(path, record, warcinfo_id, original),
                        gzip_level,
                    )
                )
                summary["records"] += 1
                summary["revisits"] += original is not None
        except _CORRUPTION_ERRORS as error:
            summary["damage"] = str(error)
    return summary


def convert_arc_files(
    files: DataFrame,
    target: str,
    order_by: Sequence[Column | str] = ("date",),
    http_headers: Sequence[str] = (),
    min_revisit_bytes: int = 0,
    gzip_level: int = 3,
) -> DataFrame:
    """Convert each ARC file in ``files.path`` to a WARC file in the new folder ``target``.

    HTTP responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated across
    all files: the first by ``order_by`` stays a response and the rest become revisits of it.
    ``order_by`` may use ``date``, ``url`` and the map of selected lowercase ``http_headers``; ties
    are broken by path and offset. Payloads may be empty or of any length. Other content becomes a
    resource record, and the version block becomes a warcinfo record.

    Returns one row per file: ``source``, ``path``, ``records``, ``revisits`` and ``damage``. A
    corrupt file is converted up to the first corrupt record. Null paths, duplicate paths and other
    columns are ignored. Empty input gives an empty result.
    """
    folder = Folder(files.sparkSession, target)
    if folder.exists():
        raise FileExistsError(folder.uri)
    folder.create()
    target_uri = folder.uri

    captures = materialize(
        _map_files(
            files, lambda path: _read_captures(path, http_headers), _CAPTURES_SCHEMA
        )
    )
    eligible = captures.where(col("payload_bytes") >= min_revisit_bytes)
    originals = top_n_per_group(
        eligible, ["payload_digest"], [*order_by, "path", "offset"], 1
    ).select("payload_digest", struct("record_id", "url", "date").alias("original"))
    revisits = (
        lookup_join(
            eligible,
            originals,
            "payload_digest",
            hot=HotKeys(captures, spread_by="record_id"),
        )
        .where(col("record_id") != col("original.record_id"))
        .select("path", "offset", "original")
    )

    def convert_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for path, file_rows in groupby(rows, key=lambda row: row["path"]):
            file_revisits = (row for row in file_rows if row["original"])
            yield _convert_arc_file(path, file_revisits, target_uri, gzip_level)

    work_items = (
        revisits.unionByName(files.select("path").dropna(), allowMissingColumns=True)
        .repartition(get_shuffle_partitions(files.sparkSession), "path")
        .sortWithinPartitions("path", "offset")
    )
    return materialize(_map_rows(work_items, convert_partition, _CONVERSIONS_SCHEMA))


def read_warc_files(
    files: DataFrame, http_headers: Sequence[str] = (), with_payload: bool = True
) -> DataFrame:
    """Read the WARC files in ``files.path``, one row per record. Non-WARC files raise an error.

    ``payload_digest`` is computed from the bytes read, and ``intact`` is true if the declared
    digests match the computed ones. A revisit has no payload, so it reports its declared digest
    and ``refers_to``.
    """

    def read_records(path: str) -> Iterator[dict]:
        with open_archive(path) as stream:
            for headers, block in read_warc(stream):
                is_http = headers.get("content-type", "").startswith("application/http")
                head, payload = split_http(block) if is_http else (b"", block)
                actual = {"warc-block-digest": digest(block)}
                if headers.get("warc-type") != "revisit":
                    actual["warc-payload-digest"] = digest(payload)
                declared = {
                    k: v[5:] for k, v in headers.items() if v.startswith("sha1:")
                }
                yield {
                    "path": path,
                    "record_type": headers.get("warc-type"),
                    "record_id": headers.get("warc-record-id"),
                    "url": headers.get("warc-target-uri"),
                    "date": headers.get("warc-date"),
                    "refers_to": headers.get("warc-refers-to"),
                    "http_headers": _select_headers(head, http_headers),
                    "payload_bytes": len(payload),
                    "payload_digest": (declared | actual).get("warc-payload-digest"),
                    "intact": all(declared.get(k, v) == v for k, v in actual.items()),
                    "payload": payload if with_payload else None,
                }

    return _map_files(files, read_records, _RECORDS_SCHEMA)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` of the record a revisit refers to, or null."""
    records = materialize(records)
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit).select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    hot_keys = HotKeys(records.where(is_revisit), spread_by="record_id")
    resolved = lookup_join(
        records.where(is_revisit), originals, "refers_to", "left", hot=hot_keys
    )
    return resolved.unionByName(records.where(~is_revisit), allowMissingColumns=True)
