"""All archives in these tests, including the corrupt ones, are synthetic."""

import gzip
import io

import pytest

from tests.support import create_df
from tillwatch.llm.archive_formats import CorruptArchiveError, read_arc, warc_date
from tillwatch.llm.archives import (
    convert_arc_files,
    list_archives,
    read_warc_files,
    resolve_revisits,
)

HTTP_OK_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# This payload resembles record headers, so the parser must rely on its declared length.
HEADER_LIKE_PAYLOAD = (
    b"\r\n\r\nhttp://x/ 1.1.1.1 19990101000000 text/html 5\nWARC/1.1\r\n\xff\x00"
)


def make_arc_record(header, block):
    return f"{header} {len(block)}\n".encode() + block + b"\n"


ARC_V1_RECORDS = [
    make_arc_record(
        "filedesc://a.arc 0 19960923142103 text/plain", b"1 0 Test\nURL IP-address\n"
    ),
    make_arc_record(
        "http://a/a page 192.0.2.1 19961104142103 text/html; charset=x",
        HTTP_OK_HEADER + HEADER_LIKE_PAYLOAD,
    ),
    make_arc_record("dns:a 192.0.2.9 199611041421 text/dns", b"a. IN A 192.0.2.1"),
    make_arc_record("http://a/empty 0.0.0.0 19961104142104 no-type", HTTP_OK_HEADER),
    make_arc_record(
        "http://a/long 192.0.2.1 19961104142105 text/html",
        HTTP_OK_HEADER + b"x" * 3_000_000,
    ),
]
ARC_V2_RECORDS = [
    make_arc_record(
        "filedesc://b.arc 0.0.0.0 20010101000000 text/plain 200 - - 0 b.arc",
        b"2 0 Test\n",
    ),
    *[
        make_arc_record(
            "http://b/ 192.0.2.2 20010203040506 text/html 200 ab - 9 b.arc",
            HTTP_OK_HEADER + HEADER_LIKE_PAYLOAD,
        )
    ]
    * 2,
]


def test_parses_headers_by_arc_version():
    records = list(read_arc(io.BytesIO(b"".join(ARC_V1_RECORDS[:2] + ARC_V2_RECORDS))))
    assert records[1].offset == len(ARC_V1_RECORDS[0])
    assert records[1].block == HTTP_OK_HEADER + HEADER_LIKE_PAYLOAD
    assert records[1].fields["URL"] == "http://a/a page"
    assert records[1].fields["Content-type"] == "text/html; charset=x"
    assert (records[3].fields["Result-code"], records[3].fields["Filename"]) == (
        "200",
        "b.arc",
    )


@pytest.mark.parametrize(
    "content",
    [
        ARC_V1_RECORDS[1],
        ARC_V1_RECORDS[0] + ARC_V1_RECORDS[1][:-9],
        ARC_V1_RECORDS[0] + b"nonsense\n",
        ARC_V2_RECORDS[0] + ARC_V1_RECORDS[2],
    ],
)
def test_rejects_corrupt_archive(content):
    with pytest.raises(CorruptArchiveError):
        list(read_arc(io.BytesIO(content)))


def test_warc_date_pads_missing_seconds():
    assert warc_date("199611041421") == "1996-11-04T14:21:00Z"


def test_conversion_deduplicates_payloads_and_reports_corruption(spark, tmp_path):
    arc_dir = tmp_path / "old files"
    arc_dir.mkdir()
    (arc_dir / "a.arc").write_bytes(b"".join(ARC_V1_RECORDS))
    (arc_dir / "b.arc.gz").write_bytes(b"".join(map(gzip.compress, ARC_V2_RECORDS)))
    (arc_dir / "c.arc.gz").write_bytes(
        b"".join(map(gzip.compress, ARC_V1_RECORDS[:2]))[:-30]
    )
    files = list_archives(spark, str(arc_dir))
    files = files.union(files).union(create_df(spark, "path string", [(None,)]))
    files = files.selectExpr("*", "'x' AS offset")
    converted = convert_arc_files(files, str(tmp_path / "new files"))
    summaries = sorted(converted.collect())
    assert [(s.records, s.revisits, bool(s.damage)) for s in summaries] == [
        (5, 0, False),
        (3, 2, False),
        (1, 0, True),
    ]

    records = resolve_revisits(
        read_warc_files(converted, ["server"]), "url", "payload"
    ).collect()
    assert all(row.intact for row in records)
    assert len({row.record_id for row in records}) == 9
    assert sorted(
        (r.url, r.record_type, r.date, r.payload_bytes) for r in records if r.url
    ) == [
        ("dns:a", "resource", "1996-11-04T14:21:00Z", 17),
        (
            "http://a/a%20page",
            "response",
            "1996-11-04T14:21:03Z",
            len(HEADER_LIKE_PAYLOAD),
        ),
        ("http://a/empty", "response", "1996-11-04T14:21:04Z", 0),
        ("http://a/long", "response", "1996-11-04T14:21:05Z", 3_000_000),
        *[("http://b/", "revisit", "2001-02-03T04:05:06Z", 0)] * 2,
    ]
    by_url = {row.url: row for row in records}
    assert tuple(by_url["http://b/"].original) == (
        "http://a/a%20page",
        HEADER_LIKE_PAYLOAD,
    )
    assert by_url["http://b/"].http_headers == {"server": "test"}
    assert (
        by_url["http://b/"].payload_digest == by_url["http://a/a%20page"].payload_digest
    )
    assert by_url["http://a/empty"].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_conversion_rejects_existing_target_and_handles_empty_input(spark, tmp_path):
    files = create_df(spark, "path string", [])
    with pytest.raises(FileExistsError):
        convert_arc_files(files, str(tmp_path))
    assert (
        read_warc_files(convert_arc_files(files, str(tmp_path / "new"))).collect() == []
    )
