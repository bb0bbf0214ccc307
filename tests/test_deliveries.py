"""Tests for the CSV delivery jobs, using Python's CSV parser as the reference."""

import csv
import hashlib
import io
import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from tests.support import read_table, collect_sorted_rows, sort_rows, write_tables
from tillwatch.deliveries.inspection import check_deliveries, infer_csv_types
from tillwatch.deliveries.parsing import (
    csv_scan,
    harmonize_keys,
    tokenize_text_ids,
    union_aliased_files,
)
from tillwatch.sources.layouts import WAREHOUSE_SOURCES

# Synthetic CSV files with deliberately malformed and edge-case content.
MALFORMED_FILES = [
    ("transaction_metadata", None),
    ("transaction_metadata", ""),
    ("transaction_metadata", "\ufeff\r\n\n"),
    ("transaction_metadata", "TransactionID,Timestamp,MerchantID"),
    (
        "transaction_metadata",
        '\ufeff\n"merchantid",Extra,TIMESTAMP,TransactionID\r\n'
        " 8125,x,2024-03-10 02:30:00,1\r\n\r\n"
        '008125,"a,""b""\r\n\r\nc",2024-01-01T00:00:00.5,2\n'
        "8125.0,,2023-02-29 00:00:00,3\n"
        "M-8125,,N/A,4\n"
        "000\n"
        "7,,2024-01-01 00:00:00,5,\n"
        '"NULL","",NaN,"TX6"\n'
        " \n"
        ",,,\n"
        "1234567890123456789,-1.5e-7,,",
    ),
    ("transaction_metadata", 'TransactionID\n1\n1\n""\n'),
    ("customer_data", 'Address,CustomerID,Name\n"1 Test Rd\nFlat ""𝔸""",1, Ann \n'),
    ("customer_data", 'Address,CustomerID\n"' + 'x,""' * 50_000 + '",2\n'),
    ("account_activity", "customerid,AccountBalance,LastLogin\n1, -5 ,soon\n1,2E+3\n"),
    ("suspicious_activity", "CustomerID,Suspiciousflag\n1,1,1\n2,0\n"),
    ("transaction_records", "TransactionID,CustomerID\nTXA,7\nTXA,7\nTXb,7\nTXz,7\n"),
    ("transaction_records", "TransactionID,CustomerID\nTXA,7\n2,07\n4,7\n6,\n8,7\n"),
    ("anomaly_scores", "TransactionID,AnomalyScore\nTXA,0.1\nTXA,7.6e-1\nTXb,1\n"),
    ("anomaly_scores", "TransactionID,AnomalyScore\n2,0.75\n4,high\n8, 1 \n"),
]


@pytest.fixture(scope="module")
def untidy_dir(tmp_path_factory):
    deliveries = [(n, 1, name, text) for n, (name, text) in enumerate(MALFORMED_FILES)]
    tables = {
        "csv_deliveries": deliveries,
        "merchant_data": [(8125, "Shop", "North")] * 2,
    }
    return write_tables(tmp_path_factory.mktemp("untidy"), tables)


@pytest.fixture(params=["untidy_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def iter_parsed_files(data_dir, *source_names):
    """Yield (file row, header, records) for each non-empty file, with missing values as None."""
    csv.field_size_limit(10**6)
    for file in read_table(data_dir, "csv_deliveries"):
        text = (file["csv_text"] or "").removeprefix("\ufeff")
        lines = [line for line in csv.reader(io.StringIO(text, newline="")) if line]
        if lines and (not source_names or file["source_name"] in source_names):
            null_values = {"", "NA", "N/A", "NULL", "NaN"}
            records = [
                [None if text in null_values else text for text in line]
                for line in lines[1:]
            ]
            yield file, lines[0], records


def iter_records(data_dir, *source_names):
    """Yield (file row, record number, fields) for each record.

    ``fields`` is keyed by lowercase header, or is None if the record has extra fields.
    """
    for file, header, records in iter_parsed_files(data_dir, *source_names):
        for record_no, record in enumerate(records, start=1):
            fields = defaultdict(lambda: None, zip(map(str.lower, header), record))
            yield file, record_no, fields if len(record) <= len(header) else None


def parse_timestamp(text):
    if text and re.fullmatch(
        r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?", text, re.ASCII
    ):
        try:
            return datetime.fromisoformat(text)
        except ValueError:
            pass
    return None


def parse_id(text):
    match = re.fullmatch(r"(\d{1,18})(\.0)?", (text or "").strip(" "), re.ASCII)
    return match and str(int(match[1]))


def test_csv_scan(spark, data_dir):
    expected = []
    for file, record_no, fields in iter_records(data_dir, "transaction_metadata"):
        values = (None, None, None, "extra_fields")
        if fields is not None:
            timestamp = parse_timestamp(fields["timestamp"])
            status = "bad_timestamp" if fields["timestamp"] and not timestamp else "ok"
            values = (fields["transactionid"], timestamp, fields["merchantid"], status)
        expected.append((file["file_id"], record_no, *values))
    assert collect_sorted_rows(csv_scan(spark, data_dir)) == sort_rows(expected)


def test_bad_records_are_quarantined_with_raw_text(spark, untidy_dir, tmp_path):
    csv_scan(spark, untidy_dir, str(tmp_path))
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/quarantine")) == [
        (4, 3, "bad_timestamp", "8125.0,,2023-02-29 00:00:00,3"),
        (4, 6, "extra_fields", "7,,2024-01-01 00:00:00,5,"),
    ]


def test_infer_csv_types(spark, data_dir):
    patterns = {
        "bigint": r"-?\d{1,18}",
        "double": r"-?\d+(\.\d+)?([eE][-+]?\d+)?",
        "string": ".*",
    }
    expected = []
    for file, header, records in iter_parsed_files(data_dir):
        records = [record for record in records if len(record) <= len(header)]
        for n, name in enumerate(header):
            values = [
                r[n].strip(" ") for r in records if n < len(r) and r[n] is not None
            ]
            matching_types = (
                type_
                for type_, pattern in patterns.items()
                if all(
                    re.fullmatch(pattern, value, re.ASCII | re.DOTALL)
                    for value in values
                )
            )
            type_ = next(matching_types) if values else "empty"
            counts = (len(values), len(records) - len(values))
            expected.append((file["file_id"], n + 1, name, type_, *counts))
    assert collect_sorted_rows(infer_csv_types(spark, data_dir)) == sort_rows(expected)


def test_union_aliased_files(spark, data_dir):
    source_names = ("customer_data", "account_activity", "suspicious_activity")
    headers = (
        "customerid name age address accountbalance lastlogin suspiciousflag".split()
    )
    expected = [
        (
            file["file_id"],
            record_no,
            file["source_name"],
            *(fields[header] for header in headers),
        )
        for file, record_no, fields in iter_records(data_dir, *source_names)
        if fields is not None
    ]
    assert collect_sorted_rows(union_aliased_files(spark, data_dir)) == sort_rows(
        expected
    )


def test_harmonize_keys(spark, data_dir):
    known_ids = {
        str(row["merchant_id"]) for row in read_table(data_dir, "merchant_data")
    }
    records = iter_records(data_dir, "transaction_metadata")
    raw_id_counts = Counter(fields["merchantid"] for _, _, fields in records if fields)
    expected = []
    for raw_id, count in raw_id_counts.items():
        if raw_id is not None:
            expected.append(
                (raw_id, parse_id(raw_id), count, parse_id(raw_id) in known_ids)
            )
    assert collect_sorted_rows(harmonize_keys(spark, data_dir)) == sort_rows(expected)


def test_tokenize_text_ids(spark, data_dir, tmp_path):
    high_score_keys = set()
    for file, _, fields in iter_records(data_dir, "anomaly_scores"):
        score = fields and fields["anomalyscore"]
        if score and re.fullmatch(r"[-+\d.eE ]+", score) and float(score) > 0.75:
            high_score_keys.add((file["delivery_id"], fields["transactionid"]))
    expected = set()
    for file, _, fields in iter_records(data_dir, "transaction_records"):
        if fields and fields["transactionid"] and fields["customerid"]:
            sale_key = (file["delivery_id"], fields["transactionid"])
            token = None
            digit = "0123456789abcdef".find(sale_key[1][-1].lower())
            if digit >= 0:
                suffix = "_FRAUD_ATTEMPT" * (
                    digit % 2 == 0 and sale_key in high_score_keys
                )
                seed = f"CARD_{fields['customerid']}{suffix}"
                token = hashlib.md5(seed.encode()).digest()[:8].hex().upper()
            expected.add((*sale_key, fields["customerid"], token))

    assert collect_sorted_rows(
        tokenize_text_ids(spark, data_dir, str(tmp_path))
    ) == sort_rows(expected)
    invalid_keys = {row[:2] for row in expected if row[3] is None}
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/unreadable_ids")
    ) == sorted(invalid_keys)


def test_delivery_requires_each_source_exactly_once(spark, tables):
    valid_delivery = [(layout.name, "header") for layout in WAREHOUSE_SOURCES]
    invalid_delivery = [
        *valid_delivery[2:],
        ("transaction_records", None),
        ("transaction_metadata", ""),
        ("Transaction_Records", "header"),
        ("amount_data", "header"),
    ]
    files = [(1, *file) for file in valid_delivery] + [
        (2, *file) for file in invalid_delivery
    ]
    data_dir = tables(csv_deliveries=[(n, *file) for n, file in enumerate(files)])
    assert collect_sorted_rows(check_deliveries(spark, data_dir)) == [
        (1, 10, "", "", True),
        (2, 9, "transaction_metadata,transaction_records", "amount_data", False),
    ]


def make_delivery(delivery_id, **bodies):
    """Yield the ten source files with valid headers, skipping any whose body is None."""
    for n, layout in enumerate(WAREHOUSE_SOURCES):
        header = ",".join(f.header for f in layout.fields)
        body = bodies.get(layout.name, "")
        if body is not None:
            yield delivery_id * 10 + n, delivery_id, layout.name, f"{header}\n{body}"
