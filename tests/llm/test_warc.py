"""All pages and records in these tests, including the corrupted ones, are synthetic."""

import base64
import gzip
import random
from hashlib import sha1, sha256
from io import BytesIO

import pytest
from pyspark.errors import PythonException

from tallyloom.llm.warc import index_captures, read_warc, write_warc
from tallyloom.llm.warc_records import compress_record, read_records
from tests.llm.support import create_test_df
from tests.support.compare import assert_rows

COLUMNS = "page_id BIGINT, url STRING, html STRING"


def make_warc_record(block):
    return compress_record({"WARC-Type": "resource"}, block, level=1)


def read(data):
    return list(read_records(BytesIO(data)))


def test_records_are_length_delimited_and_report_offsets():
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        random.Random(1).randbytes(100_000),
        b"last",
    ]
    members = [make_warc_record(block) for block in blocks]
    records = read(b"".join(members))
    assert [record.payload for record in records] == blocks
    assert [record.offset for record in records] == [
        sum(map(len, members[:n])) for n in range(len(members))
    ]


def test_reads_legacy_records_with_folded_headers_and_base32_digests():
    digest = base64.b32encode(sha1(b"body").digest()).decode()
    text = f"WARC/1.0\r\nwarc-block-digest:\r\n sha1:{digest}\r\nCONTENT-LENGTH: 4\r\n\r\nbody\r\n\r\n"
    assert [
        (record.payload, record.error) for record in read(gzip.compress(text.encode()))
    ] == [(b"body", None)]


@pytest.mark.parametrize(
    "damage, message",
    [
        (
            lambda member: gzip.compress(
                gzip.decompress(member).replace(b"middle", b"muddle")
            ),
            "digest does not match",
        ),
        (
            lambda member: gzip.compress(
                gzip.decompress(member).replace(b"middle", b"mid")
            ),
            "Content-Length says",
        ),
        (lambda member: gzip.compress(b"no record"), "no WARC header"),
        (lambda member: member[:-20], "damaged gzip member"),
        (lambda member: b"junk\x1f\x8b\x08junk", "damaged gzip member"),
    ],
)
def test_reports_corrupt_record_and_continues_reading(damage, message):
    first, corrupt, last = read(
        make_warc_record(b"first")
        + damage(make_warc_record(b"middle"))
        + make_warc_record(b"last")
    )
    assert (first.payload, last.payload) == (
        b"first",
        b"last",
    ) and message in corrupt.error


def test_round_trip_with_revisits_and_edge_case_rows(spark, tmp_path):
    large_html = "é" * 50
    small_html = "é" * 49 + "x"
    huge_html = "<p>long\r\n\r\n" * 500_000
    rows = [(n, f"https://a.example/{n}", large_html) for n in range(500, 2, -1)] + [
        (None, None, large_html)
    ]
    rows += [
        (600, "u", small_html),
        (601, "new\r\nWARC-Type: line", small_html),
        (602, "", None),
        (603, "u", ""),
    ]
    rows += [(604, "u", huge_html), (604, "u", huge_html)]
    output_dir = str(tmp_path / "with space")
    files = write_warc(create_test_df(spark, rows, COLUMNS).repartition(3), output_dir)
    assert sum(file.records for file in files.collect()) == len(rows)
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", 3)
            if html == large_html and page_id != 3
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), sha256(payload).hexdigest(), *type_and_reference)
        )
    captures = index_captures(read_warc(spark, output_dir))
    assert_rows(
        captures[
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ],
        expected,
    )
    with pytest.raises(FileExistsError):
        write_warc(create_test_df(spark, [], COLUMNS), output_dir)


def test_strict_read_fails_on_truncated_record(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        make_warc_record(b"whole") + make_warc_record(b"cut off")[:-5]
    )
    assert (
        read_warc(spark, str(tmp_path), strict=False)
        .filter("error IS NOT NULL")
        .count()
        == 1
    )
    with pytest.raises(PythonException, match="the file ends inside it"):
        read_warc(spark, str(tmp_path)).collect()


def test_reads_from_filesystem_accessible_only_through_spark(spark, tmp_path):
    (tmp_path / "one.warc.gz").write_bytes(
        make_warc_record(b"first") + make_warc_record(b"second")
    )
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.archive.link./in", tmp_path.as_uri())
    assert [
        row.payload for row in read_warc(session, "viewfs://archive/in").collect()
    ] == [b"first", b"second"]


def test_empty_table(spark, tmp_path):
    assert write_warc(create_test_df(spark, [], COLUMNS), str(tmp_path)).isEmpty()
    assert index_captures(read_warc(spark, str(tmp_path))).isEmpty()
