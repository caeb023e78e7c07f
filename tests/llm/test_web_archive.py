"""Tests for WARC reading, writing and payload deduplication. All pages and records are synthetic."""

import base64
import gzip
import hashlib
import io
from collections import Counter

import pytest
from pyspark.sql import functions as F

from curbstone.llm import web_archive
from curbstone.llm.tables import SCHEMAS
from curbstone.llm.warc import RECORD_SCHEMA, parse_records, read_warc, write_warc
from curbstone.llm.web_archive import (
    ContentArchive,
    build_page_index,
    build_page_records,
)
from curbstone.operators.stacking import create_small_table
from tests.llm.support import with_conflicting_columns
from tests.support import tuples


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_external_record(record_id, payload, extra_headers=b""):
    header = b"WARC/1.0\r\nwarc-type:  resource\r\nX-Odd: \xff %d\r\n%bcontent-length: %d\r\n\r\n"
    return header % (record_id, extra_headers, len(payload)), payload


def round_trip(spark, tmp_path, rows, **options):
    pages_df = with_conflicting_columns(
        create_small_table(spark, rows, SCHEMAS["pages"]).repartition(3)
    )
    archive = ContentArchive(spark, str(tmp_path / "store"))
    archive.write(build_page_records(pages_df, **options))
    assert write_warc(archive.records(), str(tmp_path / "warc files")) == len(rows)
    return tuples(build_page_index(read_warc(spark, str(tmp_path / "warc files"))))


def test_round_trip_stores_duplicate_payloads_as_revisits(spark, tmp_path, any_size):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
    large_html = "<p>x</p>" * 300_000
    cases = [
        ((3, "http://c.example/", warc_like_html), "revisit", 1),
        ((1, "http://a.example/é", warc_like_html), "response", None),
        ((None, "http://n.example/", warc_like_html), "revisit", 1),
        ((4, None, None), "response", None),
        ((5, "http://e.example/\r\nWARC-Type: x", ""), "revisit", 4),
        ((6, "http://f.example/", large_html), "response", None),
        ((6, "http://f.example/", large_html), "response", None),
        ((6, "http://g.example/", large_html), "revisit", 6),
        ((7, "", "alone"), "response", None),
    ]
    expected = Counter()
    for (page_id, url, html), record_type, original_id in cases:
        payload = (html or "").encode()
        url = "about:blank" if url is None else url.replace("\r\n", "%0D%0A")
        expected[
            page_id, len(payload), digest(payload), record_type, original_id, url
        ] += 1
    assert Counter(round_trip(spark, tmp_path, [case[0] for case in cases])) == expected
    assert ContentArchive(spark, str(tmp_path / "store")).payloads().count() == 3


def test_small_payloads_are_never_revisits(spark, tmp_path):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    index_rows = round_trip(spark, tmp_path, rows, min_revisit_bytes=4)
    assert [row[0] for row in index_rows if row[3] == "revisit"] == [4]


def test_external_records_round_trip_byte_for_byte(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "RECORDS_PER_JOIN_KEY", 4)
    records = [
        make_external_record(i, bytes(range(256)) if i % 3 else b"%d" % i * i)
        for i in range(30)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.warc").write_bytes(
        b"".join(header + body + b"\r\n\r\n" for header, body in records)
    )
    archive = ContentArchive(spark, str(tmp_path / "store"))
    archive.write(read_warc(spark, str(tmp_path / "in")))
    write_warc(archive.records(), str(tmp_path / "out"))
    rebuilt = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "out").iterdir()
    )
    assert Counter(parse_records(io.BytesIO(rebuilt))) == Counter(records)
    assert archive.payloads().count() == 10


def test_digest_mismatch_or_corrupt_or_missing_payload_raises(spark, tmp_path):
    bad_record = make_external_record(
        1, b"abc", b"WARC-Payload-Digest: sha1:%b\r\n" % digest(b"abd").encode()
    )
    with pytest.raises(Exception, match="does not have its digest"):
        ContentArchive(spark, str(tmp_path / "lying")).write(
            create_small_table(spark, [bad_record], RECORD_SCHEMA)
        )

    archive = ContentArchive(spark, str(tmp_path / "sound"))
    archive.write(
        create_small_table(spark, [make_external_record(1, b"abc")], RECORD_SCHEMA)
    )
    cases = {
        "damaged": archive.payloads().withColumn("payload", F.lit(b"abd")),
        "missing": archive.payloads().limit(0),
    }
    for failure_mode, payloads_df in cases.items():
        archive.headers().write.parquet(str(tmp_path / failure_mode / "headers"))
        payloads_df.write.parquet(str(tmp_path / failure_mode / "payloads"))
        with pytest.raises(Exception, match=f"is {failure_mode}"):
            ContentArchive(spark, str(tmp_path / failure_mode)).records().collect()


@pytest.mark.parametrize(
    "data",
    [b"<html>", b"WARC/1.1\r\nA: b\r\n\r\n", b"".join(make_external_record(1, b"abc"))],
)
def test_malformed_warc_is_rejected(data):
    with pytest.raises(ValueError):
        list(parse_records(io.BytesIO(data)))


def test_round_trip_handles_empty_input(spark, tmp_path):
    assert round_trip(spark, tmp_path, []) == []
