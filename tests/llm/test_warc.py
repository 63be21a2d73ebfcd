"""Archives written and read back, with pages made up for the test."""

import gzip
import io
import random

import pytest
from pyspark.sql import datasource as ds

from lendscope.llm import warc
from tests.helpers import assert_same

FOREIGN = (
    b"WARC/1.0\r\nWARC-Type: request\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: 5\r\n\r\nGET /\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:uuid:2>\r\nWARC-Target-URI:\r\n http://example.org/\r\n"
    b"Content-Type: application/http; msgtype=response\r\nContent-Length: 38\r\n\r\nHTTP/1.1 200 OK\r\nA: b\r\n\r\nWARC/1.0\r\n\r\nX\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:3>\r\nContent-Type: text/plain\r\nContent-Length: 40000\r\n\r\n" + b"y" * 40000 + b"\r\n\r\n",
)


def read(data, wanted=lambda row: True):
    return [warc.with_payload(*r) for r in warc.read_records(io.BufferedReader(io.BytesIO(data)), wanted)]


@pytest.mark.parametrize("pack", [lambda r: r, gzip.compress])
def test_archives_of_other_writers(pack):
    data = b"".join(map(pack, FOREIGN))
    rows = read(data)
    assert [r["record_id"] for r in rows] == ["urn:uuid:1", "urn:uuid:2", "urn:uuid:3"]
    assert rows[1]["target_uri"] == "http://example.org/" and rows[1]["payload"] == b"WARC/1.0\r\n\r\nX"
    assert rows[2]["payload"] == b"y" * 40000
    assert read(data, lambda row: row["record_type"] == "resource") == rows[2:]
    with pytest.raises(ValueError):
        read(pack(b"no archive at all, but\r\n\r\nlines"))


class Counting(io.BytesIO):
    read_bytes = 0

    def readinto(self, buffer):
        n = super().readinto(buffer)
        self.read_bytes += n
        return n


def test_unwanted_payloads_are_skipped_unread():
    row = {"record_id": "urn:page:1", "target_uri": None, "payload_digest": "ab" * 20, "refers_to": "urn:page:2"}
    stored = random.Random(1).randbytes(1_000_000)  # hardly packs
    data = warc.pack_page(row | {"record_type": "response", "payload": stored}, "now") + warc.pack_page(row | {"record_type": "revisit", "payload": stored}, "now")
    raw = Counting(data)
    found = [warc.with_payload(*r) for r in warc.read_records(io.BufferedReader(raw, 1 << 14), lambda r: r["record_type"] == "revisit")]
    assert [(r["payload"], r["payload_bytes"], r["payload_digest"]) for r in found] == [(None, len(stored), "ab" * 20)]
    assert raw.read_bytes < len(data) / 10


def test_files_are_planned_by_size():
    plan = warc.plan_files([("a", 50), ("b", 200), ("c", 40), ("d", 30)], 100)
    assert [p.paths for p in plan] == [("b",), ("a", "c"), ("d",)]
    assert warc.plan_files([]) == []


def test_pages_come_back_with_revisits(spark, tmp_path):
    long, longer = "é" * 500, "z" * 200_000
    pages = [(1, "http://a", long), (2, None, long), (3, "http://c\r\nX: y", "short"), (4, "u", "short"), (5, "u", None), (6, "u", ""), (7, "u", longer), (None, "u", long), (2, "u", long)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, salt string").repartition(3)
    path = str(tmp_path / "archive")
    warc.write_archives(df, path)
    all_rows = warc.read_archives(spark, path)
    assert all_rows.where("record_type = 'warcinfo'").count() >= 1
    got = all_rows.where("record_type != 'warcinfo'").collect()
    own = sorted((r["record_id"], r["record_type"], r["refers_to"], bytes(r["payload"]).decode() if r["payload"] is not None else None, r["payload_bytes"]) for r in got)
    assert own == sorted(
        [("urn:page:1", "revisit", "urn:page:2", None, 1000), ("urn:page:", "revisit", "urn:page:2", None, 1000)]
        + [("urn:page:2", "response", None, long, 1000)] * 2
        + [(f"urn:page:{i}", "response", None, t, len(t)) for i, t in ((3, "short"), (4, "short"), (5, ""), (6, ""), (7, longer))]
    )
    assert all_rows.where("record_type = 'response' and record_id like '%:7' and block_bytes > 1000").count() == 1
    warc.write_archives(df.limit(0), path)
    assert warc.read_archives(spark, path).where("record_type != 'warcinfo'").count() == len(pages)


def test_filters_on_headers_reach_the_reader():
    reader = warc.WarcReader("/nowhere", [])
    known, unknown = ds.EqualTo(("record_type",), "response"), ds.EqualTo(("payload",), b"x")
    assert list(reader.pushFilters([known, unknown])) == [unknown] and reader.filters == [known]


def test_missing_and_empty_folders(spark, tmp_path):
    assert warc.read_archives(spark, str(tmp_path)).count() == 0
    with pytest.raises(Exception, match="FileNotFound"):
        warc.read_archives(spark, str(tmp_path / "none")).count()


def test_archived_pages_match_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same(warc.pages_archived(spark, folder), folder, warc.ARCHIVED_PAGES_SQL)
