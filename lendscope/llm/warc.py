"""Web archives (WARC 1.1, one gzip member a record) as a Spark data source, read and written.

The reader plans one task for each large file or group of small ones. Filters on
record type and header columns reach it: a record's headers are unpacked first,
and where they don't match, the payload is skipped. Archives written here state
each record's packed length in the ``sl`` field of its gzip header, so skipping
is a seek; in other archives the rest of the record is unpacked and thrown away.
"""

from __future__ import annotations

import base64
import datetime
import io
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F

from lendscope.llm.batches import small_batches
from lendscope.session import new_work_dir

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, content_type string, payload_digest string,"
    " refers_to string, block_bytes long, payload_bytes long, payload binary"
)
# columns known from a record's headers alone, and the header of each
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
TASK_BYTES = 128 << 20
FILE_BYTES = 512 << 20
STEP = 16 << 10
LEAST_REVISIT_BYTES = 1000
SALTS = 16

Fields = dict[str, str]


def _fields(head: bytes) -> Fields:
    """Header lines by lower-case name; a line that begins with a blank continues the one before."""
    lines = head.decode("utf-8", "replace").replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    pairs = (line.partition(":") for line in lines[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _hex_digest(value: str | None) -> str | None:
    """The digest without its label, in lower-case hex; SHA-1 digests are usually in base 32."""
    bare = (value or "").rpartition(":")[2]
    if len(bare) == 32:
        try:
            return base64.b32decode(bare.upper()).hex()
        except ValueError:
            pass
    return bare.lower() or None


def header_row(fields: Fields) -> dict:
    """The columns that a record's headers hold."""
    row = {column: fields.get(name.lower()) for column, name in HEADERS.items()}
    for column in ("record_id", "refers_to"):
        row[column] = row[column] and row[column].strip("<>")
    row["payload_digest"] = _hex_digest(row["payload_digest"])
    row["block_bytes"] = int(fields.get("content-length", 0))
    return row


def _plain_records(file: io.BufferedReader, wanted: Callable[[dict], bool]) -> Iterator[tuple[dict, bytes]]:
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record begins before byte {file.tell()}")
        head = [line]
        while (line := file.readline()).strip():
            head.append(line)
        row = header_row(_fields(b"".join(head)))
        if wanted(row):
            yield row, file.read(row["block_bytes"])
        else:
            file.seek(row["block_bytes"], io.SEEK_CUR)


def _stated_length(start: bytes) -> int | None:
    """A gzip member's whole length, if its header states one."""
    if len(start) < 24 or not start[3] & 4 or start[12:16] != b"sl\x08\x00":
        return None
    return struct.unpack("<I", start[16:20])[0]


def _packed_records(file: io.BufferedReader, wanted: Callable[[dict], bool]) -> Iterator[tuple[dict, bytes]]:
    at = 0
    while data := file.read(STEP):
        start, length, taken = at, _stated_length(data), len(data)
        unpack, out = zlib.decompressobj(31), bytearray()

        def more() -> bool:
            nonlocal data, taken
            if unpack.eof:
                return False
            data = unpack.unconsumed_tail or file.read(STEP)
            taken += 0 if unpack.unconsumed_tail else len(data)
            if not data:
                raise ValueError(f"the archive ends within the record at byte {start}")
            return True

        out += unpack.decompress(data, 1 << 10)
        while (end := out.find(b"\r\n\r\n")) < 0 and more():
            out += unpack.decompress(data, STEP)
        if end < 0 or not out.startswith(b"WARC/"):
            raise ValueError(f"no record begins at byte {start}")
        row = header_row(_fields(bytes(out[:end])))
        if wanted(row):
            while more():
                out += unpack.decompress(data)
            block = bytes(out[end + 4 : end + 4 + row["block_bytes"]])
            if len(block) < row["block_bytes"]:
                raise ValueError(f"the record at byte {start} is shorter than its headers say")
            yield row, block
        elif length is None:
            while more():
                unpack.decompress(data)
        at = start + (length or taken - len(unpack.unused_data))
        file.seek(at)


def read_records(file: io.BufferedReader, wanted: Callable[[dict], bool]) -> Iterator[tuple[dict, bytes]]:
    """``(header columns, block)`` of the records whose header columns are ``wanted``."""
    packed = file.peek(2)[:2] == b"\x1f\x8b"
    return (_packed_records if packed else _plain_records)(file, wanted)


def with_payload(row: dict, block: bytes) -> dict:
    """Split the HTTP headers off a block. A revisit has no payload, but its HTTP headers may state its length."""
    if not (row["content_type"] or "").startswith("application/http"):
        return row | {"payload_bytes": len(block), "payload": block}
    head, _, payload = block.partition(b"\r\n\r\n")
    if row["record_type"] != "revisit":
        return row | {"payload_bytes": len(payload), "payload": payload}
    stated = _fields(head).get("content-length", "")
    return row | {"payload_bytes": int(stated) if stated.isdigit() else None, "payload": None}


# what each filter asks of a column that isn't null
TESTS: dict[type, Callable] = {
    ds.EqualTo: lambda v, f: v == f.value,
    ds.EqualNullSafe: lambda v, f: v == f.value,
    ds.In: lambda v, f: v in f.value,
    ds.GreaterThan: lambda v, f: v > f.value,
    ds.GreaterThanOrEqual: lambda v, f: v >= f.value,
    ds.LessThan: lambda v, f: v < f.value,
    ds.LessThanOrEqual: lambda v, f: v <= f.value,
    ds.IsNotNull: lambda v, f: True,
    ds.StringStartsWith: lambda v, f: v.startswith(f.value),
    ds.StringEndsWith: lambda v, f: v.endswith(f.value),
    ds.StringContains: lambda v, f: f.value in v,
}


@dataclass
class Files(ds.InputPartition):
    paths: tuple[str, ...]


def plan_files(sizes: Sequence[tuple[str, int]], most: int = TASK_BYTES) -> list[Files]:
    """Files for each task: a large one alone, small ones together up to ``most`` bytes."""
    planned, group, held = [], [], 0
    for path, size in sorted(sizes, key=lambda s: (-s[1], s[0])):
        if group and held + size > most:
            planned.append(Files(tuple(group)))
            group, held = [], 0
        group.append(path)
        held += size
    return planned + ([Files(tuple(group))] if group else [])


class WarcReader(ds.DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns, self.filters = path, columns, []

    def pushFilters(self, filters):
        for f in filters:
            known = type(f) in TESTS and len(f.attribute) == 1 and f.attribute[0] in {*HEADERS, "block_bytes"}
            if known and getattr(f, "value", "") is not None:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[Files]:
        store, root = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(root)
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        files = store.get_file_info(fs.FileSelector(root)) if found.type == fs.FileType.Directory else [found]
        files = [f for f in files if f.type == fs.FileType.File and f.size and f.base_name[0] not in "._"]
        return plan_files([(f.path, f.size) for f in files]) or [Files(())]

    def read(self, partition: Files):
        store, _ = fs.FileSystem.from_uri(self.path)

        def wanted(row: dict) -> bool:
            values = ((row[f.attribute[0]], f) for f in self.filters)
            return all(v is not None and TESTS[type(f)](v, f) for v, f in values)

        for path in partition.paths:
            with store.open_input_file(path) as raw, io.BufferedReader(raw, 1 << 20) as file:
                for row, block in read_records(file, wanted):
                    full = with_payload(row, block)
                    yield tuple(full[c] for c in self.columns)


def pack_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member whose header states its length."""
    lines = [f"{name}: {' '.join(value.split())}" for name, value in fields.items() if value is not None]
    record = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    total = len(body) + 32
    if max(total, len(record)) >> 32:  # too long for the field
        start = b"\x1f\x8b\x08\x00" + bytes(5) + b"\xff"
    else:
        start = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff\x0c\x00sl\x08\x00" + struct.pack("<II", total, len(record))
    return start + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def pack_page(row: dict, now: str) -> bytes:
    """A ``response`` or ``revisit`` record of a row; a revisit leaves its payload out."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": now,
        "WARC-Target-URI": row["target_uri"],
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode(),
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": f"<{row['refers_to']}>" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
    }
    return pack_record(fields, http if revisit else http + payload)


@dataclass
class Written(ds.WriterCommitMessage):
    names: tuple[str, ...]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes under hidden names; files get their own names once every task has ended well."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        names, file = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if file is None or file.tell() >= FILE_BYTES:
                    if file:
                        file.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    file = store.open_output_stream(f"{root}/_{names[-1]}", compression=None)
                    about = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Date": now, "Content-Type": "application/warc-fields"}
                    file.write(pack_record(about, b"format: WARC File Format 1.1\r\n"))
                file.write(pack_page(row, now))
        if file:
            file.close()
        return Written(tuple(names))

    def commit(self, messages) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        for name in (n for m in messages if m for n in m.names):
            store.move(f"{root}/_{name}", f"{root}/{name}")

    def abort(self, messages) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        for name in (n for m in messages if m for n in m.names):
            store.delete_file(f"{root}/_{name}")


class WarcSource(ds.DataSource):
    """``spark.read.format("warc").load(path)``, and ``write.format("warc").mode("append").save(path)``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to; save with mode append")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to the session, and let its filters reach the reader."""
    small_batches(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame) -> DataFrame:
    """A record to write for each page (``page_id, url, html``); null html is an empty payload.

    Of pages with the same payload of at least ``LEAST_REVISIT_BYTES``, the one
    with the largest id (nulls lowest) is the response and the others revisit
    it. Rows that repeat that id are responses too.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    named = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    rows = pages.select("page_id", named.alias("record_id"), F.col("url").alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumn("payload_digest", F.sha1("payload"))
    long = rows.where(F.length("payload") >= LEAST_REVISIT_BYTES)
    copied = long.groupBy("payload_digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # a payload that very many pages share is dealt out over several partitions
    copied = copied.select("payload_digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
    joined = rows.join(copied, ["payload_digest", "salt"], "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    return joined.select(
        "record_id",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        "payload_digest",
        F.when(revisit, F.concat(F.lit("urn:page:"), F.col("first"))).alias("refers_to"),
        "payload",
    )


def write_archives(pages: DataFrame, path: str) -> None:
    """Add ``pages`` to the archives in the folder ``path``, which all executors must reach."""
    register(pages.sparkSession)
    page_records(pages).write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archive, or of all archives in the folder, ``path``."""
    register(spark)
    return spark.read.format("warc").load(path)


def pages_archived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, and list each page's record as read back from the archives.

    Digest and length of a response come from its payload, those of a revisit
    from its headers.
    """
    path = new_work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    records = read_archives(spark, path).where(F.col("record_type").isin("response", "revisit"))

    def page(c: str):
        return F.regexp_extract(c, "^urn:page:(.*)$", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), firsts AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 THEN max(page_id) OVER (PARTITION BY payload_digest) END AS first FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN first <> page_id OR page_id IS NULL AND first IS NOT NULL THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN first <> page_id OR page_id IS NULL AND first IS NOT NULL THEN first END AS refers_to
FROM firsts
"""
