"""WARC archives as a Spark data source: one task a file, headers first, payloads only where wanted.

Importing the module needs no session; ``register(spark)`` makes ``spark.read.format("warc")`` and
``df.write.format("warc").mode("append")`` available. Archives are gzip files with one member a
record. Members written here carry their length (the gzip extra field ``sl``), so the reader can
go on to the next record without inflating a payload that nobody asked for. Archives by other
writers, compressed or not, are read too.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    WriterCommitMessage)

from rarerisk.llm.joins import small_if_counted

FIELDS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
          "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "payload_bytes": "X-Payload-Length"}
SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
DATE = "1970-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\n\r\n"
CHUNK = 1 << 16
BATCH_BYTES = 8 << 20


def digest(payload: bytes) -> str:
    """Base-32 SHA-1 of ``payload``, as archives write it."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def member(record: bytes) -> bytes:
    """``record`` as a gzip member that tells its own compressed and full length."""
    packer = zlib.compressobj(5, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    length = 10 + 2 + 12 + len(body) + 8
    head = b"\x1f\x8b\x08\x04" + bytes(4) + b"\x00\xff" + struct.pack("<H2sHII", 12, b"sl", 8, length, len(record) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def record(row: dict) -> bytes:
    """One WARC/1.1 record of a row with the columns of ``SCHEMA``; only responses carry their payload."""
    full = row["record_type"] == "response"
    block = HTTP + (row["payload"] or b"") if full else HTTP
    row = row | {"payload_digest": f"sha1:{row['payload_digest']}"}
    lines = [f"{name}: {' '.join(str(row[field]).split())}" for field, name in FIELDS.items() if row[field] is not None]
    lines += [f"WARC-Date: {DATE}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if not full:
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


class _Records:
    """Walks the records of an open archive; ``wanted`` decides on the headers whether to read on."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.at, self.size = file, 0, file.size()

    def _read(self, start: int, length: int) -> bytes:
        self.file.seek(start)
        return self.file.read(length)

    def __call__(self, wanted) -> Iterator[tuple[dict[str, str], bytes | None]]:
        while self.at < self.size:
            start = self._read(self.at, 24)
            yield from self._packed(start, wanted) if start[:2] == b"\x1f\x8b" else self._plain(wanted)

    def _packed(self, start: bytes, wanted) -> Iterator[tuple[dict[str, str], bytes | None]]:
        end = self.at + struct.unpack("<I", start[16:20])[0] if start[3] & 4 and start[12:14] == b"sl" else None
        inflate, at, out = zlib.decompressobj(31), self.at, bytearray()
        headers = body = None
        while not inflate.eof and (piece := self._read(at, min(CHUNK, (end or self.size) - at))):
            out += inflate.decompress(piece)
            at += len(piece)
            if headers is None and (body := out.find(b"\r\n\r\n")) >= 0:
                headers = parse_headers(out[:body])
                if not (keep := wanted(headers)) and end:
                    break
        if headers is None:
            if out.strip():
                raise ValueError(f"a record without a complete header at byte {self.at}")
        else:
            if not inflate.eof and (keep or not end):
                raise ValueError(f"an incomplete record at byte {self.at}")
            yield headers, bytes(out[body + 4:body + 4 + int(headers["content-length"])]) if keep else None
        self.at = end or at - len(inflate.unused_data)

    def _plain(self, wanted) -> Iterator[tuple[dict[str, str], bytes | None]]:
        out, at = bytearray(), self.at
        while (body := out.find(b"\r\n\r\n", 4)) < 0 and (piece := self._read(at, 4096)):
            out += piece
            at += len(piece)
        if body < 0:
            if out.strip():
                raise ValueError(f"a record without a complete header at byte {self.at}")
            self.at = self.size
            return
        headers = parse_headers(out[:body])
        start, length = self.at + body + 4, int(headers["content-length"])
        yield headers, self._read(start, length) if wanted(headers) else None
        self.at = start + length + 4


def parse_headers(raw: bytes | bytearray) -> dict[str, str]:
    """Header fields by lower-case name; the version line is left out."""
    pairs = (line.partition(":") for line in raw.decode("utf-8", "replace").strip().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


@dataclass
class _File(InputPartition):
    path: str


@dataclass
class _Written(WriterCommitMessage):
    path: str | None


class _Reader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.root, self.payloads = options["path"], options.get("payloads", "true").lower() != "false"
        self.allowed: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Conditions ``column = value`` and ``column in (...)`` on header columns are met before a payload is read."""
        for condition in filters:
            name = condition.attribute[0] if isinstance(condition, (EqualTo, In)) else None
            if name in FIELDS and name != "payload_bytes":
                values = {condition.value} if isinstance(condition, EqualTo) else set(condition.value)
                self.allowed[name] = self.allowed.get(name, values) & values
            else:
                yield condition

    def partitions(self) -> list[InputPartition]:
        store, root = fs.FileSystem.from_uri(self.root)
        listed = store.get_file_info(fs.FileSelector(root, recursive=True))
        return [_File(f.path) for f in listed if f.is_file and f.path.endswith((".warc", ".warc.gz"))] or [_File("")]

    def read(self, partition: _File) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        store, _ = fs.FileSystem.from_uri(self.root)
        schema = pa.schema([(f, pa.string()) for f in FIELDS if f != "payload_bytes"]
                           + [("payload_bytes", pa.int64()), ("payload", pa.binary())])
        rows, held = [], 0
        with store.open_input_file(partition.path) as file:
            for headers, block in _Records(file)(lambda h: self.payloads and h.get("warc-type") != "revisit" and self._fits(h)):
                if self._fits(headers):
                    row = self._fields(headers)
                    if block is not None:
                        row["payload"] = self._payload(headers, block)
                        row["payload_bytes"] = len(row["payload"])
                        if ":" not in (row["payload_digest"] or ":") and row["payload_digest"] != digest(row["payload"]):
                            raise ValueError(f"{partition.path}: the payload of {row['record_id']} does not match its digest")
                    rows.append(row)
                    held += len(block or b"") + 500
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _fields(self, headers: dict[str, str]) -> dict:
        row = {field: headers.get(name.lower()) for field, name in FIELDS.items()}
        # A digest by another method than SHA-1 keeps its prefix, and is not checked.
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
        row["payload_bytes"] = int(row["payload_bytes"]) if row["payload_bytes"] else None
        return row

    def _fits(self, headers: dict[str, str]) -> bool:
        row = self._fields(headers) if self.allowed else {}
        return all(row[field] in values for field, values in self.allowed.items())

    @staticmethod
    def _payload(headers: dict[str, str], block: bytes) -> bytes:
        http = headers.get("content-type", "").startswith("application/http")
        return block.partition(b"\r\n\r\n")[2] if http else block


class _Writer(DataSourceArrowWriter):
    """Each task writes one file under a name of its own; the files of the winning attempts get their final names."""

    def __init__(self, options: dict[str, str]):
        self.root = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, root = fs.FileSystem.from_uri(self.root)
        store.create_dir(root)
        path, file = f"{root}/part-{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            for row in range(len(batch)):
                file = file or store.open_output_stream(f"{path}.partial", compression=None)
                file.write(member(record(batch.slice(row, 1).to_pylist()[0])))
        if file:
            file.close()
        return _Written(path if file else None)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.root)
        for done in messages:
            if done and done.path:
                store.move(f"{done.path}.partial", done.path)

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Partial files keep their suffix, which no reader takes for an archive."""


class WarcDataSource(DataSource):
    """Options: ``path`` (a folder), and ``payloads`` (``false`` reads headers only)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _Reader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to: use mode append")
        return _Writer(dict(self.options))


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to ``spark``, with conditions pushed down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                    min_bytes: int = 0) -> DataFrame:
    """Rows of ``SCHEMA`` for ``pages``: one record a page, its text in UTF-8 as payload (null: empty).

    Of equal payloads of at least ``min_bytes`` bytes the page with the greatest id is the response
    and the others are revisits that refer to it. Rows that repeat this id are responses as well;
    if all ids of a group are null, all its records are responses. Other columns are not read.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("target_uri"), payload.alias("payload")).select(
        "*", F.sha1("payload").alias("sha1"), F.octet_length("payload").cast("long").alias("payload_bytes"))
    shared = (rows.where(F.col("payload_bytes") >= min_bytes).groupBy("sha1")
              .agg(F.max("id").alias("newest"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    joined = rows.join(small_if_counted(shared), "sha1", "left")
    revisit = F.col("newest").isNotNull() & ~F.col("id").eqNullSafe(F.col("newest"))
    return joined.select(
        page_urn(F.col("id")).alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(revisit, page_urn(F.col("newest"))).alias("refers_to"), base32("sha1").alias("payload_digest"),
        "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload"))


def page_urn(page_id: Column) -> Column:
    """Record id of a page; null ids give ``<urn:page:>``."""
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def page_of(urn: Column) -> Column:
    """The page id in a record id of ``page_urn``, or null."""
    return F.regexp_extract(urn, r"\A<urn:page:(-?\d+)>\z", 1).try_cast("long")


def base32(hexadecimal: str) -> Column:
    """Base-32 text of a 40-digit hexadecimal column: each five digits give four letters."""
    def letters(i: int) -> Column:
        bits = F.lpad(F.conv(F.substring(hexadecimal, 1 + 5 * i, 5), 16, 2), 20, "0")
        return F.concat(*(F.substring(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), F.conv(F.substring(bits, 1 + 5 * k, 5), 2, 10).cast("int") + 1, F.lit(1))
                          for k in range(4)))

    return F.concat(*map(letters, range(8)))
