"""Web archives: WARC 1.1 records in Zstandard frames with a shared dictionary.

An archive file starts with a skippable frame that holds the dictionary and has
one frame for each record.  Spark's own text writer writes the files, so they
are committed as a whole and may lie in any store: every frame is a line, and
the line separator is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import hashlib
import re
import struct
from datetime import datetime, timezone
from itertools import islice
from typing import BinaryIO, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.llm.storage import located, reachable

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
FRAME_MAGIC = 0xFD2FB528
#: An empty skippable frame; all its bytes are ASCII.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
#: Smaller payloads are stored again instead of being referred to.
LEAST_SHARED = 100
#: The dictionary is trained on so many pages at most, and on so many characters of each.
DICTIONARY_PAGES, DICTIONARY_CHARS, DICTIONARY_BYTES = 1000, 16_000, 65_536
#: Archives are read in pieces of so many bytes, of which a frame's decoder gets so many at a time.
READ_BYTES, FRAME_PIECE = 1 << 20, 4096
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
                 "payload_bytes long, payload binary, error string")


class DamagedArchive(ValueError):
    """A record whose frame, headers or lengths are wrong."""


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit record without the payload if it refers to another page."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if refers_to is None else http
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", name(page_id)),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha256:{digest}")]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", name(refers_to)), ("WARC-Profile", REVISIT_PROFILE)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _headers(lines: bytes) -> dict[str, str]:
    pairs = [x.partition(": ") for x in lines.decode("utf-8", "replace").split("\r\n")]
    if any(not x[1] for x in pairs):
        raise DamagedArchive("a header line has no value")
    return {k.lower(): v for k, _, v in pairs}


def _number(fields: dict[str, str], name: str) -> int:
    if not fields.get(name, "").isdecimal():
        raise DamagedArchive(f"{name} is missing or no number")
    return int(fields[name])


def parse(data: bytes) -> tuple:
    """The columns of :data:`RECORD_SCHEMA` without the last, after checking headers, lengths and digest."""
    head, found, rest = data.partition(b"\r\n\r\n")
    first, _, lines = head.partition(b"\r\n")
    if first != b"WARC/1.1" or not found:
        raise DamagedArchive("no WARC/1.1 header")
    fields = _headers(lines)
    size = _number(fields, "content-length")
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise DamagedArchive(f"content-length is {size}, the block has {len(rest) - 4} bytes")
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        raise DamagedArchive(f"unknown record type {kind}")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    payload_bytes = _number(_headers(http.partition(b"\r\n")[2]), "content-length")
    method, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if method != "sha256":
        raise DamagedArchive("no SHA-256 digest of the payload")
    if kind == "response" and (len(payload) != payload_bytes or hashlib.sha256(payload).hexdigest() != digest):
        raise DamagedArchive("the payload differs from its length or digest")
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    return (page("warc-record-id"), fields.get("warc-target-uri"), kind, page("warc-refers-to"), digest, payload_bytes,
            payload if kind == "response" else None)


def frames(file: BinaryIO) -> Iterator[bytes]:
    """The content of every record frame, decoded with the dictionary of the leading skippable frame.

    The file is read piece by piece, so an archive may be of any size.
    """
    data, at, first, decompressor = b"", 0, True, zstandard.ZstdDecompressor()

    def take(n: int) -> bytes:
        nonlocal data, at
        if at + n > len(data):
            data, at = data[at:] + file.read(max(n, READ_BYTES)), 0
        taken = data[at:at + n]
        at += len(taken)
        return taken

    while head := take(8):
        if len(head) < 8:
            raise DamagedArchive("the archive ends inside a frame")
        magic, size = struct.unpack("<II", head)
        if magic in SKIPPABLE:
            content = take(size)
            if len(content) < size:
                raise DamagedArchive("the archive ends inside a skippable frame")
            if magic == DICTIONARY_MAGIC and first:
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
        elif magic == FRAME_MAGIC:
            one, content, some = decompressor.decompressobj(), [], head
            while True:
                try:
                    content.append(one.decompress(some))
                except zstandard.ZstdError as e:
                    raise DamagedArchive(str(e)) from e
                if one.eof:
                    break
                if not (some := take(FRAME_PIECE)):
                    raise DamagedArchive("the archive ends inside a record")
            at -= len(one.unused_data)
            yield b"".join(content)
        else:
            raise DamagedArchive("something other than a frame follows the last one")
        first = False


def _dictionary(pages: DataFrame, id_col: str, html_col: str) -> bytes:
    """A trained dictionary, or nothing where there are too few pages to train one."""
    # Pages are chosen by their ids alone, as the first rows of every task pass through the driver.
    chosen = (pages.where(F.col(html_col) != "").select(F.col(id_col).alias("chosen"), F.xxhash64(id_col).alias("order"))
              .orderBy("order").limit(DICTIONARY_PAGES).distinct())
    sample = pages.join(F.broadcast(chosen), F.col(id_col) == F.col("chosen"), "left_semi").groupBy(id_col).agg(
        F.min(F.substring(html_col, 1, DICTIONARY_CHARS)).alias("html"))
    texts = [r["html"].encode() for r in sample.where("html <> ''").orderBy(id_col).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", date: str | None = None) -> None:
    """Write one record for every page, one archive file for every task, under ``path``.

    Of pages with equal payloads of at least :data:`LEAST_SHARED` bytes, the one
    with the smallest id is stored and the others refer to it; rows that share
    that id are all stored.  A null payload is empty.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = _dictionary(pages, id_col, html_col)
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"))
    shared = (rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    refers = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first"))
    linked = rows.join(shared, "digest", "left").select("id", "url", "payload", "digest", refers.alias("refers"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frame = lambda x: pa.RecordBatch.from_arrays([pa.array(x, pa.binary())], names=["frame"])
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=trained)
        if dictionary:
            yield frame([struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary])
        for batch in batches:
            for at in range(0, len(batch), 200):
                columns = [x.to_pylist() for x in batch.slice(at, 200).columns]
                yield frame([compressor.compress(record(*row, date)) for row in zip(*columns)])

    (linked.mapInArrow(encode, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", 0).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``, with the columns of :data:`RECORD_SCHEMA`.

    A damaged record gives a row with only ``error`` set.  If its frame cannot
    be decoded, the rest of its file is lost and the row stands for all of it.
    Each archive is read by one task, piece by piece.  Only in stores that
    pyarrow cannot open does Spark load archives whole, which it refuses from
    2 GB on.
    """
    fields = [x.split() for x in RECORD_SCHEMA.split(", ")]
    kinds = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind] for _, kind in fields]

    def records(file: BinaryIO) -> Iterator[tuple]:
        try:
            for content in frames(file):
                try:
                    yield *parse(content), None
                except DamagedArchive as e:
                    yield *[None] * 7, str(e)
        except DamagedArchive as e:
            yield *[None] * 7, str(e)

    def batched(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        while some := list(islice(rows, 500)):
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*some), kinds)],
                                             names=[name for name, _ in fields])

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = located(path)
                with store.open_input_file(name) as file:
                    yield from batched(records(file))

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                yield from batched(records(pa.BufferReader(content.as_buffer())))

    files = spark.read.format("binaryFile").load(path).where("length > 0")
    known = files.agg(F.min("path").alias("path"), F.count("*").alias("n")).first()
    if known["path"] is None or reachable(known["path"]):
        # Spark lists many files in one task; reading them is dealt out.
        return files.select("path").repartition(max(known["n"], 1)).mapInArrow(read_files, RECORD_SCHEMA)
    return files.select("content").mapInArrow(read_contents, RECORD_SCHEMA)
