"""Write pages as dictionary-compressed WARC archives and read them back.

Each task writes one archive.  It trains a Zstandard dictionary on the first
records of its share (``SAMPLE_BYTES`` of them), puts it into a leading
skippable frame and compresses every record into a frame of its own, so small
pages compress as if they were neighbours and each stays readable alone.

Spark's text writer stores the archives, which makes them appear only when
their task has committed and works on every file system Spark can write.  The
writer needs a separator between records: here an empty skippable frame, which
every Zstandard reader passes over.

Pages with equal payloads are stored once: the one with the largest id as
``response``, the others as ``revisit`` records that refer to it.  Revisits
keep the HTTP header, so the payload's length and digest can be read from each.

Defined results: a null payload is an empty one; a page without an id is a
response; rows that repeat a response's id and payload are responses too; a
null url leaves out the target; an empty table makes archives without records.
Very small shares are written without a dictionary, as the format allows.
"""

from __future__ import annotations

import base64
import io
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
EMPTY_FRAME = "P*M\x18\0\0\0\0"
SAMPLE_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
SAMPLE_PIECE = 2048
LEVEL = 3


def with_revisits(pages: DataFrame, page_id: str = "page_id", url: str = "url", payload: str = "html",
                  revisit_bytes: int = 0) -> DataFrame:
    """Pages as ``page_id, url, payload, digest, refers_to``; ``refers_to`` is
    null for responses.  Payloads under ``revisit_bytes`` are always responses."""
    body = F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8")
    records = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), body.alias("payload"),
                           F.sha1(body).alias("digest"))
    # Only payloads that occur more than once need a look-up, and it carries ids alone.
    repeated = (records.where(F.octet_length("payload") >= revisit_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("response_id"), F.count(F.lit(1)).alias("copies"))
                .where("copies > 1").drop("copies"))
    # A second join column deals both sides anew, so that a very common payload can be split.
    again = F.xxhash64("digest")
    return records.withColumn("again", again).join(repeated.withColumn("again", again).hint("shuffle_hash"), ["digest", "again"], "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("page_id") != F.col("response_id"), F.col("response_id")).alias("refers_to"))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One uncompressed WARC record."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload))
    block = http if refers_to is not None else http + payload
    name = "" if page_id is None else page_id
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{name}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of the records' common parts; None if they are too few."""
    pieces = [r[i:i + SAMPLE_PIECE] for r in records for i in range(0, len(r), SAMPLE_PIECE)]
    size = min(DICTIONARY_BYTES, sum(map(len, pieces)) // 16)
    return zstandard.train_dictionary(size, pieces, k=200, d=8) if size >= 1024 and len(pieces) >= 16 else None


def write_archives(records: DataFrame, path: str, date: str) -> None:
    """Write the rows of :func:`with_revisits` as archives in a new folder."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (record(*row.values(), date) for batch in batches for i in range(0, batch.num_rows, 100)
                for row in batch.slice(i, 100).to_pylist())
        sample, size = [], 0
        for one in rows:
            sample.append(one)
            size += len(one)
            if size >= SAMPLE_BYTES:
                break
        dictionary = train_dictionary(sample)
        frames, size = [], 0
        if dictionary:
            raw = zstandard.ZstdCompressor(level=19).compress(dictionary.as_bytes())
            frames.append(DICTIONARY_FRAME + len(raw).to_bytes(4, "little") + raw)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True)
        for one in chain(sample, rows):
            frames.append(compressor.compress(one))
            size += len(frames[-1])
            if size >= SAMPLE_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(frames, type=pa.binary())], names=["frame"])
                frames, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(frames, type=pa.binary())], names=["frame"])

    ordered = records.select("page_id", "url", "payload", "digest", "refers_to")
    (ordered.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", EMPTY_FRAME).text(path))


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive."""
    dictionary = None
    if data[:4] == DICTIONARY_FRAME:
        raw = data[8:8 + int.from_bytes(data[4:8], "little")]
        dictionary = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(raw))
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(io.BytesIO(data), read_across_frames=True))
    while stream.readline():
        head = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(": ")
            head[name] = value
        yield head, stream.read(int(head["Content-Length"]))
        stream.read(4)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of a folder of archives: ``page_id, url, record_type,
    refers_to, payload_bytes, payload_digest, payload`` (null for revisits)."""
    schema = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string, payload binary")
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [column.split()[0] for column in schema.split(", ")]

    def page(urn: str | None) -> int | None:
        number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def row(head: dict[str, str], block: bytes) -> tuple:
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return (page(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"], page(head.get("WARC-Refers-To")),
                size, head["WARC-Payload-Digest"].removeprefix("sha1:"), payload if head["WARC-Type"] == "response" else None)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, type=t) for x, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            for i in range(batch.num_rows):
                rows = []
                for head, block in parse_archive(batch.column(0)[i].as_py()):
                    rows.append(row(head, block))
                    if len(rows) == 500:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).where("length > 0").select("content").mapInArrow(parse, schema)
