"""Web archives: writing pages, and turning single-stream archives into seekable ones.

An archive compressed as one gzip stream can only be read from its start.  The
normaliser inflates each such file once, writes every record as a gzip member
of its own, and lists the members' offsets in an index file beside the archive,
so that any record can be fetched by itself.

Files are written by Spark's text writer, which commits them on any file system
and ends every row with a fixed separator: for plain archives the two line ends
that follow a record, for members the zero byte that a gzip member ends with.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultmart.sources.tables import name_parts, new_work_dir

END = b"\r\n\r\n"
CHUNK = 1 << 16
#: A gzip member without content: follows a record of 16 MiB or more, whose own member ends in another byte than zero.
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff0300") + bytes(8)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _field(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    least_revisit: int = 1000,
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write every page as a WARC record, one gzip stream per file.

    Of pages with equal payloads of at least ``least_revisit`` bytes the one
    with the largest key is a response with the payload; the others are
    revisits that refer to it.  Rows that share that key are all responses.  A
    null payload is empty, a null key or url leaves its field out, and a page
    without a key is a response unless a keyed page has its payload.
    """
    spark = pages.sparkSession
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(
        F.col(key).alias("key"), F.regexp_replace(url, r"\s", "%20").alias("url"), body.alias("body"),
        F.sha1(body).alias("digest"), F.octet_length(body).alias("size"),
    )
    copies = (
        rows.where(F.col("size") >= least_revisit).groupBy("digest")
        .agg(F.max("key").alias("first"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    )
    # Stored first, so that its size is known when the join is planned.
    stored = new_work_dir(spark, "page-copies")
    copies.write.parquet(stored)
    rows = rows.join(spark.read.parquet(stored), "digest", "left")
    revisit = F.coalesce(~F.col("first").eqNullSafe(F.col("key")) & F.col("first").isNotNull(), F.lit(False))
    name = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    block = F.when(revisit, answer).otherwise(F.concat(answer, "body"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", name(F.col("key"))),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _field("WARC-Refers-To", F.when(revisit, name(F.col("first")))),
        _field("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        F.lit("Content-Length: "), F.octet_length("block"), F.lit("\r\n\r\n"), F.col("block"),
    )
    records = rows.withColumn("block", block).select(record.alias("value"))
    records.write.option("lineSep", END.decode()).option("compression", "gzip").text(folder)
    name_parts(spark, folder, ".warc.gz")


def inflated(content: bytes) -> Iterator[bytes]:
    """The content of a gzip file in pieces, whether it is one member or many."""
    view, at, member = memoryview(content), 0, zlib.decompressobj(31)
    while at < len(view):
        piece = view[at : at + CHUNK]
        yield member.decompress(piece)
        at += len(piece)
        if member.eof:
            at -= len(member.unused_data)
            member = zlib.decompressobj(31)


def records(pieces: Iterator[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """(header, block) of each WARC record of a stream."""
    held, need = bytearray(), 0
    for piece in pieces:
        held += piece
        while len(held) > need:
            head = held.find(END)
            if head < 0:
                break
            header = bytes(held[:head])
            start = head + len(END)
            need = start + int(fields(header)["content-length"]) + len(END)
            if len(held) < need:
                need -= 1
                break
            yield header, bytes(held[start : need - len(END)])
            del held[:need]
            need = 0
    if held:
        raise ValueError(f"the archive ends within a record, after {len(held)} of its bytes")


def fields(header: bytes) -> dict[str, str]:
    """The named fields of a header, names in lower case."""
    pairs = (line.split(":", 1) for line in header.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, value in pairs}


def gzip_member(data: bytes, level: int = 6) -> bytes:
    """The data as gzip, ending in a zero byte."""
    pack = zlib.compressobj(level, zlib.DEFLATED, 31)
    member = pack.compress(data) + pack.flush()
    return member if member[-1] == 0 else member + EMPTY_MEMBER


def normalise(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite the archives in ``source`` with one gzip member per record.

    ``target`` gets the folders ``archives`` (00000.warc.gz, ...) and ``index``
    (00000.json, ...), whose rows name each record's archive, offset and length.
    A source file is held by one task while it is inflated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, at = f"{TaskContext.get().partitionId():05d}.warc.gz", 0
        out: list[tuple] = []
        for batch in batches:
            for content in batch.column(0):
                for header, block in records(inflated(content.as_buffer())):
                    member = gzip_member(header + END + block + END)
                    named = fields(header)
                    out.append((member[:-1], archive, at, len(member), named.get("warc-record-id"), named.get("warc-type"), named.get("warc-target-uri")))
                    at += len(member)
                    if len(out) == 256:
                        yield rows(out)
                        out = []
        if out:
            yield rows(out)

    def rows(out: list[tuple]) -> pa.RecordBatch:
        types = [pa.binary(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    schema = "member binary, archive string, offset bigint, length bigint, record_id string, type string, url string"
    names = [c.split()[0] for c in schema.split(", ")]
    files = spark.read.format("binaryFile").load(source).select("content")
    # Kept on disk, so that archives and index come from one pass and have the same order.
    members = files.mapInArrow(run, schema).persist(StorageLevel.DISK_ONLY)
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(f"{target}/archives")
    members.drop("member").write.json(f"{target}/index")
    members.unpersist()
    name_parts(spark, f"{target}/archives", ".warc.gz")
    name_parts(spark, f"{target}/index", ".json")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in a folder.

    Columns: record_id, type, url, refers_to, payload_digest (as the record
    declares it), payload_length (as the HTTP header declares it) and payload,
    which is null for revisits.
    """
    schema = (
        "record_id string, type string, url string, refers_to string, payload_digest string, payload_length bigint, payload binary"
    )
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]

    def row(header: bytes, block: bytes) -> tuple:
        named = fields(header)
        http, _, payload = block.partition(END)
        length = fields(http).get("content-length")
        return (
            named.get("warc-record-id"), named.get("warc-type"), named.get("warc-target-uri"), named.get("warc-refers-to"),
            named.get("warc-payload-digest"), int(length) if length else None,
            None if named.get("warc-type") == "revisit" else payload,
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                out = []
                for header, block in records(inflated(content.as_buffer())):
                    out.append(row(header, block))
                    if len(out) == 256:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
                        out = []
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, schema)
