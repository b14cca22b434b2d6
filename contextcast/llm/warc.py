"""WARC archives: write pages, normalise whole-file gzip archives, read records.

Many crawls store an archive as a single gzip stream, which can only be read from
its start. ``normalise`` inflates each such stream once, stores every record as a
gzip member of its own and writes an index of their offsets beside the archive,
for tools that fetch single records. ``read_records`` does not use the index: it
reads all records of whole archives.

Files are read and written by Spark's own sources, so archives can lie in any
store that Spark reaches. Its text writer ends each row with a separator; a gzip
member ends with a zero byte (records under 16 MB; others are followed by an
empty member), so a zero byte as the separator completes each member exactly.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contextcast.llm.common import read, stored
from contextcast.operators.sizing import broadcast_if_small
from contextcast.session import run_folder, ship_package

#: An archive is closed once it holds so many bytes.
ARCHIVE_BYTES = 32 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
EMPTY_MEMBER = gzip.compress(b"", 1, mtime=0)


def base32_sha1(text: Column) -> Column:
    """SHA-1 of the UTF-8 bytes in base32: 40 bits are 10 hexadecimal or 8 base32 digits."""
    digits = F.sha1(text)
    parts = [F.lpad(F.conv(F.substring(digits, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a WARC record per page; each file is a single gzip stream.

    Among pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the largest id is stored as a response and the others as revisits of it.
    A null html is an empty payload.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"\s", "%20").alias("url"),
                        payload.alias("payload"), base32_sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
    shared = rows.where(F.col("bytes") >= revisit_bytes).groupBy("digest").agg(
        F.max("id").alias("stored"), F.count("*").alias("times")).where("times > 1 and stored is not null").drop("times")
    # Few payloads repeat in most crawls. Then the pages stay where they are.
    rows = rows.join(broadcast_if_small(stored(shared, "shared_payloads")), "digest", "left")
    revisit = F.col("stored").isNotNull() & ~F.col("stored").eqNullSafe(F.col("id"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    block = F.concat(F.lit(HTTP), F.when(revisit, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("id")), F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\nPayload-Length: "), F.col("bytes").cast("string"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), name(F.col("stored")), F.lit(f"\r\nWARC-Profile: {PROFILE}"))
               ).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))  # the writer adds the last \n
    rows.select(record.alias("value")).write.option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(folder)


def headers(record: bytes) -> tuple[dict[str, str], bytes]:
    """The named fields of a WARC record, and what follows them."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}, rest


def records(lines: Iterator[bytes]) -> Iterator[bytes]:
    """Join the lines of archives into whole records, by their content length."""
    held, size, need = [], 0, None
    for line in lines:
        if not held and line in (b"", b"\r"):
            continue
        held.append(line)
        size += len(line) + 1
        if need is None and line == b"\r":
            length = headers(b"\n".join(held))[0].get("content-length")
            if not held[0].startswith(b"WARC/") or not (length or "").isdigit():
                raise ValueError(f"not a WARC record: {held[0][:80]!r}")
            need = size + int(length) + 4
        if need is not None and size >= need:
            held.append(b"")
            yield b"\n".join(held)
            held, size, need = [], 0, None
    if held:
        raise ValueError("the archive ends inside a record")


def members(archive: bytes) -> Iterator[bytes]:
    """The inflated gzip members of ``archive``, one after another."""
    data, at = memoryview(archive), 0
    while at < len(data):
        stream, parts = zlib.decompressobj(31), []
        while not stream.eof:
            piece = data[at:at + 4096]
            if not len(piece):
                raise ValueError("the archive ends inside a member")
            parts.append(stream.decompress(piece))
            at += len(piece) - len(stream.unused_data)
        yield b"".join(parts)


def normalise(source: str, target: str, spark: SparkSession, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Rewrite the archives in ``source`` with a gzip member per record and an index per archive.

    ``target`` gets a folder ``name=<archive>.warc.gz`` for each archive and
    ``name=<archive>.index`` for its index. A damaged archive fails the job.
    """
    ship_package(spark)

    def rewrite(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, at, out, held = TaskContext.get().partitionId(), 0, 0, [], 0
        for record in records(bytes(v) for frame in frames for v in frame["value"]):
            member = gzip.compress(record, 1, mtime=0)
            if member[-1]:
                member += EMPTY_MEMBER
            name = f"{part:05d}-{number:04d}"
            entry = {"record": headers(record)[0].get("warc-record-id"), "offset": at, "length": len(member)}
            out += [(f"{name}.warc.gz", at, member[:-1]), (f"{name}.index", at, json.dumps(entry).encode())]
            at, held = at + len(member), held + len(member)
            if at >= archive_bytes:
                number, at = number + 1, 0
            if held >= 4 << 20:
                yield pd.DataFrame(out, columns=["name", "at", "data"])
                out, held = [], 0
        if not at and not number:  # no records: an archive without any
            out = [(f"{part:05d}-0000.warc.gz", 0, EMPTY_MEMBER[:-1]), (f"{part:05d}-0000.index", 0, b"")]
        yield pd.DataFrame(out, columns=["name", "at", "data"])

    lines = spark.read.option("lineSep", "\n").text(source).select(F.col("value").cast("binary").alias("value"))
    rows = lines.mapInPandas(rewrite, "name string, at long, data binary").sortWithinPartitions("name", "at")
    rows.select("name", F.col("data").cast("string").alias("value")).write.option("lineSep", "\0").partitionBy("name").text(target)


def read_records(folder: str, spark: SparkSession) -> DataFrame:
    """Every record of the normalised archives in ``folder``, member by member.

    Gives ``record_id``, ``refers_to``, ``record_type``, ``url``, ``payload``,
    ``payload_bytes`` and ``payload_digest``; for a revisit the payload is null and
    the last two describe the payload it refers to. A stored payload that does not
    match its digest fails the job.
    """
    ship_package(spark)
    schema = ("record_id string, refers_to string, record_type string, url string, payload binary, "
              "payload_bytes long, payload_digest string")

    def unpack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame["content"]:
                out, held = [], 0
                for record in filter(None, members(content)):
                    fields, block = headers(record)
                    digest, size = fields["warc-payload-digest"].removeprefix("sha1:"), int(fields["payload-length"])
                    payload = None
                    if fields["warc-type"] == "response":
                        payload = block[:int(fields["content-length"])].partition(b"\r\n\r\n")[2]
                        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest or len(payload) != size:
                            raise ValueError(f"damaged payload in {fields['warc-record-id']}")
                    out.append((fields["warc-record-id"], fields.get("warc-refers-to"), fields["warc-type"],
                                fields["warc-target-uri"], payload, size, digest))
                    held += len(payload or b"")
                    if held >= 16 << 20:
                        yield pd.DataFrame(out, columns=[c.split()[0] for c in schema.split(", ")])
                        out, held = [], 0
                yield pd.DataFrame(out, columns=[c.split()[0] for c in schema.split(", ")])

    archives = spark.read.format("binaryFile").load(f"{folder}/name=*.warc.gz")
    return archives.select("content").mapInPandas(unpack, schema)


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives, and list the records that they hold."""
    folder = run_folder(spark, "warc")
    write_archives(read(spark, tables_dir, "pages"), f"{folder}/streams")
    normalise(f"{folder}/streams", f"{folder}/archives", spark)
    number = lambda c: F.regexp_extract(c, "(-?[0-9]+)>$", 1).try_cast("long")
    return read_records(f"{folder}/archives", spark).select(
        number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number(F.col("refers_to")).alias("refers_to"), "url")
