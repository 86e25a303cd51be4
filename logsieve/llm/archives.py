"""Convert legacy ARC archives of web captures to WARC, and read WARC archives.

An ARC file opens with a version block that names the fields of its records: five
in version 1, ten in version 2.  Each record is a header line, a body of the
length that the line declares, and a line break.  The converter follows these
lengths and gives every capture what WARC asks for and ARC lacks: a record id, an
ISO time, a record type, and digests.  Of captures with the same payload only the
latest keeps it; the others become revisits of it.

Archives are gzip files, so Spark gives each one to a single task, which reads
it as a stream of lines.  Bodies are put together again from the lines, and only
one record at a time is held whole.
"""

from __future__ import annotations

import uuid
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from hashlib import sha1
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.tables import written

FIELDS = {
    "1": "URL IP-address Archive-date Content-type Archive-length",
    "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}
CAPTURE = "record_id string, uri string, ip string, captured string, digest string, head binary, payload binary"
RECORD = "record_id string, type string, uri string, captured string, refers_to string, digest string, payload_bytes long, head binary, payload binary"
END = b"\r\n\r\n"
# Fast compression: the archives are read again soon.
GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


class Stream:
    """Bytes of a file whose lines come one by one, without their line breaks."""

    def __init__(self, lines: Iterable[bytes]):
        self.lines, self.rest, self.at = iter(lines), b"", 0

    def _next(self) -> bytes | None:
        """What is left of the current line, or the next line, with its line break; None at the end."""
        got, self.rest = self.rest, b""
        if not got and (line := next(self.lines, None)) is not None:
            got = line + b"\n"
        return got or None

    def line(self) -> bytes | None:
        got = self._next()
        self.at += len(got or b"")
        return got and got[:-1]

    def read(self, size: int) -> bytes:
        parts, left = [], size
        while left > 0:
            part = self._next()
            if part is None:
                raise ValueError("the archive ends within a record")
            parts.append(part[:left])
            self.rest = part[left:]
            left -= len(parts[-1])
        self.at += size
        return b"".join(parts)


def sha1_of(data: bytes) -> str:
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def split_http(uri: str, body: bytes) -> tuple[bytes, bytes]:
    """HTTP status and header lines, with the blank line after them, and the payload."""
    if uri.lower().startswith("http") and body.startswith(b"HTTP/"):
        head, blank, payload = body.partition(END)
        return head + blank, payload
    return b"", body


def arc_captures(name: str, lines: Iterable[bytes]) -> Iterator[tuple]:
    """The captures of one ARC file.  Its version block decides how header lines are read."""
    stream, fields = Stream(lines), []
    while True:
        at, header = stream.at, stream.line()
        if header is None:
            return
        if not header:
            continue
        if header.startswith(b"filedesc://"):
            block = stream.read(int(header.rsplit(b" ", 1)[1])).decode().split("\n")
            fields = FIELDS[block[0].split(" ")[0]].split(" ")
            continue
        if not fields:
            raise ValueError(f"{name} does not open with a version block")
        row = dict(zip(fields, header.decode("utf-8", "replace").rsplit(" ", len(fields) - 1)))
        head, payload = split_http(row["URL"], stream.read(int(row["Archive-length"])))
        captured = datetime.strptime(row["Archive-date"], "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}>"
        yield record_id, row["URL"], row["IP-address"], captured, sha1_of(payload), head, payload


def warc_record(fields: dict[str, object], block: bytes) -> bytes:
    """A record without the two line breaks that end it; fields that are None are left out."""
    lines = [b"WARC/1.1", *(f"{k}: {v}".encode() for k, v in fields.items() if v is not None), f"Content-Length: {len(block)}".encode()]
    return b"\r\n".join(lines) + END + block


def warc_records(name: str, lines: Iterable[bytes]) -> Iterator[tuple]:
    """The response, resource and revisit records of one WARC file."""
    stream = Stream(lines)
    while (line := stream.line()) is not None:
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := (stream.line() or b"").rstrip(b"\r")):
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if fields["warc-type"] == "warcinfo":
            continue
        head, payload = split_http(fields["warc-target-uri"], block)
        revisit = fields["warc-type"] == "revisit"
        size = int(fields["payload-length"]) if revisit else len(payload)
        digest = fields["warc-payload-digest"] if revisit else sha1_of(payload)
        yield (fields["warc-record-id"], fields["warc-type"], fields["warc-target-uri"], fields["warc-date"], fields.get("warc-refers-to"), digest, size, head, None if revisit else payload)


def _read(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    columns = [c.split(" ")[0] for c in schema.split(", ")]
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary"), F.col("_metadata.file_name").alias("file"))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every = (row for batch in batches for row in zip(batch["file"], batch["value"]))
        rows, held = [], 0
        for name, own in groupby(every, key=lambda row: row[0]):
            for row in parse(name, (line for _, line in own)):
                rows.append(row)
                held += len(row[-1] or b"")
                if held > 8_000_000 or len(rows) >= 5000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
        yield pd.DataFrame(rows, columns=columns)

    return lines.mapInPandas(records, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The captures in a folder of ``.gz`` ARC files of either version."""
    return _read(spark, path, arc_captures, CAPTURE)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records in a folder of ``.gz`` WARC files.  Revisits have the length and digest of the full payload, and no payload."""
    return _read(spark, path, warc_records, RECORD)


def write_records(records: DataFrame, path: str, end: bytes) -> None:
    """Write a binary column to gzip files, a file for each task, with the same bytes after every record."""
    records.select(F.col(records.columns[0]).cast("string")).write.options(lineSep=end.decode(), **GZIP).text(path)


def convert_arc(spark: SparkSession, source: str, target: str, least_bytes: int = 0) -> None:
    """Convert a folder of ARC files to WARC files.

    Of captures with equal payloads of at least ``least_bytes`` the latest is a
    response (a resource if it is not HTTP), and the others revisit it; of those
    at the same time, the one with the greatest record id counts as the latest.
    """
    captures = read_arc(spark, source)
    latest = captures.where(F.length("payload") >= least_bytes).groupBy("digest").agg(F.count("*").alias("n"), F.max(F.struct("captured", "record_id", "uri")).alias("latest"))
    # Most payloads are unique, so what is left is small and can be joined without moving the others.
    repeated = written(latest.where("n > 1").select(F.col("digest").alias("of"), "latest"), "repeated-payloads")
    typed = captures.join(repeated, (F.col("digest") == F.col("of")) & (F.length("payload") >= least_bytes), "left")
    typed = typed.withColumn("revisits", F.coalesce(F.col("latest.record_id") != F.col("record_id"), F.lit(False)))
    rows = typed.select("record_id", "uri", "ip", "captured", "digest", "head", F.when(~F.col("revisits"), F.col("payload")).alias("payload"), F.length("payload").alias("size"),
                        F.when(F.col("revisits"), F.col("latest")).alias("first")).select("*", F.col("first.record_id").alias("refers_to"), F.col("first.uri").alias("refers_uri"), F.col("first.captured").alias("refers_date")).drop("first")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        info = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": now, "Content-Type": "application/warc-fields"}
        yield pd.DataFrame({"record": [warc_record(info, b"format: WARC file version 1.1\r\n")]})
        for batch in batches:
            out = []
            for r in batch.itertuples(index=False):
                revisit = r.refers_to is not None
                block = r.head if revisit else r.head + r.payload
                out.append(warc_record({
                    "WARC-Type": "revisit" if revisit else "response" if r.head else "resource",
                    "WARC-Record-ID": r.record_id, "WARC-Date": r.captured, "WARC-Target-URI": r.uri, "WARC-IP-Address": r.ip,
                    "WARC-Payload-Digest": r.digest, "WARC-Block-Digest": sha1_of(block),
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
                    "WARC-Refers-To": r.refers_to, "WARC-Refers-To-Target-URI": r.refers_uri, "WARC-Refers-To-Date": r.refers_date,
                    "Payload-Length": r.size, "Content-Type": "application/http; msgtype=response" if r.head else "application/octet-stream",
                }, block))
            yield pd.DataFrame({"record": out})

    write_records(rows.mapInPandas(write, "record binary"), target, END)
