"""Deterministic web archives (WARC 1.1) in sharded, compressed files.

Pages are range-sorted by id and written by the tasks that hold them. A file
is written under a temporary name, moved to its final name when it is full, and
listed in a manifest that Spark commits last; readers open listed files only.
Names and contents depend on the pages and the parameters alone, so a task that
runs again after a lost executor replaces a file by an equal one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitlake.llm.ranges import key_bounds, range_of

SHARD_BYTES = 256 << 20
#: Compressed; a full shard of web pages makes several files.
FILE_BYTES = 16 << 20
LEAST_REVISIT_BYTES = 1000
DATE = "1970-01-01T00:00:00Z"
READ_BYTES = 32 << 20
MANIFEST = "file string, records long, bytes long, sha256 string"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a folder; ``file:/x`` and plain paths are local."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def record(fields: dict[str, object], block: bytes) -> bytes:
    """One WARC record as a gzip member of its own."""
    fields = fields | {"Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def name_of(*parts: object) -> str:
    return f"<urn:uuid:{uuid.UUID(bytes=hashlib.sha256(repr(parts).encode()).digest()[:16], version=5)}>"


def page_record(page_id: int | None, url: str | None, html: str, refers_to: int | None) -> bytes:
    """A response with the whole payload, or a revisit that refers to an equal one."""
    payload = html.encode()
    sha1 = hashlib.sha1(payload).digest()
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return record({
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name_of(page_id, url, sha1),
        "WARC-Date": DATE,
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url) if url else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(sha1).decode(),
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Page-Id": page_id, "Page-Refers-To": refers_to, "Payload-Length": len(payload),
    }, http.encode() + (b"" if revisit else payload))


class ShardFiles:
    """Files of one shard: opened under a temporary name, rolled by their compressed size."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.files, self.folder = store(folder)
        self.shard, self.file_bytes, self.part, self.out = shard, file_bytes, 0, None

    def open(self) -> None:
        self.final = f"pages-{self.shard:06d}-{self.part:04d}.warc.gz"
        self.temporary = f"{self.folder}/.{self.final}.{uuid.uuid4().hex}"
        self.out = self.files.open_output_stream(self.temporary, compression=None)
        self.size, self.records, self.digest = 0, 0, hashlib.sha256()
        self.put(record({"WARC-Type": "warcinfo", "WARC-Record-ID": name_of(self.final), "WARC-Date": DATE,
                         "WARC-Filename": self.final, "Content-Type": "application/warc-fields"},
                        b"format: WARC File Format 1.1\r\n"))

    def put(self, data: bytes) -> None:
        self.out.write(data)
        self.digest.update(data)
        self.size += len(data)
        self.records += 1

    def add(self, data: bytes) -> Iterator[tuple]:
        if self.out and self.records > 1 and self.size + len(data) > self.file_bytes:
            yield from self.close()
        if not self.out:
            self.open()
        self.put(data)

    def close(self) -> Iterator[tuple]:
        if self.out:
            self.out.close()
            self.files.move(self.temporary, f"{self.folder}/{self.final}")
            yield self.final, self.records, self.size, self.digest.hexdigest()
            self.out, self.part = None, self.part + 1


def revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Pages whose html another page has too: ``page_id``, ``digest`` (SHA-256 of the html) and ``refers_to``.

    Of pages with equal html, all but that with the greatest id refer to it. Pages
    below ``least_bytes`` refer to nothing.
    """
    digests = pages.where(F.octet_length("html") >= least_bytes).select("page_id", F.sha2("html", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return (digests.join(first, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
            .select("page_id", "digest", "refers_to").where("refers_to is not null").distinct())


def write_archive(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES,
                  least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) to a new folder and return its manifest.

    A NULL html counts as empty. A page without an id or url gets a record
    without that field. Repeated rows are written as often as they occur.
    """
    spark = pages.sparkSession
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // shard_bytes))
    bounds = key_bounds(pages, "page_id", shards)
    files, inner = store(folder)
    files.create_dir(inner, recursive=True)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard: ShardFiles | None = None
        listed: list[tuple] = []
        noted, known = None, {}
        for batch in batches:
            for number, page_id, url, html, digest, refers_to in zip(*(batch[c].tolist() for c in batch)):
                page_id = whole(page_id)
                if digest is not None:
                    # Notes on a page come before the page.
                    known = (known if noted == (page_id,) else {}) | {digest: whole(refers_to)}
                    noted = (page_id,)
                    continue
                refers_to = known.get(hashlib.sha256(html.encode()).hexdigest()) if noted == (page_id,) else None
                if shard is None or shard.shard != number:
                    if shard:
                        listed += shard.close()
                    shard = ShardFiles(folder, number, file_bytes)
                listed += shard.add(page_record(page_id, url, html, refers_to))
        if shard:
            listed += shard.close()
        yield pd.DataFrame(listed, columns=["file", "records", "bytes", "sha256"])

    # The pages themselves are shuffled once; what they refer to comes to their shard as notes.
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    notes = revisits(rows, least_bytes)
    dealt = (rows.unionByName(notes, allowMissingColumns=True)
             .select(range_of(F.col("page_id"), bounds).alias("shard"), "page_id", "url", "html", "digest", "refers_to")
             .repartition(shards, "shard")
             .sortWithinPartitions("shard", "page_id", F.col("digest").asc_nulls_last(), "url", F.xxhash64("html")))
    dealt.mapInPandas(run, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def whole(value: float | int | None) -> int | None:
    """An id as an integer; pandas marks a missing one as NaN."""
    return None if value is None or value != value else int(value)


def records_in(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of a compressed archive."""
    with gzip.GzipFile(fileobj=stream) as data:
        while line := data.readline():
            if line != b"WARC/1.1\r\n":
                raise ValueError(f"not a record: {line[:40]!r}")
            fields = {}
            while (line := data.readline()) != b"\r\n":
                key, _, value = line.decode().rstrip("\r\n").partition(": ")
                fields[key] = value
            block = data.read(int(fields["Content-Length"]))
            if data.read(4) != b"\r\n\r\n":
                raise ValueError("a record does not end where its length says")
            yield fields, block


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The page records of all files in the manifest of an archive.

    Returns page id, url, record type, the page a revisit refers to, and length,
    SHA-1 (hex) and bytes of the payload. The bytes of a revisit are NULL.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    tasks = max(1, manifest.count())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, inner = store(folder)
        columns = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for name in batch["file"]:
                rows, held = [], 0
                with files.open_input_stream(f"{inner}/{name}", compression=None) as stream:
                    for fields, block in records_in(stream):
                        if fields["WARC-Type"] == "warcinfo":
                            continue
                        revisit = fields["WARC-Type"] == "revisit"
                        payload = None if revisit else block.partition(b"\r\n\r\n")[2]
                        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
                        rows.append((fields.get("Page-Id"), fields.get("WARC-Target-URI"), fields["WARC-Type"],
                                     fields.get("Page-Refers-To"), int(fields["Payload-Length"]) if revisit
                                     else len(payload), digest.hex(), payload))
                        held += len(block)
                        if held > READ_BYTES:
                            yield typed(rows, columns)
                            rows, held = [], 0
                yield typed(rows, columns)

    return manifest.repartition(tasks, "file").mapInPandas(run, RECORDS)


def typed(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=columns)
    for c in ("page_id", "refers_to"):
        frame[c] = pd.array([None if v is None else int(v) for v in frame[c]], "Int64")
    return frame
