"""Writing web pages to WARC archives, and reading them back.

Records are sorted by page id across shards. The borders between shards come from
a hash-chosen sample of the ids, so the same pages always give the same files.
Each record is a gzip member of its own with headers and digests made anew, and a
file ends when its compressed size reaches ``ROLL`` bytes. A task writes under a
temporary name and renames the file when it is whole; the manifest, written when
all tasks are done, lists the files that count. A task that runs twice renames
the same bytes to the same name.

Pages with equal payloads of ``SHARED_FROM`` bytes or more are stored once, as the
response with the largest page id; the others revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.common import saved, table
from hirelens.session import fresh_run_id, work_path

SHARED_FROM = 1000
ROLL = 32 << 20
SHARD = 32 << 20  # payload bytes of a shard, about
SAMPLE = 10_000  # page ids from which the borders of shards are taken
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _file_system(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root if "://" in root or root.startswith("file:") else f"file://{root}")


def record_name(page_id: int | None, url: str, payload: bytes) -> str:
    """The record id of a page; without a page id it is made from address and payload."""
    if page_id is not None:
        return f"<urn:page:{page_id}>"
    return f"<urn:sha1:{hashlib.sha1(url.encode() + hashlib.sha1(payload).digest()).hexdigest()}>"


def record(page_id: int | None, url: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed WARC record: a response, or a revisit of ``refers_to``."""
    digest = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    head = HTTP % len(payload)
    block = head if refers_to is not None else head + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_name(page_id, url, payload),
        "WARC-Date": date,
        "WARC-Target-URI": "".join(url.split()),
        "WARC-Payload-Digest": digest(payload),
        "WARC-Block-Digest": digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


class RollingFile:
    """Files of one shard: written under a temporary name, renamed when whole."""

    def __init__(self, root: str, shard: int) -> None:
        self.fs, self.root = _file_system(root)
        self.shard, self.number, self.out = shard, 0, None

    def write(self, data: bytes) -> None:
        if self.out is None:
            self.temporary = f"{self.root}/.{uuid.uuid4().hex}.tmp"
            self.out = self.fs.open_output_stream(self.temporary, compression=None)
            self.size, self.records, self.sum = 0, 0, hashlib.sha256()
        self.out.write(data)
        self.size += len(data)
        self.records += 1
        self.sum.update(data)

    def close(self) -> tuple[str, int, int, str]:
        """Name, bytes, records and SHA-256 of the file that is now whole."""
        name = f"pages-{self.shard:06d}-{self.number:04d}.warc.gz"
        self.out.close()
        self.fs.move(self.temporary, f"{self.root}/{name}")
        self.out, self.number = None, self.number + 1
        return name, self.size, self.records, self.sum.hexdigest()


MANIFEST = "file string, bytes long, records long, sha256 string"


def _written(batches: Iterator[pa.RecordBatch], root: str, date: str) -> Iterator[pa.RecordBatch]:
    """Write the sorted rows; a row without url tells what the pages after it with its id and digest revisit."""
    file, revisit = None, (None, None, None)

    def listed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in file.close()], ["file", "bytes", "records", "sha256"])

    for batch in batches:
        for row in zip(*(batch.column(c) for c in ("shard", "page_id", "digest", "refers_to", "url", "html"))):
            shard, page_id, digest, refers_to, url, html = (x.as_py() for x in row)
            if refers_to is not None:
                revisit = (page_id, digest, refers_to)
                continue
            if file and file.shard != shard:
                if file.out:
                    yield listed()
                file = None
            file = file or RollingFile(root, shard)
            same = revisit[:2] == (page_id, digest)
            file.write(record(page_id, url, html.encode(), revisit[2] if same else None, date))
            if file.size >= ROLL:
                yield listed()
    if file and file.out:
        yield listed()


def write_archives(pages: DataFrame, root: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) below folder ``root`` and return the
    manifest, stored beside the archives: one row per file.

    ``root`` is a new folder in a store that both Spark and pyarrow reach. NULL
    html is an empty payload, NULL url an empty address. Rows without page_id are
    named by address and payload; they revisit pages with an id, and are stored
    whole if no such page has their payload. Rows that repeat an id are written each.
    """
    store, folder = _file_system(root)
    store.create_dir(folder, recursive=True)
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(
        "page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"), F.sha1(html.cast("binary")).alias("digest")
    )
    # Pages without an id have no place in the order; a hash spreads them over the shards.
    pages = pages.withColumn("spread", F.when(F.col("page_id").isNull(), F.xxhash64("url", "digest")))
    narrow = saved(pages.select("page_id", "digest", "spread", F.octet_length("html").alias("size")), "page_digests")
    total = narrow.agg(F.sum("size")).first()[0] or 0
    shards = 1 + total // SHARD
    sample = sorted(r[0] for r in narrow.select("page_id").filter("page_id is not null").orderBy(F.xxhash64("page_id")).limit(SAMPLE).collect())
    borders = [sample[len(sample) * i // shards] for i in range(1, shards)] if sample else []
    shard = F.size(F.filter(F.array(*map(F.lit, borders)), lambda b: b <= F.col("page_id"))) if borders else F.lit(0)
    shard = F.when(F.col("page_id").isNull(), F.pmod("spread", F.lit(shards)).cast("int")).otherwise(shard)
    large = narrow.filter(F.col("size") >= SHARED_FROM)
    shared = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1 and refers_to is not null")
    others = large.join(shared, "digest").filter("not (page_id <=> refers_to)")
    revisits = others.select("page_id", "digest", "spread", "refers_to").distinct()
    rows = pages.unionByName(revisits, allowMissingColumns=True).withColumn("shard", shard)
    files = (
        rows.repartition(shards, "shard")
        .sortWithinPartitions("shard", "page_id", "digest", F.col("refers_to").desc_nulls_last(), "url")
        .mapInArrow(lambda batches: _written(batches, root, date), MANIFEST)
    )
    files.write.parquet(f"{root}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{root}/manifest")


def _records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive."""
    at = 0
    while at < len(data):
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            some = data[at : at + 65536]
            parts.append(unpacker.decompress(some))
            at += len(some)
        at -= len(unpacker.unused_data)
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, rest[: int(fields["Content-Length"])]


def read_archives(manifest: DataFrame, root: str) -> DataFrame:
    """Every record of the listed archives: page_id, url, record_type, refers_to,
    payload_bytes, payload_digest (hex SHA-1) and payload (NULL for a revisit)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _file_system(root)
        number = lambda name: int(name.rpartition(":")[2][:-1]) if name.startswith("<urn:page:") else None
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows = []
                with store.open_input_file(f"{folder}/{name}") as file:
                    for f, block in _records(file.read()):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        response = f["WARC-Type"] == "response"
                        digest = hashlib.sha1(payload).hexdigest() if response else base64.b32decode(f["WARC-Payload-Digest"][5:]).hex()
                        refers = None if response else number(f["WARC-Refers-To"])
                        rows.append((number(f["WARC-Record-ID"]), f["WARC-Target-URI"], f["WARC-Type"], refers, size, digest, payload if response else None))
                        if len(rows) == 500:
                            yield _batch(rows)
                            rows = []
                if rows:
                    yield _batch(rows)

    return manifest.select("file").repartition(F.col("file")).mapInArrow(read, ", ".join(f"{n} {t}" for n, t, _ in RECORD))


RECORD = [
    ("page_id", "long", pa.int64()), ("url", "string", pa.string()), ("record_type", "string", pa.string()),
    ("refers_to", "long", pa.int64()), ("payload_bytes", "long", pa.int64()), ("payload_digest", "string", pa.string()),
    ("payload", "binary", pa.binary()),
]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, _, t) in zip(zip(*rows), RECORD)], [n for n, _, _ in RECORD])


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``pages`` to archives in the shared working folder and list what
    the archives hold."""
    root = work_path(spark, "llm", "archives", fresh_run_id())
    manifest = write_archives(table(spark, data_dir, "pages"), root)
    return read_archives(manifest, root).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
