"""Write web pages as WARC archives and read them back.

Records are sorted by page_id into ranges of equal size, found by counting, so
the same pages always give the same files.  A range's writer starts a new file
whenever the compressed size reaches the limit.  Files are written under a
temporary name and renamed when complete; a retried task writes the same bytes
again.  The manifest, written last, lists the files that count.

Of pages with equal payloads only one is stored in full; the others become
revisit records that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.sharding import position, splitters
from marketlens.session import materialize, run_dir

#: Compressed bytes at which a file is closed.
FILE_BYTES = 256 << 20
#: Ranges that are written side by side: this many, and one more for each RANGE_BYTES of payload.
RANGES, RANGE_BYTES = 256, 1 << 30
#: Compressed bytes that a task reads, about, once there is more for each core.
READ_BYTES = 64 << 20
#: Smallest payload that is worth a reference.
LEAST_REVISIT = 100
#: Pages carry no capture time; a fixed one keeps archives reproducible.
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, bytes long"
RECORDS = "page_id long, url string, payload string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _id(name: str | None) -> int | None:
    return int(name[10:-1]) if name and name[10:-1] else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record, compressed as a gzip member of its own."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _name(page_id), "WARC-Date": DATE}
    if url is not None:
        # a line break in a URL would end the header
        head["WARC-Target-URI"] = url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        head |= {"WARC-Refers-To": _name(refers_to), "WARC-Profile": PROFILE}
    head |= {"WARC-Payload-Digest": f"sha256:{digest}", "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
             "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _headers(file: gzip.GzipFile) -> dict[str, str]:
    """Header fields up to the empty line, names in lower case."""
    found = {}
    while line := file.readline().strip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        found[name.lower()] = value
    return found


def read_records(file: gzip.GzipFile) -> Iterator[tuple]:
    """The records of an archive, digests checked, in the columns of RECORDS."""
    while file.readline():
        head = _headers(file)
        block = file.read(int(head["content-length"]))
        file.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest, kind = head["warc-payload-digest"].removeprefix("sha256:"), head["warc-type"]
        if f"sha256:{hashlib.sha256(block).hexdigest()}" != head["warc-block-digest"] or kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"damaged record {head['warc-record-id']}")
        url = head.get("warc-target-uri")
        yield (_id(head["warc-record-id"]), url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
               payload.decode() if kind == "response" else None, size, digest, kind, _id(head.get("warc-refers-to")))


def write_archives(pages: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives under ``path`` and return the manifest: file, records, bytes.

    Of equal payloads of at least 100 bytes the one with the smallest page_id is
    a response and the others are revisits of it; smaller ones are responses.  A
    null html is an empty payload.  Rows that repeat the smallest page_id are
    responses too, and so are rows without a page_id whose payload no other has.
    """
    html = F.coalesce("html", F.lit(""))
    named = pages.select("page_id", F.sha2(html, 256).alias("digest"), F.octet_length(html).cast("long").alias("size"))
    named = materialize(named, "page_digests")
    large = named.where(F.col("size") >= LEAST_REVISIT)
    first = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL")
    # a page's reference travels as a row of its own, just before the page, so that pages move only once
    refers = large.join(first, "digest").where(~F.col("page_id").eqNullSafe(F.col("first"))).select("page_id", "digest", "first").distinct()
    key = F.coalesce("page_id", F.lit(-1))
    ranges = RANGES + (named.agg(F.sum("size")).first()[0] or 0) // RANGE_BYTES
    cuts = splitters(named.select(key.alias("key"), (F.col("size") + 500).alias("bytes")), ranges)
    rows = (pages.select("page_id", F.lit(None).cast("string").alias("digest"), F.lit(None).cast("long").alias("first"), "url", html.alias("html"))
            .unionByName(refers, allowMissingColumns=True).withColumn("range", position(key, cuts))
            .repartition("range").sortWithinPartitions("range", "page_id", F.col("html").isNotNull(), "url", "html"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(path)
        refers: dict[tuple, int] = {}
        out, temporary, name, part, now, records, size = None, "", "", 0, None, 0, 0

        def close() -> pa.RecordBatch:
            out.close()
            store.move(temporary, f"{root}/{name}")
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([records]), pa.array([size])], names=["file", "records", "bytes"])

        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "digest", "first", "url", "html", "range")]
            for row in zip(*columns, strict=True):
                page_id, digest, first, url, html, where = (x.as_py() for x in row)
                if html is None:
                    refers = {k: v for k, v in refers.items() if k[0] == page_id} | {(page_id, digest): first}
                    continue
                if out and (where != now or size >= file_bytes):
                    yield close()
                    out, part = None, part + 1 if where == now else 0
                if not out:
                    now, name, records, size = where, f"pages-{where:06d}-{part:05d}.warc.gz", 0, 0
                    temporary = f"{root}/.{name}.{uuid.uuid4().hex}"
                    out = store.open_output_stream(temporary, compression=None)
                payload = html.encode()
                digest = hashlib.sha256(payload).hexdigest()
                data = record(page_id, url, payload, digest, refers.get((page_id, digest)))
                out.write(data)
                records, size = records + 1, size + len(data)
        if out:
            yield close()

    store, root = fs.FileSystem.from_uri(path)
    store.create_dir(root)
    rows.mapInArrow(write, MANIFEST).write.parquet(f"{path}/manifest")
    return pages.sparkSession.read.parquet(f"{path}/manifest")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives that the manifest under ``path`` lists.  A revisit has no payload of
    its own; its size and digest are those of the page as it was served."""
    names = [f.split()[0] for f in RECORDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(path)
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

        for names_of in batches:
            for name in names_of.column("file").to_pylist():
                with store.open_input_file(f"{root}/{name}") as raw, gzip.GzipFile(fileobj=raw) as file:
                    rows, size = [], 0
                    for found in read_records(file):
                        rows.append(found)
                        size += len(found[2] or "")
                        if size > 8 << 20:
                            yield batch(rows)
                            rows, size = [], 0
                    if rows:
                        yield batch(rows)

    manifest = spark.read.parquet(f"{path}/manifest")
    files, size = manifest.agg(F.count("*"), F.sum("bytes")).first()
    # the list is short but names much data, so the size of the archives sets the tasks
    tasks = min(files, spark.sparkContext.defaultParallelism + (size or 0) // READ_BYTES)
    return manifest.select("file").repartition(max(1, tasks)).mapInArrow(read, RECORDS)


def archive_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and list each page's record."""
    path = run_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
