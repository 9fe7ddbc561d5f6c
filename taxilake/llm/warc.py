"""Web pages as WARC 1.1 archives: deterministic shards, revisit records and an atomic commit.

Records are sorted by page id into shards of about equal payload and written to files that
roll over by compressed size. Every task writes under a temporary name of its own; the driver
renames the files that successful tasks report and writes the manifest last, so a folder
without a manifest is not a finished archive, and a lost or repeated task leaves no trace in it.
The same pages always give the same bytes.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import os
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm.scratch import Scratch
from taxilake.operators.joins import size_checked_join

#: Payload bytes of a shard, compressed bytes at which a file ends, and the smallest payload
#: that a revisit record may stand for.
SHARD_BYTES = 32 << 20
FILE_BYTES = 256 << 20
SMALLEST_REVISIT = 100
MANIFEST = "manifest.json"
_DATE = "2000-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder; Spark's names for S3 are accepted."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record as bytes. A revisit (``refers_to`` given) keeps the HTTP header without the payload."""
    name = lambda page: f"<urn:page:{'' if page is None else page}:{digest[:32]}>"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if refers_to is not None else payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {name(page_id)}",
        f"WARC-Date: {_DATE}",
        f"WARC-Target-URI: {quote(url or 'urn:none', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        *([f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {name(refers_to)}"] if refers_to is not None else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write(folder: str, file_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        attempt = f"{root}/_temporary/{uuid.uuid4().hex}"
        store.create_dir(attempt)
        out, shard, number, done = None, None, 0, []

        def close() -> None:
            if out:
                out.close()
                done[-1]["sha256"] = done[-1].pop("hash").hexdigest()

        for batch in batches:
            for row in batch.to_pylist():
                data = record(row["page_id"], row["url"], (row["html"] or "").encode(), row["digest"], row["refers_to"])
                data = gzip.compress(data, 6, mtime=0)
                if row["shard"] != shard or done[-1]["bytes"] + len(data) > file_bytes:
                    close()
                    number = number + 1 if row["shard"] == shard else 0
                    shard = row["shard"]
                    name = f"pages-{shard:06d}-{number:05d}.warc.gz"
                    out = store.open_output_stream(f"{attempt}/{name}", compression=None)
                    done.append({"name": name, "written": f"{attempt}/{name}", "records": 0, "bytes": 0, "hash": hashlib.sha256()})
                out.write(data)
                done[-1]["records"] += 1
                done[-1]["bytes"] += len(data)
                done[-1]["hash"].update(data)
        close()
        if done:
            yield pa.RecordBatch.from_pylist(done)

    return run


def _order_key(page_id: Column, digest: Column) -> Column:
    """Text that sorts like page id (nulls first), then digest."""
    number = F.lpad(F.hex(page_id.bitwiseXOR(F.lit(-(2**63)))), 16, "0")
    return F.concat(F.coalesce(number, F.lit("0" * 16)), F.lower(digest))


def _cut_shards(keys: DataFrame, shard_bytes: int) -> tuple[int, int, DataFrame]:
    """Cut the sorted keys into shards of about equal bytes: their number, and a table to find them by.

    Bytes are summed per beginning of the keys, and beginnings that hold more than a shard are
    divided again by longer ones, so neither a gap in the ids nor a frequent id fills a shard. The
    cuts follow from the pages alone. Only records of one id and payload stay together. The table
    has, for each of at most 4,096 first beginnings (``step``, of the length returned), the shard
    that it starts in and the keys at which further ones begin.
    """
    def sums(rows: DataFrame, prefix: Column) -> list:
        return rows.groupBy(prefix.alias("prefix")).agg(F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high")).collect()

    low, high = keys.agg(F.min("key"), F.max("key")).first()
    length = len(os.path.commonprefix([low or "", high or ""])) + 3
    parts, open_ = {}, sums(keys, F.substring("key", 1, length))
    first = sorted(part["prefix"] for part in open_)
    while open_:
        large = {part["prefix"]: part for part in open_ if part["size"] > shard_bytes and part["low"] != part["high"]}
        parts |= {part["prefix"]: part["size"] for part in open_ if part["prefix"] not in large}
        if not large:
            break
        longer = [(k, len(k), len(os.path.commonprefix([part["low"], part["high"]])) + 2) for k, part in large.items()]
        table = keys.sparkSession.createDataFrame(longer, "old string, size_old int, size_new int")
        # Beginnings that are divided are no more than there are shards.
        inside = keys.join(F.broadcast(table), F.expr("substring(key, 1, size_old) = old"))
        open_ = sums(inside, F.expr("substring(key, 1, size_new)"))
    shard, filled, bases, bounds = 0, 0, {}, defaultdict(list)
    for prefix, size in sorted(parts.items()):
        step = prefix[:length]
        if filled and filled + size > shard_bytes:
            shard, filled = shard + 1, 0
            if step in bases:
                bounds[step].append(prefix)
        bases.setdefault(step, shard)
        filled += size
    rows = [(step, bases[step], bounds[step]) for step in first]
    return shard + 1, length, keys.sparkSession.createDataFrame(rows, "step string, base int, bounds array<string>")


def write_warc(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> list[dict]:
    """Write a record for each row of ``pages`` (page_id, url, html) into a new folder; returns the manifest.

    The payload is the html in UTF-8; null is empty. Of records with equal payloads of at
    least ``SMALLEST_REVISIT`` bytes, that with the smallest page id is a response and the
    others revisit it; rows that repeat that id and payload are responses too. A null page id
    sorts first and is only referred to by nothing. ``folder`` must be reachable by the
    driver and all executors; a finished archive in it is an error. Other columns are ignored.
    """
    store, root = _store(folder)
    store.create_dir(root)
    if store.get_file_info(f"{root}/{MANIFEST}").type != fs.FileType.NotFound:
        raise FileExistsError(f"{folder} holds a finished archive")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha2(payload.cast("binary"), 256).alias("digest")
    ).withColumn("size", F.coalesce(F.octet_length("html"), F.lit(0)).cast("long"))
    copied = rows.where(F.col("size") >= SMALLEST_REVISIT).groupBy("digest")
    copied = copied.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = size_checked_join(rows, copied, "digest").withColumn(
        "refers_to", F.when((F.col("size") >= SMALLEST_REVISIT) & ~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    )
    rows = rows.withColumn("key", _order_key(F.col("page_id"), F.col("digest")))
    keys = Scratch(pages.sparkSession, "warc").keep(rows.select("key", (F.col("size") + 500).alias("size")))
    shards, length, steps = _cut_shards(keys, shard_bytes)
    # The steps are few, and all of them together hold a bound per shard.
    rows = rows.withColumn("step", F.substring("key", 1, length)).join(F.broadcast(steps), "step")
    rows = rows.withColumn("shard", F.col("base") + F.size(F.filter("bounds", lambda bound: bound <= F.col("key"))))
    rows = rows.select("shard", "page_id", "url", "html", "digest", "refers_to")
    written = rows.repartitionById(shards, "shard").sortWithinPartitions("shard", "page_id", "digest", "url")
    fields = "name string, written string, records long, bytes long, sha256 string"
    files = [r.asDict() for r in written.mapInArrow(_write(folder, file_bytes), fields).collect()]
    files.sort(key=lambda f: f["name"])
    for file in files:
        store.move(file.pop("written"), f"{root}/{file['name']}")
    with store.open_output_stream(f"{root}/_temporary-{MANIFEST}") as out:
        out.write(json.dumps(files, indent=1).encode())
    store.move(f"{root}/_temporary-{MANIFEST}", f"{root}/{MANIFEST}")
    if files:
        store.delete_dir(f"{root}/_temporary")
    return files


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an unpacked archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))
        stream.read(4)


def _read(folder: str):
    page = lambda name: int(x) if (x := name.split(":")[2]) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        schema = pa.schema(
            [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
            + [("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())]
        )
        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows, size = [], 0
                with store.open_input_file(f"{root}/{name}") as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for headers, block in read_records(io.BufferedReader(stream, 1 << 20)):
                        kind, digest = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha256:")
                        http, _, payload = block.partition(b"\r\n\r\n")
                        length = int(http.rpartition(b"Content-Length: ")[2])
                        if hashlib.sha256(block).hexdigest() != headers["warc-block-digest"].removeprefix("sha256:"):
                            raise ValueError(f"damaged record {headers['warc-record-id']} in {name}")
                        refers = page(headers["warc-refers-to"]) if kind == "revisit" else None
                        values = (page(headers["warc-record-id"]), length, digest, kind, refers, headers["warc-target-uri"])
                        rows.append((*values, payload if kind == "response" else None))
                        size += len(block)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return run


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a finished archive; a revisit has its response's size and digest but no payload."""
    store, root = _store(folder)
    with store.open_input_file(f"{root}/{MANIFEST}") as stream:
        names = [(file["name"],) for file in json.loads(stream.read())]
    files = spark.createDataFrame(names, "name string").repartition(max(1, len(names)))
    fields = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"
    return files.mapInArrow(_read(folder), fields)
