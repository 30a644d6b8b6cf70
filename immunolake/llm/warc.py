"""Web archives: pages written as WARC files and read back.

Records are sorted by a hash of page and address. Ranges of that hash are shards,
and a shard's files are rolled by compressed size, so the same pages give the same
files whatever the cluster does. HTTP headers, lengths and digests are made anew. A
file appears under its name once complete; the manifest beside the files lists those
that count.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from contextlib import ExitStack

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immunolake.session import scratch_path
from immunolake.sources.files import committed_file, filesystem
from immunolake.sources.tables import table_path

SHARD_BYTES = 1024 ** 3  # payload of a shard where there are more than FEWEST_SHARDS
FEWEST_SHARDS = 256
FILE_BYTES = 512 * 1024 * 1024  # a file is closed once it is larger, compressed
REVISIT_BYTES = 1000  # shorter payloads are always written out
DATE = "2026-01-01T00:00:00Z"  # the pages carry no time of their own
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member: a response, or a revisit without payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    digest = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _record_id(page_id),
              "WARC-Date": DATE, "WARC-Target-URI": "".join((url or "").split()), "WARC-Payload-Digest": digest(payload),
              "WARC-Block-Digest": digest(block), "Content-Type": "application/http; msgtype=response",
              "Content-Length": len(block), "Payload-Length": len(payload), "Page-ID": "" if page_id is None else page_id}
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _record_id(refers_to), "Refers-To-Page-ID": refers_to}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 5, mtime=0)


def read_records(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, block) of every record in an open, compressed file."""
    with gzip.open(source) as records:
        while records.readline():
            fields = {}
            while line := records.readline().decode().rstrip("\r\n"):
                name, _, value = line.partition(": ")
                fields[name] = value
            block = records.read(int(fields["Content-Length"]))
            records.read(4)
            yield fields, block


def _write(folder: str, file_bytes: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator:
        for batch in batches:
            yield from batch.astype({"page_id": "Int64", "refers_to": "Int64"}).itertuples(index=False)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, mark, shard, size = [], None, None, 0
        with ExitStack() as opened:
            for row in rows(batches):
                page_id = None if row.page_id is pd.NA else int(row.page_id)
                if row.refers_to is not pd.NA:  # comes just before the page that it is about
                    mark = (page_id, row.digest, int(row.refers_to))
                    continue
                if row.shard != shard or size > file_bytes:
                    opened.close()
                    number = files[-1][1] + 1 if row.shard == shard else 0
                    shard, size = row.shard, 0
                    files.append([int(shard), number, f"pages-{shard:05d}-{number:04d}.warc.gz", 0, 0])
                    out = opened.enter_context(committed_file(folder, files[-1][2]))
                refers_to = mark[2] if mark and mark[:2] == (page_id, row.digest) else None
                size += out.write(warc_record(page_id, row.url, (row.html or "").encode(), refers_to))
                files[-1][3:] = files[-1][3] + 1, size
        yield pd.DataFrame(files, columns=["shard", "number", "file", "records", "bytes"])

    return run


def write_warc(pages: DataFrame, folder: str, shards: int | None = None, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write every page (page_id, url, html) as a record; returns the manifest of files.

    ``folder`` must hold no manifest yet. The number of shards follows from the bytes of all
    payloads unless it is given.
    Of equal payloads of at least ``REVISIT_BYTES`` the page with the largest
    page_id is a response and the others revisit it. Null html is an empty payload.
    Rows with that same largest page_id are all responses, as are rows without one
    where no other row has the payload."""
    if shards is None:
        payload = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
        shards = max(FEWEST_SHARDS, payload // SHARD_BYTES)
    html = F.coalesce("html", F.lit("")).cast("binary")
    order = F.shiftrightunsigned(F.xxhash64("page_id", "url"), 33)
    small = pages.where(F.octet_length("html") >= REVISIT_BYTES).select(
        "page_id", order.alias("place"), F.sha1(html).alias("digest"))
    kept = small.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    marks = small.join(kept, "digest").where("page_id is null or page_id < refers_to").where("refers_to is not null")
    written = pages.select("page_id", order.alias("place"), F.sha1(html).alias("digest"),
                           F.lit(None).cast("long").alias("refers_to"), "url", "html")
    rows = (written.unionByName(marks.select("page_id", "place", "digest", "refers_to"), allowMissingColumns=True)
            .withColumn("shard", F.shiftright(F.col("place") * shards, 31).cast("int")))
    columns = "shard int, number int, file string, records long, bytes long"
    (rows.repartitionByRange("shard")
     .sortWithinPartitions("shard", "place", "page_id", "digest", F.col("refers_to").desc_nulls_last())
     .mapInPandas(_write(folder, file_bytes), columns).write.parquet(f"{folder}/manifest"))
    return pages.sparkSession.read.schema(columns).parquet(f"{folder}/manifest")


def _read(folder: str):
    def record(fields: dict[str, str], block: bytes) -> tuple:
        number = lambda name: int(fields[name]) if fields.get(name) else None
        stated = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        if fields["WARC-Type"] == "response":
            payload = block.partition(b"\r\n\r\n")[2]
            if hashlib.sha1(payload).hexdigest() != stated or len(payload) != number("Payload-Length"):
                raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        return number("Page-ID"), number("Payload-Length"), stated, fields["WARC-Type"], number("Refers-To-Page-ID")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = filesystem(folder)
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        for file in (file for batch in batches for file in batch["file"]):
            with store.open_input_stream(f"{path}/{file}", compression=None) as source:
                out = pd.DataFrame([record(*r) for r in read_records(source)], columns=names)
            yield out.astype({"page_id": "Int64", "refers_to": "Int64"})

    return run


def read_warc(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record of the files that the manifest lists; digests are checked."""
    return (manifest.repartition(max(manifest.count(), 1), "file")
            .mapInPandas(_read(folder), "page_id long, payload_bytes long, payload_digest string, "
                                        "record_type string, refers_to long"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the ``pages`` table and read the archives back."""
    folder = scratch_path(spark, "warc")
    return read_warc(write_warc(spark.read.parquet(table_path(tables_dir, "pages")), folder), folder)
