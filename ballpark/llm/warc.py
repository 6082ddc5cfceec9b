"""Web pages as WARC archives: a deterministic sharded writer and its reader.

Pages are sorted by id and cut into shards of about equal size. A task writes its
shards to files under temporary names, one gzip member for each record, and starts a
new file when one is full. The manifest, a Parquet table, lists the files of the
attempts that succeeded; only these get their final names and are read. Two runs over
the same pages write the same files.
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

from ballpark.llm.storage import new_folder, stored

#: Payloads below this many bytes are stored each time they occur.
REVISIT_BYTES = 1000
RANGES = 4096
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "name string, temporary string, records long, bytes long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record, a revisit of ``refers_to`` unless that is None."""
    name = "".join((url or f"urn:page:{page_id}").split())
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    kind = "response" if refers_to is None else "revisit"
    headers = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
               f"WARC-Target-URI: {name}", f"WARC-Payload-Digest: {_sha1(payload)}"]
    if refers_to is None:
        block += payload
    else:
        headers += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    headers += [f"WARC-Block-Digest: {_sha1(block)}", "Content-Type: application/http;msgtype=response",
                f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *headers, "", ""]).encode() + block + b"\r\n\r\n"


def _packed(data: bytes) -> bytes:
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)  # a gzip member without a time stamp
    return packer.compress(data) + packer.flush()


def write_archive(pages: DataFrame, folder: str, file_bytes: int = 1 << 30, shard_bytes: int = 64 << 20,
                  date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) to ``folder`` and return the manifest.

    Of pages with the same payload of at least 1000 bytes, the one with the largest
    page_id is stored and the others refer to it. A null html is an empty payload, a
    null url becomes one made of the id. ``date`` stands for the unknown time of
    capture. Files end at ``file_bytes`` once compressed; a shard holds about
    ``shard_bytes`` before. The folder is a path or URI that all executors reach.
    """
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    facts = stored(pages.select("page_id", F.octet_length(html).cast("long").alias("bytes"),
                                F.sha1(html).alias("digest")), "payloads")
    same = ["bytes", "digest"]
    last = (facts.where(F.col("bytes") >= REVISIT_BYTES).groupBy(*same)
            .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisits = facts.join(last, same).where("page_id < refers_to").select("page_id", "refers_to")

    low, high = facts.agg(F.min("page_id"), F.max("page_id")).first()
    width = ((high or 0) - (low or 0)) // RANGES + 1
    place = F.coalesce(F.floor((F.col("page_id") - F.lit(low or 0)) / width), F.lit(0)).cast("int")
    held = dict(facts.groupBy(place).agg(F.sum(F.col("bytes") + 500)).collect())  # at most RANGES rows
    shards, before = [], 0
    for number in range(RANGES):
        shards.append(before // shard_bytes)
        before += held.get(number, 0)

    no = F.lit(None)
    both = (pages.select("page_id", "url", html.alias("html"), no.cast("long").alias("refers_to"))
            .unionByName(revisits.select("page_id", no.cast("string").alias("url"),
                                         no.cast("binary").alias("html"), "refers_to"))
            .withColumn("shard", F.element_at(F.array(*map(F.lit, shards)), place + 1)))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        done, out, shard, roll, refers_to = [], None, None, 0, None

        def close() -> None:
            if out is not None:
                done[-1]["bytes"] = out.tell()
                out.close()

        for batch in batches:
            for page_id, url, payload, original, own in zip(*batch.columns, strict=True):
                page_id, original, own = page_id.as_py(), original.as_py(), own.as_py()
                if original is not None:  # comes before its page
                    refers_to = original
                    continue
                if own != shard or out.tell() >= file_bytes:
                    close()
                    roll, shard = (roll + 1 if own == shard else 0), own
                    name = f"pages-{shard:08d}-{roll:04d}.warc.gz"
                    done.append({"name": name, "temporary": f"_{name}.{uuid.uuid4().hex}", "records": 0})
                    out = store.open_output_stream(f"{root}/{done[-1]['temporary']}", compression=None)
                out.write(_packed(record(page_id, url.as_py(), payload.as_py(), refers_to, date)))
                done[-1]["records"] += 1
                refers_to = None
        close()
        columns = ("name", "temporary", "records", "bytes")
        yield pa.RecordBatch.from_pydict(
            {column: [file[column] for file in done] for column in columns},
            pa.schema(zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64()), strict=True)))

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch.to_pylist():
                written = f"{root}/{file['temporary']}"
                if store.get_file_info(written).type == fs.FileType.File:  # else an earlier attempt did it
                    store.move(written, f"{root}/{file['name']}")
            yield batch

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    order = ["shard", F.col("page_id").asc_nulls_first(), F.col("refers_to").desc_nulls_last()]
    tasks = max(1, len(set(shards)))  # a number keeps small shards from being put together
    written = stored(both.repartition(tasks, "shard").sortWithinPartitions(*order).mapInArrow(write, FILES), "files")
    path = f"{folder}/manifest"
    written.repartition(tasks, "name").mapInArrow(rename, FILES).write.parquet(path)
    return pages.sparkSession.read.schema(written.schema).parquet(path)


def _records(file: pa.NativeFile) -> Iterator[bytes]:
    """The content of each gzip member."""
    unpacker, parts = zlib.decompressobj(31), []
    while data := file.read(1 << 20):
        while data:
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(31), []


def _page(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return None if number == "None" else int(number)


def _parsed(data: bytes) -> dict:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and _sha1(payload) != fields["WARC-Payload-Digest"]:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": _page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "refers_to": _page(fields["WARC-Refers-To"]) if revisit else None,
            "payload_bytes": int(http.rpartition(b": ")[2]),
            "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(),
            "payload": None if revisit else payload}


def read_archive(manifest: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of the files in ``manifest``. Payloads are checked against their
    digests, also when they aren't returned; revisits have none of their own."""
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [column.split()[0] for column in RECORDS.split(", ")]
    schema = pa.schema(zip(names, kinds, strict=True))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as file:
                    for data in _records(file):
                        rows.append(_parsed(data))
                        held += len(data) if payloads else 500
                        if not payloads:
                            rows[-1]["payload"] = None
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return manifest.select("name").repartition(max(1, manifest.count()), "name").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the shared folder and read them back: page_id,
    payload_bytes, payload_digest, record_type and refers_to."""
    archive = new_folder(spark, "archive")
    manifest = write_archive(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    return read_archive(manifest, archive, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
