"""Web archives whose records are compressed one by one with a shared Zstandard dictionary.

A dictionary is built from the records of an archive and stands in a skippable frame at
its start; each record is a frame of its own. Pages with a payload that another page
has too become ``revisit`` records, which refer to the page that keeps it.

Every try of a task gives its archives new names, and only those of the try that counts are listed. Reading
follows the list, so a task that runs again, also with its rows in another order, loses and repeats no record.
"""

from __future__ import annotations

import io
import json
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.blocks import bound_arrow_batches, saved
from cardwatch.plans.storage import new_work_dir

ARCHIVE_BYTES = 32_000_000
REVISIT_BYTES = 1000
DICTIONARY_BYTES = 65_536
DICTIONARY_SAMPLE = 4_000_000
SKIPPABLE = 0x184D2A5D
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary")


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def record(page: int | None, url: str | None, kind: str, refers_to: int | None, digest: str, payload: bytes,
           date: str) -> bytes:
    """One archive record. ``X-URL`` has the page's URL as it was, which the escaped one may not tell. A revisit has the full payload's digest and size, but no payload."""
    body = b""
    if kind == "response":
        body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: %d\r\n\r\n" % len(payload) + payload
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>", "WARC-Date": date,
            "WARC-Target-URI": None if url is None else quote(url, safe="%:/?#[]@!$&'()*+,;=-._~"),
            "X-URL": None if url is None else json.dumps(url),
            "WARC-Payload-Digest": f"sha1:{digest}", "X-Payload-Length": len(payload),
            "WARC-Refers-To": None if kind == "response" else f"<urn:page:{refers_to}>",
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def archive(records: list[bytes]) -> bytes:
    """A dictionary frame, if there are records enough to build one, and a frame for each record."""
    step = sum(map(len, records)) // DICTIONARY_SAMPLE + 1
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:65_536] for r in records[::step]], level=3)
    except zstandard.ZstdError:
        dictionary = None
    out = [b""]
    if dictionary:
        raw = dictionary.as_bytes()
        out[0] = SKIPPABLE.to_bytes(4, "little") + len(raw).to_bytes(4, "little") + raw
        dictionary.precompute_compress(level=3)
    compress = zstandard.ZstdCompressor(level=3, dict_data=dictionary).compress
    return b"".join(out + [compress(r) for r in records])


def records_of(data: bytes) -> Iterator[tuple]:
    """Read an archive back, one record after another: the rows of ``RECORD_SCHEMA``."""
    dictionary, start = None, 0
    if int.from_bytes(data[:4], "little") == SKIPPABLE:
        start = 8 + int.from_bytes(data[4:8], "little")
        dictionary = zstandard.ZstdCompressionDict(data[8:start])
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        memoryview(data)[start:], read_across_frames=True), 1 << 20)
    while stream.readline():
        head = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            head[name] = value
        body = stream.read(int(head["Content-Length"]))
        stream.read(4)
        page, refers = (head.get(k, "")[10:-1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
        url = json.loads(head.get("X-URL", "null"))
        yield (int(page) if page else None, url, head["WARC-Type"],
               int(refers) if refers else None, int(head["X-Payload-Length"]),
               head["WARC-Payload-Digest"].removeprefix("sha1:"),
               body.partition(b"\r\n\r\n")[2] if head["WARC-Type"] == "response" else None)


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write all pages to ``folder``; one row per archive: name, number of records, bytes.

    A missing page text is an empty payload. Of pages with an equal payload of at least
    ``REVISIT_BYTES`` the one with the largest id is kept; pages without an id never are,
    unless no other has the payload.
    """
    bound_arrow_batches(pages.sparkSession)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")) \
        .withColumn("digest", F.sha1("payload"))
    large = rows.where(F.length("payload") >= REVISIT_BYTES)
    keepers = large.groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1")
    planned = rows.join(keepers, "digest", "left").select(
        "page_id", "url", "digest", "payload",
        F.when(F.col("keeper").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))
        .alias("refers_to"))

    def write(batches):
        number, held, size, made, attempt = 0, [], 0, [], uuid.uuid4().hex
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)

        def close():
            nonlocal number, held, size
            name = f"pages-{TaskContext.get().partitionId():06d}-{number:04d}-{attempt}.warc.zst"
            data = archive(held)
            with system.open_output_stream(f"{root}/{name}") as file:
                file.write(data)
            made.append((name, len(held), len(data)))
            number, held, size = number + 1, [], 0

        for batch in batches:
            for page, url, digest, body, refers in zip(*(c.to_pylist() for c in batch.columns)):
                kind = "response" if refers is None else "revisit"
                held.append(record(page, url, kind, refers, digest, body, date))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    close()
        if held:
            close()
        names, counts, sizes = zip(*made) if made else ((), (), ())
        yield pa.RecordBatch.from_pydict({"name": pa.array(names, pa.string()), "records": pa.array(counts, pa.int64()),
                                          "n_bytes": pa.array(sizes, pa.int64())})

    return saved(planned.mapInArrow(write, "name string, records long, n_bytes long"), "archive-list")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of the listed archives (``name``) in ``folder``; a revisit's payload is NULL."""
    spark = archives.sparkSession

    def read(batches):
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

        system, root = file_system(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with system.open_input_stream(f"{root}/{name}") as file:
                    data = file.read()
                for row in records_of(data):
                    rows.append(row)
                    held += len(row[-1] or b"")
                    if held > 4_000_000:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    bound_arrow_batches(spark)
    # the list is short, its archives are not: they are dealt to all tasks
    dealt = archives.select("name").repartition(spark.sparkContext.defaultParallelism, "name")
    return dealt.mapInArrow(read, RECORD_SCHEMA)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages to archives in the session's shared folder and read them back."""
    folder = new_work_dir(pages.sparkSession, "web-archives")
    written = write_archives(pages, folder)
    if written.isEmpty():
        return pages.sparkSession.createDataFrame([], RECORD_SCHEMA)
    return read_archives(written, folder)
