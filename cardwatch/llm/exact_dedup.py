"""Exact deduplication by Grace hashing: whole contents compared, memory bounded.

Spark's shuffle deals texts to partitions by hash. A task that gets more than fits
its memory deals them again to spill files by further hash bits, as often as
needed, and then compares the complete contents of each file in an open-addressing table.

Each map task sends a text once, with the best row that holds it and the number of rows.
So a text that fills a third of the table reaches its partition once per map task. Rows
find their group by the content's SHA-256 afterwards, without their text.
"""

from __future__ import annotations

import hashlib
import struct
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.blocks import bound_arrow_batches

SPACES = b" \t\n\x0b\x0c\r"
TABLE_BYTES = 64_000_000
FAN_OUT = 16
#: Repeated rows are written out in runs of this length.
RUN = 100_000
NO_ID = -(1 << 63)

CONTENT_SCHEMA = "route long, digest binary, content binary, n_chars long, doc_id long, copies long"
GROUP_SCHEMA = "digest binary, keep_id long, group_size long"
MEMBER_SCHEMA = "doc_id long, digest binary"

Entry = tuple[bytes, bytes, int, int, int]  # digest, content, most characters, its smallest id, rows


def better(a: tuple[int, int], b: tuple[int, int]) -> tuple[int, int]:
    """Of two rows (characters, id) the one that stays: more characters, then the smaller id."""
    return a if (-a[0], a[1]) <= (-b[0], b[1]) else b


class ContentTable:
    """An open-addressing table with linear probing; a slot matches only if all bytes do."""

    def __init__(self):
        self.slots: list[int] = [-1] * 1024
        self.entries: list[Entry] = []

    def _slot(self, digest: bytes, content: bytes) -> int:
        mask = len(self.slots) - 1
        at = int.from_bytes(digest[8:16], "little") & mask
        while (k := self.slots[at]) >= 0 and self.entries[k][1] != content:
            at = (at + 1) & mask
        return at

    def add(self, entry: Entry) -> None:
        digest, content, chars, doc, copies = entry
        at = self._slot(digest, content)
        k = self.slots[at]
        if k >= 0:
            old = self.entries[k]
            best = better((old[2], old[3]), (chars, doc))
            self.entries[k] = (digest, old[1], *best, old[4] + copies)
            return
        self.slots[at] = len(self.entries)
        self.entries.append(entry)
        if 2 * len(self.entries) > len(self.slots):
            self.slots = [-1] * (4 * len(self.slots))
            for k, e in enumerate(self.entries):
                self.slots[self._slot(e[0], e[1])] = k


def distinct_contents(entries: Iterator[Entry], table_bytes: int = TABLE_BYTES, depth: int = 0) -> Iterator[Entry]:
    """Merge entries with equal content. Beyond ``table_bytes`` of distinct content they are dealt
    to ``FAN_OUT`` spill files in the task's own temporary folder, each solved in the same way."""
    table, held, files = ContentTable(), 0, None
    for entry in entries:
        if files is None:
            known = len(table.entries)
            table.add(entry)
            held += (len(table.entries) - known) * (len(entry[1]) + 200)
            if held <= table_bytes or depth >= 16 or len(table.entries) == 1:
                continue
            files = [tempfile.TemporaryFile() for _ in range(FAN_OUT)]
            spilled, table = table.entries, ContentTable()
        else:
            spilled = [entry]
        for digest, content, chars, doc, copies in spilled:
            nibble = digest[16 + depth // 2] >> (4 * (depth % 2)) & 15
            files[nibble].write(struct.pack("<32sqqqq", digest, len(content), chars, doc, copies) + content)
    yield from table.entries
    for file in files or []:
        with file:
            file.seek(0)
            yield from distinct_contents(_spilled(file), table_bytes, depth + 1)


def _spilled(file) -> Iterator[Entry]:
    while head := file.read(64):
        digest, size, chars, doc, copies = struct.unpack("<32sqqqq", head)
        yield digest, file.read(size), chars, doc, copies


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Entry]:
    """Rows (id, text, characters) with their text normalised."""
    for batch in batches:
        for doc, text, chars in zip(*(c.to_pylist() for c in batch.columns)):
            content = (text or b"").translate(None, SPACES)
            yield hashlib.sha256(content).digest(), content, chars or 0, NO_ID if doc is None else doc, 1


def _send_contents(batches):
    out, held = [], 0
    for entry in distinct_contents(_entries(batches)):
        out.append(entry)
        held += len(entry[1])
        if held > 4_000_000:
            yield _content_batch(out)
            out, held = [], 0
    if out:
        yield _content_batch(out)


def _content_batch(entries: list[Entry]) -> pa.RecordBatch:
    digest, content, chars, doc, copies = zip(*entries)
    route = [int.from_bytes(d[:8], "little", signed=True) for d in digest]
    return pa.RecordBatch.from_arrays(
        [pa.array(route, pa.int64()), pa.array(digest, pa.binary()), pa.array(content, pa.binary()),
         pa.array(chars, pa.int64()), pa.array(doc, pa.int64()), pa.array(copies, pa.int64())],
        names=["route", "digest", "content", "n_chars", "doc_id", "copies"])


def _groups(table_bytes: int) -> Callable:
    def groups(batches):
        received = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns[1:])))
        out = []
        for digest, _, _, doc, copies in distinct_contents(received, table_bytes):
            out.append((digest, None if doc == NO_ID else doc, copies))
            if len(out) == 10_000:
                yield _group_batch(out)
                out = []
        if out:
            yield _group_batch(out)
    return groups


def _group_batch(rows: list[tuple]) -> pa.RecordBatch:
    digest, doc, copies = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(digest, pa.binary()), pa.array(doc, pa.int64()),
                                       pa.array(copies, pa.int64())], names=["digest", "keep_id", "group_size"])


def _members(batches):
    for batch in batches:
        digests = [hashlib.sha256((t or b"").translate(None, SPACES)).digest() for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary())], names=["doc_id", "digest"])


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, digest.

    Texts are equal when they are the same bytes without white space; a missing text is
    empty. The row with the most characters stays, then the one with the smallest id; a
    missing id counts as smallest. If several rows have the id that stays, one of them is kept.
    """
    bound_arrow_batches(documents.sparkSession)
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"),
                            F.col(text_column).cast("string").alias("text"))
    texts = rows.select("doc_id", F.col("text").cast("binary").alias("text"))
    groups = (rows.select("doc_id", F.col("text").cast("binary"), F.char_length("text").cast("long").alias("n"))
              .mapInArrow(_send_contents, CONTENT_SCHEMA).repartition("route")
              .mapInArrow(_groups(table_bytes), GROUP_SCHEMA))
    # rows that share id and text are counted, so that one group's rows need not meet to be told apart
    members = texts.mapInArrow(_members, MEMBER_SCHEMA).groupBy("digest", "doc_id").agg(F.count("*").alias("rows"))
    number = F.sequence("first", F.least(F.col("first") + RUN - 1, "rows"))
    return (members.join(groups, "digest")
            .withColumn("first", F.explode(F.sequence(F.lit(1), "rows", F.lit(RUN))))
            .withColumn("number", F.explode(number))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("number") == 1)).alias("kept"), "digest"))
