"""Documents packed into compressed blocks, and questions that blocks ask each other.

Operators that compare every text with every other need only short fingerprints
to travel: each block sends its keys to buckets by hash, a bucket compares the
keys of all blocks, and each block gets back one short answer per bucket. A key
leaves a block once, however often it occurs there, so a very frequent key costs
a bucket one entry per block.

Blocks are written to the shared checkpoint folder once. Every later step reads
them again, so a lost executor costs only the tasks that it ran.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.text_arrays import flat_bytes
from cardwatch.plans.storage import new_work_dir

BLOCK_BYTES = 1_000_000
BUCKET_BYTES = 8_000_000
ARROW_BATCH_BYTES = 16_000_000
NO_ID = np.iinfo(np.int64).min
BLOCK_SCHEMA = "block long, ids binary, lengths binary, data binary, n_bytes long"
REPLY_SCHEMA = "block long, bucket int, payload binary"


def bound_arrow_batches(spark: SparkSession) -> None:
    """Let Spark cut Arrow batches by size too: ten thousand long texts may not fit a task."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))


@dataclass
class Block:
    """Some documents: ids ascending (a missing id is ``NO_ID``), texts end to end."""

    block: int
    ids: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


def pack(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the texts as blocks of about ``BLOCK_BYTES`` and read them back.
    A text longer than that has a block of its own."""
    spark = df.sparkSession
    bound_arrow_batches(spark)

    def rows(block: int, ids: list, texts: list) -> pa.RecordBatch:
        ids = np.concatenate(ids)
        order = np.argsort(ids, kind="stable")
        texts = [t for part in texts for t in part]
        texts = [texts[i] for i in order]
        data = b"".join(texts)
        lengths = np.array([len(t) for t in texts], np.int64)
        return pa.RecordBatch.from_pydict({
            "block": pa.array([block], pa.int64()),
            "ids": [ids[order].tobytes()], "lengths": [lengths.tobytes()],
            "data": [zstandard.ZstdCompressor(level=1).compress(data)],
            "n_bytes": pa.array([len(data)], pa.int64())})

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, ids, texts = TaskContext.get().partitionId() << 32, 0, [], []
        for batch in batches:
            flat, bounds = flat_bytes(batch.column(1))
            numbers = batch.column(0).fill_null(int(NO_ID)).to_numpy(zero_copy_only=False)
            raw, start = flat.tobytes(), 0
            while start < len(numbers):
                room = bounds[start] + BLOCK_BYTES - held
                end = max(int(np.searchsorted(bounds, room)), start + 1)
                end = min(end, len(numbers))
                ids.append(numbers[start:end])
                texts.append([raw[a:b] for a, b in zip(bounds[start:end], bounds[start + 1:end + 1])])
                held += int(bounds[end] - bounds[start])
                start = end
                if held >= BLOCK_BYTES:
                    yield rows(number, ids, texts)
                    number, held, ids, texts = number + 1, 0, [], []
        if ids:
            yield rows(number, ids, texts)

    path = new_work_dir(spark, "text-blocks")
    source = df.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    (source.mapInArrow(blocks, BLOCK_SCHEMA)
     .write.option("compression", "uncompressed").parquet(path))
    return spark.read.schema(BLOCK_SCHEMA).parquet(path)


def opened(batch: pa.RecordBatch, row: int) -> Block:
    lengths = np.frombuffer(batch.column("lengths")[row].as_py(), np.int64)
    data = zstandard.ZstdDecompressor().decompress(batch.column("data")[row].as_py() or b"")
    return Block(batch.column("block")[row].as_py(),
                 np.frombuffer(batch.column("ids")[row].as_py(), np.int64),
                 np.frombuffer(data, np.uint8), np.concatenate([[0], np.cumsum(lengths)]))


def bucket_count(blocks: DataFrame) -> int:
    """Buckets for keys: one for every ``BUCKET_BYTES`` of text."""
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    return int(total // BUCKET_BYTES) + 1


def by_bucket(route: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of entries by bucket, keeping their sequence, and the buckets' bounds in it."""
    bucket = ((route >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    order = np.argsort(bucket.astype(np.int32), kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def reply_rows(block: int, payloads: list[tuple[int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "block": pa.array([block] * len(payloads), pa.int64()),
        "bucket": pa.array([b for b, _ in payloads], pa.int32()),
        "payload": pa.array([p for _, p in payloads], pa.binary())})


def ask(blocks: DataFrame, question: Callable[[Block, dict[int, bytes]], list[tuple[int, bytes]]],
        answer: Callable[[list[bytes]], list[bytes]]) -> DataFrame:
    """Send each block's payloads to their buckets; give back one answer for each payload.

    ``question`` gets a block and the answers joined to it before; ``answer`` gets all
    payloads of a bucket, ordered by block. Rows: (block, bucket, payload).
    """
    def questions(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                block = opened(batch, row)
                yield reply_rows(block.block, question(block, answers_of(batch, row)))

    def answers(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        found = answer(table.column("payload").to_pylist())
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"),
                         "payload": pa.array(found, pa.binary())})

    return (blocks.mapInArrow(questions, REPLY_SCHEMA)
            .groupBy("bucket").applyInArrow(answers, REPLY_SCHEMA))


def answers_of(batch: pa.RecordBatch, row: int) -> dict[int, bytes]:
    if "answers" not in batch.schema.names:
        return {}
    return {a["bucket"]: a["payload"] for a in batch.column("answers")[row].as_py() or []}


def with_answers(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """Blocks with a column ``answers`` of all that came back to them."""
    gathered = answers.groupBy("block").agg(
        F.collect_list(F.struct("bucket", "payload")).alias("answers"))
    return blocks.drop("answers").join(gathered, "block", "left")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared folder and read it back, so that nothing computes it twice."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
