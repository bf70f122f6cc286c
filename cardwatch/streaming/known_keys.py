"""Ids of arriving rows checked against all ids so far, kept as bitmaps.

A bitmap covers 32,768 neighbouring ids with one bit each, and bitmaps of the same ids merge by OR. So a batch finds its repeated ids
from the bitmaps near its own ones, without the old rows, and row counts and the highest id can be read from the
bitmaps too. The bitmaps lie in runs like those of a replica and are merged in tiers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.plans.storage import write_parquet
from cardwatch.streaming.replication import ReplicaStore

BITS = 32_768
REPEATS = "id long, repeats long"


def _byte(bitmap: Column, index: Column) -> Column:
    return F.conv(F.hex(F.substring(bitmap, index + 1, 1)), 16, 10).cast("int")


def has_bit(bitmap: Column, position: Column) -> Column:
    """Whether a bit of a bitmap is set; a missing bitmap has none."""
    position = position.cast("int")
    byte = _byte(bitmap, F.floor(position / 8).cast("int"))
    return F.coalesce(F.floor(byte / F.pow(F.lit(2), position % 8)) % 2 == 1, F.lit(False))


class KnownKeys(ReplicaStore):
    """The ids that a table has had, by groups of neighbours."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, columns=["neighbours", "bitmap"], key="neighbours", prepare=self._bitmaps)

    @staticmethod
    def _bitmaps(ids: DataFrame) -> DataFrame:
        return (ids.where("id IS NOT NULL").groupBy(F.bitmap_bucket_number("id").alias("neighbours"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("bitmap")))

    def _resolve(self, df: DataFrame) -> DataFrame:
        return df.groupBy("neighbours").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))

    def repeats(self, ids: DataFrame, batch_id: int) -> DataFrame:
        """Ids of a batch that it has more than once or that an earlier one had, with the number of rows too many."""
        counted = ids.where("id IS NOT NULL").groupBy("id").agg(F.count("*").alias("n")).withColumn("neighbours", F.bitmap_bucket_number("id"))
        known = self.lookup(counted, batch_id, after=False)
        if known is None:
            return counted.where("n > 1").select("id", (F.col("n") - 1).alias("repeats"))
        too_many = F.col("n") - 1 + has_bit(F.col("bitmap"), F.bitmap_bit_position("id")).cast("int")
        return counted.join(known, "neighbours", "left").select("id", too_many.alias("repeats")).where("repeats > 0")

    def marks(self) -> tuple[int, int]:
        """The number of different ids and the highest one (0 if none is positive)."""
        runs = self.all_runs()
        if not runs:
            return 0, 0
        bitmaps = self._resolve(self._read([r for rs in self._live(runs).values() for r in rs]))
        count, last = bitmaps.agg(F.sum(F.bitmap_count("bitmap")), F.max_by(F.struct("neighbours", "bitmap"), "neighbours")).first()
        if not count or last.neighbours < 1:
            return count or 0, 0
        return count, (last.neighbours - 1) * BITS + int.from_bytes(last.bitmap, "little").bit_length()


def start_key_check(stream: DataFrame, key: str, known: KnownKeys, target: str, checkpoint: str, merge_at: int = 10,
                    available_now: bool = False) -> StreamingQuery:
    """Check a table's rows as they arrive; repeated ids go to ``target``, by batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        ids = batch.select(F.col(key).alias("id")).persist()
        write_parquet(known.repeats(ids, batch_id), f"{target}/batch={batch_id}")
        known.write_batch(ids, batch_id)
        if merge_at:
            known.compact(batch_id, merge_at)
        ids.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
