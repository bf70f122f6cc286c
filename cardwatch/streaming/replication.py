"""Continuous replication into key buckets with tiered merging.

A replica is a set of runs. A run holds the latest change of each of its ids, with offset and
delete marker, in one folder per bucket of ids: ``runs/level=L/batch=N/bucket=K``. Each
micro-batch writes a run of level 0 with the buckets that it touches. Once a bucket has
``merge_at`` runs of a level, they become one run of the next level; other buckets
stay as they are. So a change is rewritten once a level, however large the replica grows, and what
doesn't change is never rewritten.

Order is by offset, never by arrival or batch, so a record seen again changes nothing. Every run can be built again
from older ones when a batch is replayed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.operators.changes import latest_per_key
from cardwatch.plans.replication import STATE_COLUMNS, apply_batch, merge_states, state_to_replica
from cardwatch.plans.storage import child_folders, matching_paths, write_parquet
from cardwatch.sources.payments import conform_payments
from cardwatch.sources.schemas import PAYMENT_QUARANTINE, PAYMENTS


#: Ranges of keys that a lookup passes to the scan.
KEY_RANGES = 100


class Run(NamedTuple):
    """One bucket of one run; those of higher levels hold all older ones of lower levels."""

    level: int
    batch: int
    bucket: int


class ReplicaStore:
    """The runs of a streamed replica.

    ``columns`` are the state columns (key, sequence, delete marker, values);
    ``prepare`` turns one micro-batch of raw records into state rows. The
    defaults are those of the payments replica. Rows equal in ``together`` (by default the key) share a bucket. ``buckets`` should keep a bucket to a few gigabytes; a
    replica that exists keeps its own number.
    """

    def __init__(self, spark: SparkSession, root: str, columns=None, key: str = "id",
                 seq: str = "topic_offset", prepare=None, buckets: int = 8, together: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        known = [int(n[8:]) for n in child_folders(spark, self.root) if n.startswith("buckets=")]
        self.buckets = known[0] if known else buckets
        self.runs = f"{self.root}/buckets={self.buckets}"
        self.columns = list(columns or STATE_COLUMNS)
        self.key = key
        self.together = list(together) or [key]
        self.seq = seq
        self.prepare = prepare or (lambda batch: apply_batch(None, batch))
        self.written: set[Run] = set()  # what this object wrote

    def _resolve(self, df: DataFrame) -> DataFrame:
        payload = [c for c in self.columns if c not in (self.key, self.seq)]
        return latest_per_key(df.select(*self.columns), [self.key], self.seq, payload).select(*self.columns)

    def _path(self, run: Run) -> str:
        return f"{self.runs}/level={run.level}/batch={run.batch}/bucket={run.bucket}"

    def all_runs(self) -> list[Run]:
        """The buckets of all complete runs, from the folders' listing."""
        complete = {p.rsplit("/", 1)[0] for p in matching_paths(self.spark, f"{self.runs}/level=*/batch=*/_SUCCESS")}
        found = [p.rsplit("/", 1) for p in matching_paths(self.spark, f"{self.runs}/level=*/batch=*/bucket=*")]
        return sorted(Run(*(int(part.partition("=")[2]) for part in [*run.split("/")[-2:], bucket]))
                      for run, bucket in found if run in complete)

    @staticmethod
    def _live(runs: list[Run]) -> dict[int, list[Run]]:
        """By bucket, the runs that no higher level holds, highest level and oldest batch first."""
        by_bucket = defaultdict(list)
        for run in sorted(runs, key=lambda r: (-r.level, r.batch)):
            if not any(r.level > run.level and r.batch >= run.batch for r in by_bucket[run.bucket]):
                by_bucket[run.bucket].append(run)
        return by_bucket

    def _read(self, runs: list[Run]) -> DataFrame:
        return self.spark.read.parquet(*[self._path(r) for r in runs]).select(*self.columns)

    def state(self) -> DataFrame | None:
        """The latest change of every id. Of each bucket the largest run is taken as it is, but for ids that
        newer runs change."""
        live = self._live(self.all_runs()).values()
        if not live:
            return None
        base, newer = self._read([runs[0] for runs in live]), [r for runs in live for r in runs[1:]]
        return merge_states(base, self._resolve(self._read(newer)), self.key, self._resolve) if newer else base

    def replica(self) -> DataFrame:
        """The payments table; without any batch it has no rows."""
        state = self.state()
        if state is None:
            return self.spark.createDataFrame([], PAYMENTS)
        return state_to_replica(state)

    def _write(self, rows: DataFrame, level: int, batch_id: int) -> None:
        """Write a run: one task and one file for each bucket, in the order of the key, so that ``lookup`` can skip pages."""
        rows = rows.withColumn("bucket", F.pmod(F.hash(*self.together), F.lit(self.buckets))).sortWithinPartitions("bucket", self.key)
        write_parquet(rows, f"{self.runs}/level={level}/batch={batch_id}", partition_by=["bucket"])

    def lookup(self, keys: DataFrame, batch_id: int, after: bool) -> DataFrame | None:
        """The rows of some keys as they stood before a batch or ``after`` it; None if there was nothing yet.

        Only pages near the keys are read: the keys lie in at most ``KEY_RANGES`` ranges, which
        reach the scan.
        """
        runs = [r for r in self.all_runs() if r.batch < batch_id or after and r.batch == batch_id and r.level == 0]
        if not runs:
            return None
        keys = keys.select(self.key).where(F.col(self.key).isNotNull()).distinct()
        low, high = keys.agg(F.min(self.key), F.max(self.key)).first()
        near = F.lit(False)
        if low is not None:
            width = (high - low) // KEY_RANGES + 1
            for _, a, b in keys.groupBy(F.floor((F.col(self.key) - low) / width)).agg(F.min(self.key), F.max(self.key)).collect():
                near |= F.col(self.key).between(a, b)
        live = [r for bucket_runs in self._live(runs).values() for r in bucket_runs]
        return self._resolve(self._read(live).where(near).join(keys, self.key, "left_semi"))

    def read_batch(self, batch_id: int) -> DataFrame:
        """The changes that a batch brought."""
        return self._read([r for r in self.all_runs() if r.batch == batch_id and r.level == 0])

    def seed(self, rows: DataFrame) -> None:
        """Put a table's rows before the first batch. Without an offset of their own, any change replaces them."""
        own = {self.seq: F.lit(-1).cast("long"), "is_deleted": F.lit(False)}
        self._write(rows.select(*[own.get(c, F.col(c) if c in rows.columns else F.lit(None)).alias(c) for c in self.columns])
                    .repartition(self.buckets, *self.together), 0, -1)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._write(self._resolve(self.prepare(batch)).repartition(self.buckets, *self.together), 0, batch_id)

    def compact(self, batch_id: int, merge_at: int) -> None:
        """After a batch, merge the runs of those buckets that have ``merge_at`` of one level (2 at least)."""
        known = self.all_runs()
        self.written |= {r for r in known if r.batch == batch_id and r.level == 0}
        # merges of this batch may be left from a try that failed; they are made again
        runs = [r for r in known if r.batch < batch_id or r.batch == batch_id and r.level == 0]
        due = defaultdict(list)
        for bucket_runs in self._live(runs).values():
            taken, level = [], 0
            while len(same := [r for r in bucket_runs if r.level == level]) + (level > 0) >= max(merge_at, 2):
                taken, level = taken + same, level + 1
            due[level] += taken
        for level, taken in due.items():
            if taken:
                # the runs' rows go to one task per bucket, which resolves and writes them without another exchange
                self._write(self._resolve(self._read(taken).repartition(self.buckets, *self.together)), level, batch_id)
                self.written |= {Run(level, batch_id, r.bucket) for r in taken}
        self._remove_merged(runs)

    def _remove_merged(self, runs: list[Run]) -> None:
        """Remove what this object wrote and earlier batches merged; a replay can't need it any more."""
        live = {r for bucket_runs in self._live(runs).values() for r in bucket_runs}
        for run in self.written.intersection(runs) - live:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(self._path(run))
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            self.written.remove(run)


def read_payments_replica(spark: SparkSession, path: str) -> DataFrame:
    """The payments table from any folder that replication writes: a streamed replica, daily
    compacted copies, a laid-out table or a plain one. Deleted payments are left out."""
    folders = child_folders(spark, path)
    if any(name.startswith("buckets=") for name in folders):
        return ReplicaStore(spark, path).replica()
    if "compacted" in folders:
        copies = child_folders(spark, f"{path}/compacted")
        return state_to_replica(spark.read.parquet(f"{path}/compacted/{copies[-1]}"))
    table = spark.read.parquet(path)
    return state_to_replica(table) if "is_deleted" in table.columns else table


def start_replicas(stream: DataFrame, stores: Sequence[ReplicaStore], checkpoint: str,
                   merge_at: int = 10, available_now: bool = False) -> StreamingQuery:
    """Keep several replicas current from one change stream. ``merge_at`` runs of a bucket become one (0: never)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        if len(stores) > 1:
            batch = batch.persist()
        for store in stores:
            store.write_batch(batch, batch_id)
            if merge_at:
                store.compact(batch_id, merge_at)
        batch.unpersist()

    writer = (stream.writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(handle))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_replication_stream(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str,
                             merge_at: int = 10, available_now: bool = False,
                             store: ReplicaStore | None = None) -> StreamingQuery:
    return start_replicas(stream, [store or ReplicaStore(spark, root)], checkpoint, merge_at, available_now)


def payments_store(spark: SparkSession, root: str) -> ReplicaStore:
    """A replica store for payments that also sets aside records whose date text doesn't parse."""
    def prepare(batch: DataFrame) -> DataFrame:
        rejected = conform_payments(batch).where("date_rejected")
        write_parquet(rejected.select(*PAYMENT_QUARANTINE.names), f"{root.rstrip('/')}/quarantine", mode="append")
        return apply_batch(None, batch)

    return ReplicaStore(spark, root, prepare=prepare)


def dimension_store(spark: SparkSession, root: str, table: str) -> ReplicaStore:
    """A replica store for one dimension of the change feed."""
    from cardwatch.sources.feed import FEED_TABLES, decode_feed
    names = FEED_TABLES[table].names
    columns = ["id", "topic_offset", "is_deleted"] + names[1:]

    def prepare(batch: DataFrame) -> DataFrame:
        decoded, invalid = decode_feed(batch, table)
        # copies repeat their record, so a reader of the quarantine sees each once by its coordinates
        write_parquet(invalid, f"{root.rstrip('/')}/quarantine", mode="append")
        return decoded.where(F.col("id").isNotNull()).select(*columns)

    return ReplicaStore(spark, root, columns=columns, prepare=prepare)


def start_dimension_stream(spark: SparkSession, feed_stream: DataFrame, table: str, root: str,
                           checkpoint: str, merge_at: int = 10,
                           available_now: bool = False) -> StreamingQuery:
    """Keep one dimension's changes current from the feed stream (one query per table)."""
    return start_replication_stream(spark, feed_stream, root, checkpoint, merge_at, available_now,
                                    store=dimension_store(spark, root, table))


def dimension_replica(store: ReplicaStore, base: DataFrame) -> DataFrame:
    """The dimension table: base rows without changes plus the latest live changes."""
    state = store.state()
    names = [c for c in store.columns if c not in ("topic_offset", "is_deleted")]
    if state is None:
        return base.select(*names)
    untouched = base.select(*names).join(state.select("id"), "id", "left_anti")
    return untouched.unionByName(state.where(~F.col("is_deleted")).select(*names))


def replication_counts(base_ids: DataFrame, state: DataFrame) -> DataFrame:
    """One row: the table's rows after replication, and how many ids its changes added, updated and
    removed. ``base_ids`` has the ids before, each once; a change to equal values is an update."""
    ids = base_ids.select("id", F.lit(True).alias("before")).join(
        state.select("id", (~F.col("is_deleted")).alias("live")), "id", "full")
    before, live, gone = F.col("before").isNotNull(), F.coalesce("live", F.lit(False)), F.col("live") == F.lit(False)
    return ids.agg(
        F.count_if(live | F.col("live").isNull()).alias("rows_after"),
        F.count_if(live & ~before).alias("inserted_rows"),
        F.count_if(live & before).alias("updated_rows"),
        F.count_if(gone & before).alias("deleted_rows"))
