"""Streams: several micro-batches and a restart give the batch result."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from cardwatch.jobs import streams
from cardwatch.operators.scoring import detect_alerts, split_valid_alerts
from cardwatch.sources.payments import current_payments, distinct_records
from cardwatch.streaming.live_counts import hourly_alert_counts
from tests.helpers import frame
from tests.test_changes import payment_log

ARROW_SCHEMA = pa.schema([
    ("topic_partition", pa.int32()), ("topic_offset", pa.int64()), ("id", pa.int64()),
    ("client_id", pa.int64()), ("merchant_id", pa.int64()), ("card_id", pa.int64()),
    ("amount", pa.decimal128(15, 2)), ("currency", pa.string()), ("transaction_date", pa.string()),
    ("status", pa.string()), ("__deleted", pa.string()), ("ingested_at", pa.timestamp("us")),
])


def write_chunks(folder: str, rows: list, start: int, stop: int, size: int, name_from: int | None = None) -> None:
    first = start if name_from is None else name_from
    for k, i in enumerate(range(start, stop, size)):
        chunk = rows[i:min(i + size, stop)]
        table = pa.Table.from_pylist([dict(zip(ARROW_SCHEMA.names, r)) for r in chunk], ARROW_SCHEMA)
        pq.write_table(table, os.path.join(folder, f"payment_stream-{first + k:05d}.parquet"))


def bag(rows):
    return sorted(map(tuple, rows), key=str)


def test_replication_stream_with_restart(spark, tmp_path):
    rows = sorted(payment_log(60, seed=11), key=lambda r: r[-1])
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    os.makedirs(src)
    half = len(rows) // 2
    write_chunks(src, rows, 0, half, 15)
    streams.payment_replication_stream(spark, src, output_dir=out, max_files_per_trigger=1, merge_at=2)
    write_chunks(src, rows, half, len(rows), 15)
    # a copy of an early record arriving again changes nothing
    write_chunks(src, rows[:5], 0, 5, 5, name_from=90000)
    final = streams.payment_replication_stream(spark, src, output_dir=out, max_files_per_trigger=1, merge_at=2)
    assert bag(final.collect()) == bag(current_payments(frame(spark, "payment_stream", rows)).collect())


def test_alert_stream_with_restart_loses_and_repeats_nothing(spark, tmp_path):
    rows = sorted(payment_log(60, seed=5), key=lambda r: r[-1])
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    os.makedirs(src)
    write_chunks(src, rows, 0, len(rows) // 2, 20)
    streams.alert_stream_scoring(spark, src, output_dir=out, max_files_per_trigger=1)
    write_chunks(src, rows, len(rows) // 2, len(rows), 20)
    stored = streams.alert_stream_scoring(spark, src, output_dir=out, max_files_per_trigger=1)
    accepted, _ = split_valid_alerts(detect_alerts(distinct_records(frame(spark, "payment_stream", rows))))
    got = stored.drop("alert_id", "created_at").collect()
    want = accepted.select(*stored.drop("alert_id", "created_at").columns).collect()
    assert bag(got) == bag(want)
    ids = [r.alert_id for r in stored.collect()]
    assert len(ids) == len(set(ids))
    assert stored.where("created_at IS NULL").count() == 0


def test_live_counts_match_batch_counts(spark, tmp_path):
    rows = sorted(payment_log(50, seed=2), key=lambda r: r[-1])
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    os.makedirs(src)
    write_chunks(src, rows, 0, len(rows) // 2, 25)
    streams.live_alert_counts_by_hour(spark, src, output_dir=out, max_files_per_trigger=1)
    write_chunks(src, rows, len(rows) // 2, len(rows), 25)
    live = streams.live_alert_counts_by_hour(spark, src, output_dir=out, max_files_per_trigger=1)
    batch = hourly_alert_counts(distinct_records(frame(spark, "payment_stream", rows)))
    assert bag(live.collect()) == bag(batch.select(*live.columns).collect())


FEED_SCHEMA = pa.schema([
    ("topic", pa.string()), ("topic_partition", pa.int32()), ("topic_offset", pa.int64()),
    ("record_key", pa.string()), ("record_value", pa.string()), ("ingested_at", pa.timestamp("us")),
])


def test_stream_can_start_at_the_latest_position(spark, tmp_path):
    from datetime import datetime

    from cardwatch.sources.tables import read_table_stream
    rows = sorted(payment_log(20, seed=9), key=lambda r: r[-1])
    src = str(tmp_path / "src")
    os.makedirs(src)
    write_chunks(src, rows, 0, len(rows), 50)
    start = rows[len(rows) // 2][-1]
    stream = read_table_stream(spark, src, "payment_stream", start_after=start)
    q = (stream.writeStream.format("memory").queryName("late_start")
         .option("checkpointLocation", str(tmp_path / "cp")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.sql("SELECT count(*) FROM late_start").first()[0]
    assert got == sum(1 for r in rows if r[-1] > start) and isinstance(start, datetime)


def test_streams_keep_records_that_arrive_weeks_late_and_read_folder_tables(spark, tmp_path):
    """Files newest first, one for each trigger, over far more than two weeks."""
    from datetime import timedelta
    rows = sorted(payment_log(60, seed=23), key=lambda r: r[-1])
    rows = [(*r[:-1], r[-1] + timedelta(days=k)) for k, r in enumerate(rows)][::-1]
    folder = tmp_path / "src" / "payment_stream.parquet"
    os.makedirs(folder)
    for k in range(0, len(rows), 40):
        table = pa.Table.from_pylist([dict(zip(ARROW_SCHEMA.names, r)) for r in rows[k:k + 40] + rows[:2]], ARROW_SCHEMA)
        pq.write_table(table, folder / f"part-{k:05d}.parquet")
        os.utime(folder / f"part-{k:05d}.parquet", (1_700_000_000 + k, 1_700_000_000 + k))
    src, log = str(tmp_path / "src"), frame(spark, "payment_stream", rows)
    replica = streams.payment_replication_stream(spark, src, str(tmp_path / "a"), 1, merge_at=2)
    assert bag(replica.collect()) == bag(current_payments(log).collect())
    accepted, _ = split_valid_alerts(detect_alerts(distinct_records(log)))
    stored = streams.alert_stream_scoring(spark, src, str(tmp_path / "b"), 1).drop("alert_id", "created_at")
    assert bag(stored.collect()) == bag(accepted.select(*stored.columns).collect())
    live = streams.live_alert_counts_by_hour(spark, src, str(tmp_path / "c"), 1)
    assert bag(live.collect()) == bag(hourly_alert_counts(distinct_records(log)).select(*live.columns).collect())


def test_streams_over_an_empty_table_return_no_rows(spark, tmp_path):
    pq.write_table(pa.Table.from_pylist([], ARROW_SCHEMA), tmp_path / "payment_stream.parquet")
    for job in (streams.payment_replication_stream, streams.alert_stream_scoring, streams.live_alert_counts_by_hour):
        assert job(spark, str(tmp_path), str(tmp_path / job.__name__)).count() == 0


def test_merging_can_be_replayed(spark, tmp_path):
    from cardwatch.streaming.replication import ReplicaStore, read_payments_replica
    rows = payment_log(40, seed=3)
    store = ReplicaStore(spark, str(tmp_path), buckets=3)
    for batch in range(9):
        for _ in range(1 + batch % 2):  # the query stopped before it committed the batch
            store.write_batch(frame(spark, "payment_stream", rows[batch::9]), batch)
            store.compact(batch, 2)
    want = bag(current_payments(frame(spark, "payment_stream", rows)).collect())
    assert bag(store.replica().collect()) == want
    assert bag(read_payments_replica(spark, str(tmp_path)).collect()) == want
    assert ReplicaStore(spark, str(tmp_path), buckets=99).buckets == 3
    # runs of 2, 4 and 8 batches replaced those they hold, but for the last batch's own inputs
    assert max(r.level for r in store.all_runs()) == 3
    assert all(len(runs) <= 4 for runs in store._live(store.all_runs()).values())
    assert {r.batch for r in store.all_runs()} == {7, 8}


def test_merging_rewrites_only_buckets_that_changed(spark, tmp_path):
    from pyspark.sql import functions as F

    from cardwatch.streaming.replication import ReplicaStore
    log = frame(spark, "payment_stream", payment_log(200, seed=8))
    store = ReplicaStore(spark, str(tmp_path), buckets=4)
    bucket = F.pmod(F.hash("id"), F.lit(4))

    def files():
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("bucket=*/*.parquet")}

    store.write_batch(log.where("topic_offset % 2 = 0"), 0)
    store.write_batch(log.where("topic_offset % 2 = 1"), 1)
    store.compact(1, 2)
    store.compact(2, 2)
    before = {p: t for p, t in files().items() if "level=1" in str(p)}
    assert len(before) == 4
    for batch in (3, 4, 5):  # only one bucket changes
        store.write_batch(log.where(bucket == 2), batch)
        store.compact(batch, 2)
    after = files()
    untouched = {p for p in before if "bucket=2" not in str(p)}
    assert len(untouched) == 3 and all(after.get(p) == before[p] for p in untouched)
    assert {r.bucket for r in store.all_runs() if r.batch > 1} == {2}
    assert bag(store.replica().collect()) == bag(current_payments(log).collect())


def test_offsets_become_intervals_without_removing_copies_first(spark):
    from cardwatch.streaming.seen import offset_intervals
    offsets = [*range(100), *range(40, 60), *range(65_530, 65_540), 7, 7, None, None]
    got = offset_intervals(spark.createDataFrame([(0, n) for n in offsets] + [(1, None)], "topic_partition int, topic_offset long"))
    assert sorted(map(tuple, got.collect())) == [(0, 0, 99), (0, 65_530, 65_539)]
    # one exchange brings the records of a span together, one their few intervals
    again = offset_intervals(spark.range(9).selectExpr("id % 2 AS topic_partition", "id AS topic_offset"))
    assert again._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2


def test_seen_offsets_stay_few_intervals_however_many_batches(spark, tmp_path):
    import random

    from cardwatch.streaming import seen as seen_module
    from cardwatch.streaming.seen import SeenRecords
    r = random.Random(4)
    offsets = [(p, o) for p in range(3) for o in range(60_000 * p, 60_000 * p + 400)] + [(0, 65_535), (0, 65_536), (0, 65_537)]
    late = set(r.sample(offsets, 20))
    order = [x for x in sorted(offsets, key=lambda x: x[1]) if x not in late] + sorted(late)
    seen, handled = SeenRecords(str(tmp_path)), []
    for batch in range(6):
        rows = order[batch * 201:(batch + 1) * 201] + r.sample(order[:batch * 201 + 1], 1) * 2 + order[:batch]
        records = spark.createDataFrame(rows, "topic_partition int, topic_offset long")
        for _ in range(2):  # a replayed batch gives the same
            new = sorted(map(tuple, seen.new_in(records, batch).collect()))
            seen.remember(records, batch)
        assert new == sorted(set(rows) - set(handled))
        handled += new
    assert sorted(handled) == sorted(offsets)
    intervals = spark.read.schema(seen_module.INTERVALS).parquet(f"{tmp_path}/batch=5").collect()
    assert sorted(map(tuple, intervals)) == [(0, 0, 399), (0, 65_535, 65_537), (1, 60_000, 60_399), (2, 120_000, 120_399)]


def test_repeated_ids_are_found_in_bitmaps(spark, tmp_path):
    import random
    from collections import Counter

    from cardwatch.streaming.known_keys import KnownKeys
    r = random.Random(9)
    known, seen = KnownKeys(spark, str(tmp_path)), set()
    for batch in range(5):
        ids = [r.choice([r.randint(1, 60), r.randint(32_760, 32_775), r.randint(1, 10**12), -3, 0, None]) for _ in range(60)]
        table = spark.createDataFrame([(i,) for i in ids], "id long")
        for _ in range(2):  # a replayed batch finds the same
            got = {x.id: x.repeats for x in known.repeats(table, batch).collect()}
            known.write_batch(table, batch)
            known.compact(batch, 2)
        counts = Counter(i for i in ids if i is not None)
        assert got == {i: n - 1 + (i in seen) for i, n in counts.items() if n - 1 + (i in seen)}
        seen |= set(counts)
        assert known.marks() == (len(seen), max(seen))
