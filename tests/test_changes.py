"""Change application: the order of changes per key decides, nothing else."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cardwatch.operators.changes import apply_changes, latest_per_key, snapshot_changes
from cardwatch.plans.replication import apply_batch, state_to_replica
from cardwatch.sources.payments import current_payments
from tests.helpers import frame

COLS = ["id", "value"]


def run(spark, events, base=None):
    """events: (op, seq, value) for key 1; op in c, u, r, d, t (tombstone)."""
    rows = [(1, seq, value, op in ("d", "t")) for op, seq, value in events]
    changes = spark.createDataFrame(rows, "id long, seq long, value string, deleted boolean")
    base = base if base is not None else spark.createDataFrame([], "id long, value string")
    out = apply_changes(base, changes, "id", "seq", "deleted", COLS).collect()
    return [r.value for r in out]


@pytest.mark.parametrize("events,expected", [
    ([("c", 1, "A"), ("u", 2, "B")], ["B"]),
    ([("u", 2, "B"), ("c", 1, "A")], ["B"]),
    ([("c", 1, "A"), ("c", 1, "A")], ["A"]),
    ([("c", 1, "A"), ("u", 2, None)], [None]),
    ([("r", -2, "A"), ("u", 1, "B")], ["B"]),
    ([("c", 1, "A"), ("d", 2, "A"), ("t", 3, None)], []),
    ([("c", 1, "A"), ("d", 2, "A"), ("c", 3, "B")], ["B"]),
    ([("d", 2, "A"), ("c", 1, "A")], []),
    ([("u", 1, "A")], ["A"]),
])
def test_change_order_cases(spark, events, expected):
    assert run(spark, events) == expected


def test_untouched_keys_keep_their_row_and_deletes_remove(spark):
    base = spark.createDataFrame([(1, "old"), (2, "keep")], "id long, value string")
    assert run(spark, [("d", 5, "old")], base) == ["keep"]


def test_latest_per_key_takes_nulls_whole(spark):
    df = spark.createDataFrame([(1, 1, "a", "x"), (1, 2, None, "y")], "k long, s long, a string, b string")
    (row,) = latest_per_key(df, ["k"], "s", ["a", "b"]).collect()
    assert (row.a, row.b, row.s) == (None, "y", 2)


def test_snapshot_sorts_first_and_round_trips(spark):
    cards = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "id long, v string")
    snap = snapshot_changes(cards)
    assert sorted((r.id, r.seq) for r in snap.collect()) == [(1, -2), (2, -3), (3, -4)]
    assert [r.id for r in snapshot_changes(cards, limit=2).collect()] == [1, 2]
    back = latest_per_key(snap, ["id"], "seq", ["v"]).select("id", "v")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, cards.collect()))


def payment_log(n_ids=40, seed=7):
    """A made-up change log with updates, deletes, tombstones, re-inserts, copies and bad dates."""
    rnd = random.Random(seed)
    rows, offsets = [], [0, 0, 0]
    t0 = datetime(2026, 6, 1)
    for pid in range(1, n_ids + 1):
        part = pid % 3
        for step in range(rnd.randint(1, 5)):
            kind = rnd.choice(["false", "false", "false", "true", None])
            amount = None if kind is None else D(rnd.choice(["10.00", "60000.00", "-5.00", "50000.01"]))
            text = None if kind is None else rnd.choice(["2026-06-02T01:00:00.000", "2026-06-02T12:30:00.500",
                                                        "2026/06/02 10:00", None, "2026-02-30T10:00:00.000"])
            row = (part, offsets[part], pid, None if kind is None else pid % 5, None if kind is None else 1,
                   None if kind is None else pid * 2, amount, None if kind is None else "RUB", text,
                   None if kind is None else rnd.choice(["completed", "pending"]), kind,
                   t0 + timedelta(hours=offsets[part] * 7 + part))
            offsets[part] += 1
            rows.append(row)
            if rnd.random() < 0.2:
                rows.append(row)  # a redelivered copy
    return rows


def test_replica_ignores_order_repetition_and_batches(spark):
    rows = payment_log()
    expected = sorted(map(tuple, current_payments(frame(spark, "payment_stream", rows)).collect()), key=str)
    shuffled = rows[:] + rows[:10]
    random.Random(3).shuffle(shuffled)
    again = sorted(map(tuple, current_payments(frame(spark, "payment_stream", shuffled)).collect()), key=str)
    assert again == expected
    state = None
    for i in range(0, len(rows), 17):
        state = apply_batch(state, frame(spark, "payment_stream", rows[i:i + 17]))
    batched = sorted(map(tuple, state_to_replica(state).collect()), key=str)
    assert batched == expected


def test_replayed_old_record_cannot_revive_a_delete(spark):
    t = datetime(2026, 6, 1)
    insert = (0, 0, 9, 1, 1, 1, D("1.00"), "RUB", "2026-06-01T00:00:00.000", "completed", "false", t)
    delete = (0, 1, 9, 1, 1, 1, D("1.00"), "RUB", "2026-06-01T00:00:00.000", "completed", "true", t)
    state = apply_batch(None, frame(spark, "payment_stream", [insert, delete]))
    state = apply_batch(state, frame(spark, "payment_stream", [insert]))
    assert state_to_replica(state).count() == 0
    assert state.where(F.col("id") == 9).first().is_deleted


def test_daily_copies_are_merged_bucket_by_bucket(spark, scratch_dir):
    from cardwatch.plans.replication import newest_states, replicate_in_daily_batches, resolve_state
    from cardwatch.sources.payments import conform_payments
    start = datetime(2026, 6, 1)
    # every seventh record arrives days late, after newer ones of its id
    rows = [r[:-1] + (start + timedelta(days=i // 40 + (3 if i % 7 == 0 else 0)),) for i, r in enumerate(payment_log())]
    log = frame(spark, "payment_stream", rows)
    last = replicate_in_daily_batches(spark, log, scratch_dir, bucket_records=50)
    assert sorted(map(tuple, state_to_replica(spark.read.parquet(last)).collect()), key=str) == sorted(
        map(tuple, current_payments(log).collect()), key=str)
    # only the changes are shuffled, never the copy before them
    changes = resolve_state(conform_payments(log).repartition(5, "id"))
    changes.write.bucketBy(5, "id").option("path", f"{scratch_dir}/copy").saveAsTable("copy_before")
    plan = newest_states(spark.table("copy_before"), changes)._jdf.queryExecution().executedPlan().toString()
    spark.sql("DROP TABLE copy_before")
    assert plan.count("Exchange") == 1


def test_unwrap_rewrites_deletes_and_keeps_tombstones(spark):
    from cardwatch.operators.changes import unwrap, with_defaults
    schema = ("op string, seq long, key struct<id:long>, before struct<id:long,v:string>, "
              "after struct<id:long,v:string>")
    rows = [("c", 1, (1,), None, (1, "A")), ("u", 2, (1,), (1, "A"), (1, "B")),
            ("d", 3, (1,), (1, "B"), None), (None, 4, (1,), None, None)]
    flat = unwrap(spark.createDataFrame(rows, schema), ["id", "v"]).orderBy("seq").collect()
    assert [(r.seq, r.id, r.v, r["__deleted"]) for r in flat] == [
        (1, 1, "A", False), (2, 1, "B", False), (3, 1, "B", True), (4, 1, None, True)]
    assert unwrap(spark.createDataFrame(rows, schema), ["id", "v"], drop_tombstones=True).count() == 3
    df = spark.createDataFrame([(1, None)], "id long, currency string")
    out = with_defaults(df, {"currency": "RUB", "status": "completed"}).first()
    assert (out.currency, out.status) == (None, "completed")


def test_declared_schema_refuses_unknown_columns(spark):
    from cardwatch.sources.schemas import PAYMENTS
    from cardwatch.sources.tables import conform
    df = spark.createDataFrame([(1, "x")], "id long, surprise string")
    with pytest.raises(ValueError, match="surprise"):
        conform(df, PAYMENTS)
    ok = conform(spark.createDataFrame([(1,)], "id int"), PAYMENTS)
    assert ok.columns == [f.name for f in PAYMENTS.fields] and dict(ok.dtypes)["id"] == "bigint"


def test_duplicate_keys_flag_the_load(spark):
    from cardwatch.operators.quality import DataQualityError, duplicate_keys, require_empty
    cards = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (3, None)], "id long, card_number string")
    report = duplicate_keys({"cards": cards}, [("cards", "id"), ("cards", "card_number")])
    assert [(r.key_column, r.key_value, r.occurrences) for r in report.collect()] == [("id", "1", 2)]
    with pytest.raises(DataQualityError):
        require_empty(report, "unique keys")
    require_empty(report.limit(0), "unique keys")
