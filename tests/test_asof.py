"""The as-of join against a look-up of every version, with changes that arrive out of order."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from cardwatch.jobs.reports import alert_context_at_event_time
from cardwatch.operators.asof import as_of_join
from tests.helpers import leaves, write_tables

START = datetime(2026, 6, 1, 10)


def test_each_fact_gets_the_version_of_its_time(spark):
    r = random.Random(6)

    def moment():
        return START + timedelta(minutes=30 * r.randint(0, 200))

    base = {i: f"base {i}" for i in range(1, 6)}
    changes = [(r.randint(1, 7), seq, None if r.random() < 0.2 else f"v{seq}", moment()) for seq in range(80)]
    facts = [(n, r.choice([1, 1, 1, *range(1, 10), None]), r.choice([moment(), moment(), moment(), None])) for n in range(500)]
    facts += [(1000 + n, i, at) for n, (i, _, _, at) in enumerate(changes)]  # exactly when a change arrived
    got = as_of_join(
        spark.createDataFrame(facts, "n long, id long, at timestamp_ntz"), "id", "at",
        spark.createDataFrame(list(base.items()), "id long, v string"),
        spark.createDataFrame([(i, s, v, t, v is None) for i, s, v, t in changes + changes[:9]],
                              "id long, topic_offset long, v string, ingested_at timestamp_ntz, is_deleted boolean"), ["v"]).collect()

    def expected(i, at):
        known = [(s, v) for j, s, v, t in changes if j == i and at is not None and t <= at]
        return max(known)[1] if known else base.get(i)

    assert len(got) == len(facts)
    assert {x.n: x.as_of and x.as_of.v for x in got} == {n: expected(i, at) for n, i, at in facts}


def test_lookups_after_one_another_read_the_facts_a_few_times(spark, tmp_path):
    report = alert_context_at_event_time(spark, write_tables(spark, str(tmp_path), {}))
    # once for the rows and once for the places of each lookup; the card's type needs the card's lookup again
    assert sum("alert_id" in leaf.toString() for leaf in leaves(report)) <= 6


def test_facts_without_key_or_time_and_odd_changes(spark):
    at = START
    facts = [(1, None, at), (2, None, None), (3, 1, None), (4, 1, at), (5, 1, at), (6, 2, None), (7, 3, at), (8, 4, at)]
    changes = [(1, 5, "new", at, False), (1, 5, "new", at, False), (1, 4, "older", at, False), (None, 9, "no id", at, False),
               (3, 1, None, at, True), (4, 2, "always", None, False)]
    got = as_of_join(
        spark.createDataFrame(facts, "n long, id long, at timestamp_ntz"), "id", "at",
        spark.createDataFrame([(1, "base"), (2, None), (3, "gone"), (4, "base"), (None, "no id")], "id long, v string"),
        spark.createDataFrame(changes, "id long, topic_offset long, v string, ingested_at timestamp_ntz, is_deleted boolean"), ["v"])
    assert {x.n: x.as_of and (x.as_of.v,) for x in got.collect()} == {
        1: None, 2: None, 3: ("base",), 4: ("new",), 5: ("new",), 6: (None,), 7: None, 8: ("always",)}
