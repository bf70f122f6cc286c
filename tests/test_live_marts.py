"""Marts kept current batch by batch equal a full rebuild from the records read so far."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from cardwatch.jobs.warehouse import live_marts, warehouse_rebuild
from cardwatch.streaming.replication import ReplicaStore
from tests.conftest import as_bag
from tests.helpers import frame, leaves, write_tables

START, SPAN = datetime(2026, 6, 2), ("2026-06-02 04:30:00", "2026-06-06 04:30:00")
COUNTRIES, CATEGORIES = ["RUS", "KAZ", None], ["food", "fuel", None]
BASE = {
    "bank_clients": [(i, "last", "first", None, COUNTRIES[i % 2], None) for i in range(1, 6)],
    "merchants": [(i, "shop", CATEGORIES[i % 2], "RUS") for i in range(1, 5)],
    "cards": [(i, i % 5 + 1, i % 3 + 1, str(i), "000", None, None, True, None, None) for i in range(1, 9)],
    "card_types": [(i, f"type {i}", None, "RUB") for i in range(1, 4)],
}


def payment_records(r: random.Random, n: int) -> list[tuple]:
    """Made-up payments that are changed, deleted, inserted again and delivered twice."""
    rows, alive = [], {}
    for offset in range(n):
        i = r.randint(1, n // 3)
        at = START + timedelta(hours=r.randint(-40, 130))
        arrived = START + timedelta(hours=offset)
        if i in alive and r.random() < 0.25:
            rows.append((0, offset, *alive.pop(i), "true", arrived))
            continue
        if i not in alive and r.random() < 0.1:
            rows.append((0, offset, i, *[None] * 8, arrived))
            continue
        alive[i] = (i, r.choice([1, 2, 3, 5, 9]), r.choice([1, 1, 2, 4, None]), r.choice([*range(1, 10), None]),
                    Decimal(r.choice([100, 60_000, 60_000, 75_000, 90_000])), "RUB",
                    r.choice([at.isoformat(timespec="milliseconds")] * 9 + ["no date"]), "completed")
        rows.append((0, offset, *alive[i], "false", arrived))
    return rows + r.sample(rows, n // 10)


def dimension_records(r: random.Random, n: int) -> list[tuple]:
    """Made-up changes of all four dimensions, some of them cut off."""
    rows = []
    for offset in range(n):
        table = r.choice(["clients", "merchants", "cards", "cards", "card_types"])
        i = r.randint(1, {"clients": 6, "merchants": 4, "cards": 9, "card_types": 4}[table])
        value = {"clients": {"country": r.choice(COUNTRIES)}, "merchants": {"category": r.choice(CATEGORIES)},
                 "cards": {"card_type_id": r.randint(1, 4)}, "card_types": {"card_type": f"type {i}", "currency": r.choice(["RUB", "USD"])}}[table]
        text = json.dumps({"id": i, **value, "__deleted": r.choice(["false"] * 4 + ["true"])})
        text = r.choice([text] * 8 + [None, text[:-4]])
        rows.append((f"core.public.{table}", 0, offset, json.dumps({"id": i}), text, START + timedelta(hours=offset)))
    return rows + r.sample(rows, 2)


@pytest.mark.parametrize("seed,merge_at", [(1, 2)])
def test_every_batch_equals_a_rebuild(spark, tmp_path, monkeypatch, seed, merge_at):
    sources, lookup = {}, ReplicaStore.lookup

    def noted(store, keys, batch_id, after):
        name = store.root.rsplit("/", 1)[1]
        sources[name] = max(len(leaves(keys)), sources.get(name, 0))
        return lookup(store, keys, batch_id, after)

    monkeypatch.setattr(ReplicaStore, "lookup", noted)
    r = random.Random(seed)
    payments, feed = payment_records(r, 150), dimension_records(r, 40)
    r.shuffle(payments)  # late records throughout
    r.shuffle(feed)
    parts = [(payments[:60], feed[:10]), ([], feed[10:25]), (payments[60:110], []), (payments[110:], feed[25:])]
    live = write_tables(spark, str(tmp_path / "live"), BASE)
    read = {"payment_stream": [], "dimension_feed": []}
    for number, part in enumerate(parts):
        for (name, rows), new in zip(read.items(), part):
            rows += new
            if new:
                frame(spark, name, new).coalesce(1).write.parquet(f"{live}/{name}-{number}.parquet")
        got = live_marts(spark, live, *SPAN, output_dir=str(tmp_path / "out"), merge_at=merge_at)
        whole = write_tables(spark, str(tmp_path / f"whole-{number}"), {**BASE, **read})
        want = warehouse_rebuild(spark, whole, *SPAN, output_dir=str(tmp_path / f"rebuilt-{number}"))
        assert got.dtypes == want.dtypes
        assert as_bag(got.collect()) == as_bag(want.collect()), f"batch {number}"
    assert want.where("total_alerts > 0").count() > 20
    # a lookup goes through its ids several times, so no join may have to run for them
    assert {name: sources[name] for name in ("clients", "merchants", "cards")} == {"clients": 1, "merchants": 1, "cards": 1}
