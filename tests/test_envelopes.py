"""Change envelopes from the broker: rows, delete flags and changed columns."""

from __future__ import annotations

import json
from decimal import Decimal

from cardwatch.sources.topic import payment_envelopes, undecodable

ROW = {"client_id": 1, "merchant_id": 2, "card_id": 3, "amount": "10.50", "currency": "RUB", "transaction_date": "2026-06-01T00:00:00.000",
       "status": "pending"}


def test_envelopes_become_the_change_log(spark):
    later = {**ROW, "amount": "10.51", "merchant_id": None}
    values = [{"op": "c", "before": None, "after": ROW}, {"op": "u", "before": ROW, "after": later}, {"op": "u", "before": later, "after": later},
              {"op": "d", "before": later, "after": None}, None]
    records = [(b'{"id":7}', None if v is None else json.dumps(v).encode(), 0, n) for n, v in enumerate(values)]
    records += [records[1], (b'{"id":8}', b'{"op":"c","aft', 1, 0), (b"no key", None, 1, 1)]
    table = spark.createDataFrame(records, "key binary, value binary, partition int, offset long")
    rows = payment_envelopes(table).orderBy("topic_offset").collect()
    assert [(r.id, r.op, r["__deleted"], r.amount, r.merchant_id, r.changed_columns) for r in rows] == [
        (7, "c", "false", Decimal("10.50"), 2, None), (7, "u", "false", Decimal("10.51"), None, ["merchant_id", "amount"]),
        (7, "u", "false", Decimal("10.51"), None, []), (7, "d", "true", Decimal("10.51"), None, None), (7, None, None, None, None, None)]
    assert sorted(r.offset for r in undecodable(table).collect()) == [0, 1]
