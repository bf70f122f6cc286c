"""Published alert records decode to the alerts they were made from."""

from __future__ import annotations

import json

import pytest

from cardwatch.jobs.common import table
from cardwatch.jobs.reports import alert_record_encode
from tests.conftest import folder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_records_decode_to_their_alerts(spark, scale):
    alerts = table(spark, folder(scale), "fraud_alerts").collect()

    def expected(a):
        return {"transaction_id": a.transaction_id, "client_id": a.client_id, "card_id": a.card_id,
                "amount": None if a.amount is None else f"{a.amount:.2f}", "merchant_id": a.merchant_id,
                "transaction_date": a.transaction_date and a.transaction_date.isoformat(timespec="milliseconds"),
                "risk_score": None if a.risk_score is None else f"{a.risk_score:.2f}", "risk_reasons": a.risk_reasons,
                "alert_level": a.alert_level, "status": a.status}

    def rows(triples):
        return sorted((i, json.dumps(k), json.dumps(v, sort_keys=True)) for i, k, v in triples)

    records = alert_record_encode(spark, folder(scale)).collect()
    assert rows((r.alert_id, json.loads(r.record_key), json.loads(r.record_value)) for r in records) == rows(
        (a.alert_id, {"transaction_id": a.transaction_id}, expected(a)) for a in alerts)
