"""The fraud probability of alerts: what it learns, and what must not change it."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from cardwatch.jobs.reports import alert_fraud_probability
from tests.helpers import write_tables

SINCE = datetime(2026, 8, 1)


def tables(verdict, n=2400):
    """Invented alerts over 90 days, judged by ``verdict(amount, device)``, with the tables they refer to."""
    r = random.Random(3)
    alerts, details = [], []
    for k in range(n):
        at = datetime(2026, 6, 1) + timedelta(minutes=54 * k)
        amount = Decimal(r.randint(10_000_00, 200_000_00)) / 100
        device = r.choice(["atm", "mobile_app", "terminal", None])
        status = "new" if k % 5 == 0 else verdict(amount, device)
        alerts.append((k, k, k % 40, k % 80 if k % 3 else 7, amount, k % 9, at, Decimal("0.50"), "high_amount", "medium", status,
                       at + timedelta(minutes=r.randint(0, 9))))
        details.append((k, k, None, None, device, None, at))
    return {"fraud_alerts": alerts, "payment_details": details,
            "bank_clients": [(k, "a", "b", None, "RUS" if k % 4 else "rus", None) for k in range(39)],
            "merchants": [(k, "m", f"kind{k % 3}", "RUS") for k in range(9)],
            "cards": [(k, k // 2, k % 3, str(k), "000", date(2025, 1, 1) if k % 7 else None, date(2030, 1, 1), True, None, None)
                      for k in range(80)]}


def scores(rows):
    return {x.alert_id: x.fraud_probability for x in rows.collect()}


def loss(found, alerts):
    """Mean log loss over later alerts with a verdict, as a share of what the earlier share of frauds would lose."""
    early = [a[10] == "confirmed" for a in alerts if a[11] < SINCE and a[10] in ("confirmed", "false_positive")]
    share = sum(early) / len(early)
    late = [(found[a[0]], a[10] == "confirmed") for a in alerts if a[11] >= SINCE and a[10] in ("confirmed", "false_positive")]
    return (sum(math.log(p if fraud else 1 - p) for p, fraud in late)
            / sum(math.log(share if fraud else 1 - share) for _, fraud in late))


def test_a_clear_pattern_is_learnt_and_nothing_later_counts(spark, tmp_path):
    rows = tables(lambda amount, device: "confirmed" if amount > 100_000 else "false_positive")
    data = write_tables(spark, str(tmp_path / "data"), rows)
    found = scores(alert_fraud_probability(spark, data, output_dir=str(tmp_path / "out")))
    assert set(found) == {a[0] for a in rows["fraud_alerts"] if a[11] >= SINCE}
    assert loss(found, rows["fraud_alerts"]) < 0.3
    # the saved model gives the same without training
    assert scores(alert_fraud_probability(spark, data, model_dir=str(tmp_path / "out/model"))) == found

    end = SINCE + timedelta(days=9)
    cut = rows | {
        "fraud_alerts": [(*a[:10], "closed", a[11]) if a[11] >= SINCE else a for a in rows["fraud_alerts"] if a[11] <= end],
        "payment_details": [d for d in rows["payment_details"] if d[6] <= end]}
    again = scores(alert_fraud_probability(spark, write_tables(spark, str(tmp_path / "cut"), cut)))
    assert again == {a[0]: found[a[0]] for a in cut["fraud_alerts"] if a[11] >= SINCE}


def test_a_payment_detail_is_a_sign(spark, tmp_path):
    rows = tables(lambda amount, device: "confirmed" if device == "atm" else "false_positive")
    found = scores(alert_fraud_probability(spark, write_tables(spark, str(tmp_path), rows)))
    assert loss(found, rows["fraud_alerts"]) < 0.3


def test_verdicts_without_a_pattern_give_their_share(spark, tmp_path):
    r = random.Random(8)
    rows = tables(lambda amount, device: "confirmed" if r.random() < 0.55 else "false_positive")
    found = scores(alert_fraud_probability(spark, write_tables(spark, str(tmp_path), rows)))
    assert loss(found, rows["fraud_alerts"]) < 1.02


@pytest.mark.parametrize("verdict", ["new", "confirmed"])
def test_too_few_verdicts_leave_doubt(spark, tmp_path, verdict):
    rows = tables(lambda amount, device: verdict, 1700)
    found = scores(alert_fraud_probability(spark, write_tables(spark, str(tmp_path), rows)))
    assert found and all(0 < p < 1 for p in found.values())
    assert all(p > 0.9 if verdict == "confirmed" else p == pytest.approx(0.5) for p in found.values())


def test_no_alerts(spark, tmp_path):
    assert alert_fraud_probability(spark, write_tables(spark, str(tmp_path), {})).count() == 0
