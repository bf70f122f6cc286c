"""A hand-worked case for scoring, validation and both marts.

The run instant 2025-11-19 07:30:00 UTC gives the window
[2025-11-18 10:30, 2025-11-19 10:30). The payments test the strict amount
threshold, the night hours, both window edges, NULL inputs, an unknown
client and a rounding tie of the mean score (0.625 -> 0.63).
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cardwatch.jobs import marts as mart_jobs
from cardwatch.jobs import scoring as scoring_jobs
from cardwatch.operators.scoring import alert_id, detect_alerts, split_valid_alerts
from cardwatch.sources.schemas import ALERT_COLUMNS
from tests.helpers import frame, write_tables

AS_OF = "2025-11-19 07:30:00"

CARD_TYPES = [(1, "debit", D("500000.00"), "RUB"), (2, "credit", D("300000.00"), "RUB"),
              (3, "premium", D("1000000.00"), "RUB"), (4, "corporate", D("2000000.00"), "RUB")]
CATEGORIES = ["food", "food", "transport", "electronics", "services", "food", "health", "entertainment",
              "ecommerce", "gambling"]
COUNTRIES = ["RUS"] * 7 + ["USA", "USA", "CY"]
MERCHANTS = [(i + 1, f"shop {i + 1}", CATEGORIES[i], COUNTRIES[i]) for i in range(10)]
CLIENTS = [(1, "A", "B", None, "RUS", None), (2, "C", "D", None, "USA", None), (3, "E", "F", None, "CHN", None)]
CARD_OWNERS = {1: (1, 1), 2: (1, 2), 3: (2, 1), 4: (3, 3), 5: (99, 2)}  # card: (client, type)
CARDS = [(cid, owner, ctype, f"{cid:016d}", "123", None, date(2030, 1, 1), True, None, None)
         for cid, (owner, ctype) in CARD_OWNERS.items()]

# id, client, merchant, card, amount, transaction_date text
PAYMENTS = [
    (1, 1, 1, 1, "50000.00", "2025-11-18T12:00:00.000"),
    (2, 1, 1, 1, "50000.01", "2025-11-18T12:00:00.000"),
    (3, 1, 1, 2, "10.00", "2025-11-19T00:00:00.000"),
    (4, 1, 1, 1, "75000.00", "2025-11-19T06:59:59.999"),
    (5, 3, 9, 4, "100.00", "2025-11-19T07:00:00.000"),
    (6, 2, 10, 3, "60000.00", "2025-11-18T10:30:00.000"),
    (7, 2, 10, 3, "90000.00", "2025-11-19T10:30:00.000"),
    (8, 2, 9, 3, "20.00", "2025-11-18T23:59:59.999"),
    (9, 2, 9, 3, "99000.00", "2025-11-18T03:00:00.000"),
    (10, 99, 1, 5, "80000.00", "2025-11-19T01:00:00.000"),
    (11, 1, 1, 1, "70000.00", None),
    (12, 1, 1, 1, "5.00", None),
    (13, 1, None, 1, "30.00", "2025-11-19T02:00:00.000"),
    (14, 1, 1, 1, "0.01", "2025-11-19T05:00:00.000"),
]


def stream_rows():
    base = datetime(2025, 11, 19, 12, 0, 0)
    return [(0, k, pid, client, merchant, card, D(amount), "RUB", text, "completed", "false",
             base + timedelta(seconds=k))
            for k, (pid, client, merchant, card, amount, text) in enumerate(PAYMENTS)]


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    log = frame(spark, "payment_stream", stream_rows())
    accepted, _ = split_valid_alerts(detect_alerts(log).withColumn("alert_id", alert_id()))
    stored = accepted.withColumn("created_at", F.col("transaction_date") + F.expr("INTERVAL 5 MINUTES"))
    alert_rows = [tuple(r) for r in stored.select(*ALERT_COLUMNS).collect()]
    return write_tables(spark, folder, {
        "card_types": CARD_TYPES, "merchants": MERCHANTS, "bank_clients": CLIENTS, "cards": CARDS,
        "payment_stream": stream_rows(), "fraud_alerts": alert_rows,
    })


def test_ten_alerts_emitted_and_eight_stored(spark, golden_dir):
    emitted = scoring_jobs.fraud_alert_detection(spark, golden_dir)
    assert sorted(r.transaction_id for r in emitted.collect()) == [2, 3, 4, 6, 7, 9, 10, 11, 13, 14]
    rejected = {r.transaction_id: list(r.reasons) for r in scoring_jobs.alert_row_validation(spark, golden_dir).collect()}
    assert rejected == {11: ["transaction_date"], 13: ["merchant_id"]}
    levels = {r.transaction_id: (r.alert_level, str(r.risk_score), r.risk_reasons) for r in emitted.collect()}
    assert levels[4] == ("high", "1.00", "high_amount,night_time")
    assert levels[2] == ("medium", "0.50", "high_amount")
    assert levels[3] == ("medium", "0.50", "night_time")


def test_scoring_keeps_low_records(spark, golden_dir):
    scored = {r.id: r for r in scoring_jobs.score_payment_events(spark, golden_dir).collect()}
    assert len(scored) == 14
    assert (scored[1].alert_level, scored[1].risk_reasons, str(scored[1].risk_score)) == ("low", "", "0.00")
    assert scored[12].high_amount is False and scored[12].night_time is False


def test_summary_mart(spark, golden_dir):
    rows = mart_jobs.daily_fraud_summary(spark, golden_dir, as_of=AS_OF).collect()
    got = {(r.country, r.merchant_category): (r.total_alerts, r.total_amount, r.avg_risk_score,
                                              r.high_risk_alerts, r.medium_risk_alerts) for r in rows}
    assert got == {("RUS", "food"): (4, D("125010.02"), D("0.63"), 1, 3),
                   ("USA", "gambling"): (1, D("60000.00"), D("0.50"), 0, 1)}
    assert {r.analysis_date for r in rows} == {date(2025, 11, 19)}
    assert {r.created_at for r in rows} == {datetime(2025, 11, 19, 7, 30)}


def test_card_type_mart(spark, golden_dir):
    rows = mart_jobs.card_type_effectiveness(spark, golden_dir, as_of=AS_OF).collect()
    got = [(r.card_type, r.total_alerts, r.total_transaction_volume, r.fraud_to_transaction_ratio,
            r.avg_fraud_amount, r.max_fraud_amount, r.high_risk_ratio) for r in rows]
    assert got == [
        ("credit", 2, 2, D("1.0000"), D("40005.00"), D("80000.00"), D("0.5000")),
        ("debit", 4, 7, D("0.5714"), D("46250.01"), D("75000.00"), D("0.2500")),
        ("corporate", 0, 0, D("0.0000"), D("0.00"), D("0.00"), D("0.0000")),
        ("premium", 0, 1, D("0.0000"), D("0.00"), D("0.00"), D("0.0000")),
    ]


def test_closed_alert_leaves_the_summary_only(spark, golden_dir, tmp_path):
    from cardwatch.jobs.common import table
    from cardwatch.operators.marts import RunSpan, card_type_effectiveness, daily_fraud_summary
    alerts = table(spark, golden_dir, "fraud_alerts").withColumn(
        "status", F.when(F.col("transaction_id") == 6, "closed").otherwise(F.col("status")))
    clients, merchants = table(spark, golden_dir, "bank_clients"), table(spark, golden_dir, "merchants")
    summary = daily_fraud_summary(alerts, clients, merchants, RunSpan(AS_OF)).collect()
    assert {(r.country, r.merchant_category) for r in summary} == {("RUS", "food")}
    base = mart_jobs.card_type_effectiveness(spark, golden_dir, as_of=AS_OF).collect()
    from cardwatch.jobs.common import payments
    changed = card_type_effectiveness(alerts, payments(spark, golden_dir), table(spark, golden_dir, "cards"),
                                      table(spark, golden_dir, "card_types"), RunSpan(AS_OF)).collect()
    def strip(rows):
        return sorted((r.card_type, r.total_alerts, r.total_transaction_volume) for r in rows)
    assert strip(base) == strip(changed)


def test_backfill_equals_union_of_single_days(spark, golden_dir):
    from cardwatch.jobs.common import table
    from cardwatch.operators.marts import RunSpan, daily_fraud_summary
    alerts = table(spark, golden_dir, "fraud_alerts")
    clients, merchants = table(spark, golden_dir, "bank_clients"), table(spark, golden_dir, "merchants")
    span = daily_fraud_summary(alerts, clients, merchants,
                               RunSpan.between("2025-11-17 07:30:00", "2025-11-20 07:30:00")).collect()
    singles = []
    for day in ("2025-11-17", "2025-11-18", "2025-11-19", "2025-11-20"):
        singles += daily_fraud_summary(alerts, clients, merchants, RunSpan(f"{day} 07:30:00")).collect()
    assert sorted(map(tuple, span)) == sorted(map(tuple, singles))


def test_retention_cutoff_edges(spark, tmp_path):
    from cardwatch.plans.daily import apply_retention, retention_cutoff
    from cardwatch.plans.storage import read_partitioned, write_parquet
    assert retention_cutoff(AS_OF) == datetime(2025, 8, 21, 10, 30)
    cut = datetime(2025, 8, 21, 10, 30)
    rows = [(date(2025, 8, 21), "at", cut), (date(2025, 8, 21), "before", cut - timedelta(microseconds=1)),
            (date(2025, 8, 20), "null", None), (date(2025, 8, 19), "old", cut - timedelta(days=2))]
    df = spark.createDataFrame(rows, "analysis_date date, country string, created_at timestamp_ntz")
    path = str(tmp_path / "mart")
    write_parquet(df, path, partition_by=["analysis_date"])
    rewritten = apply_retention(spark, path, AS_OF)
    assert rewritten == [date(2025, 8, 19), date(2025, 8, 21)]
    left = sorted(r.country for r in read_partitioned(spark, path).collect())
    assert left == ["at", "null"]


def test_card_mart_from_laid_out_replica_equals_log(spark, golden_dir, tmp_path):
    from cardwatch.jobs.replicas import warehouse_layout_write
    out = str(tmp_path / "layout")
    warehouse_layout_write(spark, golden_dir, output_dir=out)
    from_log = mart_jobs.card_type_effectiveness(spark, golden_dir, as_of=AS_OF).drop("created_at").collect()
    from_replica = mart_jobs.card_type_effectiveness(spark, golden_dir, as_of=AS_OF,
                                                     replica_dir=f"{out}/payments").drop("created_at").collect()
    assert from_log == from_replica


def test_daily_run_loads_builds_and_is_rerun_safe(spark, golden_dir, tmp_path):
    from cardwatch.jobs.common import payments, table
    from cardwatch.plans.daily import read_warehouse_alerts, run_daily
    from cardwatch.plans.storage import read_partitioned
    tables = {n: table(spark, golden_dir, n) for n in ("fraud_alerts", "bank_clients", "merchants", "cards",
                                                        "card_types", "payment_details")}
    tables["merchants"] = tables["merchants"].unionByName(tables["merchants"].orderBy("id").limit(1).withColumn("id", F.lit(-7))
                                                          .crossJoin(spark.range(2).select()))
    tables["payments"] = payments(spark, golden_dir)
    warehouse = str(tmp_path / "wh")
    paths = run_daily(spark, tables, warehouse, AS_OF)
    first = (read_warehouse_alerts(spark, paths["alerts"]).count(),
             read_partitioned(spark, paths["daily_fraud_summary"]).count(),
             read_partitioned(spark, paths["card_type_fraud_effectiveness"]).count())
    run_daily(spark, tables, warehouse, AS_OF)
    second = (read_warehouse_alerts(spark, paths["alerts"]).count(),
              read_partitioned(spark, paths["daily_fraud_summary"]).count(),
              read_partitioned(spark, paths["card_type_fraud_effectiveness"]).count())
    assert first == second
    assert first[1:] == (2, 4)
    flagged = spark.read.parquet(f"{warehouse}/duplicate_keys").collect()
    assert [(r.table_name, r.key_value, r.occurrences) for r in flagged] == [("merchants", "-7", 2)]
    # a run long after leaves the day's rows, however old they are
    before = read_partitioned(spark, paths["card_type_fraud_effectiveness"]).collect()
    run_daily(spark, tables, warehouse, "2027-03-01 04:30:00")
    after = read_partitioned(spark, paths["card_type_fraud_effectiveness"]).collect()
    assert set(before) <= set(after) and len(after) == 2 * len(before)


def test_span_rewrite_clears_days_that_lost_their_rows(spark, tmp_path):
    from cardwatch.plans.storage import read_partitioned, replace_partitions
    path = str(tmp_path / "mart")
    old = spark.createDataFrame([(date(2026, 1, d), "old") for d in (1, 2, 3, 5)], "analysis_date date, v string")
    replace_partitions(old, path, "analysis_date", [date(2026, 1, d) for d in (1, 2, 3, 5)])
    new = spark.createDataFrame([(date(2026, 1, 2), "new")], "analysis_date date, v string")
    replace_partitions(new, path, "analysis_date", [date(2026, 1, d) for d in (1, 2, 3, 4)])
    got = sorted((r.analysis_date.day, r.v) for r in read_partitioned(spark, path).collect())
    assert got == [(2, "new"), (5, "old")]
