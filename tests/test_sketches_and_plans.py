"""Estimates against exact answers, and plan properties of the jobs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cardwatch.jobs import marts, quality, replicas, reports, scoring
from cardwatch.jobs.common import payments, table
from cardwatch.operators.scoring import score_records
from cardwatch.sources.payments import conform_payments, distinct_records, is_live
from tests.conftest import folder


def exact_quantile(values, q):
    values = sorted(values)
    k = max(1, math.ceil(q * len(values)))
    return values[k - 1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_amount_quantiles_within_two_percent(spark, scale):
    d = folder(scale)
    got = {r.category: r for r in reports.payment_amount_quantiles_by_category(spark, d).collect()}
    # an inner join: a merchant id listed twice counts its payments under both rows
    cats = {}
    for r in table(spark, d, "merchants").collect():
        cats.setdefault(r.id, []).append(r.category)
    amounts = {}
    for r in payments(spark, d, ["id", "merchant_id", "amount"]).collect():
        for cat in cats.get(r.merchant_id, []):
            amounts.setdefault(cat, []).append(float(r.amount) if r.amount is not None else None)
    assert set(got) == set(amounts)
    for cat, vals in amounts.items():
        assert got[cat].payments == len(vals)
        known = sorted(v for v in vals if v is not None)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            place = max(1, math.ceil(q * len(vals)))  # of all payments, also those without an amount
            if place > len(known):
                assert getattr(got[cat], col) is None
                continue
            assert abs(getattr(got[cat], col) - known[place - 1]) <= 0.02 * abs(known[place - 1]) + 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_cards_and_lag_percentiles(spark, scale):
    d = folder(scale)
    pays = payments(spark, d, ["id", "merchant_id", "card_id"]).collect()
    exact = {}
    for r in pays:
        if r.merchant_id is not None:
            exact.setdefault(r.merchant_id, set())
            if r.card_id is not None:
                exact[r.merchant_id].add(r.card_id)
    got = {r.merchant_id: r.distinct_cards for r in reports.approx_distinct_cards_per_merchant(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - len(c)) <= 0.05 * len(c) for m, c in exact.items())

    recs = conform_payments(distinct_records(table(spark, d, "payment_stream").where(is_live(F.col("__deleted")))))
    lags = {}
    for r in recs.where(F.col("transaction_date").isNotNull()).collect():
        lags.setdefault(r.ingested_at.date(), []).append((r.ingested_at - r.transaction_date).total_seconds())
    est = {r.arrival_date: r for r in reports.ingestion_lag_percentiles(spark, d).collect()}
    assert set(est) == set(lags)
    for day, vals in lags.items():
        assert est[day].records == len(vals)
        for q, col in ((0.5, "p50_lag"), (0.99, "p99_lag")):
            exact_lag = exact_quantile(vals, q)
            assert abs(getattr(est[day], col) - exact_lag) <= 0.02 * abs(exact_lag) + 1e-6


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_merchants(spark, scale):
    d = folder(scale)
    recs = distinct_records(table(spark, d, "payment_stream")).where(F.col("merchant_id").isNotNull())
    counts = {r.merchant_id: r["count"] for r in recs.groupBy("merchant_id").count().collect()}
    tenth = sorted(counts.values(), reverse=True)[9]
    got = {r.merchant_id: r.records for r in reports.heavy_merchants_approx(spark, d).collect()}
    assert len(got) == 10
    assert all(abs(v - counts[m]) <= 0.01 * counts[m] for m, v in got.items())
    assert all(m in got for m, c in counts.items() if c >= 1.02 * tenth)
    assert all(counts[m] >= 0.98 * tenth for m in got)


def plan_text(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_bounds_reach_the_scan(spark):
    d = folder("sf0.001")
    alerts = table(spark, d, "fraud_alerts")
    from cardwatch.operators.marts import RunSpan, daily_fraud_summary
    df = daily_fraud_summary(alerts, table(spark, d, "bank_clients"), table(spark, d, "merchants"),
                             RunSpan("2026-07-15 04:30:00"))
    text = plan_text(df)
    pushed = [line for line in text.splitlines() if "fraud_alerts" in line and "PushedFilters" in line]
    assert pushed, text
    for f in ("EqualTo(status,new)", "GreaterThanOrEqual(transaction_date,2026-07-14T07:30)",
              "LessThan(transaction_date,2026-07-15T07:30)"):
        assert f in pushed[0]
    assert "risk_reasons" not in pushed[0]


def test_scoring_is_narrow(spark):
    log = table(spark, folder("sf0.001"), "payment_stream")
    assert "Exchange" not in plan_text(score_records(log))


def test_no_python_in_any_plan(spark):
    d = folder("sf0.001")
    jobs = [scoring.score_payment_events(spark, d), replicas.payment_upsert_only(spark, d),
            replicas.client_change_decode(spark, d), marts.card_type_volume(spark, d),
            reports.enriched_alerts(spark, d), reports.merchant_alert_rate(spark, d),
            quality.orphan_key_report(spark, d), reports.heavy_merchants_approx(spark, d)]
    for df in jobs:
        text = plan_text(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_session_time_zone_changes_nothing(spark):
    d = folder("sf0.001")
    before = sorted(replicas.timestamp_text_roundtrip(spark, d).collect(), key=str)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted(replicas.timestamp_text_roundtrip(spark, d).collect(), key=str)
        scored = scoring.score_payment_events(spark, d).where("night_time").count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert scored == scoring.score_payment_events(spark, d).where("night_time").count()
    assert all(r.text_back == r.transaction_date_text for r in after if r.parsed is not None)


def test_run_index_ignores_daylight_saving(spark):
    from datetime import datetime

    from cardwatch.functions.timefmt import micros_between
    rows = [(datetime(2026, 3, 8, 1, 30), datetime(2026, 3, 8, 3, 30)),
            (datetime(2026, 10, 25, 0, 0), datetime(2026, 10, 26, 0, 0, 0, 250))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    for zone in ("UTC", "America/New_York", "Europe/Berlin"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = [r[0] for r in df.select(micros_between(F.col("a"), F.col("b"))).collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == [2 * 3600 * 1_000_000, 86_400_000_000 + 250]


def test_small_batch_merge_does_not_shuffle_the_replica(spark):
    from cardwatch.plans.replication import STATE_COLUMNS, apply_batch
    from tests.helpers import frame
    from tests.test_changes import payment_log
    big = apply_batch(None, frame(spark, "payment_stream", payment_log(2000, seed=4)))
    big = big.select(*STATE_COLUMNS).persist()
    big.count()
    merged = apply_batch(big, frame(spark, "payment_stream", payment_log(5, seed=8)))
    merged.collect()
    final = merged._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final
    assert "BroadcastHashJoin" in final
    assert "LeftAnti" in final and "LeftSemi" in final
    big.unpersist()


def test_laid_out_replica_colocates_clients(spark, tmp_path):
    from cardwatch.jobs.replicas import warehouse_layout_write
    name = "payments_layout_check"
    back = warehouse_layout_write(spark, folder("sf0.001"), output_dir=str(tmp_path / "layout"), table_name=name)
    assert back.count() == replicas.payment_replication(spark, folder("sf0.001")).count()
    per_client = spark.table(name).groupBy("client_id").count()
    assert "Exchange" not in plan_text(per_client)
    files = spark.read.parquet(str(tmp_path / "layout" / "payments")).inputFiles()
    assert all(".zstd." in f for f in files)
    assert any("transaction_day=__HIVE_DEFAULT_PARTITION__" in f for f in files)


def test_reports_read_a_maintained_replica_alike(spark, tmp_path):
    d = folder("sf0.001")
    out = str(tmp_path / "replication")
    replicas.payment_replication(spark, d, output_dir=out)
    for job in (reports.merchant_alert_rate, reports.hourly_payment_profile, reports.alert_replica_reconciliation,
                reports.card_daily_limit_breaches):
        from_log = sorted(map(tuple, job(spark, d).collect()), key=str)
        from_replica = sorted(map(tuple, job(spark, d, replica_dir=f"{out}/payments").collect()), key=str)
        assert from_log == from_replica, job.__name__


def test_curve_position_works_out_each_column_once(spark):
    from cardwatch.plans.clustered import curve_position
    rows = [(i, None if i % 9 == 0 else float(i * 37 % 64)) for i in range(64)]
    df = spark.createDataFrame(rows, "first long, second double")
    position = curve_position(df, ["first", "second"])
    assert [str(position).count(c) for c in ("first", "second")] == [1, 1]
    cuts = df.agg(*[F.percentile_approx(F.col(c).cast("double"), [k / 64 for k in range(1, 64)], 10_000) for c in df.columns]).first()
    for first, second, found in df.select("*", position).collect():
        ranks = [sum(c < v for c in set(cut)) if v is not None else 0 for v, cut in zip((first, second), cuts)]
        gray = sum((rank >> bit & 1) << (2 * bit + place) for place, rank in enumerate(ranks) for bit in range(6))
        assert found ^ (found >> 1) == gray, (first, second)


def test_clustered_table_skips_most_row_groups_for_each_column(spark, tmp_path):
    import pyarrow.parquet as pq

    from cardwatch.plans.clustered import write_clustered
    columns = ["client_id", "merchant_id", "transaction_date"]
    rows = payments(spark, folder("sf0.1"))
    write_clustered(rows, str(tmp_path), columns, files=256)
    groups = []
    for file in tmp_path.glob("*.parquet"):
        meta = pq.ParquetFile(file).metadata
        for g in range(meta.num_row_groups):
            by_name = {meta.row_group(g).column(c).path_in_schema: meta.row_group(g).column(c).statistics for c in range(meta.num_columns)}
            groups.append([by_name[c] for c in columns])
    assert len(groups) >= 250
    picks = rows.where("transaction_date IS NOT NULL AND client_id IS NOT NULL AND merchant_id > 1").orderBy(F.xxhash64("id")).limit(30).collect()
    for place, column in enumerate(columns):
        read = [sum(s[place].has_min_max and s[place].min <= p[column] <= s[place].max for s in groups) for p in picks]
        assert sum(read) / len(picks) < 0.3 * len(groups), column
