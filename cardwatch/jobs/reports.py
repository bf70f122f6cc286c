"""Analyst reports over alerts, payments and details."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.timefmt import ntz
from cardwatch.jobs.common import payments, table, work_dir
from cardwatch.operators import alerts as reports
from cardwatch.operators import investigation, sketches, verdicts
from cardwatch.operators.encode import alert_records
from cardwatch.operators.limits import daily_limit_breaches
from cardwatch.sources.feed import decode_feed


def enriched_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert with client country, merchant category and country, card type."""
    return reports.enriched_alerts(table(spark, data_dir, "fraud_alerts"), table(spark, data_dir, "bank_clients"),
                                   table(spark, data_dir, "merchants"), table(spark, data_dir, "cards"),
                                   table(spark, data_dir, "card_types"))


def alert_context_at_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alert with the client, merchant and card data that held when its payment was made."""
    feed = table(spark, data_dir, "dimension_feed")
    names = {"clients": "bank_clients", "merchants": "merchants", "cards": "cards", "card_types": "card_types"}
    return reports.alert_context_at_event_time(
        table(spark, data_dir, "fraud_alerts"), {source: table(spark, data_dir, name) for source, name in names.items()},
        {source: decode_feed(feed, source)[0] for source in names})


def duplicate_alerts_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with two or more stored alerts."""
    return reports.duplicate_alerts_per_transaction(table(spark, data_dir, "fraud_alerts"))


def alert_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts by store date and review status."""
    return reports.alert_status_daily(table(spark, data_dir, "fraud_alerts"))


def merchant_alert_rate(spark: SparkSession, data_dir: str, replica_dir: str | None = None) -> DataFrame:
    """Current payments against stored alerts per merchant."""
    return reports.merchant_alert_rate(payments(spark, data_dir, ["id", "merchant_id"], replica_dir),
                                       table(spark, data_dir, "fraud_alerts"))


def top_clients_by_alert_amount(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k clients with the largest alerted amount, ranked."""
    return reports.top_clients_by_alert_amount(table(spark, data_dir, "fraud_alerts"), k)


def hourly_payment_profile(spark: SparkSession, data_dir: str, replica_dir: str | None = None) -> DataFrame:
    """Current payments by hour of day, with the night-rule hours marked."""
    return reports.hourly_payment_profile(payments(spark, data_dir, ["id", "amount", "transaction_date"], replica_dir))


def alert_replica_reconciliation(spark: SparkSession, data_dir: str, replica_dir: str | None = None) -> DataFrame:
    """Each stored alert against its current payment: missing, changed or same."""
    return reports.alert_replica_reconciliation(table(spark, data_dir, "fraud_alerts"),
                                                payments(spark, data_dir, ["id", "amount", "transaction_date"], replica_dir))


def alert_device_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts with the device, address and place of their payment's details."""
    return reports.alert_device_context(table(spark, data_dir, "fraud_alerts"),
                                        table(spark, data_dir, "payment_details"))


def alert_record_encode(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                        partitions: int = 3) -> DataFrame:
    """Stored alerts as keyed JSON records, written as a three-partition topic
    folder keyed by transaction_id; returns the records."""
    recs = alert_records(table(spark, data_dir, "fraud_alerts"))
    out = work_dir(spark, output_dir, "alert_topic")
    (recs.withColumn("topic_partition", F.pmod(F.xxhash64("record_key"), F.lit(partitions)))
     .write.mode("overwrite").partitionBy("topic_partition").json(f"{out}/topic"))
    return recs


def approx_distinct_cards_per_merchant(spark: SparkSession, data_dir: str, replica_dir: str | None = None) -> DataFrame:
    """Distinct cards per merchant (exact, in two skew-safe aggregation steps)."""
    return sketches.distinct_cards_per_merchant(payments(spark, data_dir, ["id", "merchant_id", "card_id"], replica_dir))


def payment_amount_quantiles_by_category(spark: SparkSession, data_dir: str, replica_dir: str | None = None) -> DataFrame:
    """Estimated median, p90 and p99 payment amount per merchant category."""
    return sketches.amount_quantiles_by_category(payments(spark, data_dir, ["id", "merchant_id", "amount"], replica_dir),
                                                 table(spark, data_dir, "merchants"))


def ingestion_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and p99 arrival delay per arrival date."""
    return sketches.ingestion_lag_percentiles(table(spark, data_dir, "payment_stream"))


def heavy_merchants_approx(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k merchants with the most change records."""
    return sketches.heavy_merchants(table(spark, data_dir, "payment_stream"), k)


def card_daily_limit_breaches(spark: SparkSession, data_dir: str, replica_dir: str | None = None) -> DataFrame:
    """Card days on which completed or pending current payments exceed the card's daily limit."""
    return daily_limit_breaches(payments(spark, data_dir, ["id", "card_id", "amount", "transaction_date", "status"], replica_dir),
                                table(spark, data_dir, "cards"))


def linked_client_groups(spark: SparkSession, data_dir: str, replica_dir: str | None = None) -> DataFrame:
    """Clients linked through shared cards, directly or through others, with their group."""
    return reports.linked_client_groups(payments(spark, data_dir, ["id", "client_id", "card_id"], replica_dir),
                                        table(spark, data_dir, "cards"))


def rule_tuning_report(spark: SparkSession, data_dir: str,
                       thresholds: Sequence[str] = ("50000.00", "75000.00", "100000.00", "150000.00", "200000.00"),
                       last_hours: Sequence[int] = (2, 4, 6)) -> DataFrame:
    """What stricter rules would keep of the confirmed frauds and false alarms so far."""
    return reports.rule_tuning_report(table(spark, data_dir, "fraud_alerts"), thresholds, last_hours)


def common_purchase_points(spark: SparkSession, data_dir: str, replica_dir: str | None = None) -> DataFrame:
    """Merchants where many cards had paid before their first confirmed fraud: card data may have been stolen there."""
    paid = payments(spark, data_dir, ["id", "merchant_id", "card_id", "transaction_date"], replica_dir)
    return investigation.common_purchase_points(paid, table(spark, data_dir, "fraud_alerts"))


def card_location_conflicts(spark: SparkSession, data_dir: str, hours: float = 2, replica_dir: str | None = None) -> DataFrame:
    """Cards used in two places within a short time, a sign of a copied card."""
    paid = payments(spark, data_dir, ["id", "card_id", "transaction_date"], replica_dir)
    return investigation.card_location_conflicts(paid, table(spark, data_dir, "payment_details"), timedelta(hours=hours))


def alert_fraud_probability(spark: SparkSession, data_dir: str, since: str = "2026-08-01 00:00:00",
                            model_dir: str | None = None, output_dir: str | None = None) -> DataFrame:
    """How likely each alert stored at or after ``since`` is a real fraud.

    Verdicts on earlier alerts train a model, which is saved under ``output_dir``. With ``model_dir``,
    the folder of a saved model, alerts are scored by it without training.
    """
    signs = verdicts.alert_signs(*[table(spark, data_dir, name) for name in (
        "fraud_alerts", "bank_clients", "merchants", "cards", "payment_details")])
    if model_dir is None:
        model_dir = f"{work_dir(spark, output_dir, 'fraud_probability')}/model"
        verdicts.fit_verdicts(signs.where(F.col("created_at") < ntz(since))).write().overwrite().save(model_dir)
    return verdicts.fraud_probability(signs.where(F.col("created_at") >= ntz(since)), PipelineModel.load(model_dir))
