"""Batch scoring of the payment change log.

Records are scored first, which needs no shuffle; redelivered copies are dropped among
the few columns and rows that are left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardwatch.functions.rules import (
    HIGH_AMOUNT, NIGHT_TIME, high_amount, night_time,
)
from cardwatch.jobs.common import table, work_dir
from cardwatch.operators.scoring import detect_alerts, score_records, split_valid_alerts
from cardwatch.plans.storage import write_parquet
from cardwatch.sources.payments import distinct_records

SCORED_COLUMNS = ["topic_partition", "topic_offset", "id", HIGH_AMOUNT, NIGHT_TIME, "risk_score",
                  "risk_reasons", "alert_level"]
ALERT_OUTPUT = ["topic_partition", "topic_offset", "transaction_id", "client_id", "card_id", "amount",
                "merchant_id", "transaction_date", "risk_score", "risk_reasons", "alert_level", "status"]


def score_payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live payment record scored on the default rules (alerts or not)."""
    return distinct_records(score_records(table(spark, data_dir, "payment_stream")).select(*SCORED_COLUMNS))


def fraud_alert_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts raised by the payment change log, before store validation."""
    return distinct_records(detect_alerts(table(spark, data_dir, "payment_stream")).select(*ALERT_OUTPUT))


def configurable_rule_scoring(spark: SparkSession, data_dir: str, threshold: str = "100000.00",
                              night_hours: Sequence[int] = (22, 23, 0, 1, 2, 3, 4),
                              amount_weight: str = "0.40", night_weight: str = "0.60") -> DataFrame:
    """Scoring with rule parameters given at run time. With threshold
    50000.00, hours 0-6 and weights 0.50 it equals the default scoring."""
    rules = [high_amount(threshold, amount_weight), night_time(night_hours, night_weight)]
    scored = score_records(table(spark, data_dir, "payment_stream"), rules)
    return distinct_records(scored.select("topic_partition", "topic_offset", "id", "risk_score",
                                          "risk_reasons", "alert_level"))


def alert_row_validation(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Alerts the store would refuse, with the names of the NULL required columns.

    Writes the rejected alerts to a quarantine table and the accepted ones to
    the alert store folder; returns the quarantine read back.
    """
    out = work_dir(spark, output_dir, "alert_validation")
    accepted, rejected = split_valid_alerts(distinct_records(detect_alerts(table(spark, data_dir, "payment_stream"))))
    write_parquet(rejected.select("topic_partition", "topic_offset", "transaction_id", "reasons"),
                  f"{out}/quarantine")
    write_parquet(accepted, f"{out}/accepted")
    return spark.read.parquet(f"{out}/quarantine")

