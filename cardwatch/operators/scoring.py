"""Scoring payment change records and emitting alerts.

Every insert or update record is scored on its own (an updated payment can
raise a second alert); deletes and tombstones are not scored. Scoring is a
narrow projection with no shuffle and no state, so batch and streaming share
these functions unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.rules import Rule, default_rules, risk_columns
from cardwatch.sources.payments import conform_payments, is_live
from cardwatch.sources.schemas import ALERT_MAX_LENGTH, ALERT_REQUIRED


def score_records(log: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Score live records: one flag per rule, risk_score, risk_reasons, alert_level."""
    rules = list(rules or default_rules())
    live = conform_payments(log).where(is_live(F.col("__deleted")))
    flagged = live.withColumns({f"_fired_{r.name}": r.fired() for r in rules})
    scored = flagged.withColumns(risk_columns(rules))
    for r in rules:
        scored = scored.withColumnRenamed(f"_fired_{r.name}", r.name)
    return scored


def detect_alerts(log: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Alerts: scored records on which at least one rule fires ('low' never emitted)."""
    rules = list(rules or default_rules())
    scored = score_records(log, rules)
    any_fired = F.lit(False)
    for r in rules:
        any_fired = any_fired | F.col(r.name)
    return (scored.where(any_fired)
            .select("topic_partition", "topic_offset",
                    F.col("id").alias("transaction_id"), "client_id", "card_id", "amount",
                    "merchant_id", "transaction_date", "risk_score", "risk_reasons",
                    "alert_level", F.lit("new").alias("status"), "ingested_at"))


def alert_id(partition_col: str = "topic_partition", offset_col: str = "topic_offset"):
    """A stable alert id from the record's coordinates: offset * 1024 + partition.

    A replayed record keeps its id and a real update gets a new one; unique
    while a topic has at most 1024 partitions.
    """
    return (F.col(offset_col) * 1024 + F.col(partition_col)).cast("bigint")


def rejection_reasons(alerts: DataFrame) -> DataFrame:
    """Add ``reasons``: names of store constraints the alert breaks, in column order."""
    checks = [F.when(F.col(c).isNull(), F.lit(c)) for c in ALERT_REQUIRED]
    checks += [F.when(F.length(F.col(c)) > n, F.lit(c)) for c, n in ALERT_MAX_LENGTH.items()]
    return alerts.withColumn("reasons", F.array_compact(F.array(*checks)))


def split_valid_alerts(alerts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split alerts into (accepted, rejected-with-reasons) for the alert store."""
    checked = rejection_reasons(alerts)
    accepted = checked.where(F.size("reasons") == 0).drop("reasons")
    rejected = checked.where(F.size("reasons") > 0)
    return accepted, rejected
