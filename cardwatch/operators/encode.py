"""Keyed JSON records for publishing alerts to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.timefmt import format_transit_time


def _two_places(name: str):
    # a decimal with scale 2 prints with exactly two places
    return F.col(name).cast("decimal(38,2)").cast("string").alias(name)


def alert_records(alerts: DataFrame) -> DataFrame:
    """One keyed record per alert.

    record_key is ``{"transaction_id": N}``; record_value holds the ten alert
    fields: ids as JSON integers, amount and risk_score as two-decimal text,
    transaction_date as transit text (millisecond precision), NULL as null.
    """
    key = F.to_json(F.struct(F.col("transaction_id")))
    value = F.to_json(F.struct(
        "transaction_id", "client_id", "card_id",
        _two_places("amount"),
        "merchant_id",
        format_transit_time(F.col("transaction_date")).alias("transaction_date"),
        _two_places("risk_score"),
        "risk_reasons", "alert_level", "status",
    ), {"ignoreNullFields": "false"})
    return alerts.select("alert_id", key.alias("record_key"), value.alias("record_value"))
