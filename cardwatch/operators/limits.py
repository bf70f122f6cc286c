"""Card spending against the card's daily limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Payment statuses that use up a card's daily limit.
SPENDING_STATUSES = ("completed", "pending")


def daily_limit_breaches(payments: DataFrame, cards: DataFrame,
                         statuses: Sequence[str] = SPENDING_STATUSES) -> DataFrame:
    """Card days whose spending exceeds the card's daily limit.

    Spending is the sum of current payments with a spending status on one
    (Moscow) calendar day. Payments are summed per card and day first, so a
    card with many payments reaches the card lookup as one row per day.
    Cards without a limit are never in breach.
    """
    spent = (payments.where(F.col("status").isin(list(statuses)) & F.col("card_id").isNotNull()
                            & F.col("transaction_date").isNotNull() & F.col("amount").isNotNull())
             .groupBy("card_id", F.to_date("transaction_date").alias("payment_day"))
             .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(25,2)").alias("spent")))
    limits = cards.select(F.col("id").alias("card_id"), "client_id", "daily_limit")
    return (spent.join(limits, "card_id")
            .where(F.col("daily_limit").isNotNull() & (F.col("spent") > F.col("daily_limit")))
            .select("card_id", "client_id", "payment_day", "payments", "spent", "daily_limit",
                    (F.col("spent") - F.col("daily_limit")).cast("decimal(25,2)").alias("excess")))
