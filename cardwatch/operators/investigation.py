"""Signs of stolen card data that no rule on a single payment sees, and the removal of deleted clients' data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.decimals import div_half_up
from cardwatch.functions.timefmt import micros_between, ntz

DAY = timedelta(days=1)


def common_purchase_points(payments: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per merchant, its distinct cards and those that paid there before their first confirmed fraud."""
    fraud = (alerts.where(F.col("status") == "confirmed").groupBy("card_id").agg(F.min("transaction_date").alias("fraud_time")))
    # one row for each merchant and card, so that busy merchants spread over all tasks
    first = (payments.where("merchant_id IS NOT NULL AND card_id IS NOT NULL").groupBy("merchant_id", "card_id")
             .agg(F.min("transaction_date").alias("first_time")))
    counts = first.join(fraud, "card_id", "left").groupBy("merchant_id").agg(
        F.count("*").alias("cards"), F.count_if(F.col("first_time") < F.col("fraud_time")).alias("compromised_cards"))
    return counts.withColumn("compromised_ratio", div_half_up(F.col("compromised_cards"), F.col("cards"), 4, 5))


def card_location_conflicts(payments: DataFrame, details: DataFrame, longest: timedelta = timedelta(hours=2)) -> DataFrame:
    """Payments at another place than the card's payment just before, at most ``longest`` earlier.

    A card's time line is cut into slots of a day or more, which also get the last payments of the slot
    before. So a card with very many payments is compared by many tasks.
    """
    places = (details.where("location IS NOT NULL").groupBy(F.col("transaction_id").alias("id"))
              .agg(F.min_by("location", "id").alias("location")))
    placed = payments.where("card_id IS NOT NULL AND transaction_date IS NOT NULL").select("id", "card_id", "transaction_date").join(places, "id")
    length, gap = (int(t / timedelta(microseconds=1)) for t in (max(DAY, longest), longest))
    micros = micros_between(ntz("1970-01-01 00:00:00"), F.col("transaction_date"))
    slot = F.floor(micros / length)
    near_end = F.pmod(micros, F.lit(length)) >= length - gap
    rows = placed.withColumn("slot", F.explode(F.when(near_end, F.array(slot, slot + 1)).otherwise(F.array(slot)))).withColumn("own", F.col("slot") == slot)
    before = Window.partitionBy("card_id", "slot").orderBy("transaction_date", "id")
    names = {"id": "previous_payment_id", "transaction_date": "previous_transaction_date", "location": "previous_location"}
    pairs = rows.withColumns({name: F.lag(c).over(before) for c, name in names.items()})
    return (pairs.where(F.col("own") & (F.col("location") != F.col("previous_location"))
                        & (micros_between(F.col("previous_transaction_date"), F.col("transaction_date")) <= gap))
            .select(F.col("id").alias("payment_id"), "card_id", "transaction_date", "location", *names.values()))


def marked_for_purge(rows: DataFrame, references: dict[str, DataFrame]) -> DataFrame:
    """Rows with a flag ``purged``: whether any of the columns holds an id of its table of removed ``id``s."""
    purged = F.lit(False)
    for column, removed in references.items():
        flag = f"_{column}_removed"
        rows = rows.join(removed.select(F.col("id").alias(column), F.lit(True).alias(flag)).distinct(), column, "left")
        purged |= F.col(flag).isNotNull()
    return rows.withColumn("purged", purged).drop(*[f"_{column}_removed" for column in references])
