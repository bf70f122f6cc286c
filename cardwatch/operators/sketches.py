"""Distinct counts, quantiles and heavy hitters that stay cheap under skew.

Quantiles count values by level, steps of two percent, so that every map task sends at most
some thousand counts for a group. A hot merchant or a busy day costs no more than any
other, and results don't depend on how rows are dealt out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.timefmt import micros_between
from cardwatch.plans.storage import materialize
from cardwatch.sources.payments import RECORD_KEY, conform_payments, distinct_records, is_live

# Logarithmic distance of two levels: a value is at most half a step, one percent, from its level.
LEVEL_STEP = 0.02


def quantiles(rows: DataFrame, key: str, value: Column, percents: dict[str, int], count: str) -> DataFrame:
    """Per key the number of rows and, for each named percentage, the level of the smallest value
    that so many percent of the rows don't exceed. NULL values count as rows but exceed nothing, so a
    percentage that the other values can't reach gives NULL."""
    size = F.exp(F.round(F.ln(F.abs(value)) / LEVEL_STEP) * LEVEL_STEP)
    level = F.when(value == 0, 0.0).otherwise(F.signum(value) * size)
    levels = rows.groupBy(key, level.alias("_level")).agg(F.count(F.lit(1)).alias("_n"))
    ranked = F.when(F.col("_level").isNotNull(), F.col("_n"))
    of_key = Window.partitionBy(key)
    levels = levels.withColumns({"_up_to": F.sum(ranked).over(of_key.orderBy("_level")), "_all": F.sum("_n").over(of_key)})
    return levels.groupBy(key).agg(F.sum("_n").alias(count), *[
        F.min(F.when(F.col("_up_to") * 100 >= F.col("_all") * p, F.col("_level"))).alias(name)
        for name, p in percents.items()])


def distinct_cards_per_merchant(payments: DataFrame) -> DataFrame:
    """Distinct non-NULL cards per merchant, counted in two aggregation steps.

    Step 1 groups (merchant, card) pairs: the shuffle is keyed on both, so the
    hot merchant's pairs spread over all tasks. Step 2 counts pairs per
    merchant with map-side partial counts. This is exact and cheaper than a
    HyperLogLog++ sketch per merchant, whose dense registers (~12 KB per
    group at 1% error) would outweigh the pairs once merchants number in the
    millions.
    """
    pairs = payments.where(F.col("merchant_id").isNotNull()).select("merchant_id", "card_id").distinct()
    # a NULL card forms its own pair, so merchants paid only without a card keep a row; count() skips it
    return pairs.groupBy("merchant_id").agg(F.count("card_id").cast("double").alias("distinct_cards"))


def amount_quantiles_by_category(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile amounts per merchant category."""
    cats = merchants.select(F.col("id").alias("merchant_id"), "category")
    joined = payments.select("merchant_id", "amount").join(cats, "merchant_id")
    return quantiles(joined, "category", F.col("amount").cast("double"), {"p50": 50, "p90": 90, "p99": 99}, "payments")


def ingestion_lag_percentiles(log: DataFrame) -> DataFrame:
    """Per arrival date, median and 99th percentile of arrival minus payment time (seconds)."""
    recs = conform_payments(distinct_records(log.where(is_live(F.col("__deleted")))))
    lag = micros_between(F.col("transaction_date"), F.col("ingested_at")).cast("double") / 1e6
    dated = recs.where(F.col("transaction_date").isNotNull()).select(
        F.to_date("ingested_at").alias("arrival_date"), lag.alias("lag"))
    return quantiles(dated, "arrival_date", F.col("lag"), {"p50_lag": 50, "p99_lag": 99}, "records")


def heavy_merchants(log: DataFrame, k: int = 10) -> DataFrame:
    """The k merchants with the most distinct change records, counted exactly
    for the merchants that can be in the top k and for no other.

    1. Raw rows are counted per merchant with map-side combining only (no row
       shuffle). A raw count bounds the distinct count from above.
    2. The k merchants with the largest raw counts are counted exactly; the
       smallest of those exact counts, ``floor``, is at most the true k-th
       largest count.
    3. A merchant whose raw count is below ``floor`` cannot be in the top k,
       so only merchants with a raw count of at least ``floor`` (usually
       little more than k) have their records de-duplicated and counted.
    """
    keyed = log.where(F.col("merchant_id").isNotNull()).select(*RECORD_KEY, "merchant_id")
    raw = materialize(keyed.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("raw")))

    def exact_counts(merchants: DataFrame) -> DataFrame:
        return (keyed.join(merchants.select("merchant_id"), "merchant_id", "left_semi")
                .dropDuplicates(RECORD_KEY)
                .groupBy("merchant_id").agg(F.count(F.lit(1)).alias("records")))

    first = raw.orderBy(F.col("raw").desc(), F.col("merchant_id")).limit(k)
    floor_row = exact_counts(first).agg(F.min("records"), F.count(F.lit(1))).first()
    if floor_row[1] < k:
        floor = 0
    else:
        floor = int(floor_row[0])
    candidates = raw.where(F.col("raw") >= F.lit(floor))
    return (exact_counts(candidates)
            .select("merchant_id", F.col("records").cast("double").alias("records"))
            .orderBy(F.col("records").desc(), F.col("merchant_id")).limit(k))
