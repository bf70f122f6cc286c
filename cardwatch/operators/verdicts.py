"""How likely an alert is a real fraud, learnt from the analysts' verdicts.

Each alert gets signs: what was known of it, of its card, client and merchant, and of its payment
when the alert was stored. Numbers become steps ("amount above 107,000"), texts become categories.
A logistic regression weighs them. Its L1 penalty is just above what chance alone would earn the best
of so many signs, so verdicts without a pattern give every alert the examples' share of frauds.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.timefmt import micros_between

FRAUD, FALSE_ALARM = "confirmed", "false_positive"
NUMBERS = ["amount", "recent_alerts", "card_age_days", "minutes_to_alert"]
TEXTS = ["hour", "client_country", "merchant_country", "category", "card_type", "device"]
#: Device names of the bank's own channels; any other text is a browser's.
DEVICES = ["mobile_app", "web_browser", "terminal", "atm"]
RECENT_DAYS = 7
#: Most examples that a model is fitted to.
EXAMPLES = 100_000
#: Steps of a number, at equal shares of the examples.
STEPS = 32


def alert_signs(alerts: DataFrame, clients: DataFrame, merchants: DataFrame, cards: DataFrame,
                details: DataFrame) -> DataFrame:
    """Every alert that has a store time with its signs. Alerts and payment details stored later than
    the alert itself have no part in them, nor has any status."""
    alerts = alerts.where("created_at IS NOT NULL").withColumn("day", F.unix_date(F.to_date("created_at")))
    # counted by card and day first: a busy card's alerts never meet in one task
    week = Window.partitionBy("card_id").orderBy("day").rangeBetween(-RECENT_DAYS, -1)
    daily = alerts.groupBy("card_id", "day").count().select(
        "card_id", "day", F.coalesce(F.sum("count").over(week), F.lit(0)).alias("recent_alerts"))
    known = (details.select("transaction_id", F.col("id").alias("detail_id"), "device_info", F.col("created_at").alias("detail_time"))
             .join(alerts.select("alert_id", "transaction_id", "created_at"), "transaction_id")
             .where("detail_time <= created_at AND device_info IS NOT NULL")
             .groupBy("alert_id").agg(F.min_by("device_info", "detail_id").alias("device_info")))
    owner = clients.select(F.col("id").alias("client_id"), F.upper("country").alias("client_country"))
    shop = merchants.select(F.col("id").alias("merchant_id"), F.upper("country").alias("merchant_country"), "category")
    card = cards.select(F.col("id").alias("card_id"), F.col("card_type_id").cast("string").alias("card_type"), "issue_date")
    joined = (alerts.join(daily, ["card_id", "day"], "left").join(known, "alert_id", "left")
              .join(owner, "client_id", "left").join(shop, "merchant_id", "left").join(card, "card_id", "left"))
    signs = {
        "amount": F.col("amount"), "recent_alerts": F.col("recent_alerts"),
        "card_age_days": F.date_diff(F.to_date("transaction_date"), "issue_date"),
        "minutes_to_alert": micros_between(F.col("transaction_date"), F.col("created_at")) / 60_000_000,
        "device": F.when(F.col("device_info").isin(DEVICES), F.col("device_info")).when(F.col("device_info").isNotNull(), "browser"),
        "hour": F.hour("transaction_date")}
    columns = {name: signs.get(name, F.col(name)) for name in NUMBERS + TEXTS}
    return joined.select("alert_id", "created_at", "status",
                         *[columns[name].cast("double").alias(name) for name in NUMBERS],
                         *[F.coalesce(columns[name].cast("string"), F.lit("unknown")).alias(name) for name in TEXTS])


def fit_verdicts(signs: DataFrame, examples: int = EXAMPLES) -> PipelineModel:
    """A model fitted to the alerts that have a verdict, at most ``examples`` of them (those with the
    smallest hash of their id). It can be saved, and scores alerts by their signs alone.

    One made-up fraud and one made-up false alarm, of which nothing is known, are always among the
    examples: with few verdicts, or none, no probability is 0 or 1.
    """
    judged = signs.where(F.col("status").isin(FRAUD, FALSE_ALARM)).select(
        "alert_id", (F.col("status") == FRAUD).cast("double").alias("fraud"), *NUMBERS, *TEXTS)
    made_up = signs.sparkSession.range(2).select(F.col("id").cast("double").alias("fraud"), *[F.lit("unknown").alias(c) for c in TEXTS])
    # a sort with a limit leaves one partition in a fixed order, so sums and thus weights never differ
    rows = (judged.unionByName(made_up, allowMissingColumns=True)
            .orderBy(F.col("alert_id").isNotNull(), F.xxhash64("alert_id"), "alert_id", "fraud").limit(examples + 2).persist())
    try:
        levels = rows.approxQuantile(NUMBERS, [k / STEPS for k in range(STEPS)], 0.0)
        steps = {f"{name}_{k}": f"CAST(COALESCE({name} > {level!r}D, FALSE) AS DOUBLE)"
                 for name, found in zip(NUMBERS, levels) for k, level in enumerate(sorted(set(found)))}
        stages = [SQLTransformer(statement=", ".join(["SELECT *", *[f"{sql} AS {name}" for name, sql in steps.items()]]) + " FROM __THIS__"),
                  StringIndexer(inputCols=TEXTS, outputCols=[f"{c}_index" for c in TEXTS], handleInvalid="keep", stringOrderType="alphabetAsc"),
                  OneHotEncoder(inputCols=[f"{c}_index" for c in TEXTS], outputCols=[f"{c}_is" for c in TEXTS], dropLast=False),
                  VectorAssembler(inputCols=[*steps, *[f"{c}_is" for c in TEXTS]], outputCol="features")]
        prepared = Pipeline(stages=stages).fit(rows)
        table = prepared.transform(rows).select("fraud", "features")
        count, share = rows.agg(F.count("*"), F.avg("fraud")).first()
        width = len(table.first()["features"])
        penalty = math.sqrt(2 * math.log(2 * width) * share * (1 - share) / count)
        weights = LogisticRegression(labelCol="fraud", regParam=penalty, elasticNetParam=1.0).fit(table)
        return PipelineModel(prepared.stages + [weights])
    finally:
        rows.unpersist()


def fraud_probability(signs: DataFrame, model: PipelineModel) -> DataFrame:
    """``alert_id`` and ``fraud_probability``, strictly between 0 and 1."""
    found = vector_to_array("probability")[1]
    return model.transform(signs).select("alert_id", F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), found)).alias("fraud_probability"))
