"""The daily fraud marts.

A run at UTC instant ``as_of`` covers the trailing day ``[as_of + 3h - 24h,
as_of + 3h)`` of zone-less Moscow time; its ``analysis_date`` is the date of
``as_of`` and its ``created_at`` is ``as_of`` as zone-less time.

Both marts are computed for a span of consecutive daily runs in one pass:
each alert or payment falls in at most one run's window, so it is tagged with
its run index and grouped once. A single run is a span of one day.

Plan shape (skew): measures are pre-aggregated on the fact side before each
dimension join, so a hot merchant or a card with many payments reaches the
join as a handful of partial rows. Means and ratios are exact (see
``functions.decimals``).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.decimals import div_half_up, safe_ratio
from cardwatch.functions.timefmt import (
    DEFAULT_OFFSET_HOURS, as_datetime, date_lit, in_window, micros_between, ntz,
)

DAY_MICROS = 86_400_000_000


class RunSpan:
    """Consecutive daily runs starting at ``first_as_of`` (UTC), ``days`` of them."""

    def __init__(self, first_as_of, days: int = 1, offset_hours: int = DEFAULT_OFFSET_HOURS):
        if days < 1:
            raise ValueError("a span holds at least one run")
        self.first = as_datetime(first_as_of)
        self.days = int(days)
        self.offset = timedelta(hours=offset_hours)

    @classmethod
    def between(cls, first_as_of, last_as_of, offset_hours: int = DEFAULT_OFFSET_HOURS) -> "RunSpan":
        first, last = as_datetime(first_as_of), as_datetime(last_as_of)
        return cls(first, (last - first).days + 1, offset_hours)

    @property
    def lo(self) -> datetime:
        return self.first + self.offset - timedelta(days=1)

    @property
    def hi(self) -> datetime:
        return self.lo + timedelta(days=self.days)

    def covers(self, ts: Column) -> Column:
        return in_window(ts, self.lo, self.hi)

    def run_index(self, ts: Column) -> Column:
        """Index of the run whose window holds ``ts`` (valid where ``covers`` holds)."""
        return F.floor(micros_between(ntz(self.lo), ts) / F.lit(DAY_MICROS)).cast("int")

    def analysis_date(self, k: Column) -> Column:
        return F.date_add(date_lit(self.first.date()), k)

    def created_at(self, k: Column) -> Column:
        return ntz(self.first) + F.make_dt_interval(days=k)

    def run_indexes(self) -> Column:
        return F.sequence(F.lit(0), F.lit(self.days - 1))


def _tag_runs(df: DataFrame, span: RunSpan, ts: str) -> DataFrame:
    return df.where(span.covers(F.col(ts))).withColumn("_run", span.run_index(F.col(ts)))


SUMMARY_COLUMNS = ["analysis_date", "country", "merchant_category", "total_alerts", "total_amount",
                   "avg_risk_score", "high_risk_alerts", "medium_risk_alerts", "created_at"]


def daily_fraud_summary(alerts: DataFrame, clients: DataFrame, merchants: DataFrame,
                        span: RunSpan) -> DataFrame:
    """Open alerts by client country and merchant category, per run."""
    return summary_rows(_summary_measures(alerts, clients, merchants, span), span)


def summary_rows(measures: DataFrame, span: RunSpan) -> DataFrame:
    """The summary mart from its sums (n, amount, score, high, medium) by ``_run``, country and category."""
    return measures.select(
        span.analysis_date(F.col("_run")).alias("analysis_date"),
        "country", "merchant_category",
        F.col("n").cast("bigint").alias("total_alerts"),
        F.col("amount").cast("decimal(15,2)").alias("total_amount"),
        div_half_up(F.col("score"), F.col("n"), 2, 3).alias("avg_risk_score"),
        F.col("high").cast("bigint").alias("high_risk_alerts"),
        F.col("medium").cast("bigint").alias("medium_risk_alerts"),
        span.created_at(F.col("_run")).alias("created_at"),
    )


def country_category_dashboard(alerts: DataFrame, clients: DataFrame, merchants: DataFrame,
                               span: RunSpan) -> DataFrame:
    """Monthly figures by country and category, with subtotals for each country, each category
    and the whole month (the column that is summed over is NULL)."""
    daily = _summary_measures(alerts, clients, merchants, span).withColumn(
        "month", F.trunc(span.analysis_date(F.col("_run")), "MM"))
    sets = [["month", "country", "merchant_category"], ["month", "country"], ["month", "merchant_category"], ["month"]]
    total = daily.groupingSets([[F.col(c) for c in s] for s in sets], "month", "country", "merchant_category").agg(
        *[F.sum(c).alias(c) for c in ("n", "amount", "score", "high")])
    return total.select(
        "month", "country", "merchant_category", F.col("n").cast("bigint").alias("total_alerts"),
        F.col("amount").cast("decimal(25,2)").alias("total_amount"),
        div_half_up(F.col("score"), F.col("n"), 2, 3).alias("avg_risk_score"),
        F.col("high").cast("bigint").alias("high_risk_alerts"),
        div_half_up(F.col("high"), F.col("n"), 4, 5).alias("high_risk_ratio"))


def _summary_measures(alerts: DataFrame, clients: DataFrame, merchants: DataFrame, span: RunSpan) -> DataFrame:
    """Sums over open alerts by run, client country and merchant category.

    Alerts whose status is exactly 'new' with transaction_date in the run's
    window; alerts with an unknown client or merchant drop out (inner joins);
    a group with no alerts has no row.
    """
    opened = _tag_runs(alerts.where(F.col("status") == "new"), span, "transaction_date")
    measures = [
        F.count(F.col("alert_id")).alias("n"),
        F.sum("amount").alias("amount"),
        F.sum("risk_score").alias("score"),
        F.count_if(F.col("alert_level") == "high").alias("high"),
        F.count_if(F.col("alert_level") == "medium").alias("medium"),
    ]

    def merge(*keys):
        return [F.sum(c).alias(c) for c in ("n", "amount", "score", "high", "medium")]

    per_client = opened.groupBy("_run", "client_id", "merchant_id").agg(*measures)
    per_country = (per_client.join(clients.select(F.col("id").alias("client_id"), "country"), "client_id")
                   .groupBy("_run", "country", "merchant_id").agg(*merge()))
    return (per_country.join(merchants.select(F.col("id").alias("merchant_id"),
                                                      F.col("category").alias("merchant_category")),
                                     "merchant_id")
                    .groupBy("_run", "country", "merchant_category").agg(*merge()))


def _card_lookup(cards: DataFrame) -> DataFrame:
    return cards.select(F.col("id").alias("card_id"), "card_type_id")


def alert_stats_by_card_type(alerts: DataFrame, cards: DataFrame, span: RunSpan) -> DataFrame:
    """Alerts of any status in the window, per run and card type: count, sum,
    maximum amount and high count. Pre-aggregated per card before the join."""
    tagged = _tag_runs(alerts, span, "transaction_date")
    per_card = tagged.groupBy("_run", "card_id").agg(
        F.count(F.lit(1)).alias("alerts"), F.sum("amount").alias("amount_sum"),
        F.max("amount").alias("amount_max"), F.count_if(F.col("alert_level") == "high").alias("high"))
    return (per_card.join(_card_lookup(cards), "card_id")
            .groupBy("_run", "card_type_id")
            .agg(F.sum("alerts").alias("alerts"), F.sum("amount_sum").alias("amount_sum"),
                 F.max("amount_max").alias("amount_max"), F.sum("high").alias("high")))


def volume_by_card_type(payments: DataFrame, cards: DataFrame, span: RunSpan) -> DataFrame:
    """Current payments (any status) in the window, counted per run and card type."""
    tagged = _tag_runs(payments.where(F.col("card_id").isNotNull()), span, "transaction_date")
    per_card = tagged.groupBy("_run", "card_id").agg(F.count(F.lit(1)).alias("volume"))
    return (per_card.join(_card_lookup(cards), "card_id")
            .groupBy("_run", "card_type_id").agg(F.sum("volume").alias("volume")))


def card_type_alert_stats(alerts: DataFrame, cards: DataFrame, span: RunSpan) -> DataFrame:
    stats = alert_stats_by_card_type(alerts, cards, span)
    return stats.select(
        "card_type_id",
        F.col("alerts").cast("bigint").alias("total_alerts"),
        div_half_up(F.col("amount_sum"), F.col("alerts"), 2, 15).alias("avg_fraud_amount"),
        F.col("amount_max").cast("decimal(15,2)").alias("max_fraud_amount"),
        F.col("high").cast("bigint").alias("high_risk_alerts"),
    )


def card_type_volume(payments: DataFrame, cards: DataFrame, span: RunSpan) -> DataFrame:
    return volume_by_card_type(payments, cards, span).select(
        "card_type_id", F.col("volume").cast("bigint").alias("total_transaction_volume"))


EFFECTIVENESS_COLUMNS = ["analysis_date", "card_type", "currency", "max_limit", "total_alerts",
                         "total_transaction_volume", "fraud_to_transaction_ratio", "avg_fraud_amount",
                         "max_fraud_amount", "high_risk_ratio", "created_at"]


def card_type_effectiveness(alerts: DataFrame, payments: DataFrame, cards: DataFrame,
                            card_types: DataFrame, span: RunSpan) -> DataFrame:
    """One row per card type and run, zero-filled, ordered by fraud ratio.

    Card types are fanned out over the span's runs (an explode, not a join),
    then left-joined to the two per-type aggregates, whose size is bounded by
    card types times runs.
    """
    return effectiveness_rows(card_types, alert_stats_by_card_type(alerts, cards, span),
                              volume_by_card_type(payments, cards, span), span)


def effectiveness_rows(card_types: DataFrame, stats: DataFrame, volume: DataFrame, span: RunSpan) -> DataFrame:
    """The card-type mart from the alert sums and the payment counts by ``_run`` and card type."""
    types = (card_types.select(F.col("id").alias("card_type_id"), "card_type", "currency", "max_limit")
             .withColumn("_run", F.explode(span.run_indexes())))
    joined = (types.join(stats, ["_run", "card_type_id"], "left")
              .join(volume, ["_run", "card_type_id"], "left"))
    alerts_n = F.coalesce(F.col("alerts"), F.lit(0)).cast("bigint")
    volume_n = F.coalesce(F.col("volume"), F.lit(0)).cast("bigint")
    zero_money = F.lit(0).cast("decimal(15,2)")
    out = joined.select(
        span.analysis_date(F.col("_run")).alias("analysis_date"),
        "card_type", "currency", "max_limit",
        alerts_n.alias("total_alerts"),
        volume_n.alias("total_transaction_volume"),
        safe_ratio(alerts_n, volume_n, 4, 5).alias("fraud_to_transaction_ratio"),
        F.coalesce(div_half_up(F.col("amount_sum"), F.col("alerts"), 2, 15), zero_money).alias("avg_fraud_amount"),
        F.coalesce(F.col("amount_max").cast("decimal(15,2)"), zero_money).alias("max_fraud_amount"),
        safe_ratio(F.coalesce(F.col("high"), F.lit(0)), alerts_n, 4, 5).alias("high_risk_ratio"),
        span.created_at(F.col("_run")).alias("created_at"),
    )
    return out


def order_effectiveness(mart: DataFrame) -> DataFrame:
    return mart.orderBy(F.col("analysis_date"), F.col("fraud_to_transaction_ratio").desc(), F.col("card_type"))


def late_alerts_missed(alerts: DataFrame, load_time: str = "07:00:00",
                       mart_time: str = "07:30:00") -> DataFrame:
    """Per analysis date D, alerts whose transaction_date is in D's mart window
    [D-1 mart_time, D mart_time) but were stored at or after D's load time, so
    neither the load nor any mart run counts them."""
    mart_h, mart_m, mart_s = (int(x) for x in mart_time.split(":"))
    load_h, load_m, load_s = (int(x) for x in load_time.split(":"))
    to_next_day = F.make_dt_interval(F.lit(0), F.lit(23 - mart_h), F.lit(59 - mart_m), F.lit(60 - mart_s))
    d = F.to_date(F.col("transaction_date") + to_next_day)
    load_at = d.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(load_h), F.lit(load_m), F.lit(load_s))
    missed = (alerts.where(F.col("transaction_date").isNotNull())
              .withColumn("analysis_date", d)
              .where(F.col("created_at") >= load_at))
    return missed.groupBy("analysis_date").agg(
        F.count(F.lit(1)).alias("missed_alerts"),
        F.sum("amount").cast("decimal(25,2)").alias("missed_amount"))
