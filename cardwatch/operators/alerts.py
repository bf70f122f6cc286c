"""Reports over the stored alerts, for analysts and dashboards."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardwatch.functions.decimals import safe_ratio
from cardwatch.functions.rules import DEFAULT_AMOUNT_THRESHOLD, DEFAULT_NIGHT_HOURS
from cardwatch.operators.asof import as_of_join
from cardwatch.operators.components import connected_components


def enriched_alerts(alerts: DataFrame, clients: DataFrame, merchants: DataFrame,
                    cards: DataFrame, card_types: DataFrame) -> DataFrame:
    """Every alert widened with client country, merchant category and country,
    and card type; a missing match gives NULL and no alert drops out.

    The card-to-type lookup is resolved first (cards x card types), so the
    alert side meets each dimension once. A hot merchant key is split by
    adaptive skew-join handling when it outgrows its partition.
    """
    card_type_of = (cards.select(F.col("id").alias("card_id"), "card_type_id")
                    .join(card_types.select(F.col("id").alias("card_type_id"), "card_type"),
                          "card_type_id", "left")
                    .select("card_id", "card_type"))
    return (alerts
            .join(clients.select(F.col("id").alias("client_id"), F.col("country").alias("client_country")),
                  "client_id", "left")
            .join(merchants.select(F.col("id").alias("merchant_id"), F.col("category").alias("merchant_category"),
                                   F.col("country").alias("merchant_country")), "merchant_id", "left")
            .join(card_type_of, "card_id", "left")
            .select("alert_id", "transaction_id", "transaction_date", "amount", "alert_level", "status",
                    "client_country", "merchant_category", "merchant_country", "card_type"))


def alert_context_at_event_time(alerts: DataFrame, bases: dict[str, DataFrame], changes: dict[str, DataFrame]) -> DataFrame:
    """Every alert with the client, merchant and card data that held at its payment's time.

    ``bases`` and ``changes`` hold the dimension tables before the feed and their decoded feed records, by
    the feed's names. The card type is that of the card at the time, named as it was then.
    """
    rows = alerts.select("alert_id", "transaction_date", "amount", "alert_level", "status", "client_id", "merchant_id", "card_id")
    # cards first: their types are looked up by what was found, for which that one join runs twice
    for name, key, found in (
            ("cards", "card_id", {"card_type_id": "card_type_id", "is_active": "card_is_active", "daily_limit": "card_daily_limit"}),
            ("card_types", "card_type_id", {"card_type": "card_type"}),
            ("clients", "client_id", {"country": "client_country"}),
            ("merchants", "merchant_id", {"category": "merchant_category", "country": "merchant_country"})):
        joined = as_of_join(rows, key, "transaction_date", bases[name], changes[name], list(found),
                            asked=alerts if key in alerts.columns else None)
        rows = joined.select(*[c for c in rows.columns if c != key], *[F.col(f"as_of.{c}").alias(a) for c, a in found.items()])
    return rows.select("alert_id", "transaction_date", "amount", "alert_level", "status", "client_country", "merchant_category",
                       "merchant_country", "card_type", "card_is_active", "card_daily_limit")


def duplicate_alerts_per_transaction(alerts: DataFrame) -> DataFrame:
    """Payments that raised two or more alerts, with first and last store time
    and the distinct alert levels (a bounded set) in ascending order."""
    return (alerts.groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("alert_count"),
                 F.min("created_at").alias("first_created_at"),
                 F.max("created_at").alias("last_created_at"),
                 F.sort_array(F.collect_set("alert_level")).alias("levels"))
            .where(F.col("alert_count") >= 2))


def alert_status_daily(alerts: DataFrame) -> DataFrame:
    """Alerts by the date they were stored and their review status."""
    return (alerts.groupBy(F.to_date("created_at").alias("created_date"), "status")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.sum("amount").cast("decimal(25,2)").alias("total_amount"),
                 F.count_if(F.col("alert_level") == "high").alias("high_alerts")))


def merchant_alert_rate(payments: DataFrame, alerts: DataFrame) -> DataFrame:
    """Current payments and stored alerts per merchant, with their ratio.

    Both sides are aggregated per merchant (partial aggregation absorbs the
    hot merchant) before a full outer join of two merchant-sized tables.
    """
    pay = (payments.where(F.col("merchant_id").isNotNull())
           .groupBy("merchant_id").agg(F.count(F.lit(1)).alias("payments")))
    al = (alerts.where(F.col("merchant_id").isNotNull())
          .groupBy("merchant_id").agg(F.count(F.lit(1)).alias("alerts")))
    joined = pay.join(al, "merchant_id", "full")
    payments_n = F.coalesce(F.col("payments"), F.lit(0)).cast("bigint")
    alerts_n = F.coalesce(F.col("alerts"), F.lit(0)).cast("bigint")
    return joined.select("merchant_id", payments_n.alias("payments"), alerts_n.alias("alerts"),
                         safe_ratio(alerts_n, payments_n, 4, 20).alias("alert_rate"))


def top_clients_by_alert_amount(alerts: DataFrame, k: int = 100) -> DataFrame:
    """The k clients with the largest alerted amount (ties: smaller client_id).

    The top-k is taken per partition and merged (no global sort); only the k
    survivors are ranked.
    """
    totals = alerts.groupBy("client_id").agg(
        F.sum("amount").cast("decimal(25,2)").alias("total_alert_amount"),
        F.count(F.lit(1)).alias("alert_count"))
    top = totals.orderBy(F.col("total_alert_amount").desc(), F.col("client_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total_alert_amount").desc(), F.col("client_id")))
    return top.withColumn("client_rank", rank.cast("int"))


def hourly_payment_profile(payments: DataFrame, threshold=DEFAULT_AMOUNT_THRESHOLD,
                           night_hours=DEFAULT_NIGHT_HOURS) -> DataFrame:
    """Current payments with a valid time, by hour of day."""
    limit = F.lit(Decimal(str(threshold))).cast("decimal(15,2)")
    dated = payments.where(F.col("transaction_date").isNotNull()).withColumn("hour", F.hour("transaction_date"))
    return (dated.groupBy("hour")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.sum("amount").cast("decimal(25,2)").alias("total_amount"),
                 F.count_if(F.col("amount") > limit).alias("high_amount_payments"))
            .withColumn("night", F.col("hour").isin(list(night_hours))))


def alert_replica_reconciliation(alerts: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare each alert with the current payment it names: missing, changed or same."""
    current = payments.select(F.col("id").alias("transaction_id"), F.lit(True).alias("_found"),
                              F.col("amount").alias("_amount"), F.col("transaction_date").alias("_date"))
    joined = alerts.select("alert_id", "transaction_id", "amount", "transaction_date").join(
        current, "transaction_id", "left")
    same = F.col("amount").eqNullSafe(F.col("_amount")) & F.col("transaction_date").eqNullSafe(F.col("_date"))
    state = F.when(F.col("_found").isNull(), "missing").when(same, "same").otherwise("changed")
    return joined.select("alert_id", "transaction_id", state.alias("match_state"))


def alert_device_context(alerts: DataFrame, details: DataFrame) -> DataFrame:
    """Each alert with every detail row of its payment (device, address, place)."""
    d = details.select(F.col("id").alias("detail_id"), "transaction_id", "device_info", "ip_address",
                       "location", F.col("created_at").alias("detail_created_at"))
    return (alerts.select("alert_id", "transaction_id", "alert_level")
            .join(d, "transaction_id")
            .select("alert_id", "detail_id", "transaction_id", "alert_level", "device_info",
                    "ip_address", "location", "detail_created_at"))


def linked_client_groups(payments: DataFrame, cards: DataFrame) -> DataFrame:
    """Groups of clients that used the same cards, through chains of any length.

    A card's users are its owner and every client who paid with it. Each user links to the
    card's lowest one, so a card with many users adds as many links, not all pairs.
    """
    users = (payments.select("card_id", "client_id")
             .union(cards.select("id", "client_id"))
             .where("card_id IS NOT NULL AND client_id IS NOT NULL").distinct())
    first = users.groupBy("card_id").agg(F.min("client_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(users.join(first, "card_id").where("client_id <> first"), "client_id", "first")
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("client_id"), F.col("component").alias("group_id"), "group_size")


def rule_tuning_report(alerts: DataFrame, thresholds: Sequence[str], last_hours: Sequence[int]) -> DataFrame:
    """Alerts that each pair of amount threshold and last night hour would keep, by verdict.

    Alerts are first counted by the thresholds they exceed, their hour and verdict, which leaves
    a few rows whatever their number; only those meet the settings.
    """
    ordered = sorted(Decimal(t) for t in thresholds)
    above = sum((F.coalesce(F.col("amount") > F.lit(t).cast("decimal(15,2)"), F.lit(False)).cast("int") for t in ordered),
                F.lit(0))
    counted = alerts.groupBy(above.alias("above"), F.hour("transaction_date").alias("hour")).agg(
        F.count("*").alias("n"), F.count_if(F.col("status") == "confirmed").alias("confirmed"),
        F.count_if(F.col("status") == "false_positive").alias("refuted"))
    settings = F.array(*[F.struct(F.lit(t).cast("decimal(15,2)").alias("amount_threshold"), F.lit(k).alias("rank"),
                                  F.lit(h).alias("last_night_hour")) for k, t in enumerate(ordered) for h in last_hours])
    keeps = F.coalesce((F.col("above") > F.col("rank")) | (F.col("hour") <= F.col("last_night_hour")), F.lit(False))
    kept = [F.coalesce(F.sum(F.when(keeps, F.col(c))), F.lit(0)).cast("bigint").alias(name) for c, name in (
        ("n", "kept_alerts"), ("confirmed", "kept_confirmed"), ("refuted", "kept_false_positives"))]
    total = F.coalesce(F.sum("confirmed"), F.lit(0)).cast("bigint").alias("all_confirmed")
    nothing = alerts.sparkSession.range(1).select(  # so that every setting has a row
        F.lit(0).alias("above"), F.lit(None).cast("int").alias("hour"),
        *[F.lit(0).cast("long").alias(c) for c in ("n", "confirmed", "refuted")])
    joined = counted.union(nothing).select("*", F.inline(settings))
    return joined.groupBy("amount_threshold", "last_night_hour").agg(*kept, total).select(
        "amount_threshold", "last_night_hour", "kept_alerts", "kept_confirmed", "kept_false_positives",
        safe_ratio(F.col("kept_confirmed"), F.col("kept_confirmed") + F.col("kept_false_positives"), 4, 5)
        .alias("confirmed_ratio"),
        safe_ratio(F.col("kept_confirmed"), F.col("all_confirmed"), 4, 5).alias("recall_ratio"))
