"""Distributed generation of synthetic bank data.

Every generated table is built from ``spark.range`` over its new ids, so the
work spreads over the cluster; every random choice is a seeded hash of the
row's id (see ``operators.sampling``), so the same seed gives the same rows
whatever the partitioning. New ids start after each table's highest id.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.timefmt import DEFAULT_OFFSET_HOURS, date_lit, local_run_time, ntz
from cardwatch.operators.sampling import dense_index, uniform, uniform_int
from cardwatch.sources.schemas import CARD_TYPES, MERCHANTS

# Standard card products seeded into an empty card_types table: id, name, limit, currency.
SEED_CARD_TYPES = [
    (1, "debit", Decimal("500000.00"), "RUB"),
    (2, "credit", Decimal("300000.00"), "RUB"),
    (3, "premium", Decimal("1000000.00"), "RUB"),
    (4, "corporate", Decimal("2000000.00"), "RUB"),
]
# Standard merchants seeded into an empty merchants table: id, name, category, country.
SEED_MERCHANTS = [
    (1, "Магнит", "food", "RUS"),
    (2, "Пятерочка", "food", "RUS"),
    (3, "Лукойл", "transport", "RUS"),
    (4, "МВидео", "electronics", "RUS"),
    (5, "Яндекс.Такси", "services", "RUS"),
    (6, "СберМаркет", "food", "RUS"),
    (7, "Аптека", "health", "RUS"),
    (8, "Steam", "entertainment", "USA"),
    (9, "Amazon", "ecommerce", "USA"),
    (10, "Online Casino", "gambling", "CY"),
]
# Countries of generated clients other than the 90% 'RUS'.
OTHER_COUNTRIES = ["USA", "CHN", "JPN"]
# Daily limits of generated cards.
CARD_DAILY_LIMITS = [Decimal("50000.00"), Decimal("100000.00"), Decimal("150000.00"), Decimal("200000.00")]
# Store names in generated detail descriptions ("Transaction from <store>").
DETAIL_STORES = ["Магнит", "Пятерочка", "Лукойл", "МВидео", "Яндекс.Такси"]
# Cities of generated details.
DETAIL_CITIES = ["Москва", "Санкт-Петербург", "Новосибирск", "Екатеринбург", "Казань"]
# Devices of generated details.
DETAIL_DEVICES = ["mobile_app", "web_browser", "terminal", "atm"]

# Card numbers: a bijection of the card id onto 16-digit numbers, so new
# numbers never repeat each other. The multiplier is odd and not a multiple
# of 5, hence invertible modulo 10^16.
CARD_NUMBER_MODULUS = 10 ** 16
CARD_NUMBER_MULTIPLIER = 6364136223846793


def _pick(values: list, index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def seed_if_empty(spark: SparkSession, existing: DataFrame, rows: list[tuple], schema) -> DataFrame:
    """The table unchanged when it has rows, else the standard seed rows."""
    if not existing.isEmpty():
        return existing
    return spark.createDataFrame(rows, schema)


def seed_card_types(spark: SparkSession, card_types: DataFrame) -> DataFrame:
    return seed_if_empty(spark, card_types, SEED_CARD_TYPES, CARD_TYPES)


def seed_merchants(spark: SparkSession, merchants: DataFrame) -> DataFrame:
    return seed_if_empty(spark, merchants, SEED_MERCHANTS, MERCHANTS)


def high_water(df: DataFrame, key: str = "id") -> int:
    """Highest id of a table, 0 when empty (a one-row aggregate)."""
    return int(df.agg(F.coalesce(F.max(key), F.lit(0))).first()[0])


@dataclass(frozen=True)
class GenerationRun:
    seed: int
    as_of: str
    offset_hours: int = DEFAULT_OFFSET_HOURS

    @property
    def local_now(self):
        return local_run_time(self.as_of, self.offset_hours)


def generate_clients(spark: SparkSession, run: GenerationRun, n: int, after_id: int) -> DataFrame:
    """n numbered clients with ids after ``after_id``: about 20% without a middle
    name, about 90% in 'RUS' and the rest spread over the other countries."""
    ids = spark.range(after_id + 1, after_id + n + 1).select(F.col("id").cast("bigint"))
    k = F.col("id").cast("string")
    s = run.seed
    country = F.when(uniform(s, "country", F.col("id")) < 0.9, F.lit("RUS")).otherwise(
        _pick(OTHER_COUNTRIES, uniform_int(s, "country_other", len(OTHER_COUNTRIES), F.col("id"))))
    return ids.select(
        "id",
        F.concat(F.lit("LastName"), k).alias("last_name"),
        F.concat(F.lit("FirstName"), k).alias("first_name"),
        F.when(uniform(s, "middle", F.col("id")) >= 0.2, F.concat(F.lit("MiddleName"), k)).alias("middle_name"),
        country.alias("country"),
        date_lit(run.local_now.date()).alias("created_date"),
    )


def generate_cards(run: GenerationRun, new_clients: DataFrame, card_types: DataFrame,
                   after_id: int, per_client: int = 2) -> DataFrame:
    """``per_client`` cards for each new client, ids after ``after_id``.

    New client ids are consecutive, so card ids follow arithmetically from the
    client id and the card's number within the client (a fan-out, no join).
    The card type is uniform over ``card_types``, joined by its place among them.
    """
    s = run.seed
    lo = new_clients.agg(F.min("id")).first()[0] or 0
    fanned = new_clients.select(F.col("id").alias("client_id"),
                                F.explode(F.sequence(F.lit(0), F.lit(per_client - 1))).alias("_j"))
    card_id = (F.lit(after_id + 1) + (F.col("client_id") - F.lit(lo)) * per_client + F.col("_j")).cast("bigint")
    issue = date_lit(run.local_now.date())
    number = F.pmod(F.col("id").cast("decimal(38,0)") * F.lit(CARD_NUMBER_MULTIPLIER) + F.lit(s),
                    F.lit(CARD_NUMBER_MODULUS)).cast("decimal(38,0)").cast("string")
    types = dense_index(card_types.where("id IS NOT NULL").select(F.col("id").alias("card_type_id")).distinct(),
                        "card_type_id", "_type")
    cards = fanned.withColumn("id", card_id).withColumn(
        "_type", uniform_int(s, "card_type", types.count(), F.col("id")))
    return (cards.join(types, "_type").select(
        "id", "client_id", "card_type_id",
        F.lpad(number, 16, "0").alias("card_number"),
        F.lpad(uniform_int(s, "cvv", 1000, F.col("id")).cast("string"), 3, "0").alias("cvv"),
        issue.alias("issue_date"),
        F.date_add(issue, uniform_int(s, "expiry", 1826, F.col("id")).cast("int")).alias("expiry_date"),
        F.lit(True).alias("is_active"),
        _pick(CARD_DAILY_LIMITS, uniform_int(s, "limit", len(CARD_DAILY_LIMITS), F.col("id")))
        .cast("decimal(15,2)").alias("daily_limit"),
        F.lit(Decimal("0.00")).cast("decimal(15,2)").alias("current_daily_spent"),
    ))


def generate_transactions(spark: SparkSession, run: GenerationRun, n: int, after_id: int,
                          new_cards: DataFrame, merchants: DataFrame) -> DataFrame:
    """n payments with ids after ``after_id``, each on a uniformly chosen new card
    (paid by its owner) at a uniformly chosen merchant, amount uniform over
    10.00 to 100,010.00 in cents, time uniform in whole seconds over the 90
    days before the run (Moscow time), status 'completed'.

    Card and merchant picks are equi-joins on a dense index of the pool (a
    random index per payment), never a sort per row; pools are numbered by
    ``dense_index`` in id order, so picks do not depend on partitioning.
    """
    s = run.seed
    pays = spark.range(after_id + 1, after_id + n + 1).select(F.col("id").cast("bigint"))
    card_pool = dense_index(new_cards.select(F.col("id").alias("card_id"), "client_id"), "card_id", "_card_idx")
    merchant_pool = dense_index(merchants.select(F.col("id").alias("merchant_id")), "merchant_id", "_merchant_idx")
    n_cards = card_pool.count()
    n_merchants = merchant_pool.count()
    if n_cards == 0 or n_merchants == 0:
        raise ValueError("generating payments needs new cards and at least one merchant")
    span_seconds = 90 * 24 * 3600
    picked = pays.select(
        "id",
        uniform_int(s, "card", n_cards, F.col("id")).alias("_card_idx"),
        uniform_int(s, "merchant", n_merchants, F.col("id")).alias("_merchant_idx"),
        ((F.lit(1000) + uniform_int(s, "amount", 10_000_001, F.col("id"))) / F.lit(100))
        .cast("decimal(15,2)").alias("amount"),
        (ntz(run.local_now) - F.make_dt_interval(secs=uniform_int(s, "time", span_seconds + 1, F.col("id"))))
        .alias("transaction_date"),
    )
    return (picked.join(card_pool, "_card_idx").join(merchant_pool, "_merchant_idx")
            .select("id", "client_id", "merchant_id", "card_id", "amount",
                    F.lit("RUB").alias("currency"), "transaction_date", F.lit("completed").alias("status")))


def generate_details(run: GenerationRun, new_payments: DataFrame, after_id: int) -> DataFrame:
    """One detail row per new payment, ids after ``after_id`` in payment order."""
    s = run.seed
    lo = new_payments.agg(F.min("id")).first()[0] or 0
    tid = F.col("transaction_id")

    def octet(salt: str) -> Column:
        return uniform_int(s, salt, 255, tid).cast("string")
    return new_payments.select(F.col("id").alias("transaction_id")).select(
        (F.lit(after_id + 1) + tid - F.lit(lo)).cast("bigint").alias("id"),
        "transaction_id",
        F.concat(F.lit("Transaction from "), _pick(DETAIL_STORES, uniform_int(s, "store", 5, tid))).alias("description"),
        _pick(DETAIL_CITIES, uniform_int(s, "city", 5, tid)).alias("location"),
        _pick(DETAIL_DEVICES, uniform_int(s, "device", 4, tid)).alias("device_info"),
        F.concat(F.lit("192.168."), octet("ip_x"), F.lit("."), octet("ip_y")).alias("ip_address"),
        ntz(run.local_now).alias("created_at"),
    )


__all__ = [
    "GenerationRun", "generate_cards", "generate_clients", "generate_details", "generate_transactions",
    "high_water", "seed_card_types", "seed_merchants",
]
