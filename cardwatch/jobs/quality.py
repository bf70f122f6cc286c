"""Data-quality reports over the bank tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.jobs.common import payments, table
from cardwatch.operators.quality import duplicate_keys, orphan_report, table_counts
from cardwatch.sources.payments import distinct_records
from cardwatch.sources.schemas import UNIQUE_KEYS


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of declared-unique columns that occur more than once (empty is a pass)."""
    names = sorted({t for t, _ in UNIQUE_KEYS})
    tables = {n: table(spark, data_dir, n) for n in names}
    return duplicate_keys(tables, UNIQUE_KEYS)


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose foreign key matches no referenced row (NULL keys pass)."""
    cards = table(spark, data_dir, "cards")
    clients = table(spark, data_dir, "bank_clients")
    pays = payments(spark, data_dir, ["id", "client_id", "merchant_id", "card_id"])
    return orphan_report([
        (cards, "cards", "client_id", clients),
        (cards, "cards", "card_type_id", table(spark, data_dir, "card_types")),
        (pays, "payments", "client_id", clients),
        (pays, "payments", "merchant_id", table(spark, data_dir, "merchants")),
        (pays, "payments", "card_id", cards),
        (table(spark, data_dir, "payment_details"), "payment_details", "transaction_id", pays),
    ])


def table_counts_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and highest id of every bank table."""
    records = distinct_records(table(spark, data_dir, "payment_stream").select(
        "topic_partition", "topic_offset", "id"))
    return table_counts([
        ("bank_clients", table(spark, data_dir, "bank_clients"), "id"),
        ("merchants", table(spark, data_dir, "merchants"), "id"),
        ("card_types", table(spark, data_dir, "card_types"), "id"),
        ("cards", table(spark, data_dir, "cards"), "id"),
        ("payment_details", table(spark, data_dir, "payment_details"), "id"),
        ("fraud_alerts", table(spark, data_dir, "fraud_alerts"), "alert_id"),
        ("payments", payments(spark, data_dir, ["id"]), "id"),
        ("payment_records", records, "id"),
    ]).select("table_name", "row_count", F.col("max_id"))
