"""The daily warehouse run, alert load and both marts, and retention, which runs on its own.

Each step takes its own ``as_of`` (a UTC instant), so a past day can be
rerun (a backfill) and the steps can be scheduled apart. Every write is
idempotent: the load skips alert ids already present, a mart run replaces
its ``analysis_date`` partition, retention rewrites only expired partitions.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from cardwatch.functions.timefmt import DEFAULT_OFFSET_HOURS, as_datetime, in_window, ntz, trailing_day
from cardwatch.operators.marts import RunSpan, card_type_effectiveness, daily_fraud_summary
from cardwatch.operators.quality import duplicate_keys
from cardwatch.plans.storage import (
    PARQUET_OPTIONS, materialize, read_partitioned, replace_partition, replace_partitions,
    write_parquet,
)
from cardwatch.sources.schemas import ALERT_COLUMNS, FRAUD_ALERTS, UNIQUE_KEYS

SUMMARY_MART = "daily_fraud_summary"
CARD_TYPE_MART = "card_type_fraud_effectiveness"
MART_PARTITION = "analysis_date"
ALERT_PARTITION = "created_day"
WAREHOUSE_ALERTS = StructType([*FRAUD_ALERTS.fields, StructField(ALERT_PARTITION, DateType())])


def select_alerts_to_load(alerts: DataFrame, as_of, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Alerts still 'new' whose store time is in the trailing day, all twelve columns."""
    lo, hi = trailing_day(as_of, offset_hours)
    return alerts.where(in_window(F.col("created_at"), lo, hi) & (F.col("status") == "new")).select(*ALERT_COLUMNS)


def load_alerts(spark: SparkSession, alerts: DataFrame, warehouse_alerts: str, as_of,
                offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Append the trailing day's open alerts to the warehouse alert table.

    The table is partitioned by the store date, so the rerun check (an
    anti-join on ``alert_id``) reads only the partitions the window touches:
    an alert already loaded has the same store time, hence the same partition.
    Returns the rows appended.
    """
    lo, hi = trailing_day(as_of, offset_hours)
    selected = select_alerts_to_load(alerts, as_of, offset_hours)
    loaded = (read_partitioned(spark, warehouse_alerts, WAREHOUSE_ALERTS)
              .where((F.col(ALERT_PARTITION) >= F.lit(lo.date())) & (F.col(ALERT_PARTITION) <= F.lit(hi.date())))
              .select("alert_id"))
    fresh = materialize(selected.join(loaded, "alert_id", "left_anti"))
    (fresh.withColumn(ALERT_PARTITION, F.to_date("created_at"))
     .write.mode("append").options(**PARQUET_OPTIONS).partitionBy(ALERT_PARTITION).parquet(warehouse_alerts))
    return fresh


def read_warehouse_alerts(spark: SparkSession, warehouse_alerts: str) -> DataFrame:
    return read_partitioned(spark, warehouse_alerts, WAREHOUSE_ALERTS).select(*ALERT_COLUMNS)


def mart_dates(span: RunSpan) -> list:
    return [(span.first + timedelta(days=k)).date() for k in range(span.days)]


def write_summary(summary: DataFrame, mart_path: str, span: RunSpan) -> None:
    """Replace every analysis_date of the span in the summary mart (empty days included)."""
    replace_partitions(summary, mart_path, MART_PARTITION, mart_dates(span))


def write_effectiveness(mart: DataFrame, mart_path: str, span: RunSpan) -> None:
    replace_partitions(mart, mart_path, MART_PARTITION, mart_dates(span))


def run_summary(alerts: DataFrame, clients: DataFrame, merchants: DataFrame, mart_path: str,
                span: RunSpan) -> DataFrame:
    summary = daily_fraud_summary(alerts, clients, merchants, span)
    write_summary(summary, mart_path, span)
    return summary


def run_effectiveness(alerts: DataFrame, payments: DataFrame, cards: DataFrame, card_types: DataFrame,
                      mart_path: str, span: RunSpan) -> DataFrame:
    mart = card_type_effectiveness(alerts, payments, cards, card_types, span)
    write_effectiveness(mart, mart_path, span)
    return mart


def retention_cutoff(as_of, days: int = 90, offset_hours: int = DEFAULT_OFFSET_HOURS) -> datetime:
    """``as_of - days + offset``: rows created before it expire."""
    return as_datetime(as_of) - timedelta(days=days) + timedelta(hours=offset_hours)


def apply_retention(spark: SparkSession, mart_path: str, as_of, days: int = 90,
                    offset_hours: int = DEFAULT_OFFSET_HOURS) -> list:
    """Delete mart rows with ``created_at`` before the cutoff, in place.

    Only partitions that hold an expired row are rewritten (their kept rows
    are checkpointed first, because a partition cannot be overwritten while
    it is being read). A row created exactly at the cutoff, or with NULL
    ``created_at``, stays. Returns the rewritten analysis dates.
    """
    cutoff = ntz(retention_cutoff(as_of, days, offset_hours))
    mart = read_partitioned(spark, mart_path)
    affected = [r[0] for r in mart.where(F.col("created_at") < cutoff)
                .select(MART_PARTITION).distinct().collect()]
    if not affected:
        return []
    kept = materialize(mart.where(F.col(MART_PARTITION).isin(affected)
                                  & ~F.coalesce(F.col("created_at") < cutoff, F.lit(False))))
    for day in affected:
        replace_partition(kept.where(F.col(MART_PARTITION) == F.lit(day)), mart_path, MART_PARTITION, day)
    return sorted(affected)


def run_daily(spark: SparkSession, tables: dict[str, DataFrame], warehouse: str, as_of,
              offset_hours: int = DEFAULT_OFFSET_HOURS) -> dict[str, str]:
    """One daily run: load alerts, then build both marts from the loaded ones. Other days' rows stay as they are.

    ``tables`` holds fraud_alerts, bank_clients, merchants, cards, card_types, payment_details
    and payments (the current payments replica). Returns the written paths.
    """
    paths = {
        "alerts": f"{warehouse}/fraud_alerts",
        SUMMARY_MART: f"{warehouse}/{SUMMARY_MART}",
        CARD_TYPE_MART: f"{warehouse}/{CARD_TYPE_MART}",
    }
    # repeated keys don't stop the load, they are flagged beside it
    write_parquet(duplicate_keys(tables, UNIQUE_KEYS), f"{warehouse}/duplicate_keys")
    load_alerts(spark, tables["fraud_alerts"], paths["alerts"], as_of, offset_hours)
    alerts = read_warehouse_alerts(spark, paths["alerts"])
    span = RunSpan(as_of, 1, offset_hours)
    run_summary(alerts, tables["bank_clients"], tables["merchants"], paths[SUMMARY_MART], span)
    run_effectiveness(alerts, tables["payments"], tables["cards"], tables["card_types"],
                      paths[CARD_TYPE_MART], span)
    return paths
