"""The daily marts, their backfills, and the alert load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.jobs.common import (
    BACKFILL_FIRST, BACKFILL_LAST, DAILY_AS_OF, payments, payments_in_days, table, work_dir,
)
from cardwatch.operators import marts
from cardwatch.operators.marts import RunSpan
from cardwatch.operators.replicas import refresh_dimension
from cardwatch.plans import daily
from cardwatch.plans.storage import read_partitioned, write_parquet

MART_PAYMENT_COLUMNS = ["id", "card_id", "transaction_date"]


def _mart_read(spark: SparkSession, path: str, columns: list[str], span: RunSpan, written: DataFrame) -> DataFrame:
    """The span's rows read back with the schema they were written with, also when there are none."""
    dates = [str(d) for d in daily.mart_dates(span)]
    return (read_partitioned(spark, path, written.schema)
            .where(F.col(daily.MART_PARTITION).isin(dates)).select(*columns))


def _summary(spark, data_dir, span, output_dir, clients=None, merchants=None, name="summary"):
    out = work_dir(spark, output_dir, name)
    path = f"{out}/{daily.SUMMARY_MART}"
    alerts = table(spark, data_dir, "fraud_alerts")
    clients = clients if clients is not None else table(spark, data_dir, "bank_clients")
    merchants = merchants if merchants is not None else table(spark, data_dir, "merchants")
    written = daily.run_summary(alerts, clients, merchants, path, span)
    return _mart_read(spark, path, marts.SUMMARY_COLUMNS, span, written)


def _effectiveness(spark, data_dir, span, output_dir, cards=None, card_types=None, name="card_types",
                   replica_dir=None):
    out = work_dir(spark, output_dir, name)
    path = f"{out}/{daily.CARD_TYPE_MART}"
    alerts = table(spark, data_dir, "fraud_alerts")
    cards = cards if cards is not None else table(spark, data_dir, "cards")
    card_types = card_types if card_types is not None else table(spark, data_dir, "card_types")
    pays = payments_in_days(spark, data_dir, MART_PAYMENT_COLUMNS, span.lo.date(), span.hi.date(), replica_dir)
    written = daily.run_effectiveness(alerts, pays, cards, card_types, path, span)
    return marts.order_effectiveness(_mart_read(spark, path, marts.EFFECTIVENESS_COLUMNS, span, written))


def daily_fraud_summary(spark: SparkSession, data_dir: str, as_of: str = DAILY_AS_OF,
                        output_dir: str | None = None) -> DataFrame:
    """Open alerts of the trailing day by client country and merchant category.

    Replaces the run's analysis_date partition of the summary mart and
    returns that partition.
    """
    return _summary(spark, data_dir, RunSpan(as_of), output_dir)


def card_type_effectiveness(spark: SparkSession, data_dir: str, as_of: str = DAILY_AS_OF,
                            output_dir: str | None = None, replica_dir: str | None = None) -> DataFrame:
    """Trailing-day alerts against payment volume per card type.

    Replaces the run's analysis_date partition of the card-type mart and
    returns it ordered by fraud ratio (descending), then card type. With
    ``replica_dir`` the maintained payments replica is read (two day
    partitions) instead of resolving the change log.
    """
    return _effectiveness(spark, data_dir, RunSpan(as_of), output_dir, replica_dir=replica_dir)


def daily_fraud_summary_backfill(spark: SparkSession, data_dir: str, first_as_of: str = BACKFILL_FIRST,
                                 last_as_of: str = BACKFILL_LAST, output_dir: str | None = None) -> DataFrame:
    """The summary mart rebuilt for every daily run of a span in one pass."""
    return _summary(spark, data_dir, RunSpan.between(first_as_of, last_as_of), output_dir, name="summary_backfill")


def card_type_effectiveness_backfill(spark: SparkSession, data_dir: str, first_as_of: str = BACKFILL_FIRST,
                                     last_as_of: str = BACKFILL_LAST, output_dir: str | None = None,
                                     replica_dir: str | None = None) -> DataFrame:
    """The card-type mart rebuilt for every daily run of a span in one pass."""
    return _effectiveness(spark, data_dir, RunSpan.between(first_as_of, last_as_of), output_dir,
                          name="card_types_backfill", replica_dir=replica_dir)


def _refreshed(spark: SparkSession, data_dir: str, out: str, replica: str, feed_table: str) -> DataFrame:
    """Refresh a dimension replica from the feed, write it, and read it back."""
    feed = table(spark, data_dir, "dimension_feed")
    path = f"{out}/{replica}"
    write_parquet(refresh_dimension(table(spark, data_dir, replica), feed, feed_table), path)
    return spark.read.parquet(path)


def daily_fraud_summary_current_dims(spark: SparkSession, data_dir: str, as_of: str = DAILY_AS_OF,
                                     output_dir: str | None = None) -> DataFrame:
    """The summary mart against clients and merchants refreshed from the feed
    (the refreshed replicas are written first, then the mart is built)."""
    out = work_dir(spark, output_dir, "summary_current")
    clients = _refreshed(spark, data_dir, out, "bank_clients", "clients")
    merchants = _refreshed(spark, data_dir, out, "merchants", "merchants")
    return _summary(spark, data_dir, RunSpan(as_of), out, clients, merchants)


def card_type_effectiveness_current_dims(spark: SparkSession, data_dir: str, as_of: str = DAILY_AS_OF,
                                         output_dir: str | None = None) -> DataFrame:
    """The card-type mart against cards and card types refreshed from the feed
    (the refreshed replicas are written first, then the mart is built)."""
    out = work_dir(spark, output_dir, "card_types_current")
    cards = _refreshed(spark, data_dir, out, "cards", "cards")
    card_types = _refreshed(spark, data_dir, out, "card_types", "card_types")
    return _effectiveness(spark, data_dir, RunSpan(as_of), out, cards, card_types)


def card_type_alert_stats(spark: SparkSession, data_dir: str, as_of: str = DAILY_AS_OF) -> DataFrame:
    """Trailing-day alerts per card type: count, mean and maximum amount, high count."""
    return marts.card_type_alert_stats(table(spark, data_dir, "fraud_alerts"), table(spark, data_dir, "cards"),
                                       RunSpan(as_of))


def card_type_volume(spark: SparkSession, data_dir: str, as_of: str = DAILY_AS_OF,
                     replica_dir: str | None = None) -> DataFrame:
    """Trailing-day current payments per card type (a count, any status)."""
    span = RunSpan(as_of)
    pays = payments_in_days(spark, data_dir, MART_PAYMENT_COLUMNS, span.lo.date(), span.hi.date(), replica_dir)
    return marts.card_type_volume(pays, table(spark, data_dir, "cards"), span)


def alert_load_daily(spark: SparkSession, data_dir: str, as_of: str = DAILY_AS_OF,
                     output_dir: str | None = None) -> DataFrame:
    """Copy the trailing day's open alerts into the warehouse alert table
    (rerun-safe) and return the table read back."""
    out = work_dir(spark, output_dir, "alert_load")
    path = f"{out}/fraud_alerts"
    daily.load_alerts(spark, table(spark, data_dir, "fraud_alerts"), path, as_of)
    return daily.read_warehouse_alerts(spark, path)


def late_alerts_missed_by_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per analysis date, alerts in the mart window stored after the 07:00 load."""
    return marts.late_alerts_missed(table(spark, data_dir, "fraud_alerts"))


def country_category_dashboard(spark: SparkSession, data_dir: str, first_as_of: str = BACKFILL_FIRST,
                               last_as_of: str = BACKFILL_LAST) -> DataFrame:
    """Monthly dashboard figures by country and category, with subtotals."""
    return marts.country_category_dashboard(
        table(spark, data_dir, "fraud_alerts"), table(spark, data_dir, "bank_clients"),
        table(spark, data_dir, "merchants"), RunSpan.between(first_as_of, last_as_of))


def stacked(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of several tables, each with its table's name and NULL in the columns that the table lacks."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [df.withColumn("table_name", F.lit(name)) for name, df in tables.items()])
    return rows.select("table_name", *[c for c in rows.columns if c != "table_name"])


def daily_run(spark: SparkSession, data_dir: str, as_of: str = DAILY_AS_OF, output_dir: str | None = None) -> DataFrame:
    """The whole daily run in order; returns the rows of its three warehouse tables, each with its
    table's name and NULL in the columns that the table lacks."""
    names = ("fraud_alerts", "bank_clients", "merchants", "cards", "card_types", "payment_details")
    tables = {n: table(spark, data_dir, n) for n in names}
    tables["payments"] = payments(spark, data_dir, MART_PAYMENT_COLUMNS)
    paths = daily.run_daily(spark, tables, work_dir(spark, output_dir, "daily_run"), as_of)
    return stacked({
        "fraud_alerts": daily.read_warehouse_alerts(spark, paths["alerts"]),
        daily.SUMMARY_MART: read_partitioned(spark, paths[daily.SUMMARY_MART]).select(*marts.SUMMARY_COLUMNS),
        daily.CARD_TYPE_MART: read_partitioned(spark, paths[daily.CARD_TYPE_MART]).select(*marts.EFFECTIVENESS_COLUMNS)})
