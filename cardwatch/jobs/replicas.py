"""Replicas kept current from change records, and the change records themselves."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.timefmt import format_transit_time, parse_transit_time
from cardwatch.jobs.common import REPLICA_AS_OF, payments, table, work_dir
from cardwatch.operators.changes import snapshot_changes
from cardwatch.operators.replicas import (
    deleted_payments, dimension_history, payments_as_of, payments_upsert_only, refresh_dimension, status_transitions,
)
from cardwatch.plans.clustered import write_clustered
from cardwatch.plans.replication import replicate_in_daily_batches, state_to_replica, write_payments_layout
from cardwatch.plans.storage import read_partitioned, write_parquet
from cardwatch.sources.feed import FEED_TABLES, decode_feed, route_feed
from cardwatch.sources.payments import conform_payments, distinct_records
from cardwatch.sources.schemas import PAYMENT_COLUMNS, PAYMENTS

CONFORMED_COLUMNS = ["topic_partition", "topic_offset"] + PAYMENT_COLUMNS + [
    "is_deleted", "date_rejected", "ingested_at"]


def payment_replication(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rebuild the payments table from the whole change log.

    Records whose date text does not parse go to a quarantine table; the
    replica (one row per present id) is written and returned read back.
    """
    out = work_dir(spark, output_dir, "payment_replication")
    log = table(spark, data_dir, "payment_stream")
    rejected = distinct_records(conform_payments(log).where(F.col("date_rejected")))
    write_parquet(rejected.select(*CONFORMED_COLUMNS, "transaction_date_text"), f"{out}/quarantine")
    write_parquet(payments(spark, data_dir), f"{out}/payments")
    return spark.read.parquet(f"{out}/payments").select(*PAYMENT_COLUMNS)


def payment_upsert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts and updates only: deleted ids keep their last written values."""
    return payments_upsert_only(table(spark, data_dir, "payment_stream"))


def payment_replica_as_of(spark: SparkSession, data_dir: str, instant: str = REPLICA_AS_OF) -> DataFrame:
    """The payments table as it stood at a past zone-less instant."""
    return payments_as_of(table(spark, data_dir, "payment_stream"), instant).select(*PAYMENT_COLUMNS)


def payment_conform(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every record typed for the warehouse, with delete and bad-date flags.

    Records with a rejected date are also written to a quarantine table.
    """
    conformed = conform_payments(distinct_records(table(spark, data_dir, "payment_stream")))
    out = work_dir(spark, output_dir, "payment_conform")
    write_parquet(conformed.where(F.col("date_rejected")).select(*CONFORMED_COLUMNS, "transaction_date_text"),
                  f"{out}/quarantine")
    return conformed.select(*CONFORMED_COLUMNS)


def timestamp_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transit time text parsed to timestamps and formatted back."""
    log = distinct_records(table(spark, data_dir, "payment_stream").select(
        "topic_partition", "topic_offset", "transaction_date"))
    parsed = parse_transit_time(F.col("transaction_date"))
    return (log.where(F.col("transaction_date").isNotNull())
            .select("topic_partition", "topic_offset", F.col("transaction_date").alias("transaction_date_text"),
                    parsed.alias("parsed"))
            .withColumn("text_back", format_transit_time(F.col("parsed"))))


def deleted_payments_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currently deleted payments with the delete's arrival and last values."""
    return deleted_payments(table(spark, data_dir, "payment_stream"))


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How payment statuses change from one live record of an id to the next."""
    return status_transitions(table(spark, data_dir, "payment_stream"))


def _refresh(spark: SparkSession, data_dir: str, replica: str, feed_table: str,
             output_dir: str | None, feed_log: str = "dimension_feed") -> DataFrame:
    feed = table(spark, data_dir, feed_log)
    out = work_dir(spark, output_dir, f"{feed_table}_refresh")
    decoded, quarantine = decode_feed(feed, feed_table)
    write_parquet(quarantine, f"{out}/quarantine")
    refreshed = refresh_dimension(table(spark, data_dir, replica), feed, feed_table, decoded)
    return refreshed.select(*FEED_TABLES[feed_table].names)


def client_replica_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """bank_clients brought up to date from the clients topic of the feed."""
    return _refresh(spark, data_dir, "bank_clients", "clients", output_dir)


def client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each client, so that reports can use the country of an alert's time."""
    decoded, _ = decode_feed(table(spark, data_dir, "dimension_feed"), "clients")
    return dimension_history(table(spark, data_dir, "bank_clients"), decoded, "clients")


def merchant_replica_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """merchants brought up to date from the merchants topic of the feed."""
    return _refresh(spark, data_dir, "merchants", "merchants", output_dir)


def card_replica_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """cards brought up to date from the cards topic of the feed."""
    return _refresh(spark, data_dir, "cards", "cards", output_dir)


def card_type_replica_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """card_types brought up to date from the card_types topic of the feed."""
    return _refresh(spark, data_dir, "card_types", "card_types", output_dir)


def payment_details_replica_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """payment_details brought up to date from their own change feed."""
    return _refresh(spark, data_dir, "payment_details", "payment_details", output_dir, "payment_details_feed")


def _decode(spark: SparkSession, data_dir: str, feed_table: str, output_dir: str | None) -> DataFrame:
    decoded, quarantine = decode_feed(table(spark, data_dir, "dimension_feed"), feed_table)
    out = work_dir(spark, output_dir, f"{feed_table}_decode")
    write_parquet(quarantine, f"{out}/quarantine")
    return decoded.select("topic_partition", "topic_offset", *FEED_TABLES[feed_table].names,
                          "is_deleted", "is_tombstone")


def client_change_decode(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clients change records decoded into typed rows with delete flags."""
    return _decode(spark, data_dir, "clients", output_dir)


def card_change_decode(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Cards change records decoded into typed rows with delete flags."""
    return _decode(spark, data_dir, "cards", output_dir)


def change_feed_routing(spark: SparkSession, data_dir: str, tables: Iterable[str] = ("clients", "cards"),
                        output_dir: str | None = None) -> DataFrame:
    """The feed split into per-table change sets for allow-listed tables.

    Each table's set is written to its own folder (``target_table=<name>``)
    and the union is returned read back.
    """
    out = work_dir(spark, output_dir, "feed_routing")
    routed = route_feed(table(spark, data_dir, "dimension_feed"), tables)
    write_parquet(routed, f"{out}/routed", partition_by=["target_table"])
    back = read_partitioned(spark, f"{out}/routed", routed.schema)
    return back.select("target_table", "topic_partition", "topic_offset", "record_key", "record_value",
                       "ingested_at")


def snapshot_events(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    """The cards table as snapshot change records sorting before live changes."""
    return snapshot_changes(table(spark, data_dir, "cards"), "id", limit)


def payment_replica_daily_batches(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The payments replica built one arrival day at a time onto compacted copies."""
    out = work_dir(spark, output_dir, "payment_daily_batches")
    last = replicate_in_daily_batches(spark, table(spark, data_dir, "payment_stream"), out)
    return state_to_replica(spark.read.parquet(last))


def warehouse_layout_write(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                           table_name: str | None = None) -> DataFrame:
    """The payments replica written as a laid-out table, read back."""
    import uuid
    out = work_dir(spark, output_dir, "payments_layout")
    name = table_name or f"payments_{uuid.uuid4().hex[:10]}"
    return write_payments_layout(spark, payments(spark, data_dir), name, f"{out}/payments")


def payment_clustered_write(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The payments replica laid out so that filters on client, merchant or time each skip most of it, read back."""
    path = f"{work_dir(spark, output_dir, 'payments_clustered')}/payments"
    write_clustered(payments(spark, data_dir), path, ["client_id", "merchant_id", "transaction_date"])
    return spark.read.schema(PAYMENTS).parquet(path)
