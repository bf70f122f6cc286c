"""Streaming jobs over the payment change stream in a table folder.

Each job starts its query, processes everything available (``availableNow``)
and returns the resulting table read back. In production the same start
functions run with a processing-time trigger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.jobs.common import work_dir
from cardwatch.plans.storage import read_partitioned
from cardwatch.sources.schemas import ALERT_COLUMNS, FRAUD_ALERTS, PAYMENT_COLUMNS, UNIQUE_KEYS
from cardwatch.sources.tables import read_table, read_table_stream
from cardwatch.streaming.alerts import AlertSinks, start_alert_stream
from cardwatch.streaming.known_keys import REPEATS, KnownKeys, start_key_check
from cardwatch.streaming.live_counts import read_live_counts, start_live_counts
from cardwatch.streaming.replication import (
    ReplicaStore, dimension_replica, dimension_store, start_dimension_stream, start_replication_stream,
)


def alert_stream_scoring(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Score the payment stream continuously; returns the alert store."""
    out = work_dir(spark, output_dir, "alert_stream")
    sinks = AlertSinks(store=f"{out}/alerts", quarantine=f"{out}/quarantine", topic=f"{out}/topic",
                       seen=f"{out}/seen")
    stream = read_table_stream(spark, data_dir, "payment_stream", max_files_per_trigger)
    start_alert_stream(stream, sinks, f"{out}/checkpoint", available_now=True).awaitTermination()
    return read_partitioned(spark, sinks.store, FRAUD_ALERTS).select(*ALERT_COLUMNS)


def payment_replication_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                               max_files_per_trigger: int | None = None, merge_at: int = 10) -> DataFrame:
    """Keep the payments replica current from the stream; returns the replica."""
    out = work_dir(spark, output_dir, "replication_stream")
    stream = read_table_stream(spark, data_dir, "payment_stream", max_files_per_trigger)
    start_replication_stream(spark, stream, f"{out}/replica", f"{out}/checkpoint", merge_at,
                             available_now=True).awaitTermination()
    return ReplicaStore(spark, f"{out}/replica").replica().select(*PAYMENT_COLUMNS)


def live_alert_counts_by_hour(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running alert counts per event hour; returns the counts table."""
    out = work_dir(spark, output_dir, "live_counts")
    stream = read_table_stream(spark, data_dir, "payment_stream", max_files_per_trigger)
    start_live_counts(stream, f"{out}/counts", f"{out}/seen", f"{out}/checkpoint",
                      available_now=True).awaitTermination()
    return read_live_counts(spark, f"{out}/counts").select("event_hour", "alerts", "high_alerts", "total_amount")


def card_replica_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                        max_files_per_trigger: int | None = None, merge_at: int = 10) -> DataFrame:
    """Keep the cards replica current from the dimension feed read as a stream;
    returns the replica (equal to the batch refresh on the same records)."""
    out = work_dir(spark, output_dir, "card_stream")
    stream = read_table_stream(spark, data_dir, "dimension_feed", max_files_per_trigger)
    start_dimension_stream(spark, stream, "cards", f"{out}/replica", f"{out}/checkpoint", merge_at,
                           available_now=True).awaitTermination()
    store = dimension_store(spark, f"{out}/replica", "cards")
    return dimension_replica(store, read_table(spark, data_dir, "cards"))


def repeated_key_arrivals(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Ids that arrive again in tables whose ids are unique, with the number of rows too many; each batch is compared
    with bitmaps of all earlier ids, not with the rows."""
    out = work_dir(spark, output_dir, "key_check")
    keys = [(name, key) for name, key in UNIQUE_KEYS if key in ("id", "alert_id")]
    running = [start_key_check(read_table_stream(spark, data_dir, name, max_files_per_trigger), key, KnownKeys(spark, f"{out}/{name}/known"),
                               f"{out}/{name}/repeats", f"{out}/{name}/checkpoint", available_now=True) for name, key in keys]
    for query in running:
        query.awaitTermination()
    found = [read_partitioned(spark, f"{out}/{name}/repeats", REPEATS).groupBy("id").agg(F.sum("repeats").alias("repeats"))
             .select(F.lit(name).alias("table_name"), "id", "repeats") for name, _ in keys]
    return reduce(DataFrame.unionByName, found)
