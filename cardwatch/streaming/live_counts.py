"""Running alert counts per event hour from the payment change stream.

A late record counts in its own event hour however late it is. Each batch writes the
counts of its new alerts to its own folder, and reading adds the batches up, so
a batch replayed after a restart never counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.operators.scoring import detect_alerts
from cardwatch.plans.storage import read_partitioned, write_parquet
from cardwatch.streaming.seen import SeenRecords

COUNTS_SCHEMA = "event_hour timestamp_ntz, alerts long, high_alerts long, total_amount decimal(25,2)"


def event_hour(ts):
    """Cut a zone-less time to the hour by subtracting minutes and seconds
    (``date_trunc`` would pass through the session time zone)."""
    return ts - F.make_dt_interval(mins=F.minute(ts), secs=F.extract(F.lit("SECOND"), ts))


def count_by_hour(alerts: DataFrame) -> DataFrame:
    """Alerts with a valid date per event hour; ``high_alerts`` are those on which both rules fire."""
    return (alerts.where(F.col("transaction_date").isNotNull())
            .groupBy(event_hour(F.col("transaction_date")).alias("event_hour"))
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count_if(F.col("alert_level") == "high").alias("high_alerts"),
                 F.sum("amount").cast("decimal(25,2)").alias("total_amount")))


def hourly_alert_counts(records: DataFrame) -> DataFrame:
    """Alerts per event hour of a batch of distinct records."""
    return count_by_hour(detect_alerts(records))


def read_live_counts(spark: SparkSession, target: str) -> DataFrame:
    """The counts of all batches, added up."""
    return (read_partitioned(spark, target, COUNTS_SCHEMA).groupBy("event_hour")
            .agg(F.sum("alerts").alias("alerts"), F.sum("high_alerts").alias("high_alerts"),
                 F.sum("total_amount").cast("decimal(25,2)").alias("total_amount")))


def start_live_counts(stream: DataFrame, target: str, seen: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    """Start the counting query; ``seen`` is its folder of counted records."""
    records = SeenRecords(seen)

    def handle(batch: DataFrame, batch_id: int) -> None:
        alerts = records.new_in(detect_alerts(batch), batch_id).persist()
        records.remember(batch, batch_id)
        write_parquet(count_by_hour(alerts), f"{target}/batch={batch_id}")
        alerts.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
