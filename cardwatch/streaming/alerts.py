"""Continuous alert scoring.

``payment_stream -> skip deletes -> score -> drop redelivered copies ->
validate -> {quarantine, topic, alert store}``. Scoring holds no state and comes
first, so only alerts are compared with earlier ones (see ``streaming.seen``).
Each micro-batch is written to folders named by its batch id in overwrite mode, so a
batch replayed after a failure replaces its own output: no alert is lost or
repeated, however late a record arrives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.functions.timefmt import DEFAULT_OFFSET_HOURS
from cardwatch.operators.encode import alert_records
from cardwatch.operators.scoring import alert_id, detect_alerts, split_valid_alerts
from cardwatch.plans.storage import PARQUET_OPTIONS
from cardwatch.sources.schemas import ALERT_COLUMNS
from cardwatch.streaming.seen import SeenRecords

TOPIC_PARTITIONS = 3


def store_time(offset_hours: int = DEFAULT_OFFSET_HOURS):
    """Current time as zone-less Moscow wall clock (the store's created_at).

    The session's wall clock is converted from the session zone, so the
    value does not depend on which zone the session runs in.
    """
    return F.convert_timezone(None, F.lit(f"+{offset_hours:02d}:00"),
                              F.current_timestamp().cast("timestamp_ntz"))


@dataclass(frozen=True)
class AlertSinks:
    store: str
    quarantine: str
    topic: str
    seen: str


def write_alert_batch(batch: DataFrame, batch_id: int, sinks: AlertSinks) -> None:
    """Write one micro-batch: rejected alerts, published records, stored alerts.

    The new alerts are kept in memory for the writes (if an executor is lost, Spark
    recomputes the lost blocks from the batch's input).
    """
    seen = SeenRecords(sinks.seen)
    alerts = seen.new_in(detect_alerts(batch), batch_id).withColumn("alert_id", alert_id()).persist()
    seen.remember(batch, batch_id)
    accepted, rejected = split_valid_alerts(alerts)
    part = f"batch={batch_id:09d}"
    (rejected.select("topic_partition", "topic_offset", "transaction_id", "reasons", "ingested_at")
     .write.mode("overwrite").options(**PARQUET_OPTIONS).parquet(f"{sinks.quarantine}/{part}"))
    stored = accepted.withColumn("created_at", store_time()).select(*ALERT_COLUMNS)
    (alert_records(stored).drop("alert_id")
     .withColumn("topic_partition", F.pmod(F.xxhash64("record_key"), F.lit(TOPIC_PARTITIONS)))
     .write.mode("overwrite").partitionBy("topic_partition").json(f"{sinks.topic}/{part}"))
    stored.write.mode("overwrite").options(**PARQUET_OPTIONS).parquet(f"{sinks.store}/{part}")
    alerts.unpersist()


def start_alert_stream(stream: DataFrame, sinks: AlertSinks, checkpoint: str,
                       available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Start the scoring query over a payment change stream."""
    writer = (stream.writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: write_alert_batch(df, bid, sinks)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
