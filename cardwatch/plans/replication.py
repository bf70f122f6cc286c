"""Payments replica maintained from the change log.

The replica is kept as a compacted copy: per id, the latest change's offset,
its delete marker and its values. Keeping markers and offsets means a
replayed older record can never revive a deleted id or overwrite a newer
row. Each step reads the previous compacted copy and writes a new one to a
new folder, never the folder it reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.changes import latest_per_key
from cardwatch.plans.storage import PARQUET_OPTIONS, write_parquet
from cardwatch.sources.payments import conform_payments
from cardwatch.sources.schemas import PAYMENT_COLUMNS, PAYMENTS
from cardwatch.sources.tables import conform

BUCKET_RECORDS = 500_000
STATE_COLUMNS = ["id", "topic_offset", "is_deleted"] + PAYMENT_COLUMNS[1:]


def resolve_state(changes: DataFrame) -> DataFrame:
    """Latest state per id (offset, delete marker, values) from conformed changes
    or from earlier states; both have the state columns."""
    return latest_per_key(changes.select(*STATE_COLUMNS), ["id"], "topic_offset", STATE_COLUMNS[1:])


def state_to_replica(state: DataFrame) -> DataFrame:
    return state.where(~F.col("is_deleted")).select(*PAYMENT_COLUMNS)


def merge_states(previous_state: DataFrame, changes: DataFrame, key: str = "id",
                 resolve=None) -> DataFrame:
    """Merge resolved changes into a previous state, touching only changed keys.

    Keys without changes pass through by an anti-join; only the previous rows
    of changed keys (a semi-join) are resolved again together with the
    changes. Both joins are against the changed keys, which adaptive
    execution broadcasts when a batch is small, so the previous state is
    scanned but not shuffled.
    """
    resolve = resolve or resolve_state
    touched = changes.select(key).distinct()
    columns = changes.columns
    untouched = previous_state.select(*columns).join(touched, key, "left_anti")
    rechecked = previous_state.select(*columns).join(touched, key, "left_semi")
    return untouched.unionByName(resolve(rechecked.unionByName(changes)).select(*columns))


def apply_batch(previous_state: DataFrame | None, batch_log: DataFrame) -> DataFrame:
    """New compacted state: the previous state merged with a batch of records."""
    batch = resolve_state(conform_payments(batch_log).select(*STATE_COLUMNS)).select(*STATE_COLUMNS)
    if previous_state is None:
        return batch
    return merge_states(previous_state, batch)


def newest_states(previous: DataFrame, changes: DataFrame) -> DataFrame:
    """Per id the later of its previous state and its resolved change; a repeated or older one changes nothing."""
    # the changes of a batch are few, so they are the side that is held in memory
    now = changes.select("id", *[F.col(c).alias(f"new_{c}") for c in STATE_COLUMNS[1:]]).hint("shuffle_hash")
    newer = F.col("topic_offset").isNull() | (F.col("new_topic_offset") > F.col("topic_offset"))
    return previous.join(now, "id", "full_outer").select(
        "id", *[F.when(newer, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in STATE_COLUMNS[1:]])


def replicate_in_daily_batches(spark: SparkSession, log: DataFrame, work_dir: str,
                               bucket_records: int = BUCKET_RECORDS) -> str:
    """Apply the log one arrival day at a time onto a compacted copy.

    Day k's records (by ``ingested_at``) are merged into day k-1's compacted
    state and written as day k's copy. Every copy is bucketed by id, with a
    bucket for every ``bucket_records`` records of the log, so only the day's
    records are shuffled and each task turns one bucket into the next day's.
    The log is first laid out by arrival day, so that a day reads only its own
    records. The list of arrival days is a small aggregate collected to the
    driver; the rows stay on the executors. Returns the folder of the last
    compacted copy.
    """
    changes = conform_payments(log).select(*STATE_COLUMNS, F.to_date("ingested_at").alias("arrival_day"))
    arrivals = f"{work_dir}/arrivals"
    write_parquet(changes.hint("rebalance", "arrival_day"), arrivals, partition_by=["arrival_day"])
    changes = spark.read.schema(changes.schema).parquet(arrivals)
    days = changes.groupBy("arrival_day").count().orderBy("arrival_day").collect()
    buckets = sum(n for _, n in days) // bucket_records + 1
    name = f"payments_compacted_{uuid.uuid4().hex[:10]}"
    state_path = None
    for i, (day, _) in enumerate(days):
        batch = changes.where(F.col("arrival_day") == F.lit(day)).select(*STATE_COLUMNS)
        state = resolve_state(batch.repartition(buckets, "id"))
        if state_path:
            state = newest_states(spark.table(f"{name}_{i - 1}"), state)
        state_path = f"{work_dir}/compacted/day={i:05d}"
        (state.select(*STATE_COLUMNS).write.mode("overwrite").options(**PARQUET_OPTIONS).bucketBy(buckets, "id")
         .option("path", state_path).saveAsTable(f"{name}_{i}"))
    for i in range(len(days)):
        spark.sql(f"DROP TABLE {name}_{i}")  # forgets the name; the files stay
    if state_path is None:
        state_path = f"{work_dir}/compacted/empty"
        write_parquet(changes.select(*STATE_COLUMNS), state_path)
    return state_path


def write_payments_layout(spark: SparkSession, payments: DataFrame, table_name: str, path: str,
                          buckets: int = 8) -> DataFrame:
    """Write the payments replica as a laid-out warehouse table and return it read back.

    Layout: the declared schema (unknown columns are refused), zstd, one
    partition per day of transaction_date (NULL dates in their own
    partition), rows bucketed and sorted by client_id so that joins and
    aggregates on the client co-locate without an exchange.
    """
    rows = conform(payments, PAYMENTS)
    # each day and bucket goes to one task, so the tasks grow with the days and buckets
    # and each writes whole files
    (rows.withColumn("transaction_day", F.to_date("transaction_date"))
     .repartition("transaction_day", F.pmod(F.hash("client_id"), F.lit(buckets)))
     .write.mode("overwrite").options(**PARQUET_OPTIONS)
     .partitionBy("transaction_day").bucketBy(buckets, "client_id").sortBy("client_id")
     .option("path", path).saveAsTable(table_name))
    return spark.table(table_name).select(*PAYMENT_COLUMNS)
