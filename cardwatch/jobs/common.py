"""Shared defaults and readers for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.plans.storage import new_work_dir
from cardwatch.sources.payments import current_payments
from cardwatch.sources.tables import read_table
from cardwatch.streaming.replication import read_payments_replica

# Run instant of the daily jobs (UTC): the 07:30 Moscow run of 2026-07-15.
DAILY_AS_OF = "2026-07-15 04:30:00"
# First and last daily runs of a backfill over the data span.
BACKFILL_FIRST = "2026-06-01 04:30:00"
BACKFILL_LAST = "2026-09-05 04:30:00"
# Zone-less instant at which the payments table is reconstructed.
REPLICA_AS_OF = "2026-07-15 00:00:00"
# Run instant and seed of the data generator.
GENERATION_AS_OF = "2026-09-01 04:30:00"
GENERATION_SEED = 42


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def payments(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
             replica_dir: str | None = None) -> DataFrame:
    """Current payments: read from a maintained replica (``replica_dir``, as
    written by the replication jobs) or resolved from the whole change log."""
    if replica_dir is not None:
        from cardwatch.sources.schemas import PAYMENT_COLUMNS
        return read_payments_replica(spark, replica_dir).select(*(columns or PAYMENT_COLUMNS))
    return current_payments(table(spark, data_dir, "payment_stream"), columns)


def payments_in_days(spark: SparkSession, data_dir: str, columns: list[str], first_day, last_day,
                     replica_dir: str | None = None) -> DataFrame:
    """Current payments, for jobs that only need some days of them.

    With ``replica_dir`` (any folder that replication writes) only those days are
    kept, and of a table laid out by ``transaction_day`` only their partitions are read;
    otherwise the whole change log is resolved, since an update can move a
    payment's date and the latest record must be found first.
    """
    if replica_dir is None:
        return payments(spark, data_dir, columns)
    from pyspark.sql import functions as F
    replica = read_payments_replica(spark, replica_dir)
    if "transaction_day" not in replica.columns:
        replica = replica.withColumn("transaction_day", F.to_date("transaction_date"))
    return (replica.where((F.col("transaction_day") >= F.lit(str(first_day)).cast("date"))
                          & (F.col("transaction_day") <= F.lit(str(last_day)).cast("date")))
            .select(*columns))


def work_dir(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return output_dir.rstrip("/") if output_dir else new_work_dir(spark, name)
