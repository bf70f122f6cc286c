"""The payment change log: one row per delivered change record.

A record is identified by (topic_partition, topic_offset); redelivered copies
repeat it exactly. An id stays in one partition and its records rise in
offset, so the offset orders an id's history. ``__deleted`` is 'false' for an
insert or update, 'true' for a delete carrying the last row state, and NULL
for the tombstone that follows a delete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.timefmt import parse_transit_time
from cardwatch.operators.changes import latest_per_key
from cardwatch.sources.schemas import PAYMENT_COLUMNS

RECORD_KEY = ["topic_partition", "topic_offset"]


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per record; copies of a redelivered record collapse."""
    return log.dropDuplicates(RECORD_KEY)


def is_deleted(deleted_flag: Column) -> Column:
    """A delete ('true') or a tombstone (NULL) removes the id."""
    return deleted_flag.isNull() | (deleted_flag == "true")


def is_live(deleted_flag: Column) -> Column:
    """Insert or update records: the only ones that are scored."""
    return F.coalesce(deleted_flag == "false", F.lit(False))


def conform_payments(log: DataFrame) -> DataFrame:
    """Type each record for the warehouse.

    transaction_date becomes TIMESTAMP_NTZ (NULL unless the text has the exact
    transit form), ``transaction_date_text`` keeps the raw text,
    ``date_rejected`` marks non-NULL text that failed to parse, ``is_deleted``
    marks deletes and tombstones. Explicit NULLs stay NULL; text is untouched.
    """
    return (log
            .withColumn("transaction_date_text", F.col("transaction_date"))
            .withColumn("transaction_date", parse_transit_time(F.col("transaction_date_text")))
            .withColumn("is_deleted", is_deleted(F.col("__deleted")))
            .withColumn("date_rejected",
                        F.col("transaction_date_text").isNotNull() & F.col("transaction_date").isNull()))


def current_payments(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The payments table after the whole log: per id the highest-offset record
    wins and the id is absent when that record is a delete or tombstone.

    One shuffle on ``id`` with partial aggregation; copies need no separate
    de-duplication because they carry the same offset and values.
    ``columns`` prunes the payload carried through the shuffle.
    """
    cols = columns or PAYMENT_COLUMNS
    payload = [c for c in cols if c != "id"]
    conformed = conform_payments(log)
    latest = latest_per_key(conformed, ["id"], "topic_offset", payload + ["is_deleted"])
    return latest.where(~F.col("is_deleted")).select("id", *payload)
