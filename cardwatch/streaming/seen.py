"""Records that a stream has handled in earlier batches, kept as intervals of offsets.

A log is read nearly in order, so the offsets handled so far form a few intervals for each topic partition, however
many records and batches there were. Each batch reads the intervals after the batch before it and
writes its own, never the same folder: a batch that is replayed after a failure comes to the same result. Nothing ages
out, so a copy is known however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.plans.storage import write_parquet

INTERVALS = "topic_partition int, first long, last long"
#: Offsets that are brought into intervals together, by one task.
SPAN = 1 << 16


def _span(offset: Column) -> Column:
    return F.floor(offset / SPAN)


def merged_intervals(intervals: DataFrame, *within: str) -> DataFrame:
    """Intervals that overlap or touch, made one. With ``within``, only inside groups of these columns."""
    before = Window.partitionBy("topic_partition", *within).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    up_to = before.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens = F.coalesce(F.col("first") > F.max("last").over(before) + 1, F.lit(True))
    return (intervals.withColumn("_opens", opens).withColumn("_number", F.sum(F.col("_opens").cast("long")).over(up_to))
            .groupBy("topic_partition", *within, "_number").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .select("topic_partition", "first", "last"))


def offset_intervals(records: DataFrame) -> DataFrame:
    """The offsets of some records as intervals: first within short spans, each by a task of its own, then across.

    Copies fall into the interval of their record, so they needn't be removed before, which would take a shuffle of its own.
    """
    offset = F.col("topic_offset")
    spans = (records.where(offset.isNotNull())  # a record without an offset can't be known again
             .select("topic_partition", offset.alias("first"), offset.alias("last"), _span(offset).alias("_span")))
    return merged_intervals(merged_intervals(spans, "_span"))


class SeenRecords:
    """Offsets of handled records, by batch, in ``folder``. Batches are numbered from 0 without a gap."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def earlier(self, records: DataFrame, batch_id: int) -> DataFrame | None:
        """The intervals handled before a batch, None before the first."""
        if batch_id == 0:
            return None
        return records.sparkSession.read.schema(INTERVALS).parquet(f"{self.folder}/batch={batch_id - 1}")

    def new_in(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Each record once, without those of earlier batches."""
        records = records.dropDuplicates(["topic_partition", "topic_offset"])
        seen = self.earlier(records, batch_id)
        if seen is None:
            return records
        # the part of each interval that lies in a span of this batch, so that the join is on equal spans
        spans = records.select("topic_partition", _span(F.col("topic_offset")).alias("_span")).distinct()
        low = F.col("_span") * SPAN
        here = (spans.join(seen, "topic_partition").where((F.col("last") >= low) & (F.col("first") < low + SPAN))
                .select(F.col("topic_partition").alias("_partition"), F.col("_span"), "first", "last"))
        return records.join(here, (F.col("topic_partition") == F.col("_partition"))
                            & (_span(F.col("topic_offset")) == F.col("_span"))
                            & F.col("topic_offset").between(F.col("first"), F.col("last")), "left_anti")

    def remember(self, records: DataFrame, batch_id: int) -> None:
        """Add all records of a batch, also those that needed no handling."""
        handled, seen = offset_intervals(records), self.earlier(records, batch_id)
        if seen is not None:
            handled = merged_intervals(handled.unionByName(seen))
        write_parquet(handled.coalesce(1), f"{self.folder}/batch={batch_id}")
