"""Rows of a slowly changing table as they stood at the time of each fact.

Facts and changes are merged in time order for each id, and the latest change so far goes along. To keep a busy id
from filling one task, its time line is cut into hours: each hour starts with what the hours before it
left, which takes one small row for each id and hour, and is then merged on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _hour(time: Column) -> Column:
    """Hours since 1970 on the zone-less clock."""
    return F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")) * 24 + F.hour(time)


def as_of_join(facts: DataFrame, key: str, time: str, base: DataFrame, changes: DataFrame, columns: Sequence[str], at: str = "ingested_at",
               seq: str = "topic_offset", deleted: str = "is_deleted", asked: DataFrame | None = None) -> DataFrame:
    """Add a struct ``as_of`` with the ``columns`` that held for a fact's ``key`` at its ``time``.

    ``base`` has the rows before any change, ``changes`` their later versions, both by ``id``. Of the changes up to a
    fact's time, that instant included, the one with the highest ``seq`` counts, whenever it arrived. ``as_of`` is NULL where that
    one is a delete, where there is no row at all, and for facts without a key. A fact without a time gets the base row.

    The facts' keys and times are read once more than their rows. If ``facts`` are the result of other joins, pass
    the table they come from as ``asked``, so that those joins don't run twice: it has to hold every fact's ``key`` and ``time``.
    """
    values = F.struct(*columns)
    # base rows stand before any hour, facts without a time right after them
    first = base.select(F.col("id").alias("_key"), F.lit(-2).cast("long").alias("_hour"),
                        F.struct(F.lit(-1).cast("long").alias("seq"), values.alias("row")).alias("_version"))
    later = changes.where(F.col("id").isNotNull()).select(
        F.col("id").alias("_key"), F.col(at).alias("_time"), _hour(F.col(at)).cast("long").alias("_hour"),
        F.struct(F.col(seq).cast("long").alias("seq"), F.when(~F.col(deleted), values).alias("row")).alias("_version"))
    places = {"_key": F.col(key), "_time": F.col(time), "_hour": F.coalesce(_hour(F.col(time)).cast("long"), F.lit(-1))}

    # what each hour starts with: the highest version of all hours before it
    hours = (facts if asked is None else asked).select(places["_key"].alias("_key"), places["_hour"].alias("_hour"))
    hours = (hours.unionByName(first, allowMissingColumns=True).unionByName(later.drop("_time"), allowMissingColumns=True)
             .where("_key IS NOT NULL").groupBy("_key", "_hour").agg(F.max("_version").alias("_version")))
    before = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    starts = (hours.withColumn("_version", F.max("_version").over(before)).where("_version IS NOT NULL")
              .withColumn("_time", F.lit(None).cast("timestamp_ntz")))

    changed = later.unionByName(starts).withColumn("_fact", F.lit(False))
    # facts without a key go along: they meet no version, and their hours keep them apart
    merged = facts.withColumns({**places, "_fact": F.lit(True)}).unionByName(changed, allowMissingColumns=True)
    so_far = (Window.partitionBy("_key", "_hour").orderBy(F.col("_time").asc_nulls_first(), "_fact")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return merged.withColumn("as_of", F.max("_version").over(so_far)["row"]).where("_fact").select(*facts.columns, "as_of")
