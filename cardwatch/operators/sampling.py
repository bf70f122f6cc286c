"""Repeatable random picks and id pools.

Randomness is a hash of (seed, salt, row key), never ``rand()``: the values
then depend only on the data and the seed, not on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform(seed: int, salt: str, *keys: Column) -> Column:
    """A double in [0, 1) from a 53-bit slice of xxhash64(seed, salt, keys)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *keys)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def uniform_int(seed: int, salt: str, n: int | Column, *keys: Column) -> Column:
    """A uniform integer in [0, n)."""
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    return F.floor(uniform(seed, salt, *keys) * n_col).cast("long")


def random_rows(df: DataFrame, k: int, seed: int, key: str = "id") -> DataFrame:
    """k whole rows, each with the same chance, chosen by a seeded hash of the key.

    A top-k on the hash (per-partition top-k, then a merge): no global sort.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit("sample"), F.col(key))
    return df.withColumn("_h", h).orderBy("_h", key).limit(k).drop("_h")


def id_pool(dim: DataFrame, key: str = "id") -> DataFrame:
    """One row holding the sorted distinct ids of a small dimension.

    The dimension must be small (card products, seed merchants); use
    ``dense_index`` and an equi-join for anything that grows with the data.
    """
    return dim.where(F.col(key).isNotNull()).agg(F.sort_array(F.collect_set(key)).alias("ids"))


def dense_index(df: DataFrame, key: str = "id", name: str = "idx") -> DataFrame:
    """Number rows 0..n-1 in key order, distributed.

    A range-partitioned sort, then per-partition row counts (one small
    aggregate, one row per partition) give each partition its starting
    offset. The sorted, numbered rows are checkpointed once, so the counts
    and the numbering read the same rows. Equal input gives equal numbers
    whatever its partitioning.
    """
    from pyspark.sql.window import Window

    from cardwatch.plans.storage import materialize
    ordered = materialize(df.orderBy(key).withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    starts = counts.withColumn(
        "_start", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                             F.lit(0)))
    return (ordered.join(F.broadcast(starts.select("_part", "_start", "_first")), "_part")
            .withColumn(name, (F.col("_start") + F.col("_pos") - F.col("_first")).cast("long"))
            .drop("_part", "_pos", "_start", "_first"))
