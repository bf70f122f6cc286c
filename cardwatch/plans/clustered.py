"""A table laid out along a space-filling curve, so that filters on any of several columns skip most of it.

Each column's values are numbered by quantile, from 0 to 63, and the bits of these numbers are interleaved. Rows near each
other on that curve are near in all columns, so every row group covers a small range of each, and its
statistics rule it out for most filters. A partition key can do that for one column only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType

from cardwatch.plans.storage import PARQUET_OPTIONS, new_work_dir, write_parquet

BITS = 6
ROW_GROUP_BYTES = 32 << 20


def _number(df: DataFrame, column: str) -> Column:
    """A column as a number that keeps its order: for times, the minutes since 1970."""
    value = F.col(column)
    if isinstance(df.schema[column].dataType, (DateType, TimestampNTZType)):
        at = value.cast("timestamp_ntz")
        return F.datediff(F.to_date(at), F.lit("1970-01-01").cast("date")).cast("long") * 1440 + F.hour(at) * 60 + F.minute(at)
    return value.cast("double")


def _rank(number: Column, cuts: list[float]) -> Column:
    """How many of the ascending ``cuts`` lie below a number, by halving them ``BITS`` times."""
    padded = F.array(*[F.lit(float(c)) for c in cuts + [float("inf")] * (2 ** BITS - 1 - len(cuts))])
    halves = F.array(*[F.lit(1 << bit) for bit in reversed(range(BITS))])
    # the array of one holds the number, so that it is worked out once and not at every step
    return F.transform(F.array(number), lambda value: F.aggregate(
        halves, F.lit(0), lambda rank, half: rank + F.when(value > F.get(padded, rank + half - 1), half).otherwise(0)))[0]


def _place_on_curve(rank: int, place: int, columns: int) -> int:
    """What a column's rank adds to the position: its bits spread out, then read as a Gray code.

    Neighbours on the curve then differ in one bit, so the curve jumps less. Both steps work on every
    bit by itself, so the parts of all columns make up the position by exclusive or.
    """
    position = sum(((rank >> bit) & 1) << (bit * columns + place) for bit in range(BITS))
    for shift in (1, 2, 4, 8, 16, 32):
        position ^= position >> shift
    return position


def curve_position(df: DataFrame, columns: Sequence[str]) -> Column:
    """Where a row lies on the curve through ``columns``. One pass over the table finds their quantiles; NULL counts as lowest."""
    shares = [k / 2 ** BITS for k in range(1, 2 ** BITS)]
    cuts = df.agg(*[F.percentile_approx(_number(df, c), shares, 10_000) for c in columns]).first()
    position = F.lit(0).cast("long")
    for place, column in enumerate(columns):
        rank = _rank(F.coalesce(_number(df, column).cast("double"), F.lit(float("-inf"))), sorted(set(cuts[place] or [])))
        parts = F.array(*[F.lit(_place_on_curve(r, place, len(columns))).cast("long") for r in range(2 ** BITS)])
        position = position.bitwiseXOR(F.get(parts, rank))
    return position


def write_clustered(df: DataFrame, path: str, columns: Sequence[str], files: int | None = None,
                    row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Write a table in the curve's order, in ``files`` files or as many as the session's shuffle partitions."""
    # quantiles, ranges and the write itself each read the rows: work them out once
    rows = new_work_dir(df.sparkSession, "unordered-rows")
    write_parquet(df, rows)
    df = df.sparkSession.read.schema(df.schema).parquet(rows)
    placed = df.withColumn("_position", curve_position(df, columns))
    # a busy merchant or client shares its position with few other rows' values, so the columns themselves split it further
    order = ["_position", *columns]
    dealt = placed.repartitionByRange(files, *order) if files else placed.repartitionByRange(*order)
    (dealt.sortWithinPartitions(*order).drop("_position").write.mode("overwrite").options(**PARQUET_OPTIONS)
     .option("parquet.block.size", str(row_group_bytes)).parquet(path))
