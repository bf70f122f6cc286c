"""Small table folders built by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.sources.schemas import TABLE_SCHEMAS


def write_tables(spark: SparkSession, folder: str, rows: dict[str, list]) -> str:
    """Write each table's rows (tuples in schema order) as ``<folder>/<name>.parquet``."""
    for name, schema in TABLE_SCHEMAS.items():
        df = spark.createDataFrame(rows.get(name, []), schema)
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def leaves(df: DataFrame) -> list:
    """Where a plan takes its rows from: files, cached rows or rows in memory."""
    found = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [found.apply(i) for i in range(found.size())]


def frame(spark: SparkSession, name: str, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])
