"""Where jobs write, and how they replace partitions.

Working folders live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), read from the session. Only a local session
without that setting gets a private temporary folder; a cluster session
without it is refused, because a machine-local folder is not shared.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

PARQUET_OPTIONS = {"compression": "zstd"}


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (set for local sessions only)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="cardwatch-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Iterable[str] = ()) -> None:
    writer = df.write.mode(mode).options(**PARQUET_OPTIONS)
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def partition_path(table: str, column: str, value) -> str:
    return f"{table.rstrip('/')}/{column}={value}"


def replace_partition(df: DataFrame, table: str, column: str, value) -> None:
    """Replace one partition of a Parquet table with ``df`` (its rows for ``value``).

    Writing to the partition's own folder replaces exactly that partition,
    also when ``df`` is empty, and leaves every other partition untouched.
    """
    write_parquet(df.drop(column), partition_path(table, column, value), mode="overwrite")


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder, none if it doesn't exist (no job)."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not system.exists(folder):
        return []
    return sorted(s.getPath().getName() for s in system.listStatus(folder) if s.isDirectory())


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a pattern of the cluster's file system (no job)."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folder)
    return [status.getPath().toString() for status in found or []]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the job that wrote a folder came to its end."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def existing_partitions(spark: SparkSession, table: str, column: str) -> set[str]:
    """Partition values present in a table folder."""
    return {name[len(column) + 1:] for name in child_folders(spark, table) if name.startswith(f"{column}=")}


def replace_partitions(df: DataFrame, table: str, column: str, values: Iterable) -> None:
    """Replace the named partitions: those with rows in one dynamic-overwrite
    write; those left without rows are written empty if they exist."""
    values = sorted(set(values))
    if not values:
        return
    # the result is computed once and kept for the listing of dates and the write
    df = df.persist()
    present = {r[0] for r in df.select(column).distinct().collect()}
    stale = existing_partitions(df.sparkSession, table, column)
    # one writer per partition value: a mart day is small, so this gives one file per day
    (df.repartition(column).write.mode("overwrite").options(**PARQUET_OPTIONS)
     .option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(table))
    empty = df.limit(0)
    for v in values:
        if v not in present and str(v) in stale:
            replace_partition(empty, table, column, v)
    df.unpersist()


def read_partitioned(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """Read a table folder. With a schema, one without files or not yet written has no rows."""
    if schema is None:
        return spark.read.parquet(table)
    if not child_folders(spark, table) and not is_complete(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)

