"""Readers for a folder holding one Parquet file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwatch.sources.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None, start_after=None) -> DataFrame:
    """Read one table as a file stream with its declared schema.

    The table is a file or folder ``<name>.parquet``, or several named
    ``<name>-<part>.parquet``; files that appear there become new micro-batches. ``start_after`` (a
    zone-less instant) starts the stream at the latest position instead of
    the earliest: only records that arrived after it (by ``ingested_at``)
    are read; a restart resumes from the checkpoint either way.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(f"{folder.rstrip('/')}/{name}{{,-*}}.parquet")
    if start_after is not None:
        from cardwatch.functions.timefmt import ntz
        stream = stream.where(F.col("ingested_at") > ntz(start_after))
    return stream


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns with its types; an unknown column is an error."""
    known = {f.name for f in schema.fields}
    extra = [c for c in df.columns if c not in known]
    if extra:
        raise ValueError(f"unknown columns for the declared schema: {extra}")
    return df.select([
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])
