"""Session settings the jobs are designed for.

The jobs never change session settings themselves; a deployment applies
these when it builds its session (values are starting points for large
clusters; ``shuffle_partitions`` should give shuffle blocks of roughly
128-256 MB at the expected data size).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def scale_settings(shuffle_partitions: int = 4000) -> dict[str, str]:
    return {
        # adaptive execution: runtime join choice, partition coalescing, skew splitting
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.parquet.compression.codec": "zstd",
    }


def build_session(app_name: str = "cardwatch", shuffle_partitions: int = 4000,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session with ``scale_settings``; ``checkpoint_dir`` must be shared by the cluster."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in scale_settings(shuffle_partitions).items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
