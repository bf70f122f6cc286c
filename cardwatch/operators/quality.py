"""Data-quality checks: key uniqueness, references, row counts and marks."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def duplicate_keys(tables: dict[str, DataFrame], checks: Iterable[tuple[str, str]]) -> DataFrame:
    """Key values that occur in two or more rows; NULL keys are never reported.

    ``checks`` lists (table_name, key_column). One aggregation per check with
    partial counting, so a repeated value costs one row per map task.
    """
    frames = []
    for table, column in checks:
        df = tables[table]
        frames.append(df.where(F.col(column).isNotNull())
                      .groupBy(F.col(column).cast("string").alias("key_value"))
                      .agg(F.count(F.lit(1)).alias("occurrences"))
                      .where(F.col("occurrences") >= 2)
                      .select(F.lit(table).alias("table_name"), F.lit(column).alias("key_column"),
                              "key_value", "occurrences"))
    return _union(frames)


def orphan_rows(child: DataFrame, child_table: str, fk: str, parent: DataFrame,
                parent_key: str = "id", child_key: str = "id") -> DataFrame:
    """Rows whose non-NULL foreign key matches no parent row.

    The missing keys are found on the distinct key values first (a hot key
    such as the marketplace merchant collapses map-side), then the child
    rows are semi-joined to that small set, which adaptive execution
    broadcasts when it is small.
    """
    parents = parent.select(F.col(parent_key).alias(fk)).where(F.col(fk).isNotNull())
    referenced = child.select(fk).where(F.col(fk).isNotNull()).distinct()
    missing = referenced.join(parents, fk, "left_anti")
    return (child.where(F.col(fk).isNotNull())
            .join(missing, fk, "left_semi")
            .select(F.lit(child_table).alias("child_table"), F.lit(fk).alias("fk_column"),
                    F.col(child_key).alias("child_id"), F.col(fk).cast("bigint").alias("missing_value")))


def orphan_report(checks: Iterable[tuple[DataFrame, str, str, DataFrame]]) -> DataFrame:
    """Union of ``orphan_rows`` over (child, child_table, fk, parent) checks."""
    return _union([orphan_rows(c, name, fk, p) for c, name, fk, p in checks])


def count_and_mark(df: DataFrame, table_name: str, id_col: str = "id") -> DataFrame:
    """Row count and highest id (0 when empty): where an incremental load starts."""
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("max_id")).select(
        F.lit(table_name).alias("table_name"), "row_count", "max_id")


def table_counts(tables: Iterable[tuple[str, DataFrame, str]]) -> DataFrame:
    return _union([count_and_mark(df, name, col) for name, df, col in tables])


class DataQualityError(ValueError):
    """A data-quality report that must be empty returned rows."""


def require_empty(report: DataFrame, what: str, sample: int = 5) -> None:
    """Fail a load when a check returns rows (only a small sample reaches the driver)."""
    rows = report.limit(sample).collect()
    if rows:
        raise DataQualityError(f"{what}: check failed, e.g. {[r.asDict() for r in rows]}")
