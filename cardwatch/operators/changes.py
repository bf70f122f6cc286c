"""Applying change records to tables.

Every change carries a sequence number that is unique in its table and rises
per key (a log offset; snapshot rows use ``-1 - id`` so they sort first). The
current row of a key is its highest-sequence change, taken whole with
``max_by`` over a struct so that an explicit NULL overwrites; the key is
absent when that change is a delete. Because the result depends only on the
set of changes, shuffling, repeating or splitting the log changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], seq: str, payload: Sequence[str]) -> DataFrame:
    """Per key, the payload of the row with the highest ``seq`` (plus ``seq`` itself).

    A single aggregation: Spark runs a partial aggregate before the shuffle,
    so each key leaves a map task once, whatever its number of changes.
    """
    payload = [c for c in payload if c not in keys and c != seq]
    row = F.struct(F.col(seq).alias(seq), *[F.col(c) for c in payload])
    return (df.groupBy(*keys)
            .agg(F.max_by(row, F.col(seq)).alias("_last"))
            .select(*keys, "_last.*"))


def apply_changes(base: DataFrame, changes: DataFrame, key: str, seq: str,
                  deleted: str, columns: Sequence[str]) -> DataFrame:
    """Apply changes (upserts and deletes) onto a base table.

    Keys without changes keep their base row; changed keys take their latest
    change and vanish when it is a delete. Only the (usually small) set of
    changed keys is shuffled against the base: the anti-join becomes a
    broadcast at run time when adaptive execution sees that side is small.
    """
    payload = [c for c in columns if c != key]
    latest = latest_per_key(changes.where(F.col(key).isNotNull()), [key], seq, payload + [deleted])
    untouched = base.join(latest.select(key), key, "left_anti").select(*columns)
    upserts = latest.where(~F.col(deleted)).select(*columns)
    return untouched.unionByName(upserts)


def changed_columns(columns: Sequence[str]) -> Column:
    """The names of the columns in which an update's ``before`` and ``after`` differ, in order; NULL for other changes.
    Two NULLs are equal."""
    differing = F.array(*[F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in columns])
    return F.when(F.col("op") == "u", F.array_compact(differing))


def unwrap(changes: DataFrame, columns: Sequence[str], key: str = "id",
           drop_tombstones: bool = False, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """Flatten change envelopes to row states with a delete flag.

    Envelopes have ``op`` ('r' snapshot, 'c' insert, 'u' update, 'd' delete),
    ``seq``, ``key`` (a struct holding the key), ``before`` and ``after``
    (row structs). Inserts and updates give the ``after`` row; a delete is
    rewritten to its ``before`` row flagged ``__deleted``; a tombstone (no
    value at all) keeps only the key from ``key`` and is flagged too, unless
    ``drop_tombstones``. Columns in ``keep`` stay as they are.
    """
    op = F.col("op")
    tombstone = op.isNull() & F.col("after").isNull() & F.col("before").isNull()
    deleted = (op == "d") | tombstone
    cols = []
    for c in columns:
        if c == key:
            value = F.coalesce(F.col(f"after.{c}"), F.col(f"before.{c}"), F.col(f"key.{c}"))
        else:
            value = F.when(op == "d", F.col(f"before.{c}")).otherwise(F.col(f"after.{c}"))
        cols.append(value.alias(c))
    out = changes.select(*keep, *cols, deleted.alias("__deleted"))
    return out.where(~tombstone) if drop_tombstones else out


def with_defaults(df: DataFrame, defaults: dict, types: dict | None = None) -> DataFrame:
    """Add columns that are absent, with their default value.

    A column that is present keeps its values, NULLs included: a default
    applies to an omitted column, never to an explicit NULL.
    """
    types = types or {}
    missing = {c: (v if hasattr(v, "alias") else F.lit(v)) for c, v in defaults.items() if c not in df.columns}
    for c in missing:
        if c in types:
            missing[c] = missing[c].cast(types[c])
    return df.withColumns(missing) if missing else df


def snapshot_changes(table: DataFrame, key: str = "id", limit: int | None = None) -> DataFrame:
    """Turn a table into snapshot change records (op 'r', seq = -1 - id).

    The sequence is negative, so every snapshot record sorts below any live
    offset. With ``limit`` only the rows with the smallest keys are taken
    (a top-k, no global sort).
    """
    rows = table.orderBy(key).limit(limit) if limit is not None else table
    return rows.select(F.lit("r").alias("op"), (F.lit(-1) - F.col(key)).cast("bigint").alias("seq"),
                       *table.columns)
