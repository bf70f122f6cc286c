"""Payment change records as a message broker delivers them.

A record has ``key`` and ``value`` (UTF-8 JSON bytes), ``partition``, ``offset`` and ``timestamp``,
the columns of Spark's Kafka source, so the same functions serve a batch and a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.timefmt import DEFAULT_OFFSET_HOURS, ntz_from_millis
from cardwatch.operators.changes import changed_columns, unwrap
from cardwatch.sources.feed import is_json_object
from cardwatch.sources.schemas import PAYMENT_STREAM

FIELDS = PAYMENT_STREAM.fields[3:-1]  # what the value holds
IMAGE = FIELDS[:-1]  # what an envelope's images hold: all but the delete flag


def _json_schema(fields) -> str:
    # money travels as decimal text
    return ", ".join(f"`{f.name}`: {'string' if f.name == 'amount' else f.dataType.simpleString()}" for f in fields)


def _decoded(records: DataFrame, schema: str = f"struct<{_json_schema(FIELDS)}>") -> DataFrame:
    value = F.col("value").cast("string")
    key_id = F.get_json_object(F.col("key").cast("string"), "$.id").try_cast("bigint")
    return records.withColumns({
        "_id": key_id, "_valid": key_id.isNotNull() & (F.col("value").isNull() | is_json_object(value)),
        "_row": F.from_json(value, schema)})


def payment_log(records: DataFrame, offset_hours: int = DEFAULT_OFFSET_HOURS) -> DataFrame:
    """The typed change log of all records that can be decoded, copies included."""
    def column(name: str, kind) -> Column:
        return F.col(f"_row.`{name}`").try_cast(kind).alias(name)

    arrival = ntz_from_millis(F.unix_millis("timestamp") + offset_hours * 3_600_000)
    return _decoded(records).where("_valid").select(
        F.col("partition").cast("int").alias("topic_partition"), F.col("offset").cast("long").alias("topic_offset"),
        F.col("_id").alias("id"), *[column(f.name, f.dataType) for f in FIELDS], arrival.alias("ingested_at"))


def payment_envelopes(records: DataFrame) -> DataFrame:
    """The change log from records whose values are envelopes, once for each position.

    An envelope has ``op`` (c, u, d or r) and the row before and after the change. Inserts and updates give the new row,
    deletes the old one with ``__deleted`` 'true', a record without a value only its id. ``changed_columns`` names what
    an update changed. Records that can't be decoded are left out; ``undecodable`` returns them.
    """
    image = f"struct<{_json_schema(IMAGE)}>"
    names = [f.name for f in IMAGE]
    rows = _decoded(records.dropDuplicates(["partition", "offset"]), f"struct<op: string, before: {image}, after: {image}>").where("_valid")

    def typed(side: str) -> Column:
        row = F.col(f"_row.{side}")
        return F.when(row.isNotNull(), F.struct(*[row[f.name].try_cast(f.dataType).alias(f.name) for f in IMAGE])).alias(side)

    changes = rows.select(F.col("partition").cast("int").alias("topic_partition"), F.col("offset").cast("long").alias("topic_offset"),
                          F.col("_id").alias("id"), F.col("_row.op").alias("op"), typed("before"), typed("after"))
    flat = unwrap(changes.withColumn("changed_columns", changed_columns(names)), names,
                  keep=("topic_partition", "topic_offset", "id", "op", "changed_columns"))
    flag = F.when(F.col("op").isNotNull(), F.col("__deleted").cast("string"))
    return flat.select("topic_partition", "topic_offset", "id", *names, flag.alias("__deleted"), "op", "changed_columns")


def undecodable(records: DataFrame) -> DataFrame:
    """The raw records whose key or value can't be decoded, for quarantine."""
    return _decoded(records).where(~F.col("_valid")).drop("_id", "_valid", "_row")
