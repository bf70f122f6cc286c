"""The dimension change feed: keyed JSON records of four topics.

A topic is named ``<server>.<schema>.<table>``. The key is ``{"id":N}``; the
value is a JSON object with the table's columns and ``"__deleted"`` set to
``"true"`` or ``"false"``; a tombstone has a NULL value. Values are decoded
with declared schemas: dates and money arrive as text, ``is_active`` as a JSON
boolean. A field that is absent takes the column default (if any); a JSON
null stays NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, DecimalType, LongType, StringType, TimestampNTZType

from cardwatch.functions.timefmt import ntz_from_millis

FEED_RECORD_KEY = ["topic", "topic_partition", "topic_offset"]
TOPIC_PREFIX = "core.public."


@dataclass(frozen=True)
class FeedColumn:
    name: str
    type: DataType
    # default for an absent field, as a function of the feed row (None: no default)
    default: Callable[[], Column] | None = None


def _ingest_date() -> Column:
    return F.to_date(F.col("ingested_at"))


@dataclass(frozen=True)
class FeedTable:
    table: str
    columns: list[FeedColumn] = field(default_factory=list)

    @property
    def topic(self) -> str:
        return TOPIC_PREFIX + self.table

    @property
    def names(self) -> list[str]:
        return ["id"] + [c.name for c in self.columns]


MONEY = DecimalType(15, 2)

FEED_TABLES: dict[str, FeedTable] = {
    "clients": FeedTable("clients", [
        FeedColumn("last_name", StringType()), FeedColumn("first_name", StringType()),
        FeedColumn("middle_name", StringType()), FeedColumn("country", StringType()),
        FeedColumn("created_date", DateType(), _ingest_date),
    ]),
    "merchants": FeedTable("merchants", [
        FeedColumn("name", StringType()), FeedColumn("category", StringType()),
        FeedColumn("country", StringType()),
    ]),
    "cards": FeedTable("cards", [
        FeedColumn("client_id", LongType()), FeedColumn("card_type_id", LongType()),
        FeedColumn("card_number", StringType()), FeedColumn("cvv", StringType()),
        FeedColumn("issue_date", DateType(), _ingest_date),
        FeedColumn("expiry_date", DateType()),
        FeedColumn("is_active", BooleanType(), lambda: F.lit(True)),
        FeedColumn("daily_limit", MONEY, lambda: F.lit(Decimal("100000.00")).cast(MONEY)),
        FeedColumn("current_daily_spent", MONEY, lambda: F.lit(Decimal("0.00")).cast(MONEY)),
    ]),
    "card_types": FeedTable("card_types", [
        FeedColumn("card_type", StringType()), FeedColumn("max_limit", MONEY),
        FeedColumn("currency", StringType(), lambda: F.lit("RUB")),
    ]),
    "payment_details": FeedTable("payment_details", [
        FeedColumn("transaction_id", LongType()), FeedColumn("description", StringType()),
        FeedColumn("location", StringType()), FeedColumn("device_info", StringType()),
        FeedColumn("ip_address", StringType()),
        FeedColumn("created_at", TimestampNTZType(), lambda: F.col("ingested_at")),
    ]),
}


def topic_table(topic: Column) -> Column:
    """The table a topic carries: the part after the last dot."""
    return F.substring_index(topic, ".", -1)


def distinct_feed_records(feed: DataFrame) -> DataFrame:
    return feed.dropDuplicates(FEED_RECORD_KEY)


def route_feed(feed: DataFrame, tables: Iterable[str]) -> DataFrame:
    """Keep records of allow-listed tables, once each, tagged with ``target_table``.

    Routing never reads ``record_value``; names compare exactly.
    """
    allowed = sorted(set(tables))
    return (distinct_feed_records(feed)
            .withColumn("target_table", topic_table(F.col("topic")))
            .where(F.col("target_table").isin(allowed))
            .select("target_table", "topic_partition", "topic_offset", "record_key",
                    "record_value", "ingested_at"))


def _json_field_type(t: DataType) -> DataType:
    # dates and money travel as text and are converted after parsing
    if isinstance(t, (DateType, DecimalType)):
        return StringType()
    # times travel as milliseconds since 1970 on the zone-less clock
    return LongType() if isinstance(t, TimestampNTZType) else t


def value_schema(spec: FeedTable) -> str:
    fields = [f"`{c.name}` {_json_field_type(c.type).simpleString()}" for c in spec.columns]
    return ", ".join(fields + ["`__deleted` string"])


def _convert(raw: Column, t: DataType) -> Column:
    if isinstance(t, (DateType, DecimalType)):
        return raw.try_cast(t)
    if isinstance(t, TimestampNTZType):
        return ntz_from_millis(raw)
    return raw


def is_json_object(text: Column) -> Column:
    """Whether the text is one JSON object and nothing more. Spark's parser stops at the end of the
    first value, so the text must also be the only element of an array and of an object."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    field = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone & field, F.lit(False))


def decode_feed(feed: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Decode one table's records into typed rows; set aside invalid values.

    Returns ``(decoded, quarantine)``. ``decoded`` has one row per record whose
    value is NULL (a tombstone) or a JSON object: the key's id, the table's
    columns, ``is_deleted``, ``is_tombstone``, and the record coordinates.
    ``quarantine`` keeps the raw text of every other record.
    """
    spec = FEED_TABLES[table]
    records = distinct_feed_records(feed.where(F.col("topic") == spec.topic))
    keys = F.when(is_json_object(F.col("record_value")), F.json_object_keys(F.col("record_value")))
    tombstone = F.col("record_value").isNull()
    staged = (records
              .withColumn("_keys", keys)
              .withColumn("is_tombstone", tombstone)
              .withColumn("_valid", tombstone | F.col("_keys").isNotNull()))
    quarantine = staged.where(~F.col("_valid")).select(*FEED_RECORD_KEY, "record_key", "record_value",
                                                       "ingested_at")
    valid = staged.where(F.col("_valid"))
    parsed = valid.withColumn("_v", F.from_json("record_value", value_schema(spec)))
    cols = []
    for c in spec.columns:
        value = _convert(F.col(f"_v.`{c.name}`"), c.type)
        if c.default is not None:
            present = F.array_contains(F.col("_keys"), c.name)
            value = F.when(present, value).otherwise(c.default())
        cols.append(F.when(~F.col("is_tombstone"), value).cast(c.type).alias(c.name))
    key_id = F.get_json_object(F.col("record_key"), "$.id").try_cast("bigint")
    decoded = parsed.select(
        "topic_partition", "topic_offset", key_id.alias("id"), *cols,
        (F.col("is_tombstone") | F.coalesce(F.col("_v.__deleted") == "true", F.lit(False))).alias("is_deleted"),
        "is_tombstone", "ingested_at",
    )
    return decoded, quarantine
