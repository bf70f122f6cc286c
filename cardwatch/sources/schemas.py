"""Declared table schemas. Nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(15, 2)
SCORE = DecimalType(3, 2)


def _schema(*cols) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


CARD_TYPES = _schema(("id", LongType()), ("card_type", StringType()), ("max_limit", MONEY),
                     ("currency", StringType()))
MERCHANTS = _schema(("id", LongType()), ("name", StringType()), ("category", StringType()),
                    ("country", StringType()))
BANK_CLIENTS = _schema(("id", LongType()), ("last_name", StringType()), ("first_name", StringType()),
                       ("middle_name", StringType()), ("country", StringType()),
                       ("created_date", DateType()))
CARDS = _schema(("id", LongType()), ("client_id", LongType()), ("card_type_id", LongType()),
                ("card_number", StringType()), ("cvv", StringType()), ("issue_date", DateType()),
                ("expiry_date", DateType()), ("is_active", BooleanType()), ("daily_limit", MONEY),
                ("current_daily_spent", MONEY))
PAYMENT_STREAM = _schema(("topic_partition", IntegerType()), ("topic_offset", LongType()),
                         ("id", LongType()), ("client_id", LongType()), ("merchant_id", LongType()),
                         ("card_id", LongType()), ("amount", MONEY), ("currency", StringType()),
                         ("transaction_date", StringType()), ("status", StringType()),
                         ("__deleted", StringType()), ("ingested_at", TimestampNTZType()))
PAYMENT_DETAILS = _schema(("id", LongType()), ("transaction_id", LongType()), ("description", StringType()),
                          ("location", StringType()), ("device_info", StringType()),
                          ("ip_address", StringType()), ("created_at", TimestampNTZType()))
FRAUD_ALERTS = _schema(("alert_id", LongType()), ("transaction_id", LongType()), ("client_id", LongType()),
                       ("card_id", LongType()), ("amount", MONEY), ("merchant_id", LongType()),
                       ("transaction_date", TimestampNTZType()), ("risk_score", SCORE),
                       ("risk_reasons", StringType()), ("alert_level", StringType()),
                       ("status", StringType()), ("created_at", TimestampNTZType()))
DIMENSION_FEED = _schema(("topic", StringType()), ("topic_partition", IntegerType()),
                         ("topic_offset", LongType()), ("record_key", StringType()),
                         ("record_value", StringType()), ("ingested_at", TimestampNTZType()))

# The warehouse payments table: one row per present payment id.
PAYMENTS = _schema(("id", LongType()), ("client_id", LongType()), ("merchant_id", LongType()),
                   ("card_id", LongType()), ("amount", MONEY), ("currency", StringType()),
                   ("transaction_date", TimestampNTZType()), ("status", StringType()))
# Payment records set aside because their date text doesn't parse.
PAYMENT_QUARANTINE = _schema(("topic_partition", IntegerType()), ("topic_offset", LongType()), ("id", LongType()),
                             ("transaction_date_text", StringType()), ("ingested_at", TimestampNTZType()))

TABLE_SCHEMAS: dict[str, StructType] = {
    "card_types": CARD_TYPES,
    "merchants": MERCHANTS,
    "bank_clients": BANK_CLIENTS,
    "cards": CARDS,
    "payment_stream": PAYMENT_STREAM,
    "payment_details": PAYMENT_DETAILS,
    "fraud_alerts": FRAUD_ALERTS,
    "dimension_feed": DIMENSION_FEED,
    "payment_details_feed": DIMENSION_FEED,
}

PAYMENT_COLUMNS = [f.name for f in PAYMENTS.fields]
ALERT_COLUMNS = [f.name for f in FRAUD_ALERTS.fields]

# Column constraints of the alert store: required columns, then text length limits.
ALERT_REQUIRED = ["transaction_id", "client_id", "card_id", "amount", "merchant_id", "transaction_date"]
ALERT_MAX_LENGTH = {"alert_level": 10, "status": 20}

# Columns the source declares unique: (table, column).
UNIQUE_KEYS = [
    ("bank_clients", "id"), ("merchants", "id"), ("card_types", "id"), ("card_types", "card_type"),
    ("cards", "id"), ("cards", "card_number"), ("payment_details", "id"), ("fraud_alerts", "alert_id"),
]
