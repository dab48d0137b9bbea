"""Schemas of the raw inputs and of the refined tables."""

from pyspark.sql.types import (
    BinaryType, BooleanType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)

MONEY = DecimalType(18, 2)

# Broker message envelope, as a Kafka source delivers it.
MESSAGE_ENVELOPE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# The 16 fields of a transaction payload, in payload order.
TRANSACTION_PAYLOAD = StructType([
    StructField("transaction_id", StringType()),
    StructField("customer_id", StringType()),
    StructField("card_number", StringType()),
    StructField("merchant_id", StringType()),
    StructField("merchant_name", StringType()),
    StructField("merchant_category", StringType()),
    StructField("amount", DoubleType()),
    StructField("currency", StringType()),
    StructField("transaction_type", StringType()),
    StructField("payment_channel", StringType()),
    StructField("device_id", StringType()),
    StructField("city", StringType()),
    StructField("country", StringType()),
    StructField("transaction_timestamp", TimestampType()),
    StructField("is_international", BooleanType()),
    StructField("status", StringType()),
])
PAYLOAD_FIELDS = TRANSACTION_PAYLOAD.fieldNames()

# Broker coordinates carried into silver; together they identify a message.
KAFKA_COLUMNS = ["kafka_topic", "kafka_partition", "kafka_offset", "kafka_timestamp"]
MESSAGE_KEY = ["kafka_topic", "kafka_partition", "kafka_offset"]

SILVER_TRANSACTION_COLUMNS = PAYLOAD_FIELDS + KAFKA_COLUMNS + [
    "bronze_ingestion_timestamp", "silver_ingestion_timestamp"]

# The source customer table: 22 columns, no key and no NOT NULL constraint.
CUSTOMER_SOURCE = StructType([
    StructField("customer_id", StringType()),
    StructField("first_name", StringType()),
    StructField("last_name", StringType()),
    StructField("gender", StringType()),
    StructField("age", IntegerType()),
    StructField("city", StringType()),
    StructField("state", StringType()),
    StructField("country", StringType()),
    StructField("annual_income", MONEY),
    StructField("customer_segment", StringType()),
    StructField("account_open_date", StringType()),
    StructField("risk_score", IntegerType()),
    StructField("preferred_spending_min", MONEY),
    StructField("preferred_spending_max", MONEY),
    StructField("preferred_city", StringType()),
    StructField("preferred_country", StringType()),
    StructField("trusted_device_id", StringType()),
    StructField("card_number", StringType()),
    StructField("card_type", StringType()),
    StructField("email", StringType()),
    StructField("transaction_limit", MONEY),
    StructField("update_timestamp", TimestampType()),
])
CUSTOMER_COLUMNS = CUSTOMER_SOURCE.fieldNames()

MERCHANT = StructType([
    StructField("merchant_id", StringType()),
    StructField("merchant_name", StringType()),
    StructField("merchant_category", StringType()),
    StructField("city", StringType()),
    StructField("country", StringType()),
    StructField("merchant_risk", StringType()),
    StructField("is_blacklisted", BooleanType()),
])
MERCHANT_COLUMNS = MERCHANT.fieldNames()

# The 13 text fields of a watchlist record.
WATCHLIST_FIELDS = [
    "watchlist_id", "watch_type", "entity_id", "risk_level", "action",
    "reason_code", "reason_description", "status", "effective_from",
    "reported_by", "reported_source", "country", "city",
]
WATCHLIST_RECORD = StructType([StructField(f, StringType()) for f in WATCHLIST_FIELDS])

# A landed file: its path, when it landed, and its text.
LANDED_FILE = StructType([
    StructField("file_path", StringType()),
    StructField("landed_at", TimestampType()),
    StructField("body", StringType()),
])


def _struct(cols) -> StructType:
    return StructType([StructField(n, t) for n, t in cols])


BRONZE_TRANSACTION = _struct([
    ("key", StringType()), ("value", StringType()), ("topic", StringType()),
    ("partition", IntegerType()), ("offset", LongType()), ("timestamp", TimestampType()),
    ("timestampType", IntegerType()), ("ingestion_timestamp", TimestampType()),
])

SILVER_TRANSACTION = StructType(
    list(TRANSACTION_PAYLOAD.fields) + [
        StructField("kafka_topic", StringType()), StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()), StructField("kafka_timestamp", TimestampType()),
        StructField("bronze_ingestion_timestamp", TimestampType()),
        StructField("silver_ingestion_timestamp", TimestampType()),
    ])

BRONZE_WATCHLIST = StructType(
    list(WATCHLIST_RECORD.fields) + [
        StructField("_rescued_data", StringType()), StructField("source_file_path", StringType()),
        StructField("ingestion_timestamp", TimestampType()),
    ])

SILVER_WATCHLIST = StructType(
    [StructField(f, TimestampType() if f == "effective_from" else StringType()) for f in WATCHLIST_FIELDS] + [
        StructField("_rescued_data", StringType()), StructField("source_file_path", StringType()),
        StructField("bronze_ingestion_timestamp", TimestampType()),
        StructField("silver_ingestion_timestamp", TimestampType()),
    ])
