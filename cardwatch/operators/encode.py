"""Encoding transactions as broker messages, and dimension exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.schemas import PAYLOAD_FIELDS

# How times are written in messages: UTC, whole seconds, 'Z' suffix.
MESSAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def encode_messages(txns: DataFrame) -> DataFrame:
    """One keyed JSON message per transaction row.

    key is the transaction id; value holds exactly the 16 payload fields,
    NULLs written as null, the amount rounded half away from zero to cents.
    Parsing value with the silver schema gives the fields back.
    """
    fields = [F.round(F.col(f), 2).alias(f) if f == "amount" else F.col(f) for f in PAYLOAD_FIELDS]
    value = F.to_json(F.struct(*fields), {
        "ignoreNullFields": "false",
        "timestampFormat": MESSAGE_TIME_FORMAT,
        "timeZone": "UTC",
    })
    return txns.select(F.col("transaction_id").alias("key"), value.alias("value"))


def with_constant_column(df: DataFrame, column: str, value: str) -> DataFrame:
    """``df`` with ``column`` set to ``value`` on every row: replaced in place
    if it exists, else appended last."""
    return df.withColumn(column, F.lit(value))
