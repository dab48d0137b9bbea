"""Replaying stored transaction messages as if they happened again later."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.timecols import utc_date
from cardwatch.operators import refine
from cardwatch.schemas import TRANSACTION_PAYLOAD

JSON_STRING = r'"(?:[^"\\]|\\.)*+"'
# A message cut into field names with their colon, other strings, brackets and the text between.
JSON_PARTS = rf'(?s){JSON_STRING}(?:\s*:\s*)?|[{{}}\[\]]|[^"{{}}\[\]]+|"'
EXACT_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def _after_name(value: Column, field: str) -> Column:
    """How many characters of a JSON object lead up to the value of its own field of this name.

    Fields of nested objects do not count; of a repeated field the last one does.
    """
    def walk(seen: Column, part: Column) -> Column:
        at = seen["at"] + F.length(part)
        # Beyond the end of the object the depth is NULL, and nothing more is found.
        depth = (F.when(part.isin("{", "["), seen["depth"] + 1)
                 .when(part.isin("}", "]"), F.when(seen["depth"] > 1, seen["depth"] - 1))
                 .otherwise(seen["depth"]))
        name = F.regexp_extract(part, rf"(?s)\A({JSON_STRING})\s*:", 1)
        # Names may be written with escapes.
        name = F.when(name.contains("\\"), F.get_json_object(F.concat(F.lit("["), name, F.lit("]")), "$[0]")).otherwise(
            F.btrim(name, F.lit('"')))
        found = F.when((seen["depth"] == 1) & (name == field), at).otherwise(seen["found"])
        return F.struct(at.alias("at"), depth.alias("depth"), found.alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("depth"), F.lit(None).cast("int").alias("found"))
    return F.aggregate(F.regexp_extract_all(value, F.lit(JSON_PARTS), F.lit(0)), start, walk, lambda seen: seen["found"])


def with_text(value: Column, field: str, text: Column) -> Column:
    """A JSON object with ``text`` in place of its string field's value; all else stays as written."""
    start = _after_name(value, field)
    rest = F.regexp_replace(F.substring(value, start + 1, F.length(value)), rf"(?s)\A{JSON_STRING}", "")
    return F.concat(F.substring(value, F.lit(1), start), F.lit('"'), text, F.lit('"'), rest)


def shifted(bronze: DataFrame, days: int) -> DataFrame:
    """Each bronze message, retries and damaged ones included, ``days`` whole days later.

    The broker's time moves, and so does the transaction time inside the payload. A
    payload without a readable time is copied unchanged. Returns topic, partition, offset,
    timestamp, key, value and the new transaction_timestamp.
    """
    later = F.make_dt_interval(F.lit(days))
    # The generator keeps the payload from being parsed once per use of its time.
    parsed = bronze.select(*bronze.columns, F.inline(F.array(refine.parse_payload(F.col("value")))))
    time = refine.typed_field(TRANSACTION_PAYLOAD["transaction_timestamp"])
    timed = parsed.select(*bronze.columns, (time + later).alias("transaction_timestamp"))
    value = with_text(F.col("value"), "transaction_timestamp", F.date_format("transaction_timestamp", EXACT_TIME))
    return timed.select("topic", "partition", "offset", (F.col("timestamp") + later).alias("timestamp"), "key",
                        F.coalesce(value, "value").alias("value"), "transaction_timestamp")


class MessageHistory:
    """Bronze messages in a table split by the broker's day, so that a period reads only its days."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def keep(self, bronze: DataFrame) -> None:
        """Add messages to the history."""
        (bronze.withColumn("day", utc_date(F.col("timestamp")))
         .write.mode("append").partitionBy("day").parquet(self.path))

    def replay(self, start: dt.datetime | None = None, end: dt.datetime | None = None, days: int = 7) -> DataFrame:
        """The messages that the broker received from ``start`` up to before ``end``, ``days`` later, in its order."""
        at, day = F.col("timestamp"), F.col("day")
        period = [F.lit(True)]
        if start is not None:
            period += [at >= F.lit(start), day >= utc_date(F.lit(start))]
        if end is not None:
            period += [at < F.lit(end), day <= utc_date(F.lit(end))]
        kept = self.spark.read.parquet(self.path).filter(reduce(and_, period)).drop("day")
        # Sorted before: to find its ranges, a sort computes all that lies below it twice.
        return shifted(kept.orderBy("timestamp", "topic", "partition", "offset"), days)
