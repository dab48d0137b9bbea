"""Bronze and silver refinement of transactions, watchlist files and customers.

All operators here are narrow (no shuffle): projections, JSON parsing and
row filters that Spark runs inside one whole-stage-codegen span per scan.
``now`` is the run clock; it defaults to ``current_timestamp()`` and tests
may pass a literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, TimestampType

from cardwatch.functions.expectations import (
    CUSTOMER_ID_EXPECTATION, TRANSACTION_EXPECTATIONS, enforce,
)
from cardwatch.functions.timecols import parse_utc
from cardwatch.schemas import (
    CUSTOMER_COLUMNS, PAYLOAD_FIELDS, TRANSACTION_PAYLOAD, WATCHLIST_FIELDS,
    WATCHLIST_RECORD,
)

# JSON timestamps without an explicit offset are read as UTC.
JSON_OPTIONS = {"mode": "PERMISSIVE", "timeZone": "UTC", "allowSingleQuotes": "false",
                 "allowNonNumericNumbers": "false"}
ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)\z"

# Text form of the watchlist's effective time, e.g. 07-Nov-2025 20:51:41.
EFFECTIVE_FROM_PATTERN = "dd-MMM-yyyy HH:mm:ss"


def _clock(now: Column | None) -> Column:
    return now if now is not None else F.current_timestamp()


# --------------------------------------------------------------------------
# Transactions
# --------------------------------------------------------------------------

def land_messages(raw: DataFrame, now: Column | None = None) -> DataFrame:
    """Bronze transactions: the broker envelope with key and value as text.

    Nothing is dropped or deduplicated; bytes are decoded as UTF-8.
    """
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp", "timestampType",
        _clock(now).alias("ingestion_timestamp"),
    )


def parse_payload(value: Column) -> Column:
    """The 16-field payload struct of a message value.

    Each field keeps its JSON type until :func:`typed_field` reads it. Text that
    does not start with a complete object gives all fields NULL. Key names are
    matched case-sensitively.
    """
    return F.from_json(value, ", ".join(f"{f} variant" for f in PAYLOAD_FIELDS), JSON_OPTIONS)


def typed_field(field: StructField) -> Column:
    """A payload field as its column type; NULL if the JSON value has another type.

    Quoted "NaN" is a NaN amount. Times are ISO-8601 text with Z or an offset.
    """
    value = F.col(field.name)
    kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    if isinstance(field.dataType, DoubleType):
        number = F.when(kind.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), F.try_variant_get(value, "$", "double"))
        return F.when((kind == "STRING") & (text == "NaN"), float("nan")).otherwise(number)
    if isinstance(field.dataType, BooleanType):
        return F.when(kind == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
    if isinstance(field.dataType, TimestampType):
        return F.when((kind == "STRING") & text.rlike(ISO_INSTANT), text.try_cast("timestamp"))
    return F.when(kind == "STRING", text)


def typed_fields() -> list[Column]:
    """All payload fields by name, as their column types."""
    return [typed_field(f).alias(f.name) for f in TRANSACTION_PAYLOAD]


def parse_transactions(bronze: DataFrame, now: Column | None = None) -> DataFrame:
    """Silver columns for every bronze row, before any row is dropped.

    The payload is parsed through a generator (``inline`` of a one-element
    array), so each message is parsed exactly once: filters on the parsed
    fields stay above the parse instead of being pushed below it, where
    they would re-evaluate ``from_json`` for every condition.

    Spark estimates a column's size by its type, and a variant as some hundred
    times a text. The payload is a column before the generator too, so that the
    estimate rises and falls by the same factor. Otherwise all transactions would
    look small enough to be broadcast.
    """
    return bronze.withColumn("_payload", parse_payload(F.col("value"))).select(
        F.inline(F.array("_payload")),
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("ingestion_timestamp").alias("bronze_ingestion_timestamp"),
    ).select(
        *typed_fields(),
        "kafka_topic", "kafka_partition", "kafka_offset", "kafka_timestamp",
        "bronze_ingestion_timestamp",
        _clock(now).alias("silver_ingestion_timestamp"),
    )


def silver_transactions(bronze: DataFrame, now: Column | None = None,
                        rules=TRANSACTION_EXPECTATIONS) -> DataFrame:
    """Parsed transactions that pass the four not-null id expectations."""
    return enforce(parse_transactions(bronze, now), rules)


# --------------------------------------------------------------------------
# Watchlist
# --------------------------------------------------------------------------

def _top_level(body: Column) -> Column:
    """A JSON object's own text without nested values, and the text ``outside`` of it: ``{`` if there is none.

    Strings are replaced by ``~``, but known field names stay before theirs.
    """
    names = "|".join(WATCHLIST_FIELDS)
    plain = F.regexp_replace(body, rf'("(?:{names})"\s*:)|"(?:[^"\\]|\\.)*+"', "$1~")

    def walk(seen: Column, part: Column) -> Column:
        # Every part but the first starts with a bracket.
        depth = (seen["depth"] + F.when(part.rlike(r"^[{\[]"), 1).when(part.rlike(r"^[}\]]"), -1).otherwise(0))
        text = F.regexp_replace(part, r"^[{}\[\]]", "")
        return F.struct(depth.alias("depth"),
                        F.concat(seen["inside"], F.when(depth == 1, text).otherwise("")).alias("inside"),
                        F.concat(seen["outside"], F.when(depth == 0, text).when((depth == 1) & part.startswith("{"), "{")
                                 .otherwise("")).alias("outside"))

    return F.aggregate(F.split(plain, r"(?=[{}\[\]])"), F.struct(
        F.lit(0).alias("depth"), F.lit("").alias("inside"), F.lit("").alias("outside")), walk)


def land_watchlist(files: DataFrame, now: Column | None = None) -> DataFrame:
    """Bronze watchlist rows from landed one-record JSON files.

    ``files`` has file_path and body (one row per file). Empty files give no
    row. The 13 fields are read as text exactly as written (a JSON number
    keeps its digits). Keys outside the 13 go to ``_rescued_data`` as a JSON
    object with their original JSON values; a body that is not a complete
    JSON object keeps all fields NULL and is rescued whole.
    """
    known = F.array(*[F.lit(f) for f in WATCHLIST_FIELDS])
    top = F.col("_top")
    # The JSON reader ignores text after an object.
    as_map = F.when(F.trim(top["outside"]) == "{", F.from_json(F.col("body"), "map<string,variant>", JSON_OPTIONS))
    extra = F.map_filter(as_map, lambda k, v: ~F.array_contains(known, k))
    rescued = (F.when(as_map.isNull(), F.col("body"))
               .when(F.size(extra) > 0, F.to_json(extra)))
    read = F.from_json(F.col("body"), WATCHLIST_RECORD, JSON_OPTIONS)

    def as_written(field: str) -> Column:
        # The JSON reader would shorten numbers such as 1.50.
        number = F.schema_of_variant(as_map[field]).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
        digits = F.regexp_extract(top["inside"], f'"{field}"\\s*:~\\s*(-?[0-9][0-9.eE+-]*)', 1)
        return F.when(number, digits).otherwise(read[field]).alias(field)

    record = F.when(as_map.isNotNull(), F.struct(*map(as_written, WATCHLIST_FIELDS)))
    return (files.filter(F.col("body").isNotNull() & (F.col("body") != ""))
            .withColumn("_top", _top_level(F.regexp_replace("body", r"\s", " ")))
            .select(record.alias("r"), rescued.alias("_rescued_data"), "file_path")
            .select(*[F.col(f"r.{f}").alias(f) for f in WATCHLIST_FIELDS],
                    "_rescued_data",
                    F.col("file_path").alias("source_file_path"),
                    _clock(now).alias("ingestion_timestamp")))


def parse_effective_from(text: Column, strict: bool = False) -> Column:
    """dd-MMM-yyyy HH:mm:ss text (month in any case) as a UTC instant, else
    NULL; with ``strict``, text that does not parse fails the job instead."""
    parsed = parse_utc(text, EFFECTIVE_FROM_PATTERN)
    if not strict:
        return parsed
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unreadable effective_from: "), text))).otherwise(parsed)


def clean_watchlist(bronze: DataFrame, now: Column | None = None, strict: bool = False) -> DataFrame:
    """Silver watchlist: upper-case entity, risk level and action; parse time.

    Nothing is trimmed, dropped or deduplicated. Unreadable times become
    NULL, or fail the job when ``strict``.
    """
    upper = {"entity_id", "risk_level", "action"}
    cols = []
    for f in WATCHLIST_FIELDS:
        if f in upper:
            cols.append(F.upper(F.col(f)).alias(f))
        elif f == "effective_from":
            cols.append(parse_effective_from(F.col(f), strict).alias(f))
        else:
            cols.append(F.col(f))
    return bronze.select(
        *cols, "_rescued_data", "source_file_path",
        F.col("ingestion_timestamp").alias("bronze_ingestion_timestamp"),
        _clock(now).alias("silver_ingestion_timestamp"),
    )


# --------------------------------------------------------------------------
# Customers
# --------------------------------------------------------------------------

def parse_open_date(text: Column, strict: bool = False) -> Column:
    """yyyy-MM-dd text (two-digit month and day) as a date, else NULL; with
    ``strict``, text that does not parse fails the job instead."""
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    if not strict:
        return parsed
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unreadable account_open_date: "), text))).otherwise(parsed)


def land_customers(source: DataFrame, now: Column | None = None) -> DataFrame:
    """Bronze customers: every source row unchanged, plus the load time."""
    return source.select(*CUSTOMER_COLUMNS, _clock(now).alias("ingestion_timestamp"))


def clean_customers(current: DataFrame, now: Column | None = None, strict: bool = False) -> DataFrame:
    """Silver customers: drop NULL ids, parse the open date, omit the cursor.

    Unreadable open dates become NULL, or fail the job when ``strict``.
    """
    cols = [parse_open_date(F.col(c), strict).alias(c) if c == "account_open_date" else F.col(c)
            for c in CUSTOMER_COLUMNS if c != "update_timestamp"]
    return (enforce(current, [CUSTOMER_ID_EXPECTATION])
            .select(*cols, _clock(now).alias("silver_ingestion_timestamp")))
