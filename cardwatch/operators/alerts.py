"""Gold alerts: amount over the customer's limit, and card on the watchlist.

The customer dimension is joined with a plain equi-join. Spark broadcasts it
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise sort-merge joins it; adaptive execution splits the partition of a
hot customer or card, so no side is forced into memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIGH_VALUE_TYPE = "HIGH_VALUE_TRANSACTION"
WATCHLIST_TYPE = "FRAUD_WATCHLIST_MATCH"

# Customer columns the alerts use; pruning them keeps the join narrow.
_CUSTOMER_FIELDS = ["customer_id", "email", "first_name", "last_name", "transaction_limit"]


def _clock(now: Column | None) -> Column:
    return now if now is not None else F.current_timestamp()


def _customer_side(customers: DataFrame) -> DataFrame:
    return customers.select(*[F.col(c).alias(f"c_{c}") for c in _CUSTOMER_FIELDS])


def _over_limit(amount: Column, limit: Column) -> Column:
    """amount > limit as doubles; NaN exceeds every limit, NULL never alerts."""
    return amount > limit.cast("double")


def _transaction_part(city: str, country: str, status: str) -> list[Column]:
    return [
        F.col("transaction_id"),
        F.col("customer_id"),
        F.col("c_email").alias("customer_email"),
        F.concat_ws(" ", F.col("c_first_name"), F.col("c_last_name")).alias("customer_name"),
        F.col("amount").alias("transaction_amount"),
        F.col("c_transaction_limit").alias("transaction_limit"),
        "currency", "merchant_name", "merchant_category", "transaction_type",
        "payment_channel",
        F.col("city").alias(city), F.col("country").alias(country),
        "is_international", "transaction_timestamp",
        F.col("status").alias(status),
    ]


def high_value_alerts(txns: DataFrame, customers: DataFrame, now: Column | None = None) -> DataFrame:
    """One alert per transaction row whose amount exceeds its customer's limit.

    Unknown customers and NULL limits or amounts give no alert; currency and
    status are ignored. ``customers`` is the silver customer dimension.
    """
    joined = txns.join(_customer_side(customers),
                       F.col("customer_id") == F.col("c_customer_id"), "inner")
    return (joined.filter(_over_limit(F.col("amount"), F.col("c_transaction_limit")))
            .select(F.concat_ws("-", F.lit("ALERT"), F.col("transaction_id")).alias("alert_id"),
                    F.lit(HIGH_VALUE_TYPE).alias("alert_type"),
                    _clock(now).alias("alert_timestamp"),
                    *_transaction_part("city", "country", "status")))


def high_value_alerts_as_of(txns: DataFrame, versions: DataFrame, now: Column | None = None) -> DataFrame:
    """Over-limit alerts checked against the customer version in force at
    transaction time (valid_from <= t < valid_to)."""
    side = versions.select(*[F.col(c).alias(f"c_{c}") for c in _CUSTOMER_FIELDS],
                           F.col("valid_from").alias("c_valid_from"),
                           F.col("valid_to").alias("c_valid_to"))
    in_force = ((F.col("customer_id") == F.col("c_customer_id"))
                & (F.col("c_valid_from") <= F.col("transaction_timestamp"))
                & (F.col("c_valid_to").isNull() | (F.col("c_valid_to") > F.col("transaction_timestamp"))))
    return (txns.filter(F.col("transaction_timestamp").isNotNull())
            .join(side, in_force, "inner")
            .filter(_over_limit(F.col("amount"), F.col("c_transaction_limit")))
            .select(F.concat_ws("-", F.lit("ALERT"), F.col("transaction_id")).alias("alert_id"),
                    F.lit(HIGH_VALUE_TYPE).alias("alert_type"),
                    _clock(now).alias("alert_timestamp"),
                    *_transaction_part("city", "country", "status")))


WATCHLIST_ALERT_TAIL = [
    "watchlist_id", "watch_type", "risk_level", "action", "reason_code",
    "reason_description", "watchlist_effective_from", "reported_by",
    "reported_source", "watchlist_city", "watchlist_country",
]


def watchlist_side(watchlist: DataFrame) -> DataFrame:
    """Watchlist columns as they appear in alerts, plus entity_id and status."""
    return watchlist.select(
        "entity_id", "watchlist_id", "watch_type", "risk_level", "action",
        "reason_code", "reason_description",
        F.col("effective_from").alias("watchlist_effective_from"),
        "reported_by", "reported_source",
        F.col("city").alias("watchlist_city"), F.col("country").alias("watchlist_country"),
        F.col("status").alias("watchlist_status"),
    )


def match_watchlist(txns: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every (transaction, watchlist entry) pair with card_number = entity_id.

    Exact text match; watch_type, status and effective time are ignored.
    """
    return txns.join(watchlist_side(watchlist),
                     F.col("card_number") == F.col("entity_id"), "inner")


def watchlist_alert_columns(matches: DataFrame, customers: DataFrame,
                            now: Column | None = None) -> DataFrame:
    """Left-join customers onto matches and project the 30 alert columns."""
    joined = matches.join(_customer_side(customers),
                          F.col("customer_id") == F.col("c_customer_id"), "left")
    return joined.select(
        F.concat_ws("-", F.lit("FRAUD"), F.col("transaction_id"), F.col("watchlist_id")).alias("alert_id"),
        F.lit(WATCHLIST_TYPE).alias("alert_type"),
        _clock(now).alias("alert_timestamp"),
        *_transaction_part("transaction_city", "transaction_country", "transaction_status"),
        *WATCHLIST_ALERT_TAIL,
    )


def watchlist_alerts(txns: DataFrame, watchlist: DataFrame, customers: DataFrame,
                     now: Column | None = None) -> DataFrame:
    """One alert per pairing of a transaction with a watchlist entry for its card.

    Unknown customers still alert, with NULL customer fields and an empty name.
    """
    return watchlist_alert_columns(match_watchlist(txns, watchlist), customers, now)


def active_watchlist_alerts(txns: DataFrame, current_watchlist: DataFrame,
                            customers: DataFrame, now: Column | None = None) -> DataFrame:
    """Watchlist alerts for entries that were ACTIVE and already in effect.

    The filter runs before the join, so inactive and undated entries and
    untimed transactions never reach the shuffle.
    """
    active = current_watchlist.filter(
        (F.upper(F.trim(F.col("status"))) == "ACTIVE") & F.col("effective_from").isNotNull())
    timed = txns.filter(F.col("transaction_timestamp").isNotNull())
    matches = match_watchlist(timed, active).filter(
        F.col("watchlist_effective_from") <= F.col("transaction_timestamp"))
    return watchlist_alert_columns(matches, customers, now)


# Which transaction column holds the id that a watchlist entry of each type lists.
ENTITY_COLUMNS = {"DEVICE": "device_id", "MERCHANT": "merchant_id", "CUSTOMER": "customer_id"}


def entity_matches(txns: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every pairing of a transaction with a watchlist entry for its device, merchant or customer.

    Letter case does not matter; status and effective time are returned but do
    not limit the match. Each transaction offers its three ids to one join, so
    the transactions are read once.
    """
    ids = F.explode(F.array(*(F.struct(F.lit(kind).alias("watch_type"), F.upper(column).alias("listed"))
                              for kind, column in ENTITY_COLUMNS.items())))
    offered = txns.select(
        "kafka_topic", "kafka_partition", "kafka_offset", "transaction_id", "customer_id", "merchant_id",
        "device_id", "amount", "currency", "transaction_timestamp", ids.alias("id")).select("*", "id.*").drop("id")
    entries = watchlist_side(watchlist).withColumn("listed", F.upper("entity_id"))
    return offered.join(entries, ["watch_type", "listed"]).select(
        *[c for c in offered.columns if c not in ("watch_type", "listed")],
        "watchlist_id", "watch_type", "entity_id", "risk_level", "action", "reason_code",
        "watchlist_status", "watchlist_effective_from")
