"""Per-customer history features and activity sessions, without hot-key tasks.

A plain ``Window.partitionBy("customer_id")`` sends every row of a customer
to one task, and one corporate account can carry a large share of all
traffic. Both operators here therefore work on (customer, time bucket)
groups:

* Burst rules look back at most 60 seconds, so with buckets of that width
  a row only needs rows of its own bucket and of the bucket before it. Each
  row is sent to its own bucket and, as context, to the next one; one
  shuffle keyed by (customer, bucket) spreads a hot customer over as many
  tasks as it has active buckets.
* The immediately preceding row can lie further back. An aggregate, combined
  before its shuffle, finds each bucket's last row; a window over those (one
  row per customer and active bucket) supplies the last row of the previous
  active bucket for rows that have no earlier row in their own or the previous
  bucket.
* Sessions are runs of 30-minute buckets, found from per-bucket summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order of a customer's history: time, then these tiebreaks.
HISTORY_ORDER = ["transaction_timestamp", "transaction_id", "kafka_partition", "kafka_offset"]

HISTORY_COLUMNS = ["prev_city", "prev_timestamp", "gap_minutes", "velocity_burst", "card_testing_burst"]

_MICROS = 1_000_000


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / (seconds * _MICROS))


def with_history(df: DataFrame, *, velocity_count: int = 5, velocity_seconds: int = 30,
                 testing_count: int = 3, testing_seconds: int = 60) -> DataFrame:
    """Add prev_city, prev_timestamp, gap_minutes, velocity_burst and
    card_testing_burst to every row of ``df`` (silver transaction columns).

    velocity_burst: at least ``velocity_count`` earlier rows of the customer
    at or after t - ``velocity_seconds``; card_testing_burst likewise. Rows
    in the same second count only if earlier in HISTORY_ORDER. Rows with
    NULL time get NULL previous values and no bursts, and are nobody's
    earlier row.

    Each timed row is emitted for its own bucket and, as context, for the next
    one, and one shuffle keyed by (customer, bucket) feeds the window. Only last
    rows of buckets are shuffled besides.
    """
    width = max(velocity_seconds, testing_seconds)
    cols = df.columns
    timed = F.col("transaction_timestamp").isNotNull()
    copies = F.when(timed, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    rows = (df.withColumn("_copy", F.explode(copies))
            .withColumn("_bucket", _bucket(F.col("transaction_timestamp"), width) + F.col("_copy"))
            .withColumn("_own", F.col("_copy") == 0))

    w = Window.partitionBy("customer_id", "_bucket").orderBy(*HISTORY_ORDER)
    t = F.unix_micros(F.col("transaction_timestamp"))
    lagged = (rows
              .withColumn("_prev_ts", F.lag("transaction_timestamp", 1).over(w))
              .withColumn("_prev_city", F.lag("city", 1).over(w))
              .withColumn("_lag_v", F.lag(t, velocity_count).over(w))
              .withColumn("_lag_t", F.lag(t, testing_count).over(w))
              .filter(F.col("_own")))

    # The last row of each active bucket, combined before it is shuffled; then, per
    # bucket, the last row of the active bucket before (one small window per customer).
    last = F.max(F.struct(*HISTORY_ORDER, "city")).alias("_last")
    by_bucket = Window.partitionBy("customer_id").orderBy("_bucket")
    before_bucket = (df.filter(timed)
                     .groupBy("customer_id", _bucket(F.col("transaction_timestamp"), width).alias("_bucket")).agg(last)
                     .select("customer_id", "_bucket", F.lag("_last").over(by_bucket).alias("_before"))
                     .select("customer_id", "_bucket", F.col("_before.transaction_timestamp").alias("_pb_ts"),
                             F.col("_before.city").alias("_pb_city")))

    prev_ts = F.coalesce("_prev_ts", "_pb_ts")
    return (lagged.join(before_bucket, ["customer_id", "_bucket"], "left")
            .select(*cols,
                    F.when(timed, F.when(F.col("_prev_ts").isNotNull(), F.col("_prev_city"))
                           .otherwise(F.col("_pb_city"))).alias("prev_city"),
                    F.when(timed, prev_ts).alias("prev_timestamp"),
                    F.when(timed, (t - F.unix_micros(prev_ts)) / (60.0 * _MICROS)).alias("gap_minutes"),
                    (timed & F.coalesce(t - F.col("_lag_v") <= velocity_seconds * _MICROS, F.lit(False)))
                    .alias("velocity_burst"),
                    (timed & F.coalesce(t - F.col("_lag_t") <= testing_seconds * _MICROS, F.lit(False)))
                    .alias("card_testing_burst")))


def history_features(silver: DataFrame) -> DataFrame:
    """The history columns per silver row, keyed by its broker coordinates."""
    base = silver.select("kafka_topic", "kafka_partition", "kafka_offset", "transaction_id",
                         "customer_id", "transaction_timestamp", "city")
    return with_history(base).select(
        "kafka_topic", "kafka_partition", "kafka_offset", "transaction_id", "customer_id",
        "transaction_timestamp", *HISTORY_COLUMNS)


def customer_sessions(silver: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """Activity sessions per customer, split where the gap exceeds ``gap_seconds``.

    Inside a bucket of ``gap_seconds`` every gap is shorter than the limit,
    so sessions are runs of buckets. The rows are read once and reduced
    (partially, before the shuffle) to one row per customer, bucket and
    merchant; bucket summaries come from those, are sessionised with one
    small window per customer, and distinct merchants are counted per
    session from the same reduced rows.
    """
    timed = silver.filter(F.col("transaction_timestamp").isNotNull())
    per_merchant = (timed.groupBy("customer_id",
                                  _bucket(F.col("transaction_timestamp"), gap_seconds).alias("_bucket"),
                                  "merchant_id")
                    .agg(F.min("transaction_timestamp").alias("_first"),
                         F.max("transaction_timestamp").alias("_last"),
                         F.count(F.lit(1)).alias("_n")))
    buckets = per_merchant.groupBy("customer_id", "_bucket").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").alias("_n"))
    w = Window.partitionBy("customer_id").orderBy("_bucket")
    gap = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(w))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sessions_of_buckets = (buckets.withColumn("_starts", F.coalesce(gap > gap_seconds * _MICROS, F.lit(True)))
                           .withColumn("session_start",
                                       F.last(F.when(F.col("_starts"), F.col("_first")), ignorenulls=True)
                                       .over(running)))
    return (per_merchant.join(sessions_of_buckets.select("customer_id", "_bucket", "session_start"),
                              ["customer_id", "_bucket"])
            .groupBy("customer_id", "session_start")
            .agg(F.max("_last").alias("session_last"),
                 F.sum("_n").cast("bigint").alias("transactions"),
                 F.countDistinct("merchant_id").alias("distinct_merchants"))
            .select("customer_id", "session_start", "session_last", "transactions",
                    F.col("distinct_merchants").cast("bigint")))
