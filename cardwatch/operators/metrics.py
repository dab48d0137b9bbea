"""Time series and dashboard aggregates.

Every aggregate here is a ``groupBy`` that Spark computes partially on each
input partition before the shuffle, so a hot window, merchant or customer
costs one partial row per task rather than one row per transaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.timecols import floor_to, utc_date


def count_by_window(txns: DataFrame, duration: str = "1 minute", slide: str | None = None,
                    time_column: str = "transaction_timestamp") -> DataFrame:
    """Rows per event-time window; empty windows give no row.

    Tumbling when ``slide`` is None, else sliding (each row falls into
    duration/slide windows). Works on batch and on watermarked streams.
    """
    window = (F.window(time_column, duration) if slide is None
              else F.window(time_column, duration, slide))
    return (txns.filter(F.col(time_column).isNotNull())
            .groupBy(window.alias("w"))
            .agg(F.count(F.lit(1)).alias("transaction_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "transaction_count"))


def sum_by_window(units: DataFrame, value: str, duration: str, slide: str | None = None,
                  time_column: str = "transaction_timestamp") -> DataFrame:
    """Like ``count_by_window``, over counts of shorter windows that start at ``time_column``."""
    window = F.window(time_column, duration, slide or duration)
    return (units.groupBy(window.alias("w")).agg(F.sum(value).alias("transaction_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "transaction_count"))


def _known_amount() -> Column:
    return F.when(~F.isnan(F.col("amount")), F.col("amount"))


def alerts_by_hour(high_value: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Alerts per UTC hour of transaction time and type, with customers affected."""
    cols = ["alert_type", "customer_id", "transaction_timestamp"]
    alerts = high_value.select(*cols).unionByName(watchlist.select(*cols))
    return (alerts.filter(F.col("transaction_timestamp").isNotNull())
            .groupBy(floor_to(F.col("transaction_timestamp"), 3600).alias("hour_start"), "alert_type")
            .agg(F.count(F.lit(1)).alias("alert_count"),
                 F.countDistinct("customer_id").alias("distinct_customers")))


def transactions_by_channel_hour(silver: DataFrame) -> DataFrame:
    """Transactions and amounts per UTC hour, payment channel and currency."""
    return (silver.filter(F.col("transaction_timestamp").isNotNull())
            .groupBy(floor_to(F.col("transaction_timestamp"), 3600).alias("hour_start"),
                     "payment_channel", "currency")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum(_known_amount()).alias("amount_total"),
                 F.max(_known_amount()).alias("amount_max")))


def daily_customer_spend(silver: DataFrame) -> DataFrame:
    """Per customer, UTC day and currency: count, total and largest amount."""
    return (silver.filter(F.col("transaction_timestamp").isNotNull())
            .groupBy("customer_id", utc_date(F.col("transaction_timestamp")).alias("event_date"), "currency")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum(_known_amount()).alias("amount_total"),
                 F.max(_known_amount()).alias("amount_max")))


def currency_totals_daily(silver: DataFrame) -> DataFrame:
    """Per UTC day and currency: transactions, total amount, distinct customers."""
    return (silver.filter(F.col("transaction_timestamp").isNotNull())
            .groupBy(utc_date(F.col("transaction_timestamp")).alias("event_date"), "currency")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum(_known_amount()).alias("amount_total"),
                 F.countDistinct("customer_id").alias("distinct_customers")))


def merchant_risk_exposure(silver: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per UTC day, merchant risk and blacklist flag (as stored; unknown
    merchants give NULLs): transactions and distinct customers."""
    merch = merchants.select(F.col("merchant_id").alias("_m_id"), "merchant_risk", "is_blacklisted")
    return (silver.filter(F.col("transaction_timestamp").isNotNull())
            .select("customer_id", "merchant_id", "transaction_timestamp")
            .join(merch, F.col("merchant_id") == F.col("_m_id"), "left")
            .groupBy(utc_date(F.col("transaction_timestamp")).alias("event_date"),
                     "merchant_risk", "is_blacklisted")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.countDistinct("customer_id").alias("distinct_customers")))


def approx_distinct_cards_per_window(silver: DataFrame, duration: str = "1 hour",
                                     precision: int = 14) -> DataFrame:
    """Exact transactions and a HyperLogLog estimate of distinct cards per window.

    The sketch merges map-side and holds at most 2^precision registers, about
    12 KB, whatever the window's traffic. Small windows are counted exactly.
    """
    return (silver.filter(F.col("transaction_timestamp").isNotNull())
            .groupBy(F.window("transaction_timestamp", duration).alias("w"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("card_number", precision)).cast("double")
                 .alias("distinct_cards_estimate"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "transactions", "distinct_cards_estimate"))


def approx_amount_quantiles_by_category(silver: DataFrame, currency: str = "INR",
                                        accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of amounts per merchant category.

    ``percentile_approx`` keeps a mergeable summary per category; rank error
    is at most 1/accuracy of the category's count.
    """
    rows = silver.filter((F.col("currency") == currency) & F.col("amount").isNotNull()
                         & ~F.isnan(F.col("amount")))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("merchant_category")
            .agg(F.count(F.lit(1)).alias("transactions"), q.alias("_q"))
            .select("merchant_category", "transactions", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def top_alerting_merchants(high_value: DataFrame, watchlist: DataFrame, k: int = 20) -> DataFrame:
    """The k merchant names with the most alerts of either type."""
    hv = (high_value.filter(F.col("merchant_name").isNotNull()).groupBy("merchant_name")
          .agg(F.count(F.lit(1)).alias("high_value_alerts")))
    wl = (watchlist.filter(F.col("merchant_name").isNotNull()).groupBy("merchant_name")
          .agg(F.count(F.lit(1)).alias("watchlist_alerts")))
    both = (hv.join(wl, "merchant_name", "full")
            .select("merchant_name",
                    F.coalesce("high_value_alerts", F.lit(0)).alias("high_value_alerts"),
                    F.coalesce("watchlist_alerts", F.lit(0)).alias("watchlist_alerts"))
            .withColumn("alert_count", F.col("high_value_alerts") + F.col("watchlist_alerts")))
    order = [F.col("alert_count").desc(), F.col("merchant_name").asc()]
    top = both.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "merchant_name", F.col("high_value_alerts").cast("bigint"),
                    F.col("watchlist_alerts").cast("bigint"), F.col("alert_count").cast("bigint")))
