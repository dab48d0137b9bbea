"""The monitoring dashboard: one panel row per UTC hour of transaction time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.timecols import floor_to


def executive_dashboard(silver: DataFrame, high_value: DataFrame, watchlist: DataFrame,
                        scores: DataFrame, late_seconds: int = 300) -> DataFrame:
    """Per hour: volume, reach, rupee amount, late arrivals, flagged
    transactions and alerts of each type. Each input is aggregated on its
    own (partially, before any shuffle) and the hourly rows are joined."""
    def hour(c: str = "transaction_timestamp"):
        return floor_to(F.col(c), 3600).alias("hour_start")

    lateness = F.unix_micros("kafka_timestamp") - F.unix_micros("transaction_timestamp")
    inr = F.when((F.col("currency") == "INR") & ~F.isnan("amount"), F.col("amount"))
    volume = (silver.filter(F.col("transaction_timestamp").isNotNull())
              .groupBy(hour()).agg(
                  F.count(F.lit(1)).alias("transactions"),
                  F.approx_count_distinct("customer_id", 0.01).alias("active_customers"),
                  F.sum(inr).alias("inr_amount"),
                  F.count_if(lateness > late_seconds * 1_000_000).alias("late_transactions")))
    flagged = (scores.filter(F.col("transaction_timestamp").isNotNull())
               .groupBy(hour()).agg(F.count_if(F.col("fraud_score") > 0).alias("flagged_transactions"),
                                    F.avg("fraud_score").alias("mean_fraud_score")))
    hv = (high_value.filter(F.col("transaction_timestamp").isNotNull())
          .groupBy(hour()).agg(F.count(F.lit(1)).alias("high_value_alerts")))
    wl = (watchlist.filter(F.col("transaction_timestamp").isNotNull())
          .groupBy(hour()).agg(F.count(F.lit(1)).alias("watchlist_alerts")))
    return (volume.join(flagged, "hour_start", "left").join(hv, "hour_start", "left")
            .join(wl, "hour_start", "left")
            .select("hour_start", "transactions", "active_customers", "inr_amount",
                    "late_transactions", F.coalesce("flagged_transactions", F.lit(0)).alias("flagged_transactions"),
                    "mean_fraud_score",
                    F.coalesce("high_value_alerts", F.lit(0)).alias("high_value_alerts"),
                    F.coalesce("watchlist_alerts", F.lit(0)).alias("watchlist_alerts")))
