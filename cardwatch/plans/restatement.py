"""Restating live results with the transactions that came too late for the streams.

The live tables leave late rows out. Each night they are computed again over all of
silver and published as whole snapshots, so readers see the old table or the new one.
The report says, table by table and day by day, what late rows changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.timecols import utc_date
from cardwatch.operators import metrics, scoring
from cardwatch.plans.snapshots import SnapshotTable

MESSAGE_KEY = ["kafka_topic", "kafka_partition", "kafka_offset"]
# Each live table's key and the time that dates its rows.
TABLES = {
    "counts_tumbling": (["window_start"], "window_start"),
    "counts_sliding": (["window_start"], "window_start"),
    "fraud_scores": (MESSAGE_KEY, "transaction_timestamp"),
}


def restated(name: str, silver: DataFrame, customers: DataFrame, merchants: DataFrame,
             minutes: DataFrame | None = None) -> DataFrame:
    """A live table as it would be had no transaction been late.

    ``minutes`` is the restated ``counts_tumbling``, where there is one: sliding windows
    are sums of its counts, so the transactions need not be read for them again.
    """
    if name == "fraud_scores":
        return scoring.fraud_scores(silver, customers, merchants)
    if minutes is None:
        minutes = metrics.count_by_window(silver, "1 minute")
    if name == "counts_tumbling":
        return minutes
    return metrics.sum_by_window(minutes, "transaction_count", "5 minutes", "1 minute", "window_start")


def differences(before: DataFrame, after: DataFrame, key: list[str], time: str) -> DataFrame:
    """Rows of ``after`` by UTC date: new ones, those that differ from ``before``, and the rest."""
    others = [c for c in after.columns if c not in key]
    old = before.select(*(F.col(k).alias(f"_{k}") for k in key), F.struct(*others).alias("_old"))
    rows = after.join(old, [F.col(k) == F.col(f"_{k}") for k in key], "left")
    new, same = F.col("_old").isNull(), F.col("_old").eqNullSafe(F.struct(*others))

    def rows_where(condition: Column, name: str) -> Column:
        return F.count_if(condition).alias(name)

    return rows.groupBy(utc_date(F.col(time)).alias("event_date")).agg(
        rows_where(new, "rows_added"), rows_where(~new & ~same, "rows_changed"), rows_where(same, "rows_unchanged"))


def restate(spark: SparkSession, store: str, live: dict[str, DataFrame], silver: DataFrame, customers: DataFrame,
            merchants: DataFrame) -> DataFrame:
    """Publish all of ``live`` anew below ``store`` and report the changes.

    ``live`` maps the names in ``TABLES`` to the streams' tables. A run that stopped
    midway is repeated as a whole: what it published is replaced by equal snapshots.
    """
    reports, minutes = [], None
    for name in sorted(live, key=list(TABLES).index):  # the counts of minutes come first
        table = SnapshotTable(spark, f"{store.rstrip('/')}/{name}")
        table.publish(restated(name, silver, customers, merchants, minutes))
        after = table.read()
        if name == "counts_tumbling":
            minutes = after
        reports.append(differences(live[name], after, *TABLES[name]).select(
            F.lit(name).alias("table_name"), "event_date", "rows_added", "rows_changed", "rows_unchanged"))
    return reduce(DataFrame.unionByName, reports)
