"""Continuous fraud scoring with each customer's history, by the batch scorer.

Rows are scored once no on-time row can come before them (see
:mod:`cardwatch.streaming.settled`), so scores do not depend on arrival order,
batch boundaries or restarts. The scorer gets the settled rows and the twenty
minutes before them, the furthest that any rule looks back. Rows without an event
time are scored without history.

Customer facts come either from one fixed snapshot, or from the daily snapshots of
the customer dimension: then each row uses the newest one published for a day before
it reached the broker. Rows wait until that day's snapshot exists, so a late refresh
delays scores and never changes them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.functions.timecols import utc_date
from cardwatch.operators import scoring
from cardwatch.operators.history import with_history
from cardwatch.plans.customer_refresh import CustomerDimension
from cardwatch.streaming.common import LATENESS_SECONDS, RunOptions, is_late
from cardwatch.streaming.settled import SettledRows, Slice, close_settled, start_settled, waiting_folder

LOOKBACK_SECONDS = scoring.TRAVEL_MINUTES * 60  # longer than both burst rules need
ROW_COLUMNS = ["kafka_topic", "kafka_partition", "kafka_offset", "kafka_timestamp", "transaction_id", "customer_id",
               "merchant_id", "transaction_timestamp", "amount", "device_id", "city", "country", "is_international"]


def _unscored(spark: SparkSession, customers: FixedCustomers | DailyCustomers, table: str,
              partitions: int | None = None) -> SettledRows:
    return SettledRows(spark, waiting_folder(table), customers.due(), is_late(), LATENESS_SECONDS, LOOKBACK_SECONDS,
                       partitions)


class FixedCustomers:
    """Scores against one customer snapshot."""

    def __init__(self, customers: DataFrame, merchants: DataFrame):
        self.customers, self.merchants = customers, merchants

    def due(self) -> Column:
        return F.col("transaction_timestamp")

    def limit(self) -> int | None:
        return None

    def score(self, piece: Slice) -> DataFrame:
        rows = with_history(piece.rows).filter(piece.is_new(self.due()))
        features = scoring.with_context(rows, self.customers, self.merchants)
        return scoring.apply_rules(features).select(*scoring.SCORE_COLUMNS)


class DailyCustomers:
    """Scores against the snapshot in force on the UTC day that a row reached the broker.

    Adds ``snapshot_day``, the day that snapshot was published for; NULL for the
    initial load.
    """

    def __init__(self, dimension: CustomerDimension, merchants: DataFrame):
        self.dimension, self.merchants = dimension, merchants

    def due(self) -> Column:
        """Rows without an event time wait for their day's snapshot too."""
        return F.coalesce("transaction_timestamp", "kafka_timestamp")

    def limit(self) -> int | None:
        """The first event time that on-time rows of a day without its snapshot can have."""
        last = self.dimension.latest()
        if last is None:
            raise RuntimeError("no customer snapshot has been published")
        # Rows of the day after the newest snapshot's are the last that may be scored.
        missing = dt.datetime.combine(last.day + dt.timedelta(days=2), dt.time(), dt.timezone.utc)
        return (int(missing.timestamp()) - LATENESS_SECONDS) * 1_000_000

    def in_force(self, days: list[dt.date]) -> dict[dt.date, Row]:
        """For each day, the newest snapshot published for a day before it, else the initial load."""
        initial, *published = self.dimension.manifest().orderBy("run").collect()  # one row per day
        return {day: ([initial] + [p for p in published if p.day < day])[-1] for day in days}

    def score(self, piece: Slice) -> DataFrame:
        day = utc_date(F.col("kafka_timestamp"))
        found = self.in_force([r[0] for r in piece.rows.select(day).distinct().collect()])
        runs = {p.run: p.silver_path for p in found.values() or self.in_force([dt.date.min]).values()}
        customers = reduce(DataFrame.unionByName, (
            self.dimension.spark.read.parquet(path).select("customer_id", "trusted_device_id", "preferred_country")
            .withColumn("_run", F.lit(run)) for run, path in runs.items()))
        rows = (with_history(piece.rows).filter(piece.is_new(self.due()))
                .withColumn("_run", _look_up({d: p.run for d, p in found.items()}, day, "long"))
                .withColumn("snapshot_day", _look_up({d: p.day if p.run else None for d, p in found.items()}, day, "date")))
        features = scoring.with_context(rows, customers, self.merchants, ["_run"])
        return scoring.apply_rules(features).select(*scoring.SCORE_COLUMNS, "snapshot_day")


def _look_up(found: dict, key: Column, kind: str) -> Column:
    """The value of a few known keys, else NULL."""
    pairs = [F.lit(x) for pair in found.items() for x in pair]
    return (F.create_map(*pairs)[key] if pairs else F.lit(None)).cast(kind)


def start_fraud_scores(spark: SparkSession, silver: DataFrame, customers: FixedCustomers | DailyCustomers, table: str,
                       checkpoint: str, run: RunOptions = RunOptions(), partitions: int | None = None) -> StreamingQuery:
    """Score a silver stream into ``table``, one partition per batch, each row once."""
    return start_settled(silver.select(*ROW_COLUMNS), _unscored(spark, customers, table, partitions), table, checkpoint, run,
                         "fraud_scores", lambda batch: batch, customers.score, customers.limit)


def close_scores(spark: SparkSession, customers: FixedCustomers | DailyCustomers, table: str) -> None:
    """When input has ended: score the rows that still wait."""
    close_settled(_unscored(spark, customers, table), table, customers.score)
