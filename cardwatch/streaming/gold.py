"""Continuous gold jobs: alerts and event-time counts.

Alert jobs run each micro-batch inside ``foreachBatch`` so that every batch
joins against the newest published customer (and watchlist) snapshot; the
batch's alerts replace the table partition of its batch id, and a ledger
skips batches that already finished. Count jobs write a window once it is settled
(see :mod:`cardwatch.streaming.settled`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.operators import alerts, metrics
from cardwatch.schemas import SILVER_TRANSACTION, SILVER_WATCHLIST
from cardwatch.streaming.common import (
    LATENESS_SECONDS, RunOptions, is_late, ledger_of, write_batch_partition,
)
from cardwatch.streaming.settled import SettledRows, Slice, close_settled, start_settled, waiting_folder

Snapshot = Callable[[], DataFrame]


def read_silver_stream(spark: SparkSession, silver_path: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SILVER_TRANSACTION)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(silver_path)


def read_batch_table(spark: SparkSession, path: str) -> DataFrame:
    """A table written batch by batch, without its batch_id column."""
    return spark.read.parquet(path).drop("batch_id")


def _per_batch(spark: SparkSession, source: DataFrame, table: str, checkpoint: str,
               run: RunOptions, name: str, build: Callable[[DataFrame], DataFrame],
               files: int | None = None) -> StreamingQuery:
    ledger = ledger_of(spark, table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if ledger.done(batch_id):
            return
        write_batch_partition(build(batch), table, batch_id, files)
        ledger.record(batch_id)

    writer = (source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
              .queryName(name))
    return run.apply(writer).start()


def start_high_value_alerts(spark: SparkSession, silver: DataFrame, customers: Snapshot,
                            table: str, checkpoint: str, run: RunOptions = RunOptions()) -> StreamingQuery:
    """Over-limit alerts per batch against ``customers()``, called per batch
    so a newly published snapshot applies to later transactions. No
    watermark: nothing is dropped for lateness."""
    return _per_batch(spark, silver, table, checkpoint, run, "high_value_alerts",
                      lambda batch: alerts.high_value_alerts(batch, customers()))


def start_watchlist_alerts_static(spark: SparkSession, silver: DataFrame, watchlist: Snapshot,
                                  customers: Snapshot, table: str, checkpoint: str,
                                  run: RunOptions = RunOptions()) -> StreamingQuery:
    """Watchlist alerts against snapshots of the watchlist and customers.

    No join state is kept; an entry added after a transaction was processed
    does not alert on it.
    """
    return _per_batch(spark, silver, table, checkpoint, run, "watchlist_alerts_static",
                      lambda batch: alerts.watchlist_alerts(batch, watchlist(), customers()))


def start_watchlist_alerts_joined(spark: SparkSession, silver: DataFrame, watchlist_silver_path: str,
                                  customers: DataFrame, table: str, checkpoint: str,
                                  lateness: str = "5 minutes", within: str | None = None,
                                  run: RunOptions = RunOptions()) -> StreamingQuery:
    """Stream-stream match of transactions and watchlist entries.

    Both sides carry a watermark of ``lateness`` on their event time. With
    ``within`` unset the join has no time condition, so the state of both
    sides is kept for good and either may arrive first. With ``within`` (for
    example "30 days") an entry matches only transactions from its effective
    time up to that long after it, and Spark drops state older than the
    bound. Rows behind a side's watermark are dropped by the join, so a
    back-dated entry only matches transactions that arrive after it. Output
    goes through the exactly-once file sink.
    """
    wl = (spark.readStream.schema(SILVER_WATCHLIST).parquet(watchlist_silver_path)
          .withWatermark("effective_from", lateness))
    txns = silver.withWatermark("transaction_timestamp", lateness)
    if within is None:
        matches = alerts.match_watchlist(txns, wl)
    else:
        side = alerts.watchlist_side(wl)
        bound = ((F.col("card_number") == F.col("entity_id"))
                 & (F.col("transaction_timestamp") >= F.col("watchlist_effective_from"))
                 & (F.col("transaction_timestamp") <= F.col("watchlist_effective_from") + F.expr(f"INTERVAL {within}")))
        matches = txns.join(side, bound, "inner")
    out = alerts.watchlist_alert_columns(matches, customers)
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).queryName("watchlist_alerts_joined"))
    return run.apply(writer).start(table)


def _seconds(spark: SparkSession, duration: str) -> int:
    return spark.range(1).select(F.unix_seconds(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {duration}"))).first()[0]


def _open_windows(spark: SparkSession, table: str, duration: str, partitions: int | None = None) -> SettledRows:
    return SettledRows(spark, waiting_folder(table), F.col("transaction_timestamp"), is_late(), LATENESS_SECONDS,
                       _seconds(spark, duration), partitions)


def _closed_windows(duration: str, slide: str | None) -> Callable[[Slice], DataFrame]:
    def build(piece: Slice) -> DataFrame:
        ends = F.unix_micros("window_end")
        windows = metrics.sum_by_window(piece.rows, "n", duration, slide)
        if piece.start is not None:
            windows = windows.filter(ends > piece.start)
        return windows if piece.end is None else windows.filter(ends <= piece.end)
    return build


def start_window_counts(spark: SparkSession, silver: DataFrame, table: str, checkpoint: str,
                        duration: str = "1 minute", slide: str | None = None,
                        run: RunOptions = RunOptions(), partitions: int | None = None) -> StreamingQuery:
    """Event-time counts, each window written once, when no on-time row of it can follow.

    Late rows and rows without a time are not counted; ``settled.totals`` has the number
    of late ones. What waits is one count per batch
    and ``slide`` (a divisor of ``duration``), not the rows.
    """
    if slide and _seconds(spark, duration) % _seconds(spark, slide):
        raise ValueError(f"{duration} is not a multiple of {slide}")

    def waiting(batch: DataFrame) -> DataFrame:
        return metrics.count_by_window(batch, slide or duration).select(
            F.col("window_start").alias("transaction_timestamp"), F.col("transaction_count").alias("n"))

    # A batch closes a few windows.
    needed = silver.select("kafka_topic", "kafka_partition", "kafka_timestamp", "transaction_timestamp")
    return start_settled(needed, _open_windows(spark, table, duration, partitions), table,
                         checkpoint, run, "counts_sliding" if slide else "counts_tumbling", waiting,
                         _closed_windows(duration, slide), files=1)


def close_windows(spark: SparkSession, table: str, duration: str = "1 minute", slide: str | None = None) -> None:
    """When input has ended: write the windows that are still open."""
    close_settled(_open_windows(spark, table, duration), table, _closed_windows(duration, slide), files=1)
