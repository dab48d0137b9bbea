"""Shared streaming helpers: triggers, idempotent batch sinks, lateness."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Lateness rule of the live jobs: a row is late when the broker received it
# more than this long after it happened.
LATENESS = "5 minutes"
LATENESS_SECONDS = 300


def is_late(lateness_seconds: int = LATENESS_SECONDS) -> Column:
    """True when kafka_timestamp is more than the lateness after event time."""
    return ((F.unix_micros("kafka_timestamp") - F.unix_micros("transaction_timestamp"))
            > lateness_seconds * 1_000_000)


def on_time(df: DataFrame, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Rows with an event time that are not late."""
    return df.filter(F.col("transaction_timestamp").isNotNull() & ~is_late(lateness_seconds))


@dataclass
class RunOptions:
    """How a query is triggered: drain what is available and stop, or run
    every ``interval`` until stopped."""

    available_now: bool = True
    interval: str = "30 seconds"

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


class BatchLedger:
    """Which batch ids a foreachBatch sink has finished, kept beside its table.

    A finished batch is skipped when Spark replays it after a restart, so a
    downstream reader never sees its rows twice. Each finished batch leaves
    one small marker folder, so checking a batch reads one folder however
    long the stream has run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _marker(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def done(self, batch_id: int) -> bool:
        try:
            self.spark.read.parquet(self._marker(batch_id))
            return True
        except AnalysisException:  # no marker: the batch has not finished
            return False

    def finished(self) -> DataFrame:
        """The finished batches' ids as a stream; each comes once."""
        return self.spark.readStream.schema("batch_id long, batch long").parquet(self.path).select("batch_id")

    def record(self, batch_id: int) -> None:
        (self.spark.createDataFrame([(batch_id,)], "batch_id long").coalesce(1)
         .write.mode("append").parquet(self._marker(batch_id)))


def ledger_of(spark: SparkSession, table: str) -> BatchLedger:
    """The ledger beside a table that is written batch by batch."""
    return BatchLedger(spark, f"{table}_ledger")


def write_batch_partition(df: DataFrame, table: str, batch_id: int, files: int | None = None) -> None:
    """Replace the table's partition for ``batch_id`` with ``df``.

    An empty batch leaves an empty file, which carries the table's columns, and
    replaces what an earlier attempt at the batch wrote.
    ``files`` sets the number of files written, for outputs known to be small,
    such as the windows one batch closes. The work before stays parallel.
    """
    if files:
        df = df.repartition(files)
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def observed(query: StreamingQuery, name: str, field: str) -> int:
    """Sum of an observed metric over the query's recent progress reports."""
    total = 0
    for progress in query.recentProgress:
        metrics = (progress.observedMetrics or {}).get(name)
        if metrics is not None:
            total += int(metrics[field] or 0)
    return total


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as behind the watermark,
    summed over its recent progress reports."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.stateOperators or []:
            total += int(op.numRowsDroppedByWatermark or 0)
    return total
