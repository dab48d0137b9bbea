"""Dropping producer retries from the live transaction stream.

A row is a retry when an earlier row (by broker time, partition, offset) carried
the same 16 payload fields at most ten minutes of broker time before. Rows are
decided once every partition of the topic has passed their broker time (see
:mod:`cardwatch.streaming.settled`), by the same operator as in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.operators.investigations import drop_retries_within
from cardwatch.schemas import SILVER_TRANSACTION_COLUMNS
from cardwatch.streaming.common import RunOptions
from cardwatch.streaming.settled import SettledRows, Slice, close_settled, start_settled, waiting_folder

RETRY_WINDOW_SECONDS = 600


def _undecided(spark: SparkSession, table: str, partitions: int | None = None) -> SettledRows:
    return SettledRows(spark, waiting_folder(table), F.col("kafka_timestamp"), F.lit(False), 0,
                       RETRY_WINDOW_SECONDS, partitions)


def _first_copies(piece: Slice) -> DataFrame:
    return drop_retries_within(piece.rows, RETRY_WINDOW_SECONDS).filter(piece.is_new(F.col("kafka_timestamp")))


def start_dedup(spark: SparkSession, silver: DataFrame, table: str, checkpoint: str,
                run: RunOptions = RunOptions(), partitions: int | None = None) -> StreamingQuery:
    """Write the silver rows that are not retries to ``table``, one partition per batch."""
    return start_settled(silver, _undecided(spark, table, partitions), table, checkpoint, run, "dedup_transactions",
                         lambda batch: batch.select(*SILVER_TRANSACTION_COLUMNS), _first_copies)


def close_dedup(spark: SparkSession, table: str) -> None:
    """When input has ended: decide the rows that still wait."""
    close_settled(_undecided(spark, table), table, _first_copies)
