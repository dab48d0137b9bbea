"""Recent rows of a live stream, handed on in slices of time that are complete.

A row is on time when the broker received it at most a fixed lateness after it
happened, and broker times never fall within a partition of the topic. So once
every partition has reached time P, no on-time row from before P minus the
lateness can still arrive: that part of time is settled. A row dated in the future
settles nothing, and a lagging partition holds everything back until it has caught up.

Rows wait in a table split by time. Each micro-batch adds those of its rows that a
later one will need, and gets back the slice of time that it settled, with as much of
the time before as its job looks back on. The batch operators then work on that slice, so a stream and a
batch job follow the same code, and a busy customer is spread over tasks alike.

Layout below ``path``:

  rows/slot=<s>/batch=<n>/   rows of batch n that happened in time slot s
  progress/batch=<n>/        one row: broker times reached, settled time, row totals

The progress row is written after the batch's output and marks it as done. A batch
that stopped midway is repeated with the same rows and replaces what it wrote.
Slots older than the settled time and the look-back are never read again and may be
removed by the storage's own expiry rules.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cardwatch.streaming.common import RunOptions, write_batch_partition

_MICROS = 1_000_000
SLOT = 600 * _MICROS
PROGRESS = ("batch long, reached map<string,long>, settled long, slots array<long>, "
            "rows long, late_rows long, missed_rows long")


@dataclass(frozen=True)
class Slice:
    """Rows due before ``end``, from the look-back before ``start`` on (microseconds; None: unbounded).

    The batch's rows without a time are among them.
    """

    rows: DataFrame
    start: int | None
    end: int | None
    progress: Row

    def is_new(self, due: Column) -> Column:
        """True for rows of the slice itself, false for the time before it."""
        return F.lit(True) if self.start is None else F.coalesce(F.unix_micros(due) >= self.start, F.lit(True))


def _newest(reader: DataFrameReader, path: str) -> Row | None:
    try:
        return reader.parquet(path).orderBy(F.desc("batch")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def waiting_folder(table: str) -> str:
    """Where the rows wait that a stream will write to ``table``."""
    return f"{table}_waiting"


def totals(spark: SparkSession, path: str) -> Row | None:
    """Progress after the newest finished batch. Its row counts cover all batches so far."""
    return _newest(spark.read.schema(PROGRESS), f"{path}/progress")


class SettledRows:
    """The waiting rows of one query.

    ``due`` is the time that rows are settled by; rows without one never wait.
    ``late`` says which rows came too late to count. ``partitions`` is the topic's number of partitions; while any
    of them has sent nothing, nothing is settled. Without it, those seen so far are
    waited for. With ``idle_seconds``, a partition that lies further behind the newest
    one is taken to be idle; rows that it sends later for settled times are left out
    and counted as missed.
    """

    def __init__(self, spark: SparkSession, path: str, due: Column, late: Column, lateness_seconds: int,
                 lookback_seconds: int, partitions: int | None = None, idle_seconds: int | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        self.due, self.late = due, F.coalesce(late, F.lit(False))
        self.lateness, self.lookback = lateness_seconds * _MICROS, lookback_seconds * _MICROS
        self.partitions, self.idle = partitions, idle_seconds
        self.last: Row | None = None  # progress of the batch before, once this run has finished one

    def progress(self, batch_id: int) -> Row | None:
        """What a finished batch left behind, or None if it has not finished."""
        if self.last is not None:
            return self.last if self.last.batch == batch_id else None
        return _newest(self.spark.read.schema(PROGRESS), f"{self.path}/progress/batch={batch_id}")

    def advance(self, batch_id: int, batch: DataFrame, waiting: Callable[[DataFrame], DataFrame],
                limit: int | None = None) -> Slice:
        """Add a micro-batch and return what it settled.

        ``waiting`` turns the batch's on-time rows into those to keep; they must have
        the columns that ``due`` reads. Nothing from ``limit`` on is settled yet.
        """
        last = self.progress(batch_id - 1)
        settled = last.settled if last else None
        at = F.unix_micros(self.due)
        missed = at < F.lit(settled) if settled is not None else F.lit(False)
        # One row per partition of the topic.
        stats = batch.groupBy("kafka_topic", "kafka_partition").agg(
            F.max(F.unix_micros("kafka_timestamp")).alias("reached"), F.count(F.lit(1)).alias("rows"),
            F.count_if(self.late).alias("late"), F.count_if(~self.late & missed).alias("missed"),
            F.count_if(~self.late & at.isNull()).alias("undated")).collect()
        reached = dict(last.reached) if last else {}
        for r in stats:
            name = f"{r.kafka_topic}/{r.kafka_partition}"
            reached[name] = max(r.reached, reached.get(name, r.reached))

        end = self._settled(reached)
        if end is not None and limit is not None:
            end = min(end, limit)
        if settled is not None:
            end = max(settled, end) if end is not None else settled

        # Rows that neither wait nor are looked back on later need not be stored.
        oldest = end - self.lookback if end is not None else None
        kept, written = waiting(batch.filter(~self.late & (at.isNull() | ~missed))), Observation()
        (kept.filter(at.isNotNull() if oldest is None else at >= oldest)
         .withColumn("slot", F.floor(at / SLOT)).withColumn("batch", F.lit(batch_id))
         .observe(written, F.collect_set("slot").alias("slots"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("slot", "batch").parquet(f"{self.path}/rows"))
        before = last.slots if last else []
        slots = sorted(s for s in {*before, *written.get["slots"]} if oldest is None or (s + 1) * SLOT > oldest)
        progress = Row(batch=batch_id, reached=reached, settled=end, slots=slots,
                       **{total: sum(r[name] for r in stats) + (last[total] if last else 0)
                          for total, name in (("rows", "rows"), ("late_rows", "late"), ("missed_rows", "missed"))})

        if end is not None:
            rows, stored = kept.filter(at.isNull() | (at < end)), self._stored(before, batch_id, settled, end, kept.schema)
            rows = rows if stored is None else rows.unionByName(stored)
        else:
            rows = kept.filter(at.isNull()) if any(r.undated for r in stats) else kept.limit(0)
        return Slice(rows, settled, end, progress)

    def _settled(self, reached: dict[str, int]) -> int | None:
        if not reached or len(reached) < (self.partitions or 0):
            return None
        newest = max(reached.values())
        waited = [t for t in reached.values() if self.idle is None or newest - t <= self.idle * _MICROS]
        return min(waited) - self.lateness

    def _stored(self, slots: list[int], batch_id: int, start: int | None, end: int | None,
                schema: StructType | None = None) -> DataFrame | None:
        """Rows of earlier batches due before ``end``, from the look-back before ``start`` on; None if no slot has any."""
        first = None if start is None else start - self.lookback
        read = [s for s in slots if (first is None or (s + 1) * SLOT > first) and (end is None or s * SLOT < end)]
        if not read:
            return None
        reader, at = self.spark.read.option("basePath", f"{self.path}/rows"), F.unix_micros(self.due)
        # A batch that stopped midway may have left rows that its repetition has not replaced yet.
        rows = ((reader.schema(schema) if schema else reader).parquet(*(f"{self.path}/rows/slot={s}" for s in read))
                .filter(F.col("batch") < batch_id).drop("slot", "batch"))
        rows = rows if first is None else rows.filter(at >= first)
        return rows if end is None else rows.filter(at < end)

    def commit(self, piece: Slice) -> None:
        """Mark a batch as done, once its output is written."""
        (self.spark.createDataFrame([piece.progress], PROGRESS).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/progress/batch={piece.progress.batch}"))
        self.last = piece.progress

    def rest(self) -> Slice | None:
        """All that is not settled yet, for when input has ended. Nothing is marked as done."""
        last = totals(self.spark, self.path)
        rows = self._stored(last.slots, last.batch + 1, last.settled, None) if last else None
        return None if rows is None else Slice(rows, last.settled, None, last)


def start_settled(source: DataFrame, state: SettledRows, table: str, checkpoint: str, run: RunOptions, name: str,
                  waiting: Callable[[DataFrame], DataFrame], build: Callable[[Slice], DataFrame],
                  limit: Callable[[], int | None] = lambda: None, files: int | None = None) -> StreamingQuery:
    """Write ``build`` of every settled slice to ``table``, one partition per batch.

    Each micro-batch is read several times, with all columns of ``source``: pass only those that the job needs.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        if state.progress(batch_id) is not None:
            return
        piece = state.advance(batch_id, batch, waiting, limit())
        write_batch_partition(build(piece), table, batch_id, files)
        state.commit(piece)

    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).queryName(name)
    return run.apply(writer).start()


def close_settled(state: SettledRows, table: str, build: Callable[[Slice], DataFrame], files: int | None = None) -> None:
    """When input has ended: write what is still waiting as one more batch.

    If input goes on after all, the next batch takes that batch's place and the rows
    are written again once they are settled.
    """
    piece = state.rest()
    if piece is not None:
        write_batch_partition(build(piece), table, piece.progress.batch + 1, files)
