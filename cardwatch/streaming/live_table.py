"""A table that a stream appends to while its small files are merged.

Each batch of the stream writes a folder of its own. :meth:`LiveTable.compact` copies
small folders into one larger folder and publishes a new version of the table: the
list of folders that hold its rows now. Nothing is moved or deleted, so whoever
reads an older version goes on undisturbed. Rows keep the number of their
batch, by which readers that follow the table find new rows wherever they are.

Layout below ``path``:

  data/       folders of rows, with their batch_id
  batches/    one row per finished batch: its folder and number of rows; a folder for each thousand
  listings/   the folders that hold the rows of one version
  versions/   one row per version: its listing and the last batch in it

Folders that no version newer than the oldest reader names can be expired by the
storage's own rules. One compaction may run at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from cardwatch.plans.run_log import RunLog
from cardwatch.streaming.common import RunOptions

FOLDER = "path string, rows long, first_batch long, last_batch long"
BATCH = "batch_id long, path string, rows long"
GROUP = 1000  # batches whose rows lie in one folder of the log


class LiveTable:
    """``file_rows`` is how many rows a merged file holds; ``order`` sorts rows within a merge."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, order: list[str], file_rows: int = 2_000_000):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.order, self.file_rows = ["batch_id", *order], file_rows
        self.stored = StructType([*schema.fields, StructField("batch_id", LongType())])
        self.versions = RunLog(spark, f"{self.path}/versions", "run long, path string, last_batch long")

    # -- writing --------------------------------------------------------------
    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch. A repeated batch changes nothing; one that stopped midway is written anew."""
        log = self._batches(batch_id // GROUP)
        if not log.runs().filter(F.col("batch_id") == batch_id).isEmpty():
            return
        folder, n = self._write(rows.select(*self.schema.fieldNames(), F.lit(batch_id).cast("long").alias("batch_id")))
        log.record(batch_id, folder, n)

    def _write(self, rows: DataFrame) -> tuple[str, int]:
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        return folder, self._read([folder]).count()

    def compact(self) -> None:
        """Merge the folders that are smaller than one full file, and publish the new version.

        Larger folders stay as they are, so a row is copied only while its folder is small.
        """
        folders = self.folders()
        small = [f for f in folders if f.rows < self.file_rows]
        if len(small) < 2:
            return
        total = sum(f.rows for f in small)
        files = -(-total // self.file_rows) or 1
        merged = self._read([f.path for f in small])
        merged = merged.repartitionByRange(files, *self.order) if files > 1 else merged.coalesce(1)
        folder, n = self._write(merged.sortWithinPartitions(*self.order))
        if n != total:
            raise RuntimeError(f"{n} rows were merged instead of {total}")
        kept = [tuple(f) for f in folders if f.rows >= self.file_rows]
        kept.append((folder, n, min(f.first_batch for f in small), max(f.last_batch for f in small)))
        latest = self.versions.latest()
        listing = f"{self.path}/listings/{uuid.uuid4().hex}"
        self.spark.createDataFrame(kept, FOLDER).coalesce(1).write.parquet(listing)
        self.versions.record(latest.run + 1 if latest else 0, listing, max(f.last_batch for f in folders))

    # -- reading --------------------------------------------------------------
    def read(self) -> DataFrame:
        """The table as it is now; later batches and compactions do not change the result."""
        return self._read([f.path for f in self.folders()]).drop("batch_id")

    def folders(self) -> list[Row]:
        """The folders of the newest version and of the batches since: few, however many batches there were."""
        latest = self.versions.latest()
        last = latest.last_batch if latest else -1
        found = self.spark.read.schema(FOLDER).parquet(latest.path).collect() if latest else []
        for group in count((last + 1) // GROUP):
            new = self._batches(group).runs().filter(F.col("batch_id") > last).selectExpr(
                "path", "rows", "batch_id AS first_batch", "batch_id AS last_batch").collect()
            if not new:
                return found
            found += new

    def follow(self, handle: Callable[[DataFrame, int], None], checkpoint: str, run: RunOptions = RunOptions(),
               name: str = "live_table_reader") -> StreamingQuery:
        """Call ``handle(rows, number)`` with the rows of new batches; every row comes in one call.

        After a restart the last call may be repeated, with the same rows and number.
        """
        def rows_of(news: DataFrame, number: int) -> None:
            first, last = news.agg(F.min("batch_id"), F.max("batch_id")).first()
            if first is not None:
                near = [f.path for f in self.folders() if f.first_batch <= last and f.last_batch >= first]
                rows = self._read(near).filter(F.col("batch_id").between(first, last))
                handle(rows.join(news.select("batch_id"), "batch_id", "left_semi").select(*self.schema.fieldNames()), number)

        source = self.spark.readStream.schema(BATCH).option("recursiveFileLookup", "true").parquet(f"{self.path}/batches")
        writer = source.writeStream.foreachBatch(rows_of).option("checkpointLocation", checkpoint).queryName(name)
        return run.apply(writer).start()

    def _batches(self, group: int) -> RunLog:
        return RunLog(self.spark, f"{self.path}/batches/{group}", BATCH)

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.stored)
        return self.spark.read.schema(self.stored).parquet(*folders)
