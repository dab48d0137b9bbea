"""The daily customer job: fetch changes since the stored cursor, merge them
into the current dimension, publish a complete silver snapshot.

Layout below ``store`` (a shared folder):

  fetched/run=<n>-<attempt>/   the change rows run n fetched
  current/run=<n>-<attempt>/   full current images after run n (merge input of run n+1)
  silver/run=<n>-<attempt>/    the silver snapshot published by run n
  manifest/                    one small file per finished run: run, day, cursor, paths

Every attempt writes fresh folders and appends its manifest row last.
Readers take the newest run in the manifest, so they only ever see complete
snapshots. An attempt that stopped midway left no manifest row and is never
read; repeating the run writes a new attempt. A run already in the manifest
is skipped, so repeating a day changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, LongType, StringType, StructField, StructType, TimestampType,
)

from cardwatch.operators import changes, refine
from cardwatch.sources import database

MANIFEST = StructType([
    StructField("run", LongType()),
    StructField("day", DateType()),
    StructField("cursor", TimestampType()),
    StructField("current_path", StringType()),
    StructField("silver_path", StringType()),
    StructField("published_at", TimestampType()),
    # Open dates in the published snapshot that did not parse (kept as NULL).
    StructField("unparsed_open_dates", LongType()),
])


class CustomerDimension:
    """The current customer dimension kept under ``store``."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store.rstrip("/")

    # -- manifest ----------------------------------------------------------
    def manifest(self) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST).parquet(f"{self.store}/manifest")
        except Exception:  # no run finished yet
            return self.spark.createDataFrame([], MANIFEST)

    def latest(self):
        """The newest finished run's manifest row, or None."""
        rows = self.manifest().orderBy(F.col("run").desc()).limit(1).collect()
        return rows[0] if rows else None

    def _record(self, run: int, day: dt.date, cursor, current_path: str, silver_path: str,
                unparsed: int) -> None:
        row = [(run, day, cursor, current_path, silver_path, dt.datetime.now(dt.timezone.utc), unparsed)]
        self.spark.createDataFrame(row, MANIFEST).coalesce(1).write.mode("append").parquet(
            f"{self.store}/manifest")

    # -- runs --------------------------------------------------------------
    def initial_load(self, source: DataFrame, first_day: dt.date) -> None:
        """Run 0: the full source table, before any change of ``first_day``.

        It counts for the day before and stores no cursor, so the next run fetches
        all changes so far.
        """
        if self.latest() is None:
            self._publish(0, first_day - dt.timedelta(days=1), changes.apply_changes(source, source.limit(0)), None)

    def run_day(self, changed_source: DataFrame, day: dt.date) -> None:
        """Fetch the day's changes (:func:`database.changes_of_day`), merge them, publish.
        Skipped if ``day`` already ran."""
        last = self.latest()
        if last is None:
            raise RuntimeError("initial_load must run first")
        if last.day >= day:
            return
        fetched_path = f"{self.store}/fetched/run={last.run + 1}-{uuid.uuid4().hex}"
        database.changes_of_day(changed_source, last.cursor, day).write.mode("errorifexists").parquet(fetched_path)
        fetched = self.spark.read.schema(changed_source.schema).parquet(fetched_path)
        rows, newest = fetched.agg(F.count(F.lit(1)), F.max("update_timestamp")).first()
        if not rows:
            # Nothing changed: the current snapshot stays published for this day.
            self._record(last.run + 1, day, last.cursor, last.current_path, last.silver_path,
                         last.unparsed_open_dates)
            return
        current = self.spark.read.parquet(last.current_path)
        self._publish(last.run + 1, day, changes.apply_changes(current, fetched), newest or last.cursor)

    def _publish(self, run: int, day: dt.date, current: DataFrame, cursor) -> None:
        attempt = uuid.uuid4().hex
        current_path = f"{self.store}/current/run={run}-{attempt}"
        silver_path = f"{self.store}/silver/run={run}-{attempt}"
        current.write.mode("errorifexists").parquet(current_path)
        opened, seen = F.col("account_open_date"), Observation()
        stored = self.spark.read.parquet(current_path).observe(
            seen, F.count_if(opened.isNotNull() & refine.parse_open_date(opened).isNull()).alias("unparsed"))
        (refine.clean_customers(stored)
         .write.mode("errorifexists").parquet(silver_path))
        self._record(run, day, cursor, current_path, silver_path, seen.get["unparsed"])

    def silver(self) -> DataFrame:
        """The newest complete silver snapshot."""
        last = self.latest()
        if last is None:
            raise RuntimeError("no snapshot has been published")
        return self.spark.read.parquet(last.silver_path)


def refresh_days(updates: DataFrame, first_day: dt.date) -> list[dt.date]:
    """The UTC days from ``first_day`` through that of the latest change; one at least."""
    latest = updates.agg(F.max("update_timestamp")).first()[0]
    last = latest.astimezone(dt.timezone.utc).date() if latest is not None else first_day
    return [first_day + dt.timedelta(days=n) for n in range(max((last - first_day).days, 0) + 1)]


def refresh_through(spark: SparkSession, store: str, base: DataFrame, changed_source: DataFrame,
                    first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Initial load, then one run for each UTC day, the first one always; returns the last snapshot."""
    dim = CustomerDimension(spark, store)
    dim.initial_load(base, first_day)
    day = first_day
    while day <= max(first_day, last_day):
        dim.run_day(changed_source, day)
        day += dt.timedelta(days=1)
    return dim.silver()
