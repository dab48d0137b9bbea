"""The customer history table, kept by daily runs.

Every version of a customer is stored with its validity interval. A run fetches the
day's changes as the customer refresh does and works them into the stored versions;
a change that belongs between two stored versions also moves the interval of the one
before it.

Customers are spread over a fixed number of buckets. A run rewrites only the buckets
that its changes fall in, into fresh folders, and then logs for each bucket which
folder holds it. Readers follow the newest log row, so a run that stopped midway has
changed nothing and is simply repeated.

Layout below ``store``:

  fetched/run=<n>-<attempt>/             the changes that run n fetched
  versions/run=<n>-<attempt>/bucket=<b>/ the buckets that run n wrote
  runs/                                  one row per finished run
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType, TimestampType

from cardwatch.operators import changes
from cardwatch.plans.run_log import RunLog
from cardwatch.schemas import CUSTOMER_COLUMNS, CUSTOMER_SOURCE
from cardwatch.sources import database

BUCKETS = 64
VERSION = StructType([*CUSTOMER_SOURCE.fields, StructField("valid_from", TimestampType()),
                      StructField("valid_to", TimestampType()), StructField("is_current", BooleanType()),
                      StructField("bucket", IntegerType())])
RUN = "run long, day date, cursor timestamp, folders map<int,string>"


class CustomerHistory:
    """``buckets`` is fixed by the initial load; about a task's worth of versions each is a good size."""

    def __init__(self, spark: SparkSession, store: str, buckets: int = BUCKETS):
        self.spark, self.store, self.buckets = spark, store.rstrip("/"), buckets
        self.log = RunLog(spark, f"{self.store}/runs", RUN)

    def initial_load(self, source: DataFrame, first_day: dt.date) -> None:
        """Run 0: the versions in the full source table, before any change of ``first_day``."""
        if self.log.latest() is None:
            folder = self._write(0, changes.customer_versions(source, source.limit(0)))
            self.log.record(0, first_day - dt.timedelta(days=1), None, dict.fromkeys(range(self.buckets), folder))

    def run_day(self, changed_source: DataFrame, day: dt.date) -> None:
        """Add the day's changes. Skipped if ``day`` already ran."""
        last = self.log.latest()
        if last is None:
            raise RuntimeError("initial_load must run first")
        if last.day >= day:
            return
        run = last.run + 1
        path = f"{self.store}/fetched/run={run}-{uuid.uuid4().hex}"
        (database.changes_of_day(changed_source, last.cursor, day).dropna(subset=["customer_id", "update_timestamp"])
         .withColumn("bucket", self._bucket()).write.parquet(path))
        fetched = self.spark.read.parquet(path)
        newest, touched = fetched.agg(F.max("update_timestamp"), F.collect_set("bucket")).first()
        folders = dict(last.folders)
        if touched:
            stored = self._read({b: folders[b] for b in touched})
            folder = self._write(run, changes.customer_versions(stored.select(*CUSTOMER_COLUMNS), fetched))
            folders.update(dict.fromkeys(touched, folder))
        self.log.record(run, day, newest or last.cursor, folders)

    def versions(self) -> DataFrame:
        """All versions after the newest finished run."""
        last = self.log.latest()
        if last is None:
            raise RuntimeError("no run has finished")
        return self._read(last.folders)

    def _bucket(self):
        return F.pmod(F.xxhash64("customer_id"), F.lit(self.buckets)).cast("int")

    def _write(self, run: int, versions: DataFrame) -> str:
        folder = f"{self.store}/versions/run={run}-{uuid.uuid4().hex}"
        versions.withColumn("bucket", self._bucket()).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        return folder

    def _read(self, folders: dict[int, str]) -> DataFrame:
        """The versions of some buckets. A folder may have more buckets, whose rows are out of date."""
        return reduce(DataFrame.unionByName, (
            self.spark.read.schema(VERSION).parquet(folder).filter(F.col("bucket").isin([b for b in folders if folders[b] == folder]))
            for folder in sorted(set(folders.values())))).drop("bucket")
