"""Bringing the watchlist up to date: export what has not landed, land it, ingest it.

The high-water mark of the landed files says where the export resumes. It rises with
the first file that lands, so an export that stopped midway could no longer find the
entries it still owed. The entries are therefore written down before any of them
lands, and the next run first lands the rest of an unfinished plan.

Layout below ``store``:

  planned/run=<n>-<attempt>/   the records that run n lands
  plans/, landed/              one row per run once its records are planned, and once they have landed
  landing/                     the landed files, one JSON record each
  bronze/, silver/             watchlist tables of all files
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import changes, refine, watchlist_export
from cardwatch.plans.run_log import RunLog
from cardwatch.schemas import BRONZE_WATCHLIST, LANDED_FILE, SILVER_WATCHLIST
from cardwatch.sources.landing import read_landed_files, write_records


class WatchlistCatchUp:
    """``earlier`` holds the files that landed before this store existed (file_path, landed_at, body)."""

    def __init__(self, spark: SparkSession, store: str, earlier: DataFrame):
        self.spark, self.store, self.earlier = spark, store.rstrip("/"), earlier
        self.plans = RunLog(spark, f"{self.store}/plans", "run long, path string")
        self.landed = RunLog(spark, f"{self.store}/landed", "run long")

    def files(self) -> DataFrame:
        """All landed files, old and new."""
        return self.earlier.select(*LANDED_FILE.fieldNames()).unionByName(self._new_files())

    def _new_files(self) -> DataFrame:
        try:
            return read_landed_files(self.spark, f"{self.store}/landing")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LANDED_FILE)

    def run(self, source: DataFrame) -> DataFrame:
        """Land and ingest what is missing; returns the watchlist (:meth:`watchlist`)."""
        planned = self.plan(source)
        self.land(planned)
        self.ingest()
        return self.watchlist(planned)

    def plan(self, source: DataFrame) -> DataFrame:
        """The records to land: those left by an unfinished run, else all beyond the high-water mark."""
        plan, landed = self.plans.latest(), self.landed.latest()
        if plan is None or (landed is not None and landed.run == plan.run):
            run = plan.run + 1 if plan else 0
            path = f"{self.store}/planned/run={run}-{uuid.uuid4().hex}"
            watchlist_export.resume_export(source, self.files()).write.parquet(path)
            self.plans.record(run, path)
            plan = self.plans.latest()
        return self.spark.read.parquet(plan.path)

    def land(self, planned: DataFrame) -> None:
        """Write each planned record that has not landed yet as a file of its own."""
        done = self._new_files().select(F.regexp_replace("body", r"\n$", "").alias("record"))
        write_records(planned.join(done, "record", "left_anti"), f"{self.store}/landing")
        self.landed.record(self.plans.latest().run)

    def ingest(self) -> None:
        """Append the files that are not in bronze yet to it, then bronze rows not in silver yet to silver."""
        bronze, silver = self._table("bronze", BRONZE_WATCHLIST), self._table("silver", SILVER_WATCHLIST)
        new = self.files().join(bronze.select(F.col("source_file_path").alias("file_path")), "file_path", "left_anti")
        refine.land_watchlist(new).write.mode("append").parquet(f"{self.store}/bronze")
        new = self._table("bronze", BRONZE_WATCHLIST).join(silver.select("source_file_path"), "source_file_path", "left_anti")
        refine.clean_watchlist(new).write.mode("append").parquet(f"{self.store}/silver")

    def _table(self, name: str, schema) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.store}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def watchlist(self, planned: DataFrame) -> DataFrame:
        """One row per entry, from its latest file; ``newly_landed`` marks the planned ones."""
        current = changes.current_watchlist(self._table("silver", SILVER_WATCHLIST), self.files())
        new = planned.select("watchlist_id").distinct().withColumn("newly_landed", F.lit(True))
        return (current.drop("source_file_path").join(new, "watchlist_id", "left")
                .withColumn("newly_landed", F.coalesce("newly_landed", F.lit(False))))
