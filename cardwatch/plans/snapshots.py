"""Tables that are replaced as a whole, without deleting anything.

Each publish writes the new content to a fresh folder and then appends a
row to the table's manifest; readers take the newest manifest row. A
publish that stops midway leaves no manifest row and is never read, and
running the same load twice gives the same rows, not twice as many.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SnapshotTable:
    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store.rstrip("/")

    def publish(self, df: DataFrame) -> str:
        """Write ``df`` as the table's new content; returns its folder."""
        now = dt.datetime.now(dt.timezone.utc)
        path = f"{self.store}/load={now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        (self.spark.createDataFrame([(path, now)], "path string, published_at timestamp").coalesce(1)
         .write.mode("append").parquet(f"{self.store}/_manifest"))
        return path

    def read(self) -> DataFrame:
        """The newest published content."""
        manifest = self.spark.read.parquet(f"{self.store}/_manifest")
        latest = manifest.orderBy(F.col("published_at").desc(), F.col("path").desc()).first()
        return self.spark.read.parquet(latest.path)
