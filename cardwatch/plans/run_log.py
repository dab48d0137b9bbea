"""The finished runs of a job, one row each. Appending the row publishes the run's work."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


class RunLog:
    """``ddl`` starts with ``run long``, the number of the run, where :meth:`latest` is used."""

    def __init__(self, spark: SparkSession, path: str, ddl: str):
        self.spark, self.path, self.ddl = spark, path, ddl

    def runs(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.ddl).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.ddl)

    def latest(self) -> Row | None:
        return self.runs().orderBy(F.desc("run")).first()

    def record(self, *values) -> None:
        self.spark.createDataFrame([values], self.ddl).coalesce(1).write.mode("append").parquet(self.path)
