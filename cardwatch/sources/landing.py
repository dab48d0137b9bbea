"""Landed files: one-record JSON files in a landing folder, and exports to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_landed_files(spark: SparkSession, path: str, *, stream: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Each file in ``path`` as one row: file_path, landed_at, body.

    The whole file is one value, so a record is never split across rows and
    an empty file gives an empty body. ``landed_at`` is the file's
    modification time.
    """
    if stream:
        reader = spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        raw = reader.text(path, wholetext=True)
    else:
        raw = spark.read.text(path, wholetext=True)
    return raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def write_records(records: DataFrame, path: str, column: str = "record") -> None:
    """Append one-line JSON records (text) into the landing folder, each as a file of its own."""
    (records.select(F.col(column).alias("value")).write.mode("append")
     .option("maxRecordsPerFile", 1).text(path))
