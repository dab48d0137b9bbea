"""Stored intermediate tables and corpus folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwatch.session import new_run_folder


def corpus(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """A whole table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table into the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs its running tasks, not the
    work before them.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: Column, folds: int) -> Column:
    """A document's fold: crc32 of its id written as text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def with_fields(df: DataFrame, ddl: str) -> StructType:
    """The table's schema and further fields after it."""
    return StructType([*df.schema.fields, *StructType.fromDDL(ddl).fields])
