"""The customer source database, read over JDBC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_snapshot(spark: SparkSession, url: str, table: str,
                  properties: dict[str, str] | None = None, *,
                  partition_column: str | None = None, lower_bound=None,
                  upper_bound=None, num_partitions: int | None = None) -> DataFrame:
    """Full load of the source table, optionally split into parallel range reads."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()


def changes_since(source: DataFrame, since: dt.datetime | str,
                  cursor: str = "update_timestamp") -> DataFrame:
    """Rows changed at or after ``since``; the filter is pushed to the source.

    The cursor is inclusive, so the row exactly at ``since`` is fetched again
    by the next run; the merge absorbs that overlap. NULL cursors are skipped.
    """
    return source.filter(F.col(cursor) >= F.lit(since).cast("timestamp"))


def changes_of_day(source: DataFrame, since: dt.datetime | None, day: dt.date,
                   cursor: str = "update_timestamp") -> DataFrame:
    """What a daily run fetches: rows from ``since`` on and before the end of the UTC day.

    Without ``since`` there is no lower bound. Rows without a time are always
    fetched, as no cursor ever reaches them.
    """
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    timed = F.col(cursor) < F.lit(end)
    if since is not None:
        timed = timed & (F.col(cursor) >= F.lit(since))
    return source.filter(timed | F.col(cursor).isNull())


def next_cursor(changes: DataFrame, cursor: str = "update_timestamp") -> DataFrame:
    """One row holding the largest fetched cursor value."""
    return changes.agg(F.max(cursor).alias("cursor"))
