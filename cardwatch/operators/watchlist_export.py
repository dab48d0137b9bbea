"""Resuming the watchlist export where landing stopped.

The exporter writes source entries as one-record JSON files. Ids are ``WL``
plus digits and increase with time, so the largest id number already landed
(the high-water mark) tells it where to resume. Gaps below the mark are not
refilled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.refine import JSON_OPTIONS
from cardwatch.schemas import WATCHLIST_FIELDS, WATCHLIST_RECORD

_ID_PATTERN = r"\AWL[0-9]+\z"


def id_number(watchlist_id: Column) -> Column:
    """The number of a 'WL' + digits id, else NULL."""
    return F.when(watchlist_id.rlike(_ID_PATTERN),
                  F.substring(watchlist_id, 3, 1 << 20).try_cast("bigint"))


def high_water_mark(landed: DataFrame) -> DataFrame:
    """One row: the largest landed id number above zero and its id text.

    Bodies that are not JSON objects and ids of another form are skipped;
    when several id texts share the number, the smallest text is reported.
    """
    ids = (landed.filter(F.from_json(F.col("body"), "map<string,string>", JSON_OPTIONS).isNotNull())
           .select(F.from_json(F.col("body"), WATCHLIST_RECORD)["watchlist_id"].alias("watchlist_id"))
           .withColumn("n", id_number(F.col("watchlist_id")))
           .filter(F.col("n") > 0))
    per_number = ids.groupBy("n").agg(F.min("watchlist_id").alias("wid"))
    # Largest number first; the id text was already reduced to the smallest.
    top = per_number.agg(F.max(F.struct("n", "wid")).alias("m"))
    return top.select(F.col("m.n").alias("high_water_mark"),
                      F.col("m.wid").alias("latest_watchlist_id"))


def resume_export(source: DataFrame, landed: DataFrame) -> DataFrame:
    """Source entries beyond the landed high-water mark as one-line JSON.

    Every value is written as a JSON string, NULL as null. With no mark,
    every source row is exported. The mark is a scalar subquery, computed
    once and compared on every row.
    """
    mark = high_water_mark(landed).select("high_water_mark").scalar()
    n = id_number(F.col("watchlist_id"))
    beyond = F.when(mark.isNull(), F.lit(True)).otherwise(F.coalesce(n > mark, F.lit(False)))
    record = F.to_json(F.struct(*[F.col(f).cast("string").alias(f) for f in WATCHLIST_FIELDS]),
                       {"ignoreNullFields": "false"})
    return source.filter(beyond).select("watchlist_id", record.alias("record"))
