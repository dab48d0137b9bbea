"""Refine once, query many times.

``refine_all`` parses and cleans the raw tables of one folder a single time
and stores the refined tables (bronze and silver transactions and watchlist,
current customers, silver customers, customer versions, current watchlist)
as Parquet under a warehouse folder, with a manifest naming the raw folder
and its files. Once these change, jobs go back to the raw tables.
After ``use_refined(spark, warehouse)``, every job that is given that raw
folder reads the stored tables instead of re-parsing raw messages, so
column pruning and predicate pushdown reach columnar files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from cardwatch.plans.inputs import REFINED_CONF, Inputs, raw_files

__all__ = ["REFINED_CONF", "REFINED_TABLES", "refine_all", "use_refined"]

REFINED_TABLES = (
    "transactions_bronze", "transactions_silver", "customers_current", "customers_silver",
    "customer_versions", "watchlist_bronze", "watchlist_silver", "watchlist_current",
)


def refine_all(spark: SparkSession, raw_root: str, warehouse: str) -> None:
    """Store the refined tables of ``raw_root`` under ``warehouse``.

    Each table is written once (a table that already exists is an error),
    and the manifest is written last, so a warehouse without a manifest is
    never used.
    """
    inputs = Inputs(spark, raw_root, use_stored=False)
    files = raw_files(spark, raw_root)
    for name in REFINED_TABLES:
        getattr(inputs, name).write.mode("errorifexists").parquet(f"{warehouse}/{name}")
    (spark.createDataFrame([(raw_root.rstrip("/"), files)], "raw_root string, files array<string>").coalesce(1)
     .write.mode("errorifexists").parquet(f"{warehouse}/_manifest"))


def use_refined(spark: SparkSession, warehouse: str | None) -> None:
    """Point jobs at a refined warehouse (None to derive from raw again)."""
    if warehouse:
        spark.conf.set(REFINED_CONF, warehouse)
    else:
        spark.conf.unset(REFINED_CONF)
