"""The refined tables every job builds on.

By default they are derived lazily from the raw inputs inside each job's
plan, so a job needs nothing but the folder of raw tables. When the session
points at a warehouse refined from that folder (see
:mod:`cardwatch.plans.refined`), the stored tables are read instead.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import changes, refine
from cardwatch.session import use_utc
from cardwatch.sources.tables import RawTables


# Session setting naming a warehouse of refined tables (see cardwatch.plans.refined).
REFINED_CONF = "spark.cardwatch.refined"


def raw_files(spark: SparkSession, raw_root: str) -> list[str]:
    """All files of the raw tables that refined tables are made from."""
    raw = RawTables(spark, raw_root)
    tables = (raw.txn_messages, raw.cardholders, raw.cardholder_updates, raw.watchlist_landed)
    return sorted(file for table in tables for file in table().inputFiles())


def refined_for(spark: SparkSession, raw_root: str) -> str | None:
    """The configured warehouse, if it was refined from ``raw_root`` as it is now."""
    warehouse = spark.conf.get(REFINED_CONF, None)
    if not warehouse:
        return None
    made = spark.read.parquet(f"{warehouse}/_manifest").first()
    same = made.raw_root == raw_root.rstrip("/") and made.files == raw_files(spark, raw_root)
    return warehouse if same else None


class Inputs:
    """Raw tables of one folder plus the refined tables derived from them."""

    def __init__(self, spark: SparkSession, root: str, now: Column | None = None,
                 use_stored: bool = True):
        use_utc(spark)
        self.spark = spark
        self.raw = RawTables(spark, root)
        self.now = now
        self.stored = refined_for(spark, root) if use_stored and now is None else None

    def _stored(self, name: str) -> DataFrame | None:
        return self.spark.read.parquet(f"{self.stored}/{name}") if self.stored else None

    # transactions -------------------------------------------------------
    @cached_property
    def transactions_bronze(self) -> DataFrame:
        stored = self._stored("transactions_bronze")
        if stored is not None:
            return stored
        return refine.land_messages(self.raw.txn_messages(), self.now)

    @cached_property
    def transactions_parsed(self) -> DataFrame:
        """Every message parsed, before the silver expectations drop any."""
        return refine.parse_transactions(self.transactions_bronze, self.now)

    @cached_property
    def transactions_silver(self) -> DataFrame:
        stored = self._stored("transactions_silver")
        if stored is not None:
            return stored
        return refine.silver_transactions(self.transactions_bronze, self.now)

    # customers ----------------------------------------------------------
    @cached_property
    def customers_current(self) -> DataFrame:
        stored = self._stored("customers_current")
        if stored is not None:
            return stored
        return changes.apply_changes(self.raw.cardholders(), self.raw.cardholder_updates())

    @cached_property
    def customers_silver(self) -> DataFrame:
        stored = self._stored("customers_silver")
        if stored is not None:
            return stored
        return refine.clean_customers(self.customers_current, self.now)

    @cached_property
    def customer_versions(self) -> DataFrame:
        stored = self._stored("customer_versions")
        if stored is not None:
            return stored
        return changes.customer_versions(self.raw.cardholders(), self.raw.cardholder_updates())

    @cached_property
    def merchants(self) -> DataFrame:
        return self.raw.merchants()

    # watchlist ----------------------------------------------------------
    @cached_property
    def watchlist_bronze(self) -> DataFrame:
        stored = self._stored("watchlist_bronze")
        if stored is not None:
            return stored
        return refine.land_watchlist(self.raw.watchlist_landed(), self.now)

    @cached_property
    def watchlist_silver(self) -> DataFrame:
        stored = self._stored("watchlist_silver")
        if stored is not None:
            return stored
        return refine.clean_watchlist(self.watchlist_bronze, self.now)

    @cached_property
    def watchlist_current(self) -> DataFrame:
        stored = self._stored("watchlist_current")
        if stored is not None:
            return stored
        return changes.current_watchlist(self.watchlist_silver, self.raw.watchlist_landed())
