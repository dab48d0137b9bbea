"""Raw input tables stored as one Parquet file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "txn_messages", "cardholders", "cardholder_updates", "merchants",
    "watchlist_source", "watchlist_landed",
)


class RawTables:
    """The raw inputs of the monitoring system, read from one folder.

    ``txn_messages``: broker messages; ``cardholders``: the customer table as
    loaded from the source database; ``cardholder_updates``: daily change
    fetches; ``merchants``: the merchant list; ``watchlist_source``: the
    watchlist export; ``watchlist_landed``: landed one-record JSON files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def txn_messages(self) -> DataFrame:
        return self.read("txn_messages")

    def cardholders(self) -> DataFrame:
        return self.read("cardholders")

    def cardholder_updates(self) -> DataFrame:
        return self.read("cardholder_updates")

    def merchants(self) -> DataFrame:
        return self.read("merchants")

    def watchlist_source(self) -> DataFrame:
        return self.read("watchlist_source")

    def watchlist_landed(self) -> DataFrame:
        return self.read("watchlist_landed")
