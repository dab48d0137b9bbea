"""Keyed change handling: current customers, customer versions, current watchlist.

Latest-image selection is a ``groupBy`` with ``max(struct(...))`` rather than
a ranking window: Spark combines it map-side, so only one candidate per key
and partition crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.schemas import CUSTOMER_COLUMNS, WATCHLIST_FIELDS

_BASE, _CHANGE = 0, 1


def _tagged_images(base: DataFrame, changes: DataFrame) -> DataFrame:
    return (base.select(*CUSTOMER_COLUMNS).withColumn("_source", F.lit(_BASE))
            .unionByName(changes.select(*CUSTOMER_COLUMNS).withColumn("_source", F.lit(_CHANGE)))
            .filter(F.col("customer_id").isNotNull()))


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """One current row per customer_id from a snapshot and full-image changes.

    The image with the latest update_timestamp wins (NULL is older than any
    time); on equal times a change beats a base row. Re-applying the same
    changes, or applying them in another order, gives the same result.
    """
    others = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]
    newest = F.max(F.struct(
        F.col("update_timestamp").isNotNull().alias("_has_ts"),
        F.col("update_timestamp").alias("_ts"),
        F.col("_source"),
        *[F.col(c) for c in others],
    )).alias("_img")
    return (_tagged_images(base, changes).groupBy("customer_id").agg(newest)
            .select("customer_id", *[F.col(f"_img.{c}").alias(c) for c in others]))


def customer_versions(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Every distinct version of each customer with its validity interval.

    One row per (customer_id, update_timestamp); a change beats a base row
    with the same pair. valid_to is the next version's valid_from, NULL for
    the current one.
    """
    others = [c for c in CUSTOMER_COLUMNS if c not in ("customer_id", "update_timestamp")]
    image = F.max(F.struct(F.col("_source"), *[F.col(c) for c in others])).alias("_img")
    versions = (_tagged_images(base, changes)
                .filter(F.col("update_timestamp").isNotNull())
                .groupBy("customer_id", "update_timestamp").agg(image)
                .select("customer_id", *[F.col(f"_img.{c}").alias(c) for c in others],
                        "update_timestamp"))
    by_customer = Window.partitionBy("customer_id").orderBy("update_timestamp")
    return (versions
            .withColumn("valid_from", F.col("update_timestamp"))
            .withColumn("valid_to", F.lead("update_timestamp").over(by_customer))
            .withColumn("is_current", F.col("valid_to").isNull())
            .select(*CUSTOMER_COLUMNS, "valid_from", "valid_to", "is_current"))


def current_watchlist(silver: DataFrame, landed: DataFrame) -> DataFrame:
    """One entry per watchlist_id: the one from the latest-landed file.

    ``landed`` supplies landed_at per file_path; on equal landed_at the
    larger path wins. Entries without an id are dropped.
    """
    landed_at = landed.select(F.col("file_path").alias("source_file_path"), "landed_at")
    others = [f for f in WATCHLIST_FIELDS if f != "watchlist_id"]
    latest = F.max(F.struct("landed_at", "source_file_path", *others)).alias("_e")
    return (silver.filter(F.col("watchlist_id").isNotNull())
            .join(landed_at, "source_file_path", "left")
            .groupBy("watchlist_id").agg(latest)
            .select("watchlist_id", *[F.col(f"_e.{f}").alias(f) for f in others],
                    F.col("_e.source_file_path").alias("source_file_path")))
