"""Investigation outputs: repeated messages, late and unmatched transactions,
shared cards and linked customer groups."""

from __future__ import annotations

import uuid
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions.timecols import seconds_between
from cardwatch.schemas import PAYLOAD_FIELDS, SILVER_TRANSACTION_COLUMNS


def _payload() -> F.Column:
    """The 16 payload fields as one value; NULL fields compare equal."""
    return F.struct(*[F.col(f) for f in PAYLOAD_FIELDS])


def duplicate_transaction_ids(silver: DataFrame) -> DataFrame:
    """Transaction ids on more than one row: RETRY when every copy carries the
    same payload, REUSED when the payloads differ."""
    per_version = silver.groupBy("transaction_id", _payload().alias("_p")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("kafka_timestamp").alias("_first"),
        F.max("kafka_timestamp").alias("_last"))
    per_id = per_version.groupBy("transaction_id").agg(
        F.sum("_n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_broker_time"),
        F.max("_last").alias("last_broker_time"))
    return (per_id.filter(F.col("copies") > 1)
            .select("transaction_id", "copies", "versions",
                    F.when(F.col("versions") == 1, "RETRY").otherwise("REUSED").alias("kind"),
                    "first_broker_time", "last_broker_time"))


def deduplicate_transactions(silver: DataFrame) -> DataFrame:
    """One row per distinct payload: the copy first seen by the broker
    (smallest kafka_timestamp, then partition, then offset).

    ``max``/``min`` over a struct combine map-side, so only one candidate
    per payload and partition is shuffled.
    """
    rest = [c for c in SILVER_TRANSACTION_COLUMNS
            if c not in PAYLOAD_FIELDS and c not in ("kafka_timestamp", "kafka_partition", "kafka_offset")]
    first = F.min(F.struct("kafka_timestamp", "kafka_partition", "kafka_offset", *rest)).alias("_first")
    return (silver.groupBy(*PAYLOAD_FIELDS).agg(first)
            .select(*PAYLOAD_FIELDS, *[F.col(f"_first.{c}").alias(c) for c in
                                       ["kafka_timestamp", "kafka_partition", "kafka_offset", *rest]])
            .select(*SILVER_TRANSACTION_COLUMNS))


def late_transactions(silver: DataFrame, lateness_seconds: int = 300) -> DataFrame:
    """Rows that reached the broker more than ``lateness_seconds`` after they happened."""
    lateness = seconds_between(F.col("transaction_timestamp"), F.col("kafka_timestamp"))
    return (silver.filter(F.col("transaction_timestamp").isNotNull())
            .withColumn("lateness_seconds", lateness)
            .filter(F.col("lateness_seconds") > lateness_seconds)
            .select("kafka_topic", "kafka_partition", "kafka_offset", "transaction_id",
                    "customer_id", "transaction_timestamp", "kafka_timestamp", "lateness_seconds"))


def unknown_customer_transactions(silver: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver rows whose customer_id matches no customer (exact text)."""
    known = customers.select("customer_id")
    return (silver.join(known, "customer_id", "left_anti")
            .select("kafka_topic", "kafka_partition", "kafka_offset", "transaction_id",
                    "customer_id", "card_number", "amount", "currency", "transaction_timestamp"))


def unknown_merchant_transactions(silver: DataFrame, merchants: DataFrame) -> DataFrame:
    """Silver rows whose merchant_id matches no merchant (exact text)."""
    known = merchants.select("merchant_id")
    return (silver.join(known, "merchant_id", "left_anti")
            .select("kafka_topic", "kafka_partition", "kafka_offset", "transaction_id",
                    "merchant_id", "merchant_name", "transaction_timestamp"))


def shared_cards(silver: DataFrame, customers: DataFrame) -> DataFrame:
    """Cards used under two or more customer ids, with the ids and the holders
    the customer dimension names. Ids are de-duplicated before collecting,
    so each list holds one entry per distinct id."""
    pairs = silver.groupBy("card_number", "customer_id").agg(F.count(F.lit(1)).alias("_n"))
    per_card = (pairs.groupBy("card_number")
                .agg(F.count(F.lit(1)).alias("customer_count"),
                     F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
                     F.sum("_n").cast("bigint").alias("transactions"))
                .filter(F.col("customer_count") >= 2))
    holders = (customers.filter(F.col("card_number").isNotNull())
               .groupBy(F.col("card_number").alias("_card"))
               .agg(F.sort_array(F.collect_list("customer_id")).alias("holder_ids")))
    return (per_card.join(holders, F.col("card_number") == F.col("_card"), "left")
            .select("card_number", "customer_count", "customer_ids", "transactions",
                    F.coalesce("holder_ids", F.array().cast("array<string>")).alias("holder_ids")))


def linked_customer_groups(spark: SparkSession, silver: DataFrame, work_dir: str) -> DataFrame:
    """Connected groups of customer ids that share a card or a device.

    Each card or device links its customers to its smallest customer id (a
    star, linear in the number of distinct pairs, never all pairs). Groups
    are then found by iterated min-label propagation over those links; each
    round's labels are written to ``work_dir`` to cut the lineage, and the
    loop stops when no label changes. Each call writes below a fresh
    folder inside ``work_dir`` and never replaces existing files.
    """
    work_dir = f"{work_dir.rstrip('/')}/{uuid.uuid4().hex}"
    links = F.array(F.when(F.col("card_number").isNotNull(), F.concat(F.lit("C:"), F.col("card_number"))),
                    F.when(F.col("device_id").isNotNull(), F.concat(F.lit("D:"), F.col("device_id"))))
    entities = (silver.select(F.explode(links).alias("entity"), "customer_id")
                .filter(F.col("entity").isNotNull()).distinct())
    centre = entities.groupBy("entity").agg(F.min("customer_id").alias("hub"))
    star = (entities.join(centre, "entity").filter(F.col("customer_id") != F.col("hub"))
            .select(F.col("customer_id").alias("a"), F.col("hub").alias("b")))
    edges = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    edges_path = f"{work_dir}/edges"
    edges.write.mode("errorifexists").parquet(edges_path)
    edges = spark.read.parquet(edges_path)

    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
    labels = labels.select("node", F.least("node", "label").alias("label"))
    for i in count():
        path = f"{work_dir}/labels_{i}"
        labels.write.mode("errorifexists").parquet(path)
        labels = spark.read.parquet(path)
        # A node takes the smallest label among itself and its neighbours ...
        via_edges = (edges.join(labels.withColumnRenamed("node", "b").withColumnRenamed("label", "nb"), "b")
                     .groupBy(F.col("a").alias("node")).agg(F.min("nb").alias("nb")))
        step = (labels.join(via_edges, "node", "left")
                .select("node", F.least("label", F.coalesce("nb", "label")).alias("label")))
        # ... then jumps to its label's label, halving chain lengths.
        jumped = (step.join(step.select(F.col("node").alias("label"), F.col("label").alias("ll")), "label", "left")
                  .select("node", F.least("label", F.coalesce("ll", "label")).alias("label")))
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").filter(
            F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    final_path = f"{work_dir}/labels_final"
    labels.write.mode("errorifexists").parquet(final_path)
    labels = spark.read.parquet(final_path)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("customer_id"), F.col("label").alias("group_id"),
                    F.col("group_size").cast("bigint")))


def watchlist_match_coverage(watchlist: DataFrame, silver: DataFrame) -> DataFrame:
    """Per watchlist entry: matching transactions, customers, first and last match.

    Transactions are reduced to one row per card before the join (partial
    aggregation), so a heavily used card never makes a hot join key.
    """
    per_pair = (silver.groupBy("card_number", "customer_id")
                .agg(F.count(F.lit(1)).alias("_n"),
                     F.min("transaction_timestamp").alias("_first"),
                     F.max("transaction_timestamp").alias("_last")))
    per_card = per_pair.groupBy(F.col("card_number").alias("entity_id")).agg(
        F.sum("_n").alias("matched_transactions"),
        F.count("customer_id").alias("distinct_customers"),
        F.min("_first").alias("first_match"),
        F.max("_last").alias("last_match"))
    return (watchlist.join(per_card, "entity_id", "left")
            .select("watchlist_id", "watch_type", "entity_id", "status",
                    F.coalesce("matched_transactions", F.lit(0)).cast("bigint").alias("matched_transactions"),
                    F.coalesce("distinct_customers", F.lit(0)).cast("bigint").alias("distinct_customers"),
                    "first_match", "last_match"))


def drop_retries_within(silver: DataFrame, seconds: int = 600) -> DataFrame:
    """Drop rows whose payload an earlier row carried at most ``seconds`` of
    broker time before (rows ordered by kafka_timestamp, partition, offset).

    Only the immediately preceding copy matters, and it lies in the same
    ``seconds``-wide bucket of broker time or the one before. Each row is
    sent to its own bucket and, as context, to the next, so the window is
    keyed by (payload, bucket): even a message copied without end is spread
    over as many tasks as it has active buckets.
    """
    step = seconds * 1_000_000
    rows = (silver.withColumn("_copy", F.explode(F.array(F.lit(0), F.lit(1))))
            .withColumn("_bucket", F.floor(F.unix_micros("kafka_timestamp") / step) + F.col("_copy")))
    w = Window.partitionBy(*PAYLOAD_FIELDS, "_bucket").orderBy("kafka_timestamp", "kafka_partition", "kafka_offset")
    gap = F.unix_micros("kafka_timestamp") - F.unix_micros(F.lag("kafka_timestamp").over(w))
    return (rows.withColumn("_retry", F.coalesce(gap <= step, F.lit(False)))
            .filter((F.col("_copy") == 0) & ~F.col("_retry"))
            .select(*SILVER_TRANSACTION_COLUMNS))


def spend_outside_preferred_range(silver: DataFrame, customers: DataFrame) -> DataFrame:
    """Transactions of known customers whose amount falls outside the
    customer's preferred spending range (compared as doubles; NULL or NaN
    amounts and missing bounds never qualify). direction is BELOW or ABOVE.
    """
    side = customers.select(F.col("customer_id").alias("_c_id"), "preferred_spending_min",
                            "preferred_spending_max")
    amount = F.col("amount")
    low, high = F.col("preferred_spending_min").cast("double"), F.col("preferred_spending_max").cast("double")
    direction = (F.when(F.isnan(amount), F.lit(None))
                 .when(amount < low, F.lit("BELOW")).when(amount > high, F.lit("ABOVE")))
    return (silver.join(side, F.col("customer_id") == F.col("_c_id"), "inner")
            .withColumn("direction", direction)
            .filter(F.col("direction").isNotNull())
            .select("kafka_topic", "kafka_partition", "kafka_offset", "transaction_id", "customer_id",
                    "amount", "currency", "preferred_spending_min", "preferred_spending_max", "direction"))


def compromised_merchants(silver: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Merchants where cards were used before they were first listed on the watchlist.

    An entry lists the card that its entity_id equals, whatever its type and status.
    Transactions are reduced to one row per merchant and card before any card is
    counted, so retries change nothing.
    """
    listed = (watchlist.groupBy(F.col("entity_id").alias("card_number")).agg(F.min("effective_from").alias("listed_at"))
              .filter("listed_at IS NOT NULL"))
    early = F.col("transaction_timestamp") < F.col("listed_at")
    used = (silver.select("merchant_id", "card_number", "transaction_timestamp").join(listed, "card_number")
            .filter(early).groupBy("merchant_id", "card_number")
            .agg(F.min("transaction_timestamp").alias("first"), F.max("transaction_timestamp").alias("last")))
    exposed = used.groupBy("merchant_id").agg(F.count("*").alias("exposed_cards"), F.min("first").alias("first_exposure"),
                                              F.max("last").alias("last_exposure"))
    cards = silver.select("merchant_id", "card_number").distinct().groupBy("merchant_id").agg(F.count("card_number").alias("cards"))
    return exposed.join(cards, "merchant_id").select(
        "merchant_id", "exposed_cards", "cards", (F.col("exposed_cards") / F.col("cards")).alias("exposed_share"),
        "first_exposure", "last_exposure")
