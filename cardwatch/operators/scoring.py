"""Weighted fraud rules over each transaction and its customer's history.

The rules are Column expressions evaluated in one projection, so scoring
stays inside whole-stage codegen. Customer and merchant facts come from
equi-joins that Spark plans by measured size; the history columns come
from :mod:`cardwatch.operators.history`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.timecols import seconds_between, utc_date
from cardwatch.operators.history import with_history

SCORE_CAP = 100
HIGH_VALUE_AMOUNT = 100000
TRAVEL_FROM, TRAVEL_TO, TRAVEL_MINUTES = "Delhi", "London", 20
CARD_TESTING_MIN, CARD_TESTING_MAX = 5, 20


@dataclass(frozen=True)
class Rule:
    name: str
    weight: int
    condition: Column

    def fires(self) -> Column:
        """The rule's condition with NULL meaning 'does not fire'."""
        return F.coalesce(self.condition, F.lit(False))


def _amount_known() -> Column:
    return F.col("amount").isNotNull() & ~F.isnan(F.col("amount"))


def default_rules() -> list[Rule]:
    """The eight rules in evaluation order, with their weights.

    Weights: high value 40, impossible travel 50, new device 20, high-risk
    merchant 25, blacklisted merchant 60, international 25, velocity 45,
    card testing 30.
    """
    amount = F.col("amount")
    return [
        Rule("HIGH_VALUE_TRANSACTION", 40, _amount_known() & (amount > HIGH_VALUE_AMOUNT)),
        Rule("IMPOSSIBLE_TRAVEL", 50, (F.col("prev_city") == TRAVEL_FROM) & (F.col("city") == TRAVEL_TO)
             & (F.col("gap_minutes") <= TRAVEL_MINUTES)),
        Rule("NEW_DEVICE", 20, F.col("customer_found")
             & ~F.col("device_id").eqNullSafe(F.col("trusted_device_id"))),
        Rule("HIGH_RISK_MERCHANT", 25, F.col("merchant_risk") == "HIGH"),
        Rule("BLACKLISTED_MERCHANT", 60, F.col("is_blacklisted") == F.lit(True)),
        Rule("INTERNATIONAL_TRANSACTION", 25, F.col("is_international") == F.lit(True)),
        Rule("VELOCITY_FRAUD", 45, F.col("velocity_burst")),
        Rule("CARD_TESTING", 30, _amount_known() & (amount >= CARD_TESTING_MIN)
             & (amount <= CARD_TESTING_MAX) & F.col("card_testing_burst")),
    ]


CONTEXT_COLUMNS = ["customer_found", "trusted_device_id", "preferred_country",
                   "merchant_found", "merchant_risk", "is_blacklisted", "derived_international"]


def with_context(txns: DataFrame, customers: DataFrame, merchants: DataFrame,
                 also_on: Sequence[str] = ()) -> DataFrame:
    """Attach the customer and merchant facts the rules need.

    Customers are found by customer_id and any further columns ``also_on``.

    customer_found / merchant_found tell a matched dimension row from an
    unknown key; derived_international compares the transaction's country
    with the customer's preferred country (NULL if either is NULL).
    """
    keys = {"customer_id": "_c_id", **{c: f"_c_{c}" for c in also_on}}
    cust = customers.select(*(F.col(c).alias(name) for c, name in keys.items()),
                            F.col("trusted_device_id"), F.col("preferred_country"))
    merch = merchants.select(F.col("merchant_id").alias("_m_id"),
                             F.col("merchant_risk"), F.col("is_blacklisted"))
    return (txns.join(cust, [F.col(c) == F.col(name) for c, name in keys.items()], "left")
            .join(merch, F.col("merchant_id") == F.col("_m_id"), "left")
            .withColumn("customer_found", F.col("_c_id").isNotNull())
            .withColumn("merchant_found", F.col("_m_id").isNotNull())
            .withColumn("derived_international", F.col("country") != F.col("preferred_country"))
            .drop(*keys.values(), "_m_id"))


def scoring_context(silver: DataFrame, customers: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per silver row: the facts the rules need, keyed by broker coordinates."""
    base = silver.select("kafka_topic", "kafka_partition", "kafka_offset", "transaction_id",
                         "customer_id", "merchant_id", "device_id", "country", "is_international")
    return with_context(base, customers, merchants).select(
        "kafka_topic", "kafka_partition", "kafka_offset", "transaction_id", "customer_id",
        "merchant_id", "device_id", "country", "is_international", "customer_found",
        "trusted_device_id", "preferred_country", "merchant_found", "merchant_risk",
        "is_blacklisted", "derived_international")


def international_flag_check(context: DataFrame) -> DataFrame:
    """Rows whose sent international flag differs from the derived one
    (NULL counts as its own value; both NULL is agreement)."""
    return (context.filter(~F.col("is_international").eqNullSafe(F.col("derived_international")))
            .select("kafka_topic", "kafka_partition", "kafka_offset", "transaction_id",
                    "customer_id", "country", "preferred_country", "is_international",
                    "derived_international"))


def apply_rules(features: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Add fraud_score (capped sum of fired weights), fraud_reason (first
    fired rule) and top_reason (heaviest fired rule, ties to the earlier)."""
    rules = rules or default_rules()
    total = sum((F.when(r.fires(), F.lit(r.weight)).otherwise(F.lit(0)) for r in rules), F.lit(0))
    heaviest_first = sorted(rules, key=lambda r: -r.weight)  # stable: ties keep rule order
    return (features
            .withColumn("fraud_score", F.least(F.lit(SCORE_CAP), total).cast("int"))
            .withColumn("fraud_reason", F.coalesce(*[F.when(r.fires(), F.lit(r.name)) for r in rules],
                                                   F.lit("NORMAL")))
            .withColumn("top_reason", F.coalesce(*[F.when(r.fires(), F.lit(r.name)) for r in heaviest_first],
                                                 F.lit("NORMAL"))))


SCORE_COLUMNS = ["kafka_topic", "kafka_partition", "kafka_offset", "transaction_id", "customer_id",
                 "merchant_id", "transaction_timestamp", "amount", "fraud_score", "fraud_reason",
                 "top_reason"]


def score_features(silver: DataFrame, customers: DataFrame, merchants: DataFrame,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver rows with history and context columns: the rules' inputs.

    History is computed first, on its own (customer, bucket) shuffle, so a
    hot customer is split before the dimension joins.
    """
    needed = ["kafka_topic", "kafka_partition", "kafka_offset", "transaction_id", "customer_id",
              "merchant_id", "transaction_timestamp", "amount", "device_id", "city", "country",
              "is_international"]
    needed += [c for c in keep if c not in needed]
    return with_context(with_history(silver.select(*needed)), customers, merchants)


def fraud_scores(silver: DataFrame, customers: DataFrame, merchants: DataFrame,
                 rules: list[Rule] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every silver row scored: fraud_score, fraud_reason, top_reason.

    ``keep`` names further silver columns to carry into the result.
    """
    scored = apply_rules(score_features(silver, customers, merchants, keep), rules)
    return scored.select(*SCORE_COLUMNS, *[c for c in keep if c not in SCORE_COLUMNS])


def fired_rules(silver: DataFrame, customers: DataFrame, merchants: DataFrame,
                rules: list[Rule] | None = None) -> DataFrame:
    """One row per transaction and rule that fires on it."""
    rules = rules or default_rules()
    fired = F.filter(F.array(*[F.when(r.fires(), F.struct(F.lit(r.name).alias("rule"),
                                                          F.lit(r.weight).alias("weight")))
                               for r in rules]), lambda x: x.isNotNull())
    return (score_features(silver, customers, merchants)
            .select("kafka_topic", "kafka_partition", "kafka_offset", "transaction_id",
                    "customer_id", F.inline(fired)))


def rule_hit_counts(silver: DataFrame, customers: DataFrame, merchants: DataFrame,
                    rules: list[Rule] | None = None) -> DataFrame:
    """Hits and share of transactions per rule, all rules listed, one pass."""
    rules = rules or default_rules()
    features = score_features(silver, customers, merchants)
    totals = features.agg(F.count(F.lit(1)).alias("n"),
                          *[F.count_if(r.fires()).alias(f"h{i}") for i, r in enumerate(rules)])
    stack = ", ".join(f"'{r.name}', {r.weight}, h{i}" for i, r in enumerate(rules))
    return (totals.selectExpr(f"stack({len(rules)}, {stack}) AS (rule, weight, hits)", "n")
            .select("rule", F.col("weight").cast("int"), F.col("hits").cast("bigint"),
                    F.when(F.col("n") > 0, F.col("hits") / F.col("n")).otherwise(F.lit(0.0)).alias("share")))


def rule_backtest(silver: DataFrame, customers: DataFrame, merchants: DataFrame,
                  rules: list[Rule] | None = None) -> DataFrame:
    """What switching each rule off would change over all rows.

    Rows count only by which rules fire on them, so they are reduced to one count
    per set of fired rules before any rule is switched off.
    """
    rules = rules or default_rules()
    fired = sum((F.when(r.fires(), 1 << i).otherwise(0) for i, r in enumerate(rules)), F.lit(0))
    counts = score_features(silver, customers, merchants).groupBy(fired.alias("fired")).agg(F.count(F.lit(1)).alias("n"))
    # No transactions still give every rule its row.
    counts = counts.union(silver.sparkSession.range(1).selectExpr("0", "0"))

    def without(off: Column) -> list[Rule]:
        return [Rule(r.name, r.weight, (F.col("fired").bitwiseAND(1 << i) != 0) & (off != i)) for i, r in enumerate(rules)]

    before = apply_rules(counts, without(F.lit(-1))).select(
        "fired", "n", F.col("fraud_score").alias("score"), F.col("top_reason").alias("top"))
    after = apply_rules(before.withColumn("off", F.explode(F.array(*map(F.lit, range(len(rules)))))), without(F.col("off")))
    names = F.array(*(F.lit(r.name) for r in rules))

    def total(changed: Column) -> Column:
        return F.sum(F.when(changed, F.col("n")).otherwise(0)).cast("bigint")

    score = F.col("fraud_score")
    return (after.groupBy("off").agg(
        total((F.col("score") > 0) & (score == 0)).alias("flags_lost"), total(score < F.col("score")).alias("scores_lowered"),
        total(F.col("top") != F.col("top_reason")).alias("top_reasons_changed"),
        F.coalesce(F.try_divide(F.sum((F.col("score") - score) * F.col("n")), F.sum("n")).cast("double"), F.lit(0.0)).alias("mean_drop"))
        .select(names[F.col("off")].alias("rule"), "flags_lost", "scores_lowered", "top_reasons_changed", "mean_drop"))


def run_summary(scores: DataFrame) -> DataFrame:
    """Transactions, flagged share, event-time span and mean rate of a run."""
    agg = scores.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("fraud_score") > 0).alias("flagged"),
        F.min("transaction_timestamp").alias("first_event"),
        F.max("transaction_timestamp").alias("last_event"),
        F.count("transaction_timestamp").alias("_timed"))
    span = seconds_between(F.col("first_event"), F.col("last_event"))
    return agg.select(
        "transactions", "flagged",
        F.when(F.col("transactions") > 0, F.col("flagged") / F.col("transactions")).alias("fraud_share"),
        "first_event", "last_event", span.alias("span_seconds"),
        F.when(span > 0, F.col("_timed") / span).alias("mean_rate"))


def score_band(score: Column) -> Column:
    return (F.when(score == 0, "0").when(score < 25, "1-24").when(score < 50, "25-49")
            .when(score < 75, "50-74").otherwise("75-100"))


def score_distribution_daily(scores: DataFrame) -> DataFrame:
    """Transactions per UTC day and score band."""
    return (scores.filter(F.col("transaction_timestamp").isNotNull())
            .groupBy(utc_date(F.col("transaction_timestamp")).alias("event_date"),
                     score_band(F.col("fraud_score")).alias("score_band"))
            .agg(F.count(F.lit(1)).alias("transactions")))


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows in ``order`` with their 1-based rank.

    ``orderBy().limit(k)`` runs as a per-partition top-k; only k rows reach
    the final single-partition ranking.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_risky_customers(scores: DataFrame, k: int = 100) -> DataFrame:
    """Customers ranked by flagged count, total score, then id."""
    per_customer = scores.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("fraud_score") > 0).alias("flagged"),
        F.sum("fraud_score").cast("bigint").alias("total_score"),
        F.max("fraud_score").alias("max_score"))
    order = [F.col("flagged").desc(), F.col("total_score").desc(), F.col("customer_id").asc()]
    return _ranked(per_customer, order, k).select(
        "rank", "customer_id", "transactions", "flagged", "total_score", "max_score")


def customer_risk_profile(scores: DataFrame, high_value: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per customer seen in transactions: span, top score, flags and alerts."""
    profile = scores.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.min("transaction_timestamp").alias("first_seen"),
        F.max("transaction_timestamp").alias("last_seen"),
        F.max("fraud_score").alias("max_fraud_score"),
        F.count_if(F.col("fraud_score") > 0).alias("flagged"))
    hv = high_value.groupBy("customer_id").agg(F.count(F.lit(1)).alias("high_value_alerts"))
    wl = watchlist.groupBy("customer_id").agg(F.count(F.lit(1)).alias("watchlist_alerts"))
    return (profile.join(hv, "customer_id", "left").join(wl, "customer_id", "left")
            .select("customer_id", "transactions", "first_seen", "last_seen", "max_fraud_score",
                    "flagged",
                    F.coalesce("high_value_alerts", F.lit(0)).cast("bigint").alias("high_value_alerts"),
                    F.coalesce("watchlist_alerts", F.lit(0)).cast("bigint").alias("watchlist_alerts")))


def merchant_activity_summary(scores_with_card: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per merchant_id in transactions: volume, reach, flagged share, mean score.

    ``scores_with_card`` holds merchant_id, customer_id, card_number and
    fraud_score per silver row.
    """
    per_merchant = scores_with_card.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.countDistinct("customer_id").alias("distinct_customers"),
        F.countDistinct("card_number").alias("distinct_cards"),
        F.count_if(F.col("fraud_score") > 0).alias("flagged"),
        F.avg("fraud_score").alias("mean_score"))
    listed = merchants.select(F.col("merchant_id").alias("_m_id")).distinct()
    return (per_merchant.join(listed, F.col("merchant_id") == F.col("_m_id"), "left")
            .select("merchant_id", "transactions", "distinct_customers", "distinct_cards",
                    "flagged", "mean_score", F.col("_m_id").isNotNull().alias("listed")))
