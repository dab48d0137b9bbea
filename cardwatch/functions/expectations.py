"""Named data-quality rules: a SQL predicate and what to do on failure.

A row violates a rule when the predicate is false or cannot be decided
(NULL). ``drop`` rules remove the row from the refined table; ``warn`` rules
only count it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Expectation:
    name: str
    predicate: str
    action: str = "drop"  # "drop" or "warn"

    def holds(self) -> Column:
        """True when the row passes; NULL counts as failing."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))


TRANSACTION_EXPECTATIONS = (
    Expectation("valid_transaction_id", "transaction_id IS NOT NULL"),
    Expectation("valid_customer_id", "customer_id IS NOT NULL"),
    Expectation("valid_card_number", "card_number IS NOT NULL"),
    Expectation("valid_merchant_id", "merchant_id IS NOT NULL"),
    Expectation("valid_amount", "amount > 0", "warn"),
)

CUSTOMER_ID_EXPECTATION = Expectation("valid_customer_id", "customer_id IS NOT NULL")


def dropping(rules) -> list[Expectation]:
    return [r for r in rules if r.action == "drop"]


def passes_all(rules) -> Column:
    """True when the row passes every given rule."""
    return reduce(lambda a, b: a & b, [r.holds() for r in rules], F.lit(True))


def enforce(df: DataFrame, rules) -> DataFrame:
    """Keep rows that pass every ``drop`` rule."""
    return df.filter(passes_all(dropping(rules)))


def failed_rules(rules) -> Column:
    """Names of the failed rules, in rule order."""
    flagged = [F.when(~r.holds(), F.lit(r.name)) for r in rules]
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())


def violation_counts(df: DataFrame, rules) -> DataFrame:
    """One row per rule: expectation, action, rows_checked, violations.

    All rules are counted in a single pass over ``df``.
    """
    aggs = [F.count(F.lit(1)).alias("rows_checked")] + [
        F.count_if(~r.holds()).alias(f"v{i}") for i, r in enumerate(rules)]
    totals = df.agg(*aggs)
    stack = ", ".join(f"'{r.name}', '{r.action}', v{i}" for i, r in enumerate(rules))
    return totals.selectExpr(
        f"stack({len(rules)}, {stack}) AS (expectation, action, violations)",
        "rows_checked",
    ).select("expectation", "action", "rows_checked", F.col("violations").cast("bigint"))
