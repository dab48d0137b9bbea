"""Joins of all transactions with other tables never broadcast the transactions."""

import uuid

import pytest

from cardwatch.plans import batch
from cardwatch.schemas import LANDED_FILE
from tests.rows import T0, customer, customers_df, merchants_df, messages_df, payload

QUERIES = [
    "alerts_by_hour",
    "compromised_merchants",
    "customer_risk_profile",
    "executive_dashboard",
    "fired_rules",
    "fraud_rule_backtest",
    "fraud_scores",
    "high_value_alerts",
    "high_value_alerts_as_of",
    "high_value_outbox",
    "history_features",
    "watchlist_active_alerts",
    "merchant_activity_summary",
    "notification_counts",
    "rule_hit_counts",
    "run_summary",
    "score_distribution_daily",
    "spend_outside_preferred_range",
    "top_alerting_merchants",
    "top_risky_customers",
    "watchlist_alerts",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """As many customers as transactions, and one watchlist entry. All are made up for the test."""
    root = str(tmp_path_factory.mktemp("raw"))
    ids = [uuid.uuid4().hex for _ in range(3000)]
    tables = {
        "txn_messages": messages_df(spark, [payload(customer_id=i, transaction_id=i[::-1]) for i in ids]),
        "cardholders": customers_df(spark, [customer(i, first_name=i[::-1]) for i in ids]),
        "cardholder_updates": customers_df(spark, [customer()]),
        "merchants": merchants_df(spark, [("MER1", "Shop", "Shopping", "Mumbai", "India", "LOW", False)]),
        "watchlist_landed": spark.createDataFrame(
            [{"file_path": "1.json", "landed_at": T0, "body": '{"watchlist_id": "WL1", "entity_id": "4000000000000001"}'}],
            LANDED_FILE)}
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def broadcast_sides(plan) -> list[str]:
    """The plans below a join that every task gets a copy of."""
    found = []
    if "Broadcast" in plan.nodeName():
        found.append((plan.left() if "Left" in str(plan.buildSide()) else plan.right()).toString())
    children = plan.children()
    return found + [s for i in range(children.size()) for s in broadcast_sides(children.apply(i))]


@pytest.mark.parametrize("name", QUERIES)
def test_transactions_are_not_broadcast(spark, folder, name):
    messages = spark.read.parquet(f"{folder}/txn_messages.parquet")
    size = int(str(messages._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(size // 20))
    try:
        sides = broadcast_sides(getattr(batch, name)(spark, folder)._jdf.queryExecution().sparkPlan())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert not [s for s in sides if "txn_messages" in s]
