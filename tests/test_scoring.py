"""Hand-written cases for the fraud rules, thresholds and history features."""

from decimal import Decimal

import pytest

from cardwatch.operators import scoring
from cardwatch.operators.history import with_history
from tests.rows import customer, customers_df, merchants_df, silver_df, txn

MERCHANTS = [
    ("MER1", "Shop", "Shopping", "Mumbai", "India", "LOW", False),
    ("MERB", "Bad", "Shopping", "Mumbai", "India", "LOW", True),
    ("MERH", "Risky", "Shopping", "Mumbai", "India", "HIGH", False),
    ("MERL", "Lower", "Shopping", "Mumbai", "India", "high", False),
]


def scores(spark, rows, customers=None):
    cust = customers_df(spark, customers or [customer("CUST1")])
    df = scoring.fraud_scores(silver_df(spark, rows), cust, merchants_df(spark, MERCHANTS))
    return {r.kafka_offset: (r.fraud_score, r.fraud_reason, r.top_reason) for r in df.collect()}


def test_impossible_travel_boundary(spark):
    rows = [txn(1, 0, city="Delhi"), txn(2, 1200, city="London"),
            txn(3, 5000, city="Delhi"), txn(4, 6201, city="London"),
            txn(5, 9000, city="London"), txn(6, 9100, city="Delhi")]
    s = scores(spark, rows)
    assert s[2] == (50, "IMPOSSIBLE_TRAVEL", "IMPOSSIBLE_TRAVEL")
    assert s[4][0] == 0 and s[6][0] == 0


def test_velocity_needs_five_earlier_rows_within_30_seconds(spark):
    s = scores(spark, [txn(i, t) for i, t in enumerate([0, 1, 2, 3, 4, 30])])
    assert s[5] == (45, "VELOCITY_FRAUD", "VELOCITY_FRAUD")
    assert all(s[i][0] == 0 for i in range(5))
    s = scores(spark, [txn(i, t) for i, t in enumerate([0, 1, 2, 3, 4, 31])])
    assert s[5][0] == 0


def test_six_in_one_second_only_sixth_fires(spark):
    s = scores(spark, [txn(i, 0) for i in range(6)])
    assert [s[i][0] for i in range(6)] == [0, 0, 0, 0, 0, 45]


@pytest.mark.parametrize("amount,seconds,expected", [(20.0, 60, 30), (20.01, 60, 0), (4.99, 60, 0),
                                                      (20.0, 61, 0), (5.0, 60, 30)])
def test_card_testing(spark, amount, seconds, expected):
    rows = [txn(0, 0, amount=500.0), txn(1, 1, amount=500.0), txn(2, 2, amount=500.0),
            txn(3, seconds, amount=amount)]
    assert scores(spark, rows)[3][0] == expected


def test_new_device_and_blacklisted(spark):
    s = scores(spark, [txn(0, 0, device_id="DEV-OTHER", merchant_id="MERB")])
    assert s[0] == (80, "NEW_DEVICE", "BLACKLISTED_MERCHANT")


def test_high_risk_and_international_tie_keeps_rule_order(spark):
    s = scores(spark, [txn(0, 0, merchant_id="MERH", is_international=True)])
    assert s[0] == (50, "HIGH_RISK_MERCHANT", "HIGH_RISK_MERCHANT")


def test_score_is_capped(spark):
    s = scores(spark, [txn(0, 0, amount=200000.0, merchant_id="MERB", is_international=True)])
    assert s[0] == (100, "HIGH_VALUE_TRANSACTION", "BLACKLISTED_MERCHANT")


def test_missing_facts_never_fire(spark):
    rows = [txn(0, 0, customer_id="NOBODY", device_id="DEV-X", merchant_id="NOWHERE"),
            txn(1, 0, amount=float("nan")), txn(2, 0, amount=None), txn(3, None),
            txn(4, 0, merchant_id="MERL"), txn(5, 0, is_international=None)]
    s = scores(spark, rows)
    assert {k: v[0] for k, v in s.items()} == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 0}


def test_null_device_counts_as_new_only_against_a_known_device(spark):
    cust = [customer("CUST1"), customer("CUST2", trusted_device_id=None)]
    rows = [txn(0, 0, device_id=None), txn(1, 0, customer_id="CUST2", device_id=None),
            txn(2, 0, customer_id="CUST2", device_id="DEV1")]
    s = scores(spark, rows, cust)
    assert (s[0][0], s[1][0], s[2][0]) == (20, 0, 20)


def brute_force_history(rows):
    """Previous row and burst flags by scanning each customer's ordered rows."""
    timed = sorted((r for r in rows if r["transaction_timestamp"] is not None),
                   key=lambda r: (r["customer_id"], r["transaction_timestamp"], r["transaction_id"],
                                  r["kafka_partition"], r["kafka_offset"]))
    out = {}
    for i, r in enumerate(timed):
        earlier = [e for e in timed[:i] if e["customer_id"] == r["customer_id"]]
        t = r["transaction_timestamp"]
        prev = earlier[-1] if earlier else None
        within = lambda s: sum(1 for e in earlier if (t - e["transaction_timestamp"]).total_seconds() <= s)
        out[r["kafka_offset"]] = (prev["city"] if prev else None,
                                  prev["transaction_timestamp"] if prev else None,
                                  within(30) >= 5, within(60) >= 3)
    for r in rows:
        if r["transaction_timestamp"] is None:
            out[r["kafka_offset"]] = (None, None, False, False)
    return out


def check_history(spark, rows):
    expected = brute_force_history(rows)
    got = {r.kafka_offset: (r.prev_city, r.prev_timestamp, r.velocity_burst, r.card_testing_burst)
           for r in with_history(silver_df(spark, rows)).collect()}
    got = {k: (v[0], v[1].replace(tzinfo=None) if v[1] else None, v[2], v[3]) for k, v in got.items()}
    expected = {k: (v[0], v[1].astimezone(tz=None).replace(tzinfo=None) if v[1] else None, v[2], v[3])
                for k, v in expected.items()}
    assert got == expected


def test_history_across_bucket_edges_matches_brute_force(spark, monkeypatch):
    monkeypatch.setenv("TZ", "UTC")
    times = [0, 59, 59.5, 60, 61, 62, 63, 64, 119.5, 120, 121, 3600, 3601, 3601, 3601]
    rows = [txn(i, t, city=f"C{i}") for i, t in enumerate(times)]
    rows += [txn(100 + i, t, customer_id="CUST2", city="X") for i, t in enumerate([30, 31, 95, None])]
    check_history(spark, rows)


def test_history_random_sequences_match_brute_force(spark, monkeypatch):
    import random
    monkeypatch.setenv("TZ", "UTC")
    rng = random.Random(7)
    rows = []
    for i in range(300):
        cust = "HOT" if rng.random() < 0.5 else f"C{rng.randrange(6)}"
        t = None if rng.random() < 0.03 else rng.choice([rng.uniform(0, 400), float(rng.randrange(0, 400, 5))])
        rows.append(txn(i, t, customer_id=cust, city=rng.choice(["Delhi", "London", "Pune"]),
                        transaction_id=f"T{rng.randrange(50):03d}", kafka_partition=rng.randrange(3)))
    check_history(spark, rows)


def test_untimed_rows_have_no_history_and_are_nobodys_earlier_row(spark):
    rows = [txn(0, None, city="Delhi"), txn(1, 0, city="London")]
    out = {r.kafka_offset: r for r in with_history(silver_df(spark, rows)).collect()}
    assert out[0].prev_city is None and out[0].velocity_burst is False
    assert out[1].prev_city is None


def test_limit_is_decimal_compared_as_double(spark):
    from cardwatch.operators import alerts
    cust = customers_df(spark, [customer("CUST1", transaction_limit=Decimal("100000.00"))])
    rows = [txn(0, 0, amount=99999.99), txn(1, 0, amount=100000.0), txn(2, 0, amount=100001.0),
            txn(3, 0, amount=float("nan")), txn(4, 0, amount=None), txn(5, 0, customer_id="NOBODY", amount=1e9)]
    got = sorted(r.transaction_id for r in alerts.high_value_alerts(silver_df(spark, rows), cust).collect())
    assert got == ["TXN000002", "TXN000003"]


def test_backtest_equals_scoring_again_without_each_rule(spark, data_dir):
    from pyspark.sql import functions as F

    from cardwatch.operators import scoring
    from cardwatch.plans.inputs import Inputs
    i = Inputs(spark, f"{data_dir}/odd")
    args = i.transactions_silver, i.customers_silver, i.merchants
    features = scoring.score_features(*args).cache()
    key = ["kafka_topic", "kafka_partition", "kafka_offset"]
    full = scoring.apply_rules(features).select(*key, F.col("fraud_score").alias("s"), F.col("top_reason").alias("t"))
    found = {r.rule: r for r in scoring.rule_backtest(*args).collect()}
    assert len(found) == 8 and any(r.flags_lost for r in found.values())
    for n, rule in enumerate(scoring.default_rules()):
        rules = scoring.default_rules()
        rules[n] = scoring.Rule(rule.name, rule.weight, F.lit(False))
        both = scoring.apply_rules(features, rules).join(full, key)
        expected = both.agg(F.count_if((F.col("s") > 0) & (F.col("fraud_score") == 0)), F.count_if(F.col("fraud_score") < F.col("s")),
                            F.count_if(F.col("t") != F.col("top_reason")), F.avg(F.col("s") - F.col("fraud_score"))).first()
        row = found[rule.name]
        assert (row.flags_lost, row.scores_lowered, row.top_reasons_changed) == tuple(expected)[:3]
        assert abs(row.mean_drop - expected[3]) < 1e-9
    nothing = scoring.rule_backtest(i.transactions_silver.limit(0), *args[1:]).collect()
    assert len(nothing) == 8 and {tuple(r)[1:] for r in nothing} == {(0, 0, 0, 0.0)}
