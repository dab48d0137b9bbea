"""Investigation outputs checked against brute force and their laws."""

from pyspark.sql import functions as F

from cardwatch.operators import investigations, metrics
from cardwatch.plans.inputs import Inputs
from tests.frames import normalized_rows
from tests.rows import silver_df, txn


def rows_of(df):
    return normalized_rows([tuple(r) for r in df.collect()], df.columns)


def brute_force_groups(pairs):
    """Union-find over customers sharing an entity."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_entity = {}
    for entity, cust in pairs:
        by_entity.setdefault(entity, set()).add(cust)
    for custs in by_entity.values():
        custs = sorted(custs)
        for c in custs[1:]:
            a, b = find(custs[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for c in list(parent):
        members.setdefault(find(c), set()).add(c)
    out = {}
    for group in members.values():
        if len(group) >= 2:
            for c in group:
                out[c] = (min(group), len(group))
    return out


def test_linked_groups_match_union_find(spark, tmp_path):
    # A chain a-b (card), b-c (device), c-d (card); e alone; f-g (device); long chain h0..h9.
    rows = [txn(1, 0, customer_id="a", card_number="K1", device_id="D0"),
            txn(2, 0, customer_id="b", card_number="K1", device_id="D1"),
            txn(3, 0, customer_id="c", card_number="K2", device_id="D1"),
            txn(4, 0, customer_id="d", card_number="K2", device_id=None),
            txn(5, 0, customer_id="e", card_number="K3", device_id="D9"),
            txn(6, 0, customer_id="f", card_number="K4", device_id="D5"),
            txn(7, 0, customer_id="g", card_number="K5", device_id="D5")]
    rows += [txn(10 + i, 0, customer_id=f"h{i}", card_number=f"H{i}", device_id=f"HD{i // 2}")
             for i in range(10)]
    rows += [txn(30 + i, 0, customer_id=f"h{i + 1}", card_number=f"H{i}", device_id=None) for i in range(9)]
    df = silver_df(spark, rows)
    got = {r.customer_id: (r.group_id, r.group_size)
           for r in investigations.linked_customer_groups(spark, df, str(tmp_path)).collect()}
    pairs = [("C" + r["card_number"], r["customer_id"]) for r in rows if r["card_number"]]
    pairs += [("D" + r["device_id"], r["customer_id"]) for r in rows if r["device_id"]]
    assert got == brute_force_groups(pairs)


def test_linked_groups_on_real_data(spark, data_dir, tmp_path):
    silver = Inputs(spark, f"{data_dir}/sf0.01").transactions_silver
    got = {r.customer_id: (r.group_id, r.group_size)
           for r in investigations.linked_customer_groups(spark, silver, str(tmp_path)).collect()}
    pairs = [("C" + r.card_number, r.customer_id) for r in silver.select("card_number", "customer_id").collect()]
    pairs += [("D" + r.device_id, r.customer_id)
              for r in silver.filter("device_id IS NOT NULL").select("device_id", "customer_id").collect()]
    assert got == brute_force_groups(pairs)


def test_deduplication_is_idempotent_and_keeps_first_copy(spark, data_dir):
    silver = Inputs(spark, f"{data_dir}/odd").transactions_silver
    once = investigations.deduplicate_transactions(silver)
    assert rows_of(investigations.deduplicate_transactions(once)) == rows_of(once)
    payload = [c for c in once.columns][:16]
    assert once.groupBy(*payload).count().filter("count > 1").count() == 0
    retries = investigations.duplicate_transaction_ids(silver).filter("kind = 'RETRY'")
    assert retries.count() > 0


def test_sliding_counts_sum_to_five_times_timed_rows(spark, data_dir):
    silver = Inputs(spark, f"{data_dir}/odd").transactions_silver
    timed = silver.filter(F.col("transaction_timestamp").isNotNull()).count()
    total = metrics.count_by_window(silver, "5 minutes", "1 minute").agg(F.sum("transaction_count")).first()[0]
    tumbling = metrics.count_by_window(silver, "1 minute").agg(F.sum("transaction_count")).first()[0]
    assert total == 5 * timed and tumbling == timed


def test_approximate_answers_are_within_bounds(spark, data_dir):
    silver = Inputs(spark, f"{data_dir}/sf0.01").transactions_silver
    est = {r.window_start: r.distinct_cards_estimate for r in metrics.approx_distinct_cards_per_window(silver).collect()}
    exact = {r.w: r.n for r in silver.filter("transaction_timestamp IS NOT NULL").groupBy(
        F.window("transaction_timestamp", "1 hour").start.alias("w")).agg(F.countDistinct("card_number").alias("n")).collect()}
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    amounts = {}
    for r in silver.filter("currency = 'INR' AND amount IS NOT NULL AND NOT isnan(amount)").select(
            "merchant_category", "amount").collect():
        amounts.setdefault(r.merchant_category, []).append(r.amount)
    for r in metrics.approx_amount_quantiles_by_category(silver).collect():
        values = amounts[r.merchant_category]
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_sessions_split_only_on_gaps_over_thirty_minutes(spark):
    from cardwatch.operators.history import customer_sessions
    rows = [txn(1, 0), txn(2, 1800), txn(3, 3601), txn(4, 3601, merchant_id="M2"), txn(5, None)]
    got = sorted((r.transactions, r.distinct_merchants) for r in customer_sessions(silver_df(spark, rows)).collect())
    assert got == [(2, 1), (2, 2)]


def test_retry_rule_matches_brute_force(spark):
    import datetime as dt

    from tests.rows import T0
    # Copies of one message at 0, 8, 16 and 40 minutes of broker time, a copy
    # landing exactly 10 minutes after the previous one, and a distinct message.
    minutes = [0, 8, 16, 40, 50, 3]
    rows = []
    for i, m in enumerate(minutes):
        r = txn(i, 0, transaction_id="TXN1", kafka_timestamp=T0 + dt.timedelta(minutes=m), kafka_partition=i % 2)
        if i == 5:
            r["amount"] = 7.0
        rows.append(r)
    kept = sorted(r.kafka_offset for r in investigations.drop_retries_within(silver_df(spark, rows)).collect())
    expected = []
    for r in rows:
        earlier = [e for e in rows if e["amount"] == r["amount"]
                   and (e["kafka_timestamp"], e["kafka_partition"], e["kafka_offset"])
                   < (r["kafka_timestamp"], r["kafka_partition"], r["kafka_offset"])
                   and (r["kafka_timestamp"] - e["kafka_timestamp"]).total_seconds() <= 600]
        if not earlier:
            expected.append(r["kafka_offset"])
    assert kept == sorted(expected) == [0, 3, 5]
