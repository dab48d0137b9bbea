"""Properties over generated transactions: bounded scores, order independence."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardwatch.operators import scoring
from tests.frames import normalized_rows
from tests.rows import customer, customers_df, merchants_df, silver_df, txn

MERCHANTS = [("MER1", "A", "Shopping", "Pune", "India", "LOW", False),
             ("MERB", "B", "Fuel", "London", "United Kingdom", "HIGH", True)]

row = st.fixed_dictionaries({
    "seconds": st.one_of(st.none(), st.integers(0, 900)),
    "customer": st.sampled_from(["CUST1", "CUST2", "HOT", "UNKNOWN"]),
    "amount": st.one_of(st.none(), st.just(float("nan")), st.floats(-10, 300000, allow_nan=False)),
    "city": st.sampled_from(["Delhi", "London", "Pune"]),
    "merchant": st.sampled_from(["MER1", "MERB", "NOPE"]),
    "device": st.sampled_from(["DEV1", "DEV2", None]),
    "international": st.sampled_from([True, False, None]),
})


def build(rows):
    return [txn(i, r["seconds"], customer_id=r["customer"], amount=r["amount"], city=r["city"],
                merchant_id=r["merchant"], device_id=r["device"], is_international=r["international"],
                transaction_id=f"T{i % 7}", kafka_partition=i % 3)
            for i, r in enumerate(rows)]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=60))
def test_scores_are_bounded_and_independent_of_partitioning(spark, rows):
    txns = build(rows)
    customers = customers_df(spark, [customer("CUST1"), customer("CUST2", trusted_device_id="DEV2"),
                                     customer("HOT")])
    merchants = merchants_df(spark, MERCHANTS)
    silver = silver_df(spark, txns)
    scored = scoring.fraud_scores(silver, customers, merchants)
    reshuffled = scoring.fraud_scores(silver.repartition(5, F.rand(11)), customers, merchants)
    a = normalized_rows([tuple(r) for r in scored.collect()], scored.columns)
    b = normalized_rows([tuple(r) for r in reshuffled.collect()], reshuffled.columns)
    assert a == b and len(a) == len(txns)
    assert all(0 <= r[8] <= 100 for r in a)
