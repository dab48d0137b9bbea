"""Nightly restatement of live tables, and merchants that exposed cards."""

import datetime as dt

import pytest

from cardwatch.operators import investigations, metrics, scoring
from cardwatch.plans import restatement
from cardwatch.schemas import SILVER_WATCHLIST
from cardwatch.streaming.common import on_time
from tests.rows import T0, customer, customers_df, merchants_df, silver_df, txn


def test_late_rows_change_later_scores_and_counts(spark, tmp_path):
    late = {"kafka_timestamp": T0 + dt.timedelta(hours=2)}
    silver = silver_df(spark, [txn(1, 0, city="Delhi", **late), txn(2, 600, city="London"), txn(3, 601), txn(4, None),
                               txn(5, 86400, amount=float("nan"))])
    customers, merchants = customers_df(spark, [customer("CUST1")]), merchants_df(spark, [])
    seen = silver.filter("kafka_offset != 1")
    live = {"counts_tumbling": metrics.count_by_window(on_time(silver)),
            "fraud_scores": scoring.fraud_scores(seen, customers, merchants)}
    day = T0.date()
    expected = {("counts_tumbling", day, 1, 0, 1), ("counts_tumbling", day + dt.timedelta(days=1), 0, 0, 1),
                ("fraud_scores", day, 1, 1, 1), ("fraud_scores", None, 0, 0, 1),
                ("fraud_scores", day + dt.timedelta(days=1), 0, 0, 1)}
    for _ in range(2):
        found = restatement.restate(spark, str(tmp_path), live, silver, customers, merchants)
        assert {tuple(r) for r in found.collect()} == expected
    live = {name: restatement.SnapshotTable(spark, f"{tmp_path}/{name}").read() for name in live}
    again = restatement.restate(spark, str(tmp_path / "again"), live, silver, customers, merchants).collect()
    assert not any(r.rows_added or r.rows_changed for r in again)


@pytest.mark.parametrize("names", [["counts_sliding", "counts_tumbling"], ["counts_sliding"]])
def test_sliding_counts_are_sums_of_the_restated_minutes(spark, tmp_path, monkeypatch, names):
    """Rows without a time, from before 1970, repeated and on the edges of windows."""
    silver = silver_df(spark, [txn(1, 0), txn(1, 0), txn(2, 59.999999), txn(3, 60), txn(4, 299), txn(5, 86400), txn(6, None),
                               txn(7, -3_000_000_000.5)])
    expected = {tuple(r) for r in metrics.count_by_window(silver, "5 minutes", "1 minute").collect()}
    counted, count = [], metrics.count_by_window
    monkeypatch.setattr(metrics, "count_by_window", lambda rows, *a: counted.append(a) or count(rows, *a))
    live = {name: count(silver, "1 minute") for name in names}
    restatement.restate(spark, str(tmp_path), live, silver, customers_df(spark, []), merchants_df(spark, []))
    assert {tuple(r) for r in restatement.SnapshotTable(spark, f"{tmp_path}/counts_sliding").read().collect()} == expected
    assert counted == [("1 minute",)]  # the transactions were read once


@pytest.mark.parametrize("copies", [1, 3])
def test_merchants_where_cards_were_used_before_their_listing(spark, copies):
    """Letters stand for made-up card numbers."""
    def entry(card, hours):
        when = None if hours is None else T0 + dt.timedelta(hours=hours)
        return ("WL1", "CARD", card, "HIGH", "BLOCK", "R", "d", "INACTIVE", when, None, "S", "India", "Pune", None, "f", T0, T0)

    rows = [txn(1, 0, card_number="a"), txn(2, 60, card_number="b"), txn(3, 7200, card_number="a", merchant_id="MER2"),
            txn(4, 30, card_number="c"), txn(5, None, card_number="a", merchant_id="MER3"),
            txn(6, 90, card_number="a"), txn(7, 5, card_number=None)]
    watchlist = spark.createDataFrame([entry("a", 1), entry("a", 9), entry("b", 2), entry("c", None), entry("c", -1)] * copies,
                                      SILVER_WATCHLIST)
    found = investigations.compromised_merchants(silver_df(spark, rows * copies), watchlist).collect()
    assert [(r.merchant_id, r.exposed_cards, r.cards, round(r.exposed_share, 4)) for r in found] == [("MER1", 2, 3, 0.6667)]
    assert (found[0].last_exposure - found[0].first_exposure).total_seconds() == 90
