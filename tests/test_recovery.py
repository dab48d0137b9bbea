"""Streams after a crash, without results, and on a new store."""

import datetime as dt
import time
from decimal import Decimal

import pytest

from cardwatch.schemas import LANDED_FILE, SILVER_TRANSACTION
from cardwatch.streaming import common, gold, outbox
from cardwatch.streaming.common import RunOptions
from cardwatch.streaming.monitor import MonitoringRun
from tests.rows import T0, customer, customers_df, merchants_df, messages_df, payload, silver_df, txn


def drain(query):
    query.awaitTermination()
    return query


@pytest.fixture
def alerts(spark, tmp_path):
    """Starts the over-limit alert stream over one landed folder."""
    customers = customers_df(spark, [customer("CUST1", transaction_limit=Decimal(50))])

    def start():
        source = spark.readStream.schema(SILVER_TRANSACTION).parquet(str(tmp_path / "in"))
        return gold.start_high_value_alerts(spark, source, lambda: customers, str(tmp_path / "high"),
                                            str(tmp_path / "high_chk"))
    return start


def test_crash_before_the_ledger_entry_gives_one_message(spark, tmp_path, alerts, monkeypatch):
    high, none = str(tmp_path / "high"), str(tmp_path / "none")
    silver_df(spark, [txn(1, 0, amount=10.0)]).write.parquet(str(tmp_path / "in"))
    gold.write_batch_partition(gold.alerts.watchlist_alerts(
        silver_df(spark, []), spark.createDataFrame([], gold.SILVER_WATCHLIST), customers_df(spark, [])), none, 0)
    common.ledger_of(spark, none).record(0)

    def render():
        drain(outbox.start_outbox(spark, high, none, str(tmp_path / "out"), str(tmp_path / "counts"),
                                  str(tmp_path / "out_chk")))

    def crash(ledger, batch_id):
        raise RuntimeError("made-up crash")

    drain(alerts())
    silver_df(spark, [txn(2, 60)]).write.mode("append").parquet(str(tmp_path / "in"))
    with monkeypatch.context() as patch:
        patch.setattr(common.BatchLedger, "record", crash)
        with pytest.raises(Exception, match="made-up crash"):
            alerts().awaitTermination()
    render()
    drain(alerts())
    render()
    render()
    assert outbox.read_outbox(spark, str(tmp_path / "out")).count() == 1


def test_stream_without_alerts_gives_an_empty_table(spark, tmp_path, alerts):
    silver_df(spark, [txn(1, 0, amount=10.0)]).write.parquet(str(tmp_path / "in"))
    drain(alerts())
    found = gold.read_batch_table(spark, str(tmp_path / "high"))
    assert found.count() == 0 and "alert_id" in found.columns


def test_monitoring_starts_on_a_new_store_and_restarts_a_stopped_query(spark, tmp_path):
    messages_df(spark, [payload()]).write.parquet(str(tmp_path / "messages"))
    spark.createDataFrame([("f1", T0, "{}")], LANDED_FILE).write.parquet(str(tmp_path / "watchlist"))
    monitor = MonitoringRun(
        spark, str(tmp_path / "store"), str(tmp_path / "messages"), str(tmp_path / "watchlist"),
        customers_df(spark, [customer("CUST1", transaction_limit=Decimal(5))]), customers_df(spark, []),
        merchants_df(spark, []), first_day=dt.date(2026, 3, 2))
    live, end = RunOptions(available_now=False, interval="1 second"), time.monotonic() + 150
    stopped = []

    def complete():
        active = {name for name, query in monitor.queries.items() if query.isActive}
        if len(active) == 12 and not stopped:
            stopped.append(monitor.queries["transactions_bronze"])
            stopped[0].stop()
            return False
        return len(active) == 12 or time.monotonic() > end

    try:
        monitor.start_all(live)
        monitor.supervise(live, poll_seconds=1, until=complete)
        assert stopped and monitor.queries["transactions_bronze"].isActive
        assert monitor.queries["transactions_bronze"].runId != stopped[0].runId
    finally:
        for query in monitor.queries.values():
            query.stop()
