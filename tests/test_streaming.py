"""Streaming jobs on small hand-built inputs: lateness, restarts, reordering."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import metrics, scoring
from cardwatch.schemas import SILVER_TRANSACTION
from cardwatch.streaming import dedup, gold
from cardwatch.streaming import scoring as stream_scoring
from cardwatch.streaming.common import on_time
from cardwatch.streaming.settled import SettledRows, totals, waiting_folder
from tests.frames import normalized_rows
from tests.rows import T0, customer, customers_df, merchants_df, silver_df, txn


def land(spark, rows, folder):
    silver_df(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder):
    return spark.readStream.schema(SILVER_TRANSACTION).option("maxFilesPerTrigger", "1").parquet(folder)


def run(query):
    query.awaitTermination()
    assert query.exception() is None
    return query


def rows_of(df):
    return normalized_rows([tuple(r) for r in df.collect()], df.columns)


def test_counts_skip_late_rows_and_survive_restarts(spark, tmp_path):
    landing, table, chk = str(tmp_path / "in"), str(tmp_path / "counts"), str(tmp_path / "chk")
    minute = 60
    first = [txn(1, 0), txn(2, 4 * minute), txn(3, 5 * minute), txn(4, 10 * minute)]
    # Offset 5 reaches the broker 7 minutes after it happened: late.
    second = [txn(5, 0, kafka_timestamp=T0 + dt.timedelta(minutes=7)), txn(6, 5 * minute),
              txn(7, 30 * minute), txn(8, None)]
    land(spark, first, landing)
    run(gold.start_window_counts(spark, stream(spark, landing), table, chk))
    land(spark, second, landing)
    run(gold.start_window_counts(spark, stream(spark, landing), table, chk))
    run(gold.start_window_counts(spark, stream(spark, landing), table, chk))  # nothing new
    all_rows = silver_df(spark, first + second)
    gold.close_windows(spark, table)
    expected = metrics.count_by_window(on_time(all_rows), "1 minute")
    got = gold.read_batch_table(spark, table)
    assert rows_of(got) == rows_of(expected)
    assert got.groupBy("window_start").count().filter("count > 1").count() == 0
    assert totals(spark, waiting_folder(table)).asDict().items() >= {"rows": 8, "late_rows": 1, "missed_rows": 0}.items()


def partition_txn(offset, partition, seconds, broker_seconds, **fields):
    return txn(offset, seconds, kafka_partition=partition, kafka_timestamp=T0 + dt.timedelta(seconds=broker_seconds), **fields)


def test_future_rows_and_lagging_partitions_lose_nothing(spark, tmp_path):
    """All checks come before any closing step."""
    landing = str(tmp_path / "in")
    year = 365 * 86400
    batches = [
        [partition_txn(1, 0, 0, 1), partition_txn(2, 1, 5, 6), partition_txn(3, 0, year, 7)],  # one dated next year
        [partition_txn(4, 0, 3600, 3601), partition_txn(5, 0, 3700, 3701)],  # partition 1 lags by an hour
        [partition_txn(6, 1, 8, 20), partition_txn(7, 1, 70, 80, city="Delhi"), partition_txn(8, 1, 71, 81)],
        [partition_txn(9, 1, 7200, 7201), partition_txn(10, 0, 7210, 7211)],
    ]
    rows = [r for b in batches for r in b]
    facts = stream_scoring.FixedCustomers(customers_df(spark, [customer("CUST1")]), merchants_df(spark, []))
    tables = [str(tmp_path / name) for name in ("counts", "scores", "kept")]
    for b in batches:
        land(spark, b, landing)
        run(gold.start_window_counts(spark, stream(spark, landing), tables[0], tables[0] + "_chk", "5 minutes", "1 minute"))
        run(stream_scoring.start_fraud_scores(spark, stream(spark, landing), facts, tables[1], tables[1] + "_chk"))
        run(dedup.start_dedup(spark, stream(spark, landing), tables[2], tables[2] + "_chk"))
    counts, scores, kept = (gold.read_batch_table(spark, t) for t in tables)
    # Partition 1 has reached 7201 s, so event times up to 6901 s are settled.
    settled = [r for r in rows if r["transaction_timestamp"] < T0 + dt.timedelta(seconds=6901)]
    expected = metrics.count_by_window(silver_df(spark, rows), "5 minutes", "1 minute").filter(
        F.col("window_end") <= T0 + dt.timedelta(seconds=6901))
    assert rows_of(counts) == rows_of(expected)
    assert rows_of(scores) == rows_of(scoring.fraud_scores(silver_df(spark, settled), facts.customers, facts.merchants))
    assert sorted(r.kafka_offset for r in kept.collect()) == list(range(1, 9))
    assert all(totals(spark, waiting_folder(t)).missed_rows == 0 for t in tables)


def test_unseen_and_idle_partitions(spark, tmp_path):
    rows = silver_df(spark, [partition_txn(1, 0, 0, 1), partition_txn(2, 1, 5000, 5001)])

    def settled(**options):
        state = SettledRows(spark, str(tmp_path / str(len(options)) / "-".join(options)), F.col("kafka_timestamp"),
                            F.lit(False), 0, 60, **options)
        return sorted(r.kafka_offset for r in state.advance(0, rows, lambda b: b).rows.collect())

    assert settled() == [] and settled(partitions=3) == []
    assert settled(idle_seconds=600) == [1]


def test_totals_cover_all_batches_and_restarts(spark, tmp_path):
    """Spark remembers fewer batches here than there are."""
    landing, table, chk = str(tmp_path / "in"), str(tmp_path / "counts"), str(tmp_path / "chk")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "3")
    try:
        for restart in range(2):
            for n in range(restart * 6, restart * 6 + 6):
                land(spark, [txn(2 * n, n * 600), partition_txn(2 * n + 1, 0, n * 600 - 900, n * 600)], landing)
            run(gold.start_window_counts(spark, stream(spark, landing), table, chk))
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    last = totals(spark, waiting_folder(table))
    assert (last.batch, last.rows, last.late_rows) == (11, 24, 12)
    # All windows but the newest are closed, each once, and old time slots are no longer read.
    assert gold.read_batch_table(spark, table).count() == 11 and len(last.slots) <= 2


def test_a_repeated_batch_changes_nothing(spark, tmp_path, monkeypatch):
    landing, table, chk = str(tmp_path / "in"), str(tmp_path / "kept"), str(tmp_path / "chk")

    def crash(state, piece):
        raise RuntimeError("made-up crash")

    land(spark, [txn(1, 0), txn(2, 1000)], landing)
    with monkeypatch.context() as patch:
        patch.setattr(SettledRows, "commit", crash)
        with pytest.raises(Exception, match="made-up crash"):
            dedup.start_dedup(spark, stream(spark, landing), table, chk).awaitTermination()
    run(dedup.start_dedup(spark, stream(spark, landing), table, chk))
    land(spark, [txn(3, 1001)], landing)
    run(dedup.start_dedup(spark, stream(spark, landing), table, chk))
    dedup.close_dedup(spark, table)
    assert sorted(r.kafka_offset for r in gold.read_batch_table(spark, table).collect()) == [1, 2, 3]


def test_stateful_scores_do_not_depend_on_arrival_order(spark, tmp_path):
    """Rows reach the broker out of event order, but within the lateness."""
    landing, table, chk = str(tmp_path / "in"), str(tmp_path / "scores"), str(tmp_path / "chk")

    def at_broker(row, delay_seconds):
        row["kafka_timestamp"] = row["transaction_timestamp"] + dt.timedelta(seconds=delay_seconds)
        return row

    batches = [
        [at_broker(txn(0, 0, city="Delhi"), 30)],
        [at_broker(txn(i, t), 30) for i, t in [(4, 603), (5, 604), (6, 605)]]
        + [at_broker(txn(20 + i, t, customer_id="CUST2", amount=a), 5)
           for i, (t, a) in enumerate([(630, 500.0), (640, 500.0), (650, 500.0), (660, 10.0)])],
        # Earlier events that the broker received four minutes late.
        [at_broker(txn(1, 600, city="London"), 240), at_broker(txn(2, 601), 240),
         at_broker(txn(3, 602), 240), txn(24, None, customer_id="CUST2")],
        [at_broker(txn(7, 3000, city="Delhi"), 30), at_broker(txn(8, 3100, city="London"), 30)],
    ]
    rows = [r for b in batches for r in b]
    customers = customers_df(spark, [customer("CUST1"), customer("CUST2")])
    merchants = merchants_df(spark, [("MER1", "Shop", "Shopping", "Mumbai", "India", "LOW", False)])
    facts = stream_scoring.FixedCustomers(customers, merchants)
    for b in batches:
        land(spark, b, landing)
        run(stream_scoring.start_fraud_scores(spark, stream(spark, landing), facts, table, chk))
    stream_scoring.close_scores(spark, facts, table)
    got = gold.read_batch_table(spark, table)
    expected = scoring.fraud_scores(silver_df(spark, rows), customers, merchants)
    assert rows_of(got) == rows_of(expected)
    reasons = {r.kafka_offset: r.fraud_reason for r in got.collect()}
    assert reasons[1] == "IMPOSSIBLE_TRAVEL" and reasons[6] == "VELOCITY_FRAUD"
    assert reasons[23] == "CARD_TESTING" and reasons[8] == "IMPOSSIBLE_TRAVEL"


def test_bounded_watchlist_match_keeps_matches_inside_the_bound(spark, tmp_path):
    from cardwatch.schemas import SILVER_WATCHLIST
    wl_path, table, chk = str(tmp_path / "wl"), str(tmp_path / "alerts"), str(tmp_path / "chk")
    entries = [("WL1", "CARD", "4000000000000001", "HIGH", "BLOCK", "R", "d", "ACTIVE", T0, None, "S", "India",
                "Pune", None, "f1", T0, T0)]
    spark.createDataFrame(entries, SILVER_WATCHLIST).write.parquet(wl_path)
    landing = str(tmp_path / "txns")
    land(spark, [txn(1, 60), txn(2, 3600 * 30), txn(3, -60)], landing)
    customers = customers_df(spark, [customer("CUST1")])
    run(gold.start_watchlist_alerts_joined(spark, stream(spark, landing), wl_path, customers, table, chk,
                                           within="1 day"))
    got = sorted(r.transaction_id for r in spark.read.parquet(table).collect())
    assert got == ["TXN000001"]


def test_stream_stream_match_buffers_both_sides_and_drops_late_rows(spark, tmp_path):
    """Three runs on one checkpoint; letters stand for made-up card numbers."""
    from cardwatch.schemas import SILVER_WATCHLIST
    day = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

    def at(hh, mm):
        return day.replace(hour=hh, minute=mm)

    def wl_row(card, when, n):
        return (f"WL{n}", "CARD", card, "HIGH", "BLOCK", "R", "d", "ACTIVE", when, None, "S", "India",
                "Pune", None, f"wl{n}", when, when)

    txn_path, wl_path = str(tmp_path / "txns"), str(tmp_path / "wl")
    table, chk = str(tmp_path / "alerts"), str(tmp_path / "chk")
    customers = customers_df(spark, [customer("CUST1")])
    runs = [
        ([("a", at(10, 0)), ("x", at(14, 0))], [("b", at(10, 0)), ("y", at(12, 0))]),
        ([("b", at(10, 1))], []),
        ([("b", at(10, 2)), ("b", at(12, 2)), ("b", None), ("z", at(14, 0))],
         [("z", at(9, 0)), ("a", at(12, 0))]),
    ]
    from cardwatch.streaming.common import dropped_by_watermark
    offset, seen = 0, set()
    new_per_run, dropped = [], []
    for n, (txns, entries) in enumerate(runs):
        rows = []
        for card, when in txns:
            offset += 1
            r = txn(offset, None, card_number=card)
            r["transaction_timestamp"] = when
            rows.append(r)
        land(spark, rows, txn_path)
        if entries:
            spark.createDataFrame([wl_row(c, w, f"{n}{i}") for i, (c, w) in enumerate(entries)],
                                  SILVER_WATCHLIST).coalesce(1).write.mode("append").parquet(wl_path)
        query = run(gold.start_watchlist_alerts_joined(spark, stream(spark, txn_path), wl_path, customers,
                                                       table, chk))
        dropped.append(dropped_by_watermark(query))
        got = {(r.transaction_id, r.watchlist_id) for r in spark.read.parquet(table).collect()}
        new_per_run.append(sorted(got - seen))
        seen |= got
    assert new_per_run[0] == []
    # Run 2: b 10:01 matches the buffered entry; dropping has not begun.
    assert new_per_run[1] == [("TXN000003", "WL00")]
    # Run 3: a 10:00 (buffered since run 1) meets its new entry; b 12:02 and
    # the untimed b match; b 10:02 and the back-dated z entry are dropped.
    assert new_per_run[2] == [("TXN000001", "WL21"), ("TXN000005", "WL00"), ("TXN000006", "WL00")]
    assert dropped == [0, 0, 2]


@pytest.mark.parametrize("job", ["counts", "scores"])
def test_a_batch_reads_only_needed_columns_and_few_times(spark, tmp_path, monkeypatch, job):
    """Rows without a time are in the same pass over the batch as the others."""
    landing, table, chk = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "chk")
    land(spark, [txn(1, 0), txn(2, 900), txn(3, None)], landing)
    columns, scans, advance = [], [], SettledRows.advance

    def noted(state, batch_id, batch, *rest):
        piece = advance(state, batch_id, batch, *rest)
        columns.append(set(batch.columns))
        scans.append(piece.rows._jdf.queryExecution().optimizedPlan().collectLeaves().size())
        return piece

    monkeypatch.setattr(SettledRows, "advance", noted)
    if job == "counts":
        run(gold.start_window_counts(spark, stream(spark, landing), table, chk))
        needed = {"kafka_topic", "kafka_partition", "kafka_timestamp", "transaction_timestamp"}
    else:
        facts = stream_scoring.FixedCustomers(customers_df(spark, [customer("CUST1")]), merchants_df(spark, []))
        run(stream_scoring.start_fraud_scores(spark, stream(spark, landing), facts, table, chk))
        needed = set(stream_scoring.ROW_COLUMNS)
        assert sorted(r.kafka_offset for r in gold.read_batch_table(spark, table).collect()) == [1, 3]
    assert columns == [needed] and scans == [1]


def test_ledger_remembers_finished_batches(spark, tmp_path):
    from cardwatch.streaming.common import BatchLedger
    ledger = BatchLedger(spark, str(tmp_path / "ledger"))
    assert not ledger.done(3)
    ledger.record(3)
    assert ledger.done(3) and not ledger.done(4)
