"""Messages replayed at a later time. All payloads are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from cardwatch.operators import refine
from cardwatch.plans import batch
from cardwatch.plans.inputs import Inputs
from cardwatch.plans.replay import MessageHistory, shifted
from tests.frames import normalized_rows
from tests.rows import T0, messages_df, payload

WEEK = dt.timedelta(days=7)


def test_only_the_own_time_of_a_payload_moves(spark):
    old, new = '"2026-03-02T10:00:00Z"', '"2026-03-09T10:00:00.000000Z"'
    odd = [
        '{"note": {"transaction_timestamp": %s}, "list": [{"transaction_timestamp": 1}], "n": 1.50, "transaction_timestamp" : %s, "z": "a\\"}{"} tail {"transaction_timestamp": "x"}',
        '{"transaction\\u005ftimestamp": %s, "big": 123456789012345678901234567890123456789012345, "said": "transaction_timestamp"}',
        '{"transaction_timestamp": %s, "e": 1e999, "d": {"a": 1, "a": 2}}',
    ]
    texts = [odd[0] % (old, old), odd[1] % old, odd[2] % old]
    expected = [odd[0] % (old, new), odd[1] % new, odd[2] % new]
    unread = ['{"transaction_timestamp": 5}', '{"transaction_timestamp": "soon"}', '{"transaction_timestamp": "2026-03', "", None, "[]"]
    got = shifted(refine.land_messages(messages_df(spark, texts + unread)), 7).orderBy("offset").collect()
    assert [r.value for r in got] == expected + unread
    assert [r.transaction_timestamp is None for r in got] == [False] * 3 + [True] * 6
    assert {r.timestamp.replace(tzinfo=dt.timezone.utc) for r in got} == {T0 + WEEK}


def test_long_payloads_are_replayed_whole(spark):
    long = payload(note='"\\' * 100_000, many=[{"k": i} for i in range(5_000)])
    got = shifted(refine.land_messages(messages_df(spark, [long])), 7).first()
    assert json.loads(got.value) == json.loads(long) | {"transaction_timestamp": "2026-03-09T10:00:00.000000Z"}


def test_a_period_has_its_start_but_not_its_end(spark, tmp_path):
    history = MessageHistory(spark, str(tmp_path / "history"))
    bronze = refine.land_messages(messages_df(spark, [payload()] * 5))
    history.keep(bronze.withColumn("timestamp", F.lit(T0) + F.make_dt_interval(hours=F.col("offset").cast("int") * 12)))
    got = history.replay(T0 + dt.timedelta(hours=12), T0 + dt.timedelta(hours=36), 1)
    assert [r.offset for r in got.collect()] == [1, 2]
    assert history.replay(T0 + dt.timedelta(days=9)).count() == 0


def test_refining_a_replay_gives_the_old_rows_later(spark, data_dir):
    root = f"{data_dir}/odd"
    inputs = Inputs(spark, root)
    replay = batch.transactions_replay(spark, root)
    assert replay.count() == inputs.transactions_bronze.count()
    again = refine.silver_transactions(replay.drop("transaction_timestamp").withColumn("ingestion_timestamp", F.current_timestamp()))
    later = inputs.transactions_silver
    for name in ("kafka_timestamp", "transaction_timestamp"):
        later = later.withColumn(name, F.col(name) + F.make_dt_interval(F.lit(7)))
    again, later = (df.drop("bronze_ingestion_timestamp", "silver_ingestion_timestamp") for df in (again, later))
    assert again.columns == later.columns
    assert normalized_rows(map(tuple, again.collect()), again.columns) == normalized_rows(map(tuple, later.collect()), later.columns)


def test_messages_are_sorted_before_they_are_rewritten(spark, tmp_path):
    """A sort computes all that lies below it twice."""
    history = MessageHistory(spark, str(tmp_path / "history"))
    history.keep(refine.land_messages(messages_df(spark, [payload()])))
    plan = history.replay()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Sort")
