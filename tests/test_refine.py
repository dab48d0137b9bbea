"""Parsing and cleaning of messages, watchlist files and customers.

Payloads below are made up for the tests, including deliberately broken ones.
"""

import datetime as dt
import json

from pyspark.sql import functions as F
from cardwatch.operators import refine
from tests.rows import messages_df, payload

UTC = dt.timezone.utc


def parsed(spark, payloads):
    bronze = refine.land_messages(messages_df(spark, payloads))
    return refine.parse_transactions(bronze).orderBy("kafka_offset").collect()


def test_mistyped_field_is_null_alone_and_quoted_nan_is_nan(spark):
    rows = parsed(spark, [payload(amount="12.5"), payload(amount="NaN"), payload(is_international="N"),
                          payload(amount=...).replace('"transaction_id"', '"Amount": 7, "transaction_id"')])
    assert rows[0].amount is None and rows[0].transaction_id == "TXN1"
    assert rows[1].amount != rows[1].amount  # NaN
    assert rows[2].is_international is None and rows[2].amount == 10.5
    assert rows[3].amount is None  # key names are case-sensitive


def test_broken_payloads_give_all_null_fields(spark):
    good = payload()
    rows = parsed(spark, [good[:40], "", None, "[1, 2]"])
    for r in rows:
        assert r.transaction_id is None and r.customer_id is None and r.amount is None


def test_times_with_offsets_and_impossible_dates(spark):
    rows = parsed(spark, [payload(transaction_timestamp="2026-03-02T10:00:00+05:30"),
                          payload(transaction_timestamp="2026-03-02T10:00:00.250Z"),
                          payload(transaction_timestamp="2026-02-30T10:00:00Z"),
                          payload(transaction_timestamp=None)])
    assert rows[0].transaction_timestamp.replace(tzinfo=None) == dt.datetime(2026, 3, 2, 4, 30)
    assert rows[1].transaction_timestamp.microsecond == 250000
    assert rows[2].transaction_timestamp is None and rows[2].transaction_id == "TXN1"
    assert rows[3].transaction_timestamp is None


def landed(spark, bodies):
    rows = [(f"/landing/f{i}.json", dt.datetime(2026, 3, 2, tzinfo=UTC) + dt.timedelta(minutes=i), b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_path string, landed_at timestamp, body string")


def test_effective_from_accepts_only_two_digit_days(spark):
    df = spark.createDataFrame([("07-Nov-2025 20:51:41",), ("07-NOV-2025 20:51:41",), ("7-Nov-2025 20:51:41",),
                                ("2025-11-07T20:51:41",), ("",), (None,), ("31-Feb-2025 10:00:00",)], "s string")
    got = [r.t for r in df.select(refine.parse_effective_from(F.col("s")).alias("t")).collect()]
    expected = dt.datetime(2025, 11, 7, 20, 51, 41)
    assert [g.replace(tzinfo=None) if g else None for g in got] == [expected, expected, None, None, None, None, None]


def test_open_date_parsing(spark):
    df = spark.createDataFrame([("2021-07-04",), ("2021-7-4",), ("2023-02-30",), ("",), ("15/04/2021",)], "s string")
    got = [r.d for r in df.select(refine.parse_open_date(F.col("s")).alias("d")).collect()]
    assert got == [dt.date(2021, 7, 4), None, None, None, None]


def test_strict_parsing_fails_on_unreadable_dates(spark):
    import pytest
    df = spark.createDataFrame([("7-Nov-2025 20:51:41",)], "s string")
    with pytest.raises(Exception, match="unreadable effective_from"):
        df.select(refine.parse_effective_from(F.col("s"), strict=True)).collect()
    ok = spark.createDataFrame([("2021-07-04",), (None,)], "s string")
    assert len(ok.select(refine.parse_open_date(F.col("s"), strict=True)).collect()) == 2
