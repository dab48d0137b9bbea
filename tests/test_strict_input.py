"""Odd payloads, made up for these tests, and files that must not lose records."""

import datetime as dt

import pytest

from cardwatch.operators import refine
from cardwatch.plans.customer_refresh import CustomerDimension
from cardwatch.schemas import CUSTOMER_SOURCE
from cardwatch.sources.landing import read_landed_files, write_records

UTC = dt.timezone.utc


@pytest.mark.parametrize(("payload", "field", "expected"), [
    ('{"transaction_id": "a", "customer_id": 5}', "customer_id", None),
    ('{"transaction_id": "a", "merchant_id": {"x": 1}}', "merchant_id", None),
    ('{"transaction_id": "a", "amount": "Infinity"}', "amount", None),
    ('{"transaction_id": "a", "amount": "12"}', "amount", None),
    ('{"transaction_id": "a", "amount": 12}', "amount", 12.0),
    ('{"transaction_id": "a", "transaction_timestamp": 1700000000}', "transaction_timestamp", None),
    ('{"transaction_id": "a", "transaction_timestamp": "12:30:00Z"}', "transaction_timestamp", None),
    ('{"transaction_id": "a", "is_international": "N"}', "is_international", None),
    ("{'transaction_id': 'a'}", "transaction_id", None),
    ('{"transaction_id": "a", "amount": NaN}', "transaction_id", None),
    ('{"transaction_id": "a"} and more', "transaction_id", "a"),
])
def test_values_of_another_json_type_are_null(spark, payload, field, expected):
    bronze = refine.land_messages(spark.createDataFrame(
        [(None, payload.encode(), "t", 0, 1, dt.datetime(2026, 3, 2), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"))
    assert refine.parse_transactions(bronze).first()[field] == expected


def test_watchlist_numbers_keep_their_digits(spark):
    files = spark.createDataFrame([("f1", '{"watchlist_id": 12345678901234567890.10, "city": 1.50}'),
                                   ("f2", "{'watchlist_id': 'WL1'}")], "file_path string, body string")
    rows = {r.source_file_path: r for r in refine.land_watchlist(files).collect()}
    assert (rows["f1"].watchlist_id, rows["f1"].city) == ("12345678901234567890.10", "1.50")
    assert rows["f2"].watchlist_id is None and rows["f2"]._rescued_data == "{'watchlist_id': 'WL1'}"


def test_every_exported_record_lands(spark, tmp_path):
    records = spark.createDataFrame([(f'{{"watchlist_id": "WL{i}"}}',) for i in range(5)], "record string").coalesce(1)
    write_records(records, str(tmp_path / "landing"))
    assert read_landed_files(spark, str(tmp_path / "landing")).filter("body != ''").count() == 5


def test_first_day_has_a_run_of_its_own(spark, tmp_path):
    def customer(city, at):
        values = {"customer_id": "C1", "city": city, "update_timestamp": at}
        return tuple(values.get(f) for f in CUSTOMER_SOURCE.fieldNames())

    day = dt.datetime(2026, 3, 2, tzinfo=UTC)
    dimension = CustomerDimension(spark, str(tmp_path))
    dimension.initial_load(spark.createDataFrame([customer("Pune", day - dt.timedelta(days=9))], CUSTOMER_SOURCE), day.date())
    changed = spark.createDataFrame([customer("Delhi", day + dt.timedelta(hours=3))], CUSTOMER_SOURCE)
    dimension.run_day(changed, day.date())
    assert [r.city for r in dimension.silver().collect()] == ["Delhi"]
