"""Outbox rendering: escaping, empty NULLs, statuses and counts."""

import datetime as dt
from decimal import Decimal

from cardwatch.operators import notifications

ALERT_COLUMNS = ("alert_id string, alert_type string, customer_email string, customer_name string, "
                 "transaction_id string, transaction_amount double, transaction_limit decimal(18,2), "
                 "currency string, merchant_name string, merchant_category string, city string, "
                 "country string, transaction_timestamp timestamp")


def test_values_are_escaped_and_nulls_render_empty(spark):
    # A merchant name with markup, made up for the test.
    rows = [("ALERT-1", "HIGH_VALUE_TRANSACTION", "a@example.com", "Asha Rao", "1", 1234.5,
             Decimal("100000.00"), "INR", "<script>alert('x')</script> & Co", None, None, None,
             dt.datetime(2026, 3, 2, 10, 0)),
            ("ALERT-2", "HIGH_VALUE_TRANSACTION", None, "", "2", 5.0, None, "INR", "Shop", "Food",
             "Pune", "India", None),
            ("ALERT-3", "HIGH_VALUE_TRANSACTION", "c@example.com", "", "3", None, None, "INR", "Shop",
             "Food", "Pune", "India", None)]
    alerts = spark.createDataFrame(rows, ALERT_COLUMNS)
    out = {r.alert_id: r for r in notifications.render_high_value(alerts, 7).collect()}
    body = out["ALERT-1"].body
    assert "<script>" not in body and "&lt;script&gt;" in body and "&amp; Co" in body
    assert "1,234.50" in body and "100,000.00" in body and "None" not in body
    assert "ALERT-1" in out["ALERT-1"].subject and out["ALERT-1"].batch_id == 7
    assert [out[k].status for k in ("ALERT-1", "ALERT-2", "ALERT-3")] == ["READY", "REJECTED", "REJECTED"]
    counts = notifications.notification_counts(notifications.render_high_value(alerts, 7)).collect()
    assert [(r.total, r.ready, r.rejected) for r in counts] == [(3, 1, 2)]


def test_replayed_batch_replaces_its_partition(spark, tmp_path):
    rows = [("ALERT-1", "HIGH_VALUE_TRANSACTION", "a@example.com", "A", "1", 1.0, None, "INR", "S", "F",
             "P", "I", None)]
    alerts = spark.createDataFrame(rows, ALERT_COLUMNS)
    path = str(tmp_path / "outbox")
    for _ in range(2):
        notifications.write_outbox(notifications.render_high_value(alerts, 3), path)
    notifications.write_outbox(notifications.render_high_value(alerts, 4), path)
    assert sorted(r.batch_id for r in spark.read.parquet(path).collect()) == [3, 4]
