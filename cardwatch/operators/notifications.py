"""Notification outbox: one rendered e-mail message per alert.

Rendering is pure column expressions, so a bad value can only make its own
message REJECTED; it cannot fail the batch. Values are HTML-escaped and a
NULL renders as empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.text import html_text, money_text, utc_time_text, yes_no

OUTBOX_COLUMNS = ["batch_id", "alert_id", "alert_type", "recipient", "subject", "body", "status"]


def _rows(pairs: list[tuple[str, Column]]) -> Column:
    """An HTML table with one labelled row per (label, already-escaped value)."""
    parts: list[Column] = [F.lit("<table>")]
    for label, value in pairs:
        parts += [F.lit(f"<tr><th>{label}</th><td>"), value, F.lit("</td></tr>")]
    parts.append(F.lit("</table>"))
    return F.concat(*parts)


def _transaction_rows(city: str, country: str) -> list[tuple[str, Column]]:
    return [
        ("Alert ID", html_text(F.col("alert_id"))),
        ("Customer", html_text(F.col("customer_name"))),
        ("Transaction ID", html_text(F.col("transaction_id"))),
        ("Amount", html_text(money_text(F.col("transaction_amount")))),
        ("Limit", html_text(money_text(F.col("transaction_limit")))),
        ("Currency", html_text(F.col("currency"))),
        ("Merchant", html_text(F.col("merchant_name"))),
        ("Category", html_text(F.col("merchant_category"))),
        ("City", html_text(F.col(city))),
        ("Country", html_text(F.col(country))),
        ("Time", html_text(utc_time_text(F.col("transaction_timestamp")))),
    ]


def _status() -> Column:
    return (F.when(F.col("customer_email").isNull() | F.col("transaction_amount").isNull(),
                   F.lit("REJECTED")).otherwise(F.lit("READY")))


def _message(alerts: DataFrame, batch_id: int | Column, heading: str, subject: str,
             pairs: list[tuple[str, Column]]) -> DataFrame:
    batch = batch_id if isinstance(batch_id, Column) else F.lit(batch_id)
    body = F.concat(F.lit(f"<html><body><h2>{heading}</h2>"), _rows(pairs),
                    F.lit("<p>If you did not make this transaction, contact your bank.</p></body></html>"))
    return alerts.select(
        batch.cast("bigint").alias("batch_id"), "alert_id", "alert_type",
        F.col("customer_email").alias("recipient"),
        F.concat(F.lit(subject + " "), F.coalesce(F.col("alert_id"), F.lit(""))).alias("subject"),
        body.alias("body"), _status().alias("status"))


def render_high_value(alerts: DataFrame, batch_id: int | Column = 0) -> DataFrame:
    """Outbox rows for over-limit alerts."""
    return _message(alerts, batch_id, "High-value transaction alert",
                    "High-value transaction alert", _transaction_rows("city", "country"))


def render_watchlist(alerts: DataFrame, batch_id: int | Column = 0) -> DataFrame:
    """Outbox rows for watchlist alerts."""
    pairs = _transaction_rows("transaction_city", "transaction_country") + [
        ("Transaction type", html_text(F.col("transaction_type"))),
        ("Payment channel", html_text(F.col("payment_channel"))),
        ("International", html_text(yes_no(F.col("is_international")))),
        ("Transaction status", html_text(F.col("transaction_status"))),
        ("Watchlist ID", html_text(F.col("watchlist_id"))),
        ("Watch type", html_text(F.col("watch_type"))),
        ("Risk level", html_text(F.col("risk_level"))),
        ("Action", html_text(F.col("action"))),
        ("Reason code", html_text(F.col("reason_code"))),
        ("Reason", html_text(F.col("reason_description"))),
        ("Effective from", html_text(utc_time_text(F.col("watchlist_effective_from")))),
        ("Reported by", html_text(F.col("reported_by"))),
        ("Reported source", html_text(F.col("reported_source"))),
        ("Watchlist city", html_text(F.col("watchlist_city"))),
        ("Watchlist country", html_text(F.col("watchlist_country"))),
    ]
    return _message(alerts, batch_id, "Card watchlist alert", "Card watchlist alert", pairs)


def notification_counts(outbox: DataFrame) -> DataFrame:
    """Total, ready and rejected messages per batch and alert type."""
    return outbox.groupBy("batch_id", "alert_type").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "READY").alias("ready"),
        F.count_if(F.col("status") == "REJECTED").alias("rejected"))


def write_outbox(messages: DataFrame, path: str) -> None:
    """Write messages partitioned by batch and alert type.

    Dynamic partition overwrite replaces exactly the partitions present in
    ``messages``, so replaying a batch replaces its rows instead of adding
    duplicates.
    """
    (messages.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", "alert_type").parquet(path))
