"""Batch jobs. Each takes (spark, root): ``root`` is a folder holding the raw
input tables (see :class:`cardwatch.sources.tables.RawTables`), and the job
returns its result as a DataFrame without running it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.expectations import TRANSACTION_EXPECTATIONS
from cardwatch.operators import (
    alerts, dashboard, encode, history, investigations, metrics, notifications, quality,
    refine, scoring, watchlist_export,
)
from cardwatch.plans.customer_history import CustomerHistory
from cardwatch.plans.customer_refresh import refresh_days, refresh_through
from cardwatch.plans.snapshots import SnapshotTable
from cardwatch.plans.inputs import Inputs
from cardwatch.plans.replay import MessageHistory
from cardwatch.plans.watchlist_catch_up import WatchlistCatchUp
from cardwatch.session import new_run_folder
from cardwatch.sources import csvfiles, database

# Default cursor of the daily incremental customer fetch.
DEFAULT_CHANGES_SINCE = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


# -- transactions -----------------------------------------------------------

def transactions_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Broker messages landed with key and value as text and a load time."""
    return Inputs(spark, root).transactions_bronze


def transactions_silver(spark: SparkSession, root: str) -> DataFrame:
    """Parsed transactions that carry all four required ids."""
    return Inputs(spark, root).transactions_silver


def transactions_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations of each transaction expectation over all messages."""
    return quality.transactions_quality_report(Inputs(spark, root).transactions_parsed)


def payload_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Fields and JSON types that producers really send."""
    return quality.payload_drift_report(Inputs(spark, root).transactions_bronze)


def rejected_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Messages the silver load drops, with the rules they fail."""
    return quality.rejected_transactions(Inputs(spark, root).transactions_bronze, TRANSACTION_EXPECTATIONS)


def transaction_messages_encode(spark: SparkSession, root: str) -> DataFrame:
    """Silver transactions encoded as keyed JSON messages for publishing."""
    return encode.encode_messages(Inputs(spark, root).transactions_silver)


def transactions_replay(spark: SparkSession, root: str, start: dt.datetime | None = None,
                        end: dt.datetime | None = None, days: int = 7) -> DataFrame:
    """Messages of a period as if they happened again ``days`` later, to try new rules on real traffic."""
    history = MessageHistory(spark, new_run_folder(spark, "transactions_replay"))
    history.keep(Inputs(spark, root).transactions_bronze)
    return history.replay(start, end, days)


# -- customers --------------------------------------------------------------

def customers_bronze_load(spark: SparkSession, root: str) -> DataFrame:
    """The full daily load of the source customer table, unchanged."""
    i = Inputs(spark, root)
    return refine.land_customers(i.raw.cardholders(), i.now)


def customer_changes_since(spark: SparkSession, root: str,
                           since: dt.datetime = DEFAULT_CHANGES_SINCE) -> DataFrame:
    """Source customer rows changed at or after ``since``."""
    return database.changes_since(Inputs(spark, root).raw.cardholder_updates(), since)


def customers_current(spark: SparkSession, root: str) -> DataFrame:
    """One current row per customer after applying all change fetches."""
    return Inputs(spark, root).customers_current


def customers_silver(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned customer dimension."""
    return Inputs(spark, root).customers_silver


def customer_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct customer version with its validity interval."""
    return Inputs(spark, root).customer_versions


def customers_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the customer expectations over all source rows."""
    raw = Inputs(spark, root).raw
    return quality.customers_quality_report(raw.cardholders(), raw.cardholder_updates())


def dimension_backfill_export(spark: SparkSession, root: str, column: str = "contact_email",
                              value: str = "alerts@example.com", out_path: str | None = None) -> DataFrame:
    """Merchants with a constant column added, exported as CSV with a header.

    The export goes to ``out_path`` (a fresh folder below the checkpoint
    root when omitted); the rows read back from it are returned.
    """
    merchants = Inputs(spark, root).merchants
    out = encode.with_constant_column(merchants, column, value)
    path = out_path or new_run_folder(spark, "dimension_backfill_export")
    csvfiles.write_csv(out, path)
    return csvfiles.read_csv(spark, path, out.schema)


# -- watchlist ----------------------------------------------------------------

def watchlist_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Landed watchlist files as bronze rows, misfit content rescued."""
    return Inputs(spark, root).watchlist_bronze


def watchlist_silver(spark: SparkSession, root: str) -> DataFrame:
    """Normalised watchlist rows."""
    return Inputs(spark, root).watchlist_silver


def watchlist_current(spark: SparkSession, root: str) -> DataFrame:
    """One entry per watchlist id, from the latest landed file."""
    return Inputs(spark, root).watchlist_current


def watchlist_rescued_fields(spark: SparkSession, root: str) -> DataFrame:
    """Landed files whose content did not fit the schema."""
    return quality.watchlist_rescued_fields(Inputs(spark, root).watchlist_bronze)


def watchlist_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of malformed, rescued, id-less and undated watchlist files."""
    return quality.watchlist_quality_report(Inputs(spark, root).watchlist_bronze)


def watchlist_high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """The largest watchlist id number already landed."""
    return watchlist_export.high_water_mark(Inputs(spark, root).raw.watchlist_landed())


def watchlist_resume_export(spark: SparkSession, root: str) -> DataFrame:
    """Source entries beyond the high-water mark as one-line JSON records."""
    raw = Inputs(spark, root).raw
    return watchlist_export.resume_export(raw.watchlist_source(), raw.watchlist_landed())


# -- alerts -------------------------------------------------------------------

def high_value_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose amount exceeds the customer's limit."""
    i = Inputs(spark, root)
    return alerts.high_value_alerts(i.transactions_silver, i.customers_silver, i.now)


def high_value_alerts_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Over-limit alerts against the customer version in force at the time."""
    i = Inputs(spark, root)
    return alerts.high_value_alerts_as_of(i.transactions_silver, i.customer_versions, i.now)


def watchlist_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every pairing of a transaction with a watchlist entry for its card."""
    i = Inputs(spark, root)
    return alerts.watchlist_alerts(i.transactions_silver, i.watchlist_silver, i.customers_silver, i.now)


def watchlist_entity_matches(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose device, merchant or customer is on the watchlist."""
    i = Inputs(spark, root)
    return alerts.entity_matches(i.transactions_silver, i.watchlist_current)


def watchlist_active_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Watchlist alerts for active entries already in effect, each entry once."""
    i = Inputs(spark, root)
    return alerts.active_watchlist_alerts(i.transactions_silver, i.watchlist_current,
                                          i.customers_silver, i.now)


def high_value_outbox(spark: SparkSession, root: str) -> DataFrame:
    """One rendered message per over-limit alert (batch 0)."""
    return notifications.render_high_value(high_value_alerts(spark, root), 0)


def watchlist_outbox(spark: SparkSession, root: str) -> DataFrame:
    """One rendered message per watchlist alert (batch 0)."""
    return notifications.render_watchlist(watchlist_alerts(spark, root), 0)


def notification_counts(spark: SparkSession, root: str) -> DataFrame:
    """Total, ready and rejected outbox messages per batch and alert type."""
    outbox = high_value_outbox(spark, root).unionByName(watchlist_outbox(spark, root))
    return notifications.notification_counts(outbox)


# -- time series and dashboards ---------------------------------------------

def counts_tumbling(spark: SparkSession, root: str) -> DataFrame:
    """Transactions per one-minute event-time window."""
    return metrics.count_by_window(Inputs(spark, root).transactions_silver, "1 minute")


def counts_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Transactions per five-minute window sliding by one minute."""
    return metrics.count_by_window(Inputs(spark, root).transactions_silver, "5 minutes", "1 minute")


def alerts_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Alerts per hour and type with the customers affected."""
    return metrics.alerts_by_hour(high_value_alerts(spark, root), watchlist_alerts(spark, root))


def transactions_by_channel_hour(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and amounts per hour, channel and currency."""
    return metrics.transactions_by_channel_hour(Inputs(spark, root).transactions_silver)


def top_alerting_merchants(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The merchant names with the most alerts of either type."""
    return metrics.top_alerting_merchants(high_value_alerts(spark, root), watchlist_alerts(spark, root), k)


def daily_customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, day and currency: count, total and largest amount."""
    return metrics.daily_customer_spend(Inputs(spark, root).transactions_silver)


def currency_totals_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day and currency: transactions, total and distinct customers."""
    return metrics.currency_totals_daily(Inputs(spark, root).transactions_silver)


def merchant_risk_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per day, merchant risk and blacklist flag: transactions and customers."""
    i = Inputs(spark, root)
    return metrics.merchant_risk_exposure(i.transactions_silver, i.merchants)


def approx_distinct_cards_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct cards per hour."""
    return metrics.approx_distinct_cards_per_window(Inputs(spark, root).transactions_silver)


def approx_amount_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Estimated rupee amount quantiles per merchant category."""
    return metrics.approx_amount_quantiles_by_category(Inputs(spark, root).transactions_silver)


# -- investigations -----------------------------------------------------------

def duplicate_transaction_ids(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids on several rows: retries or reused ids."""
    return investigations.duplicate_transaction_ids(Inputs(spark, root).transactions_silver)


def deduplicated_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Silver transactions without producer retries."""
    return investigations.deduplicate_transactions(Inputs(spark, root).transactions_silver)


def late_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions that reached the broker more than five minutes late."""
    return investigations.late_transactions(Inputs(spark, root).transactions_silver)


def unknown_customer_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose customer is missing from the dimension."""
    i = Inputs(spark, root)
    return investigations.unknown_customer_transactions(i.transactions_silver, i.customers_silver)


def unknown_merchant_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose merchant is missing from the merchant list."""
    i = Inputs(spark, root)
    return investigations.unknown_merchant_transactions(i.transactions_silver, i.merchants)


def shared_cards(spark: SparkSession, root: str) -> DataFrame:
    """Cards used under more than one customer id."""
    i = Inputs(spark, root)
    return investigations.shared_cards(i.transactions_silver, i.customers_silver)


def linked_customer_groups(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Customer ids connected through shared cards or devices."""
    work = work_dir or new_run_folder(spark, "linked_customer_groups")
    return investigations.linked_customer_groups(spark, Inputs(spark, root).transactions_silver, work)


def customer_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions split by gaps over thirty minutes."""
    return history.customer_sessions(Inputs(spark, root).transactions_silver)


# -- scoring --------------------------------------------------------------------

def scoring_context(spark: SparkSession, root: str) -> DataFrame:
    """Customer and merchant facts per transaction, and the derived flag."""
    i = Inputs(spark, root)
    return scoring.scoring_context(i.transactions_silver, i.customers_silver, i.merchants)


def international_flag_check(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose sent international flag disagrees with the derived one."""
    return scoring.international_flag_check(scoring_context(spark, root))


def history_features(spark: SparkSession, root: str) -> DataFrame:
    """Previous city and gap, and burst flags, per transaction."""
    return history.history_features(Inputs(spark, root).transactions_silver)


def fraud_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction scored against the eight weighted rules."""
    i = Inputs(spark, root)
    return scoring.fraud_scores(i.transactions_silver, i.customers_silver, i.merchants)


def fired_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every rule that fired on every transaction."""
    i = Inputs(spark, root)
    return scoring.fired_rules(i.transactions_silver, i.customers_silver, i.merchants)


def fraud_rule_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What switching off each fraud rule would change across all transactions."""
    i = Inputs(spark, root)
    return scoring.rule_backtest(i.transactions_silver, i.customers_silver, i.merchants)


def rule_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each rule fires, with its share of transactions."""
    i = Inputs(spark, root)
    return scoring.rule_hit_counts(i.transactions_silver, i.customers_silver, i.merchants)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, span, mean rate and flagged share of a scoring run."""
    return scoring.run_summary(fraud_scores(spark, root))


def score_distribution_daily(spark: SparkSession, root: str) -> DataFrame:
    """Transactions per day and fraud score band."""
    return scoring.score_distribution_daily(fraud_scores(spark, root))


def top_risky_customers(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The customers flagged most often."""
    return scoring.top_risky_customers(fraud_scores(spark, root), k)


def customer_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: activity span, top score, flags and alerts."""
    return scoring.customer_risk_profile(fraud_scores(spark, root), high_value_alerts(spark, root),
                                         watchlist_alerts(spark, root))


def merchant_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant: volume, reach, flagged share and mean score."""
    i = Inputs(spark, root)
    scored = scoring.fraud_scores(i.transactions_silver, i.customers_silver, i.merchants,
                                  keep=("card_number",))
    return scoring.merchant_activity_summary(scored, i.merchants)


# -- jobs over several tables ---------------------------------------------------

FIRST_REFRESH_DAY = dt.date(2026, 3, 2)


def customers_daily_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Daily customer runs from FIRST_REFRESH_DAY through the day of the
    latest change; returns the silver snapshot the last run published."""
    raw = Inputs(spark, root).raw
    updates = raw.cardholder_updates()
    store = store or new_run_folder(spark, "customers_daily_refresh")
    return refresh_through(spark, store, raw.cardholders(), updates, FIRST_REFRESH_DAY,
                           refresh_days(updates, FIRST_REFRESH_DAY)[-1])


def customer_history_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The customer history after a daily run for each day from FIRST_REFRESH_DAY on."""
    raw = Inputs(spark, root).raw
    history = CustomerHistory(spark, store or new_run_folder(spark, "customer_history_refresh"))
    history.initial_load(raw.cardholders(), FIRST_REFRESH_DAY)
    for day in refresh_days(raw.cardholder_updates(), FIRST_REFRESH_DAY):
        history.run_day(raw.cardholder_updates(), day)
    return history.versions()


def watchlist_catch_up(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The watchlist once all entries beyond the high-water mark have landed too."""
    raw = Inputs(spark, root).raw
    return WatchlistCatchUp(spark, store or new_run_folder(spark, "watchlist_catch_up"),
                            raw.watchlist_landed()).run(raw.watchlist_source())


def compromised_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Merchants where cards were used before they were put on the watchlist."""
    i = Inputs(spark, root)
    return investigations.compromised_merchants(i.transactions_silver, i.watchlist_silver)


def watchlist_match_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per watchlist entry: transactions its entity matched, and when."""
    i = Inputs(spark, root)
    return investigations.watchlist_match_coverage(i.watchlist_current, i.transactions_silver)


def executive_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Hourly monitoring panel over silver and gold tables."""
    i = Inputs(spark, root)
    scores = scoring.fraud_scores(i.transactions_silver, i.customers_silver, i.merchants)
    return dashboard.executive_dashboard(i.transactions_silver, high_value_alerts(spark, root), watchlist_alerts(spark, root), scores)


def spend_outside_preferred_range(spark: SparkSession, root: str) -> DataFrame:
    """Transactions outside the customer's preferred spending range."""
    i = Inputs(spark, root)
    return investigations.spend_outside_preferred_range(i.transactions_silver, i.customers_silver)


def load_customers_bronze(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Run the daily full load: replace the bronze customer table under
    ``store`` with the source rows and return the published content."""
    table = SnapshotTable(spark, store)
    table.publish(customers_bronze_load(spark, root))
    return table.read()
