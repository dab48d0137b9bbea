"""Plan shape: no Python in batch jobs, pruned scans, skew-safe history."""

import pytest

from cardwatch.plans import batch


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["high_value_alerts", "watchlist_alerts", "fraud_scores", "counts_sliding",
                                  "customer_sessions", "deduplicated_transactions", "shared_cards"])
def test_batch_jobs_run_no_python(spark, data_dir, name):
    text = plan(getattr(batch, name)(spark, f"{data_dir}/sf0.001"))
    assert "Python" not in text and "ArrowEval" not in text


def test_dimension_scan_reads_only_needed_columns(spark, data_dir):
    df = batch.merchant_risk_exposure(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "merchants" in line and "ReadSchema" in line]
    assert scans and all("merchant_name" not in line for line in scans)


def test_silver_filters_reach_the_parse_not_a_second_pass(spark, data_dir):
    text = plan(batch.transactions_silver(spark, f"{data_dir}/sf0.001"))
    assert text.count("FileScan") == 1


def test_history_shuffles_by_customer_and_time_bucket(spark, data_dir):
    text = plan(batch.history_features(spark, f"{data_dir}/sf0.001"))
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert any("customer_id" in line and "_bucket" in line for line in exchanges)


BATCH_JOBS = [name for name in dir(batch)
              if not name.startswith("_") and callable(getattr(batch, name))
              and getattr(getattr(batch, name), "__module__", "") == batch.__name__
              and name not in ("customers_daily_refresh", "linked_customer_groups", "load_customers_bronze",
                               "dimension_backfill_export", "customer_changes_since")]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_cross_joins_or_python_anywhere(spark, data_dir, name):
    text = plan(getattr(batch, name)(spark, f"{data_dir}/sf0.001"))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in text, f"{name} plans {forbidden}"


def test_change_fetch_cursor_reaches_the_scan(spark, data_dir):
    text = plan(batch.customer_changes_since(spark, f"{data_dir}/sf0.001"))
    scan = [line for line in text.splitlines() if "FileScan" in line][0]
    assert "PushedFilters: [IsNotNull(update_timestamp), GreaterThanOrEqual(update_timestamp" in scan
