"""Jobs over a refined warehouse give the same rows as jobs over raw tables."""

import pytest

from cardwatch.plans import batch
from cardwatch.plans.refined import refine_all, use_refined
from tests.frames import normalized_rows

JOBS = ["high_value_alerts", "watchlist_active_alerts", "fraud_scores", "counts_sliding",
        "customer_sessions", "transactions_quality_report", "watchlist_quality_report", "shared_cards"]


def rows_of(df):
    return normalized_rows([tuple(r) for r in df.collect()], df.columns)


@pytest.fixture(scope="module")
def warehouse(spark, data_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warehouse"))
    refine_all(spark, f"{data_dir}/odd", path)
    return path


@pytest.mark.parametrize("name", JOBS)
def test_refined_tables_give_the_same_rows(spark, data_dir, warehouse, name):
    root = f"{data_dir}/odd"
    use_refined(spark, None)
    from_raw = rows_of(getattr(batch, name)(spark, root))
    use_refined(spark, warehouse)
    try:
        stored = getattr(batch, name)(spark, root)
        assert rows_of(stored) == from_raw
    finally:
        use_refined(spark, None)


def test_refined_scan_is_pruned_and_skips_parsing(spark, data_dir, warehouse):
    use_refined(spark, warehouse)
    try:
        df = batch.counts_tumbling(spark, f"{data_dir}/odd")
        text = df._jdf.queryExecution().executedPlan().toString()
    finally:
        use_refined(spark, None)
    assert "from_json" not in text
    assert "ReadSchema: struct<transaction_timestamp:timestamp>" in text


def test_warehouse_of_another_folder_is_ignored(spark, data_dir, warehouse):
    use_refined(spark, warehouse)
    try:
        df = batch.counts_tumbling(spark, f"{data_dir}/sf0.001")
        assert "from_json" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        use_refined(spark, None)
