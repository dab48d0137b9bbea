"""Customer changes: merge laws, versions, the daily refresh, change fetches."""

import datetime as dt

from pyspark.sql import functions as F

from cardwatch.operators import changes
from cardwatch.plans import batch
from cardwatch.plans.inputs import Inputs
from tests.frames import normalized_rows
from tests.rows import T0, customer, customers_df


def rows_of(df):
    return normalized_rows([tuple(r) for r in df.collect()], df.columns)


def test_latest_image_wins_and_changes_win_ties(spark):
    later = T0 + dt.timedelta(days=1)
    base = customers_df(spark, [customer("A", city="Pune"), customer("B", city="Goa", update_timestamp=None),
                                customer("C", city="Agra"), customer(None)])
    upd = customers_df(spark, [customer("A", city="Delhi", update_timestamp=later),
                               customer("B", city="Leh", update_timestamp=T0),
                               customer("C", city="Kochi"),  # same time as base: change wins
                               customer("D", city="Surat")])
    got = {r.customer_id: r.city for r in changes.apply_changes(base, upd).collect()}
    assert got == {"A": "Delhi", "B": "Leh", "C": "Kochi", "D": "Surat"}


def test_merge_is_idempotent_and_order_free(spark, data_dir):
    raw = Inputs(spark, f"{data_dir}/odd").raw
    base, upd = raw.cardholders(), raw.cardholder_updates()
    once = changes.apply_changes(base, upd)
    twice = changes.apply_changes(once, upd)
    shuffled = changes.apply_changes(base, upd.orderBy(F.rand(3)).repartition(5))
    assert rows_of(once) == rows_of(twice) == rows_of(shuffled)


def test_versions_tile_time_and_end_in_the_current_row(spark, data_dir):
    inputs = Inputs(spark, f"{data_dir}/odd")
    versions = inputs.customer_versions
    current = versions.filter("is_current").drop("valid_from", "valid_to", "is_current")
    assert versions.groupBy("customer_id").agg(F.count_if("is_current").alias("n")).filter("n != 1").count() == 0
    gaps = (versions.alias("a").join(versions.alias("b"), "customer_id")
            .filter((F.col("a.valid_to") == F.col("b.valid_from"))).count())
    assert gaps == versions.filter(~F.col("is_current")).count()
    timed_current = inputs.customers_current.filter(F.col("update_timestamp").isNotNull())
    assert rows_of(current) == rows_of(timed_current)


def test_daily_refresh_ends_at_the_full_merge(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    store = str(tmp_path / "customers")
    refreshed = batch.customers_daily_refresh(spark, root, store).drop("silver_ingestion_timestamp")
    expected = batch.customers_silver(spark, root).drop("silver_ingestion_timestamp")
    assert rows_of(refreshed) == rows_of(expected)
    again = batch.customers_daily_refresh(spark, root, store).drop("silver_ingestion_timestamp")
    assert rows_of(again) == rows_of(expected)  # repeating every day changes nothing


def test_change_fetch_is_inclusive(spark):
    upd = customers_df(spark, [customer("A", update_timestamp=T0), customer("B", update_timestamp=None),
                               customer("C", update_timestamp=T0 - dt.timedelta(seconds=1))])
    from cardwatch.sources.database import changes_since
    assert [r.customer_id for r in changes_since(upd, T0).collect()] == ["A"]


def test_full_load_replaces_without_duplicating(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    store = str(tmp_path / "bronze_customers")
    first = batch.load_customers_bronze(spark, root, store)
    second = batch.load_customers_bronze(spark, root, store)
    source = Inputs(spark, root).raw.cardholders()
    assert first.count() == second.count() == source.count()
    assert rows_of(second.drop("ingestion_timestamp")) == rows_of(source)


def test_refresh_records_unparsed_open_dates(spark, data_dir, tmp_path):
    from cardwatch.plans.customer_refresh import CustomerDimension
    store = str(tmp_path / "customers")
    batch.customers_daily_refresh(spark, f"{data_dir}/odd", store)
    latest = CustomerDimension(spark, store).latest()
    current = Inputs(spark, f"{data_dir}/odd").customers_current
    expected = current.filter("account_open_date IS NOT NULL AND try_to_date(account_open_date, 'yyyy-MM-dd') IS NULL").count()
    assert latest.unparsed_open_dates == expected > 0
