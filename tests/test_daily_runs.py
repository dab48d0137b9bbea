"""Daily customer runs: late changes, changes without a time, repeated and broken-off runs."""

import datetime as dt

import pytest

from cardwatch.operators import changes, refine
from cardwatch.plans import customer_history
from cardwatch.plans.customer_history import CustomerHistory
from cardwatch.plans.customer_refresh import CustomerDimension, refresh_through
from tests.frames import normalized_rows
from tests.rows import T0, customer, customers_df

DAY = T0.date()


def at(days: float) -> dt.datetime:
    return dt.datetime.combine(DAY, dt.time(), dt.timezone.utc) + dt.timedelta(days=days)


def rows_of(df):
    return normalized_rows([tuple(r) for r in df.collect()], df.columns)


@pytest.fixture
def base(spark):
    return customers_df(spark, [customer(f"C{i}", city="Pune", update_timestamp=at(-9)) for i in range(5)]
                        + [customer("UNTIMED", city="Pune", update_timestamp=None)])


@pytest.fixture
def updates(spark):
    return customers_df(spark, [
        customer("C1", city="Delhi", update_timestamp=at(0.5)), customer("C1", city="Agra", update_timestamp=at(2.5)),
        customer("C1", city="Agra", update_timestamp=at(2.5)),  # fetched twice
        customer("C2", city="Surat", update_timestamp=at(-20)),  # older than the stored version
        customer("UNTIMED", city="Delhi", update_timestamp=None), customer("NEW1", city="Goa", update_timestamp=None),
        customer("NEW2", city="Goa", update_timestamp=at(-30)), customer(None, city="Goa", update_timestamp=at(1))])


def test_refresh_uses_changes_that_no_cursor_reaches(spark, tmp_path, base, updates):
    found = refresh_through(spark, str(tmp_path), base, updates, DAY, DAY + dt.timedelta(days=3))
    assert rows_of(found) == rows_of(refine.clean_customers(changes.apply_changes(base, updates)))
    cities = {r.customer_id: r.city for r in found.collect()}
    assert (cities["UNTIMED"], cities["NEW1"], cities["NEW2"], cities["C2"]) == ("Delhi", "Goa", "Goa", "Pune")


def test_day_with_only_untimed_changes_publishes(spark, tmp_path, base):
    dimension = CustomerDimension(spark, str(tmp_path))
    dimension.initial_load(base, DAY)
    dimension.run_day(customers_df(spark, []), DAY)
    dimension.run_day(customers_df(spark, [customer("NEW1", update_timestamp=None)]), DAY + dt.timedelta(days=1))
    assert "NEW1" in {r.customer_id for r in dimension.silver().collect()}


def test_unreadable_open_dates_are_counted_while_silver_is_written(spark, tmp_path, monkeypatch):
    """Customers without an id are not counted; an empty source has none."""
    source = customers_df(spark, [customer("C1", account_open_date="soon"), customer("C2", account_open_date=None),
                                  customer("C3", account_open_date="2020-1-1"), customer(None, account_open_date="soon")])

    def second_pass(*args):
        raise AssertionError("the customers are read again")

    for name, rows, unparsed in (("some", source, 2), ("none", source.limit(0), 0)):
        dimension = CustomerDimension(spark, f"{tmp_path}/{name}")
        with monkeypatch.context() as patch:
            patch.setattr(type(source), "agg", second_pass)
            dimension.initial_load(rows, DAY)
        assert dimension.latest().unparsed_open_dates == unparsed


def test_history_equals_all_versions_at_once(spark, tmp_path, base, updates, monkeypatch):
    expected = rows_of(changes.customer_versions(base, updates))
    history = CustomerHistory(spark, str(tmp_path), buckets=3)
    history.initial_load(base, DAY)

    def crash(log, *values):
        raise RuntimeError("made-up crash")

    for n in range(4):
        day = DAY + dt.timedelta(days=n)
        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up crash"):
            patch.setattr(customer_history.RunLog, "record", crash)
            history.run_day(updates, day)
        history.run_day(updates, day)
        done = rows_of(history.versions())
        history.run_day(updates, day)
        history.initial_load(base, DAY)
        assert rows_of(history.versions()) == done
    assert done == expected


def test_late_version_moves_its_neighbours(spark, tmp_path, base):
    history = CustomerHistory(spark, str(tmp_path), buckets=2)
    history.initial_load(base, DAY)
    history.run_day(customers_df(spark, [customer("C1", city="Agra", update_timestamp=at(-20)),
                                         customer("C1", city="Delhi", update_timestamp=at(0.5))]), DAY)
    found = {r.city: (r.valid_to, r.is_current) for r in history.versions().filter("customer_id = 'C1'").collect()}
    assert found == {"Agra": (at(-9).replace(tzinfo=None), False), "Pune": (at(0.5).replace(tzinfo=None), False),
                     "Delhi": (None, True)}
    # The other customers' buckets were not written again unless they share C1's.
    assert len(set(history.log.latest().folders.values())) == 2
