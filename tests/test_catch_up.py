"""Landing and ingesting watchlist entries that are missing, also after a stop midway."""

import json

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import refine
from cardwatch.plans import watchlist_catch_up
from cardwatch.plans.watchlist_catch_up import WatchlistCatchUp
from cardwatch.schemas import LANDED_FILE, WATCHLIST_FIELDS
from tests.rows import T0


def record(number, **fields):
    return {f: None for f in WATCHLIST_FIELDS} | {"watchlist_id": f"WL{number:08d}", "entity_id": f"made up {number}"} | fields


@pytest.fixture
def source(spark):
    return spark.createDataFrame([tuple(record(n).values()) for n in range(1, 21)],
                                 ", ".join(f"{f} string" for f in WATCHLIST_FIELDS))


@pytest.fixture
def earlier(spark):
    """Entries 1 to 10 without the third; the second landed twice."""
    bodies = [record(n) for n in (1, 2, 4, 5, 6, 7, 8, 9, 10)] + [record(2, entity_id="later")]
    return spark.createDataFrame([(f"old/{i}", T0, json.dumps(b)) for i, b in enumerate(bodies)], LANDED_FILE)


def entries(df):
    return {int(r.watchlist_id[2:]): (r.entity_id, r.newly_landed) for r in df.collect()}


def test_missing_entries_land_once(spark, tmp_path, source, earlier):
    job = WatchlistCatchUp(spark, str(tmp_path), earlier)
    found = entries(job.run(source))
    assert sorted(found) == [n for n in range(1, 21) if n != 3] and found[2] == ("LATER", False)
    assert {n for n, (_, new) in found.items() if new} == set(range(11, 21)) and found[15][0] == "MADE UP 15"
    files = job.files().filter("body != ''").count()
    assert files == 20
    again = entries(WatchlistCatchUp(spark, str(tmp_path), earlier).run(source))
    assert {n: e for n, (e, _) in again.items()} == {n: e for n, (e, _) in found.items()}
    assert not any(new for _, new in again.values()) and job.files().filter("body != ''").count() == files


def test_stopped_export_resumes(spark, tmp_path, source, earlier, monkeypatch):
    """The made-up crash comes after half of the files, the newest ones, have landed."""
    def half(records, path):
        watchlist_catch_up_write(records.filter("watchlist_id > 'WL00000015'"), path)
        raise RuntimeError("made-up crash")

    watchlist_catch_up_write = watchlist_catch_up.write_records
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up crash"):
        patch.setattr(watchlist_catch_up, "write_records", half)
        WatchlistCatchUp(spark, str(tmp_path), earlier).run(source)
    job = WatchlistCatchUp(spark, str(tmp_path), earlier)
    found = entries(job.run(source))
    assert {n for n, (_, new) in found.items() if new} == set(range(11, 21))
    assert job.files().filter("body != ''").count() == 20


@pytest.mark.parametrize("body, city", [
    ('{"extra": {"city": 1.5}, "city": 2.50}', "2.50"), ('{"city": 2.50, "extra": [{"city": 7}]}', "2.50"),
    ('{"a": "\\"city\\": 3 {", "city" :\n 1.0e5}', "1.0e5"), ('{"city": "12.0"}', "12.0"), ('{"extra": {"city": 1}}', None),
    ('{"city": 12345678901234567890.10}\n ', "12345678901234567890.10")])
def test_numbers_keep_their_own_digits(spark, body, city):
    row = refine.land_watchlist(spark.createDataFrame([("f", T0, body)], LANDED_FILE)).first()
    assert row.city == city


@pytest.mark.parametrize("body", ['{"city": "x"} more', '{"city": "x"} "y"', '{"city": "x"}{"city": "y"}', '{"city": "x"'])
def test_incomplete_objects_are_rescued_whole(spark, body):
    row = refine.land_watchlist(spark.createDataFrame([("f", T0, body)], LANDED_FILE)).select(
        F.coalesce(*WATCHLIST_FIELDS).alias("any"), "_rescued_data").first()
    assert (row.any, row._rescued_data) == (None, body)
