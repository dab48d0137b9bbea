"""Merging a table's small files while it is written, read and followed."""

import pytest
from pyspark.sql.types import LongType, StringType, StructType

from cardwatch.streaming import live_table
from cardwatch.streaming.live_table import LiveTable

SCHEMA = StructType().add("n", LongType()).add("name", StringType())


@pytest.fixture
def table(spark, tmp_path):
    return LiveTable(spark, str(tmp_path / "table"), SCHEMA, ["n"], file_rows=25)


def batch(spark, number, size=5):
    return spark.createDataFrame([(number * 100 + i, None) for i in range(size)], SCHEMA).coalesce(1)


def numbers(df):
    return sorted(r.n for r in df.collect())


def expected(batches, size=5):
    return [b * 100 + i for b in range(batches) for i in range(size)]


def test_files_follow_the_size_and_old_readers_go_on(spark, table, monkeypatch):
    monkeypatch.setattr(live_table, "GROUP", 4)
    assert numbers(table.read()) == []
    for b in range(12):
        table.append(batch(spark, b), b)
        if b == 6:
            before = table.read()
        if b % 3 == 2:
            table.compact()
    assert numbers(before) == expected(7)
    assert numbers(table.read()) == expected(12)
    assert len(table.read().inputFiles()) <= 4  # 60 rows of at most 25 to a file
    table.compact()
    table.append(batch(spark, 11), 11)  # a repeated batch
    assert numbers(table.read()) == expected(12)


def test_a_compaction_that_stops_midway_changes_nothing(spark, table, monkeypatch):
    for b in range(4):
        table.append(batch(spark, b), b)
    record = table.versions.record
    monkeypatch.setattr(table.versions, "record", lambda *values: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        table.compact()
    assert numbers(table.read()) == expected(4)
    monkeypatch.setattr(table.versions, "record", record)
    table.compact()
    assert numbers(table.read()) == expected(4) and len(table.folders()) == 1


def test_followers_get_every_row_once(spark, table, tmp_path):
    seen = {"early": [], "late": []}

    def follow(who):
        query = table.follow(lambda rows, number: seen[who].extend(numbers(rows)), str(tmp_path / who))
        query.awaitTermination()
        assert query.exception() is None

    for b in range(9):
        table.append(batch(spark, b), b)
        if b % 4 == 1:
            follow("early")
        if b % 3 == 2:
            table.compact()
    follow("early")
    follow("late")
    assert sorted(seen["early"]) == sorted(seen["late"]) == expected(9)
