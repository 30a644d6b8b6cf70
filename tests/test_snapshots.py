"""Snapshot tables: readers see a whole change or none of it."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from immunolake.sources.snapshots import AlreadyThere, SnapshotTable

SCHEMA = StructType([StructField("n", LongType()), StructField("code", StringType())])


@pytest.fixture
def table(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "table"), SCHEMA, "code")
    assert table.read().count() == 0
    table.replace(spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, "c/d e=%"), (5, "")], SCHEMA), about={"by": "first"})
    return table


def rows(frame):
    return sorted(map(tuple, frame.collect()))


def test_a_commit_replaces_and_empties_partitions(spark, table):
    old = table.read()
    snapshot = table.replace(spark.createDataFrame([(9, "b"), (8, "new")], SCHEMA), emptied={"b", "c/d e=%", "absent"}, about={"n": 2})
    assert rows(table.read()) == [(1, "a"), (5, ""), (8, "new"), (9, "b")]
    assert rows(old) == rows(table.read(1)) == [(1, "a"), (2, "b"), (3, "b"), (4, "c/d e=%"), (5, "")]
    assert table.snapshot() == snapshot and snapshot.about == {"by": "first", "n": 2}


def test_a_writer_that_stops_before_its_commit_changes_nothing(spark, table, monkeypatch):
    before = rows(table.read())
    monkeypatch.setattr(table, "commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        table.replace(spark.createDataFrame([(9, "b")], SCHEMA), emptied={"a"})
    assert rows(SnapshotTable(spark, table.root, SCHEMA, "code").read()) == before


def test_of_two_writers_with_one_base_the_second_fails(spark, table):
    base = table.snapshot()
    table.replace(spark.createDataFrame([(9, "b")], SCHEMA), base=base)
    with pytest.raises(AlreadyThere):
        table.replace(spark.createDataFrame([(7, "a")], SCHEMA), base=base)
    assert rows(table.read()) == [(1, "a"), (4, "c/d e=%"), (5, ""), (9, "b")]


def test_an_earlier_snapshot_can_be_brought_back(spark, table):
    before = table.snapshot()
    after = table.replace(spark.createDataFrame([(9, "b")], SCHEMA), emptied={"a"})
    table.commit(replace(before, version=after.version + 1))
    assert rows(table.read()) == rows(table.read(before.version))
