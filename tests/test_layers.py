"""Changes laid over a table."""

from __future__ import annotations

from pyspark.sql import functions as F

from immunolake.sources.layers import LayeredTable

ROWS = "place string, year long, n double"
CELLS = "place string, year long"


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_a_change_writes_only_its_cells(spark, tmp_path):
    first = [(p, y, float(i)) for p in "abc" for y in range(2000, 2010) for i in range(3)]
    table = LayeredTable(spark, str(tmp_path / "t"), spark.createDataFrame([], ROWS).schema, ["place", "year"])
    table.merge(spark.createDataFrame(first, ROWS))
    base = table.files.snapshot()
    kept = [r for r in first if r[:2] not in {("a", 2001), ("b", 2002)}]

    # One cell gets other rows, one loses all of its rows, one is new.
    new = [("a", 2001, 7.0), ("z", 1999, None)]
    after = table.replace_cells(spark.createDataFrame(new, ROWS), spark.createDataFrame([("a", 2001), ("b", 2002), ("z", 1999)], CELLS))
    assert rows(table.read()) == sorted(kept + new, key=repr)
    assert base.partitions.items() < after.partitions.items()  # the earlier files stay in use as they are
    added, = after.partitions.keys() - base.partitions.keys()
    assert table.files.read(after).where(F.col("layer") == added.split("=")[1]).count() == 2 + 3

    # The newest change of a cell counts.
    table.replace_cells(spark.createDataFrame([("b", 2002, 1.0)], ROWS), spark.createDataFrame([("a", 2001), ("b", 2002)], CELLS))
    want = sorted(kept + [("b", 2002, 1.0), ("z", 1999, None)], key=repr)
    assert rows(table.read()) == want
    assert len(table.merge().partitions) == 1 and rows(table.read()) == want
    assert rows(table.read(base)) == sorted(first, key=repr)
