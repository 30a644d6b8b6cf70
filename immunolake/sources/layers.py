"""A table whose cells are replaced by adding rows over it.

Every change is a layer: the new rows of the cells that it replaces, and a mark for each of
these cells. Readers take a cell's rows from the newest layer that marks it. So a change
writes what it changes and no other row, and ``merge`` later makes one layer of all.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from immunolake.functions.rows import join_with_nulls
from immunolake.plans.sizing import broadcast_if_small
from immunolake.sources.snapshots import Snapshot, SnapshotTable


class LayeredTable:
    """Rows of ``schema`` in a folder, replaced by the ``cell`` columns."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, cell: list[str]):
        self.columns, self.cell = schema.fieldNames(), cell
        stored = StructType([*[StructField(f.name, f.dataType) for f in schema], StructField("is_mark", BooleanType()),
                             StructField("layer", StringType())])
        self.files = SnapshotTable(spark, root, stored, "layer")

    def read(self, snapshot: Snapshot | int | None = None, layers: list[str] | None = None) -> DataFrame:
        """The rows of a snapshot, or those that only some of its layers give."""
        if layers is not None:
            snapshot = snapshot or self.files.snapshot()
            snapshot = replace(snapshot, partitions={f"layer={n}": snapshot.partitions[f"layer={n}"] for n in layers})
        rows = self.files.read(snapshot)
        marks = rows.where("is_mark").groupBy(*self.cell).agg(F.max("layer").alias("newest"))
        current = join_with_nulls(rows.where("not is_mark"), broadcast_if_small(marks), self.cell, "left")
        return current.where("newest is null or layer >= newest").select(*self.columns)

    def _add(self, rows: DataFrame, emptied: set[str]) -> Snapshot:
        base = self.files.snapshot()
        return self.files.replace(rows.withColumn("layer", F.lit(f"{base.version + 1:012d}")), emptied, base=base)

    def replace_cells(self, rows: DataFrame, cells: DataFrame) -> Snapshot:
        """Replace the ``cells`` by ``rows``, which lie in them; a cell without rows is gone."""
        marks = cells.select(*self.cell).distinct().withColumn("is_mark", F.lit(True))
        return self._add(rows.select(*self.columns).withColumn("is_mark", F.lit(False)).unionByName(marks, allowMissingColumns=True), set())

    def replace_in_steps(self, rows: DataFrame, cells: DataFrame) -> dict[int, str]:
        """``replace_cells`` for several changes at once; ``step`` tells to which one a row or cell belongs.

        Returns the layer of each change."""
        base = self.files.snapshot()
        marks = cells.select("step", *self.cell).distinct().withColumn("is_mark", F.lit(True))
        rows = rows.select("step", *self.columns).withColumn("is_mark", F.lit(False)).unionByName(marks, allowMissingColumns=True)
        layer = F.format_string(f"{base.version + 1:012d}-%06d", F.col("step"))
        after = self.files.replace(rows.withColumn("layer", layer).hint("rebalance", "layer"), base=base)
        added = [name.split("=", 1)[1] for name in after.partitions if name not in base.partitions]
        return {int(name.split("-")[1]): name for name in added}

    def merge(self, rows: DataFrame | None = None) -> Snapshot:
        """Make one layer of the whole table, or of ``rows`` in its place."""
        layers = {name.split("=", 1)[1] for name in self.files.snapshot().partitions}
        rows = self.read() if rows is None else rows
        return self._add(rows.select(*self.columns).withColumn("is_mark", F.lit(False)), layers)
