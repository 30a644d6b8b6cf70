"""Partitioned tables that change in one step.

A writer puts the partitions that it replaces into a folder of its own, then publishes the
next snapshot: a small file that names the folder of every partition. Readers take the newest
snapshot, so they see all of a change or nothing of it, also if the writer stops half-way,
and a frame that is being read keeps its files. A snapshot has one line for each partition,
as a catalog would.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from immunolake.sources.files import AlreadyThere, children, publish_text


@dataclass
class Snapshot:
    """The partitions of a table (subfolder by name) and what their writer noted about them."""

    version: int = 0
    partitions: dict[str, str] = field(default_factory=dict)
    about: dict = field(default_factory=dict)


class SnapshotTable:
    """A table in a folder, partitioned by the text column ``key``; empty until the first commit.

    Files are sorted by ``sorted_by`` and written with the Parquet ``options``. If ``gathered``,
    rows of a partition are brought together before they are written, so that many partitions
    do not get a file from every task."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str,
                 sorted_by: str | None = None, options: dict[str, str] | None = None, gathered: bool = False):
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, key
        self.order, self.options = [key, *([sorted_by] if sorted_by else [])], options or {}
        self.gathered = gathered

    def versions(self) -> list[int]:
        return [int(name.split(".")[0]) for name in children(self.spark, f"{self.root}/snapshots") if name.endswith(".json")
                and not name.startswith(".")]

    def snapshot(self, version: int | None = None) -> Snapshot:
        """A snapshot by its version, the newest by default."""
        known = self.versions()
        if version is None and not known:
            return Snapshot()
        version = known[-1] if version is None else version
        text = self.spark.read.text(f"{self.root}/snapshots/{version:012d}.json", wholetext=True).first()[0]
        return Snapshot(version, **json.loads(text))

    def read(self, snapshot: Snapshot | int | None = None) -> DataFrame:
        """The rows of a snapshot. Null keys read as empty text, as folders cannot tell them apart."""
        snapshot = snapshot if isinstance(snapshot, Snapshot) else self.snapshot(snapshot)
        return self.read_folders(snapshot.partitions.values()).select(*self.schema.fieldNames())

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """The rows in folders that snapshots name, with the column ``write``: which writing they come from."""
        stored = StructType([*[f for f in self.schema if f.name != self.key], StructField("write", StringType()),
                             StructField(self.key, StringType())])
        paths = [f"{self.root}/data/{where}" for where in folders]
        if not paths:
            return self.spark.createDataFrame([], stored)
        rows = self.spark.read.schema(stored).option("basePath", f"{self.root}/data").parquet(*paths)
        return rows.withColumn(self.key, F.coalesce(self.key, F.lit("")))

    def prepare(self, rows: DataFrame, emptied: set[str] = frozenset(), about: dict | None = None,
                base: Snapshot | None = None) -> Snapshot:
        """Write ``rows`` and return the snapshot, not yet visible, in which they replace their
        partitions and those ``emptied`` are gone.

        ``about`` is added to what earlier writers noted, in the place of notes of the same name.
        ``base`` is the snapshot that the change was worked out from, the newest by default."""
        base = self.snapshot() if base is None else base
        write = f"write={uuid.uuid4().hex}"
        rows = rows.select(*self.schema.fieldNames())
        rows = rows.hint("rebalance", self.key) if self.gathered else rows
        (rows.sortWithinPartitions(*self.order).write.options(**self.options)
         .partitionBy(self.key).parquet(f"{self.root}/data/{write}"))
        return self.following(base, self._written(write), emptied, about)

    def _written(self, write: str) -> dict[str, str]:
        return {name: f"{write}/{name}" for name in children(self.spark, f"{self.root}/data/{write}") if "=" in name}

    @staticmethod
    def key_of(name: str) -> str:
        """The key's value in the name of a partition."""
        value = unquote(name.split("=", 1)[1])
        return "" if value == "__HIVE_DEFAULT_PARTITION__" else value

    def following(self, base: Snapshot, written: dict[str, str], emptied: set[str] = frozenset(), about: dict | None = None) -> Snapshot:
        """The snapshot after ``base`` in which the partitions ``written`` replace theirs and those ``emptied`` are gone."""
        kept = {name: where for name, where in base.partitions.items() if self.key_of(name) not in emptied}
        return Snapshot(base.version + 1, kept | written, base.about | (about or {}))

    def write_steps(self, rows: DataFrame, steps: int) -> list[dict[str, str]]:
        """Write the rows of several changes at once and return the partitions of each.

        The column ``step`` tells to which change, from 0, a row belongs. In ``read_folders``,
        ``write`` ends with a dash and this number."""
        write = uuid.uuid4().hex
        (rows.select(*self.schema.fieldNames(), F.concat(F.lit(f"{write}-"), F.col("step").cast("string")).alias("write"))
         .hint("rebalance", "write", self.key).sortWithinPartitions("write", *self.order).write.options(**self.options)
         .mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("write", self.key).parquet(f"{self.root}/data"))
        return [self._written(f"write={write}-{i}") for i in range(steps)]

    def commit(self, snapshot: Snapshot) -> Snapshot:
        """Make a prepared snapshot the newest one.

        If another writer has committed since its base, ``AlreadyThere`` is raised and nothing changes."""
        publish_text(self.spark, f"{self.root}/snapshots", f"{snapshot.version:012d}.json",
                     json.dumps({"partitions": snapshot.partitions, "about": snapshot.about}))
        return snapshot

    def replace(self, rows: DataFrame, emptied: set[str] = frozenset(), about: dict | None = None,
                base: Snapshot | None = None) -> Snapshot:
        """``prepare`` and ``commit`` in one."""
        return self.commit(self.prepare(rows, emptied, about, base))


__all__ = ["AlreadyThere", "Snapshot", "SnapshotTable"]
