"""Bronze Parquet: declared-schema scans, drifted per-indicator files, and
partition-level replacement by indicator code."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from immunolake.plans.sizing import broadcast_if_small, partitions_for
from immunolake.schemas import BRONZE_SCHEMA, BRONZE_WITH_EXTRA_SCHEMA
from immunolake.sources.files import children, filesystem
from immunolake.sources.snapshots import SnapshotTable

PARTITION_COLUMN = "indicator_code"


def scan_bronze(spark: SparkSession, path: str, schema: StructType = BRONZE_SCHEMA) -> DataFrame:
    """All bronze files under ``path`` as one relation under the declared
    schema, every column selected. NaN stays distinct from NULL."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _stored_types(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The column types in the footers of Parquet files, as text."""
    for batch in files:
        types = []
        for path in batch["path"]:
            store, place = filesystem(quote(path, safe="/:"))
            with store.open_input_file(place) as file:
                types.append(str(pq.read_schema(file).remove_metadata()))
        yield batch.assign(types=types)


def _groups_of_equal_types(spark: SparkSession, root: str) -> list[list[str]]:
    """The folders and Parquet files directly under ``root``, grouped by their stored types.

    One footer of each is read, in tasks."""
    names = [n for n in children(spark, root) if not n.startswith(("_", "."))]
    if not names:
        return []
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
             .load([f"{root.rstrip('/')}/{n}" for n in names]).select("path"))
    depth = len(root.split(":", 1)[-1].strip("/").split("/"))
    below = F.split(F.regexp_replace("path", "^[^/]*(//[^/]*)?/+", ""), "/")
    firsts = files.groupBy(F.get(below, F.lit(depth)).alias("name")).agg(F.min("path").alias("path"))
    typed = firsts.repartition(spark.sparkContext.defaultParallelism, "name").mapInPandas(
        _stored_types, "name string, path string, types string")
    groups: dict[str, list[str]] = {}
    for row in typed.orderBy("name").toLocalIterator():  # one row an indicator
        groups.setdefault(row.types, []).append(f"{root.rstrip('/')}/{row.name}")
    return list(groups.values())


def read_drifted_bronze(spark: SparkSession, root: str,
                        schema: StructType = BRONZE_SCHEMA) -> DataFrame:
    """Bronze written one folder (or file) per indicator, each with its own
    inferred types.

    A column that is all NULL for one indicator may be stored as an integer,
    and a measure may be an integer for one indicator and a double for
    another; neither ``mergeSchema`` nor one declared read schema accepts
    that. Each indicator's stored types are read once (one footer), folders
    with the same types are read as one relation and cast to the
    declared schema, and the groups are unioned by name.
    """
    parts = []
    for paths in _groups_of_equal_types(spark, root):
        stored = spark.read.parquet(paths[0]).schema
        df = spark.read.schema(stored).parquet(*paths)
        parts.append(df.select(*[
            (F.col(field.name) if field.name in stored.fieldNames()
             else F.lit(None)).cast(field.dataType).alias(field.name)
            for field in schema.fields]))
    if not parts:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), parts)


# The code in the payload, which staging reads, may differ from the requested code that
# names a partition. Files are sorted by it, so the few other codes of a partition lie
# together and a filter passes over the row groups without them.
SORT_COLUMN = "IndicatorCode"

# A task sorts the rows that it writes. So many of one indicator are kept together, and
# about so many are in files of this size.
ROWS_PER_PIECE = 250_000
BYTES_PER_PIECE = 8 * 1024 * 1024


def in_pieces(df: DataFrame, rows: int) -> DataFrame:
    """Bronze rows with ``piece``: which part of its indicator a row is in, by its Id.

    Indicators of up to ``rows`` rows are one piece. They are counted first, which reads one column."""
    sizes = df.groupBy(PARTITION_COLUMN).agg(F.ceil(F.count("*") / rows).alias("pieces"))
    return df.join(broadcast_if_small(sizes), PARTITION_COLUMN, "left").select(
        *df.columns, F.pmod(F.xxhash64("Id"), "pieces").alias("piece"))


def write_bronze(df: DataFrame, root: str, rows_per_piece: int = ROWS_PER_PIECE) -> None:
    """Write bronze partitioned by indicator code, replacing only the
    partitions present in ``df`` (dynamic partition overwrite).

    Rows of an indicator are brought together first, so it gets few files; a large one
    is dealt to several tasks, so that none has to hold all of it."""
    (in_pieces(df, rows_per_piece).hint("rebalance", partitions_for(df, BYTES_PER_PIECE), PARTITION_COLUMN, "piece").drop("piece")
     .sortWithinPartitions(PARTITION_COLUMN, SORT_COLUMN).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION_COLUMN).parquet(root))


def bronze_table(spark: SparkSession, root: str) -> SnapshotTable:
    """The bronze table in a folder: partitioned by indicator code, changed in one step."""
    return SnapshotTable(spark, root, BRONZE_WITH_EXTRA_SCHEMA, PARTITION_COLUMN, SORT_COLUMN, gathered=True)


# Every bronze row under the declared schema, as reference SQL over the table.
SCAN_BRONZE_SQL = "SELECT " + ", ".join(BRONZE_SCHEMA.fieldNames()) + " FROM raw_observations"
