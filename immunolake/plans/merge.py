"""Upsert feed records into the per-Id current-record table.

The table holds one row per record Id. A merge adds the incoming records as a
layer over it: readers take an Id's row from the newest layer that has it, so a merge
writes the incoming records and no other row. No row is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from immunolake.functions.numeric import text_to_long
from immunolake.operators import feeds
from immunolake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from immunolake.session import materialize
from immunolake.sources.layers import LayeredTable

RECORD_SCHEMA = StructType([*BRONZE_SCHEMA.fields, StructField("record_source", StringType())])


def record_table(spark: SparkSession, root: str) -> LayeredTable:
    """The per-Id table kept in the folder ``root``; ``merge`` folds its layers into one."""
    return LayeredTable(spark, root, RECORD_SCHEMA, ["Id"])


def latest_feed_records(envelopes: DataFrame, bodies: DataFrame) -> DataFrame:
    """Per integer Id, the record of the latest fetch (then larger fetch_id,
    then larger ordinal) as a per-Id row stamped with its fetch time."""
    fetched = bodies.select("fetch_id", "fetched_at")
    recs = envelopes.join(fetched, "fetch_id").withColumn(
        "_id", feeds.integer_id(F.col("Id"))).where(F.col("_id").isNotNull())
    row = F.struct(*[F.col(c) for c in envelopes.columns], F.col("fetched_at"))
    picked = recs.groupBy("_id").agg(
        F.max_by(row, F.struct("fetched_at", "fetch_id", "ordinal")).alias("_r"))
    flat = picked.select("_id", "_r.*")
    cols = []
    for c in BRONZE_COLUMNS:
        if c == "Id":
            cols.append(F.col("_id").alias("Id"))
        elif c == "TimeDim":
            cols.append(text_to_long(F.col(c)).alias(c))
        elif c in ("NumericValue", "Low", "High"):
            cols.append(feeds.text_to_value(F.col(c)).alias(c))
        elif c == "ingestion_timestamp":
            cols.append(F.col("fetched_at").alias(c))
        else:
            cols.append(F.col(c))
    return flat.select(*cols, F.lit("feed").alias("record_source"))


def merge_records(table: LayeredTable, source: DataFrame) -> DataFrame:
    """Upsert ``source`` (unique by Id, none null) into the per-Id table in place."""
    source = materialize(source)
    return table.read(table.replace_cells(source, source))
