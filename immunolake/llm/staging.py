"""Intermediate tables and column names for the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immunolake.session import scratch_path

# Rows without a doc_id get a stand-in at or above this value, made from their text.
STAND_IN_ID = 2 ** 62


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then neither recompute it nor depend on the executors that made
    it, and the planner knows its real size."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores before it while ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def document_key(doc_id: Column, text: Column) -> Column:
    """``doc_id``, or for null a large stand-in that equal texts share."""
    stand_in = F.shiftrightunsigned(F.xxhash64(text), 2) + F.lit(STAND_IN_ID)
    return F.coalesce(doc_id.cast("long"), stand_in)


def shown_id(key: Column) -> Column:
    """The ``doc_id`` of a document key: null for stand-ins."""
    return F.when(key < STAND_IN_ID, key)
