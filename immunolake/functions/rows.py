"""Comparing rows: fingerprints of whole rows, and joins in which null equals null."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def join_with_nulls(left: DataFrame, right: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """Join on columns in which null equals null; the left side's are kept."""
    renamed = {c: f"_right_{c}" for c in columns}
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(r)) for c, r in renamed.items()])
    return left.join(right.withColumnsRenamed(renamed), same, how).drop(*renamed.values())


MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def row_fingerprint(df: DataFrame, columns: list[str]) -> Column:
    """SHA-256 of a canonical JSON text of the given columns.

    Two rows get the same fingerprint exactly when they are equal in every
    column the way grouping compares them: NULL equals NULL, NaN equals NaN,
    NULL differs from NaN and from empty text, and -0.0 equals 0.0. Grouping
    on the fingerprint instead of the columns shuffles 32 bytes per row
    instead of the row.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for c in columns:
        col = F.col(c)
        if isinstance(types[c], (DoubleType, FloatType)):
            col = F.when(col == 0, F.lit(0.0)).otherwise(col)
        parts.append(col.alias(c))
    text = F.to_json(F.struct(*parts), {
        "ignoreNullFields": "false", "timestampFormat": MICROSECONDS, "timestampNTZFormat": MICROSECONDS})
    return F.sha2(text, 256)
