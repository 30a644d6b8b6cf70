"""Exact order statistics computed from value counts.

``exact_median`` never holds a group's values in one aggregation buffer:
rows are first counted per (group, value) with a map-side combined
aggregate, so a group holding a third of all rows shrinks to its distinct
values; a window over each group's sorted distinct values (which spills to
disk like any sort) then finds the middle ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, keys: list[str], value: str, name: str = "median") -> DataFrame:
    """Median of ``value`` per ``keys`` group (NULL keys form groups); for an
    even count, the mean of the two middle values. NULL values are skipped.

    Columns: the keys, then ``name``.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value)
    ranked = counts.select(
        *keys, value, "_c",
        F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"))
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1
    start = F.col("_cum") - F.col("_c")
    picked = ranked.groupBy(*keys).agg(
        F.max(F.when((start < lo_rank) & (lo_rank <= F.col("_cum")), F.col(value))).alias("_lo"),
        F.max(F.when((start < hi_rank) & (hi_rank <= F.col("_cum")), F.col(value))).alias("_hi"))
    return picked.select(
        *keys, (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * 0.5).alias(name))
