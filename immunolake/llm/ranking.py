"""The place of every row in an order, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immunolake.llm.staging import stage
from immunolake.plans.sizing import broadcast_if_small


def ranked(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``tree``, a number for each group that ascends with it, ``at``, the
    place of the row in its group from 0, and ``size``, the rows of the group.

    Rows are sorted across tasks, and only counts by task are added up, so a group may
    be of any size. Null groups come first."""
    tie = F.monotonically_increasing_id()  # spreads repeated rows over tasks
    ordered = stage(rows.withColumn("tie", tie).repartitionByRange(group, *order, "tie")
                    .sortWithinPartitions(group, *order, "tie").drop("tie")
                    .withColumn("row", F.monotonically_increasing_id()), "ranked-rows")
    part = F.shiftright("row", 33).alias("part")
    parts = (ordered.groupBy(F.col(group).alias("group_value"), part)
             .agg(F.min("row").alias("first"), F.count("*").alias("n")))
    whole = Window.partitionBy("group_value")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stage(parts.select("group_value", "part", F.min("first").over(whole).alias("tree"), F.sum("n").over(whole).alias("size"),
                                 (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")), "rank-offsets")
    same = F.col(group).eqNullSafe(F.col("group_value")) & (F.shiftright("row", 33) == F.col("part"))
    return (ordered.join(broadcast_if_small(offsets), same)
            .withColumn("at", F.col("row") + F.col("shift")).drop("group_value", "part", "shift", "row"))
