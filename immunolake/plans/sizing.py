"""Size-checked broadcasts.

A side is broadcast only when the optimizer's size estimate for it (from file
sizes and the columns read) is under a bound. Beyond the bound the relation is
returned unhinted, and the planner falls back to a shuffled join, which
adaptive execution may still turn into a broadcast once the real size is
measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size, in bytes, that is broadcast on request.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a relation, without running it."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``F.broadcast(df)`` when its estimated size is within ``limit``."""
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


# Bytes of input per shuffle partition aimed at when a job shuffles whole rows,
# the most partitions asked for, and the estimate the optimizer reports when
# it does not know a relation's size.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
MAX_PARTITIONS = 200_000
UNKNOWN_SIZE = 2 ** 62


def partitions_for(df: DataFrame, target: int = TARGET_PARTITION_BYTES) -> int:
    """Shuffle partitions for repartitioning ``df`` by a key: enough for about
    ``target`` bytes each by the optimizer's size estimate, and never fewer
    than the session's setting. Adaptive execution can merge partitions that
    turn out small but cannot split a large one, so the count is sized up
    front."""
    base = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = estimated_bytes(df)
    if size >= UNKNOWN_SIZE:
        return base
    return int(min(MAX_PARTITIONS, max(base, -(-size // target))))
