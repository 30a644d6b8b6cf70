"""The two sides of the fact as bucketed tables, so that joining them moves no rows.

Case sums and coverage counts are small beside bronze, but every build of the fact, and
every report on what meets what, joins them by country, year and vaccine. Both are stored
in buckets of these columns once; joins then read matching buckets side by side.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from immunolake.operators.fact import case_cells, coverage_cells
from immunolake.plans.sizing import MAX_PARTITIONS, estimated_bytes
from immunolake.sources.catalog import ensure_database

CELL = ["country_code", "year", "vax_code"]
# Bronze that one bucket's cells may come from; they are a small part of it.
BRONZE_BYTES_PER_BUCKET = 4 * 1024 ** 3
LEAST_BUCKETS = 8


def write_bucketed(df: DataFrame, name: str, location: str, buckets: int) -> DataFrame:
    """Replace a table by ``df`` in buckets of the cell columns, one file each."""
    ensure_database(df.sparkSession, name)
    (df.repartition(buckets, *CELL).write.mode("overwrite").format("parquet").option("path", location)
     .bucketBy(buckets, *CELL).sortBy(*CELL).saveAsTable(name))
    return df.sparkSession.table(name)


def publish_cells(spark: SparkSession, observations: DataFrame, indicators: DataFrame, countries: DataFrame,
                  pairings: DataFrame, names: tuple[str, str], root: str) -> tuple[DataFrame, DataFrame]:
    """Store the case and the coverage cells under ``names``, in new folders below ``root``, and return them."""
    buckets = min(max(LEAST_BUCKETS, estimated_bytes(observations) // BRONZE_BYTES_PER_BUCKET), MAX_PARTITIONS)
    sides = (case_cells(observations, indicators, countries, pairings), coverage_cells(observations, indicators))
    cases, cover = (write_bucketed(side, name, f"{root}/{name.replace('.', '/')}-{uuid.uuid4().hex[:12]}", buckets)
                    for side, name in zip(sides, names))
    return cases, cover
