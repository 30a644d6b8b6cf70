"""Full and incremental rebuilds of the published tables.

Full refresh: register bronze over its files, load the dimensions, publish
silver observations as a view, store the cells that the fact joins and rebuild
the gold fact in full. Rerunning on
unchanged input gives the same silver and gold.

Incremental refresh: after an ingest replaced some indicators, only the
(country, year) cells that held rows of those indicators can change. Those
cells are recomputed from the new bronze (a semi-join narrows the scan to
them) and laid over the fact, whose other rows stay as they are.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immunolake.operators import fact as fact_ops
from immunolake.operators.serving import ServingCache
from immunolake.operators.staging import STAGE_OBSERVATIONS_SQL, stage_observations
from immunolake.plans.cells import publish_cells
from immunolake.schemas import BRONZE_SCHEMA, FACT_SCHEMA
from immunolake.session import materialize
from immunolake.sources.catalog import ensure_database, register_external_table, replace_table
from immunolake.sources.layers import LayeredTable


@dataclass
class TableNames:
    bronze: str = "bronze.raw_observations"
    indicators: str = "seeds.indicators"
    countries: str = "seeds.countries"
    pairings: str = "seeds.pairings"
    silver: str = "silver.observations"
    cases: str = "silver.case_cells"
    coverage: str = "silver.coverage_cells"
    gold: str = "gold.fct_cases_vs_coverage"


def full_refresh(spark: SparkSession, bronze_path: str, indicators: DataFrame,
                 countries: DataFrame, pairings: DataFrame, warehouse_root: str,
                 names: TableNames | None = None,
                 serving: ServingCache | None = None, notes: dict[str, str] | None = None) -> DataFrame:
    """Register bronze, load dimensions, publish silver and rebuild gold.

    Returns a fresh reader of the gold table. ``serving``, when given, is
    released after the rebuild so dashboard readers see the new fact. ``notes`` are
    kept with the gold table.
    """
    n = names or TableNames()
    root = warehouse_root.rstrip("/")
    register_external_table(spark, n.bronze, bronze_path, BRONZE_SCHEMA)
    dims = {}
    for name, df in [(n.indicators, indicators), (n.countries, countries),
                     (n.pairings, pairings)]:
        dims[name] = replace_table(spark, df, name, f"{root}/{name.replace('.', '/')}")
    ensure_database(spark, n.silver)
    view_sql = STAGE_OBSERVATIONS_SQL.replace("FROM raw_observations", f"FROM {n.bronze}")
    spark.sql(f"CREATE OR REPLACE VIEW {n.silver} AS {view_sql}")
    silver = spark.table(n.silver)
    gold = fact_ops.fact_from_cells(*publish_cells(
        spark, silver, dims[n.indicators], dims[n.countries], dims[n.pairings], (n.cases, n.coverage), root))
    result = replace_table(spark, gold, n.gold, f"{root}/{n.gold.replace('.', '/')}-{uuid.uuid4().hex[:12]}", notes=notes)
    if serving is not None:
        serving.release()
    return result


def fact_for_cells(bronze: DataFrame, cells: DataFrame, indicators: DataFrame,
                   countries: DataFrame, pairings: DataFrame) -> DataFrame:
    """Fact rows of the given (country_code, year) cells, from bronze rows in
    those cells only."""
    keys = cells.select(F.col("country_code").alias("SpatialDim"),
                        F.col("year").alias("TimeDim"))
    narrowed = bronze.join(keys, ["SpatialDim", "TimeDim"], "left_semi")
    return fact_ops.coverage_vs_cases(stage_observations(narrowed), indicators, countries,
                                      pairings)


def fact_layers(spark: SparkSession, root: str) -> LayeredTable:
    """The fact in a folder, replaced by country and year."""
    return LayeredTable(spark, root, FACT_SCHEMA, ["country_code", "year"])


def incremental_fact_refresh(fact: LayeredTable, new_bronze: DataFrame, cells: DataFrame, indicators: DataFrame,
                             countries: DataFrame, pairings: DataFrame) -> DataFrame:
    """Compute the fact rows of the touched cells anew and lay them over the others, which
    are neither read nor written. Returns the new fact."""
    cells = materialize(cells.select("country_code", "year").distinct())
    fact.replace_cells(fact_for_cells(new_bronze, cells, indicators, countries, pairings), cells)
    return fact.read()
