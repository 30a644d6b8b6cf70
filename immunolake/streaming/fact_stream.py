"""Keep the cases-versus-coverage fact current while bronze rows stream in.

The fact is a function of two pre-aggregated cell tables (see
``operators.fact``): case sums per (country, year, vaccine, disease group)
and coverage row counts per (country, year, vaccine, coverage value). Each
micro-batch is reduced to its cells, which are kept beside those of earlier
batches; they are the pairing state, so a coverage row arriving before or
after its case rows, or years late, lands in the same cell. Cells and the
published fact are split into hash buckets of (country, year), and only the
buckets that a batch touched are published anew. A batch that runs again after
a stop replaces its own cells, and every write replaces whole buckets with
values that do not depend on how often a batch ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from immunolake.operators import fact as fact_ops
from immunolake.operators.staging import stage_observations
from immunolake.schemas import BRONZE_SCHEMA
from immunolake.session import checkpoint_root
from immunolake.sources.catalog import overwrite_partitions, replace_table
from immunolake.streaming.landing import landed_files


def read_observation_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """What the fact needs of the bronze rows that land."""
    return stage_observations(landed_files(spark, BRONZE_SCHEMA, landing_dir, max_files_per_trigger)).select(
        "indicator_code", "country_code", "year", "value")


def batch_cells(observations: DataFrame, indicators: DataFrame, countries: DataFrame, pairings: DataFrame) -> DataFrame:
    """Both sides of the pairing as one relation of cells.

    For case cells ``name`` is the disease group; for coverage cells it is the vaccine name."""
    cases = fact_ops.case_cells(observations, indicators, countries, pairings).withColumnRenamed("disease_name", "name")
    cover = fact_ops.coverage_cells(observations, indicators).withColumnRenamed("vax_name", "name")
    return cases.withColumn("side", F.lit("case")).unionByName(cover.withColumn("side", F.lit("cover")), allowMissingColumns=True)


def fact_from_state(cells: DataFrame) -> DataFrame:
    """The fact from the cells of all batches."""
    cases = cells.where(F.col("side") == "case").groupBy(
        "country_code", "country_name", "year", "vax_code", F.col("name").alias("disease_name")).agg(F.sum("cases_sum").alias("cases_sum"))
    cover = cells.where(F.col("side") == "cover").groupBy(
        "country_code", "year", "vax_code", F.col("name").alias("vax_name"), "vax_coverage").agg(F.sum("n_rows").alias("n_rows"))
    return fact_ops.fact_from_cells(cases, cover)


# Buckets of (country, year) that cells and the published fact are split into;
# a micro-batch publishes only the buckets its rows touched.
DEFAULT_BUCKETS = 64
CELL_SCHEMA = ("side string, country_code string, country_name string, year bigint, "
               "vax_code string, name string, vax_coverage double, cases_sum double, "
               "n_rows bigint, bucket int, batch bigint")


def cell_bucket(n_buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("country_code", "year"), F.lit(n_buckets)).cast("int")


class FactPublisher:
    """foreachBatch handler: keep the batch's cells, publish the touched buckets anew.

    Cells only grow, so a bucket never loses all its fact rows."""

    def __init__(self, spark: SparkSession, dimensions: tuple[DataFrame, DataFrame, DataFrame], cells_path: str,
                 fact_table: str, n_buckets: int):
        self.spark, self.dimensions, self.cells_path = spark, dimensions, cells_path
        self.fact_table, self.n_buckets = fact_table, n_buckets

    def __call__(self, observations: DataFrame, batch_id: int) -> None:
        new = batch_cells(observations, *self.dimensions).withColumn("bucket", cell_bucket(self.n_buckets))
        (new.withColumn("batch", F.lit(batch_id)).repartition("bucket").sortWithinPartitions("bucket").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.cells_path))
        cells = self.spark.read.schema(CELL_SCHEMA).parquet(self.cells_path)
        touched = [r.bucket for r in cells.where(F.col("batch") == batch_id).select("bucket").distinct().collect()]
        fact = fact_from_state(cells.where(F.col("bucket").isin(touched))).withColumn("bucket", cell_bucket(self.n_buckets))
        overwrite_partitions(fact.repartition("bucket"), self.fact_table)


def start_fact_stream(spark: SparkSession, landing_dir: str, indicators: DataFrame,
                      countries: DataFrame, pairings: DataFrame, fact_table: str,
                      table_location: str, checkpoint_dir: str, available_now: bool = True,
                      n_buckets: int = DEFAULT_BUCKETS,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain and publish the fact while bronze files land in ``landing_dir``.

    ``checkpoint_dir`` holds the query checkpoint and the cells of all batches; reuse it, with the same ``table_location``,
    to restart where the last run stopped.
    """
    root = checkpoint_dir.rstrip("/")
    if not spark.catalog.tableExists(fact_table):
        empty = spark.createDataFrame([], fact_from_state(spark.createDataFrame(
            [], CELL_SCHEMA)).schema).withColumn("bucket", F.lit(None).cast("int"))
        replace_table(spark, empty, fact_table, table_location, partition_by=["bucket"])
    checkpoint_root(spark)
    publisher = FactPublisher(spark, (indicators, countries, pairings), f"{root}/cells", fact_table, n_buckets)
    writer = (read_observation_stream(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(publisher)
              .option("checkpointLocation", f"{root}/query"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
