"""Streaming count of records fetched per indicator and event-time hour.

Landed responses stream in landing order; the event time is ``fetched_at``.
Each valid (ok or empty) response adds one body and its record count to the
hour it was fetched in. The aggregate keeps every (indicator, hour) window in
the state store -- one small row per window -- so a response that lands days
after later fetches still updates its own hour. In update mode each
micro-batch sees only the windows whose totals changed, with their full new
totals, and rewrites only the days they fall on; replaying a batch after a
restart writes the same rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from immunolake.schemas import FEED_BODY_SCHEMA
from immunolake.session import checkpoint_root
from immunolake.sources.catalog import path_missing
from immunolake.sources.landed import checked_bodies
from immunolake.streaming.landing import landed_files


def read_landed_bodies(spark: SparkSession, landing_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed responses as a stream of Parquet files, oldest file first."""
    return landed_files(spark, FEED_BODY_SCHEMA, landing_dir, max_files_per_trigger)


def hourly_counts(bodies: DataFrame) -> DataFrame:
    """Bodies and records per (indicator_code, hour_start) over valid bodies."""
    valid = checked_bodies(bodies).where("reason is null").select("indicator_code", "fetched_at", F.col("n_records").alias("_n"))
    return valid.groupBy(
        "indicator_code", F.date_trunc("hour", F.col("fetched_at")).alias("hour_start")
    ).agg(F.count(F.lit(1)).alias("n_bodies"), F.sum("_n").alias("n_records")).select(
        "indicator_code", F.col("hour_start").cast("timestamp_ntz").alias("hour_start"),
        "n_bodies", F.col("n_records").cast("bigint").alias("n_records"))


COUNT_SCHEMA = ("indicator_code string, hour_start timestamp_ntz, n_bodies bigint, "
                "n_records bigint, day date")
COUNT_KEY = ["indicator_code", "hour_start"]


def read_hourly_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """The published hourly counts (empty before the first micro-batch)."""
    try:
        df = spark.read.schema(COUNT_SCHEMA).parquet(output_path)
    except AnalysisException as error:
        if not path_missing(error):
            raise
        df = spark.createDataFrame([], COUNT_SCHEMA)
    return df.select("indicator_code", "hour_start", "n_bodies", "n_records")


class HourlyPublisher:
    """foreachBatch handler: the windows whose totals changed (update mode)
    replace their old rows; only the days they fall on are rewritten, after
    the new content of those days is checkpointed."""

    def __init__(self, spark: SparkSession, output_path: str):
        self.spark = spark
        self.output_path = output_path

    def __call__(self, updated: DataFrame, batch_id: int) -> None:
        upd = updated.withColumn("day", F.to_date("hour_start"))
        days = upd.select("day").distinct()
        current = read_hourly_counts(self.spark, self.output_path).withColumn(
            "day", F.to_date("hour_start")).join(days, "day", "left_semi")
        kept = current.join(upd.select(*COUNT_KEY), COUNT_KEY, "left_anti")
        cols = [c.split(" ")[0] for c in COUNT_SCHEMA.split(", ")]
        merged = kept.select(*cols).unionByName(upd.select(*cols)).repartition("day").checkpoint()
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("day").parquet(self.output_path)


def start_hourly_counts(spark: SparkSession, landing_dir: str, output_path: str,
                        checkpoint_dir: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run the hourly count over a landing folder, publishing to Parquet
    partitioned by day; read the result with ``read_hourly_counts``."""
    checkpoint_root(spark)
    writer = (hourly_counts(read_landed_bodies(spark, landing_dir, max_files_per_trigger)).writeStream
              .outputMode("update").foreachBatch(HourlyPublisher(spark, output_path))
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
