"""Apply landed feed responses to bronze, run by run.

A run is applied only when every code it requested has a valid response of
that run (HTTP 200, a JSON object whose ``value`` is absent or an array of objects). The
whole decision is one DataFrame plan over all runs: for each indicator the
last applied run (by start time, then run id) wins, and its response replaces
every bronze row of that indicator. Nothing is written until every body of
every run has been validated, each run's records carry one ingestion
timestamp (the run's start), and records whose Id, TimeDim or NumericValue is
non-numeric text are quarantined instead of written.

Every body is read once; its records are kept in shared storage until they are
applied. Bronze is a snapshot table partitioned by ``indicator_code``: only the replaced
partitions are written, and readers see the whole ingest or nothing of it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immunolake.operators import feeds
from immunolake.schemas import BRONZE_WITH_EXTRA_SCHEMA
from immunolake.session import materialize, scratch_path
from immunolake.sources.bronze import PARTITION_COLUMN
from immunolake.sources.landed import read_once
from immunolake.sources.snapshots import SnapshotTable


@dataclass
class IngestPlan:
    """What an ingest will do, as lazy DataFrames.

    chosen:     one row per replaced indicator: indicator_code, fetch_id,
                run_id, stamp (the run's start).
    records:    the bronze rows that replace them (bronze columns + extra).
    quarantine: fetch_id, ordinal, field, reason, indicator_code, raw_value, from
                every applied run, also where a later run replaced the response.
    counts:     records fetched per run and requested indicator, from the same reading.
    """

    chosen: DataFrame
    records: DataFrame
    quarantine: DataFrame
    counts: DataFrame


def _requested(runs: DataFrame) -> DataFrame:
    return runs.select("run_id", F.explode("indicators").alias("indicator_code")).distinct()


def applied_responses(checked: DataFrame, runs: DataFrame) -> DataFrame:
    """Per applied run and requested indicator, the response that counts, with the run's start."""
    checked = checked.where("only_objects")
    applied = feeds.applicable_runs(runs, checked).where("applicable").select("run_id")
    valid = checked.where(F.col("verdict").isin(*feeds.VALID_VERDICTS)).select(
        "fetch_id", "run_id", "indicator_code")
    per_run = valid.join(applied, "run_id").join(_requested(runs), ["run_id", "indicator_code"])
    per_run = per_run.groupBy("run_id", "indicator_code").agg(F.max("fetch_id").alias("fetch_id"))
    return per_run.join(runs.select("run_id", "started_at"), "run_id")


def choose_responses(applied: DataFrame) -> DataFrame:
    """Per indicator, the response of the last applied run that requested it."""
    return applied.groupBy("indicator_code").agg(
        F.max_by(F.struct("fetch_id", "run_id", "started_at"),
                 F.struct("started_at", "run_id")).alias("_c")
    ).select("indicator_code", F.col("_c.fetch_id").alias("fetch_id"),
             F.col("_c.run_id").alias("run_id"), F.col("_c.started_at").alias("stamp"))


def split_records(records: DataFrame, stamp: Column, *kept: str) -> tuple[DataFrame, DataFrame]:
    """Feed records as bronze rows with the ingestion time ``stamp`` and the columns ``kept``, and the quarantined ones."""
    good = feeds.records_to_bronze(records.where(F.size(feeds.bad_fields()) == 0), stamp, *kept)
    quarantine = feeds.bad_values(records).withColumn("reason", F.lit("non_numeric_text"))
    return good, quarantine.select("fetch_id", "ordinal", "field", "reason", "indicator_code", "raw_value")


def plan_feed_ingest(bodies: DataFrame, runs: DataFrame) -> IngestPlan:
    """Read all bodies once and decide what the runs change."""
    checked, records = read_once(bodies.select("fetch_id", "run_id", "indicator_code", "http_status", "body"),
                                 scratch_path(bodies.sparkSession, "feed-records"))
    return plan_of_read_bodies(checked, records, runs)


def plan_of_read_bodies(checked: DataFrame, records: DataFrame, runs: DataFrame) -> IngestPlan:
    """As ``plan_feed_ingest``, for responses that ``read_once`` has read."""
    applied = materialize(applied_responses(checked, runs))
    chosen = choose_responses(applied)
    replacing, _ = split_records(records.join(chosen.select("fetch_id", "stamp"), "fetch_id"), F.col("stamp"))
    _, quarantine = split_records(records.join(applied.select("fetch_id"), "fetch_id", "left_semi"), F.lit(None))
    return IngestPlan(chosen, replacing, quarantine, feeds.counts_of_checked(runs, checked))


def replaced_bronze(bronze: DataFrame, plan: IngestPlan) -> DataFrame:
    """Bronze after the plan, as a lazy relation: carried rows of indicators
    not replaced (``extra`` NULL) plus the new records."""
    carried = bronze.join(plan.chosen.select("indicator_code"), "indicator_code", "left_anti")
    if "extra" not in carried.columns:
        carried = carried.withColumn("extra", F.lit(None).cast("map<string,string>"))
    cols = BRONZE_WITH_EXTRA_SCHEMA.fieldNames()
    return carried.select(*cols).unionByName(plan.records.select(*cols))


def apply_feed_ingest(plan: IngestPlan, bronze: SnapshotTable, quarantine_path: str, about: dict | None = None) -> DataFrame:
    """Replace the chosen indicators' rows in one step and return the new bronze.

    An indicator whose response is empty loses its rows. Quarantined records are
    written first, per fetch, so an ingest that is run again replaces them."""
    plan.quarantine.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("fetch_id").parquet(quarantine_path)
    replaced = {r[0] for r in plan.chosen.select(PARTITION_COLUMN).toLocalIterator()}  # one name an indicator
    if replaced:
        bronze.replace(plan.records, emptied=replaced, about=about)
    return bronze.read()


def touched_cells(old_bronze: DataFrame, plan: IngestPlan) -> DataFrame:
    """(country_code, year) cells holding rows of a replaced indicator, before
    or after the ingest: the only cells whose fact rows can change."""
    codes = plan.chosen.select(PARTITION_COLUMN)
    old = old_bronze.join(codes, PARTITION_COLUMN).select("SpatialDim", "TimeDim")
    new = plan.records.select("SpatialDim", "TimeDim")
    return old.unionByName(new).where(
        F.col("SpatialDim").isNotNull() & F.col("TimeDim").isNotNull()).distinct().select(
        F.col("SpatialDim").alias("country_code"), F.col("TimeDim").alias("year"))
