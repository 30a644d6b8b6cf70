"""What stored tables spare their readers: shuffles and row groups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from immunolake import jobs
from immunolake.operators import fact, feeds
from immunolake.operators.staging import stage_observations
from immunolake.plans import ingest
from immunolake.plans.cells import publish_cells
from immunolake.sources import bronze as bronze_io
from immunolake.sources.snapshots import SnapshotTable
from immunolake.sources.tables import load_tables


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_cells_are_joined_without_a_shuffle(spark, tables_dir, tmp_path, no_broadcast):
    t = load_tables(spark, tables_dir)
    cases, cover = publish_cells(spark, stage_observations(t.raw_observations), t.indicators, t.countries, t.pairings,
                                 ("tests.case_cells", "tests.coverage_cells"), str(tmp_path))
    joined = cases.join(cover, ["country_code", "year", "vax_code"])
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    built = fact.fact_from_cells(cases, cover)
    assert built.exceptAll(jobs.fact_frame(spark, tables_dir)).count() == 0 and built.count() == jobs.fact_frame(spark, tables_dir).count()


def rows_read(frame) -> int:
    plan = frame._jdf.queryExecution().executedPlan()
    frame._jdf.queryExecution().toRdd().count()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def test_row_groups_without_a_code_are_not_read(spark, tmp_path):
    code = F.when(F.col("id") % 200 == 7, F.concat(F.lit("I0"), F.col("id") % 9)).otherwise("I05")
    rows = spark.range(0, 200_000, numPartitions=2).select("id", F.lit("I05").alias("load"), code.alias("code"))
    read = {}
    for order in (None, "code"):
        table = SnapshotTable(spark, str(tmp_path / str(order)), rows.schema, "load", order, {"parquet.block.size": "65536"})
        table.replace(rows)
        strays = table.read().where("code = 'I03'")
        read[order] = rows_read(strays)
        assert strays.count() == rows.where("code = 'I03'").count() > 0
    assert read["code"] < read[None] / 5


def test_bronze_files_are_sorted_by_payload_code(spark, tables_dir, tmp_path):
    table = bronze_io.bronze_table(spark, str(tmp_path / "bronze"))
    table.replace(load_tables(spark, tables_dir).raw_observations.withColumn("extra", F.lit(None).cast("map<string,string>")))
    for path in table.read().inputFiles():
        codes = [r[0] for r in spark.read.parquet(path).select("IndicatorCode").collect()]
        assert codes == sorted(codes)


def test_counts_of_an_ingest_come_from_its_one_reading(spark, tables_dir):
    t = load_tables(spark, tables_dir)
    plan = ingest.plan_feed_ingest(t.feed_bodies, t.fetch_runs)
    assert not any("feed_bodies" in path for path in plan.counts.inputFiles())
    assert sorted(map(tuple, plan.counts.collect())) == sorted(map(tuple, feeds.ingest_counts(t.fetch_runs, t.feed_bodies).collect()))
