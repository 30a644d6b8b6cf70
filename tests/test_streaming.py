"""Streaming jobs on made-up landing folders: late landings, restarts, and the
streamed fact against the batch fact."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from immunolake.operators import fact
from immunolake.operators.staging import stage_observations
from immunolake.schemas import BRONZE_COLUMNS
from immunolake.session import checkpoint_root
from immunolake.streaming.fact_stream import start_fact_stream
from immunolake.streaming.ingest_stream import start_stream_ingest
from immunolake.streaming.landed_counts import read_hourly_counts, start_hourly_counts

from test_io_and_ingest import body, record, starting_bronze

T0 = dt.datetime(2026, 5, 1, 8, 0, 0)
BODY_SCHEMA = ("fetch_id bigint, run_id bigint, indicator_code string, fetched_at timestamp_ntz, "
               "landed_at timestamp_ntz, http_status int, body string")


def fresh(spark, name):
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def land(spark, folder, i, df):
    """Land one file; file streams pick files up in modification-time order."""
    path = f"{folder}/part={i:04d}"
    df.coalesce(1).write.parquet(path)
    local = path[len("file:"):] if path.startswith("file:") else path
    for name in os.listdir(local):
        os.utime(os.path.join(local, name), (1_000_000 + i, 1_000_000 + i))


def bodies_df(spark, rows):
    return spark.createDataFrame(
        [(fid, 1, code, fetched, fetched + dt.timedelta(seconds=lag), 200, text)
         for fid, code, fetched, lag, text in rows], BODY_SCHEMA)


def test_hourly_counts_include_late_landings_and_survive_restart(spark):
    landing, out, ckpt = fresh(spark, "land"), fresh(spark, "hourly"), fresh(spark, "ckpt")
    first = [(1, "A", T0, 5, body(record(1), record(2))),
             (2, "A", T0 + dt.timedelta(hours=3), 5, body(record(3)))]
    land(spark, landing, 0, bodies_df(spark, first))
    start_hourly_counts(spark, landing, out, ckpt).awaitTermination()
    # Made-up late landing: fetched in the first hour, landed three days later.
    late = [(3, "A", T0 + dt.timedelta(minutes=30), 3 * 86400, body(record(4))),
            (4, "B", T0, 5, "{}"), (5, "B", T0, 5, "not json")]
    land(spark, landing, 1, bodies_df(spark, late))
    start_hourly_counts(spark, landing, out, ckpt).awaitTermination()
    got = {(r.indicator_code, r.hour_start): (r.n_bodies, r.n_records)
           for r in read_hourly_counts(spark, out).collect()}
    assert got == {("A", T0): (2, 3), ("A", T0 + dt.timedelta(hours=3)): (1, 1),
                   ("B", T0): (1, 0)}


def test_stream_ingest_ignores_late_older_fetches_and_restarts(spark):
    table = starting_bronze(spark)
    landing, work = fresh(spark, "land"), fresh(spark, "work")
    newer = [(1, "A", T0 + dt.timedelta(hours=2), 5, body(record(50, value=2.0)))]
    land(spark, landing, 0, bodies_df(spark, newer))
    start_stream_ingest(table, landing, work).awaitTermination()
    # An older fetch of A that lands afterwards must not replace the newer one.
    older = [(2, "A", T0, 5, body(record(60, value=3.0))),
             (3, "B", T0, 5, body(record(70, "B"), record(71, "B", TimeDim="x"))),
             (4, "B", T0 + dt.timedelta(hours=1), 5, "{'value': []}"), (5, "C", T0 + dt.timedelta(hours=1), 5, '{"value": [7]}')]
    land(spark, landing, 1, bodies_df(spark, older))
    start_stream_ingest(table, landing, work).awaitTermination()
    # A restart with nothing new must not apply anything twice.
    start_stream_ingest(table, landing, work).awaitTermination()
    got = sorted((r.indicator_code, r.Id) for r in table.read().collect())
    assert got == [("A", 50), ("B", 70), ("C", 4)]
    # Invalid responses and bad records are kept aside with their reason.
    bad = {(r.fetch_id, r.ordinal, r.field, r.reason) for r in spark.read.parquet(f"{work}/quarantine").collect()}
    assert bad == {(3, 1, "TimeDim", "non_numeric_text"), (4, None, None, "malformed"), (5, None, None, "not_objects")}
    stamp = table.read().where("Id = 50").first().ingestion_timestamp
    assert stamp == T0 + dt.timedelta(hours=2)


def test_streamed_fact_equals_batch_fact(spark, small_tables_dir):
    raw = spark.read.parquet(f"{small_tables_dir}/raw_observations.parquet")
    ind = spark.read.parquet(f"{small_tables_dir}/indicators.parquet")
    countries = spark.read.parquet(f"{small_tables_dir}/countries.parquet")
    pairs = spark.read.parquet(f"{small_tables_dir}/pairings.parquet")
    landing = fresh(spark, "bronze_land")
    # Land in a scrambled order: coverage before or after its cases.
    chunks = raw.withColumn("_c", F.pmod(F.xxhash64(*BRONZE_COLUMNS), F.lit(3)))
    for i in range(2):
        land(spark, landing, i, chunks.where(F.col("_c") == 2 - i).drop("_c"))
    table = f"tests.fact_stream_{uuid.uuid4().hex[:8]}"
    ckpt, location = fresh(spark, "ckpt"), fresh(spark, "tbl")
    start_fact_stream(spark, landing, ind, countries, pairs, table, location,
                      ckpt).awaitTermination()
    # Restart on the same checkpoint after more rows land: nothing is counted twice.
    land(spark, landing, 3, chunks.where(F.col("_c") == 0).drop("_c"))
    start_fact_stream(spark, landing, ind, countries, pairs, table, location,
                      ckpt).awaitTermination()
    spark.catalog.refreshTable(table)
    got = sorted(map(tuple, spark.table(table).collect()), key=repr)
    want = sorted(map(tuple, fact.coverage_vs_cases(stage_observations(raw), ind, countries,
                                                    pairs).collect()), key=repr)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:6] == b[:6]
        assert (a[6] is None and b[6] is None) or abs(a[6] - b[6]) <= 1e-6 * max(1.0, abs(b[6]))


def test_a_backlog_of_small_files_is_one_micro_batch(spark):
    landing = fresh(spark, "land")
    for i in range(3):
        land(spark, landing, i, bodies_df(spark, [(i, "A", T0 + dt.timedelta(hours=i), 5, body(record(i)))]))
    table = starting_bronze(spark)
    for query in (start_hourly_counts(spark, landing, fresh(spark, "hourly"), fresh(spark, "ckpt")),
                  start_stream_ingest(table, landing, fresh(spark, "work"))):
        query.awaitTermination()
        assert len([p for p in query.recentProgress if p.numInputRows]) == 1
    assert [r.Id for r in table.read().where("indicator_code = 'A'").collect()] == [2]


def test_streamed_fact_has_one_file_a_bucket(spark, small_tables_dir):
    tables = [spark.read.parquet(f"{small_tables_dir}/{t}.parquet") for t in ("raw_observations", "indicators", "countries", "pairings")]
    landing, table = fresh(spark, "bronze_land"), f"tests.fact_stream_{uuid.uuid4().hex[:8]}"
    land(spark, landing, 0, tables[0])
    start_fact_stream(spark, landing, *tables[1:], table, fresh(spark, "tbl"), fresh(spark, "ckpt"), n_buckets=4).awaitTermination()
    spark.catalog.refreshTable(table)
    assert spark.table(table).select("bucket").distinct().count() == 4
    assert len(spark.table(table).inputFiles()) == 4


def test_several_files_in_one_micro_batch(spark):
    landing, out = fresh(spark, "land"), fresh(spark, "hourly")
    for i in range(3):
        land(spark, landing, i, bodies_df(spark, [(i, "A", T0, 5, body(record(i)))]))
    query = start_hourly_counts(spark, landing, out, fresh(spark, "ckpt"), max_files_per_trigger=10)
    query.awaitTermination()
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [3]
    assert [(r.n_bodies, r.n_records) for r in read_hourly_counts(spark, out).collect()] == [(3, 3)]
