"""Readers, writers, feed ingest, merge and refresh on small made-up inputs.

Every feed body, record, country and indicator below is invented for the test.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import os
import re
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from immunolake.operators import fact, profiling
from immunolake.operators.staging import stage_observations
from immunolake.plans import ingest, merge, refresh, sizing
from immunolake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, BRONZE_WITH_EXTRA_SCHEMA
from immunolake.session import checkpoint_root
from immunolake.sources import bronze as bronze_io
from immunolake.sources import csv_dims, feed_source
from immunolake.sources.catalog import replace_table
from immunolake.sources.feed_source import FetchRun

from comparing import jobs_of


def fresh(spark, name):
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


# --- CSV dimensions -----------------------------------------------------------------------

def test_country_csv_round_trip_keeps_quirks(spark):
    names = ["name", "alpha-2", "alpha-3", "country-code", "iso_3166-2", "region", "sub-region",
             "intermediate-region", "region-code", "sub-region-code", "intermediate-region-code"]
    rows = [("Korea, Republic of", "KR", "KOR", "410", "ISO 3166-2:KR", "Asia", "", None,
             "142", "030", ""),
            ("Côte d'Ivoire", "CI", "CIV", "384", "ISO 3166-2:CI", "Africa", 'Say "hi"', "West",
             "002", "202", "011"),
            ("Namibia", "NA", "NAM", "516", "ISO 3166-2:NA", None, None, None, None, None, None),
            ("Afghanistan", "AF", "AFG", "004", "ISO 3166-2:AF", "Asia", "Southern Asia", "",
             "142", "034", None)]
    df = spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in names))
    path = fresh(spark, "countries_csv")
    csv_dims.write_dimension_csv(df, path)
    got = {r.name: r for r in csv_dims.read_countries_csv(spark, path).collect()}
    assert set(got) == {r[0] for r in rows}
    assert got["Afghanistan"].country_code == "004"
    assert got["Namibia"].alpha_2 == "NA" and got["Namibia"].region is None
    assert got["Korea, Republic of"].sub_region is None
    assert got["Korea, Republic of"].intermediate_region_code is None
    assert got["Côte d'Ivoire"].sub_region == 'Say "hi"'


def test_indicator_csv_keeps_spaces(spark):
    rows = [("A1", "  Leading", "Disease"), ("B2", "Trailing ", "Vaccine"),
            ("C3", "Comma, inside", "Other")]
    df = spark.createDataFrame(rows, "indicator_code string, indicator_name string, category string")
    path = fresh(spark, "indicators_csv")
    csv_dims.write_dimension_csv(df, path)
    got = {tuple(r) for r in csv_dims.read_indicators_csv(spark, path).collect()}
    assert got == set(rows)


# --- bronze files ------------------------------------------------------------------------

def _arrow_file(path, columns):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_drifted_files_union_under_declared_schema(spark):
    root = local(fresh(spark, "drifted"))
    n = 2
    base = {c: pa.array([None] * n, pa.int32()) for c in BRONZE_COLUMNS}
    ts = pa.array([dt.datetime(2026, 1, 1)] * n, pa.timestamp("us"))
    first = dict(base, Id=pa.array([1, 2], pa.int64()), NumericValue=pa.array([5, 7], pa.int64()),
                 Dim1=pa.array([None, None], pa.int32()), ingestion_timestamp=ts,
                 indicator_code=pa.array(["A", "A"]), TimeDim=pa.array([2000, 2001], pa.int64()))
    second = dict(base, Id=pa.array([3, 4], pa.int64()),
                  NumericValue=pa.array([1.5, float("nan")], pa.float64()),
                  Dim1=pa.array(["SEX_MLE", None]), ingestion_timestamp=ts,
                  indicator_code=pa.array(["B", "B"]), TimeDim=pa.array([2000, None], pa.int64()))
    _arrow_file(f"{root}/A/part-0.parquet", first)
    _arrow_file(f"{root}/B/part-0.parquet", second)
    got = bronze_io.read_drifted_bronze(spark, root)
    assert got.schema == BRONZE_SCHEMA
    rows = {r.Id: r for r in got.collect()}
    assert rows[1].NumericValue == 5.0 and rows[2].Dim1 is None
    assert rows[3].Dim1 == "SEX_MLE" and rows[4].NumericValue != rows[4].NumericValue


def test_types_of_many_drifted_files_are_read_together(spark):
    root = local(fresh(spark, "drifted"))
    for i in range(30):
        value = pa.array([i], pa.int64()) if i % 2 else pa.array([i + 0.5], pa.float64())
        _arrow_file(f"{root}/load=I%2F{i}/part-0.parquet", {"Id": pa.array([i], pa.int64()), "NumericValue": value})
    got = []
    assert jobs_of(spark, lambda: got.append(bronze_io.read_drifted_bronze(spark, root))) < 15
    assert {r.Id: r.NumericValue for r in got[0].collect()} == {i: i if i % 2 else i + 0.5 for i in range(30)}


def test_scan_keeps_nan_apart_from_null(spark):
    path = fresh(spark, "bronze_scan")
    rows = [tuple({"Id": 1, "NumericValue": float("nan")}.get(c) for c in BRONZE_COLUMNS),
            tuple({"Id": 2, "NumericValue": None}.get(c) for c in BRONZE_COLUMNS)]
    spark.createDataFrame(rows, BRONZE_SCHEMA).write.parquet(path)
    got = {r.Id: r.NumericValue for r in bronze_io.scan_bronze(spark, path).collect()}
    assert got[2] is None and got[1] != got[1]


# --- feed ingest --------------------------------------------------------------------------

def record(rid, code="A", value=1.0, **extra):
    rec = {"Id": rid, "IndicatorCode": code, "SpatialDim": "AAA", "TimeDim": 2020,
           "NumericValue": value}
    rec.update(extra)
    return rec


def body(*records):
    return json.dumps({"@odata.context": "made-up", "value": list(records)})


T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def feed_tables(spark, bodies, runs):
    b = spark.createDataFrame(
        [(fid, run, code, T0 + dt.timedelta(minutes=fid), T0 + dt.timedelta(minutes=fid, seconds=5),
          status, text) for fid, run, code, status, text in bodies],
        "fetch_id bigint, run_id bigint, indicator_code string, fetched_at timestamp_ntz, "
        "landed_at timestamp_ntz, http_status int, body string")
    r = spark.createDataFrame(
        [(run, T0 + dt.timedelta(hours=run), None, status, codes) for run, status, codes in runs],
        "run_id bigint, started_at timestamp_ntz, finished_at timestamp_ntz, status string, "
        "indicators array<string>")
    return b, r


def starting_bronze(spark):
    rows = []
    for rid, code in [(1, "A"), (2, "A"), (3, "B"), (4, "C")]:
        rec = dict.fromkeys(BRONZE_WITH_EXTRA_SCHEMA.fieldNames())
        rec.update(Id=rid, IndicatorCode=code, SpatialDim="AAA", TimeDim=2019, NumericValue=9.0,
                   ingestion_timestamp=T0, indicator_code=code)
        rows.append(tuple(rec[c] for c in BRONZE_WITH_EXTRA_SCHEMA.fieldNames()))
    table = bronze_io.bronze_table(spark, fresh(spark, "bronze"))
    table.replace(spark.createDataFrame(rows, BRONZE_WITH_EXTRA_SCHEMA))
    return table


def test_ingest_applies_complete_runs_only(spark):
    bodies, runs = feed_tables(spark, [
        (1, 1, "A", 200, body(record(10, value=5.0), record(11, Id="x"))),
        (2, 1, "B", 200, "{}"),                                 # empties B
        (3, 2, "C", 200, body(record(30, "C"))),
        (4, 2, "A", 500, None),                                  # run 2 incomplete
        (5, 3, "C", 200, body(record(31, "C", Extra="e"))),     # later run replaces C
    ], [(1, "succeeded", ["A", "B"]), (2, "failed", ["C", "A"]), (3, "succeeded", ["C"])])
    table = starting_bronze(spark)
    plan = ingest.plan_feed_ingest(bodies, runs)
    out = ingest.apply_feed_ingest(plan, table, fresh(spark, "quarantine"))
    got = {(r.indicator_code, r.Id): r for r in out.collect()}
    assert set(got) == {("A", 10), ("C", 31)}
    assert got[("A", 10)].ingestion_timestamp == T0 + dt.timedelta(hours=1)
    assert dict(got[("C", 31)].extra) == {"Extra": "e"}
    q = plan.quarantine.collect()
    assert [(r.fetch_id, r.ordinal, r.field, r.raw_value) for r in q] == [(1, 1, "Id", "x")]


def test_ingest_with_no_applicable_run_changes_nothing(spark):
    bodies, runs = feed_tables(spark, [(1, 1, "A", 200, '{"value": null}')],
                               [(1, "failed", ["A"])])
    table = starting_bronze(spark)
    before = sorted(tuple(r) for r in table.read().collect())
    plan = ingest.plan_feed_ingest(bodies, runs)
    out = ingest.apply_feed_ingest(plan, table, fresh(spark, "quarantine"))
    assert sorted(tuple(r) for r in out.collect()) == before


@pytest.mark.parametrize("text", ["[1, 2]", '{"value": [1, 2]}', '{"value": []} more'])
def test_a_run_with_a_body_that_holds_no_records_changes_nothing(spark, text):
    bodies, runs = feed_tables(spark, [(1, 1, "A", 200, text), (2, 1, "B", 200, body(record(5, "B")))], [(1, "succeeded", ["A", "B"])])
    table = starting_bronze(spark)
    ingest.apply_feed_ingest(ingest.plan_feed_ingest(bodies, runs), table, fresh(spark, "quarantine"))
    assert table.versions() == [1]


def test_incremental_refresh_equals_full_rebuild(spark):
    ind = spark.createDataFrame([("A", "Dis", "Disease"), ("C", "Vax", "Vaccine"),
                                 ("B", "Dis2", "Disease")],
                                "indicator_code string, indicator_name string, category string")
    pairs = spark.createDataFrame([("A", "C", None), ("B", "C", "G")],
                                  "disease_code string, vax_code string, group_label string")
    countries = spark.createDataFrame([("Aland", "AAA")], "name string, alpha_3 string")
    table = starting_bronze(spark)
    old = table.read().select(*BRONZE_COLUMNS)
    initial = fact.coverage_vs_cases(stage_observations(old), ind, countries, pairs)
    layers = refresh.fact_layers(spark, fresh(spark, "fact"))
    layers.merge(initial)
    bodies, runs = feed_tables(spark, [
        (1, 1, "C", 200, body(record(40, "C", 77.0, TimeDim=2019))),
        (2, 1, "A", 200, body(record(41, "A", 3.0, TimeDim=2019), record(42, "A", 4.0))),
    ], [(1, "succeeded", ["C", "A"])])
    plan = ingest.plan_feed_ingest(bodies, runs)
    cells = ingest.touched_cells(old, plan)
    new_bronze = ingest.apply_feed_ingest(plan, table, fresh(spark, "quarantine"))
    got = refresh.incremental_fact_refresh(layers, new_bronze.select(*BRONZE_COLUMNS),
                                           cells, ind, countries, pairs)
    want = fact.coverage_vs_cases(stage_observations(table.read().select(*BRONZE_COLUMNS)),
                                  ind, countries, pairs)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert {r.reported_cases for r in got.collect()} == {3.0, 9.0}


def test_versions_of_a_large_table_are_picked_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(sizing, "estimated_bytes", lambda df: 4 * 1024 ** 3)
    picked = profiling.latest_record_versions(spark.createDataFrame([], BRONZE_SCHEMA))
    plan = picked._jdf.queryExecution().analyzed().toString()
    assert int(re.search(r"RepartitionByExpression \[Id#\d+L?\], (\d+)", plan)[1]) == 256


def test_merge_upserts_and_never_deletes(spark):
    table = merge.record_table(spark, fresh(spark, "records"))
    base = starting_bronze(spark).read().select(*BRONZE_COLUMNS)
    current = profiling.latest_record_versions(base).withColumn("record_source", F.lit("bronze"))
    table.merge(current)
    src = current.where("Id in (1, 3)").withColumn("NumericValue", F.lit(1.0)).withColumn(
        "record_source", F.lit("feed")).unionByName(
        current.where("Id = 1").withColumn("Id", F.lit(99).cast("bigint")).withColumn(
            "record_source", F.lit("feed")))
    out = merge.merge_records(table, src)
    again = merge.merge_records(table, src)
    got = {r.Id: (r.NumericValue, r.record_source) for r in out.collect()}
    assert got == {1: (1.0, "feed"), 2: (9.0, "bronze"), 3: (1.0, "feed"), 4: (9.0, "bronze"),
                   99: (9.0, "feed")}
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))
    added = table.files.read(2).where("layer = '000000000002'")
    assert {r.Id for r in added.collect()} == {1, 3, 99}  # the other rows were not written again


def test_full_refresh_twice_is_stable(spark, small_tables_dir):
    from immunolake import jobs
    first = sorted(map(tuple, jobs.full_refresh(spark, small_tables_dir).collect()))
    second = sorted(map(tuple, jobs.full_refresh(spark, small_tables_dir).collect()))
    assert first == second and len(first) > 0
    silver = spark.table(refresh.TableNames().silver)
    assert silver.count() == spark.read.parquet(
        f"{small_tables_dir}/raw_observations.parquet").count()


def serve(folder, **bodies):
    os.makedirs(folder, exist_ok=True)
    for code, content in bodies.items():
        with open(os.path.join(folder, code), "wb") as fh:
            fh.write(content if isinstance(content, bytes) else content.encode())


def test_a_stopped_run_goes_on_at_its_first_missing_position(spark):
    served, ledgers = local(fresh(spark, "served")), fresh(spark, "ledgers")
    serve(served, A=body(record(1)), BYTES=b'{"value": "\xff"}', C="{}")
    run = FetchRun(spark, ledgers, 7)
    run.request(["A", "MISSING", "BYTES", "C", "A"])
    assert [pos for pos, *_ in run.fetch(f"file://{served}")] == [0, 1, 2, 3, 4]
    first = {r.fetch_id: tuple(r) for r in run.responses().collect()}
    assert sorted((r[2], r[5], r[6]) for r in first.values() if r[5] == 0) == [("BYTES", 0, None), ("MISSING", 0, None)]
    # What came well the first time is not asked for again, even if it would now differ.
    serve(served, A="changed", MISSING=body(record(2)), C="changed")
    again = FetchRun(spark, ledgers, 7)
    assert again.fetch(f"file://{served}") == [(1, 2, "MISSING"), (2, 2, "BYTES")] and again.missing() == [(2, 3, "BYTES")]
    after = {r.fetch_id: tuple(r) for r in again.responses().collect()}
    assert len(after) == 7 and first.items() <= after.items() and max(first) < min(after.keys() - first.keys())
    assert sorted(r[6] for r in after.values() if r[6]) == sorted([body(record(1))] * 2 + [body(record(2)), "{}"])


class CutOff:
    status = 200

    def __enter__(self):
        return self

    def __exit__(self, *_):
        pass

    def read(self):
        raise http.client.IncompleteRead(b'{"value": [')


def test_a_response_that_is_cut_off_is_a_failure(monkeypatch):
    monkeypatch.setattr("urllib.request.urlopen", lambda *_, **__: CutOff())
    assert feed_source.get("http://made-up/A", 1) == (0, None)


def test_write_bronze_replaces_only_reloaded_indicators(spark):
    root = fresh(spark, "bronze_write")

    def rows(code, ids):
        return spark.createDataFrame(
            [tuple({"Id": i, "indicator_code": code}.get(c) for c in BRONZE_COLUMNS) for i in ids],
            BRONZE_SCHEMA)

    bronze_io.write_bronze(rows("A", [1, 2]).unionByName(rows("B", [3])), root)
    bronze_io.write_bronze(rows("A", [9]), root)
    got = sorted((r.indicator_code, r.Id) for r in bronze_io.scan_bronze(spark, root).collect())
    assert got == [("A", 9), ("B", 3)]


def test_write_bronze_deals_a_large_indicator_to_several_tasks(spark):
    root = fresh(spark, "bronze_large")
    ids = spark.range(0, 4010, 1, 1)  # one task reads all rows
    rows = ids.select(*[F.col("id").alias(f.name) if f.name == "Id" else
                        F.expr("if(id < 4000, 'A', 'B')").alias(f.name) if f.name == "indicator_code" else
                        F.lit(None).cast(f.dataType).alias(f.name) for f in BRONZE_SCHEMA])
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # else pieces as small as these are put together again
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        bronze_io.write_bronze(rows, root, rows_per_piece=500)
    finally:
        spark.conf.set(setting, before)
    files = bronze_io.scan_bronze(spark, root).groupBy("indicator_code", F.input_file_name()).count().collect()
    sizes = {code: [f["count"] for f in files if f.indicator_code == code] for code in "AB"}
    assert sum(sizes["A"]) == 4000 and max(sizes["A"]) < 3000
    assert sizes["B"] == [10]
