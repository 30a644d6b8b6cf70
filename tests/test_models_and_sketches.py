"""Models checked against brute force, sketches against exact counts, and the
physical plans of the heavy jobs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from immunolake import jobs
from immunolake.operators import models


@pytest.fixture(scope="module")
def series_pdf(spark, tables_dir):
    return jobs.country_year_series(spark, tables_dir).toPandas()


def test_forecast_matches_numpy_least_squares(spark, tables_dir, series_pdf):
    got = jobs.cases_forecast(spark, tables_dir).toPandas()
    s = series_pdf.sort_values("year")
    expected = {}
    for (d, v), g in s.groupby(["disease_name", "vax_name"]):
        xs, ys = [], []
        for _, one in g.groupby("country_code"):
            one = one.sort_values("year")
            prev = one.shift(1)
            ok = ((one.year - prev.year) == 1) & one.cases.notna() & (one.cases >= 0) \
                & prev.cases.notna() & (prev.cases >= 0) & prev.coverage.notna()
            for (_, a), (_, b) in zip(one[ok].iterrows(), prev[ok].iterrows()):
                xs.append([1.0, np.log1p(b.cases), b.coverage])
                ys.append(np.log1p(a.cases))
        if len(xs) < 5:
            continue
        coef, *_ = np.linalg.lstsq(np.array(xs), np.array(ys), rcond=None)
        expected[(d, v)] = coef
    assert set(zip(got.disease_name, got.vax_name)) <= set(expected)
    for r in got.itertuples():
        b0, b1, b2 = expected[(r.disease_name, r.vax_name)]
        pred = max(np.expm1(b0 + b1 * np.log1p(r.last_cases) + b2 * r.last_coverage), 0.0)
        assert r.forecast_cases == pytest.approx(pred, rel=1e-6, abs=1e-6)
        assert r.forecast_year == r.last_year + 1


def test_forecast_without_a_model_repeats_the_last_cases(spark):
    series = spark.createDataFrame(
        [("AAA", "flu", "f1", 2019, 5.0, 80.0), ("AAA", "flu", "f1", 2020, 7.0, 81.0), ("BBB", "flu", "f1", 2020, 0.0, 50.0)],
        "country_code string, disease_name string, vax_name string, year long, cases double, coverage double")
    got = {r.country_code: (r.forecast_year, r.forecast_cases, r.n_train) for r in models.cases_forecast(series).collect()}
    assert got == {"AAA": (2021, 7.0, 0), "BBB": (2021, 0.0, 0)}


def test_forecast_held_out_year_against_persistence(spark, tables_dir):
    """Held-out check: fit without each series' last year, forecast it, and
    compare the log error with repeating the previous year's cases."""
    s = jobs.country_year_series(spark, tables_dir)
    from pyspark.sql import Window, functions as F
    last = F.max("year").over(Window.partitionBy("country_code", "disease_name", "vax_name"))
    held = s.withColumn("_last", last)
    train = held.where(F.col("year") < F.col("_last")).drop("_last")
    truth = held.where(F.col("year") == F.col("_last")).select(
        "country_code", "disease_name", "vax_name", F.col("year").alias("forecast_year"),
        F.col("cases").alias("actual"))
    f = models.cases_forecast(train).join(
        truth, ["country_code", "disease_name", "vax_name", "forecast_year"]).where(
        "actual IS NOT NULL AND actual >= 0").toPandas()
    assert len(f) > 10
    model_err = np.mean(np.abs(np.log1p(f.forecast_cases) - np.log1p(f.actual)))
    naive_err = np.mean(np.abs(np.log1p(f.last_cases) - np.log1p(f.actual)))
    assert model_err <= naive_err * 1.25


def test_clustering_assigns_each_country_to_its_nearest_centre(spark, tables_dir):
    got = jobs.country_clustering(spark, tables_dir).toPandas()
    traj = models.coverage_trajectories(jobs.country_year_series(spark, tables_dir)).toPandas()
    assert got.cluster.between(0, models.DEFAULT_K - 1).all()
    assert not got.duplicated(["disease_name", "vax_name", "country_code"]).any()
    merged = traj.merge(got, on=["disease_name", "vax_name", "country_code"])
    iterations = int(got.iterations.max())
    for (d, v), g in merged.groupby(["disease_name", "vax_name"]):
        centres = g.groupby(["cluster", "year"]).x.mean().unstack()
        points = g.pivot_table(index="country_code", columns="year", values="x")
        mine = g.groupby("country_code").cluster.first()
        for country, row in points.iterrows():
            d2 = ((centres - row) ** 2).sum(axis=1)
            if iterations < models.MAX_ITERATIONS:
                assert d2[mine[country]] <= d2.min() + 1e-6


def test_approx_distinct_places_within_bounds(spark, tables_dir):
    raw = pd.read_parquet(f"{tables_dir}/raw_observations.parquet")
    exact = raw.groupby("indicator_code").SpatialDim.nunique()
    rows = raw.groupby("indicator_code").size()
    for r in jobs.approx_distinct_places(spark, tables_dir).collect():
        assert r.n_rows == rows[r.indicator_code]
        e = exact[r.indicator_code]
        if e < 100:
            assert r.approx_places == e
        else:
            assert abs(r.approx_places - e) <= 0.05 * e


def test_heavy_places_shares(spark, tables_dir):
    raw = pd.read_parquet(f"{tables_dir}/raw_observations.parquet", columns=["SpatialDim"])
    share = raw.SpatialDim.fillna("\0null").value_counts() / len(raw)
    got = {(r.spatial_dim if r.spatial_dim is not None else "\0null"): r.approx_share
           for r in jobs.approx_heavy_places(spark, tables_dir).collect()}
    for place, s in share.items():
        if s >= 0.05:
            assert place in got
        if s < 0.04:
            assert place not in got
    for place, s in got.items():
        assert abs(s - share[place]) <= 0.005


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_prunes_columns_and_broadcasts_countries(spark, tables_dir):
    plan = _plan(jobs.fact_frame(spark, tables_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    scans = [line for line in plan.splitlines() if "raw_observations" in line]
    assert scans and all("Comments" not in s for s in scans)


def test_filters_reach_the_parquet_scan(spark, tables_dir):
    plan = _plan(jobs.coverage_out_of_range(spark, tables_dir))
    scan = [line for line in plan.splitlines() if "raw_observations" in line][0]
    assert "GreaterThan(NumericValue,100.0)" in scan
    assert "ReadSchema: struct<IndicatorCode:string,SpatialDim:string,NumericValue:double>" in scan


def test_exact_median_matches_numpy(spark):
    import random
    from immunolake.operators.stats import exact_median
    rnd = random.Random(3)
    rows = []
    for g in ["a", "b", None, "c"]:
        n = rnd.randint(1, 40)
        rows += [(g, float(rnd.choice([1, 2, 2, 3, 5, 8, 13, rnd.random() * 100]))) for _ in range(n)]
    rows.append(("c", None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    for g in ["a", "b", None, "c"]:
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g] == pytest.approx(float(np.median(vals)), rel=1e-12)


def test_clustering_takes_few_jobs_however_often_centres_move(spark):
    series = spark.createDataFrame(
        [(f"C{c:02d}", "flu", "f1", 2000 + y, float((c * 37 + y * y * (c % 7)) % 100)) for c in range(40) for y in range(6)],
        "country_code string, disease_name string, vax_name string, year long, coverage double")
    spark.sparkContext.setJobGroup("clustering", "clustering")
    try:
        iterations = models.country_clustering(series).first().iterations
        jobs_run = len(spark.sparkContext.statusTracker().getJobIdsForGroup("clustering"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert iterations > 2 and jobs_run < 20
