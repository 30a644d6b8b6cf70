"""Series years that landed feeds would change, and responses overtaken long before they landed."""

from __future__ import annotations

import datetime as dt
import math
import random

from immunolake import jobs
from immunolake.operators import feeds, series, serving

SERIES = ("country_code string, country_name string, disease_name string, vax_name string, year long, "
          "cases double, coverage double")


def test_series_changes_by_hand(spark):
    row = lambda year, cases, coverage: ("AAA", "A", "D", "V", year, cases, coverage)
    old = [row(2000, 1.0, 50.0), row(2001, 2.0, None), row(2002, 3.0, 70.0), row(2003, None, None)]
    new = [row(2000, 1.0 + 1e-12, 50.0), row(2001, 2.0, 60.0), row(2003, None, None), row(2004, 5.0, 80.0)]
    got = series.series_changes(spark.createDataFrame(old, SERIES), spark.createDataFrame(new, SERIES))
    assert {tuple(r)[4:] for r in got.collect()} == {
        (2001, "changed", 2.0, 2.0, None, 60.0), (2002, "removed", 3.0, None, 70.0, None),
        (2004, "added", None, 5.0, None, 80.0)}


def test_refresh_impact_leaves_equal_years_out(spark, small_tables_dir):
    close = lambda a, b: a == b or None not in (a, b) and math.isclose(a, b, rel_tol=1e-9)
    for r in jobs.refresh_impact(spark, small_tables_dir).collect():
        same = close(r.old_cases, r.new_cases) and close(r.old_coverage, r.new_coverage)
        assert r.change in ("added", "removed") or not same


def test_late_landings_count_all_that_overtook(spark):
    """A made-up log with equal fetch times and fetches later than their own landing."""
    rnd, start = random.Random(3), dt.datetime(2026, 10, 1)
    times = [start + dt.timedelta(minutes=rnd.choice([5, rnd.randint(0, 3000)])) for _ in range(400)]
    rows = [(i, "A", t, start) for i, t in enumerate(times)]
    log = spark.createDataFrame(rows, "fetch_id long, indicator_code string, fetched_at timestamp_ntz, "
                                      "landed_at timestamp_ntz")
    want = {i: n for i, t in enumerate(times) if (n := sum(s > t for s in times[:i]))}
    for tiles in (1, 7, 128):
        assert {r.fetch_id: r.n_overtaken for r in feeds.late_landings(log, tiles).collect()} == want
    assert feeds.late_landings(log.limit(0)).count() == 0


def test_rebuild_renews_the_shared_extract(spark, small_tables_dir, tables_dir):
    first = jobs.serving_extract(spark, small_tables_dir)
    rows = first.count()
    held = serving.ServingCache.of(spark, jobs.FACT_TABLE)
    assert held.frame is first and first.is_cached
    spark.sql(f"DROP TABLE {jobs.FACT_TABLE}")  # as in a later session that finds only the files
    rebuilt = jobs.coverage_vs_cases(spark, tables_dir).count()
    assert held.frame.count() == rebuilt > rows
    assert not first.is_cached and jobs.full_refresh(spark, small_tables_dir).count() == rows == held.frame.count()
