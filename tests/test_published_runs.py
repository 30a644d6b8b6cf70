"""Runs published one by one with their fact, and questions answered from the published fact.

Feed responses are made up for these tests."""

from __future__ import annotations

import shutil

import pytest

from immunolake import jobs
from immunolake.operators import fact
from immunolake.operators.staging import stage_observations
from immunolake.plans.runs import PublishedRuns
from immunolake.schemas import BRONZE_COLUMNS

from comparing import jobs_of
from test_io_and_ingest import body, feed_tables, fresh, record, starting_bronze


@pytest.fixture(scope="module")
def dims(spark):
    return (spark.createDataFrame([("A", "Dis", "Disease"), ("B", "Other", "Other"), ("C", "Vax", "Vaccine")],
                                  "indicator_code string, indicator_name string, category string"),
            spark.createDataFrame([("Aland", "AAA")], "name string, alpha_3 string"),
            spark.createDataFrame([("A", "C", None)], "disease_code string, vax_code string, group_label string"))


def rows(frame):
    return sorted(map(repr, frame.collect()))


def test_the_fact_is_rebuilt_only_after_runs_that_change_it(spark, dims):
    same = [record(1, "A", 9.0, TimeDim=2019), record(2, "A", 9.0, TimeDim=2019)]
    bodies, runs = feed_tables(spark, [
        (1, 1, "A", 200, body(*reversed(same))),                        # the same values again
        (2, 2, "B", 200, body(record(8, "B", 1.0))),                    # no paired indicator
        (3, 3, "A", 200, body(*same, record(3, "A", 5.0, TimeDim=2019))),
        (4, 4, "A", 200, "{}"), (5, 4, "C", 500, None),                 # incomplete
        (6, 5, "C", 200, body(record(4, "C", None, TimeDim=2019), record(5, "C", 9.0, TimeDim=2019))),
    ], [(1, "succeeded", ["A"]), (2, "succeeded", ["B"]), (3, "succeeded", ["A"]), (4, "failed", ["A", "C"]), (5, "succeeded", ["C"])])
    bronze = starting_bronze(spark)
    published = PublishedRuns(bronze, *dims)
    report = published.publish(bodies, runs, fresh(spark, "quarantine"))
    assert [r[:3] for r in report] == [(1, True, False), (2, True, False), (3, True, True), (4, False, False), (5, True, True)]
    for snapshot in map(bronze.snapshot, bronze.versions()[1:]):  # every state that a reader could meet
        full = fact.coverage_vs_cases(stage_observations(bronze.read(snapshot).select(*BRONZE_COLUMNS)), *dims)
        assert rows(published.fact(snapshot).select(*full.columns)) == rows(full)
    assert report[-1][3] == published.fact().count()

    # Taking the last applied run back, and applying it again.
    with_last, without = bronze.snapshot(), bronze.snapshot(bronze.snapshot().about["before_run"])
    assert published.withdraw_last() == 5
    assert rows(bronze.read()) == rows(bronze.read(without)) and rows(published.fact()) == rows(published.fact(without))
    published.publish(bodies, runs.where("run_id = 5"), fresh(spark, "quarantine"))
    assert rows(bronze.read()) == rows(bronze.read(with_last)) and rows(published.fact()) == rows(published.fact(with_last))
    assert [published.withdraw_last() for _ in range(5)] == [5, 3, 2, 1, None]


def test_more_runs_take_no_more_jobs(spark, dims):
    def publish(n):
        bodies, runs = feed_tables(spark, [(i, i, "A", 200, body(record(i, "A", float(i), TimeDim=2019))) for i in range(1, n + 1)],
                                   [(i, "succeeded", ["A"]) for i in range(1, n + 1)])
        report = PublishedRuns(starting_bronze(spark), *dims).publish(bodies, runs, fresh(spark, "quarantine"))
        assert [r[:3] for r in report] == [(i, True, True) for i in range(1, n + 1)]

    assert jobs_of(spark, lambda: publish(9)) < jobs_of(spark, lambda: publish(2)) + 7


def test_questions_read_the_published_fact(spark, small_tables_dir, tmp_path, monkeypatch):
    tables = str(tmp_path / "tables")
    shutil.copytree(small_tables_dir, tables)
    builds, build = [], jobs.coverage_vs_cases
    monkeypatch.setattr(jobs, "coverage_vs_cases", lambda *a: builds.append(a) or build(*a))
    first = jobs.country_list(spark, tables).collect()
    again = jobs.country_list(spark, tables)
    assert len(builds) == 1 and again.collect() == first
    assert not any("raw_observations" in path for path in again.inputFiles())
    # One input changes: one build, for all questions.
    countries = spark.read.parquet(f"{small_tables_dir}/countries.parquet").where(f"name <> '{first[0].country_name}'").toPandas()
    (tmp_path / "tables/countries.parquet").chmod(0o644)
    countries.to_parquet(f"{tables}/countries.parquet")
    assert [r.country_name for r in jobs.country_list(spark, tables).collect()] == [r.country_name for r in first[1:]]
    jobs.year_bounds(spark, tables).collect()
    assert len(builds) == 2
