"""Every query that SQL can state exactly, checked against DuckDB.

DuckDB runs the reference SQL over the same Parquet tables registered as
views; the Spark result must hold the same rows (order-insensitive, floats
within a tight tolerance).
"""

from __future__ import annotations

import pytest

from comparing import assert_same_rows, duck, rows_of_duck, rows_of_spark
from immunolake import jobs
from immunolake.operators import fact, profiling, series, serving, staging
from immunolake.sources import bronze

ORACLES = {
    "stage_observations": (jobs.stage_observations, staging.STAGE_OBSERVATIONS_SQL),
    "coverage_vs_cases": (jobs.fact_frame, fact.COVERAGE_VS_CASES_SQL),
    "serving_extract": (lambda s, d: serving.serving_extract(jobs.fact_frame(s, d)),
                        serving.SERVING_EXTRACT_SQL),
    "year_bounds": (jobs.year_bounds, serving.YEAR_BOUNDS_SQL),
    "disease_list": (jobs.disease_list, serving.DISEASE_LIST_SQL),
    "country_list": (jobs.country_list, serving.COUNTRY_LIST_SQL),
    "default_country": (jobs.default_country, serving.DEFAULT_COUNTRY_SQL),
    "vaccine_for_disease": (jobs.vaccine_for_disease, serving.VACCINE_FOR_DISEASE_SQL),
    "country_year_series": (jobs.country_year_series, series.COUNTRY_YEAR_SERIES_SQL),
    "coverage_cases_correlation": (jobs.coverage_cases_correlation,
                                   series.COVERAGE_CASES_CORRELATION_SQL),
    "yoy_change": (jobs.yoy_change, series.YOY_CHANGE_SQL),
    "rolling_coverage_3y": (jobs.rolling_coverage_3y, series.ROLLING_COVERAGE_3Y_SQL),
    "regional_rollup": (jobs.regional_rollup, series.REGIONAL_ROLLUP_SQL),
    "coverage_rank_by_year": (jobs.coverage_rank_by_year, series.COVERAGE_RANK_BY_YEAR_SQL),
    "top_case_countries": (jobs.top_case_countries, series.TOP_CASE_COUNTRIES_SQL),
    "first_year_reaching_target": (jobs.first_year_reaching_target,
                                   series.FIRST_YEAR_REACHING_TARGET_SQL),
    "zero_case_streaks": (jobs.zero_case_streaks, series.ZERO_CASE_STREAKS_SQL),
    "coverage_gap_fill": (jobs.coverage_gap_fill, series.COVERAGE_GAP_FILL_SQL),
    "coverage_trend_slope": (jobs.coverage_trend_slope, series.COVERAGE_TREND_SLOPE_SQL),
    "coverage_cases_regression": (jobs.coverage_cases_regression,
                                  series.COVERAGE_CASES_REGRESSION_SQL),
    "series_completeness": (jobs.series_completeness, series.SERIES_COMPLETENESS_SQL),
    "approx_coverage_quantiles": (jobs.approx_coverage_quantiles,
                                  series.APPROX_COVERAGE_QUANTILES_SQL),
    "indicator_load_summary": (jobs.indicator_load_summary,
                               profiling.INDICATOR_LOAD_SUMMARY_SQL),
    "duplicate_rows_report": (jobs.duplicate_rows_report, profiling.DUPLICATE_ROWS_REPORT_SQL),
    "revision_history": (jobs.revision_history, profiling.REVISION_HISTORY_SQL),
    "scan_bronze": (jobs.scan_bronze, bronze.SCAN_BRONZE_SQL),
}


@pytest.fixture(scope="module")
def ducks(small_tables_dir, odd_tables_dir):
    return {"small": (small_tables_dir, duck(small_tables_dir)),
            "odd": (odd_tables_dir, duck(odd_tables_dir))}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, ducks, which, name):
    tables_dir, con = ducks[which]
    job, sql = ORACLES[name]
    assert_same_rows(rows_of_spark(job(spark, tables_dir)), rows_of_duck(con, sql))


def test_latest_record_versions_picks_a_latest_row(spark, odd_tables_dir):
    """Where rows tie on every ranking key any of them may win, so compare the
    ranking keys of the winner with the SQL's winner."""
    con = duck(odd_tables_dir)
    keys = "Id, Date, ingestion_timestamp, NumericValue"
    got = rows_of_spark(jobs.latest_record_versions(spark, odd_tables_dir).selectExpr(
        *keys.split(", ")))
    want = rows_of_duck(con, f"SELECT {keys} FROM ({profiling.LATEST_RECORD_VERSIONS_SQL})")
    assert_same_rows(got, want)
