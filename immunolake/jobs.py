"""Every job as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the project's tables as
``<name>.parquet``. Each function reads what it needs, runs one job and returns
its result as a DataFrame; nothing is collected to the driver. Jobs that write
(tables, bronze, checkpoints) write under the shared ``spark.checkpoint.dir``
or into the session catalog.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immunolake.operators import cohorts
from immunolake.operators import fact as fact_ops
from immunolake.operators import feeds, history, models
from immunolake.operators import profiling, quality
from immunolake.operators import requests as request_ops
from immunolake.operators import serving
from immunolake.operators import series as series_ops
from immunolake.operators.staging import stage_observations as _stage
from immunolake.plans import ingest as ingest_plan
from immunolake.plans import merge as merge_plan
from immunolake.plans import refresh as refresh_plan
from immunolake.session import scratch_path
from immunolake.sources import bronze as bronze_io
from immunolake.sources.catalog import replace_table, table_note, warehouse_path
from immunolake.sources.files import files_fingerprint
from immunolake.sources.tables import HealthTables, load_tables, table_path

# Catalog name of the gold fact table.
FACT_TABLE = "gold.fct_cases_vs_coverage"
# The gold table's property that tells what it was built from.
INPUTS_NOTE = "immunolake.inputs"
# Catalog name of the feed records' history.
HISTORY_TABLE = "silver.feed_record_history"


def _fact(t: HealthTables) -> DataFrame:
    return fact_ops.coverage_vs_cases(_stage(t.raw_observations), t.indicators, t.countries,
                                      t.pairings)


def fact_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold fact as a lazy plan over the given tables (not written)."""
    return _fact(load_tables(spark, tables_dir))


# --- staging and the fact -------------------------------------------------------------

def stage_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver observations: ten typed columns, row for row."""
    return _stage(load_tables(spark, tables_dir).raw_observations)


def _fact_inputs(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """What tells whether the fact is current: a hash of its input files' names, sizes and times."""
    tables = ["raw_observations", "indicators", "countries", "pairings"]
    return {INPUTS_NOTE: files_fingerprint(spark, [table_path(tables_dir, t) for t in tables])}


def coverage_vs_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the fact and replace the gold table with it in full.

    Each build has a folder of its own, so frames read from an earlier one stay valid."""
    inputs = _fact_inputs(spark, tables_dir)  # before reading: later changes lead to another build
    location = f"{warehouse_path(spark)}/{FACT_TABLE.replace('.', '/')}-{uuid.uuid4().hex[:12]}"
    published = replace_table(spark, fact_frame(spark, tables_dir), FACT_TABLE, location, notes=inputs)
    serving.ServingCache.of(spark, FACT_TABLE).release()
    return published


def published_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold table, built again only if a file that it was built from has changed."""
    if table_note(spark, FACT_TABLE, INPUTS_NOTE) != _fact_inputs(spark, tables_dir)[INPUTS_NOTE]:
        return coverage_vs_cases(spark, tables_dir)
    return spark.table(FACT_TABLE)


# --- dashboard questions --------------------------------------------------------------

def serving_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild gold and return the cached serving extract, sorted by year."""
    coverage_vs_cases(spark, tables_dir)
    return serving.ServingCache.of(spark, FACT_TABLE).frame


def serve_dashboard_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request's page from the shared extract of the published fact.

    Later calls reuse the extract until a rebuild renews it."""
    published_fact(spark, tables_dir)
    return request_ops.dashboard_pages(serving.ServingCache.of(spark, FACT_TABLE).frame, load_tables(spark, tables_dir).view_requests)


def year_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest fact year."""
    return serving.year_bounds(published_fact(spark, tables_dir))


def disease_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disease groups in code-point order with their positions."""
    return serving.disease_list(published_fact(spark, tables_dir))


def country_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country names in code-point order with their positions."""
    return serving.country_list(published_fact(spark, tables_dir))


def default_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country the dashboard opens on."""
    return serving.default_country(published_fact(spark, tables_dir))


def vaccine_for_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vaccine shown for each disease group."""
    return serving.vaccine_for_disease(published_fact(spark, tables_dir))


def country_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak cases and mean coverage, with labels, per country and group."""
    return serving.country_summaries(published_fact(spark, tables_dir))


# --- yearly series and analytics ------------------------------------------------------

def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_ops.country_year_series(published_fact(spark, tables_dir))


def country_year_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One value pair per country, group, vaccine and year."""
    return _series(spark, tables_dir)


def coverage_cases_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of coverage and cases per series."""
    return series_ops.coverage_cases_correlation(_series(spark, tables_dir))


def yoy_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change since the previous reported year of each series."""
    return series_ops.yoy_change(_series(spark, tables_dir))


def rolling_coverage_3y(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-calendar-year moving average of coverage."""
    return series_ops.rolling_coverage_3y(_series(spark, tables_dir))


def regional_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases and mean coverage at world, region and sub-region level."""
    return series_ops.regional_rollup(_series(spark, tables_dir),
                                      load_tables(spark, tables_dir).countries)


def coverage_rank_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage rank of each country within year, group and vaccine."""
    return series_ops.coverage_rank_by_year(_series(spark, tables_dir))


def top_case_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten countries with most cases per year and group."""
    return series_ops.top_case_countries(_series(spark, tables_dir))


def first_year_reaching_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First year each series reached 90 percent coverage."""
    return series_ops.first_year_reaching_target(_series(spark, tables_dir))


def zero_case_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of zero-case years per series."""
    return series_ops.zero_case_streaks(_series(spark, tables_dir))


def coverage_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly coverage with missing years interpolated."""
    return series_ops.coverage_gap_fill(_series(spark, tables_dir))


def coverage_trend_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coverage trend per series."""
    return series_ops.coverage_trend_slope(_series(spark, tables_dir))


def coverage_cases_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log cases on coverage, per group and vaccine."""
    return series_ops.coverage_cases_regression(_series(spark, tables_dir))


def series_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported and missing years and the longest gap per series."""
    return series_ops.series_completeness(_series(spark, tables_dir))


def approx_coverage_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate coverage quartiles and 90th percentile."""
    return series_ops.approx_coverage_quantiles(_series(spark, tables_dir))


# --- children concerned -----------------------------------------------------------------

def dose_dropout_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Children with a vaccine's first dose but not its third, in percent."""
    t = load_tables(spark, tables_dir)
    return cohorts.dose_dropout_rate(t.raw_observations, t.countries, t.vaccine_doses)


def cases_per_birth_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported cases per thousand live births."""
    t = load_tables(spark, tables_dir)
    return cohorts.cases_per_birth_cohort(t.raw_observations, t.indicators, t.countries)


def coverage_gap_to_target_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries and regions furthest below the coverage target."""
    t = load_tables(spark, tables_dir)
    return cohorts.coverage_gap_to_target_by_region(t.raw_observations, t.indicators, t.countries)


# --- dashboard request log ------------------------------------------------------------

def resolve_view_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged dashboard request's resolved parameters."""
    t = load_tables(spark, tables_dir)
    return request_ops.resolve_view_requests(published_fact(spark, tables_dir), t.view_requests)


def request_timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timeline rows for every logged request and role."""
    t = load_tables(spark, tables_dir)
    return request_ops.request_timelines(published_fact(spark, tables_dir), t.view_requests)


def request_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary labels for every logged request and role."""
    t = load_tables(spark, tables_dir)
    return request_ops.request_summaries(published_fact(spark, tables_dir), t.view_requests)


def request_map_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """World-map rows for every logged request."""
    t = load_tables(spark, tables_dir)
    return request_ops.request_map_rows(published_fact(spark, tables_dir), t.view_requests)


# --- data quality -----------------------------------------------------------------------

def _obs_and_dims(spark: SparkSession, tables_dir: str):
    t = load_tables(spark, tables_dir)
    return _stage(t.raw_observations), t.indicators, t.countries, t.pairings


def dropped_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows that never reach the fact, by first reason."""
    return quality.dropped_rows_report(*_obs_and_dims(spark, tables_dir))


def fact_case_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported cases against the totals the fact carries after fan-out."""
    return quality.fact_case_inflation(*_obs_and_dims(spark, tables_dir))


def cases_without_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case cells with no paired coverage in their country and year."""
    return quality.cases_without_coverage(*_obs_and_dims(spark, tables_dir))


def coverage_without_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage cells with no paired cases in their country and year."""
    return quality.coverage_without_cases(*_obs_and_dims(spark, tables_dir))


def fanout_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells whose several coverage rows multiply or split case totals."""
    return quality.fanout_cells(*_obs_and_dims(spark, tables_dir))


def unmatched_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disease-row places that match no country code exactly."""
    t = load_tables(spark, tables_dir)
    return quality.unmatched_places(t.raw_observations, t.indicators, t.countries)


def coverage_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage values below 0 or above 100."""
    t = load_tables(spark, tables_dir)
    return quality.coverage_out_of_range(t.raw_observations, t.indicators)


def pairing_rule_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairing rules checked against the indicator catalog."""
    t = load_tables(spark, tables_dir)
    return quality.pairing_rule_check(t.pairings, t.indicators)


def breakdown_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both-sexes totals against their male and female parts."""
    t = load_tables(spark, tables_dir)
    return quality.breakdown_consistency(t.raw_observations, t.indicators)


def subnational_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sub-national case rows rolled up beside national rows."""
    t = load_tables(spark, tables_dir)
    return quality.subnational_rollup(t.raw_observations, t.indicators)


def robust_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations far from their group median, in MADs."""
    return quality.robust_outliers(_stage(load_tables(spark, tables_dir).raw_observations))


# --- bronze profiling -------------------------------------------------------------------

def approx_distinct_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and approximate distinct places per loaded indicator."""
    return profiling.approx_distinct_places(load_tables(spark, tables_dir).raw_observations)


def approx_heavy_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places holding a large share of bronze rows."""
    return profiling.approx_heavy_places(load_tables(spark, tables_dir).raw_observations)


def indicator_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, loads, years and freshness per loaded indicator."""
    t = load_tables(spark, tables_dir)
    return profiling.indicator_load_summary(t.raw_observations, t.indicators)


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeats and revised Ids per loaded indicator."""
    return profiling.duplicate_rows_report(load_tables(spark, tables_dir).raw_observations)


def latest_record_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every feed record."""
    return profiling.latest_record_versions(load_tables(spark, tables_dir).raw_observations)


def revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that changed while landing, first and last values."""
    return profiling.revision_history(load_tables(spark, tables_dir).raw_observations)


# --- landed feed responses --------------------------------------------------------------

def validate_feed_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed response classified as ok, empty or invalid."""
    return feeds.validate_feed_bodies(load_tables(spark, tables_dir).feed_bodies)


def parse_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ok response flattened to one row per record."""
    t = load_tables(spark, tables_dir)
    return feeds.parse_envelopes(t.feed_bodies, t.fetch_runs)


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records fetched per requested indicator of each run."""
    t = load_tables(spark, tables_dir)
    return feeds.ingest_counts(t.fetch_runs, t.feed_bodies)


def ingest_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operational report per ingest run."""
    t = load_tables(spark, tables_dir)
    return feeds.ingest_run_report(t.fetch_runs, t.feed_bodies)


def resume_stopped_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested indicators of unfinished runs still lacking a good response."""
    t = load_tables(spark, tables_dir)
    return feeds.resume_stopped_runs(t.fetch_runs, t.feed_bodies)


def feed_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write, as a table, from when until when each feed record held which value."""
    t = load_tables(spark, tables_dir)
    return replace_table(spark, history.feed_record_history(t.raw_observations, t.feed_bodies), HISTORY_TABLE,
                         f"{warehouse_path(spark)}/{HISTORY_TABLE.replace('.', '/')}")


def quarantined_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records held out of bronze for non-numeric text."""
    return feeds.quarantined_records(load_tables(spark, tables_dir).feed_bodies)


def record_type_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric feed fields that arrive as JSON strings."""
    return feeds.record_type_drift(load_tables(spark, tables_dir).feed_bodies)


def extra_keys_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys outside the known feed fields."""
    t = load_tables(spark, tables_dir)
    return feeds.extra_keys_profile(feeds.parse_envelopes(t.feed_bodies, t.fetch_runs),
                                    t.feed_bodies)


def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses overtaken by later fetches that landed first."""
    return feeds.late_landings(load_tables(spark, tables_dir).feed_bodies)


def feed_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each indicator's newest valid response would change in bronze."""
    t = load_tables(spark, tables_dir)
    return feeds.feed_diff(t.raw_observations, t.feed_bodies)


def refresh_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard series that applying the landed responses would change; writes nothing."""
    t = load_tables(spark, tables_dir)
    plan = ingest_plan.plan_feed_ingest(t.feed_bodies, t.fetch_runs)
    bronze = ingest_plan.replaced_bronze(t.raw_observations, plan)
    fact = fact_ops.coverage_vs_cases(_stage(bronze), t.indicators, t.countries, t.pairings)
    return series_ops.series_changes(_series(spark, tables_dir), series_ops.country_year_series(fact))


# --- bronze, refresh and merge ------------------------------------------------------------

def scan_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All bronze rows under the declared schema."""
    return bronze_io.scan_bronze(spark, table_path(tables_dir, "raw_observations"))


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register bronze over its files, load the dimensions, publish silver and
    rebuild gold in full; the serving extract is refreshed afterwards."""
    t = load_tables(spark, tables_dir)
    serving_cache = serving.ServingCache.of(spark, refresh_plan.TableNames().gold)
    inputs = _fact_inputs(spark, tables_dir)
    return refresh_plan.full_refresh(
        spark, table_path(tables_dir, "raw_observations"), t.indicators, t.countries,
        t.pairings, warehouse_path(spark), serving=serving_cache, notes=inputs)


def merge_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the per-Id table from bronze's latest versions, then upsert the
    newest feed record of every Id into it in place."""
    t = load_tables(spark, tables_dir)
    current = profiling.latest_record_versions(t.raw_observations).withColumn(
        "record_source", F.lit("bronze"))
    records = merge_plan.record_table(spark, scratch_path(spark, "current_records"))
    records.merge(current)
    source = merge_plan.latest_feed_records(feeds.parse_envelopes(t.feed_bodies, t.fetch_runs),
                                            t.feed_bodies)
    return merge_plan.merge_records(records, source)


# --- models -------------------------------------------------------------------------------

def country_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means groups of countries by coverage trajectory shape."""
    return models.country_clustering(_series(spark, tables_dir))


def cases_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next year's cases per series from the group's fitted model."""
    return models.cases_forecast(_series(spark, tables_dir))
