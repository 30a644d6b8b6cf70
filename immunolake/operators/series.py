"""Yearly series per country, disease group and vaccine, and analytics on them.

``country_year_series`` folds fact rows that differ only in coverage value
into one value pair per (country, disease group, vaccine, year). A *series* is
its rows sharing (country_code, disease_name, vax_name). Every analytic below
is a grouped aggregate or a window partitioned by series (or by year and
group), so work is spread by key and no series ever meets another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immunolake.functions.numeric import nan_to_null
from immunolake.operators.fact import with_fact
from immunolake.plans.sizing import broadcast_if_small

SERIES_KEY = ["country_code", "disease_name", "vax_name"]
# Coverage, in percent, that counts as reaching the target.
COVERAGE_TARGET = 90.0


def country_year_series(fact: DataFrame) -> DataFrame:
    """One value pair per country, disease group, vaccine and year.

    cases: largest reported_cases, ignoring NULL and NaN; coverage: mean of
    vax_coverage over the fact rows, ignoring NULL and NaN.
    """
    return fact.groupBy("country_code", "country_name", "disease_name", "vax_name", "year").agg(
        F.max(nan_to_null("reported_cases")).alias("cases"),
        F.avg(nan_to_null("vax_coverage")).alias("coverage"),
        F.count(F.lit(1)).alias("n_fact_rows"))


def series_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Series years that ``new`` adds, removes or changes against ``old``.

    Numbers differ when they lie apart by more than a billionth of the larger one;
    NULL differs from every number."""
    key = ["country_code", "country_name", "disease_name", "vax_name", "year"]
    side = lambda df, name: df.select(*key, F.lit(True).alias(f"_{name}"), F.col("cases").alias(f"{name}_cases"),
                                      F.col("coverage").alias(f"{name}_coverage"))

    def differ(column: str):
        a, b = F.col(f"old_{column}"), F.col(f"new_{column}")
        apart = F.abs(a - b) > 1e-9 * F.greatest(F.abs(a), F.abs(b))
        return F.when(a.isNull() | b.isNull(), ~a.eqNullSafe(b)).otherwise(apart)

    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(differ("cases") | differ("coverage"), "changed"))
    return side(old, "old").join(side(new, "new"), key, "full").withColumn("change", change).where(
        "change is not null").select(*key, "change", "old_cases", "new_cases", "old_coverage", "new_coverage")


def _series_window() -> Window:
    return Window.partitionBy(*SERIES_KEY).orderBy("year")


def coverage_cases_correlation(series: DataFrame) -> DataFrame:
    """Pearson correlation of coverage and cases over each series' years.

    NULL when fewer than two years have both values or either is constant.
    """
    both = series.where(F.col("cases").isNotNull() & F.col("coverage").isNotNull())
    agg = series.groupBy(*SERIES_KEY).agg(
        F.count(F.when(F.col("cases").isNotNull() & F.col("coverage").isNotNull(), 1))
        .alias("n_years"))
    stats = both.groupBy(*SERIES_KEY).agg(
        F.covar_pop("coverage", "cases").alias("_cxy"),
        F.var_pop("coverage").alias("_vx"), F.var_pop("cases").alias("_vy"))
    r = F.try_divide(F.col("_cxy"), F.sqrt(F.col("_vx")) * F.sqrt(F.col("_vy")))
    return agg.join(stats, SERIES_KEY, "left").select(
        *SERIES_KEY, "n_years",
        F.when((F.col("n_years") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0), r)
        .alias("r"))


def yoy_change(series: DataFrame) -> DataFrame:
    """Change since the previous reported year of the series (gaps not filled)."""
    w = _series_window()
    return series.select(
        *SERIES_KEY, "year",
        F.lag("year").over(w).alias("prev_year"),
        (F.col("year") - F.lag("year").over(w)).alias("gap_years"),
        (F.col("cases") - F.lag("cases").over(w)).alias("cases_change"),
        (F.col("coverage") - F.lag("coverage").over(w)).alias("coverage_change"))


def rolling_coverage_3y(series: DataFrame) -> DataFrame:
    """Mean of non-null coverage over calendar years year-2 .. year."""
    w = _series_window().rangeBetween(-2, 0)
    return series.select(
        *SERIES_KEY, "year",
        F.avg("coverage").over(w).alias("avg_coverage_3y"),
        F.count("coverage").over(w).alias("n_used"))


def regional_rollup(series: DataFrame, countries: DataFrame) -> DataFrame:
    """Cases and mean coverage per year and group at world, region and
    sub-region level, in one grouping-sets aggregate."""
    regions = broadcast_if_small(countries.select(
        F.col("alpha_3").alias("_alpha_3"), "region", "sub_region"))
    s = series.join(regions, series.country_code == regions._alpha_3, "left")
    keys = ["year", "disease_name", "vax_name"]
    agg = s.groupingSets(
        [keys, keys + ["region"], keys + ["region", "sub_region"]],
        *keys, "region", "sub_region",
    ).agg(
        (F.grouping("region") * 2 + F.grouping("sub_region")).alias("_gid"),
        F.sum("cases").alias("total_cases"),
        F.avg("coverage").alias("mean_coverage"),
        F.countDistinct("country_code").alias("n_countries"))
    level = (F.when(F.col("_gid") == 3, "world").when(F.col("_gid") == 1, "region")
             .otherwise("sub_region"))
    return agg.select(level.alias("level"), "region", "sub_region", *keys,
                      "total_cases", "mean_coverage", "n_countries")


def coverage_rank_by_year(series: DataFrame) -> DataFrame:
    """Rank of each country's coverage within its year, group and vaccine."""
    keys = ["year", "disease_name", "vax_name"]
    w = Window.partitionBy(*keys).orderBy(F.col("coverage").desc())
    return series.where(F.col("coverage").isNotNull()).select(
        *keys, "country_code", "coverage",
        F.rank().over(w).cast("int").alias("coverage_rank"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("n_ranked"))


def top_case_countries(series: DataFrame, k: int = 10) -> DataFrame:
    """The k countries with the most cases per year and disease group.

    The limit is the report's purpose. Ties in cases go to the smaller code.
    """
    per_country = series.where(F.col("cases").isNotNull()).groupBy(
        "year", "disease_name", "country_code").agg(
        F.max("cases").alias("cases"), F.min("country_name").alias("country_name"))
    w = Window.partitionBy("year", "disease_name").orderBy(
        F.col("cases").desc(), F.col("country_code"))
    ranked = per_country.withColumn("pos", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("pos") <= k).select(
        "year", "disease_name", "pos", "country_code", "country_name", "cases")


def first_year_reaching_target(series: DataFrame, target: float = COVERAGE_TARGET) -> DataFrame:
    at_target = F.col("coverage") >= F.lit(target)
    return series.groupBy(*SERIES_KEY).agg(
        F.min(F.when(at_target, F.col("year"))).alias("first_year"),
        F.count(F.when(at_target, 1)).alias("years_at_target"),
        F.count("coverage").alias("years_reported"))


def zero_case_streaks(series: DataFrame) -> DataFrame:
    """Longest run of consecutive years with exactly zero cases per series.

    Zero years are numbered within their series; year minus that number is
    constant along a run of consecutive years (gaps and islands).
    """
    zeros = series.where(F.col("cases") == 0).select(*SERIES_KEY, "year")
    island = F.col("year") - F.row_number().over(_series_window())
    runs = zeros.withColumn("_island", island).groupBy(*SERIES_KEY, "_island").agg(
        F.min("year").alias("streak_start"), F.max("year").alias("streak_end"))
    runs = runs.withColumn("streak_len", F.col("streak_end") - F.col("streak_start") + 1)
    best = Window.partitionBy(*SERIES_KEY).orderBy(F.col("streak_len").desc(), "streak_start")
    return runs.withColumn("_rn", F.row_number().over(best)).where(F.col("_rn") == 1).select(
        *SERIES_KEY, "streak_start", "streak_end", "streak_len")


def coverage_gap_fill(series: DataFrame) -> DataFrame:
    """Every calendar year from a series' first to last known coverage, with
    missing years interpolated linearly between the nearest known years."""
    known = series.where(F.col("coverage").isNotNull()).select(*SERIES_KEY, "year", "coverage")
    w = _series_window()
    spans = known.select(
        *SERIES_KEY, F.col("year").alias("_y0"), F.col("coverage").alias("_c0"),
        F.lead("year").over(w).alias("_y1"), F.lead("coverage").over(w).alias("_c1"))
    years = spans.withColumn(
        "year", F.explode(F.sequence(F.col("_y0"), F.coalesce(F.col("_y1") - 1, F.col("_y0")))))
    interp = F.col("_c0") + (F.col("_c1") - F.col("_c0")) * F.try_divide(
        F.col("year") - F.col("_y0"), F.col("_y1") - F.col("_y0"))
    filled = F.col("year") != F.col("_y0")
    return years.select(
        *SERIES_KEY, "year",
        F.when(filled, interp).otherwise(F.col("_c0")).alias("coverage"),
        filled.alias("filled"))


def coverage_trend_slope(series: DataFrame, min_years: int = 3) -> DataFrame:
    """Least-squares slope of coverage on year, and the fitted value at 2000."""
    s = series.where(F.col("coverage").isNotNull())
    agg = s.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("n_years"),
        F.covar_pop("year", "coverage").alias("_cxy"),
        F.var_pop("year").alias("_vx"),
        F.avg("year").alias("_mx"), F.avg("coverage").alias("_my"))
    slope = F.try_divide(F.col("_cxy"), F.col("_vx"))
    return agg.where(F.col("n_years") >= min_years).select(
        *SERIES_KEY, "n_years", slope.alias("slope"),
        (F.col("_my") + slope * (F.lit(2000.0) - F.col("_mx"))).alias("intercept_2000"))


def coverage_cases_regression(series: DataFrame, min_rows: int = 3) -> DataFrame:
    """Per disease group and vaccine, OLS of ln(cases + 1) on coverage."""
    s = series.where(F.col("cases").isNotNull() & F.col("coverage").isNotNull()
                     & (F.col("cases") >= 0)).select(
        "disease_name", "vax_name", F.col("coverage").alias("x"),
        F.log1p(F.col("cases")).alias("y"))
    agg = s.groupBy("disease_name", "vax_name").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("x", "y").alias("_cxy"),
        F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"),
        F.avg("x").alias("_mx"), F.avg("y").alias("_my"))
    slope = F.try_divide(F.col("_cxy"), F.col("_vx"))
    r2 = F.when(F.col("_vy") > 0,
                F.try_divide(F.col("_cxy") * F.col("_cxy"), F.col("_vx") * F.col("_vy")))
    return agg.where((F.col("n") >= min_rows) & (F.col("_vx") > 0)).select(
        "disease_name", "vax_name", "n", slope.alias("slope"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.coalesce(r2, F.lit(0.0)).alias("r2"))


def series_completeness(series: DataFrame) -> DataFrame:
    """Reported and missing years of each series, and its longest gap."""
    gap = F.col("year") - F.lag("year").over(_series_window()) - 1
    return series.select(*SERIES_KEY, "year", gap.alias("_gap")).groupBy(*SERIES_KEY).agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_years"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("bigint").alias("longest_gap"),
    ).select(*SERIES_KEY, "first_year", "last_year", "n_years",
             (F.col("last_year") - F.col("first_year") + 1 - F.col("n_years")).alias("n_missing"),
             "longest_gap")


# Quantiles reported for coverage, and the relative accuracy asked of them.
QUANTILES = [0.25, 0.5, 0.75, 0.9]
QUANTILE_ACCURACY = 10000


def approx_coverage_quantiles(series: DataFrame) -> DataFrame:
    """Approximate quartiles and 90th percentile of country coverage per year,
    disease group and vaccine, from mergeable per-partition sketches."""
    q = F.percentile_approx("coverage", QUANTILES, QUANTILE_ACCURACY)
    agg = series.where(F.col("coverage").isNotNull()).groupBy(
        "year", "disease_name", "vax_name").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("year", "disease_name", "vax_name", "n",
                      *[F.col("_q")[i].alias(name) for i, name in
                        enumerate(["p25", "p50", "p75", "p90"])])


# Reference SQL ----------------------------------------------------------------------------

def with_series(sql: str) -> str:
    """Prefix a query over ``s`` with the series' definition."""
    return with_fact(f"""
, s AS (
  SELECT country_code, country_name, disease_name, vax_name, year,
         max(CASE WHEN isnan(reported_cases) THEN NULL ELSE reported_cases END) AS cases,
         avg(CASE WHEN isnan(vax_coverage) THEN NULL ELSE vax_coverage END) AS coverage,
         count(*) AS n_fact_rows
  FROM fact GROUP BY country_code, country_name, disease_name, vax_name, year)
{sql}""")


COUNTRY_YEAR_SERIES_SQL = with_series("SELECT * FROM s")

COVERAGE_CASES_CORRELATION_SQL = with_series("""
SELECT country_code, disease_name, vax_name,
       count(CASE WHEN cases IS NOT NULL AND coverage IS NOT NULL THEN 1 END) AS n_years,
       CASE WHEN count(CASE WHEN cases IS NOT NULL AND coverage IS NOT NULL THEN 1 END) >= 2
             AND var_pop(CASE WHEN cases IS NOT NULL THEN coverage END) > 0
             AND var_pop(CASE WHEN coverage IS NOT NULL THEN cases END) > 0
            THEN corr(coverage, cases) END AS r
FROM s GROUP BY country_code, disease_name, vax_name""")

YOY_CHANGE_SQL = with_series("""
SELECT country_code, disease_name, vax_name, year,
  lag(year) OVER w AS prev_year, year - lag(year) OVER w AS gap_years,
  cases - lag(cases) OVER w AS cases_change, coverage - lag(coverage) OVER w AS coverage_change
FROM s WINDOW w AS (PARTITION BY country_code, disease_name, vax_name ORDER BY year)""")

ROLLING_COVERAGE_3Y_SQL = with_series("""
SELECT a.country_code, a.disease_name, a.vax_name, a.year,
       avg(b.coverage) AS avg_coverage_3y, count(b.coverage) AS n_used
FROM s a JOIN s b ON a.country_code = b.country_code AND a.disease_name = b.disease_name
  AND a.vax_name = b.vax_name AND b.year BETWEEN a.year - 2 AND a.year
GROUP BY a.country_code, a.disease_name, a.vax_name, a.year""")

COVERAGE_RANK_BY_YEAR_SQL = with_series("""
SELECT year, disease_name, vax_name, country_code, coverage,
  CAST(rank() OVER (PARTITION BY year, disease_name, vax_name ORDER BY coverage DESC) AS INTEGER)
    AS coverage_rank,
  count(*) OVER (PARTITION BY year, disease_name, vax_name) AS n_ranked
FROM s WHERE coverage IS NOT NULL""")

TOP_CASE_COUNTRIES_SQL = with_series("""
SELECT year, disease_name, pos, country_code, country_name, cases FROM (
  SELECT year, disease_name, country_code, min(country_name) AS country_name,
         max(cases) AS cases,
         CAST(row_number() OVER (PARTITION BY year, disease_name
                                 ORDER BY max(cases) DESC, country_code) AS INTEGER) AS pos
  FROM s WHERE cases IS NOT NULL GROUP BY year, disease_name, country_code)
WHERE pos <= 10""")

FIRST_YEAR_REACHING_TARGET_SQL = with_series("""
SELECT country_code, disease_name, vax_name,
  min(CASE WHEN coverage >= 90 THEN year END) AS first_year,
  count(CASE WHEN coverage >= 90 THEN 1 END) AS years_at_target,
  count(coverage) AS years_reported
FROM s GROUP BY country_code, disease_name, vax_name""")

ZERO_CASE_STREAKS_SQL = with_series("""
, runs AS (
  SELECT country_code, disease_name, vax_name, min(year) AS streak_start, max(year) AS streak_end
  FROM (SELECT *, year - row_number() OVER (PARTITION BY country_code, disease_name, vax_name
                                            ORDER BY year) AS island
        FROM s WHERE cases = 0)
  GROUP BY country_code, disease_name, vax_name, island)
SELECT country_code, disease_name, vax_name, streak_start, streak_end,
       streak_end - streak_start + 1 AS streak_len
FROM (SELECT *, row_number() OVER (PARTITION BY country_code, disease_name, vax_name
        ORDER BY streak_end - streak_start DESC, streak_start) AS rn FROM runs)
WHERE rn = 1""")

COVERAGE_TREND_SLOPE_SQL = with_series("""
SELECT country_code, disease_name, vax_name, count(*) AS n_years,
       regr_slope(coverage, year) AS slope,
       regr_intercept(coverage, year) + 2000 * regr_slope(coverage, year) AS intercept_2000
FROM s WHERE coverage IS NOT NULL
GROUP BY country_code, disease_name, vax_name HAVING count(*) >= 3""")

COVERAGE_CASES_REGRESSION_SQL = with_series("""
SELECT disease_name, vax_name, count(*) AS n, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept, coalesce(regr_r2(y, x), 0) AS r2
FROM (SELECT disease_name, vax_name, coverage AS x, ln(cases + 1) AS y FROM s
      WHERE cases IS NOT NULL AND coverage IS NOT NULL AND cases >= 0)
GROUP BY disease_name, vax_name HAVING count(*) >= 3 AND var_pop(x) > 0""")

SERIES_COMPLETENESS_SQL = with_series("""
SELECT country_code, disease_name, vax_name, min(year) AS first_year, max(year) AS last_year,
  count(*) AS n_years, max(year) - min(year) + 1 - count(*) AS n_missing,
  CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM (SELECT *, year - lag(year) OVER (PARTITION BY country_code, disease_name, vax_name
                                       ORDER BY year) - 1 AS gap FROM s)
GROUP BY country_code, disease_name, vax_name""")

REGIONAL_ROLLUP_SQL = with_series("""
, r AS (SELECT s.*, c.region, c.sub_region FROM s LEFT JOIN countries c ON c.alpha_3 = s.country_code)
SELECT CASE grouping(region, sub_region) WHEN 3 THEN 'world' WHEN 1 THEN 'region'
            ELSE 'sub_region' END AS level,
       region, sub_region, year, disease_name, vax_name,
       sum(cases) AS total_cases, avg(coverage) AS mean_coverage,
       count(DISTINCT country_code) AS n_countries
FROM r
GROUP BY GROUPING SETS ((year, disease_name, vax_name), (year, disease_name, vax_name, region),
                        (year, disease_name, vax_name, region, sub_region))""")

COVERAGE_GAP_FILL_SQL = with_series("""
, k AS (SELECT country_code, disease_name, vax_name, year AS y0, coverage AS c0,
          lead(year) OVER w AS y1, lead(coverage) OVER w AS c1
        FROM s WHERE coverage IS NOT NULL
        WINDOW w AS (PARTITION BY country_code, disease_name, vax_name ORDER BY year))
SELECT country_code, disease_name, vax_name, y AS year,
  CASE WHEN y = y0 THEN c0 ELSE c0 + (c1 - c0) * (y - y0) / (y1 - y0) END AS coverage,
  y <> y0 AS filled
FROM k, LATERAL (SELECT unnest(range(y0, coalesce(y1, y0 + 1))) AS y)""")

APPROX_COVERAGE_QUANTILES_SQL = with_series("""
, r AS (SELECT year, disease_name, vax_name, coverage,
          row_number() OVER (PARTITION BY year, disease_name, vax_name ORDER BY coverage) AS rk,
          count(*) OVER (PARTITION BY year, disease_name, vax_name) AS n
        FROM s WHERE coverage IS NOT NULL)
SELECT year, disease_name, vax_name, n,
  max(CASE WHEN rk = greatest(ceil(0.25 * n), 1) THEN coverage END) AS p25,
  max(CASE WHEN rk = greatest(ceil(0.5 * n), 1) THEN coverage END) AS p50,
  max(CASE WHEN rk = greatest(ceil(0.75 * n), 1) THEN coverage END) AS p75,
  max(CASE WHEN rk = greatest(ceil(0.9 * n), 1) THEN coverage END) AS p90
FROM r GROUP BY year, disease_name, vax_name, n""")
