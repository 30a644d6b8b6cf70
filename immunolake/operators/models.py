"""Models over the yearly series: trajectory clustering and a cases forecast.

Both run as grouped DataFrame operations, one model per (disease group,
vaccine), and every group is fitted in the same jobs. The forecast collects nothing per
group; clustering brings together one trajectory per country.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immunolake.operators.series import SERIES_KEY
from immunolake.session import materialize

GROUP = ["disease_name", "vax_name"]

# Clusters per group, and iterations at most.
DEFAULT_K = 4
MAX_ITERATIONS = 100


def coverage_trajectories(series: DataFrame) -> DataFrame:
    """Each country's coverage on every year that its group reports, centred on its
    own mean so that trajectories compare by shape, not level.

    Years that a country lacks are interpolated between its neighbouring reported
    years; before the first and after the last one the nearest value carries on.
    Only reported years count, so a stray far year adds one point, not a range.
    Columns: disease_name, vax_name, country_code, year, x.
    """
    known = series.where(F.col("coverage").isNotNull()).select(*SERIES_KEY, "year", "coverage")
    grid = known.select(*SERIES_KEY).distinct().join(known.select(*GROUP, "year").distinct(), GROUP)
    point = F.when(F.col("coverage").isNotNull(), F.struct("year", "coverage"))
    by_year = Window.partitionBy(*SERIES_KEY).orderBy("year")
    full = grid.join(known, [*SERIES_KEY, "year"], "left").select(
        *SERIES_KEY, "year",
        F.last(point, True).over(by_year.rowsBetween(Window.unboundedPreceding, 0)).alias("_a"),
        F.first(point, True).over(by_year.rowsBetween(0, Window.unboundedFollowing)).alias("_b"))
    part = F.try_divide(F.col("year") - F.col("_a.year"), F.col("_b.year") - F.col("_a.year"))
    between = F.col("_a.coverage") + (F.col("_b.coverage") - F.col("_a.coverage")) * part
    value = F.coalesce(between, "_a.coverage", "_b.coverage")
    mean = F.avg("_v").over(Window.partitionBy(*SERIES_KEY))
    return full.withColumn("_v", value).select(
        "disease_name", "vax_name", "country_code", "year", (F.col("_v") - mean).alias("x"))


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per trajectory the nearest centre, the first of equally near ones, and the squared distance to it."""
    dist2 = np.stack([((x - c) ** 2).sum(axis=1) for c in centres], axis=1)
    cluster = np.where(np.isnan(dist2), np.inf, dist2).argmin(axis=1)
    return cluster, dist2[np.arange(len(x)), cluster]


def _cluster_group(countries: pd.DataFrame, k: int, max_iterations: int) -> pd.DataFrame:
    """k-means over the countries of one disease group and vaccine."""
    countries = countries.sort_values(["start_order", "country_code"], ignore_index=True)
    x = np.stack(countries["xs"].to_numpy())
    cluster, dist2 = _nearest(x, x[:k])
    iterations, settled = 1, False
    while iterations < max_iterations and not settled:
        held = np.unique(cluster)  # a cluster without members has no centre any more
        nearest, dist2 = _nearest(x, np.stack([x[cluster == c].mean(axis=0) for c in held]))
        settled = bool((held[nearest] == cluster).all())
        cluster, iterations = held[nearest], iterations + 1
    return countries[[*GROUP, "country_code"]].assign(cluster=cluster, distance=np.sqrt(dist2), iterations=iterations, settled=settled)


def country_clustering(series: DataFrame, k: int = DEFAULT_K,
                       max_iterations: int = MAX_ITERATIONS) -> DataFrame:
    """k-means over coverage trajectories, per disease group and vaccine.

    Starting centres are k countries per group chosen by a hash of their
    code (repeatable). Each iteration assigns countries to the nearest centre
    and moves centres to the mean of their members; a group stops when none of its
    countries changes cluster or after ``max_iterations``. Groups are independent and hold
    one trajectory per country, so each is brought together once and iterates in its
    task; nothing is shuffled or stored between iterations.

    Columns: disease_name, vax_name, country_code, cluster, distance,
    cluster_size, iterations (of the group that took most), settled (whether the last one
    moved no country in any group).
    """
    trajectories = coverage_trajectories(series).groupBy(*GROUP, "country_code").agg(
        F.sort_array(F.collect_list(F.struct("year", "x")))["x"].alias("xs")).withColumn("start_order", F.xxhash64("country_code"))
    clustered = materialize(trajectories.groupBy(*GROUP).applyInPandas(
        lambda countries: _cluster_group(countries, k, max_iterations),
        "disease_name string, vax_name string, country_code string, cluster int, distance double, iterations int, settled boolean"))
    whole = clustered.agg(F.max("iterations").alias("iterations"), F.min("settled").alias("settled"))
    size = F.count(F.lit(1)).over(Window.partitionBy(*GROUP, "cluster"))
    return clustered.drop("iterations", "settled").withColumn("cluster_size", size).crossJoin(F.broadcast(whole)).select(
        *GROUP, "country_code", "cluster", "distance", "cluster_size", "iterations", "settled")


def forecast_training_pairs(series: DataFrame) -> DataFrame:
    """Consecutive-year pairs of a series: y = ln(1 + cases in year t),
    x1 = ln(1 + cases in t-1), x2 = coverage in t-1."""
    w = Window.partitionBy(*SERIES_KEY).orderBy("year")
    s = series.select(*SERIES_KEY, "year", "cases", "coverage",
                      F.lag("year").over(w).alias("_py"), F.lag("cases").over(w).alias("_pc"),
                      F.lag("coverage").over(w).alias("_pv"))
    return s.where((F.col("year") - F.col("_py") == 1) & F.col("cases").isNotNull()
                   & (F.col("cases") >= 0) & F.col("_pc").isNotNull() & (F.col("_pc") >= 0)
                   & F.col("_pv").isNotNull()).select(
        *SERIES_KEY, "year", F.log1p("cases").alias("y"), F.log1p("_pc").alias("x1"),
        F.col("_pv").alias("x2"))


def fit_forecast_model(pairs: DataFrame, min_pairs: int = 5) -> DataFrame:
    """Per group, OLS of y on (1, x1, x2) from the normal equations.

    The 3x3 system is solved in closed form (Cramer's rule on the centred
    moments), so the fit is one aggregate per group. Columns: disease_name,
    vax_name, n_train, b0, b1, b2.
    """
    g = pairs.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_train"),
        F.avg("x1").alias("m1"), F.avg("x2").alias("m2"), F.avg("y").alias("my"),
        F.covar_pop("x1", "x1").alias("s11"), F.covar_pop("x2", "x2").alias("s22"),
        F.covar_pop("x1", "x2").alias("s12"), F.covar_pop("x1", "y").alias("s1y"),
        F.covar_pop("x2", "y").alias("s2y"))
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    b1 = F.try_divide(F.col("s1y") * F.col("s22") - F.col("s2y") * F.col("s12"), det)
    b2 = F.try_divide(F.col("s2y") * F.col("s11") - F.col("s1y") * F.col("s12"), det)
    fitted = g.where(F.col("n_train") >= min_pairs).select(
        *GROUP, "n_train", "m1", "m2", "my", b1.alias("b1"), b2.alias("b2"))
    return fitted.where(F.col("b1").isNotNull() & F.col("b2").isNotNull()).select(
        *GROUP, "n_train",
        (F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")).alias("b0"),
        "b1", "b2")


def cases_forecast(series: DataFrame) -> DataFrame:
    """Next year's reported cases per country series, from its latest year's
    cases and coverage through the group's fitted model. Where a group has too few
    pairs of years to fit one, the forecast is the latest year's cases and n_train 0.

    Columns: country_code, disease_name, vax_name, last_year, forecast_year,
    last_cases, last_coverage, forecast_cases, n_train.
    """
    model = fit_forecast_model(forecast_training_pairs(series))
    last = series.where(F.col("cases").isNotNull() & (F.col("cases") >= 0)
                        & F.col("coverage").isNotNull()).groupBy(*SERIES_KEY).agg(
        F.max_by(F.struct("year", "cases", "coverage"), "year").alias("_l"))
    j = last.join(model, GROUP, "left")
    pred = (F.col("b0") + F.col("b1") * F.log1p(F.col("_l.cases"))
            + F.col("b2") * F.col("_l.coverage"))
    return j.select(
        *SERIES_KEY, F.col("_l.year").alias("last_year"),
        (F.col("_l.year") + 1).alias("forecast_year"),
        F.col("_l.cases").alias("last_cases"), F.col("_l.coverage").alias("last_coverage"),
        F.when(pred.isNull(), F.col("_l.cases")).otherwise(F.greatest(F.expm1(pred), F.lit(0.0))).alias("forecast_cases"),
        F.coalesce("n_train", F.lit(0)).alias("n_train"))
