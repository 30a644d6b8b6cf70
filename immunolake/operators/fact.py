"""The gold fact: reported cases beside the coverage of the matching vaccine.

Semantics, per country and year:

* Case rows are observations of a ``Disease`` indicator whose place equals a
  country's alpha-3 code exactly; coverage rows are observations of a
  ``Vaccine`` indicator at any place.
* A case row and a coverage row pair when the pairing rules hold their
  ``(disease_code, vax_code)`` and country and year are equal and not NULL.
* The fact has one row per distinct (country, name, year, disease group,
  vaccine name, coverage value); NULL and NaN coverage each form a group.
  ``reported_cases`` sums case values over every pair, so a case row counts
  once per coverage row it meets, NULLs are skipped and an all-NULL group
  gives NULL.

Plan: the pairing is a many-to-many join that fans out wherever a country and
year carry several breakdown rows on both sides, and one place may hold a
large share of all rows. Both sides are therefore reduced *before* the join:
case values are summed per (country, year, disease) cell and coverage rows are
counted per distinct (country, year, vaccine, value). The join then meets one
row per cell on each side, and the sum over pairs is ``sum(cell_sum * n)``,
which is the same total. Partial aggregation runs map-side, so a hot place
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunolake.plans.sizing import broadcast_if_small
from immunolake.schemas import FACT_COLUMNS


def disease_indicators(indicators: DataFrame) -> DataFrame:
    return indicators.where(F.col("category") == "Disease").select(
        F.col("indicator_code").alias("disease_code"),
        F.col("indicator_name").alias("disease_indicator_name"),
    )


def vaccine_indicators(indicators: DataFrame) -> DataFrame:
    return indicators.where(F.col("category") == "Vaccine").select(
        F.col("indicator_code").alias("vax_code"),
        F.col("indicator_name").alias("vax_name"),
    )


def country_names(countries: DataFrame) -> DataFrame:
    """alpha-3 code and name. The country list is a fixed dimension of about
    250 rows; it is broadcast after its estimated size is checked."""
    return broadcast_if_small(
        countries.select(F.col("alpha_3").alias("_alpha_3"), F.col("name").alias("country_name")))


def case_rows(observations: DataFrame, indicators: DataFrame, countries: DataFrame) -> DataFrame:
    """Disease observations at a known country: one row per observation.

    Columns: country_code, country_name, year, disease_code, reported_cases.
    """
    diseases = disease_indicators(indicators).select("disease_code")
    names = country_names(countries)
    return (
        observations.join(diseases, observations.indicator_code == diseases.disease_code)
        .join(names, F.col("country_code") == names._alpha_3)
        .select("country_code", "country_name", "year", "disease_code",
                F.col("value").alias("reported_cases"))
    )


def coverage_rows(observations: DataFrame, indicators: DataFrame, *states: str) -> DataFrame:
    """Vaccine observations at any place: one row per observation.

    Columns: country_code, year, vax_code, vax_name, vax_coverage.
    """
    vaccines = vaccine_indicators(indicators)
    return observations.join(vaccines, observations.indicator_code == vaccines.vax_code).select(
        *states, "country_code", "year", "vax_code", "vax_name", F.col("value").alias("vax_coverage"))


def pairing_rules(pairings: DataFrame, indicators: DataFrame) -> DataFrame:
    """Pairing rules with the disease group name resolved.

    ``disease_name`` is the rule's group label, else the disease indicator's
    own name. Columns: disease_code, vax_code, disease_name.
    """
    diseases = disease_indicators(indicators)
    return pairings.join(diseases, "disease_code").select(
        "disease_code", "vax_code",
        F.coalesce("group_label", "disease_indicator_name").alias("disease_name"))


def case_cells(observations: DataFrame, indicators: DataFrame, countries: DataFrame,
               pairings: DataFrame, *states: str) -> DataFrame:
    """Case values summed per country, year and disease, labelled with each
    paired vaccine and the disease group.

    Only rows with a year can pair, so NULL years are dropped first. Columns ``states``
    tell apart states of the observations, each of which has cells of its own.
    Columns: country_code, country_name, year, vax_code, disease_name, cases_sum.
    """
    diseases = disease_indicators(indicators)
    names = country_names(countries)
    obs = observations.where(F.col("year").isNotNull())
    cases = obs.join(diseases, obs.indicator_code == diseases.disease_code).join(
        names, F.col("country_code") == names._alpha_3)
    per_disease = cases.groupBy(
        *states, "country_code", "country_name", "year", "disease_code", "disease_indicator_name"
    ).agg(F.sum("value").alias("cases_sum"))
    # The disease's own name rides along from its lookup, so the rules need no
    # second indicator join. Diseases sharing a group stay separate rows here;
    # the fact's final aggregate sums them, so no shuffle is spent on it.
    return per_disease.join(pairings.select("disease_code", "vax_code", "group_label"),
                            "disease_code").select(
        *states, "country_code", "country_name", "year", "vax_code",
        F.coalesce("group_label", "disease_indicator_name").alias("disease_name"), "cases_sum")


def coverage_cells(observations: DataFrame, indicators: DataFrame, *states: str) -> DataFrame:
    """Coverage rows counted per country, year, vaccine and coverage value.

    Columns: country_code, year, vax_code, vax_name, vax_coverage, n_rows.
    """
    obs = observations.where(F.col("country_code").isNotNull() & F.col("year").isNotNull())
    return coverage_rows(obs, indicators, *states).groupBy(
        *states, "country_code", "year", "vax_code", "vax_name", "vax_coverage"
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def coverage_vs_cases(observations: DataFrame, indicators: DataFrame, countries: DataFrame,
                      pairings: DataFrame, *states: str) -> DataFrame:
    """Build the fact from silver observations and the three dimensions, for each of ``states``."""
    return fact_from_cells(case_cells(observations, indicators, countries, pairings, *states),
                           coverage_cells(observations, indicators, *states), *states)


def fact_from_cells(cases: DataFrame, cover: DataFrame, *states: str) -> DataFrame:
    """The fact from pre-aggregated case and coverage cells (see module doc)."""
    pairs = cases.join(cover, [*states, "country_code", "year", "vax_code"])
    return pairs.groupBy(
        *states, "country_code", "country_name", "year", "disease_name", "vax_name", "vax_coverage"
    ).agg(F.sum(F.col("cases_sum") * F.col("n_rows")).alias("reported_cases")).select(*states, *FACT_COLUMNS)


# The fact written pair by pair, over the bronze table; used to check the
# pre-aggregated plan.
COVERAGE_VS_CASES_SQL = """
WITH obs AS (
  SELECT IndicatorCode AS code, SpatialDim AS country_code, TimeDim AS year,
         NumericValue AS value
  FROM raw_observations),
cases AS (
  SELECT o.country_code, c.name AS country_name, o.year, o.code AS disease_code,
         i.indicator_name AS disease_indicator_name, o.value
  FROM obs o
  JOIN indicators i ON o.code = i.indicator_code AND i.category = 'Disease'
  JOIN countries c ON o.country_code = c.alpha_3),
cover AS (
  SELECT o.country_code, o.year, o.code AS vax_code, i.indicator_name AS vax_name,
         o.value AS vax_coverage
  FROM obs o
  JOIN indicators i ON o.code = i.indicator_code AND i.category = 'Vaccine'),
pairs AS (
  SELECT ca.country_code, ca.country_name, ca.year,
         coalesce(p.group_label, ca.disease_indicator_name) AS disease_name,
         cv.vax_name, cv.vax_coverage, ca.value
  FROM cases ca
  JOIN pairings p ON p.disease_code = ca.disease_code
  JOIN cover cv ON cv.vax_code = p.vax_code AND cv.country_code = ca.country_code
               AND cv.year = ca.year)
SELECT country_code, country_name, year, disease_name, vax_name, vax_coverage,
       sum(value) AS reported_cases
FROM pairs
GROUP BY country_code, country_name, year, disease_name, vax_name, vax_coverage
"""


def with_fact(sql: str) -> str:
    """Prefix a query over ``fact`` with the fact's definition as a CTE."""
    return f"WITH fact AS ({COVERAGE_VS_CASES_SQL})\n{sql}"
