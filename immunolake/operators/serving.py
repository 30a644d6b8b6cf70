"""Dashboard questions over the gold fact.

Each question is a function of the fact DataFrame and returns a DataFrame for
all parameter values at once; only final answers ever reach the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immunolake.functions.labels import peak_label, percent_label
from immunolake.functions.numeric import nan_to_null
from immunolake.operators.fact import with_fact
from immunolake.schemas import SERVING_COLUMNS

# The country the dashboard opens on when the fact holds it.
PREFERRED_COUNTRY = "Afghanistan"


def serving_extract(fact: DataFrame) -> DataFrame:
    """The fact's seven columns in serving order, sorted by year."""
    return fact.select(*SERVING_COLUMNS).orderBy("year")


class ServingCache:
    """The serving extract of a published fact, read once and shared by every
    dashboard question of the session.

    After the table is rebuilt, ``release`` frees the cached copy; the next use of
    ``frame`` reads the new fact.
    """

    _held: dict[tuple[str, str], ServingCache] = {}

    def __init__(self, spark: SparkSession, table_name: str):
        self.spark = spark
        self.table_name = table_name
        self._frame: DataFrame | None = None

    @classmethod
    def of(cls, spark: SparkSession, table_name: str) -> ServingCache:
        """The one cache that this application holds for a table."""
        return cls._held.setdefault((spark.sparkContext.applicationId, table_name), cls(spark, table_name))

    @property
    def frame(self) -> DataFrame:
        if self._frame is None:
            self._frame = serving_extract(self.spark.table(self.table_name)).persist(
                StorageLevel.MEMORY_AND_DISK)
        return self._frame

    def release(self) -> None:
        if self._frame is not None:
            self._frame.unpersist()
            self._frame = None
        self.spark.catalog.refreshTable(self.table_name)


def year_bounds(fact: DataFrame) -> DataFrame:
    """Smallest and largest fact year; the largest is the default map year."""
    return fact.agg(F.min("year").alias("min_year"), F.max("year").alias("max_year"))


def _sorted_values(fact: DataFrame, column: str) -> DataFrame:
    """Distinct values with their 1-based position in code-point order.

    The values are a dimension's names (disease groups, countries), so the
    ranking window over the distinct values is small.
    """
    values = fact.select(column).distinct()
    return values.select(
        column, F.row_number().over(Window.orderBy(column)).cast("int").alias("pos"))


def disease_list(fact: DataFrame) -> DataFrame:
    return _sorted_values(fact, "disease_name")


def country_list(fact: DataFrame) -> DataFrame:
    return _sorted_values(fact, "country_name")


def default_country(fact: DataFrame, preferred: str = PREFERRED_COUNTRY) -> DataFrame:
    """The preferred name when the fact holds it, else the smallest name."""
    name = F.col("country_name")
    return fact.agg(
        F.coalesce(F.max(F.when(name == preferred, name)), F.min(name)).alias("country_name"))


def vaccine_for_disease(fact: DataFrame) -> DataFrame:
    """Vaccine name on each disease group's earliest fact row (smallest name on ties)."""
    return fact.groupBy("disease_name").agg(
        F.min(F.struct("year", "vax_name"))["vax_name"].alias("vax_name"))


def country_summaries(fact: DataFrame) -> DataFrame:
    """Peak cases and mean coverage, with labels, per country and disease group.

    NaN and NULL are skipped by both; the peak is truncated toward zero.
    """
    agg = fact.groupBy("country_name", "disease_name").agg(
        F.max(nan_to_null("reported_cases")).alias("_peak"),
        F.avg(nan_to_null("vax_coverage")).alias("avg_coverage"))
    peak = F.col("_peak").cast("bigint")
    return agg.select(
        "country_name", "disease_name",
        peak.alias("peak_cases"),
        peak_label(peak).alias("peak_label"),
        "avg_coverage",
        percent_label(F.col("avg_coverage")).alias("avg_label"))


# Reference SQL for the dashboard questions, each over the fact's definition.
YEAR_BOUNDS_SQL = with_fact("SELECT min(year) AS min_year, max(year) AS max_year FROM fact")

DISEASE_LIST_SQL = with_fact("""
SELECT disease_name, CAST(row_number() OVER (ORDER BY disease_name) AS INTEGER) AS pos
FROM (SELECT DISTINCT disease_name FROM fact)""")

COUNTRY_LIST_SQL = with_fact("""
SELECT country_name, CAST(row_number() OVER (ORDER BY country_name) AS INTEGER) AS pos
FROM (SELECT DISTINCT country_name FROM fact)""")

DEFAULT_COUNTRY_SQL = with_fact("""
SELECT coalesce(max(CASE WHEN country_name = 'Afghanistan' THEN country_name END),
                min(country_name)) AS country_name
FROM fact""")

VACCINE_FOR_DISEASE_SQL = with_fact("""
SELECT disease_name, min(vax_name) AS vax_name
FROM fact f
WHERE year = (SELECT min(year) FROM fact g WHERE g.disease_name = f.disease_name)
GROUP BY disease_name""")

SERVING_EXTRACT_SQL = with_fact("""
SELECT country_code, country_name, year, disease_name, reported_cases, vax_name, vax_coverage
FROM fact ORDER BY year""")
