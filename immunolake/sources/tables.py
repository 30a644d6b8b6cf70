"""Readers for the project's Parquet tables.

Each table is one Parquet file or folder named ``<name>.parquet`` under a
tables folder. Readers declare the schema, so the scan reads only the columns
a plan needs and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from immunolake.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one project table under its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


@dataclass
class HealthTables:
    """Lazy handles on the project's tables in one folder."""

    spark: SparkSession
    tables_dir: str

    def _t(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def raw_observations(self) -> DataFrame:
        return self._t("raw_observations")

    @property
    def indicators(self) -> DataFrame:
        return self._t("indicators")

    @property
    def countries(self) -> DataFrame:
        return self._t("countries")

    @property
    def pairings(self) -> DataFrame:
        return self._t("pairings")

    @property
    def vaccine_doses(self) -> DataFrame:
        return self._t("vaccine_doses")

    @property
    def feed_bodies(self) -> DataFrame:
        return self._t("feed_bodies")

    @property
    def fetch_runs(self) -> DataFrame:
        return self._t("fetch_runs")

    @property
    def view_requests(self) -> DataFrame:
        return self._t("view_requests")


def load_tables(spark: SparkSession, tables_dir: str) -> HealthTables:
    return HealthTables(spark, tables_dir)
