"""Dimension lists kept as comma-separated files.

Both lists are read with every column as text under a declared schema:
zero-padded codes stay text ('004'), the alpha-2 code 'NA' stays the text
'NA', quoted fields keep their commas and doubled quotes, and names are not
trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from immunolake.schemas import COUNTRY_COLUMNS, COUNTRY_CSV_HEADER, INDICATOR_SCHEMA

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
}


def _text_schema(names: list[str]) -> StructType:
    return StructType([StructField(n, StringType()) for n in names])


def read_countries_csv(spark: SparkSession, path: str) -> DataFrame:
    """The country list with hyphenated headers, as snake_case text columns.

    Quoted empty fields and missing fields both read as NULL.
    """
    df = spark.read.options(**_CSV_OPTIONS).schema(_text_schema(COUNTRY_CSV_HEADER)).csv(path)
    return df.select(*[
        F.when(F.col(f"`{src}`") == "", F.lit(None)).otherwise(F.col(f"`{src}`")).alias(dst)
        for src, dst in zip(COUNTRY_CSV_HEADER, COUNTRY_COLUMNS)])


def read_indicators_csv(spark: SparkSession, path: str) -> DataFrame:
    """The indicator list as text; names keep leading and trailing spaces."""
    return spark.read.options(**_CSV_OPTIONS).schema(INDICATOR_SCHEMA).csv(path)


def write_dimension_csv(df: DataFrame, path: str, header: list[str] | None = None) -> None:
    """Write a dimension as comma-separated UTF-8 text with a header line.

    Fields holding a comma or quote are quoted (quotes doubled), empty text
    is written as "" and NULL as nothing.
    """
    out = df.toDF(*header) if header else df
    (out.write.mode("overwrite").option("header", "true").option("quote", '"')
     .option("escape", '"').option("encoding", "UTF-8").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", "").csv(path))
