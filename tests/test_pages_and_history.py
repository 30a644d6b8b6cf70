"""Dashboard pages, the history of feed records and bronze folders read by name."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from immunolake.operators.history import feed_record_history
from immunolake.schemas import BRONZE_SCHEMA
from immunolake.sources.bronze import write_bronze
from immunolake.sources.catalog import register_partitioned_folder

DAY = lambda d: datetime(2026, 10, d)


def test_history_follows_values_through_the_snapshots(spark):
    bronze = spark.createDataFrame(
        [("A", 1, 5.0, DAY(1)), ("A", 1, 4.0, DAY(1)), ("A", 2, float("nan"), DAY(1)), ("B", 9, 1.0, DAY(2))],
        "indicator_code string, Id long, NumericValue double, ingestion_timestamp timestamp_ntz")
    body = lambda *records: json.dumps({"value": [{"Id": i, "NumericValue": v} for i, v in records]})
    bodies = spark.createDataFrame(
        [(12, "A", DAY(5), 200, body(("1", "5"), (2, None), (2.5, 1))), (11, "A", DAY(6), 200, '{"value": []}'),
         (13, "A", DAY(7), 500, body((1, 0))), (14, "A", DAY(8), 200, body((1, 5), (2, "x"), (2, 7)))],
        "fetch_id long, indicator_code string, fetched_at timestamp_ntz, http_status int, body string")
    found = {tuple(r) for r in feed_record_history(bronze, bodies).collect()}
    assert found == {("A", 1, None, 5.0, DAY(1), DAY(6)), ("A", 1, 14, 5.0, DAY(8), None),
                     ("A", 2, None, None, DAY(1), DAY(6)), ("A", 2, 14, 7.0, DAY(8), None),
                     ("B", 9, None, 1.0, DAY(2), None)}


def test_a_bronze_folder_is_read_by_name_with_exact_codes(spark, tmp_path):
    codes = ["007", "7", "ab", "AB", "", " a b ", "x/y=z%20", "Größe"]
    blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in BRONZE_SCHEMA.fields[1:-1]]
    rows = lambda codes, n: spark.createDataFrame([(n, c) for c in codes], "Id long, indicator_code string").select(
        "Id", *blank, "indicator_code")
    read = lambda: Counter(tuple(r) for r in register_partitioned_folder(
        spark, "bronze_by_name", str(tmp_path / "b"), BRONZE_SCHEMA, "indicator_code")
        .select("Id", "indicator_code").collect())
    write_bronze(rows(codes + ["7"], 1), str(tmp_path / "b"))
    assert read() == Counter((1, c) for c in codes + ["7"])
    write_bronze(rows(["7", "new"], 2), str(tmp_path / "b"))
    assert read() == Counter([(1, c) for c in codes if c != "7"] + [(2, "7"), (2, "new")])


@pytest.fixture
def without_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _facts_and_requests(spark):
    fact = spark.createDataFrame(
        [("AAA", "Aland", y, "flu", "f1", 50.0 + y % 9, 1.0) for y in range(2000, 2010)],
        "country_code string, country_name string, year long, disease_name string, vax_name string, vax_coverage double, reported_cases double")
    log = spark.createDataFrame([(i, "flu", "Aland", "None", 2005) for i in range(5)],
                                "request_id long, disease_name string, primary_country string, comparison_country string, map_year int")
    return fact, log


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString() + df._jdf.queryExecution().executedPlan().toString()
