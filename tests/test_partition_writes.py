"""Partition writes in a session that replaces whole tables by default."""

from __future__ import annotations

import pytest

from immunolake.schemas import BRONZE_SCHEMA
from immunolake.sources.catalog import overwrite_partitions, register_external_table, replace_table


@pytest.fixture
def plain_session(spark):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    yield spark
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_only_the_partitions_with_new_rows_are_replaced(plain_session, tmp_path):
    spark = plain_session
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "n int, code string")
    replace_table(spark, rows, "kept_partitions", str(tmp_path / "t"), partition_by=["code"])
    after = overwrite_partitions(spark.createDataFrame([("a", 9), ("c", 4)], "code string, n int"), "kept_partitions")
    assert sorted(map(tuple, after.select("n", "code").collect())) == [(2, "b"), (3, None), (4, "c"), (9, "a")]


def test_a_partitioned_folder_is_registered_with_all_rows(plain_session, tmp_path, small_tables_dir):
    spark = plain_session
    bronze = spark.read.schema(BRONZE_SCHEMA).parquet(f"{small_tables_dir}/raw_observations.parquet")
    bronze.write.partitionBy("indicator_code").parquet(str(tmp_path / "bronze"))
    table = register_external_table(spark, "partitioned_bronze", str(tmp_path / "bronze"), BRONZE_SCHEMA,
                                    partition_by=["indicator_code"])
    assert table.count() == bronze.count()
