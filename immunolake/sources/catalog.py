"""Catalog sinks: external tables, views and fully replaced tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def warehouse_path(spark: SparkSession) -> str:
    """The folder that keeps the session's published tables."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/published"


def ensure_database(spark: SparkSession, qualified_name: str) -> None:
    if "." in qualified_name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{qualified_name.split('.')[0]}`")


def register_external_table(spark: SparkSession, name: str, location: str,
                            schema: StructType, partition_by: list[str] | None = None) -> DataFrame:
    """Point a table name at Parquet files without copying them.

    The table is dropped and re-created on every call, as the files may have
    been replaced; partitions of a partitioned layout are then discovered.
    """
    ensure_database(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    if partition_by:
        # The catalog's own call cannot name partition columns.
        parts = ", ".join(f"`{c}`" for c in partition_by)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        place = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {_quote(name)} ({columns}) USING parquet PARTITIONED BY ({parts}) "
                  f"LOCATION '{place}'")
        spark.catalog.recoverPartitions(name)
    else:
        spark.catalog.createTable(name, path=location, source="parquet", schema=schema)
    return spark.table(name)


def register_partitioned_folder(spark: SparkSession, name: str, location: str,
                                schema: StructType, key: str) -> DataFrame:
    """Name a folder that keeps one subfolder per value of the text column ``key``.

    Nothing is copied; registering again picks up added, replaced and removed
    subfolders. Partitioned folders store empty text as the null partition. As the
    key is never null, the name is a view over the files that gives it back as ''."""
    register_external_table(spark, f"{name}_files", location, schema, partition_by=[key])
    columns = ", ".join(f"coalesce(`{c}`, '') AS `{c}`" if c == key else f"`{c}`" for c in schema.fieldNames())
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS SELECT {columns} FROM {_quote(name + '_files')}")
    return spark.table(name)


def overwrite_partitions(df: DataFrame, name: str) -> DataFrame:
    """Replace only the table partitions that ``df`` has rows for.

    The files are written to the table's own folder, where the writer's option
    holds; an insert into the table would follow the session's overwrite mode,
    which by default replaces every partition."""
    spark = df.sparkSession
    partitions = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").where("col_name = 'Location'")
    (df.select(*spark.table(name).columns).write.mode("overwrite").format("parquet")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).save(about.first().data_type))
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def path_missing(error: Exception) -> bool:
    """Whether a read failed only because nothing was written there yet."""
    return isinstance(error, AnalysisException) and error.getCondition() == "PATH_NOT_FOUND"


def publish_view(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Publish a lazy relation under a stable name (a view, not a copy)."""
    df.createOrReplaceTempView(name)
    return spark.table(name)


def table_note(spark: SparkSession, name: str, key: str) -> str | None:
    """A property of a table; None if the table or the property is missing."""
    if not spark.catalog.tableExists(name):
        return None
    found = spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}").where("key = '%s'" % key).first()
    return found and found.value


def replace_table(spark: SparkSession, df: DataFrame, name: str, location: str,
                  partition_by: list[str] | None = None, notes: dict[str, str] | None = None) -> DataFrame:
    """Rebuild a table in full at ``location`` and return a fresh reader.

    ``saveAsTable`` with mode ``overwrite`` replaces the data, never appends,
    so rerunning on unchanged input leaves the same table. ``notes`` become properties
    of the table once its data is complete.
    """
    ensure_database(spark, name)
    writer = df.write.mode("overwrite").format("parquet").option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    if notes:
        pairs = ", ".join(f"'{k}' = '{v}'" for k, v in notes.items())
        spark.sql(f"ALTER TABLE {_quote(name)} SET TBLPROPERTIES ({pairs})")
    spark.catalog.refreshTable(name)
    return spark.table(name)
