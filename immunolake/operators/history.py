"""History of feed records across the loads that replaced one another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immunolake.functions.numeric import is_decimal_text, nan_to_null, text_to_double, trimmed
from immunolake.operators.feeds import VALID_VERDICTS
from immunolake.sources.landed import body_records, checked_bodies


def _whole_number(text: Column) -> Column:
    """Numeric text as bigint; NULL when it is not a number or has a fraction."""
    number = F.when(is_decimal_text(text), trimmed(text).try_cast("decimal(38,10)"))
    return F.when(number == F.floor(number), number.try_cast("bigint"))


def record_snapshots(bronze: DataFrame, bodies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The snapshots of every indicator, and what each of them holds.

    The first frame numbers an indicator's snapshots: its bronze rows (0), then its
    valid responses by fetch time. The second has one row per snapshot and record
    Id with the largest known value.
    """
    good = checked_bodies(bodies).where(F.col("verdict").isin(VALID_VERDICTS))
    in_order = Window.partitionBy("indicator_code").orderBy("at", "fetch_id")
    loaded = bronze.groupBy("indicator_code").agg(F.max("ingestion_timestamp").alias("at")).select(
        "indicator_code", F.lit(None).cast("bigint").alias("fetch_id"), "at", F.lit(0).alias("seq"))
    fetched = good.select("indicator_code", "fetch_id", F.col("fetched_at").alias("at")).withColumn(
        "seq", F.row_number().over(in_order))
    following = F.lead("at").over(Window.partitionBy("indicator_code").orderBy("seq"))
    snapshots = loaded.unionByName(fetched).withColumn("next_at", following)

    record_id, value = _whole_number(F.col("Id")), text_to_double(F.col("NumericValue"))
    records = (bronze.select("indicator_code", F.lit(None).cast("bigint").alias("fetch_id"),
                             F.col("Id").alias("id"), nan_to_null("NumericValue").alias("value"))
               .unionByName(body_records(bodies.select("indicator_code", "fetch_id", "http_status", "body"), "Id", "NumericValue")
                            .select("indicator_code", "fetch_id", record_id.alias("id"), value.alias("value"))))
    held = (records.where(F.col("id").isNotNull()).groupBy("indicator_code", "fetch_id", "id")
            .agg(F.max("value").alias("value")))
    return snapshots, held


def feed_record_history(bronze: DataFrame, bodies: DataFrame) -> DataFrame:
    """From when until when each record held which value.

    One row per longest run of consecutive snapshots that hold the record with one
    value; a record that vanishes and returns starts a new row. ``valid_to`` is NULL
    while the value still holds.
    """
    snapshots, held = record_snapshots(bronze, bodies)
    s = snapshots.withColumnRenamed("indicator_code", "_code").withColumnRenamed("fetch_id", "_fetch")
    rows = held.join(s, (F.col("indicator_code") == F.col("_code"))
                     & F.col("fetch_id").eqNullSafe(F.col("_fetch")))
    by_record = Window.partitionBy("indicator_code", "id").orderBy("seq")
    goes_on = ((F.lag("seq").over(by_record) == F.col("seq") - 1)
               & F.lag("value").over(by_record).eqNullSafe(F.col("value")))
    starts = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    stretches = rows.withColumn("_starts", starts).withColumn("_stretch", F.sum("_starts").over(by_record))
    first = F.min_by(F.struct("fetch_id", "value", "at"), "seq")
    last = F.max_by(F.struct("next_at"), "seq")
    return (stretches.groupBy("indicator_code", "id", "_stretch").agg(first.alias("first"), last.alias("last"))
            .select("indicator_code", "id", F.col("first.fetch_id").alias("from_fetch_id"), "first.value",
                    F.col("first.at").alias("valid_from"), F.col("last.next_at").alias("valid_to")))
