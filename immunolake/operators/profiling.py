"""Bronze profiling: sizes, freshness, skew, repeats and record revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunolake.functions.numeric import double_rank
from immunolake.functions.rows import row_fingerprint
from immunolake.plans.sizing import partitions_for
from immunolake.schemas import BRONZE_COLUMNS

# log2 of the number of HLL buckets: 2^14 buckets give about 0.8% relative
# error, and small sets are counted exactly in the sketch's coupon mode.
HLL_LG_K = 14


def approx_distinct_places(bronze: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Rows and approximate distinct places per loaded indicator.

    Distinct places come from mergeable HLL sketches, so the estimate costs
    one fixed-size sketch per indicator and partition instead of a shuffle of
    every (indicator, place) pair.
    """
    return bronze.groupBy("indicator_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("SpatialDim", lg_k)).alias("approx_places"))


# Places at or above this share of all rows are reported as heavy.
HEAVY_SHARE = 0.045


def approx_heavy_places(bronze: DataFrame, min_share: float = HEAVY_SHARE) -> DataFrame:
    """Places holding a large share of bronze rows (NULL is a place).

    Row counts per place are a map-side combined aggregate whose output has
    one row per distinct place, so the shares are exact at the cost of one
    scan of a single column and a count of rows.
    """
    counts = bronze.groupBy("SpatialDim").agg(F.count(F.lit(1)).alias("_n"))
    total = bronze.agg(F.count(F.lit(1))).scalar()
    shares = counts.select("SpatialDim", (F.col("_n") / total).alias("approx_share"))
    return shares.where(F.col("approx_share") >= min_share).select(
        F.col("SpatialDim").alias("spatial_dim"), "approx_share")


def indicator_load_summary(bronze: DataFrame, indicators: DataFrame) -> DataFrame:
    """Per loaded indicator: size, distinct records, loads, years, freshness
    and catalog status."""
    g = bronze.groupBy("indicator_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("Id").alias("n_ids"),
        F.countDistinct("ingestion_timestamp").alias("n_loads"),
        F.min("TimeDim").alias("first_year"), F.max("TimeDim").alias("last_year"),
        F.max("ingestion_timestamp").alias("last_loaded"))
    cat = indicators.select(F.col("indicator_code").alias("_code"), "category",
                            F.lit(True).alias("_known"))
    return g.join(cat, g.indicator_code == cat._code, "left").select(
        "indicator_code", "n_rows", "n_ids", "n_loads", "first_year", "last_year", "last_loaded",
        F.coalesce(F.col("_known"), F.lit(False)).alias("in_catalog"), "category")


def duplicate_rows_report(bronze: DataFrame) -> DataFrame:
    """Exact repeated rows and revised record Ids per loaded indicator.

    Rows are compared on all 27 columns (NULL equals NULL, NaN equals NaN)
    through a fingerprint of the whole row, so only the indicator, Id and a
    32-byte digest are shuffled; the counts then roll up per (indicator, Id)
    and per indicator.
    """
    fingerprint = row_fingerprint(bronze, BRONZE_COLUMNS)
    versions = bronze.select("indicator_code", "Id", fingerprint.alias("_fp")).groupBy(
        "indicator_code", "Id", "_fp").agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("indicator_code", "Id").agg(
        F.count(F.lit(1)).alias("_versions"), F.sum("_copies").alias("_rows"))
    g = per_id.groupBy("indicator_code").agg(
        F.sum("_rows").alias("n_rows"), F.sum("_versions").alias("n_distinct_rows"),
        F.count(F.when(F.col("_versions") > 1, 1)).alias("n_revised_ids"))
    return g.select("indicator_code", "n_rows", "n_distinct_rows",
                    (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_exact_repeats"),
                    "n_revised_ids")


def record_instant(date_text: F.Column) -> F.Column:
    """ISO update time with a UTC offset as a UTC ``timestamp_ntz``, whatever
    the session time zone; text without an offset is read as UTC. NULL when
    the text cannot be read."""
    has_offset = date_text.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$")
    text = F.when(has_offset, date_text).otherwise(F.concat(date_text, F.lit("Z")))
    instant = F.try_to_timestamp(text)
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), instant.cast("timestamp_ntz"))


# Bronze that one task picks versions from. The task sorts whole rows, which take more than ten
# times as much memory as in the files; tasks of this size do it without spilling to disk.
FILE_BYTES_PER_TASK = 16 * 1024 * 1024


def latest_record_versions(bronze: DataFrame) -> DataFrame:
    """One row per Id: the latest revision by update instant, then later load,
    then larger value (NULL below NaN below numbers); unreadable dates rank
    below readable ones. Picked with ``max_by`` per Id, a partial aggregate
    with no sort."""
    when = record_instant(F.col("Date"))
    order = F.struct(
        when.isNotNull().alias("k1"), F.coalesce(when, F.lit(None).cast("timestamp_ntz")).alias("k2"),
        F.col("ingestion_timestamp").alias("k3"), double_rank("NumericValue").alias("k4"))
    row = F.struct(*[F.col(c) for c in BRONZE_COLUMNS])
    # Whole rows cross the shuffle here, so its width is sized from the input.
    by_id = bronze.repartition(partitions_for(bronze, FILE_BYTES_PER_TASK), "Id")
    picked = by_id.groupBy("Id").agg(F.max_by(row, order).alias("_row"))
    return picked.select(*[F.col("_row")[c].alias(c) for c in BRONZE_COLUMNS])


def revision_history(bronze: DataFrame) -> DataFrame:
    """Ids with several distinct rows, with earliest and latest value by
    update instant.

    One pass per Id over its distinct rows: ``min_by``/``max_by`` on keys
    ordered by (readable instant, instant, value) pick the value at the first
    and last instant, NULL ranking below NaN and NaN below numbers.
    """
    fingerprint = row_fingerprint(bronze, BRONZE_COLUMNS)
    distinct_rows = bronze.select(
        "Id", fingerprint.alias("_fp"), "indicator_code", "NumericValue", "Date"
    ).groupBy("Id", "_fp").agg(
        F.first("indicator_code").alias("indicator_code"),
        F.first("NumericValue").alias("NumericValue"), F.first("Date").alias("Date")
    ).select("Id", "indicator_code", "NumericValue",
             record_instant(F.col("Date")).alias("_at"))
    v = F.col("NumericValue")
    at = F.col("_at")
    first_key = F.struct(at.isNull().alias("a"), at.alias("b"), double_rank(v).alias("c"))
    last_key = F.struct(at.isNotNull().alias("a"), at.alias("b"), double_rank(v).alias("c"))
    g = distinct_rows.groupBy("Id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("_at").alias("first_date"), F.max("_at").alias("last_date"),
        F.min("indicator_code").alias("indicator_code"),
        F.min_by(v, first_key).alias("_first"), F.max_by(v, last_key).alias("_last"))
    return g.where(F.col("n_versions") > 1).select(
        "Id", "indicator_code", "n_versions", "first_date", "last_date",
        F.when(F.col("first_date").isNotNull(), F.col("_first")).alias("first_value"),
        F.when(F.col("last_date").isNotNull(), F.col("_last")).alias("last_value"))


# Reference SQL ----------------------------------------------------------------------------

INDICATOR_LOAD_SUMMARY_SQL = """
SELECT b.indicator_code, count(*) AS n_rows, count(DISTINCT b.Id) AS n_ids,
       count(DISTINCT b.ingestion_timestamp) AS n_loads, min(b.TimeDim) AS first_year,
       max(b.TimeDim) AS last_year, max(b.ingestion_timestamp) AS last_loaded,
       any_value(i.indicator_code) IS NOT NULL AS in_catalog, any_value(i.category) AS category
FROM raw_observations b LEFT JOIN indicators i ON i.indicator_code = b.indicator_code
GROUP BY b.indicator_code"""

DUPLICATE_ROWS_REPORT_SQL = """
WITH v AS (SELECT *, count(*) AS copies FROM raw_observations GROUP BY ALL)
, p AS (SELECT indicator_code, Id, count(*) AS versions, sum(copies) AS n FROM v
        GROUP BY indicator_code, Id)
SELECT indicator_code, CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(sum(versions) AS BIGINT) AS n_distinct_rows,
       CAST(sum(n) - sum(versions) AS BIGINT) AS n_exact_repeats,
       count(CASE WHEN versions > 1 THEN 1 END) AS n_revised_ids
FROM p GROUP BY indicator_code"""

LATEST_RECORD_VERSIONS_SQL = """
SELECT * EXCLUDE (rn, ts) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY Id ORDER BY ts IS NULL, ts DESC, ingestion_timestamp DESC,
      NumericValue IS NULL, isnan(NumericValue), NumericValue DESC) AS rn
  FROM (SELECT *, try_cast(Date AS TIMESTAMPTZ) AS ts FROM raw_observations))
WHERE rn = 1"""

REVISION_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM raw_observations)
, x AS (SELECT Id, indicator_code, NumericValue AS v,
               CAST(try_cast(Date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts FROM d)
, g AS (SELECT Id, count(*) AS n_versions, min(ts) AS first_date, max(ts) AS last_date,
               min(indicator_code) AS indicator_code FROM x GROUP BY Id HAVING count(*) > 1)
SELECT g.Id, g.indicator_code, g.n_versions, g.first_date, g.last_date,
  (SELECT v FROM x WHERE x.Id = g.Id AND x.ts = g.first_date
   ORDER BY v IS NOT NULL, NOT isnan(v), v LIMIT 1) AS first_value,
  (SELECT v FROM x WHERE x.Id = g.Id AND x.ts = g.last_date
   ORDER BY v IS NULL, isnan(v), v DESC LIMIT 1) AS last_value
FROM g"""
