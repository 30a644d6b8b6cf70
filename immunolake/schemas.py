"""Declared schemas and column lists.

Every boundary declares its schema instead of inferring it, because files
written one indicator at a time drift in their inferred types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 25 fields of a feed record, in feed order.
FEED_FIELDS = [
    "Id",
    "IndicatorCode",
    "SpatialDimType",
    "SpatialDim",
    "ParentLocationCode",
    "ParentLocation",
    "TimeDimType",
    "TimeDim",
    "Dim1Type",
    "Dim1",
    "Dim2Type",
    "Dim2",
    "Dim3Type",
    "Dim3",
    "DataSourceDimType",
    "DataSourceDim",
    "Value",
    "NumericValue",
    "Low",
    "High",
    "Comments",
    "Date",
    "TimeDimensionValue",
    "TimeDimensionBegin",
    "TimeDimensionEnd",
]

# Feed fields typed as integers and as doubles in bronze; all others are text.
LONG_FIELDS = {"Id", "TimeDim"}
DOUBLE_FIELDS = {"NumericValue", "Low", "High"}
# Fields whose non-numeric text keeps a record out of bronze.
QUARANTINE_FIELDS = ["Id", "TimeDim", "NumericValue"]
# Fields that are numbers in the feed but sometimes arrive as JSON strings.
NUMERIC_FEED_FIELDS = ["Id", "TimeDim", "NumericValue", "Low", "High"]


def _feed_type(name: str):
    if name in LONG_FIELDS:
        return LongType()
    if name in DOUBLE_FIELDS:
        return DoubleType()
    return StringType()


# Bronze: every feed field plus the two lineage stamps.
BRONZE_SCHEMA = StructType(
    [StructField(f, _feed_type(f)) for f in FEED_FIELDS]
    + [
        StructField("ingestion_timestamp", TimestampNTZType()),
        StructField("indicator_code", StringType()),
    ]
)
BRONZE_COLUMNS = BRONZE_SCHEMA.fieldNames()

# Bronze written by the ingest jobs also keeps unknown record keys.
BRONZE_WITH_EXTRA_SCHEMA = StructType(
    BRONZE_SCHEMA.fields + [StructField("extra", MapType(StringType(), StringType()))]
)

# Silver observations: (bronze field, silver name, type), in silver order.
OBSERVATION_COLUMNS = [
    ("Id", "id", LongType()),
    ("IndicatorCode", "indicator_code", StringType()),
    ("SpatialDimType", "spatial_dim_type", StringType()),
    ("SpatialDim", "country_code", StringType()),
    ("TimeDimType", "time_dim_type", StringType()),
    ("TimeDim", "year", LongType()),
    ("Dim1Type", "dim1_type", StringType()),
    ("Dim1", "dim1", StringType()),
    ("NumericValue", "value", DoubleType()),
    ("ingestion_timestamp", "ingestion_timestamp", TimestampNTZType()),
]

INDICATOR_SCHEMA = StructType(
    [
        StructField("indicator_code", StringType()),
        StructField("indicator_name", StringType()),
        StructField("category", StringType()),
    ]
)

COUNTRY_COLUMNS = [
    "name",
    "alpha_2",
    "alpha_3",
    "country_code",
    "iso_3166_2",
    "region",
    "sub_region",
    "intermediate_region",
    "region_code",
    "sub_region_code",
    "intermediate_region_code",
]
# Header of the country list file: the snake_case names with hyphens.
COUNTRY_CSV_HEADER = [
    "name",
    "alpha-2",
    "alpha-3",
    "country-code",
    "iso_3166-2",
    "region",
    "sub-region",
    "intermediate-region",
    "region-code",
    "sub-region-code",
    "intermediate-region-code",
]
COUNTRY_SCHEMA = StructType([StructField(c, StringType()) for c in COUNTRY_COLUMNS])

PAIRING_SCHEMA = StructType(
    [
        StructField("disease_code", StringType()),
        StructField("vax_code", StringType()),
        StructField("group_label", StringType()),
    ]
)

VACCINE_DOSE_SCHEMA = StructType(
    [
        StructField("indicator_code", StringType()),
        StructField("antigen", StringType()),
        StructField("dose", IntegerType()),
    ]
)

FEED_BODY_SCHEMA = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("run_id", LongType()),
        StructField("indicator_code", StringType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
)

FETCH_RUN_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("started_at", TimestampNTZType()),
        StructField("finished_at", TimestampNTZType()),
        StructField("status", StringType()),
        StructField("indicators", ArrayType(StringType())),
    ]
)

VIEW_REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("session_id", LongType()),
        StructField("requested_at", TimestampNTZType()),
        StructField("disease_name", StringType()),
        StructField("primary_country", StringType()),
        StructField("comparison_country", StringType()),
        StructField("map_year", IntegerType()),
    ]
)

# Gold fact columns, in table order, and the order the dashboard reads them in.
FACT_COLUMNS = [
    "country_code",
    "country_name",
    "year",
    "disease_name",
    "vax_name",
    "vax_coverage",
    "reported_cases",
]
FACT_SCHEMA = StructType([
    StructField(c, {"year": LongType(), "vax_coverage": DoubleType(), "reported_cases": DoubleType()}.get(c, StringType()))
    for c in FACT_COLUMNS])
SERVING_COLUMNS = [
    "country_code",
    "country_name",
    "year",
    "disease_name",
    "reported_cases",
    "vax_name",
    "vax_coverage",
]
FACT_KEY = FACT_COLUMNS[:-1]

# Declared schemas of the project's tables, by table name.
TABLE_SCHEMAS = {
    "raw_observations": BRONZE_SCHEMA,
    "indicators": INDICATOR_SCHEMA,
    "countries": COUNTRY_SCHEMA,
    "pairings": PAIRING_SCHEMA,
    "vaccine_doses": VACCINE_DOSE_SCHEMA,
    "feed_bodies": FEED_BODY_SCHEMA,
    "fetch_runs": FETCH_RUN_SCHEMA,
    "view_requests": VIEW_REQUEST_SCHEMA,
}
