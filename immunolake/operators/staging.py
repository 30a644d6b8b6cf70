"""Silver observations: bronze projected into ten typed, renamed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunolake.schemas import OBSERVATION_COLUMNS


def stage_observations(bronze: DataFrame) -> DataFrame:
    """Project bronze row for row: no filter, no deduplication, no trimming.

    The indicator comes from the payload's ``IndicatorCode``, not the stamped
    ``indicator_code`` of the load; a single ``select`` keeps the two apart.
    NaN stays NaN and NULL passes through. Casts are ANSI, so text that is
    not a number fails the job instead of turning into NULL.
    """
    return bronze.select(
        *[F.col(src).cast(dtype).alias(dst) for src, dst, dtype in OBSERVATION_COLUMNS]
    )


STAGE_OBSERVATIONS_SQL = """
SELECT CAST(Id AS BIGINT) AS id, IndicatorCode AS indicator_code,
       SpatialDimType AS spatial_dim_type, SpatialDim AS country_code,
       TimeDimType AS time_dim_type, CAST(TimeDim AS BIGINT) AS year,
       Dim1Type AS dim1_type, Dim1 AS dim1, CAST(NumericValue AS DOUBLE) AS value,
       ingestion_timestamp
FROM raw_observations
"""
