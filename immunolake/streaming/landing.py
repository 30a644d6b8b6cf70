"""Files that land in a folder, as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# A micro-batch takes the files that have landed since the last one, up to about this size. So
# its fixed cost is paid per amount of data, not per file, and a backlog is worked off in parts.
BYTES_PER_BATCH = 256 * 1024 * 1024


def landed_files(spark: SparkSession, schema: StructType, landing_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files as a stream, oldest first; a micro-batch is limited by their size, or by their number if given."""
    limit = (("maxBytesPerTrigger", BYTES_PER_BATCH) if max_files_per_trigger is None
             else ("maxFilesPerTrigger", max_files_per_trigger))
    return spark.readStream.schema(schema).option(*limit).parquet(landing_dir)
