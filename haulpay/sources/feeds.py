"""Structured Streaming file sources for landing folders."""

from pyspark.sql import DataFrame, SparkSession

from haulpay.schemas import TABLE_SCHEMAS
from haulpay.sources.filesystem import literal_path

# By default, Spark ignores files more than a week older than the newest one. A late-arriving file
# that is moved into the folder keeps its old modification time and would be silently dropped.
_UNLIMITED_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream Parquet files from a landing folder, using the declared schema of ``table``."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.schema(TABLE_SCHEMAS[table]).parquet(literal_path(folder))
