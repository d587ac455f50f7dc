"""Store trips bucketed by report so that settlement can be rerun without a shuffle.

The shuffle by report happens once at write time instead of on every settlement run. This pays off
for history that is settled repeatedly, e.g. with new prices or draft rules. Each bucket is read by
a single task, so hot (skewed) reports are stored separately in files that can be read in parallel.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulpay.operators.cleaning import conform_trips
from haulpay.operators.windows import SplitFrame, split_hot_keys
from haulpay.schemas import ROW_KEY, REPORT_KEY
from haulpay.session import task_count
from haulpay.sources.filesystem import literal_path
from haulpay.sources.publication import (
    Publication,
    resolve_published_path,
    read_published,
)

_ORDINARY = "bucketed_trips"
_HOT = "hot_trips"
_LAYOUT = "bucket_layout"
# Spark reads a table back after writing it and would treat brackets in the path as a glob pattern.
_NO_GLOB_OPTIONS = {"__globPaths__": "false"}


def store_bucketed_trips(
    trips: DataFrame, folder: str, buckets: int | None = None
) -> None:
    """Replace the stored trips with the given raw trips. Defaults to one bucket per session task."""
    spark = trips.sparkSession
    buckets = buckets or task_count(spark)
    split = split_hot_keys(conform_trips(trips), *REPORT_KEY)
    layout = spark.range(1, numPartitions=1).select(
        F.lit(buckets).alias("buckets"),
        F.lit(split.ordinary.schema.toNullable().toDDL()).alias("columns"),
        F.lit(split.hot is not None).alias("has_hot"),
        F.lit(float(split.rows_per_piece)).alias("rows_per_piece"),
    )
    with Publication(spark, folder, (_ORDINARY, _HOT, _LAYOUT)) as publication:
        # Use one partition per bucket so that each bucket is written as a single file.
        writer = split.ordinary.repartition(buckets, *REPORT_KEY).write.bucketBy(
            buckets, *REPORT_KEY
        )
        with _temporary_table_name(spark) as table:
            path = f"{publication.drafts}/{_ORDINARY}"
            writer.sortBy(*ROW_KEY).saveAsTable(
                table, "parquet", path=path, **_NO_GLOB_OPTIONS
            )
        if split.hot is not None:
            publication.write(split.hot, _HOT)
        publication.write(layout, _LAYOUT)


def read_bucketed_trips(spark: SparkSession, folder: str) -> SplitFrame:
    """Read stored trips from any session. Settlement accepts the result in place of a DataFrame."""
    buckets, schema_ddl, has_hot, rows_per_piece = read_published(
        spark, folder, _LAYOUT
    ).first()
    location = literal_path(resolve_published_path(spark, folder, _ORDINARY))
    with _temporary_table_name(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema_ddl}) USING parquet "
            f"CLUSTERED BY (report_id) INTO {buckets} BUCKETS LOCATION :location",
            {"location": location},
        )
        bucketed_df = spark.table(table)
    hot_df = read_published(spark, folder, _HOT, schema_ddl) if has_hot else None
    return SplitFrame(
        *REPORT_KEY, bucketed_df, hot_df, rows_per_piece, is_clustered=True
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since bucketing requires a catalog table.

    The table is dropped on exit. It is external, so its data files are preserved.
    """
    table = f"haulpay_{uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
