"""Spark session configuration and helpers for partitioning and size estimation."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK_SETTING = "spark.haulpay.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Reports compress about 10x, so 1 MB of shuffle data takes a task seconds to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Report files are tens of kilobytes. The default 4 MB open cost limits a task to 32 files.
    "spark.sql.files.openCostInBytes": "128k",
    # One batch generates more classes than the default cache size of 100, preventing their reuse.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression doubles the calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a tuned session. The library also works with any other SparkSession."""
    builder = SparkSession.builder.appName("haulpay")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 6 MB, unless the session already sets a limit.

    Spark's default of 66 MB allocates off-heap buffers that are not released, so memory usage
    grows across the stages of an application.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "6m")


def task_count(spark: SparkSession) -> int:
    """Return the task count for a large stage: max of shuffle partitions and default parallelism."""
    return max(_get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the limit on the average number of rows per sort or aggregation task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_required_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the minimum task count that keeps ``row_count`` rows within the per-task limit."""
    return ceil(row_count / get_rows_per_task(spark))


def spread(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, using the estimated ``row_count`` to bound the rows per task.

    Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partition count,
    but sort and hash table memory scales with row count. The partition count is left to Spark
    only when the input is small enough that one task per core stays within the row limit.
    """
    spark = df.sparkSession
    required_tasks = get_required_task_count(spark, row_count)
    cores = spark.sparkContext.defaultParallelism
    if required_tasks <= min(_get_shuffle_partitions(spark), cores):
        return df.repartition(*keys)
    return df.repartition(
        max(task_count(spark), ceil(required_tasks / cores) * cores), *keys
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, which is very large if statistics are unavailable."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(frame: DataFrame) -> bool:
    """Return whether Spark would broadcast this DataFrame in a join without a hint."""
    sql_conf = frame.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(frame) <= sql_conf.autoBroadcastJoinThreshold()


def has_full_scan_parallelism(frame: DataFrame) -> bool:
    """Return whether scanning this DataFrame gives every core a full-size input split."""
    spark = frame.sparkSession
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return (
        estimate_size_bytes(frame)
        >= split_bytes * spark.sparkContext.defaultParallelism
    )
