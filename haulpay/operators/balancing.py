"""Repartition rows by processing cost, to avoid skew when row size does not reflect that cost."""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulpay.session import task_count

_ROWS_PER_PACK = 1_000_000


def repartition_by_weight(
    df: DataFrame,
    key: str,
    weight: Column,
    target_partition_weight: int,
    rows_per_bucket: int = _ROWS_PER_PACK,
) -> DataFrame:
    """Repartition so that each partition has about the same total of the positive ``weight``.

    Uses enough partitions to saturate the session and to keep their average weight at or below
    ``target_partition_weight``. Rows are hashed by their unique ``key`` into buckets of bounded
    size. Each bucket is sorted by descending weight and its cumulative weight is split into one
    equal range per partition; a row is assigned to the range containing its midpoint. A partition
    therefore receives at most its share plus one row from each bucket, and a row weighing at least
    two shares is the only row of its bucket in its partition.
    """
    row_count, total_weight = df.agg(F.count("*"), F.sum(weight)).first()
    num_partitions = max(
        task_count(df.sparkSession), ceil((total_weight or 0) / target_partition_weight)
    )
    bucket = F.pmod(F.xxhash64(key), F.lit(max(1, ceil(row_count / rows_per_bucket))))
    bucket_window = Window.partitionBy(bucket).orderBy(weight.desc(), key)
    cumulative_weight, bucket_weight = (
        F.sum(weight).over(bucket_window.rowsBetween(Window.unboundedPreceding, end))
        for end in (Window.currentRow, Window.unboundedFollowing)
    )
    # Offset each bucket by its hash so the buckets' heaviest rows are spread across partitions.
    partition_id = F.pmod(
        F.floor((cumulative_weight - weight / 2) / bucket_weight * num_partitions)
        + F.hash(bucket),
        F.lit(num_partitions),
    )
    return (
        df.withColumn("_task", partition_id.cast("int"))
        .repartitionById(num_partitions, "_task")
        .drop("_task")
    )
