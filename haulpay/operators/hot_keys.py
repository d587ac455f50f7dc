"""Detect hot (skewed) keys, either by exact count or by sampling while a DataFrame is staged.

A key is hot if its row count exceeds both the configured threshold and the average rows per task,
capped at ``get_rows_per_task``. There are therefore fewer hot keys than tasks, which bounds the
data collected to the driver. Hot keys only affect how work is partitioned, never the results.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from haulpay.session import get_rows_per_task, task_count, get_required_task_count
from haulpay.sources.datasets import stage_with_metrics

HOT_KEY_ROWS_SETTING = "spark.haulpay.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Expected sample size for a key at the threshold, which estimates its row count to about 10%.
_SAMPLES_AT_LIMIT = 100
# This many sketch counters per task bounds the count error at 1/9 of the average rows per task.
_COUNTERS_PER_TASK = 32
_MOST_COUNTERS = 1_000_000


@dataclass(frozen=True)
class HotKeys:
    """Hot values of the ``key`` column, their approximate row counts, and the total row count."""

    key: str
    counts: Mapping[object, int]
    row_count: int = 0

    def include_row(self) -> Column:
        """Return a non-null predicate that is true for rows with a hot key."""
        key = F.col(self.key)
        is_hot = key.isin([value for value in self.counts if value is not None])
        return (
            key.isNull() | is_hot if None in self.counts else key.isNotNull() & is_hot
        )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the configured row count that a key must exceed to be considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def count_hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Find hot keys by counting rows per key, scanning only the key column."""
    spark, total = rows.sparkSession, Observation()
    sizes = rows.groupBy(key).count().observe(total, F.sum("count").alias("rows"))
    top_keys = sizes.orderBy(F.desc("count")).take(task_count(spark))
    row_count = total.get["rows"] if top_keys else 0
    hot_keys = _select_hot_keys(spark, key, top_keys, row_count)
    if len(hot_keys.counts) < task_count(spark):
        return hot_keys
    top_keys = rows.groupBy(key).count().orderBy(F.desc("count"))
    return _select_hot_keys(
        spark, key, top_keys.take(get_required_task_count(spark, row_count)), row_count
    )


def stage_with_hot_keys(
    rows: DataFrame, id_columns: Sequence[str]
) -> tuple[DataFrame, HotKeys]:
    """Stage rows and detect their hot keys during the write, with no extra job or shuffle.

    ``id_columns`` must uniquely identify a row and start with the key column. Each write task adds
    a hash-based sample to a frequent-items sketch, and Spark merges the sketches as tasks finish.
    """
    spark = rows.sparkSession
    key = F.col(id_columns[0])
    sample_interval = max(1, get_hot_key_threshold(spark) // _SAMPLES_AT_LIMIT)
    sampled_key = F.when(F.xxhash64(*id_columns) % sample_interval == 0, key)
    num_counters = min(_COUNTERS_PER_TASK * task_count(spark), _MOST_COUNTERS)
    # Unsampled rows are counted as null, which takes up one of the top-k slots.
    top_k = min(task_count(spark) + 1, num_counters)
    staged, metrics = stage_with_metrics(
        rows,
        largest=F.call_function(
            "approx_top_k", sampled_key, F.lit(top_k), F.lit(num_counters)
        ),
        nameless=F.count_if(key.isNull()),
        total=F.count("*"),
    )
    sizes = [
        (item, count * sample_interval)
        for item, count in metrics["largest"]
        if item is not None
    ]
    sizes.append((None, metrics["nameless"]))
    return staged, _select_hot_keys(spark, id_columns[0], sizes, metrics["total"])


def _select_hot_keys(
    spark: SparkSession, key: str, sizes: Iterable[tuple], total: int
) -> HotKeys:
    threshold = max(
        get_hot_key_threshold(spark),
        min(total / task_count(spark), get_rows_per_task(spark)),
    )
    return HotKeys(
        key, {value: count for value, count in sizes if count > threshold}, total
    )
