"""Compute exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulpay.operators.windows import GroupAggregates, RunningSums, with_windows


def compute_exact_medians(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    min_size: int = 1,
) -> DataFrame:
    """Return the median ``value_col`` as ``output_col`` for groups of ``min_size`` or more values.

    ``counts`` has one row per group and distinct value, with its ``count``, and is scanned twice.
    Spark's built-in ``median`` holds all of a group's distinct values in a single task's memory.
    Ranking the values instead allows spilling to disk and distributes large groups across tasks.
    """
    ranked = with_windows(
        counts,
        (*keys, value_col),
        RunningSums(keys, {"_rank": "count"}),
        GroupAggregates(keys, {"_size": (F.sum, "count")}),
    )
    rank, size = F.col("_rank"), F.col("_size")
    middle_rows = ranked.filter(
        (2 * rank >= size) & (2 * (rank - F.col("count")) <= size)
    )
    median = (F.min(value_col) / 2 + F.max(value_col) / 2).alias(output_col)
    return middle_rows.filter(size >= min_size).groupBy(*keys).agg(median)
