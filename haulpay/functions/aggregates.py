"""Small aggregate expressions used across the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def sum_if(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows matching ``condition``, or return 0 if none match."""
    return F.sum(F.when(condition, amount).otherwise(0.0))
