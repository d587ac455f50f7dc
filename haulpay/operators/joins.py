"""Many-to-one joins, filters and deduplication that Spark plans well at any data size or skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter rows using ``explode`` to prevent predicate pushdown.

    A regular filter on cleaned columns is pushed below the cleaning projection, which re-parses a
    cell for every reference to it in the predicate.
    """
    filter_generator = F.explode(F.when(condition, F.array(F.lit(True))))
    return rows.withColumn("_kept", filter_generator).drop("_kept")


def lookup_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``rows`` to a lookup table with at most one row per join key.

    The join is null-safe. Non-key columns of ``table`` replace same-named columns in ``rows``.
    """
    rows = rows.drop(*(name for name in table.columns if name not in keys))
    return _null_safe_join(rows, table, keys, "left")


def lookup_found(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join like ``lookup_join``, but drop unmatched rows.

    With an inner join, Spark may broadcast ``rows`` instead of ``table`` if its files compress
    well. A filtered left join would be optimized into an inner join, so ``inline`` is used instead.
    """
    value_columns = [name for name in table.columns if name not in keys]
    struct_table = table.select(*keys, F.struct(*value_columns).alias("_match"))
    matched_values = F.inline(F.when(F.col("_match").isNotNull(), F.array("_match")))
    return (
        lookup_join(rows.drop(*value_columns), struct_table, keys)
        .select("*", matched_values)
        .drop("_match")
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have a null-safe match in ``keys``, joining on all of its columns."""
    return _null_safe_join(rows, keys.distinct(), keys.columns, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that ``semi_join`` drops. ``keys`` must not have heavily duplicated keys."""
    return _null_safe_join(rows, keys, keys.columns, "left_anti")


def latest(rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order_by``, partially aggregating before the shuffle."""
    value_columns = [name for name in rows.columns if name not in keys]
    latest_record = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias(
        "_winner"
    )
    return rows.groupBy(*keys).agg(latest_record).select(*keys, "_winner.*")


def filter_newer_records(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return rows with a new key, or that are newer by ``order_by`` than the existing row."""
    version = F.struct(*order_by)
    joined = lookup_join(rows, existing.select(*keys, version.alias("_stored")), keys)
    return joined.filter(F.col("_stored").isNull() | (version > F.col("_stored"))).drop(
        "_stored"
    )


def _null_safe_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on null-safe key equality, letting Spark choose a broadcast or shuffle join by size.

    There is no broadcast hint because the lookup tables grow with the data. The null-safe condition
    gives the join its own shuffle exchanges, which AQE needs to split skewed partitions. Plain
    equality would reuse the exchange of the aggregation that deduplicated the table.
    """
    table_keys = {key: f"_table_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(table_key)) for key, table_key in table_keys.items()
    ]
    joined = rows.join(table.withColumnsRenamed(table_keys), join_condition, how)
    return joined.drop(*table_keys.values())
