"""Shared vector search helpers that pair query blocks with row shards and merge the hits.

Both sides grow with the data, so neither is broadcast and a task never holds more than one tile.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulpay.operators.joins import lookup_found
from haulpay.session import task_count
from haulpay.sources.datasets import stage


@dataclass(frozen=True)
class TileSize:
    """Approximate number of queries and rows per tile. Does not affect the result."""

    queries: int = 2048
    rows: int = 32_768


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and all its components are finite."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def deduplicate_by_id(df: DataFrame, value: Column) -> DataFrame:
    """Return non-null ``id`` and ``value`` columns, keeping the maximum value for each id."""
    id_values = df.select(
        F.col("vec_id").cast("long").alias("id"), value.alias("value")
    )
    return id_values.dropna().groupBy("id").agg(F.max("value").alias("value"))


def search_tiles(
    queries: DataFrame,
    rows: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
    tile_size: TileSize,
    cell_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``search_fn`` to tiles that pair each query with each row in its cell exactly once.

    Both DataFrames need an ``id`` column and are read twice. ``cell_cols`` defines the cells. Each
    is tiled according to its own row counts, so a skewed cell just produces more tiles. Returns
    hits with columns ``query_id``, ``vec_id`` and ``score``.
    """
    if cell_cols:
        blocks = queries.groupBy(*cell_cols).agg(
            F.ceil(F.count("*") / tile_size.queries).alias("blocks")
        )
        shards = rows.groupBy(*cell_cols).agg(
            F.ceil(F.count("*") / tile_size.rows).alias("shards")
        )
        grid = stage(lookup_found(blocks, shards, cell_cols))
        queries, rows = (lookup_found(df, grid, cell_cols) for df in (queries, rows))
    else:
        counts = {
            "blocks": queries.count() / tile_size.queries,
            "shards": rows.count() / tile_size.rows,
        }
        grid = {
            name: F.lit(max(1, ceil(count))).cast("long")
            for name, count in counts.items()
        }
        queries, rows = queries.withColumns(grid), rows.withColumns(grid)

    tile_keys = [*cell_cols, "block", "shard"]
    num_partitions = task_count(rows.sparkSession)

    def partition_by_tile(
        df: DataFrame, bucket_col: str, replica_col: str
    ) -> DataFrame:
        df = df.withColumn(
            bucket_col, F.pmod(F.xxhash64("id"), F.col(f"{bucket_col}s"))
        )
        df = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1))
        )
        return df.drop("blocks", "shards").repartition(num_partitions, *tile_keys)

    blocks = partition_by_tile(queries, "block", "shard")
    shards = partition_by_tile(rows, "shard", "block")
    tiles = blocks.groupBy(*tile_keys).cogroup(shards.groupBy(*tile_keys))
    return tiles.applyInArrow(
        search_fn, f"query_id long, vec_id long, score {score_type}"
    )


def select_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` distinct hits, ranked from 1, breaking ties by smaller id.

    Spark also applies the limit before the shuffle, so each task shuffles ``k`` hits per query.
    """
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.dense_rank().over(rank_window).alias("rank")
    ranked = hits.select("query_id", rank, "vec_id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()
