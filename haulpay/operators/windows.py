"""Skew-tolerant window functions for data where one key holds a large share of the rows.

A standard window processes each partition in a single task. That works for a depot's report, but
not for the much larger head office report, so hot keys are detected first:

* Ordinary keys are shuffled once, and all windows reuse that partitioning.
* Hot keys are range-partitioned into contiguous chunks ("pieces") and shuffled once by piece. Each
  piece is pre-aggregated and receives the state it needs from the other pieces.

Both paths produce the same columns, and both scale by adding tasks rather than growing them.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from haulpay.operators.hot_keys import (
    DEFAULT_HOT_KEY_ROWS,
    HotKeys,
    count_hot_keys,
    get_hot_key_threshold,
)
from haulpay.operators.joins import lookup_join
from haulpay.session import (
    get_rows_per_task,
    spread,
    task_count,
    get_required_task_count,
)
from haulpay.sources.datasets import stage

_PIECE = "_piece"
_IS_INPUT = "_is_input"
_MIN_PIECES = 4
_PROBES_PER_PIECE = 30


@dataclass(frozen=True)
class GroupAggregates:
    """Group-level aggregates, added to every row in the group.

    ``columns`` maps each output name to ``(function, value)``. The function must be able to merge
    its own partial aggregates, as ``sum``, ``min`` and ``max`` can.
    """

    keys: Sequence[str]
    columns: Mapping[str, tuple[Callable[[Column | str], Column], Column | str]]

    def whole(self, rows: DataFrame, _order: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {
                name: agg_fn(value).over(window)
                for name, (agg_fn, value) in self.columns.items()
            }
        )

    def messengers(self, pieces: DataFrame) -> DataFrame:
        """Return one row of group aggregates per piece for each group spanning multiple pieces."""
        window = Window.partitionBy(*self.keys)
        aggregates = pieces.groupBy(_PIECE, *self.keys).agg(
            (F.count("*").over(window) > 1).alias("_is_spread"),
            *(
                agg_fn(agg_fn(value)).over(window).alias(name)
                for name, (agg_fn, value) in self.columns.items()
            ),
        )
        return aggregates.filter("_is_spread").drop("_is_spread")

    def in_pieces(self, rows: DataFrame) -> DataFrame:
        """Use the group's precomputed aggregate row if present, else aggregate within the piece."""
        window = Window.partitionBy(_PIECE, *self.keys)
        aggregates = {}
        for name, (agg_fn, value) in self.columns.items():
            input_value = F.when(
                F.col(_IS_INPUT), F.col(value) if isinstance(value, str) else value
            )
            aggregates[name] = F.coalesce(
                F.max(name).over(window), agg_fn(input_value).over(window)
            )
        return rows.withColumns(aggregates)


@dataclass(frozen=True)
class LagLead:
    """``previous_<name>`` and ``next_<name>`` for each column; null at group boundaries."""

    keys: Sequence[str]
    columns: Sequence[str]

    def whole(self, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        window = _ordered_window(self.keys, order)
        return rows.withColumns(
            {f"previous_{name}": F.lag(name).over(window) for name in self.columns}
            | {f"next_{name}": F.lead(name).over(window) for name in self.columns}
        )

    def in_pieces(
        self, rows: DataFrame, order: Sequence[str], pieces: DataFrame
    ) -> DataFrame:
        values = F.struct(*self.columns)
        sort_key = F.struct(*order)
        across_pieces = _ordered_window(self.keys, [_PIECE])
        boundary_values = pieces.groupBy(_PIECE, *self.keys).agg(
            F.lag(F.max_by(values, sort_key)).over(across_pieces).alias("_previous"),
            F.lead(F.min_by(values, sort_key)).over(across_pieces).alias("_next"),
        )
        within_piece = _ordered_window((_PIECE, *self.keys), order)
        adjacent = {
            "previous": F.coalesce(F.lag(values).over(within_piece), "_previous"),
            "next": F.coalesce(F.lead(values).over(within_piece), "_next"),
        }
        new_cols = {
            f"{prefix}_{name}": adjacent[prefix][name]
            for prefix in adjacent
            for name in self.columns
        }
        return (
            _join_boundary_state(rows, boundary_values, self.keys)
            .withColumns(new_cols)
            .drop("_previous", "_next")
        )


@dataclass(frozen=True)
class RunningSums:
    """Cumulative sums within each group, including the current row and ignoring nulls."""

    keys: Sequence[str]
    columns: Mapping[str, Column | str]

    def whole(self, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        return rows.withColumns(self._sums(self.keys, order))

    def in_pieces(
        self, rows: DataFrame, order: Sequence[str], pieces: DataFrame
    ) -> DataFrame:
        preceding_pieces = _ordered_window(self.keys, [_PIECE]).rowsBetween(
            Window.unboundedPreceding, -1
        )
        offset_cols = {name: f"_offset_{name}" for name in self.columns}
        offsets = pieces.groupBy(_PIECE, *self.keys).agg(
            *(
                F.sum(F.sum(self.columns[name]))
                .over(preceding_pieces)
                .alias(offset_cols[name])
                for name in offset_cols
            )
        )
        local_sums = self._sums((_PIECE, *self.keys), order)
        new_cols = {
            name: F.coalesce(
                local_sums[name] + F.col(offset_cols[name]),
                local_sums[name],
                offset_cols[name],
            )
            for name in offset_cols
        }
        return (
            _join_boundary_state(rows, offsets, self.keys)
            .withColumns(new_cols)
            .drop(*offset_cols.values())
        )

    def _sums(self, keys: Sequence[str], order: Sequence[str]) -> dict[str, Column]:
        window = _ordered_window(keys, order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {name: F.sum(value).over(window) for name, value in self.columns.items()}


WindowColumns = GroupAggregates | LagLead | RunningSums


@dataclass(frozen=True)
class SplitFrame:
    """A dataset split into two DataFrames: rows with ordinary keys, and rows with hot keys, if any.

    Until the two are unioned, all windows and transforms share one shuffle of the ordinary rows.
    The shuffle is skipped if ``is_clustered`` is set, meaning the data is bucketed by the key. It
    is sized by ``row_count``, the number of rows before the split, or 0 if unknown.
    """

    key: str
    ordinary: DataFrame
    hot: DataFrame | None = None
    rows_per_piece: float = DEFAULT_HOT_KEY_ROWS
    is_clustered: bool = False
    row_count: int = 0
    hot_row_count: int = 0

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply ``func`` to both DataFrames. It must not combine rows with different keys."""
        hot = None if self.hot is None else func(self.hot)
        return replace(self, ordinary=func(self.ordinary), hot=hot)

    def spread_hot(self, *keys: Column | str) -> Self:
        """Repartition hot rows by finer keys to use all cores, however few input files there are."""
        if self.hot is None:
            return self
        spark = self.hot.sparkSession
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            get_required_task_count(spark, self.hot_row_count),
        )
        return replace(self, hot=self.hot.repartition(num_partitions, *keys))

    def stage_hot(self) -> Self:
        """Stage the hot rows. Use when they are costly to compute: ``with_windows`` rescans them."""
        return self if self.hot is None else replace(self, hot=stage(self.hot))

    def with_windows(self, order: Sequence[str], *windows: WindowColumns) -> Self:
        """Add window columns, all computed from the existing columns.

        ``order`` must start with the key, and must uniquely identify and sort the rows. The keys of
        ``LagLead`` and ``RunningSums`` must be a prefix of it; those of ``GroupAggregates`` only
        need to include the key.
        """
        ordinary = self.ordinary
        if not self.is_clustered:
            ordinary = spread(ordinary, self.row_count, self.key)
        for window in windows:
            ordinary = window.whole(ordinary, order)
        if self.hot is None:
            return replace(self, ordinary=ordinary)
        hot = _apply_chunked_windows(
            *_cut(self.hot, order, self.rows_per_piece), order, windows
        )
        return replace(self, ordinary=ordinary, hot=hot)

    def union(self) -> DataFrame:
        """Return the ordinary and hot rows as a single DataFrame."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )


def split_hot_keys(rows: DataFrame, key: str) -> SplitFrame:
    """Count rows per key and split out the hot keys. Stage expensive inputs first."""
    return split_by_known_hot_keys(rows, count_hot_keys(rows, key))


def split_by_known_hot_keys(rows: DataFrame, hot: HotKeys) -> SplitFrame:
    """Split the rows using precomputed hot keys. Does not trigger a Spark job."""
    if not hot.counts:
        return SplitFrame(hot.key, rows, row_count=hot.row_count)
    spark = rows.sparkSession
    is_hot = hot.include_row()
    hot_row_count = sum(hot.counts.values())
    rows_per_task = min(hot_row_count / task_count(spark), get_rows_per_task(spark))
    rows_per_piece = max(get_hot_key_threshold(spark) / _MIN_PIECES, rows_per_task)
    split = SplitFrame(
        hot.key, rows.filter(~is_hot), rows.filter(is_hot), rows_per_piece
    )
    return replace(split, row_count=hot.row_count, hot_row_count=hot_row_count)


def with_windows(
    rows: DataFrame, order: Sequence[str], *windows: WindowColumns
) -> DataFrame:
    """Split by the first column of ``order``, add the window columns, and union the results."""
    return split_hot_keys(rows, order[0]).with_windows(order, *windows).union()


def _cut(
    rows: DataFrame, order: Sequence[str], rows_per_piece: float
) -> tuple[DataFrame, int]:
    """Assign each row a piece ID that increases with ``order``; return the rows and piece count.

    Range boundaries come from a few samples per piece. They affect only load balancing, not the
    results. However, they must be identical every time the rows are evaluated, which
    ``repartitionByRange`` does not guarantee.
    """
    sort_key = F.struct(*order)
    stride = max(1, min(_PROBES_PER_PIECE, int(rows_per_piece)))
    samples = rows.select(sort_key.alias("place")).sample(
        min(1.0, stride / rows_per_piece), seed=0
    )
    bounds_expr = F.filter(
        F.sort_array(F.collect_list("place")), lambda _, idx: (idx + 1) % stride == 0
    )
    bounds_table = samples.agg(bounds_expr.alias("cuts")).toArrow()
    bounds = rows.sparkSession.createDataFrame(bounds_table).scalar()
    bound_count = len(bounds_table["cuts"][0])

    # Binary search for the number of boundaries at or before the row's sort key.
    piece_id = F.col(_PIECE)
    rows = rows.withColumn(_PIECE, F.lit(0))
    for step in reversed([1 << bit for bit in range(bound_count.bit_length())]):
        is_past_bound = sort_key >= F.get(bounds, piece_id + (step - 1))
        rows = rows.withColumn(
            _PIECE, F.when(is_past_bound, piece_id + step).otherwise(piece_id)
        )
    return rows, bound_count + 1


def _apply_chunked_windows(
    pieces: DataFrame,
    piece_count: int,
    order: Sequence[str],
    windows: Sequence[WindowColumns],
) -> DataFrame:
    aggregate_windows = [
        window for window in windows if isinstance(window, GroupAggregates)
    ]
    # Any number of groups can span pieces, so shuffle their aggregates along with the input rows.
    rows = pieces.withColumn(_IS_INPUT, F.lit(True))
    for window in aggregate_windows:
        aggregate_rows = window.messengers(pieces)
        rows = rows.drop(*window.columns).unionByName(
            aggregate_rows, allowMissingColumns=True
        )
    rows = rows.repartitionById(piece_count, _PIECE)
    for window in aggregate_windows:
        rows = window.in_pieces(rows)
    rows = rows.filter(_IS_INPUT)
    for window in windows:
        if not isinstance(window, GroupAggregates):
            rows = window.in_pieces(rows, order, pieces)
    return rows.drop(_PIECE, _IS_INPUT)


def _ordered_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        *(name for name in order if name not in keys)
    )


def _join_boundary_state(
    rows: DataFrame, carried: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each piece of an ordered group to the state carried over from the group's other pieces.

    Only the first and last groups in a piece can cross its boundaries, so at most two rows per
    piece are broadcast, regardless of input size.
    """
    keys = (_PIECE, *keys)
    not_null_checks = [
        F.col(name).isNotNull() for name in carried.columns if name not in keys
    ]
    boundary_state = carried.filter(F.array_contains(F.array(*not_null_checks), True))
    return lookup_join(rows, F.broadcast(boundary_state), keys)
