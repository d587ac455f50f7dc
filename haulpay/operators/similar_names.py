"""Find all pairs of names within an edit distance of two, using blocking to avoid a cross join.

Each name is split into eight segments. Two edits affect at most two segments, so a similar name
contains the other six unchanged, shifted by any insertions or deletions. Blocking keys are built by
omitting two segments at a time, and only names that share a key are compared. The number of keys
is independent of the name's length.

Names with a long common substring produce hot keys. The omitted segments of similar names are also
within two edits of each other, so a hot key is split by recursively blocking on those segments.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulpay.functions.text import ascii_lower
from haulpay.operators.joins import semi_join, anti_join
from haulpay.session import task_count
from haulpay.sources.datasets import stage

MAX_EDIT_DISTANCE = 2
_NUM_SEGMENTS = 8
_ZERO_LENGTH_DELTAS = [(0, 0)]
# Possible length changes, in characters, of the two edited segments.
_LENGTH_DELTAS = [
    (first, second)
    for first, second in product(
        range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1), repeat=2
    )
    if abs(first) + abs(second) <= MAX_EDIT_DISTANCE
]


def fuzzy_join_names(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str, crowd: int = 2_000
) -> DataFrame:
    """Join rows whose names are within ``MAX_EDIT_DISTANCE``, ignoring ASCII case.

    Adds ``edit_distance``. Each side must have distinct rows, and column names must not overlap.
    ``right`` generates about ten times as many keys, so it should be the smaller side. ``crowd`` is
    the hot key threshold: a key shared by more names in ``left`` is split, without losing matches.
    """
    left_text = ascii_lower(F.col(left_col))
    right_text = ascii_lower(F.col(right_col))
    candidates = _generate_candidate_pairs(
        left.withColumns({"_left": left_text, "_rest": left_text, "_key": F.lit(0)}),
        right.withColumns(
            {"_right": right_text, "_rest": right_text, "_key": F.lit(0)}
        ),
        crowd,
    )
    distance = F.levenshtein("_left", "_right", MAX_EDIT_DISTANCE).alias(
        "edit_distance"
    )
    pairs = reduce(DataFrame.union, candidates).select(
        *left.columns, *right.columns, distance
    )
    return pairs.filter(F.col("edit_distance") >= 0).distinct()


def _generate_candidate_pairs(
    left: DataFrame, right: DataFrame, crowd: int
) -> Iterator[DataFrame]:
    """Yield pairs that share a blocking key: ordinary keys first, then hot keys recursively."""
    left = _add_blocking_keys(left, _ZERO_LENGTH_DELTAS)
    right = _add_blocking_keys(right, _LENGTH_DELTAS)
    # A remainder no longer than the edit limit can be fully replaced, so it can't separate names.
    key_counts = (
        left.filter(F.length("_rest") > MAX_EDIT_DISTANCE).groupBy("_key").count()
    )
    hot_keys = stage(key_counts.filter(F.col("count") > crowd).select("_key"))
    # Force a sort-merge join: size estimates ignore the key explosion and could broadcast a large side.
    yield anti_join(left, hot_keys).drop("_rest").join(
        right.drop("_rest").hint("merge"), "_key"
    )
    if not hot_keys.isEmpty():
        left = stage(semi_join(left, hot_keys))
        right = stage(semi_join(right, hot_keys))
        yield from _generate_candidate_pairs(left, right, crowd)


def _add_blocking_keys(
    names: DataFrame, length_deltas: Sequence[tuple[int, int]]
) -> DataFrame:
    """Explode each name into one row per way of omitting two segments of ``_rest``.

    Each row gets a new ``_key``, and ``_rest`` is replaced by the omitted segments.
    """
    text = F.col("_rest")
    bound_cols = ("_first", "_second", "_shift", "_growth")
    first, second, shift, length_delta = map(F.col, bound_cols)
    length = F.length(text) - length_delta

    def segment_start(segment: Column) -> Column:
        return F.floor(segment * length / _NUM_SEGMENTS).cast("int")

    def slice_text(start: Column, end: Column) -> Column:
        return F.substr(text, start + 1, end - start)

    tail_start = segment_start(second + 1) + length_delta
    middle_start = F.least(segment_start(first + 1) + shift, tail_start)
    middle_end = F.least(segment_start(second) + shift, tail_start)
    head = F.left(text, segment_start(first))
    tail = F.substr(text, tail_start + 1)
    key = F.xxhash64(
        "_key", length, first, second, head, slice_text(middle_start, middle_end), tail
    )
    remainder = F.concat(
        slice_text(segment_start(first), middle_start),
        slice_text(middle_end, tail_start),
    )
    return (
        # Short names explode into many keys, so don't size the partitions by input bytes.
        names.repartition(task_count(names.sparkSession), "_key", text)
        .select("*", F.inline(_build_segment_bounds(length_deltas)).alias(*bound_cols))
        .withColumns({"_key": key, "_rest": remainder})
        .drop(*bound_cols)
    )


def _build_segment_bounds(length_deltas: Sequence[tuple[int, int]]) -> Column:
    # Adjacent segments have no text between them, so only their total length change matters.
    bounds = {
        (first, second, deltas[0] if second > first + 1 else 0, sum(deltas))
        for first, second in combinations(range(_NUM_SEGMENTS), 2)
        for deltas in length_deltas
    }
    return F.expr(f"array({', '.join(f'struct{bound}' for bound in sorted(bounds))})")
