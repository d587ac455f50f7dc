"""Exact top-k search by integer inner product, with MaxScore pruning (Turtle and Flood, 1995).

Rows and queries are sparse vectors, stored as maps from term to weight. Each shard builds an
inverted index of posting lists, split into windows of ascending ids. For each query and window,
every term's score contribution has an upper bound. Terms whose combined bounds cannot beat the
current k-th best score are *non-essential*: their lists are never traversed, only probed for rows
that could still reach the top k.
"""

from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulpay.llm.search_tiles import (
    TileSize,
    select_top_k_hits,
    is_finite_vector,
    deduplicate_by_id,
    search_tiles,
)
from haulpay.llm.tasks import sizes_to_offsets, segment_sums
from haulpay.sources.datasets import stage

# Windows grow geometrically, so a threshold is found cheaply and then applied to many rows at once.
_FIRST_WINDOW = 512
_WINDOW_GROWTH = 6
_LARGEST_WINDOW = 32_768
_OVERFLOW_SENTINEL = 2**63 - 1


def quantise(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``weights``, where term i has weight floor(``scale`` * component i).

    Rows whose ``embedding`` is null, or has a null or non-finite component, are dropped.
    """
    vector = F.col("embedding").cast("array<double>")
    entries = F.transform(vector, lambda x, term: F.struct(term, F.floor(x * scale)))
    valid_embeddings = embeddings.filter(is_finite_vector(vector))
    return valid_embeddings.select(
        "vec_id", F.map_from_entries(entries).alias("weights")
    )


def search_top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    tile_size: TileSize = TileSize(rows=16_384),
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both DataFrames need ``vec_id`` and ``weights``, a map of integers; other columns are ignored.
    Every row except the one with the query's own id is a candidate, scoring 0 if they share no
    term. Weights may be negative, and null weights count as 0. Ties are broken by the smaller id.
    Rows with a null id or map are ignored, and duplicate ids are resolved by keeping the greatest
    list of entries. If either input is empty, no rows are returned. A 64-bit overflow raises an
    error only if it affects a returned score.
    """
    entries = F.map_entries(F.col("weights").cast("map<long, long>"))
    entries = F.sort_array(F.filter(entries, lambda entry: entry["value"] != 0))
    queries, rows = (stage(deduplicate_by_id(df, entries)) for df in (queries, rows))

    def search_tile(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(
            _Vectors.of(query_block), _Vectors.of(shard.sort_by("id")), k
        )

    hits = select_top_k_hits(
        search_tiles(queries, rows, search_tile, "long", tile_size), k
    )
    overflow_error = F.raise_error("the weights are too large for 64-bit scores")
    score = F.when(F.abs("score") < _OVERFLOW_SENTINEL, F.col("score")).otherwise(
        overflow_error
    )
    return hits.withColumn("score", score)


class PostingList:
    """One term's weights in one window, stored as a dense array if most rows contain the term."""

    def __init__(self, rows: np.ndarray, impacts: np.ndarray, window_size: int) -> None:
        self.lowest = int(impacts.min(initial=0))
        self.highest = int(impacts.max(initial=0))
        self._rows, self._impacts = rows, impacts
        if 2 * len(rows) > window_size:
            self._rows = None
            self._impacts = np.zeros(window_size, impacts.dtype)
            self._impacts[rows] = impacts

    def traverse(self, weight: int, scores: np.ndarray) -> None:
        """Add every posting's weighted impact to ``scores`` in place."""
        if self._rows is None:
            scores += weight * self._impacts
        else:
            scores[self._rows] += weight * self._impacts

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Look up the impacts of the given rows, returning 0 for rows not in the list."""
        if self._rows is None:
            return self._impacts.take(rows)
        positions = self._rows.searchsorted(rows).clip(max=len(self._rows) - 1)
        return self._impacts[positions] * (self._rows[positions] == rows)


class PostingWindow:
    """Inverted index over consecutive rows, built from (row, term, impact) entries in row order."""

    def __init__(
        self, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray
    ) -> None:
        order = np.argsort(terms, kind="stable")
        unique_terms, starts = np.unique(terms[order], return_index=True)
        self._ids, self._score_type = ids, impacts.dtype
        self._lists = {
            term: PostingList(rows[indices], impacts[indices], len(ids))
            for term, indices in zip(
                unique_terms.tolist(), np.split(order, starts)[1:], strict=True
            )
        }

    def above(
        self, query: dict[int, int], threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the rows that score above ``threshold``."""
        terms = [
            (max(weight * postings.lowest, weight * postings.highest), weight, postings)
            for term, weight in query.items()
            if (postings := self._lists.get(term))
        ]
        scores = np.zeros(len(self._ids), self._score_type)
        remaining_bound = 0
        non_essential = []
        for bound, weight, postings in sorted(terms, key=lambda term: term[0]):
            if remaining_bound + bound <= threshold:
                remaining_bound += bound
                non_essential.append((bound, weight, postings))
            else:
                postings.traverse(weight, scores)

        rows = np.flatnonzero(scores > threshold - remaining_bound)
        scores = scores.take(rows)
        while non_essential and len(rows):
            bound, weight, postings = non_essential.pop()
            scores += weight * postings.probe(rows)
            remaining_bound -= bound
            (competitive,) = (scores > threshold - remaining_bound).nonzero()
            rows = rows.take(competitive)
            scores = scores.take(competitive)
        return self._ids[rows], scores


class _Vectors(NamedTuple):
    ids: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Vectors":
        terms, weights = (
            field.to_numpy() for field in pc.list_flatten(table["value"]).flatten()
        )
        offsets = sizes_to_offsets(pc.list_value_length(table["value"]).to_numpy())
        return cls(table["id"].to_numpy(), offsets, terms, weights)

    def norms(self) -> np.ndarray:
        """Return each vector's L2 norm, clipped to a minimum of 1."""
        squared_norms = segment_sums(
            self.weights.astype(np.float64) ** 2, self.bounds, np.float64
        )
        return np.sqrt(squared_norms).clip(min=1)


def _search_shard(queries: _Vectors, shard: _Vectors, k: int) -> pa.Table:
    """Return each query's top ``k`` hits in a shard, using the narrowest overflow-safe dtype."""

    @cache
    def get_windows(score_type: type) -> list[PostingWindow]:
        return _build_posting_windows(
            shard._replace(weights=shard.weights.astype(score_type)), queries.terms
        )

    hits = [np.empty((3, 0), np.int64)]
    score_bounds = queries.norms() * shard.norms().max(initial=1)
    for query_id, score_bound, (start, end) in zip(
        queries.ids, score_bounds, pairwise(queries.bounds)
    ):
        query = dict(
            zip(queries.terms[start:end].tolist(), queries.weights[start:end].tolist())
        )
        ids = scores = np.empty(0, np.int64)
        for window in get_windows(
            np.int32
            if score_bound < 2**30
            else np.int64 if score_bound < 2**62 else object
        ):
            # Later rows have larger ids and lose ties, so they must strictly exceed the threshold.
            threshold = int(scores[-1]) if len(scores) == k else -np.inf
            new_ids, new_scores = window.above(query, threshold)
            not_self = new_ids != query_id
            ids = np.append(ids, new_ids[not_self])
            scores = np.append(scores, new_scores[not_self])
            top_k = np.argsort(-scores, kind="stable")[:k]
            ids, scores = ids[top_k], scores[top_k]
        scores = scores.clip(-_OVERFLOW_SENTINEL, _OVERFLOW_SENTINEL).astype(np.int64)
        hits.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.concatenate(hits, axis=1)), ["query_id", "vec_id", "score"])


def _build_posting_windows(
    shard: _Vectors, query_terms: np.ndarray
) -> list[PostingWindow]:
    windows, start, size = [], 0, _FIRST_WINDOW
    while start < len(shard.ids):
        offsets = shard.bounds[start : start + size + 1]
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        terms, impacts = (
            array[offsets[0] : offsets[-1]] for array in (shard.terms, shard.weights)
        )
        is_queried = np.isin(terms, query_terms)
        ids = shard.ids[start : start + size]
        windows.append(
            PostingWindow(ids, rows[is_queried], terms[is_queried], impacts[is_queried])
        )
        start = start + size
        size = min(size * _WINDOW_GROWTH, _LARGEST_WINDOW)
    return windows
