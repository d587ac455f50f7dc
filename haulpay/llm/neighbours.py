"""Approximate nearest-neighbour search by inner product, using multiprobe cross-polytope LSH.

The buckets of each hash table are partitioned into *cells* of about half a shard each. A query is
shuffled only to the cells containing a bucket it probes, where candidates are scored exactly. The
probe count is tuned empirically: ``tune_probes_for_recall`` compares the index with brute force.

The hash depends only on direction, but the inner product favours vectors with large norms. Rows are
therefore split into *bands* by norm, each with its own buckets and probe count. This lets the few
high-norm rows be probed extensively and the many low-norm rows only lightly.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulpay.llm.cross_polytope import CrossPolytopeHash
from haulpay.llm.search_tiles import (
    TileSize,
    select_top_k_hits,
    is_finite_vector,
    deduplicate_by_id,
    search_tiles,
)
from haulpay.llm.tasks import to_list_array, list_parts, concat_ranges
from haulpay.operators.joins import lookup_found, semi_join, anti_join
from haulpay.sources.datasets import stage

_CELL_KEYS = ["table", "cell"]
_VALUES_PER_CHUNK = 1 << 20
# Conservative upper bound on the relative rounding error of an inner product.
_ROUNDING_TOLERANCE = 1e-11
# Bands start at these norm quantiles, skipping any within this ratio of the previous band's start.
_BAND_QUANTILES = [0.0, *(1 - 0.5**step for step in range(1, 7))]
_BAND_RATIO = 1.02


@dataclass(frozen=True)
class NeighbourIndex:
    """An LSH index of ``size`` rows with ``id``, vector ``value`` and ``buckets`` (one per table).

    ``band_shares`` holds the fraction of rows in each band, in ascending order of norm. Bucket ids
    are numbered consecutively across bands.
    """

    rows: DataFrame
    size: int
    hasher: CrossPolytopeHash
    band_shares: np.ndarray

    def share_scored(self, probes: Sequence[int]) -> float:
        """Return the average number of inner products per query, as a fraction of brute force."""
        return (
            float(self.band_shares @ probes) * self.hasher.tables / self.hasher.buckets
        )


def build_index(
    embeddings: DataFrame, tables: int = 8, rows_per_bucket: int = 32, seed: int = 0
) -> NeighbourIndex:
    """Hash each ``embedding`` into LSH tables sized for about ``rows_per_bucket`` rows per bucket.

    Rows are dropped, from queries too, if ``vec_id`` or the vector is null, or if the vector is
    zero or has a null or non-finite component. Duplicate ids are deduplicated by keeping the
    greatest vector. Shorter vectors are zero-padded, and other columns are ignored.
    """
    vectors = stage(_select_valid_embeddings(embeddings))
    norm = (
        F.aggregate("value", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
        ** 0.5
    )
    agg_exprs = (
        F.count("*"),
        F.max(F.size("value")),
        F.percentile_approx(norm, _BAND_QUANTILES),
    )
    size, dimension, quantiles = vectors.agg(*agg_exprs).first()
    band_starts, band_shares = _compute_norm_bands(quantiles or [0.0])
    bits = max(1, (size // rows_per_bucket).bit_length())
    hasher = CrossPolytopeHash(dimension or 1, tables, bits, seed)

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, hasher.width):
            matrix = _to_matrix(batch["value"], hasher.width)
            buckets = np.stack(
                [hasher.home_buckets(matrix, table) for table in range(tables)], 1
            )
            bands = band_starts.searchsorted(np.linalg.norm(matrix, axis=1), "right")
            buckets += bands[:, None] * hasher.buckets
            bucket_lists = to_list_array(
                np.arange(len(batch) + 1) * tables, buckets.ravel()
            )
            yield batch.append_column("buckets", bucket_lists)

    schema = f"{vectors.schema.toDDL()}, buckets array<long>"
    return NeighbourIndex(
        stage(vectors.mapInArrow(hash_rows, schema)), size, hasher, band_shares
    )


def tune_probes_for_recall(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_size: int = 256,
) -> list[int]:
    """Return each band's probes per table that reach the target ``recall`` at ``k`` most cheaply.

    Recall is measured on up to ``sample_size`` queries against a brute-force search of all rows.
    Only the sampled queries and their neighbours are collected to the driver.
    """
    sampled_queries = stage(
        _select_valid_embeddings(queries).orderBy(F.xxhash64("id")).limit(sample_size)
    )
    ground_truth = _brute_force_search(
        index, sampled_queries, k, TileSize()
    ).selectExpr("query_id", "vec_id AS id")
    neighbours = index.rows.select("id", "buckets").join(
        F.broadcast(stage(ground_truth)), "id"
    )
    neighbours = lookup_found(
        neighbours, sampled_queries.toDF("query_id", "value"), ["query_id"]
    ).toArrow()
    hasher, probes = index.hasher, 1
    _, first_idx, query_idx = np.unique(
        neighbours["query_id"], return_index=True, return_inverse=True
    )
    vectors = _to_matrix(neighbours["value"].take(first_idx), hasher.width)
    bucket_ids = list_parts(neighbours["buckets"])[1].reshape(-1, hasher.tables)
    bands = bucket_ids[:, 0] // hasher.buckets
    home_buckets = bucket_ids % hasher.buckets
    required_probes = np.full(len(home_buckets), np.inf)
    while np.isinf(required_probes).sum() > (1 - recall) / 2 * len(required_probes):
        probes *= 4
        for table in range(hasher.tables):
            is_hit = (
                _compute_probed_buckets(hasher, vectors, table, probes)[query_idx]
                == home_buckets[:, table, None]
            )
            required_probes = np.where(
                is_hit.any(axis=1),
                np.minimum(required_probes, is_hit.argmax(axis=1) + 1),
                required_probes,
            )
    return _allocate_probes(required_probes, bands, index.band_shares, recall)


def find_nearest_neighbours(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    probes: int | Sequence[int],
    tile_size: TileSize = TileSize(queries=16_384, rows=131_072),
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision inner product of the original vectors, with ties broken by
    the smaller id. A query never matches the row with its own id. Queries with fewer than ``k``
    candidates fall back to brute force, so each gets ``k`` results, or all available rows. The
    result is empty if the index or ``queries`` is empty. ``probes`` is one count, or one per band.
    """
    hasher = index.hasher
    num_cells = max(1, ceil(2 * index.size / tile_size.rows))
    queries = stage(_select_valid_embeddings(queries))
    probes_by_band = np.broadcast_to(probes, index.band_shares.shape)
    total_probes = int(probes_by_band.sum())

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(
            batches, total_probes + min(total_probes, num_cells) * hasher.width
        ):
            vectors = _to_matrix(batch["value"], hasher.width)
            for table in range(hasher.tables):
                probed_buckets = _compute_probed_buckets(
                    hasher, vectors, table, int(probes_by_band.max())
                )
                band_buckets = [
                    probed_buckets[:, :n] + band * hasher.buckets
                    for band, n in enumerate(probes_by_band)
                ]
                yield _build_probe_batch(
                    batch, table, np.hstack(band_buckets), num_cells
                )

    def search_tile(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_buckets(
            _TopKRanker(query_block, shard, hasher.width, k), query_block, shard
        )

    schema = f"{queries.schema.toDDL()}, table int, cell long, buckets array<long>"
    routed_queries = queries.mapInArrow(route_queries, schema)
    rows = index.rows.select(
        "id", "value", F.posexplode("buckets").alias("table", "bucket")
    )
    rows = rows.withColumn("cell", F.col("bucket") % num_cells)
    hits = stage(
        select_top_k_hits(
            search_tiles(
                routed_queries, rows, search_tile, "double", tile_size, _CELL_KEYS
            ),
            k,
        )
    )

    complete_query_ids = hits.filter(F.col("rank") == k).select("query_id")
    if (
        incomplete_queries := stage(anti_join(queries, complete_query_ids.toDF("id")))
    ).isEmpty():
        return hits
    return semi_join(hits, complete_query_ids).union(
        _brute_force_search(index, incomplete_queries, k, tile_size)
    )


def find_exact_neighbours(
    index: NeighbourIndex, queries: DataFrame, k: int
) -> DataFrame:
    """Run a brute-force version of ``find_nearest_neighbours``, as ground truth for recall."""
    return _brute_force_search(
        index, stage(_select_valid_embeddings(queries)), k, TileSize()
    )


class _TopKRanker:
    """Tracks the top ``k`` rows for each query in a tile.

    Matrix multiplication is only used to shortlist candidates, because its rounding depends on a
    row's position. Candidates are then rescored pairwise, so equal vectors tie exactly and a pair
    gets the same score in every hash table.
    """

    def __init__(self, queries: pa.Table, rows: pa.Table, width: int, k: int) -> None:
        self._query_ids = queries["id"].to_numpy()
        self._row_ids = rows["id"].to_numpy()
        self._queries = _to_matrix(queries["value"], width)
        self._rows = _to_matrix(rows["value"], width)
        max_norm = np.einsum("ij,ij->i", self._rows, self._rows).max(initial=0) ** 0.5
        self._margins = (
            _ROUNDING_TOLERANCE * max_norm * np.linalg.norm(self._queries, axis=1)
        )
        self._floors = np.full(len(queries), -np.inf)
        self._pairs = np.empty((2, 0), np.intp)
        self._scores = np.empty(0)
        self._shortlist, self._waiting, self._k = [], 0, k

    def compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        """Score all pairs of the given query and row indices, and shortlist top-k candidates."""
        matrix = self._rows[rows].T
        chunk_size = 1 + _VALUES_PER_CHUNK // (1 + len(rows))
        for start in range(0, len(queries), chunk_size):
            query_chunk = queries[start : start + chunk_size]
            products = self._queries[query_chunk] @ matrix
            thresholds = self._floors[query_chunk]
            if len(rows) > 4 * self._k:
                next_best = np.partition(products, -self._k - 1)[:, -self._k - 1]
                thresholds = np.maximum(
                    thresholds, next_best - self._margins[query_chunk]
                )
            query_idx, row_idx = np.nonzero(products >= thresholds[:, None])
            self._shortlist.append(np.stack([query_chunk[query_idx], rows[row_idx]]))
            self._waiting += len(row_idx)
            if self._waiting > 2 * self._k * len(self._floors):
                self._rerank()

    def hits(self) -> pa.Table:
        self._rerank()
        ids = [self._query_ids[self._pairs[0]], self._row_ids[self._pairs[1]]]
        return pa.table([*ids, self._scores], ["query_id", "vec_id", "score"])

    def _rerank(self) -> None:
        candidates = np.concatenate([self._pairs[:, :0], *self._shortlist], axis=1)
        candidates = candidates[
            :, self._query_ids[candidates[0]] != self._row_ids[candidates[1]]
        ]
        chunks = np.array_split(
            candidates,
            1 + candidates.size * self._rows.shape[1] // _VALUES_PER_CHUNK,
            axis=1,
        )
        exact_scores = [
            (self._queries[query_idx] * self._rows[row_idx]).sum(axis=1)
            for query_idx, row_idx in chunks
        ]
        pairs = np.hstack([self._pairs, candidates])
        scores = np.concatenate([self._scores, *exact_scores])
        order = np.lexsort((self._row_ids[pairs[1]], -scores, pairs[0]))
        sorted_query_idx = pairs[0, order]
        ranks = np.arange(len(order)) - sorted_query_idx.searchsorted(sorted_query_idx)
        is_kth = ranks == self._k - 1
        self._floors[sorted_query_idx[is_kth]] = (
            scores[order[is_kth]] - self._margins[sorted_query_idx[is_kth]]
        )
        top_k_idx = order[ranks < self._k]
        self._pairs, self._scores = pairs[:, top_k_idx], scores[top_k_idx]
        self._shortlist, self._waiting = [], 0


def _compute_norm_bands(norm_quantiles: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower bound of each band after the first, and every band's fraction of rows."""
    start_indices = [0]
    for i, norm in enumerate(norm_quantiles):
        if norm > _BAND_RATIO * norm_quantiles[start_indices[-1]]:
            start_indices.append(i)
    return np.take(norm_quantiles, start_indices)[1:], np.diff(
        np.take(_BAND_QUANTILES, start_indices), append=1
    )


def _allocate_probes(
    required_probes: np.ndarray,
    bands: np.ndarray,
    band_shares: np.ndarray,
    recall: float,
) -> list[int]:
    """Greedily add probes to the band that gains the most neighbours per row scored."""
    probes = np.ones(len(band_shares))
    while (is_found := required_probes <= probes[bands]).sum() < recall * len(
        required_probes
    ):
        candidates = []
        for band, share in enumerate(band_shares):
            probe_counts = np.sort(required_probes[(bands == band) & ~is_found])
            gains = np.arange(1, len(probe_counts) + 1) / (
                (probe_counts - probes[band]) * share
            )
            candidates += zip(
                gains, probe_counts, [band] * len(probe_counts), strict=True
            )
        _, new_probe_count, band = max(candidates)
        probes[band] = new_probe_count
    return probes.astype(int).tolist()


def _select_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    # Keep float32 input in single precision, which halves the size of every shuffle.
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = (
        F.col("embedding") if is_float32 else F.col("embedding").cast("array<double>")
    )
    valid_df = embeddings.filter(
        is_finite_vector(vector) & F.exists(vector, lambda x: x != 0)
    )
    return deduplicate_by_id(valid_df, vector)


def _brute_force_search(
    index: NeighbourIndex, queries: DataFrame, k: int, tile_size: TileSize
) -> DataFrame:
    width = index.hasher.width

    def search_tile(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        ranker = _TopKRanker(query_block, shard, width, k)
        ranker.compare(np.arange(len(query_block)), np.arange(len(shard)))
        return ranker.hits()

    return select_top_k_hits(
        search_tiles(
            queries, index.rows.drop("buckets"), search_tile, "double", tile_size
        ),
        k,
    )


def _search_buckets(
    ranker: _TopKRanker, query_block: pa.Table, shard: pa.Table
) -> pa.Table:
    offsets, probed_buckets = list_parts(query_block["buckets"])
    query_idx = np.repeat(np.arange(len(query_block)), np.diff(offsets))
    rows_by_bucket = _group_indices_by_value(shard["bucket"].to_numpy())
    for bucket, probe_idx in _group_indices_by_value(probed_buckets).items():
        if bucket in rows_by_bucket:
            ranker.compare(query_idx[probe_idx], rows_by_bucket[bucket])
    return ranker.hits()


def _build_probe_batch(
    queries: pa.RecordBatch, table: int, probed_buckets: np.ndarray, num_cells: int
) -> pa.RecordBatch:
    """Build one row per (query, cell) pair, listing the buckets to probe in that cell."""
    query_cell_keys = (
        np.arange(len(queries))[:, None] * num_cells + probed_buckets % num_cells
    ).ravel()
    order = np.argsort(query_cell_keys, kind="stable")
    unique_keys, starts = np.unique(query_cell_keys[order], return_index=True)
    query_idx, cell_ids = np.divmod(unique_keys, num_cells)
    buckets = to_list_array(
        np.append(starts, len(order)), probed_buckets.ravel()[order]
    )
    columns = [
        *queries.take(query_idx).columns,
        np.full(len(cell_ids), table, np.int32),
        cell_ids,
        buckets,
    ]
    return pa.record_batch(
        columns, names=[*queries.schema.names, *_CELL_KEYS, "buckets"]
    )


def _compute_probed_buckets(
    hasher: CrossPolytopeHash, vectors: np.ndarray, table: int, probes: int
) -> np.ndarray:
    chunk_size = max(1, _VALUES_PER_CHUNK // (probes * min(probes, 2 * hasher.width)))
    chunks = np.split(vectors, range(chunk_size, len(vectors), chunk_size))
    return np.concatenate(
        [hasher.probed_buckets(chunk, table, probes) for chunk in chunks]
    )


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values, kind="stable")
    unique_values, starts = np.unique(values[order], return_index=True)
    return dict(zip(unique_values.tolist(), np.split(order, starts)[1:], strict=True))


def _split_batches(
    batches: Iterator[pa.RecordBatch], values_per_row: int
) -> Iterator[pa.RecordBatch]:
    chunk_size = max(1, _VALUES_PER_CHUNK // values_per_row)
    return (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding or truncating each row to ``width``.

    Truncation is safe because any extra components would be multiplied by zeros in the index.
    """
    offsets, values = list_parts(vectors)
    sizes = np.diff(offsets).clip(max=width)
    if sizes.sum() < len(values):
        values = values[concat_ranges(offsets[:-1], sizes)]
    matrix = np.zeros((len(sizes), width))
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix
