import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from haulpay.llm import queries
from haulpay.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from haulpay.llm.maxscore import PostingList, PostingWindow, quantise, search_top_k
from haulpay.llm.neighbours import (
    build_index,
    find_exact_neighbours,
    find_nearest_neighbours,
    tune_probes_for_recall,
)
from haulpay.llm.search_tiles import TileSize
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    connect_duckdb,
    make_dataframe,
    read_rows,
    write_table,
)

SPARSE_VECTORS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "weights": pa.map_(pa.int64(), pa.int64())}
)
EDGE_CASE_VECTORS = [
    (0, [1.0, 0.5]),
    (0, [1.0, 0.5]),
    (1, [-0.25]),
    (2, [0.5, 0.5, 9.0]),
    (3, [0.5, 0.5, 9.0]),
    (4, [0.0, 0.0]),
    (5, []),
    (20, None),
    (40, [1.0, None]),
    (60, [float("nan"), 1.0]),
    (80, [float("-inf"), 1.0]),
    (None, [1.0, 1.0]),
]


def brute_force_top_k(query_ids, vectors: dict, score_fn, k: int) -> list[dict]:
    hits = []
    for query_id in query_ids:
        scored = sorted(
            (-score_fn(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(scored[:k], 1):
            hits.append(
                {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": vec_id,
                    "score": -neg_score,
                }
            )
    return hits


def collect_sorted_hits(df) -> list[tuple]:
    return sorted(tuple(row.values()) for row in collect_rows(df))


@pytest.mark.parametrize("largest", [2, 10**6])
def test_maxscore_is_exact_across_windows_shards_and_ties(spark, largest):
    rng = random.Random(largest)
    term_lists = (
        [0, 1, *rng.sample(range(2, 60), 4)][: rng.randint(0, 9)] for _ in range(2500)
    )
    vectors = {
        n: {t: rng.randint(-largest, largest) for t in terms}
        for n, terms in enumerate(term_lists)
    }
    vectors_df = make_dataframe(
        spark, [(n, list(v.items())) for n, v in vectors.items()], SPARSE_VECTORS_SCHEMA
    )
    hits_df = search_top_k(
        vectors_df.filter("vec_id % 50 = 0"),
        vectors_df,
        7,
        TileSize(queries=20, rows=1300),
    )

    def sparse_dot(query, vector):
        return sum(weight * vector.get(term, 0) for term, weight in query.items())

    assert_same_rows(
        hits_df, brute_force_top_k(range(0, 2500, 50), vectors, sparse_dot, 7)
    )


def test_non_essential_lists_are_only_probed_for_competitive_rows(monkeypatch):
    calls = []
    for name in ("traverse", "probe"):

        def spy(
            postings, argument, *args, name=name, method=getattr(PostingList, name)
        ):
            calls.append((name, postings.highest, np.size(argument)))
            return method(postings, argument, *args)

        monkeypatch.setattr(PostingList, name, spy)
    postings = [
        (0, 7, 9),
        (0, 8, 2),
        (0, 9, 1),
        (1, 7, 8),
        (1, 9, 1),
        (2, 8, 2),
        (3, 9, 1),
    ]
    window = PostingWindow(np.array([10, 11, 12, 13]), *np.array(postings).T)
    ids, scores = window.above({7: 1, 8: 1, 9: 1}, threshold=9)
    assert (ids.tolist(), scores.tolist()) == ([10], [12])
    assert calls == [("traverse", 9, 1), ("probe", 2, 2), ("probe", 1, 1)]


def test_maxscore_handles_edge_case_vectors(spark):
    vectors_df = quantise(
        make_dataframe(
            spark, EDGE_CASE_VECTORS, EMBEDDINGS_SCHEMA, clashing="id value weights"
        ),
        4,
    )
    hits = collect_sorted_hits(
        search_top_k(vectors_df.filter("vec_id % 20 = 0"), vectors_df, 20)
    )
    assert hits == [
        (0, 1, 2, 12),
        (0, 2, 3, 12),
        (0, 3, 4, 0),
        (0, 4, 5, 0),
        (0, 5, 1, -4),
    ]


def test_maxscore_raises_only_when_returned_score_overflows(spark):
    vectors = [(0, [1e8, 0]), (1, [0.5, 0.5]), (2, [0.25, 1]), (3, [-1e8, 0])]
    vectors_df = quantise(make_dataframe(spark, vectors, EMBEDDINGS_SCHEMA), 64)
    hits = collect_sorted_hits(
        search_top_k(vectors_df.filter("vec_id = 0"), vectors_df, 2)
    )
    assert hits == [(0, 1, 1, 64 * 10**8 * 32), (0, 2, 2, 64 * 10**8 * 16)]
    with pytest.raises(SparkRuntimeException, match="too large"):
        search_top_k(vectors_df.filter("vec_id = 0"), vectors_df, 3).collect()


def test_maxscore_query_matches_reference_sql(spark, small_dir):
    expected = fetch_sql_rows(
        connect_duckdb(small_dir, "embeddings"), queries.HIGHEST_INNER_PRODUCTS_SQL
    )
    assert_same_rows(queries.highest_inner_products(spark, small_dir), expected)


def test_hadamard_transform_matches_sylvester_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert np.allclose(
        hadamard_transform(np.eye(8)), np.kron(h2, np.kron(h2, h2)) / 8**0.5
    )


def test_probing_starts_at_home_bucket_and_similar_vectors_collide():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(400, 16))
    hasher = CrossPolytopeHash(16, tables=2, bits=7, seed=0)
    home_buckets = hasher.home_buckets(vectors, 1)
    probed_buckets = hasher.probed_buckets(vectors, 1, 1000)
    assert (
        np.array_equal(probed_buckets[:, 0], home_buckets)
        and (np.sort(probed_buckets) == np.arange(128)).all()
    )
    assert np.array_equal(hasher.probed_buckets(vectors, 1, 5), probed_buckets[:, :5])
    perturbed_buckets = hasher.home_buckets(
        1e30 * (vectors + 0.1 * rng.normal(size=vectors.shape)), 1
    )
    assert (perturbed_buckets == home_buckets).mean() > 0.6 and (
        home_buckets[::-1] == home_buckets
    ).mean() < 0.05


def test_skewed_bucket_is_split_without_losing_results(spark):
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate(rng.normal(size=(600, 6)).astype(np.float32).astype(float))
    )
    vectors |= {n: 3 * vectors[0] // 1 for n in range(0, 600, 3)}
    vectors_df = make_dataframe(spark, list(vectors.items()), EMBEDDINGS_SCHEMA)
    index = build_index(vectors_df, tables=2)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    expected = brute_force_top_k(
        range(0, 600, 20), vectors, lambda a, b: float(a @ b), 5
    )
    tile_size = TileSize(queries=16, rows=150)
    assert_same_rows(
        find_nearest_neighbours(index, queries_df, 5, index.hasher.buckets, tile_size),
        expected,
    )
    assert_same_rows(find_exact_neighbours(index, queries_df, 5), expected)


def test_queries_with_fewer_than_k_hits_return_all_valid_candidates(spark):
    vectors_df = make_dataframe(
        spark, EDGE_CASE_VECTORS, EMBEDDINGS_SCHEMA, clashing="id value buckets score"
    )
    hits_df = find_nearest_neighbours(
        build_index(vectors_df, tables=1), vectors_df.filter("vec_id % 20 = 0"), 20, 1
    )
    assert collect_sorted_hits(hits_df) == [
        (0, 1, 2, 0.75),
        (0, 2, 3, 0.75),
        (0, 3, 1, -0.25),
    ]


def test_tuned_probes_give_high_held_out_recall_at_low_cost_for_varied_norms(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(20_000, 64)) * rng.lognormal(0, 0.4, (20_000, 1))
    vectors_df = make_dataframe(
        spark, list(enumerate(matrix.astype(np.float32))), EMBEDDINGS_SCHEMA
    )
    index = build_index(vectors_df)
    probes = tune_probes_for_recall(
        index, vectors_df.filter("vec_id % 100 = 1"), 20, recall=0.95
    )
    hits_df = find_nearest_neighbours(
        index, vectors_df.filter("vec_id % 100 = 0"), 20, probes
    )

    inner_products = matrix[::100] @ matrix.T
    inner_products[np.arange(200), np.arange(200) * 100] = -np.inf
    ground_truth = np.argsort(-inner_products)[:, :20]
    is_relevant = [
        hit["vec_id"] in ground_truth[hit["query_id"] // 100]
        for hit in collect_rows(hits_df)
    ]
    assert (
        sum(is_relevant) >= 0.9 * ground_truth.size and index.share_scored(probes) < 0.2
    )


def test_recall_against_brute_force(spark, small_dir):
    embeddings = read_rows(small_dir, "embeddings")
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in embeddings}
    ground_truth = brute_force_top_k(
        [n for n in vectors if n % 20 == 0], vectors, np.dot, 20
    )
    hits = collect_rows(queries.approximate_neighbours(spark, small_dir))
    pair_scores = {(hit["query_id"], hit["vec_id"]): hit["score"] for hit in hits}
    assert len(pair_scores) == len(ground_truth)
    assert (
        np.mean(
            [(hit["query_id"], hit["vec_id"]) in pair_scores for hit in ground_truth]
        )
        >= 0.95
    )
    assert pair_scores == pytest.approx(
        {(a, b): vectors[a] @ vectors[b] for a, b in pair_scores}, abs=1e-14
    )


@pytest.mark.parametrize(
    "query", [queries.highest_inner_products, queries.approximate_neighbours]
)
def test_handles_empty_table(spark, tmp_path, query):
    assert (
        collect_rows(
            query(spark, write_table(tmp_path, "embeddings", [], EMBEDDINGS_SCHEMA))
        )
        == []
    )
