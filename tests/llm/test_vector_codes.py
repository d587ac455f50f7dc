from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulpay.llm import queries
from haulpay.llm.gnat import Gnat
from haulpay.llm.vector_codes import decode_vectors, encode_vectors, train_codebooks
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EMBEDDINGS_SCHEMA, make_dataframe, read_rows, write_table

LABELLED_EMBEDDINGS_SCHEMA = EMBEDDINGS_SCHEMA.append(pa.field("label", pa.int32()))
INTEGER_VECTORS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "vector": pa.list_(pa.int64())}
)
POINTS_STRATEGY = st.lists(
    st.tuples(st.integers(-4, 4), st.integers(-4, 4)), min_size=1, max_size=40
)


def all_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((points.astype(object)[:, None] - entries.astype(object)) ** 2).sum(axis=2)


@settings(deadline=None, max_examples=300)
@given(
    POINTS_STRATEGY,
    POINTS_STRATEGY,
    st.sampled_from([1, 94_906_267, 2**60]),
    st.integers(1, 5),
)
def test_gnat_matches_brute_force_with_ties_at_any_scale(
    entries, points, scale, degree
):
    entries = np.array(entries) * scale
    points = np.array(points) * scale
    points = np.vstack([points, points + [0, 1]])
    distances = all_distances(points, entries)
    result = Gnat(entries, degree).nearest(points)
    assert result.indexes.tolist() == distances.argmin(axis=1).tolist()
    assert result.distances.tolist() == distances.min(axis=1).tolist()


def test_gnat_range_pruning_skips_most_of_large_codebook():
    entries, points = np.random.default_rng(0).integers(-999, 999, (2, 256, 3))
    result = Gnat(entries).nearest(points)
    assert (
        result.indexes.tolist()
        == all_distances(points, entries).argmin(axis=1).tolist()
    )
    assert result.measured.mean() < len(entries) / 4


def reference_codes(embeddings: list[tuple]) -> list[dict]:
    ids, vectors, labels = zip(*sorted(embeddings))
    subspaces = np.split(
        np.floor(4096 * np.array(vectors, float)).astype(int), 8, axis=1
    )
    codebooks = [subvectors[:16].copy() for subvectors in subspaces]
    for subvectors, codebook in zip(subspaces * 6, codebooks * 6):
        nearest = all_distances(subvectors, codebook).argmin(axis=1)
        for entry in set(nearest):
            codebook[entry] = (
                subvectors[nearest == entry].sum(axis=0) // (nearest == entry).sum()
            )
    distances = np.stack(list(map(all_distances, subspaces, codebooks)), axis=1)
    errors = distances.min(axis=2).sum(axis=1)
    error_by_label = Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    digest = sha256(",".join(map(str, np.ravel(codebooks))).encode()).hexdigest()
    return [
        {
            "vec_id": vec_id,
            "code": bytes(code.tolist()).hex(),
            "error": error,
            "label_error": error_by_label[label],
            "codebooks_sha256": digest,
        }
        for vec_id, code, error, label in zip(
            ids, distances.argmin(axis=2), errors, labels
        )
    ]


def test_query_matches_reference_quantisation(spark, small_dir):
    embeddings = [tuple(row.values()) for row in read_rows(small_dir, "embeddings")]
    assert_same_rows(
        queries.compressed_embeddings(spark, small_dir), reference_codes(embeddings)
    )


def test_query_handles_duplicates_ties_null_labels_and_invalid_vectors(spark, tmp_path):
    vectors = np.random.default_rng(1).integers(-2, 2, (60, 16)) / 4096
    vectors[::3], vectors[7] = vectors[0], 2.0**40
    rows = [(n, vector.tolist(), n % 4 or None) for n, vector in enumerate(vectors)]
    invalid_rows = [
        (-1, None, 1),
        (-2, [None] * 16, 1),
        (-3, [float("nan")] * 16),
        (-4, [-1e999] * 16),
    ]
    data_dir = write_table(
        tmp_path,
        "embeddings",
        [*rows[::-1], rows[9], *invalid_rows],
        LABELLED_EMBEDDINGS_SCHEMA,
    )
    assert_same_rows(
        queries.compressed_embeddings(spark, data_dir),
        reference_codes([*rows, rows[9]]),
    )


def test_few_short_vectors_round_trip_exactly_with_column_name_collisions(spark):
    rows = [(None, [1, 2, 3]), (5, [-7]), (5, []), (6, None), (7, [None, 1])]
    vectors_df = make_dataframe(
        spark, rows, INTEGER_VECTORS_SCHEMA, clashing="code carried a.b"
    )
    codebooks = train_codebooks(vectors_df, parts=2, rounds=1)
    assert codebooks.tolist() == [[[0, 0], [-7, 0], [1, 2]], [[0, 0], [0, 0], [3, 0]]]
    encoded_df = encode_vectors(
        vectors_df, codebooks, keep=["vec_id", "code", "carried", "a.b"]
    )
    decoded_rows = collect_rows(
        decode_vectors(encoded_df, codebooks, keep=encoded_df.columns)
    )
    assert sorted(
        (tuple(row.values()) for row in decoded_rows), key=lambda row: row[1]
    ) == [
        (5, b"\0\0", "extra", "extra", 0, [0, 0, 0, 0]),
        (5, b"\1\0", "extra", "extra", 0, [-7, 0, 0, 0]),
        (None, b"\2\2", "extra", "extra", 0, [1, 2, 3, 0]),
    ]
    outlier_df = make_dataframe(spark, [(1, [2**40] * 9)], INTEGER_VECTORS_SCHEMA)
    assert encode_vectors(outlier_df, codebooks).collect() == [(1, b"\2\2", None)]


def test_empty_table_returns_no_rows_and_oversized_codebook_raises(spark, tmp_path):
    data_dir = write_table(tmp_path, "embeddings", [], LABELLED_EMBEDDINGS_SCHEMA)
    assert collect_rows(queries.compressed_embeddings(spark, data_dir)) == []
    with pytest.raises(ValueError, match="fit in a byte"):
        train_codebooks(make_dataframe(spark, [], INTEGER_VECTORS_SCHEMA), entries=257)
