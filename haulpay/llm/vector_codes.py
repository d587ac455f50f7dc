"""Compress integer vectors to one byte per subvector using product quantisation.

Each vector is split into equal-length subvectors, and each is replaced by the index of the nearest
centroid in its codebook, found with a ``Gnat`` index. Codebooks are trained on all rows with
Lloyd's algorithm (k-means). All arithmetic uses exact integers, so codes are deterministic across
partitionings and machines.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulpay.llm.gnat import Gnat, NearestMatches
from haulpay.llm.tasks import pack_columns, quoted_col, unpack_columns
from haulpay.llm.vectors import map_vectors, iter_matrix_batches, sum_across_partitions
from haulpay.llm.words import from_utf8_bytes, to_utf8_bytes

_MAX_SQUARED_ERROR = 2**63 - 1


def train_codebooks(
    df: DataFrame,
    parts: int = 8,
    entries: int = 256,
    rounds: int = 6,
    column: str = "vector",
) -> np.ndarray:
    """Train codebooks of shape ``(parts, entries, subvector length)``.

    Each round scans the input once, so stage it first if it is expensive to compute.

    Centroids are initialised from the vectors with the smallest ``vec_id`` (nulls last, ties broken
    by vector). Each round assigns every subvector to its nearest centroid, the lower index on a
    tie, and updates each centroid to the floor of its cluster mean. Centroids of empty clusters are
    unchanged.

    Vectors that are null or contain a null are ignored, and duplicate rows are each counted.
    Vectors are zero-padded to the smallest multiple of ``parts`` that fits the longest. With fewer
    vectors than ``entries`` there is one centroid per vector, so empty input gives empty codebooks.
    Other columns are ignored.
    """
    if parts < 1 or not 1 <= entries <= 256:
        raise ValueError(
            "parts must be at least 1, and entries from 1 to 256 to fit in a byte"
        )
    vectors = _select_non_null_vectors(df, column, F.col("vec_id"))
    subvector_dim = -(-(vectors.agg(F.max(F.size("vector"))).first()[0] or 0) // parts)
    seeds = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").take(entries)
    padded_seeds = [
        seed.vector + [0] * (parts * subvector_dim - len(seed.vector)) for seed in seeds
    ]
    codebooks = (
        np.array(padded_seeds, np.int64)
        .reshape(len(seeds), parts, subvector_dim)
        .swapaxes(0, 1)
    )
    for _ in range(rounds if seeds else 0):
        codebooks = _update_centroids(vectors.select("vector"), codebooks)
    return codebooks


def encode_vectors(
    df: DataFrame,
    codebooks: np.ndarray,
    column: str = "vector",
    keep: Sequence[str] = ("vec_id",),
) -> DataFrame:
    """Return the ``keep`` columns, ``code`` (one byte per subvector) and its squared ``error``.

    Ties resolve to the lower index, and ``error`` is null if it overflows 64 bits. Rows whose
    vector is null or contains a null are dropped, as are all rows if the codebooks are empty.
    Vectors are truncated or zero-padded to the trained dimension. Null and duplicate ids pass
    through, and output columns overwrite ``keep`` columns of the same name.
    """
    parts, entries, subvector_dim = codebooks.shape
    trees = [Gnat(codebook) for codebook in codebooks]

    def encode(matrix: np.ndarray) -> list:
        assignments = [matches for _, matches in _assign_to_centroids(matrix, trees)]
        codes = np.stack([matches.indexes for matches in assignments], axis=1).astype(
            np.uint8
        )
        errors = sum(matches.distances.astype(object) for matches in assignments)
        errors[errors > _MAX_SQUARED_ERROR] = None
        offsets = np.arange(len(matrix) + 1) * parts
        return [from_utf8_bytes(offsets, codes.ravel()).view(pa.binary()), errors]

    vectors = _select_non_null_vectors(df, column, pack_columns(keep)).filter(
        F.lit(entries > 0)
    )
    encoded_df = map_vectors(
        vectors, parts * subvector_dim, "code binary, error long", encode
    )
    return encoded_df.select(
        unpack_columns(keep, {name: F.col(name) for name in ("code", "error")})
    )


def decode_vectors(
    df: DataFrame, codebooks: np.ndarray, keep: Sequence[str] = ("vec_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the ``vector`` decoded from ``code``, dropping null codes."""
    parts, _, subvector_dim = codebooks.shape

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, _ = to_utf8_bytes(batch["code"].cast(pa.binary()))
            values = codebooks[
                np.arange(parts), codes.reshape(len(batch), parts)
            ].ravel()
            vectors = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * parts * subvector_dim, values
            )
            yield batch.append_column("vector", vectors).drop_columns(["code"])

    encoded_df = df.filter(F.col("code").isNotNull()).select(pack_columns(keep), "code")
    schema = encoded_df.select(
        "carried", F.lit(None).cast("array<long>").alias("vector")
    ).schema
    return encoded_df.mapInArrow(decode, schema).select(
        unpack_columns(keep, {"vector": F.col("vector")})
    )


def _select_non_null_vectors(
    df: DataFrame, column: str, passthrough_col: Column
) -> DataFrame:
    vector = quoted_col(column).cast("array<long>")
    return df.filter(F.forall(vector, F.isnotnull)).select(
        passthrough_col, vector.alias("vector")
    )


def _assign_to_centroids(
    matrix: np.ndarray, trees: list[Gnat]
) -> Iterator[tuple[np.ndarray, NearestMatches]]:
    for subvectors, tree in zip(
        np.split(matrix, len(trees), axis=1), trees, strict=True
    ):
        yield subvectors, tree.nearest(subvectors)


def _update_centroids(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Run one Lloyd iteration. Tasks return per-centroid sums and counts, so no vector is shuffled."""
    parts, entries, subvector_dim = codebooks.shape
    trees = [Gnat(codebook) for codebook in codebooks]

    def compute_cluster_stats(
        subvectors: np.ndarray, matches: NearestMatches
    ) -> np.ndarray:
        sums = np.zeros((entries, subvector_dim), matches.distances.dtype)
        np.add.at(sums, matches.indexes, subvectors.astype(sums.dtype))
        return np.column_stack([sums, np.bincount(matches.indexes, minlength=entries)])

    def iter_batch_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, matrix in iter_matrix_batches(batches, parts * subvector_dim):
            yield np.stack(
                [
                    compute_cluster_stats(*assignment)
                    for assignment in _assign_to_centroids(matrix, trees)
                ]
            )

    totals = sum_across_partitions(
        vectors, iter_batch_stats, (parts, entries, subvector_dim + 1), exact=True
    )
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks).astype(
        np.int64
    )
