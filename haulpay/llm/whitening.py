"""PCA whitening: project embeddings onto their principal components, scaled to unit variance.

The covariance matrix is never materialised. The eigensolver only needs its product with a block of
vectors, which each task computes for its own rows after centring them. The driver receives a
bounded number of arrays, each sized as the dimension times a few blocks of components, so memory
grows with neither the row count nor the square of the dimension.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulpay.llm.jacobi_davidson import (
    Eigenpairs,
    SolverConfig,
    compute_largest_eigenpairs,
)
from haulpay.llm.search_tiles import is_finite_vector
from haulpay.llm.tasks import pack_columns, to_list_array, quoted_col, unpack_columns
from haulpay.llm.vectors import map_vectors, sum_across_partitions
from haulpay.llm.words import from_utf8_bytes, to_utf8_bytes
from haulpay.sources.datasets import scratch_scope, stage

_VALUES_PER_TASK = 1 << 24


@dataclass(frozen=True)
class WhiteningModel:
    """A PCA whitening model fitted on ``count`` vectors.

    Attributes:
        count: The number of fitted vectors, used as the covariance divisor.
        origin: One of the fitted vectors. The mean is ``origin + offset``; storing them separately
            avoids precision loss when centring vectors that are far from zero.
        offset: The mean relative to ``origin``.
        components: The eigenpairs of the covariance matrix.
        total_variance: The trace of the covariance matrix.
        identity_error: The maximum absolute difference between the covariance of the whitened
            training vectors and the identity matrix, measured in a separate pass.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    components: Eigenpairs
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.components.values / self.total_variance


@scratch_scope()
def fit_whitening(
    rows: DataFrame,
    components: int,
    column: str = "embedding",
    search: SolverConfig = SolverConfig(),
) -> WhiteningModel:
    """Fit the top ``components`` principal components of ``column`` to double precision.

    Vectors that are null or contain a null or non-finite value are ignored. Duplicate rows are each
    counted, short vectors are zero-padded to the longest, and other columns are ignored.
    Zero-variance directions cannot be whitened and are omitted, so empty input or a single vector
    gives no components. Repeated eigenvalues get an arbitrary orthonormal basis of their
    eigenspace. Each component's largest-magnitude entry is positive.
    """
    vectors = _select_finite_vectors(rows, column, keep=()).select("vector")
    count, dim, min_vector = vectors.selectExpr(
        "count(*)", "max(size(vector))", "min(vector)"
    ).first()
    dim, min_vector, divisor = dim or 0, min_vector or [], max(count, 1)
    origin = np.pad(np.array(min_vector, np.float64), (0, dim - len(min_vector)))
    # The staged copy is scanned dozens of times, so coalesce it to avoid many small files.
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    vectors = vectors.coalesce(max(parallelism, count * dim // _VALUES_PER_TASK))
    packed_df = stage(
        map_vectors(
            vectors,
            dim,
            "packed binary",
            lambda matrix: _serialize_matrix(matrix - origin),
        )
    )

    def compute_mean(
        sum_batch: Callable[[np.ndarray], np.ndarray], *shape: int
    ) -> np.ndarray:
        def iter_batch_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            return (
                sum_batch(_deserialize_matrix(batch["packed"], dim))
                for batch in batches
            )

        return sum_across_partitions(packed_df, iter_batch_sums, shape) / divisor

    offset = compute_mean(lambda matrix: matrix.sum(axis=0), dim)

    def multiply_covariance(block: np.ndarray) -> np.ndarray:
        def compute_partial_product(matrix: np.ndarray) -> np.ndarray:
            centred = matrix - offset
            return centred.T @ (centred @ block)

        return compute_mean(compute_partial_product, *block.shape)

    eigenpairs = _normalize_eigenvector_signs(
        compute_largest_eigenpairs(multiply_covariance, dim, components, search)
    )
    projection = _projection_matrix(eigenpairs)
    identity = np.eye(len(eigenpairs.values)).ravel()

    def sum_second_moments(matrix: np.ndarray) -> np.ndarray:
        centred = matrix - offset
        whitened = centred @ projection
        return np.append(whitened.T @ whitened, np.square(centred).sum())

    moments = compute_mean(sum_second_moments, len(identity) + 1)
    identity_error = abs(moments[:-1] - identity).max(initial=0)
    return WhiteningModel(
        count, origin, offset, eigenpairs, float(moments[-1]), float(identity_error)
    )


def whiten(
    rows: DataFrame,
    model: WhiteningModel,
    column: str = "embedding",
    keep: Sequence[str] = ("vec_id",),
) -> DataFrame:
    """Return the ``keep`` columns and ``whitened``, an array with one value per component.

    Rows whose vector is null or contains a null or non-finite value are dropped. Vectors are
    truncated or zero-padded to the fitted dimension. Null and duplicate ids pass through, empty
    input returns no rows, and ``whitened`` overwrites a ``keep`` column of the same name.
    """
    origin = model.origin
    offset = model.offset
    projection = _projection_matrix(model.components)

    def project(matrix: np.ndarray) -> list:
        whitened = (matrix - origin - offset) @ projection
        return [
            to_list_array(
                np.arange(len(matrix) + 1) * whitened.shape[1], whitened.ravel()
            )
        ]

    vectors = _select_finite_vectors(rows, column, keep)
    projected_df = map_vectors(vectors, len(origin), "whitened array<double>", project)
    return projected_df.select(unpack_columns(keep, {"whitened": F.col("whitened")}))


def _select_finite_vectors(
    rows: DataFrame, column: str, keep: Sequence[str]
) -> DataFrame:
    vector = quoted_col(column).cast("array<double>")
    return rows.filter(is_finite_vector(vector)).select(
        pack_columns(keep), vector.alias("vector")
    )


def _projection_matrix(eigenpairs: Eigenpairs) -> np.ndarray:
    return eigenpairs.vectors / np.sqrt(eigenpairs.values)


def _normalize_eigenvector_signs(eigenpairs: Eigenpairs) -> Eigenpairs:
    signs = [np.sign(vector[abs(vector).argmax()]) for vector in eigenpairs.vectors.T]
    return eigenpairs._replace(vectors=eigenpairs.vectors * signs)


def _serialize_matrix(matrix: np.ndarray) -> list:
    """Serialise rows to binary, which Spark copies to Python in bulk rather than per element."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    return [from_utf8_bytes(offsets, matrix.ravel()).view(pa.binary())]


def _deserialize_matrix(packed: pa.Array, dim: int) -> np.ndarray:
    data, _ = to_utf8_bytes(packed.cast(pa.binary()))
    return data.view(np.float64).reshape(len(packed), dim)
