"""Process dense vectors as NumPy matrices within tasks, and sum arrays across partitions."""

from collections.abc import Callable, Iterator
from math import ceil, prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from haulpay.llm.tasks import to_list_array, list_parts, concat_ranges

_MAX_VALUES_PER_CHUNK = 1 << 19
_MAX_SCALED_VALUE = 2.0**62


def quantize_vector(vector: Column, scale: int) -> Column:
    """Return floor(``scale`` * x) for each component x, cast to double first.

    The result is null if the vector is null, or if any component is null, non-finite or exceeds
    2^62 in magnitude after scaling.
    """
    vector = vector.cast("array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x * scale) <= _MAX_SCALED_VALUE)
    return F.when(is_valid, F.transform(vector, lambda x: F.floor(x * scale)))


def iter_matrix_batches(
    batches: Iterator[pa.RecordBatch], dim: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield bounded-size chunks with their ``vector`` matrix, truncated or zero-padded to ``dim``."""
    chunk_size = max(1, _MAX_VALUES_PER_CHUNK // max(1, dim))
    for chunk in (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        offsets, values = list_parts(chunk["vector"])
        sizes = np.diff(offsets)
        if (sizes == dim).all():
            yield chunk, values.reshape(len(chunk), dim)
        else:
            matrix = np.zeros((len(chunk), dim), values.dtype)
            sizes = sizes.clip(max=dim)
            matrix[np.arange(dim) < sizes[:, None]] = values[
                concat_ranges(offsets[:-1], sizes)
            ]
            yield chunk, matrix


def map_vectors(
    df: DataFrame, dim: int, schema: str, compute_columns: Callable[[np.ndarray], list]
) -> DataFrame:
    """Replace ``vector`` with the ``schema`` columns that ``compute_columns`` returns per matrix."""
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, matrix in iter_matrix_batches(batches, dim):
            for field, values in zip(
                arrow_schema, compute_columns(matrix), strict=True
            ):
                chunk = chunk.append_column(field, pa.array(values, field.type))
            yield chunk.drop_columns(["vector"])

    return df.mapInArrow(
        map_batches, StructType([*df.drop("vector").schema, *added_schema])
    )


def sum_across_partitions(
    df: DataFrame,
    iter_terms: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    shape: tuple[int, ...],
    exact: bool = False,
    max_values_per_merge: int = _MAX_VALUES_PER_CHUNK,
) -> np.ndarray:
    """Sum the arrays that ``iter_terms`` yields in all partitions, as Python integers if ``exact``.

    Each task emits its partial sum as one row. These rows are merged by tree aggregation, so no
    task or driver receives more than ``max_values_per_merge`` values, or two arrays if that is more.
    """
    dtype, arrow_type = (
        (object, pa.decimal128(38, 0)) if exact else (np.float64, pa.float64())
    )
    arrow_schema = pa.schema({"task": pa.int64(), "values": pa.list_(arrow_type)})

    def to_record_batch(task_id: int, total: np.ndarray) -> pa.RecordBatch:
        values = to_list_array(
            np.array([0, total.size]), pa.array(total.ravel(), arrow_type)
        )
        return pa.record_batch([[task_id], values], schema=arrow_schema)

    def sum_partials(partial_sums: pa.Table) -> np.ndarray:
        values = pc.list_flatten(partial_sums.sort_by("task")["values"])
        values = list(map(int, values.to_pylist())) if exact else values.to_numpy()
        return np.array(values, dtype).reshape(len(partial_sums), *shape).sum(axis=0)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (term.astype(dtype) for term in iter_terms(batches)), np.zeros(shape, dtype)
        )
        yield to_record_batch(TaskContext.get().partitionId(), total)

    def merge_group(partial_sums: pa.Table) -> pa.Table:
        return pa.table(
            to_record_batch(
                partial_sums["parent"][0].as_py(), sum_partials(partial_sums)
            )
        )

    schema = from_arrow_schema(arrow_schema)
    fan_in = max(2, max_values_per_merge // max(1, prod(shape)))
    partials_df = df.mapInArrow(sum_partition, schema)
    num_partials = df.rdd.getNumPartitions()
    while num_partials > fan_in:
        grouped = partials_df.withColumn(
            "parent", F.floor(F.col("task") / fan_in)
        ).groupBy("parent")
        partials_df = grouped.applyInArrow(merge_group, schema)
        num_partials = ceil(num_partials / fan_in)
    return sum_partials(partials_df.toArrow())
