"""Run NumPy and Arrow code over a DataFrame's text column, in slices of bounded size."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SLICE_BYTES = 3 << 20


def text_column() -> Column:
    """Return the ``text`` column of a document table, cast to string."""
    return F.col("text").cast("string").alias("text")


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def pack_columns(names: Sequence[str]) -> Column:
    """Pack columns into a single ``carried`` struct to avoid column name collisions."""
    fields = (quoted_col(name).alias(f"_{name}") for name in names)
    return F.struct(F.lit(0).alias("never_empty"), *fields).alias("carried")


def unpack_columns(
    names: Sequence[str], overrides: Mapping[str, Column]
) -> list[Column]:
    """Unpack a ``pack_columns`` struct. ``overrides`` replace same-named columns or are appended."""
    columns = {name.lower(): F.col("carried")[f"_{name}"].alias(name) for name in names}
    return list(
        (
            columns | {name: value.alias(name) for name, value in overrides.items()}
        ).values()
    )


def map_texts(
    docs: DataFrame,
    keep: Sequence[str],
    schema: str,
    func: Callable[..., Sequence],
    extra_inputs: Sequence[str] = (),
) -> DataFrame:
    """Map each row of ``docs`` to the ``keep`` columns followed by the output columns of ``func``.

    ``func`` receives a slice of whole texts, with nulls replaced by empty strings, and the
    corresponding rows of any ``extra_inputs``. It returns one array per field of ``schema``. An
    output column replaces a ``keep`` column of the same name. Other columns are never read.
    """
    new_schema = StructType.fromDDL(schema)
    replaced = {name.lower() for name in new_schema.names}
    passthrough = [name for name in keep if name.lower() not in replaced]
    # Use positional aliases, since Spark cannot pass every column name to Python.
    aliases = {
        name: f"_{i}"
        for i, name in enumerate((*passthrough, *extra_inputs))
        if name != "text"
    }
    input_df = docs.select(
        *(quoted_col(name).alias(aliases[name]) for name in aliases), text_column()
    )
    passthrough_aliases = [aliases.get(name, name) for name in passthrough]
    types = to_arrow_schema(new_schema).types
    names = [*passthrough_aliases, *new_schema.names]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                results = func(texts, *(rows[aliases[name]] for name in extra_inputs))
                columns = [
                    pa.array(values, dtype)
                    for values, dtype in zip(results, types, strict=True)
                ]
                yield pa.record_batch(
                    [*rows.select(passthrough_aliases).columns, *columns], names=names
                )

    output_schema = StructType(
        [*(input_df.schema[name] for name in passthrough_aliases), *new_schema]
    )
    return input_df.mapInArrow(map_batches, output_schema).toDF(
        *passthrough, *new_schema.names
    )


def text_slices(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Yield ``(rows, texts)`` slices with about ``SLICE_BYTES`` of text, never splitting a text."""
    texts = coerce_valid_utf8(batch["text"])
    for start, end in split_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
        yield batch[start:end], texts[start:end]
        # Arrow's allocator would otherwise retain the slice's buffers, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()


def coerce_valid_utf8(texts: pa.Array) -> pa.StringArray:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    texts = texts.fill_null("").cast(pa.string())
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = texts.view(pa.binary()).to_pylist()
        return pa.array([text.decode(errors="replace") for text in raw], pa.string())
    return texts


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges totalling at most ``limit``. Oversized items get their own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(len(offsets) - 1, dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_parts(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return offsets and flat values, inverting ``to_list_array``. Null lists count as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return sizes_to_offsets(sizes), pc.list_flatten(lists).to_numpy(
        zero_copy_only=False
    )


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for tasks that calls ``factory`` once per Python worker and job."""
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_instance() -> T:
        state = broadcast.value
        if "instance" not in state:
            state["instance"] = cloudpickle.loads(state["build"])()
        return state["instance"]

    return get_instance
