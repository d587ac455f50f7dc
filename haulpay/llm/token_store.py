"""Write a corpus as one stream of token ids in compressed binary shards, and read it back.

A store is a directory with ``shards/*.pfor`` and a Parquet ``manifest``, which lists each shard's
``file``, ``start`` offset in the stream and ``n_tokens``. The shard layout is:

1. Token ids, encoded as ``frame_of_reference`` blocks. The last block is padded.
2. Block index: the start of each block and the end of the last one, as 64-bit byte offsets.
3. One record per document: its id, a null flag for the id, and its token count.
4. Footer: the block count, the document count and the format's magic bytes.

Each task attempt writes to a unique file name, and shards are committed only by the manifest,
which is written last. A lost executor can leave an orphaned file but cannot corrupt the store.
"""

from collections.abc import Iterator
from itertools import accumulate, chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulpay.llm.frame_of_reference import BLOCK_SIZE, pack_blocks, unpack_blocks
from haulpay.llm.tasks import split_by_size, sizes_to_offsets, text_column, text_slices
from haulpay.llm.tokenization import make_encoder_factory, serialize_token_ids
from haulpay.sources.datasets import (
    archive_previous_attempt,
    read_dataset,
    write_dataset,
)
from haulpay.sources.filesystem import task_filesystem

_FORMAT_MAGIC = b"PFORTOK1"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])
_FOOTER_DTYPE = np.dtype([("blocks", "<i8"), ("documents", "<i8"), ("format", "S8")])
_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string(), "start": pa.int64(), "n_tokens": pa.int64()}
)
_TOKENS_PER_READ = 1 << 20


class ShardWriter:
    """Appends documents to a shard, holding only its index in memory."""

    def __init__(self, sink: pa.NativeFile, percentile: float) -> None:
        self._sink, self._percentile = sink, percentile
        self._waiting = np.empty(0, np.uint32)
        self._block_sizes: list[np.ndarray] = []
        self._documents: list[np.ndarray] = []

    def add(
        self, doc_ids: pa.Array, offsets: np.ndarray, token_ids: np.ndarray
    ) -> None:
        records = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        records["doc_id"] = doc_ids.fill_null(0)
        records["is_null"] = doc_ids.is_null()
        records["n_tokens"] = np.diff(offsets)
        self._documents.append(records)
        self._write_blocks(np.concatenate([self._waiting, token_ids]))

    def finish(self) -> int:
        """Flush buffered tokens, write the shard metadata, and return the total token count."""
        self._write_blocks(
            np.pad(self._waiting, (0, -len(self._waiting) % BLOCK_SIZE), "edge")
        )
        index = sizes_to_offsets(np.concatenate(self._block_sizes)).astype("<i8")
        documents = np.concatenate(self._documents)
        footer = np.array(
            (len(index) - 1, len(documents), _FORMAT_MAGIC), _FOOTER_DTYPE
        )
        for section in (index, documents, footer):
            self._sink.write(section.tobytes())
        return int(documents["n_tokens"].sum())

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        full_blocks, self._waiting = np.split(
            token_ids, [len(token_ids) - len(token_ids) % BLOCK_SIZE]
        )
        data, sizes = pack_blocks(full_blocks, self._percentile)
        self._sink.write(data)
        self._block_sizes.append(sizes)


class ShardReader:
    """Provides random access to a shard's token ids. ``documents`` holds its document records."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        footer_offset = source.size() - _FOOTER_DTYPE.itemsize
        if (
            footer_offset < 0
            or (footer := self._read(footer_offset, 1, _FOOTER_DTYPE)[0])["format"]
            != _FORMAT_MAGIC
        ):
            raise ValueError("not a complete token shard")
        documents_offset = (
            footer_offset - footer["documents"] * _DOCUMENT_DTYPE.itemsize
        )
        self.documents = self._read(
            documents_offset, footer["documents"], _DOCUMENT_DTYPE
        )
        self._index_at = documents_offset - (footer["blocks"] + 1) * 8

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        start_block = start // BLOCK_SIZE
        end_block = -(-end // BLOCK_SIZE)
        index = self._read(
            self._index_at + start_block * 8,
            end_block - start_block + 1,
            np.dtype("<i8"),
        )
        data = self._read(index[0], index[-1] - index[0], np.dtype(np.uint8))
        return unpack_blocks(data, index[:-1] - index[0])[start % BLOCK_SIZE :][
            : end - start
        ]

    def _read(self, offset: int, count: int, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(count * dtype.itemsize, offset), dtype
        )


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = 90,
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write the ids sorted by ``doc_id``.

    Writes one shard per shuffle partition. A null or empty text is stored as just ``end_id``. Null
    ids sort first, ties are broken by a hash of the text, and duplicate rows are retained. Other
    columns are ignored, and empty input produces a store with no shards. Raises
    ``FileExistsError`` if ``store_dir`` already contains a complete store, but a directory left by
    an interrupted run can be reused.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    spark = docs.sparkSession
    filesystem, root = task_filesystem(spark, store_dir)
    if (
        filesystem.get_file_info(f"{root}/manifest/_SUCCESS").type
        != fs.FileType.NotFound
    ):
        raise FileExistsError(f"{store_dir} already holds a token store")
    filesystem.create_dir(f"{root}/shards")
    get_encoder = make_encoder_factory(spark, tokenizer_path, end_id)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        filename = f"{TaskContext.get().partitionId():010}-{uuid4().hex}.pfor"
        with filesystem.open_output_stream(f"{root}/shards/{filename}") as sink:
            writer = ShardWriter(sink, percentile)
            for rows, texts in chain.from_iterable(
                map(text_slices, chain([first_batch], batches))
            ):
                writer.add(rows["doc_id"], *get_encoder()(texts))
            n_tokens = writer.finish()
        yield pa.record_batch({"file": [filename], "n_tokens": [n_tokens]})

    sort_keys = ["doc_id", F.xxhash64("text")]
    df = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_column())
    df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    # This collects only one small row per task. File names sort in partition order.
    shards = sorted(df.mapInArrow(write_shard, "file string, n_tokens long").collect())
    sizes = [shard.n_tokens for shard in shards]
    starts = list(accumulate(sizes, initial=0))[:-1]
    manifest = pa.table(
        [[shard.file for shard in shards], starts, sizes], schema=_MANIFEST_SCHEMA
    )
    archive_previous_attempt(spark, store_dir, "manifest")
    write_dataset(spark.createDataFrame(manifest).coalesce(1), store_dir, "manifest")


def read_token_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` stream offset, ``n_tokens`` and ``tokens``.

    ``tokens`` holds the token ids as little-endian unsigned 32-bit integers.
    """
    filesystem, root = task_filesystem(spark, store_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{root}/shards/{entry['file']}") as source:
                yield from _iter_document_batches(ShardReader(source), entry["start"])

    manifest = read_dataset(spark, f"{store_dir}/manifest")
    shards = manifest.repartition(max(1, manifest.count()))
    return shards.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, tokens binary"
    )


def _iter_document_batches(
    reader: ShardReader, shard_start: int
) -> Iterator[pa.RecordBatch]:
    doc_offsets = sizes_to_offsets(reader.documents["n_tokens"])
    for start, end in split_by_size(reader.documents["n_tokens"], _TOKENS_PER_READ):
        records = reader.documents[start:end]
        offsets = doc_offsets[start : end + 1]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    records["doc_id"].copy(), mask=records["is_null"].copy()
                ),
                "start": shard_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "tokens": serialize_token_ids(
                    offsets - offsets[0], reader.ids(offsets[0], offsets[-1])
                ),
            }
        )
