"""Pack documents into as few training sequences as possible, splitting only oversized documents.

``chunk_documents`` splits documents into pieces, ``pack_pieces`` assigns each piece to a sequence,
and ``assemble_sequences`` concatenates their tokens. Pieces are partitioned into pools of bounded
size, and each pool is bin-packed by an island-model genetic algorithm. Each island is a Spark group
and each epoch is a stage: the shuffle between epochs migrates each island's best packing to the
next island in its pool.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulpay.llm.grouping_ga import Island
from haulpay.llm.tasks import sizes_to_offsets, concat_ranges, text_column, text_slices
from haulpay.llm.tokenization import make_encoder_factory, serialize_token_ids
from haulpay.operators.windows import RunningSums, with_windows
from haulpay.session import task_count
from haulpay.sources.datasets import stage

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, tokens binary"
_SORT_COLUMNS = ("length", "tie", "key")
_PACKING_SCHEMA = "pool long, island int, lengths array<int>, bins array<int>"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Total work grows with the pool count; task memory does not."""

    pool_pieces: int = 16_384
    islands: int = 4
    epochs: int = 3
    population: int = 6
    children_per_epoch: int = 100
    seed: int = 0


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and split into pieces of up to ``capacity``.

    Returns ``doc_id``, ``piece``, the piece's ``start`` offset in its document, its ``length`` and
    its ``tokens`` as little-endian unsigned 32-bit integers. Only a document's first piece can be
    shorter than ``capacity``. A null or empty text yields only ``end_id``. Every row is treated as
    a document, even if its id is null or duplicated, and other columns are ignored.
    """
    get_encoder = make_encoder_factory(docs.sparkSession, tokenizer_path, end_id)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                yield _build_piece_batch(
                    rows["doc_id"], *get_encoder()(texts), capacity
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_column())
    return rows.mapInArrow(chunk_batches, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` within it.

    Each sequence is filled contiguously from offset 0 and holds at most ``capacity`` tokens. No
    pool uses more sequences than best-fit decreasing would. All columns are preserved, but only
    lengths are sent to the islands; existing ``sequence_id`` and ``offset`` columns are replaced.
    Duplicate rows are packed individually, and empty input gives an empty result. Raises
    ``ValueError`` if any length is null or outside the range 1 to ``capacity``.

    Ties on length are broken by a hash of the whole row, so the contents and order of each sequence
    are deterministic for a given set of rows. Only the sequence ids depend on partitioning.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = pieces.select(
        F.struct("*").alias("row"), F.col("length").cast("int").alias("length")
    )
    tiebreaker = F.xxhash64(F.col("row").cast("string"))
    row_key = F.monotonically_increasing_id()
    keyed_df = stage(rows.withColumns({"tie": tiebreaker, "key": row_key}))
    is_short = F.col("length") < capacity
    is_valid_length = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    short_count, invalid_count = keyed_df.agg(
        F.count_if(is_short), F.count_if(~is_valid_length)
    ).first()
    if invalid_count:
        raise ValueError(f"{invalid_count} pieces have no length from 1 to {capacity}")

    # Assign sorted pieces round-robin so that every pool gets the same length distribution.
    num_pools = max(1, ceil(short_count / config.pool_pieces))
    short_df = keyed_df.filter(is_short)
    ranked_df = with_windows(
        short_df.drop("row"), _SORT_COLUMNS, RunningSums(["length"], {"rank": F.lit(1)})
    )
    pool = F.pmod(F.col("rank") + F.hash("length"), F.lit(num_pools)).alias("pool")
    pooled_df = stage(ranked_df.select("key", "length", "rank", pool))
    packings = _find_best_packings(pooled_df, num_pools, capacity, config)
    bins = packings.select("pool", F.posexplode("bins").alias("item", "bin"))

    pool_window = Window.partitionBy("pool").orderBy(F.desc("length"), "rank")
    bin_window = Window.partitionBy("pool", "bin").orderBy("item")
    items = pooled_df.withColumn("item", F.row_number().over(pool_window) - 1)
    assignments = items.join(bins.hint("shuffle_hash"), ["pool", "item"]).select(
        "key",
        F.first("key").over(bin_window).alias("sequence_id"),
        (F.sum("length").over(bin_window) - F.col("length")).alias("offset"),
    )
    packed_df = short_df.join(assignments.hint("shuffle_hash"), "key").select(
        "row", "sequence_id", "offset"
    )
    full_length_df = keyed_df.filter(~is_short).select(
        "row", "key", F.lit(0).cast("long")
    )
    return packed_df.union(full_length_df).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with ``tokens`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "tokens"))).alias(
        "parts"
    )
    sequences = packed_df.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        F.aggregate("parts.tokens", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "tokens"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _build_piece_batch(
    doc_ids: pa.Array, doc_offsets: np.ndarray, token_ids: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(doc_offsets)
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.where(
        piece_idx == 0, (doc_lengths[doc_idx] - 1) % capacity + 1, capacity
    )
    piece_offsets = sizes_to_offsets(piece_lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_offsets[:-1] - doc_offsets[doc_idx],
            "length": piece_lengths,
            "tokens": serialize_token_ids(piece_offsets, token_ids),
        }
    )


def _find_best_packings(
    pooled_df: DataFrame, num_pools: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return each pool's best bin assignments as ``bins``, ordered by descending piece length."""
    lengths = F.sort_array(F.collect_list("length"), asc=False).alias("lengths")
    islands = F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island")
    packings = pooled_df.groupBy("pool").agg(lengths).select("pool", islands, "lengths")
    num_partitions = min(task_count(pooled_df.sparkSession), num_pools * config.islands)
    for epoch in range(config.epochs):
        # The rows are small but compute-heavy, so repartition explicitly to prevent AQE coalescing.
        repartitioned_df = packings.repartition(num_partitions, "pool", "island")
        packings = _run_epoch(repartitioned_df, epoch, capacity, config)
    best_bins = F.min(F.struct(F.array_max("bins"), "bins"))["bins"]
    return packings.groupBy("pool").agg(best_bins.alias("bins"))


def _run_epoch(
    packings: DataFrame, epoch: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    def evolve_island(population: pa.Table) -> pa.Table:
        pool_id = population["pool"][0].as_py()
        island_id = population["island"][0].as_py()
        lengths = population["lengths"][0].values.to_numpy().astype(np.int64)
        rng = np.random.default_rng([config.seed, pool_id, island_id, epoch])
        island = Island(lengths, capacity, rng)
        if epoch:
            parents = [
                bins.values.to_numpy().astype(np.int64) for bins in population["bins"]
            ]
        else:
            parents = island.founders(config.population)
        survivors = island.evolve(parents, config.population, config.children_per_epoch)
        retained = survivors if epoch + 1 < config.epochs else []
        target_islands = [(island_id + 1) % config.islands] + [island_id] * len(
            retained
        )
        return pa.table(
            {
                "pool": [pool_id] * len(target_islands),
                "island": pa.array(target_islands, pa.int32()),
                "lengths": [lengths.astype(np.int32)] * len(target_islands),
                "bins": [bins.astype(np.int32) for bins in (survivors[0], *retained)],
            }
        )

    return packings.groupBy("pool", "island").applyInArrow(
        evolve_island, _PACKING_SCHEMA
    )
