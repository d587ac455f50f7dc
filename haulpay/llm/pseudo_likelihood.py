"""Score documents by how well each token is predicted from its left and right context.

A token is a lower-cased alphanumeric run, or any other single visible character. Tokens are grouped
into classes by frequency, and

    P(token | context) = P(class | context) * count(token) / count(class).

The first factor comes from a ``WindowNetwork`` and the second from corpus-wide counts, so the
vocabulary size is unbounded. The sum of the log-probabilities over a document is its
pseudo-log-likelihood (Salazar et al., "Masked Language Model Scoring", ACL 2020).

Masks and training groups are derived from text hashes, and sums across tasks use fixed-point
arithmetic. The model therefore depends only on the corpus and the config, not on partitioning or
the machines used.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulpay.llm.shingles import mix64
from haulpay.llm.tasks import (
    split_by_size,
    sizes_to_offsets,
    segment_sums,
    unpack_columns,
)
from haulpay.llm.token_classes import (
    BOUNDARY_SYMBOL,
    FIXED_POINT_UNIT,
    Vocabulary,
    build_vocabulary,
    encode_texts,
)
from haulpay.llm.window_network import WindowNetwork
from haulpay.llm.words import from_utf8_bytes, to_utf8_bytes
from haulpay.session import task_count
from haulpay.sources.datasets import read_dataset, create_scratch_folder, scratch_scope

_TOKENS_PER_CHUNK = 1024
_TOKENS_PER_EXAMPLE_BLOCK = 4096
_SYMBOL_BYTES_PER_SLICE = 1 << 20
_EXAMPLE_BLOCK_SCHEMA = "key long, examples binary, turn long"
_WEIGHT_UNIT = 2.0**-24


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    The ``embedded_tokens`` most frequent tokens get their own embeddings; the rest are represented
    by their class. Each epoch masks a ``mask_rate`` fraction of the tokens in every distinct text
    and splits the examples across ``averagings`` rounds (``turn`` in the code). In each round,
    every group of about ``group_examples`` examples trains a replica of the network, and the
    replicas' weights are averaged.

    Counts for the ``broadcast_tokens`` most frequent tokens are broadcast to every task, and the
    rest are looked up with a join. This setting does not affect scores.
    """

    window: int = 3
    embedding: int = 12
    hidden: int = 32
    classes: int = 64
    embedded_tokens: int = 2048
    broadcast_tokens: int = 1 << 19
    mask_rate: float = 0.15
    epochs: int = 1
    averagings: int = 6
    group_examples: int = 1 << 18
    batch: int = 512
    learning_rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class MaskedModel:
    """A trained network and the vocabulary of its training corpus."""

    vocabulary: Vocabulary
    network: WindowNetwork
    weights: np.ndarray


def train_masked_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Train a masked language model on ``text`` without truncation, treating nulls as empty.

    Duplicate texts all count towards token frequencies, but are deduplicated for network training.
    If the corpus has no tokens, the model assigns probability 1 to every text.
    """
    vocabulary = _fit_vocabulary(docs, training)
    with scratch_scope():
        return _train_on_encoded(
            encode_texts(docs, vocabulary, keep=()), vocabulary, training
        )


def score_documents(
    docs: DataFrame, model: MaskedModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep`` columns, ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity``.

    Each token of each ``text`` is masked in turn. Out-of-vocabulary tokens are treated as a single
    token with a count of 1. A text that is null or has no tokens gets 0, 0 and a null perplexity.
    Null and duplicate ids pass through, identical texts get identical scores, and empty input gives
    an empty result. Output columns replace any ``keep`` columns with the same name.
    """
    return _score_encoded(encode_texts(docs, model.vocabulary, keep), model, keep)


def score_corpus(
    docs: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Train on ``docs`` and score them as ``score_documents`` does, encoding them only once."""
    vocabulary = _fit_vocabulary(docs, training)
    encoded = encode_texts(docs, vocabulary, keep)
    return _score_encoded(
        encoded, _train_on_encoded(encoded, vocabulary, training), keep
    )


class _ContextWindows:
    """Context windows over encoded texts, padded so that no window crosses a text boundary."""

    def __init__(self, texts: pa.Array, window: int) -> None:
        data, byte_offsets = to_utf8_bytes(texts.cast(pa.binary()))
        self.bounds = byte_offsets // 2
        padding_offsets = np.repeat(
            window * np.arange(1, len(texts) + 1), np.diff(self.bounds)
        )
        self._places = np.arange(len(padding_offsets)) + padding_offsets
        self._symbols = np.full(
            len(padding_offsets) + window * (len(texts) + 1), BOUNDARY_SYMBOL, np.uint16
        )
        self._symbols[self._places] = data.view(np.uint16)
        self._offsets = np.append(np.delete(np.arange(-window, window + 1), window), 0)

    def examples(self, positions: np.ndarray | slice) -> np.ndarray:
        """Return one row per token position: the context symbols followed by the target symbol."""
        return self._symbols.take(self._places[positions, None] + self._offsets)


def _fit_vocabulary(docs: DataFrame, training: TrainingConfig) -> Vocabulary:
    sizes = training.classes, training.embedded_tokens, training.broadcast_tokens
    return build_vocabulary(docs, *sizes)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch["symbols"]).to_numpy()
        yield from (
            batch[start:end]
            for start, end in split_by_size(sizes, _SYMBOL_BYTES_PER_SLICE)
        )


@scratch_scope()
def _train_on_encoded(
    encoded: DataFrame, vocabulary: Vocabulary, training: TrainingConfig
) -> MaskedModel:
    spark = encoded.sparkSession
    classes = vocabulary.classes
    shape = len(classes.of_symbol), len(classes.counts), training.window
    network = WindowNetwork(*shape, training.embedding, training.hidden)
    weights = network.initial_weights(classes.counts, training.seed)

    masked_df = encoded.select("symbols").mapInArrow(
        partial(_generate_masked_examples, training=training), _EXAMPLE_BLOCK_SCHEMA
    )
    masked_df.write.parquet(
        path := f"{create_scratch_folder(spark)}/masked", partitionBy="turn"
    )
    example_blocks = read_dataset(spark, path, _EXAMPLE_BLOCK_SCHEMA)
    examples_per_round = training.mask_rate * classes.counts.sum() / training.averagings
    num_groups = max(1, ceil(examples_per_round / training.group_examples))
    for turn in range(training.epochs * training.averagings):
        train_fn = partial(
            _train_group, network, classes.of_symbol, weights, training, turn
        )
        averaged_weights = _train_and_average_weights(
            example_blocks.filter(F.col("turn") == turn), num_groups, train_fn
        )
        weights = averaged_weights if len(averaged_weights) else weights
    return MaskedModel(vocabulary, network, weights)


def _generate_masked_examples(
    batches: Iterator[pa.RecordBatch], training: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    """Yield masked examples for every epoch, in blocks covering a few thousand tokens of one text.

    Blocks are deduplicated within a task, so duplicate texts emit each block only once.
    """
    seen_keys: set[int] = set()
    for batch in _slice_batches(batches):
        contexts = _ContextWindows(batch["symbols"], training.window)
        token_counts = np.diff(contexts.bounds)
        texts = batch["symbols"].to_pylist()
        positions = (
            np.arange(token_counts.sum())
            - np.repeat(contexts.bounds[:-1], token_counts)
        ).astype(np.uint64)
        for epoch in range(training.epochs):
            hashes = map(
                partial(xxhash.xxh3_64_intdigest, seed=training.seed << 16 | epoch),
                texts,
            )
            seeds = np.repeat(np.fromiter(hashes, np.uint64), token_counts)
            masked_idx = np.flatnonzero(
                mix64(seeds + positions) <= training.mask_rate * 2.0**64
            )
            keys = mix64(
                ~seeds[masked_idx] + positions[masked_idx] // _TOKENS_PER_EXAMPLE_BLOCK
            )
            # Duplicate texts share keys, so group by start position to keep their blocks separate.
            block_starts = masked_idx - (
                positions[masked_idx] % _TOKENS_PER_EXAMPLE_BLOCK
            ).astype(np.intp)
            _, first_idx, counts = np.unique(
                block_starts, return_index=True, return_counts=True
            )
            unseen_blocks = {
                key: i
                for i, key in enumerate(keys[first_idx].tolist())
                if key not in seen_keys
            }
            seen_keys.update(unseen_blocks)
            keys, turns = np.divmod(
                (keys[first_idx] >> 1).astype(np.int64), training.averagings
            )

            examples = contexts.examples(masked_idx)
            byte_offsets = (
                sizes_to_offsets(counts) * examples.shape[1] * examples.itemsize
            )
            packed_examples = from_utf8_bytes(byte_offsets, examples.ravel()).view(
                pa.binary()
            )
            turns += epoch * training.averagings
            example_blocks = pa.record_batch(
                {"key": keys, "examples": packed_examples, "turn": turns}
            )
            yield example_blocks.take(np.fromiter(unseen_blocks.values(), np.int64))


def _train_and_average_weights(
    parcels: DataFrame, num_groups: int, train_fn: partial
) -> np.ndarray:
    """Train one replica per group and return the mean weights (empty if there are no examples)."""

    def train_and_quantize(group: pa.Table) -> pa.Table:
        quantized_weights = np.rint(train_fn(group) / _WEIGHT_UNIT).astype(np.int64)
        return pa.table(
            {"cell": np.arange(len(quantized_weights)), "units": quantized_weights}
        )

    assigned_df = parcels.withColumn("group", F.col("key") % num_groups)
    # Groups are compute-heavy for their size, so repartition explicitly to prevent AQE coalescing.
    by_group = (
        assigned_df.repartition(task_count(parcels.sparkSession), "group")
        .distinct()
        .groupBy("group")
    )
    by_weight_index = by_group.applyInArrow(
        train_and_quantize, "cell long, units long"
    ).groupBy("cell")
    means = (
        by_weight_index.agg((F.sum("units") / F.count("*")).alias("units"))
        .toArrow()
        .sort_by("cell")
    )
    return (means["units"].to_numpy() * _WEIGHT_UNIT).astype(np.float32)


def _train_group(
    network: WindowNetwork,
    class_of: np.ndarray,
    weights: np.ndarray,
    training: TrainingConfig,
    turn: int,
    parcels: pa.Table,
) -> np.ndarray:
    data, _ = to_utf8_bytes(
        parcels.sort_by("key")["examples"].cast(pa.binary()).combine_chunks()
    )
    examples = data.view(np.uint16).reshape(-1, 2 * training.window + 1)
    order = np.random.default_rng([training.seed, turn]).permutation(len(examples))
    batch_indices = np.split(order, range(training.batch, len(order), training.batch))
    batches = (
        (examples[idx, :-1].astype(np.intp), class_of[examples[idx, -1]])
        for idx in batch_indices
    )
    learning_rate = training.learning_rate * (
        1 - turn / (training.epochs * training.averagings)
    )
    return network.trained(weights, batches, learning_rate)


def _score_encoded(
    encoded: DataFrame, model: MaskedModel, keep: Sequence[str]
) -> DataFrame:
    network = model.network
    weights = model.weights
    class_of = model.vocabulary.classes.of_symbol

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            contexts = _ContextWindows(batch["symbols"], network.window)
            log_probs = np.empty(contexts.bounds[-1], np.float32)
            for start in range(0, len(log_probs), _TOKENS_PER_CHUNK):
                examples = contexts.examples(
                    chunk := slice(start, start + _TOKENS_PER_CHUNK)
                )
                log_probs[chunk] = network.log_probabilities(
                    weights, examples[:, :-1], class_of[examples[:, -1]]
                )
            totals = (
                segment_sums(log_probs, contexts.bounds, np.float64)
                + FIXED_POINT_UNIT * batch["shares"].to_numpy()
            )
            token_counts = np.diff(contexts.bounds)
            yield pa.record_batch(
                {"carried": batch["carried"], "n_tokens": token_counts, "total": totals}
            )

    schema = encoded.selectExpr(
        "carried", "bigint(NULL) n_tokens", "double(NULL) total"
    ).schema
    score_columns = {
        "n_tokens": F.col("n_tokens"),
        "pseudo_log_likelihood": F.col("total"),
        "pseudo_perplexity": F.exp(F.try_divide(-F.col("total"), F.col("n_tokens"))),
    }
    return encoded.mapInArrow(score_batches, schema).select(
        unpack_columns(keep, score_columns)
    )
