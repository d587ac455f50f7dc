"""Count corpus tokens, bucket them into frequency classes, and encode texts as input symbols.

A token's class depends on its count, so classes for a vocabulary of any size can be derived from
the histogram of counts. The histogram has fewer than sqrt(2 n) rows for a corpus of n tokens.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulpay.llm.tasks import (
    pack_columns,
    to_list_array,
    list_parts,
    map_texts,
    cache_per_worker,
    segment_sums,
    text_column,
    text_slices,
)
from haulpay.llm.words import from_utf8_bytes, to_utf8_bytes, split_words_and_symbols
from haulpay.operators.joins import lookup_join
from haulpay.sources.datasets import IterationStager, stage

BOUNDARY_SYMBOL = 0
# Log probabilities are summed in fixed point so that the result is independent of order.
FIXED_POINT_UNIT = 2.0**-28

_UNRESOLVED = np.iinfo(np.uint16).max


@dataclass(frozen=True)
class TokenClasses:
    """Frequency classes and symbols: one boundary symbol, one per class, one per embedded token.

    Attributes:
        embedded: Sorted hashes of the tokens that have a dedicated symbol.
        least_counts: Ascending minimum counts that assign the remaining tokens to classes.
        of_count: Class id for each entry of ``least_counts``.
        of_symbol: Class id for each symbol.
        counts: Total token occurrences in each class.
    """

    embedded: np.ndarray
    least_counts: np.ndarray
    of_count: np.ndarray
    of_symbol: np.ndarray
    counts: np.ndarray

    def symbols_by_count(self, counts: np.ndarray) -> np.ndarray:
        """Map the counts of non-embedded tokens to their class symbols."""
        return (
            BOUNDARY_SYMBOL
            + 1
            + self.of_count[self.least_counts.searchsorted(counts, "right") - 1]
        )

    def log_shares(self, symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return log P(token | class) for each token, in multiples of ``FIXED_POINT_UNIT``."""
        log_probs = np.log(counts / self.counts[self.of_symbol[symbols]])
        return np.rint(log_probs / FIXED_POINT_UNIT).astype(np.int64)


@dataclass(frozen=True)
class Vocabulary:
    """The ``count`` per ``token`` hash, a sorted local copy of frequent tokens, and the classes."""

    counts: DataFrame
    frequent: pa.Table
    classes: TokenClasses


def build_vocabulary(
    docs: DataFrame, classes: int, n_embedded: int, broadcast_limit: int
) -> Vocabulary:
    """Count all tokens in ``text``, collecting only the embedded and broadcast ones to the driver."""
    if BOUNDARY_SYMBOL + classes + n_embedded >= _UNRESOLVED:
        raise ValueError("classes and embedded tokens must fit in 16 bits together")
    partial_counts = docs.select(text_column()).mapInArrow(
        _count_tokens, "token long, count long"
    )
    counts = stage(partial_counts.groupBy("token").agg(F.sum("count").alias("count")))
    histogram = counts.groupBy("count").agg(F.count("*").alias("tokens")).toArrow()
    bin_values, bin_sizes = (
        column.to_numpy() for column in histogram.sort_by([("count", "descending")])
    )

    max_rare_count = int(
        bin_values[np.cumsum(bin_sizes) > broadcast_limit].max(initial=0)
    )
    frequent = counts.filter(F.col("count") > max_rare_count).toArrow()
    top = counts.orderBy(F.desc("count"), "token").limit(n_embedded).toArrow()
    frequent = pa.concat_tables(
        [frequent, top.filter(top["count"].to_numpy() <= max_rare_count)]
    )
    return Vocabulary(
        counts,
        frequent.sort_by("token"),
        _build_token_classes(top, bin_values, bin_sizes, classes),
    )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str]
) -> DataFrame:
    """Encode texts and stage the ``carried`` columns, 16-bit ``symbols`` and summed ``shares``.

    ``shares`` is the sum of the tokens' within-class log probabilities. Tokens missing from the
    broadcast lookup are resolved afterwards by a join to the full counts, which gives the same
    result. Out-of-vocabulary tokens default to a count of 1.
    """
    classes = vocabulary.classes
    known = [column.to_numpy() for column in vocabulary.frequent]
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: partial(_encode, classes, *known)
    )
    df = docs.select(text_column(), pack_columns(keep))
    schema = "symbols binary, shares long"
    df = map_texts(
        df,
        ["carried"],
        f"{schema}, rare array<long>",
        lambda texts: get_encoder()(texts),
    )
    stager = IterationStager()
    df = stager.stage(df.withColumn("row", F.monotonically_increasing_id()))
    encoded = df.drop("rare", "row")
    if df.filter(F.size("rare") > 0).isEmpty():
        return encoded

    rare_tokens = df.select("row", F.posexplode("rare").alias("place", "token"))
    rare_counts = lookup_join(
        rare_tokens, vocabulary.counts.filter("count > 1"), ["token"]
    ).fillna(1, "count")
    ordered_counts = F.sort_array(F.collect_list(F.struct("place", "count")))[
        "count"
    ].alias("rare")
    joined = lookup_join(df, rare_counts.groupBy("row").agg(ordered_counts), ["row"])
    return stager.stage(
        joined.mapInArrow(partial(_resolve_rare_tokens, classes), encoded.schema)
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        slices = (split_words_and_symbols(texts) for _, texts in text_slices(batch))
        slice_counts = [
            np.stack([words.hashes().view(np.int64), words.counts()])
            for words in slices
        ]
        hashes, counts = np.concatenate(slice_counts, axis=1)
        tokens, group_ids = np.unique(hashes, return_inverse=True)
        yield pa.record_batch(
            {"token": tokens, "count": np.bincount(group_ids, counts).astype(int)}
        )


def _build_token_classes(
    top: pa.Table, bin_values: np.ndarray, bin_sizes: np.ndarray, n_classes: int
) -> TokenClasses:
    """Assign classes to the ``top`` tokens individually, and to the rest by descending count."""
    hashes, top_counts = (column.to_numpy() for column in top)
    tail_sizes = bin_sizes - np.bincount(
        (-bin_values).searchsorted(-top_counts), minlength=len(bin_values)
    )
    # Add one extra token with a count of 1 to represent all out-of-vocabulary tokens.
    n_singletons = tail_sizes[bin_values == 1].sum() + 1
    is_used = (tail_sizes > 0) & (bin_values > 1)
    bin_values = np.append(bin_values[is_used], 1)
    tail_sizes = np.append(tail_sizes[is_used], n_singletons)

    masses = np.append(top_counts, bin_values * tail_sizes)
    classes = _equal_mass_classes(masses, n_classes)
    top_classes, bin_classes = np.split(classes, [len(hashes)])
    tail_classes, lowest_bins = np.unique(bin_classes[::-1], return_index=True)
    order = np.argsort(hashes)
    symbol_classes = np.concatenate(
        [[0], np.arange(classes[-1] + 1), top_classes[order]]
    )
    count_lookup = bin_values[::-1][lowest_bins][::-1], tail_classes[::-1]
    return TokenClasses(
        hashes[order], *count_lookup, symbol_classes, np.bincount(classes, masses)
    )


def _equal_mass_classes(masses: np.ndarray, n_classes: int) -> np.ndarray:
    """Group consecutive masses into classes, each taking an equal share of the remaining mass."""
    cumulative = np.cumsum(masses)
    classes = np.zeros(len(masses), np.int32)
    start = 0
    for class_id in range(n_classes):
        if start < len(masses):
            classes[start:] = class_id
            assigned = cumulative[start] - masses[start]
            start = (
                cumulative.searchsorted(
                    assigned + (cumulative[-1] - assigned) / (n_classes - class_id)
                )
                + 1
            )
    return classes


def _encode(
    classes: TokenClasses,
    known: np.ndarray,
    known_counts: np.ndarray,
    texts: pa.StringArray,
) -> list:
    """Return each text's symbols, summed known-token log probabilities, and rare-token hashes."""
    words = split_words_and_symbols(texts)
    hashes = words.hashes().view(np.int64)
    known_idx = _find_sorted_indices(known, hashes)
    embedded_idx = _find_sorted_indices(classes.embedded, hashes)
    counts = np.append(known_counts, 1)[known_idx]
    is_known = known_idx >= 0
    embedded_symbols = BOUNDARY_SYMBOL + 1 + len(classes.counts) + embedded_idx
    symbols = np.where(
        embedded_idx >= 0, embedded_symbols, classes.symbols_by_count(counts)
    )
    log_probs = classes.log_shares(symbols, counts) * is_known
    symbols = np.where(is_known, symbols, _UNRESOLVED).astype(np.uint16)[words.codes]
    rare_positions = np.flatnonzero(symbols == _UNRESOLVED)
    return [
        from_utf8_bytes(2 * words.bounds, symbols).view(pa.binary()),
        segment_sums(log_probs[words.codes], words.bounds, np.int64),
        to_list_array(
            rare_positions.searchsorted(words.bounds),
            hashes[words.codes[rare_positions]],
        ),
    ]


def _resolve_rare_tokens(
    classes: TokenClasses, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Update ``symbols`` and ``shares`` for unresolved tokens using the joined counts in ``rare``."""
    for batch in batches:
        data, text_offsets = to_utf8_bytes(batch["symbols"].cast(pa.binary()))
        symbols, (offsets, counts) = data.view(np.uint16).copy(), list_parts(
            batch["rare"]
        )
        symbols[symbols == _UNRESOLVED] = resolved = classes.symbols_by_count(counts)
        log_probs = segment_sums(
            classes.log_shares(resolved, counts), offsets, np.int64
        )
        yield pa.record_batch(
            {
                "carried": batch["carried"],
                "symbols": from_utf8_bytes(text_offsets, symbols).view(pa.binary()),
                "shares": log_probs + batch["shares"].to_numpy(),
            }
        )


def _find_sorted_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is missing."""
    indices = sorted_keys.searchsorted(values)
    is_found = (indices < len(sorted_keys)) & (
        np.append(sorted_keys, 0)[indices] == values
    )
    return np.where(is_found, indices, -1)
