"""Word shingle sets, with blocking keys and bitmap filters for near-duplicate detection.

A shingle set is a sorted array of 64-bit hashes, one per distinct shingle. Two sets *match* if
their Jaccard similarity is at least ``threshold_pct`` / 100. The check uses integer arithmetic.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulpay.llm.tasks import (
    split_by_size,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
    text_slices,
)
from haulpay.llm.words import byte_in, split_runs, to_utf8_bytes

# Multipliers from the SplitMix64 finaliser.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BITMAP_BITS_PER_SHINGLE = 2
_COARSE_FOLD_FACTOR = 8
_WORDS_PER_CHUNK = 1 << 20


def build_shingle_sets(texts: pa.StringArray, shingle_size: int) -> list[np.ndarray]:
    """Return the shingle set of each text, lowercasing A-Z and splitting on ASCII whitespace.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    data, offsets = to_utf8_bytes(pc.ascii_lower(texts))
    words = split_runs(data, offsets, ~byte_in(data, b" \t\n\v\f\r"))
    hashes = words.hashes()[words.codes]
    starts = words.bounds[:-1]
    sizes = np.diff(words.bounds)
    shingles = hashes.copy()
    for step in range(1, shingle_size):
        short_text_starts = starts[(sizes > 0) & (sizes <= step)]
        short_text_hashes = shingles[short_text_starts]
        shingles[:-step] = mix64(shingles[:-step]) + hashes[step:]
        shingles[short_text_starts] = short_text_hashes
    ends = starts + np.minimum(sizes, np.maximum(1, sizes - shingle_size + 1))
    return [
        _sorted_distinct(shingles[start:end])
        for start, end in zip(starts, ends, strict=True)
    ]


def shingle_sets_from_table(table: pa.Table, shingle_size: int) -> list[np.ndarray]:
    """Return the shingle set of each row's ``text``."""
    slices = (texts for batch in table.to_batches() for _, texts in text_slices(batch))
    return [
        shingles
        for texts in slices
        for shingles in build_shingle_sets(texts, shingle_size)
    ]


def compute_blocking_keys(shingles: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return blocking keys. Matching sets always share a key, and other sets rarely do.

    The set is hash-partitioned into buckets, and each key is a hash of one bucket's contents.
    Matching sets differ in at most d shingles, so at most d buckets differ. With buckets ordered
    largest first, the first identical bucket is among the first d + 1 of both sets. The bucket
    count depends on the smaller set, so keys are generated for every bucket count that a smaller
    matching set could use.
    """
    size = len(shingles)
    keys = [np.empty(0, np.uint64)]
    n_buckets = _part_count(-(-size * threshold_pct // 100), threshold_pct)
    while size and n_buckets <= _part_count(size, threshold_pct):
        bucket_ids = (shingles & np.uint64(n_buckets - 1)).astype(np.intp)
        bucket_hashes = (
            np.arange(n_buckets, 2 * n_buckets, dtype=np.uint64) * _HASH_MULTIPLIERS[0]
        )
        np.add.at(bucket_hashes, bucket_ids, shingles)
        order = np.argsort(-np.bincount(bucket_ids, minlength=n_buckets), kind="stable")
        keys.append(
            bucket_hashes[
                order[
                    : min(
                        _symmetric_difference_bound(size, threshold_pct) + 1,
                        4 * n_buckets // 5,
                    )
                ]
            ]
        )
        n_buckets *= 2
    return np.concatenate(keys)


def bitmap(shingles: np.ndarray) -> bytes:
    """Return a bitmap signature in which each shingle flips one bit. Its width is a power of two.

    Shared shingles cancel out in the XOR of two bitmaps, so their Hamming distance is a lower
    bound on the size of the symmetric difference. This still holds after folding the bitmaps to a
    smaller width.
    """
    n_bits = max(64, 1 << (_BITMAP_BITS_PER_SHINGLE * len(shingles)).bit_length())
    flips = np.bincount(
        (shingles >> 24 & np.uint64(n_bits - 1)).astype(np.intp), minlength=n_bits
    )
    return np.packbits(flips.astype(np.uint8) & 1).tobytes()


def compute_candidate_mask(
    bitmaps: list[bytes],
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    """Return a ``left`` by ``right`` mask of the pairs that pass the size and bitmap filters."""
    width = min(map(len, bitmaps)) // 8
    fine = np.stack(
        [
            _fold_bitmaps(np.frombuffer(signature, np.uint64), width)
            for signature in bitmaps
        ]
    )
    coarse = _fold_bitmaps(fine, max(1, width // _COARSE_FOLD_FACTOR))
    mask = np.zeros((len(left), len(right)), bool)
    for start, end in split_by_size(
        np.full(len(left), len(right) * width), _WORDS_PER_CHUNK
    ):
        chunk = left[start:end]
        left_sizes = sizes[chunk, None]
        right_sizes = sizes[right]
        max_diff = _max_symmetric_difference(left_sizes, right_sizes, threshold_pct)
        hamming = np.bitwise_count(
            coarse[chunk].T[:, :, None] ^ coarse[right].T[:, None, :]
        )
        rows, columns = np.nonzero(
            (abs(left_sizes - right_sizes) <= max_diff)
            & (hamming.sum(axis=0) <= max_diff)
        )
        hamming = np.bitwise_count(fine[chunk[rows]] ^ fine[right[columns]]).sum(axis=1)
        mask[start + rows, columns] = hamming <= max_diff[rows, columns]
    return mask


def verify_candidates(
    shingle_sets: list[np.ndarray],
    left: np.ndarray,
    right: np.ndarray,
    candidate_masks: Iterable[np.ndarray],
    threshold_pct: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Check candidates by exact intersection, yielding each left index with its right matches."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    # XORing every set with the same shingles preserves pairwise symmetric differences. Using the
    # shingles found in most sets reduces near-duplicates to small deltas.
    values, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    common = values[2 * counts > len(shingle_sets)]
    deltas = [
        np.setxor1d(shingles, common, assume_unique=True) for shingles in shingle_sets
    ]
    lengths = np.array([len(delta) for delta in deltas])
    offsets = sizes_to_offsets(lengths)
    flat_deltas = np.concatenate(deltas)
    for left_idx, mask in zip(left, candidate_masks, strict=True):
        if not len(candidates := right[mask]):
            continue
        diff_sizes = lengths[left_idx] + lengths[candidates]
        if lengths[left_idx]:
            right_deltas = flat_deltas[
                concat_ranges(offsets[candidates], lengths[candidates])
            ]
            in_both = (
                deltas[left_idx].take(
                    deltas[left_idx].searchsorted(right_deltas), mode="clip"
                )
                == right_deltas
            )
            diff_sizes -= 2 * segment_sums(
                in_both, sizes_to_offsets(lengths[candidates]), np.int64
            )
        yield left_idx, candidates[
            diff_sizes
            <= _max_symmetric_difference(
                sizes[left_idx], sizes[candidates], threshold_pct
            )
        ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash mixing function to unsigned 64-bit integers."""
    for multiplier in _HASH_MULTIPLIERS:
        values = (values ^ values >> 31) * multiplier
    return values ^ values >> 31


def _max_symmetric_difference(
    size: np.ndarray, other_size: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return the largest symmetric difference at which two sets of these sizes still match."""
    return (size + other_size) * (100 - threshold_pct) // (100 + threshold_pct)


def _symmetric_difference_bound(smaller_size: int, threshold_pct: int) -> int:
    return smaller_size * (100 - threshold_pct) // threshold_pct


def _part_count(smaller_size: int, threshold_pct: int) -> int:
    """Return a power-of-two bucket count that leaves the smallest fifth of the buckets unused."""
    return (
        1
        << (
            -(-5 * (_symmetric_difference_bound(smaller_size, threshold_pct) + 1) // 4)
            - 1
        ).bit_length()
    )


def _fold_bitmaps(bitmaps: np.ndarray, width: int) -> np.ndarray:
    return np.bitwise_xor.reduce(
        bitmaps.reshape(*bitmaps.shape[:-1], -1, width), axis=-2
    )


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
