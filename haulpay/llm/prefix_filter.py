"""Generate candidates for a similarity join on shingle sets, using prefix and positional filters.

The filters come from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(WWW 2008). With all sets in one global order, rarest shingle first, the overlap of two sets is at
most the length of either suffix starting at their first common shingle. This gives each shingle of
a set a *reach*: the maximum size of a matching set whose first common shingle is that one.
Boilerplate sorts last, where the reach is too small for any candidate unless the boilerplate alone
meets the similarity threshold.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulpay.llm.shingles import shingle_sets_from_table
from haulpay.llm.tasks import to_list_array, list_parts, sizes_to_offsets
from haulpay.operators.joins import lookup_found
from haulpay.sources.datasets import stage

_COUNT_SCHEMA = "share long, bucket long, shingles array<long>, holders array<long>"
_ENTRY_SCHEMA = "set_id long, n_shingles long, shingle long, reach long"


def find_shared_prefix_shingles(
    sets: DataFrame, shingle_size: int, threshold_pct: int, num_buckets: int
) -> DataFrame:
    """Return (``set_id``, ``shingle``) rows such that any two similar sets share a shingle.

    Each row also has ``leader``, a representative set common to all rows with that shingle, and
    ``slack``, the set's reach at that shingle minus its own size.

    ``sets`` is scanned twice. It must contain ``set_id``, ``text``, a lower bound on the size of
    any matching set (``smallest``), and ``share``, the id of a shard of sets that fits in one task.
    Shingle counts are pre-aggregated per shard, so a shingle present in every set is shuffled only
    once per shard. The counts are packed into array rows and partitioned into ``num_buckets``
    buckets, and only totals greater than 1 are sent back to the shards.
    """

    def count_shingles(shard: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            np.concatenate(shingle_sets_from_table(shard, shingle_size)),
            return_counts=True,
        )
        # The hashes are sorted, so each bucket is a contiguous range.
        bucket_ids = ((shingles >> 32) * num_buckets >> 32).astype(np.int64)
        unique_buckets, starts = np.unique(bucket_ids, return_index=True)
        keys = pa.table(
            {
                "share": pa.repeat(shard["share"][0], len(unique_buckets)),
                "bucket": unique_buckets,
            }
        )
        return _pack_shingle_counts(
            keys, np.append(starts, len(shingles)), shingles.view(np.int64), counts
        )

    def sum_counts(bucket: pa.Table) -> pa.Table:
        (offsets, shingles), (_, counts) = map(
            list_parts, (bucket["shingles"], bucket["holders"])
        )
        _, group_idx = np.unique(shingles, return_inverse=True)
        totals = np.bincount(group_idx, counts).astype(np.int64)[group_idx]
        shared_idx = np.flatnonzero(totals > 1)
        keys = bucket.select(["share", "bucket"])
        offsets = shared_idx.searchsorted(offsets)
        return _pack_shingle_counts(
            keys, offsets, shingles[shared_idx], totals[shared_idx]
        ).filter(np.diff(offsets) > 0)

    def extract_prefixes(shard: pa.Table, totals: pa.Table) -> pa.Table:
        shared_counts = (
            list_parts(totals["shingles"])[1].view(np.uint64),
            list_parts(totals["holders"])[1],
        )
        set_idx, sizes, shingles, reaches = compute_prefixes(
            shingle_sets_from_table(shard, shingle_size), *shared_counts, threshold_pct
        )
        columns = [
            shard["set_id"].take(set_idx),
            sizes,
            shingles.view(np.int64),
            reaches,
        ]
        entries = pa.table(columns, ["set_id", "n_shingles", "shingle", "reach"])
        return entries.filter(reaches >= shard["smallest"].to_numpy()[set_idx])

    shards = sets.groupBy("share")
    partial_counts = shards.applyInArrow(count_shingles, _COUNT_SCHEMA)
    totals = stage(
        partial_counts.groupBy("bucket").applyInArrow(sum_counts, _COUNT_SCHEMA)
    )
    entries = stage(
        shards.cogroup(totals.groupBy("share")).applyInArrow(
            extract_prefixes, _ENTRY_SCHEMA
        )
    )

    shingle_stats = entries.groupBy("shingle").agg(
        F.min("n_shingles").alias("smallest"),
        F.max("reach").alias("farthest"),
        F.max_by("set_id", "reach").alias("leader"),
        F.count("*").alias("holders"),
    )
    entries = lookup_found(entries, shingle_stats.filter("holders > 1"), ["shingle"])
    candidates = entries.filter("reach >= smallest AND n_shingles <= farthest")
    slack = (F.col("reach") - F.col("n_shingles")).alias("slack")
    return stage(candidates.select("set_id", "shingle", "leader", slack))


def compute_prefixes(
    sets: list[np.ndarray],
    shared_shingles: np.ndarray,
    set_counts: np.ndarray,
    threshold_pct: int,
) -> list[np.ndarray]:
    """Return the set index, set size, shingle and reach for each shared shingle in a set's prefix.

    ``set_counts`` is the number of sets containing each of ``shared_shingles``. Any other shingle
    is assumed to occur in only one set.
    """
    sizes, shingles = np.array(
        [len(shingle_set) for shingle_set in sets]
    ), np.concatenate(sets)
    set_idx = np.repeat(np.arange(len(sets)), sizes)
    frequencies = np.ones(len(shingles), np.int64)
    if len(shared_shingles):
        order = np.argsort(shared_shingles)
        match_idx = order.take(
            shared_shingles[order].searchsorted(shingles), mode="clip"
        )
        frequencies = np.where(
            shared_shingles[match_idx] == shingles, set_counts[match_idx], 1
        )
    # The sort is stable, so shingles with equal frequency stay in hash order.
    frequency_order = np.lexsort((frequencies, set_idx))
    suffix_lengths, sizes = (
        sizes_to_offsets(sizes)[set_idx + 1] - np.arange(len(shingles)),
        sizes[set_idx],
    )
    reaches = suffix_lengths * (100 + threshold_pct) // threshold_pct - sizes
    is_candidate = (frequencies[frequency_order] > 1) & (
        100 * suffix_lengths >= threshold_pct * sizes
    )
    return [
        column[is_candidate]
        for column in (set_idx, sizes, shingles[frequency_order], reaches)
    ]


def _pack_shingle_counts(
    keys: pa.Table, offsets: np.ndarray, shingles: np.ndarray, counts: np.ndarray
) -> pa.Table:
    with_shingles = keys.append_column("shingles", to_list_array(offsets, shingles))
    return with_shingles.append_column("holders", to_list_array(offsets, counts))
