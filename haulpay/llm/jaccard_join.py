"""Link all documents with similar word-shingle sets and group them into connected components.

The similarity join is exact. Each step only prunes pairs that are provably dissimilar:

1. Documents with identical shingle sets are deduplicated into a single *set*.
2. Sets are partitioned into *blocks*, connected by shared keys from ``compute_blocking_keys``.
   Boilerplate can create large blocks, which are split again by ``find_shared_prefix_shingles``.
3. Within a block, a set can only match sets in the same or an adjacent *size band*. Two adjacent
   bands form a *cell*, which is split into *strips* of bounded size. A pair of strips is a *tile*,
   processed by one UDF call.
4. Within a tile, popcounts of hashed bitmaps give an upper bound on each pair's overlap.
5. Text is joined back only for sets that still have a candidate, to intersect the sorted shingles
   exactly. A tile returns a spanning forest and link counts, never the individual pairs.

Counting links requires every tile of a cell. Finding only the groups takes far fewer: each strip is
compared with itself and a few *pivots*, then only distinct groups that share a prefix shingle are
compared. Templates and large near-duplicate clusters therefore have linear cost. The quadratic
worst case is a cluster whose pairs all fall just below the threshold, which only the bitmap filter
can prune.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulpay.llm import shingles
from haulpay.llm.graphs import components, build_shared_key_edges
from haulpay.llm.prefix_filter import find_shared_prefix_shingles
from haulpay.llm.tasks import to_list_array, map_texts, sizes_to_offsets, text_column
from haulpay.operators.joins import latest, lookup_join, lookup_found
from haulpay.session import task_count
from haulpay.sources.datasets import stage

_CELL = ["block", "band"]
_TILE = [*_CELL, "row_strip", "column_strip"]
# Composite key of a document row. Rows that match on both columns are interchangeable.
_ROW = ["doc_id", "text_hash"]
_SET = ["set_id", "copies", "n_shingles", "bitmap", *_ROW]
# Each strip gains about one pivot per this many sets.
_SETS_PER_PIVOT = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Sets of ``words``-word shingles are linked if 100 * intersection >= ``percent`` * union."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be at least 1, and percent from 1 to 100")


@dataclass(frozen=True)
class TaskLimits:
    """Size limits for a single task or broadcast. None of these affects the result."""

    strip_sets: int = 512
    strip_shingles: int = 500_000
    keys: int = 1_000_000
    edges: int = 1_000_000
    broadcast_rows: int = 500_000


def find_jaccard_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizes: TaskLimits = TaskLimits(),
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and optionally ``n_links`` for each row.

    ``component_id`` is the smallest id in the connected component, and ``n_links`` is the number of
    other rows linked directly, including exact duplicates. The threshold is inclusive. Text that is
    null or has no words has no shingles and no links. Very long text is shingled in full within one
    task. Repeated rows count as duplicates of each other. Rows with a null id are included, but
    ``component_id`` is null only if all ids in the component are. Other columns are ignored, and
    empty input returns no rows.
    """
    rows = _link_documents(docs, similarity, sizes, count_links)
    component_id = F.coalesce("first_row.doc_id", "doc_id").alias("component_id")
    return rows.select(
        "doc_id", "n_shingles", component_id, *(["n_links"] if count_links else [])
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizes: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Keep one row from each ``find_jaccard_groups`` group, preserving all columns.

    The row with the smallest id is kept. Ties are broken arbitrarily if that id is repeated or all
    ids are null. Rows whose text is null or has no words belong to no group and are always kept.
    Very long texts are compared in full, other columns may have any name, and empty input returns
    no rows.
    """
    linked = _link_documents(docs, similarity, sizes, count_links=False).filter(
        F.col("n_links") > 0
    )
    is_canonical = F.struct(*_ROW).eqNullSafe(F.col("first_row")).alias("stays")
    row_flags = stage(
        linked.groupBy(*_ROW, is_canonical).agg((F.count("*") > 1).alias("is_repeated"))
    )
    unique_docs = _filter_by_row_list(
        docs, row_flags.filter("is_repeated OR NOT stays"), "left_anti", sizes
    )
    if (repeated_keys := row_flags.filter("is_repeated AND stays")).isEmpty():
        return unique_docs
    duplicates = _filter_by_row_list(docs, repeated_keys, "left_semi", sizes)
    deduplicated = duplicates.groupBy("doc_id", F.xxhash64(text_column())).agg(
        F.first(F.struct("*"))
    )
    return unique_docs.union(deduplicated.toDF(*_ROW, "row").select("row.*"))


def _link_documents(
    docs: DataFrame, similarity: SimilarityConfig, sizes: TaskLimits, count_links: bool
) -> DataFrame:
    """Return each row's key, ``n_shingles``, ``n_links`` found and, if grouped, ``first_row``."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_column())
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    schema = "n_shingles long, node long, check long, bitmap binary, keys array<long>, n_keys long"
    sketches = map_texts(
        texts, _ROW, schema, partial(_compute_sketches, similarity=similarity)
    )
    sketches = stage(sketches.withColumn("set_id", F.monotonically_increasing_id()))

    non_empty = sketches.filter(F.col("n_shingles") > 0)
    first_row = F.min(F.struct(F.col("doc_id").isNull().alias("is_nameless"), *_ROW))
    sets = non_empty.groupBy("node", "check", "n_shingles").agg(
        F.min("set_id").alias("set_id"),
        F.count("*").alias("copies"),
        F.first("bitmap").alias("bitmap"),
        first_row.alias("first_row"),
    )
    sets = stage(sets)
    key_count = sketches.agg(F.sum("n_keys")).first()[0] or 0
    blocks = components(
        build_shared_key_edges(non_empty, key_count, sizes.keys), sizes.edges
    )
    blocked_sets, shared_shingles = _split_large_blocks(
        texts, _assign_blocks(sets, blocks, sizes), similarity, sizes
    )
    if count_links or shared_shingles is None:
        tiles = _explode_to_tiles(
            _assign_cells(blocked_sets, similarity, sizes),
            _strip_range(F.col("strips")),
        )
        links = _link_sets(texts, tiles, similarity, sizes, count_links)
        roots = _find_component_roots(links, sizes)
    else:
        links, roots = _find_spanning_links(
            texts, blocked_sets, shared_shingles, similarity, sizes
        )

    groups = _summarise_groups(sets, links, roots)
    rows = lookup_join(
        sketches.select(*_ROW, "n_shingles", "node", "check"), groups, ["node", "check"]
    )
    return rows.withColumn("n_links", F.coalesce("n_links", F.lit(0)))


def _compute_sketches(texts: pa.StringArray, similarity: SimilarityConfig) -> list:
    """Sketch each text. ``node`` and ``check`` are the halves of a 128-bit set fingerprint."""
    sets = shingles.build_shingle_sets(texts, similarity.words)
    fingerprints = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)
    keys = [
        shingles.compute_blocking_keys(shingle_set, similarity.percent)
        for shingle_set in sets
    ]
    key_counts = list(map(len, keys))
    return [
        list(map(len, sets)),
        fingerprints[::2],
        fingerprints[1::2],
        list(map(shingles.bitmap, sets)),
        to_list_array(
            sizes_to_offsets(key_counts), np.concatenate(keys).view(np.int64)
        ),
        key_counts,
    ]


def _assign_blocks(sets: DataFrame, blocks: DataFrame, sizes: TaskLimits) -> DataFrame:
    """Drop singletons and add each set's ``block``, with its ``strips`` and ``smallest`` set size.

    A block's id is its minimum ``set_id``. ``root`` identifies the set's group as known so far.
    """
    roots = blocks.select("root", "root").toDF("node", "root").distinct()
    blocked_sets = lookup_found(
        sets.select("*", "first_row.*"), blocks.union(roots), ["node"]
    )
    blocked_sets = stage(blocked_sets.select(*_SET, "root"))
    block_stats = blocked_sets.groupBy("root").agg(
        F.min("set_id").alias("block"),
        _strip_count(F.count("*"), F.sum("n_shingles"), sizes).alias("strips"),
        F.min("n_shingles").alias("smallest"),
    )
    return stage(
        lookup_join(blocked_sets, block_stats, ["root"]).withColumn(
            "root", F.col("set_id")
        )
    )


def _split_large_blocks(
    texts: DataFrame,
    blocked_sets: DataFrame,
    similarity: SimilarityConfig,
    sizes: TaskLimits,
) -> tuple[DataFrame, DataFrame | None]:
    """Split multi-strip blocks by shared prefix shingles, and also return those shingles, if any.

    Sets in these blocks that share no prefix shingle are dropped. The rest get a ``slack`` column,
    which is higher for sets with fewer unique shingles.
    """
    small_blocks = blocked_sets.filter("strips = 1")
    large_blocks = blocked_sets.filter("strips > 1")
    if not (shingle_count := large_blocks.agg(F.sum("n_shingles")).first()[0]):
        return small_blocks, None
    partition_key = F.xxhash64("block", _hash_to_strip(F.col("strips"))).alias("share")
    set_texts = _join_texts(
        large_blocks.select("set_id", "smallest", partition_key, *_ROW), texts, sizes
    )
    num_buckets = ceil(shingle_count / sizes.keys)
    shared_shingles = find_shared_prefix_shingles(
        stage(set_texts), similarity.words, similarity.percent, num_buckets
    )

    sub_blocks = components(
        shared_shingles.select("set_id", "leader").toDF("a", "b"), sizes.edges
    )
    candidates = shared_shingles.groupBy("set_id").agg(F.max("slack").alias("slack"))
    candidates = lookup_join(candidates, sub_blocks.toDF("set_id", "block"), ["set_id"])
    split_blocks = lookup_found(
        large_blocks,
        candidates.withColumn("block", F.coalesce("block", "set_id")),
        ["set_id"],
    )
    return (
        stage(split_blocks.unionByName(small_blocks, allowMissingColumns=True)),
        shared_shingles,
    )


def _assign_bands(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each set to its size ``band`` and replicate it to the band below as ``is_guest``."""
    # Widen the bands slightly so that rounding errors cannot separate linked sets.
    band = F.floor(F.log("n_shingles") / (log(100 / similarity.percent) + 1e-6))
    return sets.select(
        "*", F.posexplode(F.array(band, band - 1)).alias("is_guest", "band")
    )


def _assign_cells(
    blocked_sets: DataFrame, similarity: SimilarityConfig, sizes: TaskLimits
) -> DataFrame:
    """Assign sets to cells that have pairs to compare, and to one ``strip`` of each such cell.

    Pairs of ``is_guest`` replicas are skipped because they are compared in the next cell.
    """
    members = _assign_bands(blocked_sets, similarity)
    cells = members.groupBy(*_CELL).agg(
        F.count("*").alias("sets"),
        _strip_count(F.count("*"), F.sum("n_shingles"), sizes).alias("strips"),
        F.min("is_guest").alias("all_guests"),
    )
    members = lookup_found(members, cells.filter("sets > 1 AND all_guests = 0"), _CELL)
    return members.withColumn("strip", _hash_to_strip(F.col("strips")))


def _strip_count(set_count: Column, shingle_count: Column, sizes: TaskLimits) -> Column:
    return F.ceil(
        F.greatest(set_count / sizes.strip_sets, shingle_count / sizes.strip_shingles)
    )


def _hash_to_strip(num_strips: Column) -> Column:
    return F.pmod(F.xxhash64("set_id"), num_strips)


def _strip_range(end: Column) -> Column:
    return F.sequence(F.lit(0), end - 1)


def _find_spanning_links(
    texts: DataFrame,
    blocked_sets: DataFrame,
    shared_shingles: DataFrame,
    similarity: SimilarityConfig,
    sizes: TaskLimits,
) -> tuple[DataFrame, DataFrame]:
    """Return a subset of links that spans every connected component, and the component roots."""
    members = stage(_assign_cells(blocked_sets, similarity, sizes))
    multi_strip_members = members.filter("strips > 1")
    tiles = _explode_to_tiles(
        members.unionByName(_replicate_pivots(multi_strip_members)), F.array("strip")
    )
    links = _link_sets(texts, tiles, similarity, sizes)
    roots = _find_component_roots(links, sizes)

    pending_sets = lookup_join(
        multi_strip_members.select(*_SET, "block").distinct(), roots, ["set_id"]
    )
    pending_sets = stage(pending_sets.withColumn("root", F.coalesce("root", "set_id")))
    if (
        pending_sets.isEmpty()
        or (
            candidates := stage(
                _find_cross_group_candidates(pending_sets, shared_shingles, sizes)
            )
        ).isEmpty()
    ):
        return links, roots
    members = _assign_bands(candidates, similarity)
    tiles = _build_cross_group_tiles(
        lookup_found(members, _find_multi_group_cells(members, sizes), _CELL)
    )
    links = links.union(_link_sets(texts, tiles, similarity, sizes))
    return links, _find_component_roots(links, sizes)


def _replicate_pivots(members: DataFrame) -> DataFrame:
    """Pick a few pivot sets per cell and replicate them to each of the cell's other strips.

    Pivots are the sets with the highest slack, such as the original of many edited copies.
    """
    num_pivots = F.ceil(F.col("sets") / F.col("strips") / _SETS_PER_PIVOT)
    bucketed = members.withColumn("seat", F.pmod(F.hash("set_id"), num_pivots))
    pivots = latest(bucketed, [*_CELL, "seat"], ["slack", "set_id"]).drop("seat")
    other_strips = F.array_remove(_strip_range(F.col("strips")), F.col("strip"))
    return pivots.withColumn("strip", F.explode(other_strips))


def _find_cross_group_candidates(
    sets: DataFrame, shared_shingles: DataFrame, sizes: TaskLimits
) -> DataFrame:
    """Return sets that share a prefix shingle with another group, once per comparison ``block``.

    Each rare shingle gets its own block, so that chains of them cannot form a large one. A block's
    common shingles mostly occur in the same sets, so they stay in the original block.
    """
    postings = lookup_found(
        shared_shingles, sets.select("set_id", "block", "root"), ["set_id"]
    )
    shingle_flags = postings.groupBy("shingle").agg(
        (F.min("root") < F.max("root")).alias("is_divided"),
        (F.count("*") <= sizes.strip_sets).alias("is_rare"),
    )
    postings = lookup_found(postings, shingle_flags.filter("is_divided"), ["shingle"])
    block = (
        F.when(F.col("is_rare"), F.col("shingle"))
        .otherwise(F.col("block"))
        .alias("block")
    )
    return lookup_join(
        postings.select("set_id", block).distinct(), sets.drop("block"), ["set_id"]
    )


def _find_multi_group_cells(members: DataFrame, sizes: TaskLimits) -> DataFrame:
    """Return each multi-group cell's ``largest`` group and the strip counts in and outside it."""
    groups = members.groupBy(*_CELL, "root").agg(
        F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles")
    )
    largest = F.max(F.struct("sets", "shingles", "root"))
    outer_totals = (F.sum(name) - largest[name] for name in ("sets", "shingles"))
    cells = groups.groupBy(*_CELL).agg(
        largest["root"].alias("largest"),
        _strip_count(largest["sets"], largest["shingles"], sizes).alias("inner_strips"),
        _strip_count(*outer_totals, sizes).alias("outer_strips"),
    )
    return cells.filter(F.col("outer_strips") > 0)


def _build_cross_group_tiles(members: DataFrame) -> DataFrame:
    """Build tiles for all pairs except those within the largest group, whose strips come last."""
    is_outer = F.col("root") != F.col("largest")
    inner = F.col("inner_strips")
    outer = F.col("outer_strips")
    strip = F.when(is_outer, _hash_to_strip(outer)).otherwise(
        outer + _hash_to_strip(inner)
    )
    strip_end = F.when(is_outer, outer + inner).otherwise(outer)
    return _explode_to_tiles(
        members.withColumn("strip", strip), _strip_range(strip_end)
    )


def _explode_to_tiles(members: DataFrame, other_strips: Column) -> DataFrame:
    """Replicate each member to every tile that pairs its strip with one of ``other_strips``."""
    return members.withColumn("other", F.explode(other_strips)).select(
        *_CELL,
        F.least("strip", "other").alias("row_strip"),
        F.greatest("strip", "other").alias("column_strip"),
        *("strip", "is_guest", "root", *_SET),
    )


def _link_sets(
    texts: DataFrame,
    tiles: DataFrame,
    similarity: SimilarityConfig,
    sizes: TaskLimits,
    count_links: bool = False,
) -> DataFrame:
    """Return one row per tile and linked set ``a``, with its group's representative set ``b``.

    ``linked`` counts the document rows that ``a`` is linked to. Without ``count_links``, pairs that
    are already connected are skipped and not counted.
    """

    def filter_candidates(tile: pa.Table) -> pa.Table:
        left, right, candidate_mask = _find_candidate_pairs(tile, similarity)
        return tile.take(
            np.union1d(
                left[candidate_mask.any(axis=1)], right[candidate_mask.any(axis=0)]
            )
        )

    def verify_tile(tile: pa.Table) -> pa.Table:
        sets = shingles.shingle_sets_from_table(tile, similarity.words)
        set_ids = tile["set_id"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(sets), np.int64)
        labels = np.arange(len(sets))
        left, right, candidate_mask = _find_candidate_pairs(tile, similarity)
        if not count_links:
            rows = zip(left, candidate_mask, strict=True)
            candidate_mask = (
                row & (labels[right] != labels[index]) for index, row in rows
            )
        matches = shingles.verify_candidates(
            sets, left, right, candidate_mask, similarity.percent
        )
        for index, neighbours in matches:
            link_counts[index] += copies[neighbours].sum()
            link_counts[neighbours] += copies[index]
            merge_mask = np.zeros(len(sets), bool)
            merge_mask[labels[neighbours]] = True
            labels[merge_mask[labels]] = labels[index]
        return pa.table(
            {"a": set_ids, "b": set_ids[labels], "linked": link_counts}
        ).filter(link_counts > 0)

    # A tile's cost is quadratic in its rows, so the partition count must not depend on byte size.
    num_partitions = task_count(texts.sparkSession)
    candidates = (
        tiles.repartition(num_partitions, *_TILE)
        .groupBy(*_TILE)
        .applyInArrow(filter_candidates, tiles.schema)
    )
    with_texts = _join_texts(stage(candidates), texts, sizes).repartition(
        num_partitions, *_TILE
    )
    return stage(
        with_texts.groupBy(*_TILE).applyInArrow(
            verify_tile, "a long, b long, linked long"
        )
    )


def _find_candidate_pairs(
    tile: pa.Table, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's row and column set indices, and a mask of the candidate pairs it owns."""
    strip = tile["strip"].to_numpy()
    is_guest = tile["is_guest"].to_numpy() > 0
    row_strip = tile["row_strip"][0].as_py()
    column_strip = tile["column_strip"][0].as_py()
    left = np.flatnonzero(strip == row_strip)
    right = np.flatnonzero(strip == column_strip)
    bitmaps = tile["bitmap"].to_pylist()
    set_sizes = tile["n_shingles"].to_numpy()
    candidate_mask = shingles.compute_candidate_mask(
        bitmaps, set_sizes, left, right, similarity.percent
    )
    roots = tile["root"].to_numpy()
    candidate_mask &= (roots[left, None] != roots[right]) & ~(
        is_guest[left, None] & is_guest[right]
    )
    return (
        left,
        right,
        np.triu(candidate_mask, 1) if row_strip == column_strip else candidate_mask,
    )


def _find_component_roots(links: DataFrame, sizes: TaskLimits) -> DataFrame:
    return components(links, sizes.edges).toDF("set_id", "root")


def _summarise_groups(sets: DataFrame, links: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the fingerprint, ``n_links`` and ``first_row`` of each duplicated or linked set."""
    link_counts = links.groupBy(F.col("a").alias("set_id")).agg(
        F.sum("linked").alias("linked")
    )
    n_links = F.col("copies") - 1 + F.coalesce("linked", F.lit(0))
    linked = (
        lookup_join(sets, link_counts, ["set_id"])
        .withColumn("n_links", n_links)
        .filter("n_links > 0")
    )
    linked = lookup_join(linked, roots, ["set_id"])
    root = F.coalesce("root", "set_id").alias("root")
    linked = stage(linked.select("node", "check", "n_links", "first_row", root))
    first_rows = linked.groupBy("root").agg(
        F.min("first_row").dropFields("is_nameless")
    )
    return lookup_join(linked, first_rows.toDF("root", "first_row"), ["root"]).drop(
        "root"
    )


def _join_texts(rows: DataFrame, texts: DataFrame, sizes: TaskLimits) -> DataFrame:
    """Join ``text`` onto staged rows. If ``rows`` is small, only matching texts are shuffled."""
    return lookup_join(
        rows, _filter_by_row_list(texts, rows, "left_semi", sizes).distinct(), _ROW
    )


def _filter_by_row_list(
    docs: DataFrame, listed: DataFrame, how: str, sizes: TaskLimits
) -> DataFrame:
    """Semi- or anti-join documents to staged row keys, broadcast if small to avoid a shuffle."""
    keys = listed.select(*_ROW).distinct().toDF("_listed_id", "_listed_hash")
    if listed.count() <= sizes.broadcast_rows:
        keys = F.broadcast(keys)
    same_id = docs["doc_id"].cast("long").eqNullSafe(keys["_listed_id"])
    same_text = F.xxhash64(docs["text"].cast("string")) == keys["_listed_hash"]
    return docs.join(keys, same_id & same_text, how)
