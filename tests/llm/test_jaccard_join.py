import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulpay.llm import jaccard_join, queries, shingles
from haulpay.llm.graphs import build_star_edges
from haulpay.llm.jaccard_join import (
    SimilarityConfig,
    TaskLimits,
    drop_near_duplicates,
    find_jaccard_groups,
)
from haulpay.llm.prefix_filter import compute_prefixes
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.llm.corpus import connect_duckdb, make_dataframe, make_edge_case_rows, prose

SMALL_TASK_SIZES = TaskLimits(
    strip_sets=8, strip_shingles=2000, keys=900, edges=60, broadcast_rows=0
)


def reference_shingles(text: str | None, width: int) -> set:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[n : n + width]) for n in range(max(1, len(words) - width + 1))
    } - {()}


def brute_force_jaccard_join(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[dict]:
    sets = [reference_shingles(text, similarity.words) for _, text in rows]
    neighbours = [
        {
            m
            for m, b in enumerate(sets)
            if a and 100 * len(a & b) >= similarity.percent * len(a | b)
        }
        for a in sets
    ]
    results = []
    for n, (doc_id, _) in enumerate(rows):
        visited = {n}
        while frontier := set().union(*(neighbours[m] for m in visited)) - visited:
            visited |= frontier
        min_doc_id = min(
            (rows[m][0] for m in visited if rows[m][0] is not None), default=None
        )
        group = {"component_id": min_doc_id, "n_links": len(neighbours[n] - {n})}
        results.append({"doc_id": doc_id, "n_shingles": len(sets[n]), **group})
    return results


def make_near_duplicate_rows() -> list[tuple]:
    """Build a near-duplicate cluster, a sliding-window chain, growing prefixes and exact duplicates."""
    rng = random.Random(0)
    base = prose(120, 0).split()
    long_words = prose(400, 5).split()
    cluster = [
        [w if rng.random() > 0.012 else f"edit{n}" for w in base] for n in range(50)
    ]
    chain = [long_words[start : start + 70] for start in range(0, 90, 3)]
    prefixes = [long_words[200 : 200 + size] for size in range(1, 100, 2)]
    texts = [" ".join(words) for words in cluster + chain + prefixes] + [
        prose(30, 7).upper()
    ] * 20
    rng.shuffle(texts)
    return list(enumerate([*texts, prose(30, 7).replace(" ", "\t\n")], 100))


@settings(deadline=None)
@given(st.lists(st.text("abAÉé \t\n\x1c\u00a0"), min_size=1), st.integers(1, 5))
def test_hashed_shingle_sets_match_reference_sizes_and_overlaps(texts, width):
    hashed = [
        set(hashes) for hashes in shingles.build_shingle_sets(pa.array(texts), width)
    ]
    reference = [reference_shingles(text, width) for text in texts]
    overlaps = [
        [len(a & b) for a in sets for b in sets] for sets in (hashed, reference)
    ]
    assert overlaps[0] == overlaps[1]


@settings(deadline=None, max_examples=400)
@given(
    st.integers(1, 600), st.integers(20, 100), st.floats(0, 1), st.integers(0, 2**32)
)
def test_filters_have_no_false_negatives_at_threshold(shared, percent, split, seed):
    unshared = shared * (100 - percent) // percent
    values = np.random.default_rng(seed).integers(
        2**64, size=shared + unshared, dtype=np.uint64
    )
    left_only = int(split * unshared)
    sets = [np.sort(values[: left_only + shared]), np.sort(values[left_only:])]
    assert np.intersect1d(
        *(shingles.compute_blocking_keys(hashes, percent) for hashes in sets)
    ).size
    bitmaps = list(map(shingles.bitmap, sets))
    sizes = np.array(list(map(len, sets)))
    assert shingles.compute_candidate_mask(
        bitmaps, sizes, np.array([0]), np.array([1]), percent
    ).all()
    doc_freqs = np.random.default_rng(seed).integers(2, 5, size=len(values))
    set_ids, _, prefix_keys, max_match_sizes = compute_prefixes(
        sets, values, doc_freqs, percent
    )
    eligible_keys = (
        prefix_keys[(set_ids == n) & (max_match_sizes >= sizes[1 - n])] for n in (0, 1)
    )
    assert np.intersect1d(*eligible_keys).size


def test_bitmap_filter_prunes_unrelated_sets():
    sets = shingles.build_shingle_sets(
        pa.array([prose(200, seed) for seed in range(50)]), 3
    )
    bitmaps = list(map(shingles.bitmap, sets))
    sizes = np.array(list(map(len, sets)))
    candidates = shingles.compute_candidate_mask(
        bitmaps, sizes, np.arange(50), np.arange(50), 80
    )
    assert np.array_equal(candidates, np.eye(50))


def test_shuffled_chain_collapses_to_star_graph():
    chain = np.random.default_rng(0).permutation(1000) - 5
    leaves, roots = build_star_edges(
        np.append(chain[:-1], 2001), np.append(chain[1:], 2000)
    )
    assert dict(zip(leaves, roots)) == dict.fromkeys(range(-4, 995), -5) | {2001: 2000}


@pytest.mark.parametrize(
    ("similarity", "sizes"),
    [
        (SimilarityConfig(3, 90), SMALL_TASK_SIZES),
        (SimilarityConfig(5, 80), TaskLimits()),
    ],
)
def test_groups_and_link_counts_match_brute_force(spark, similarity, sizes):
    rows = [
        *make_near_duplicate_rows(),
        *make_edge_case_rows(),
        (98, prose(30_000, 1) + " more"),
        (99, prose(25, 3)),
    ]
    docs = make_dataframe(spark, rows, clashing="n_shingles component_id text_hash")
    groups = find_jaccard_groups(docs, similarity, sizes, count_links=True)
    assert_same_rows(groups, brute_force_jaccard_join(rows, similarity))


def test_groups_match_brute_force_for_templated_texts_near_threshold(spark):
    rng = random.Random(1)
    template = [f"w{n}" for n in range(90)]
    passages = [prose(rng.randint(3, 14), seed).split() for seed in range(25)]
    texts = [sum(rng.sample(passages, rng.randint(1, 4)), template) for _ in range(150)]
    texts += [
        [w if rng.random() > 0.03 else f"e{n}" for w in template[::-1]]
        for n in range(120)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    expected = brute_force_jaccard_join(rows, SimilarityConfig())
    assert 50 < len({row["component_id"] for row in expected}) < 220
    for row in expected:
        del row["n_links"]
    assert_same_rows(
        find_jaccard_groups(make_dataframe(spark, rows), sizes=SMALL_TASK_SIZES),
        expected,
    )


def test_deduplication_keeps_one_row_per_group(spark):
    words = [f"w{n}" for n in range(15)]
    # The first text has 10 shingles. The second shares 8 (exactly 80%) and the third shares 6.
    texts = [" ".join(words[:14]), " ".join(words[:12]), " ".join(words[:10])]
    retained = [
        (1, texts[1]),
        (3, texts[2]),
        (4, "a"),
        (None, "b"),
        (6, "c"),
        (7, None),
        (8, ""),
    ]
    duplicates = [(2, texts[0]), (4, "a"), (None, "b"), (None, "C")]
    docs = make_dataframe(
        spark, [*duplicates, *retained, (7, None)], clashing="text_hash row stays"
    )
    expected = make_dataframe(
        spark, [*retained, (7, None)], clashing="text_hash row stays"
    )
    assert_same_rows(drop_near_duplicates(docs), expected)


def make_edited_text(*replacements: str) -> str:
    """Build a fixed 200-word text with ``replacements`` substituted at ten-word intervals."""
    words = [f"w{n}" for n in range(200)]
    words[10 : 10 + 10 * len(replacements) : 10] = replacements
    return " ".join(words)


def test_deduplication_finds_single_link_to_cluster(spark):
    cluster = [make_edited_text(f"own{n}") for n in range(80)]
    # Texts four edits apart meet the similarity threshold; texts five edits apart do not.
    leaf_texts = [make_edited_text(f"own{n}", *[f"more{n}"] * 4) for n in range(12)]
    paired_texts = [
        make_edited_text(f"half{n}", *[f"couple{n // 2}"] * 4) for n in range(12)
    ]
    rows = [
        *enumerate(cluster + leaf_texts + paired_texts, 1000),
        *make_near_duplicate_rows(),
    ]
    expected_ids = {
        row["component_id"]
        for row in brute_force_jaccard_join(rows, SimilarityConfig())
    }
    deduplicated = collect_rows(
        drop_near_duplicates(make_dataframe(spark, rows), sizes=SMALL_TASK_SIZES)
    )
    assert sorted(row["doc_id"] for row in deduplicated) == sorted(expected_ids)
    assert sum(doc_id >= 1000 for doc_id in expected_ids) == 1 + len(paired_texts) // 2


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the number of rows assigned to tiles in each pass."""
    counts, link_sets = [], jaccard_join._link_sets

    def link_sets_spy(texts, tiles, *args):
        counts.append(tiles.count())
        return link_sets(texts, tiles, *args)

    monkeypatch.setattr(jaccard_join, "_link_sets", link_sets_spy)
    return counts


def scattered_edits(n: int) -> str:
    """Return the original text for ``n == 0``, else a near duplicate that rarely matches the others."""
    edit_positions = random.Random(n).sample(range(200), 4 if n else 0)
    return " ".join(f"own{n}" if i in edit_positions else f"w{i}" for i in range(200))


CLUSTER_SHAPES = {
    "one crowd": (lambda n: make_edited_text(f"own{n}"), range(1)),
    "two crowds": (
        lambda n: make_edited_text(f"own{n}", *[f"crowd{n % 2}"] * 4),
        range(2),
    ),
    "copies of an original": (scattered_edits, range(1)),
    "a template": (lambda n: make_edited_text(*[f"own{n}"] * 5), range(800)),
}


@pytest.mark.parametrize("shape", CLUSTER_SHAPES)
def test_tile_row_count_is_linear_in_input_size(spark, tile_rows, shape):
    make_text, expected_ids = CLUSTER_SHAPES[shape]
    docs = make_dataframe(spark, [(n, make_text(n)) for n in range(800)])
    deduplicated = collect_rows(
        drop_near_duplicates(docs, sizes=TaskLimits(strip_sets=20))
    )
    assert sorted(row["doc_id"] for row in deduplicated) == list(expected_ids)
    # An all-pairs comparison of the 40 strips would replicate each set to 40 tiles.
    assert sum(tile_rows) <= 2 * 800


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_jaccard_groups(make_dataframe(spark, []))) == []


@pytest.mark.parametrize("count_links", [False, True])
def test_query_matches_reference_sql(spark, medium_dir, count_links):
    sql = (
        queries.NEAR_DUPLICATE_LINKS_SQL
        if count_links
        else queries.NEAR_DUPLICATE_GROUPS_SQL
    )
    expected = fetch_sql_rows(connect_duckdb(medium_dir, "documents"), sql)
    assert_same_rows(
        queries.near_duplicate_groups(spark, medium_dir, count_links), expected
    )
