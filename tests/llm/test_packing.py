from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from haulpay.llm import packing, queries
from haulpay.llm.grouping_ga import Island, packing_cost
from haulpay.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from haulpay.sources.datasets import stage
from tests.compare import assert_same_rows, collect_rows
from tests.conftest import get_sample_folder
from tests.llm.corpus import (
    make_dataframe,
    make_edge_case_rows,
    read_rows,
    get_tokenizer_path,
)


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path("byte_bpe_50k.json")


def reference_pieces(
    tokenizer_path: str, rows: list[tuple], capacity: int
) -> list[dict]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "").ids, 2], "<u4")
        boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            metadata = {
                "doc_id": doc_id,
                "piece": piece_index,
                "start": start,
                "length": end - start,
            }
            pieces.append({**metadata, "tokens": ids[start:end].tobytes()})
    return pieces


def validate_sequences(rows: list[dict], capacity: int) -> dict[int, list[dict]]:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        preceding_pieces = sequences[row["sequence_id"]]
        assert row["offset"] == sum(piece["length"] for piece in preceding_pieces)
        assert row["offset"] + row["length"] <= capacity
        preceding_pieces.append(row)
    return sequences


def drop_placement_columns(rows: list[dict]) -> list[dict]:
    return [
        {k: v for k, v in row.items() if k not in ("sequence_id", "offset")}
        for row in rows
    ]


def best_fit_decreasing(lengths, capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        if best_fit is None:
            free_space.append(capacity - length)
        else:
            free_space[free_space.index(best_fit)] -= length
    return len(free_space)


def make_adversarial_lengths(num_bins: int) -> np.ndarray:
    """Generate length triplets that exactly fill bins of size 100, a hard case for best-fit."""
    pairs = np.random.default_rng(0).integers(26, 38, (num_bins, 2))
    return np.sort(np.append(pairs, 100 - pairs.sum(axis=1)))[::-1]


def test_crossover_yields_valid_packings_and_evolution_beats_initial_population():
    lengths = make_adversarial_lengths(30)
    island = Island(lengths, 100, np.random.default_rng(0))
    initial_population = island.founders(6)
    for _ in range(50):
        bin_loads = np.bincount(
            island.crossover(initial_population[0], initial_population[-1]), lengths
        )
        assert (
            bin_loads.min() > 0
            and bin_loads.max() <= 100
            and bin_loads.sum() == lengths.sum()
        )
    best, *_ = island.evolve(initial_population, 6, 1000)
    assert packing_cost(best, lengths)[0] < min(
        packing_cost(solution, lengths)[0] for solution in initial_population
    )


def test_large_pool_packs_within_one_bin_of_lower_bound():
    lengths = np.random.default_rng(0).lognormal(6.2, 0.9, 8000).astype(int) % 1023 + 1
    lengths = np.sort(lengths)[::-1]
    island = Island(lengths, 1024, np.random.default_rng(0))
    initial_population = island.founders(6)
    bin_loads = np.bincount(island.evolve(initial_population, 6, 60)[0], lengths)
    assert len(bin_loads) < min(
        packing_cost(solution, lengths)[0] for solution in initial_population
    )
    assert bin_loads.max() <= 1024 and len(bin_loads) <= -(-lengths.sum() // 1024) + 1


def test_evolution_beats_initial_population_on_corpus_lengths(vocabulary):
    texts = [
        row["text"] or "" for row in read_rows(get_sample_folder("sf0.1"), "documents")
    ]
    encoded = Tokenizer.from_file(vocabulary).encode_batch_fast(
        texts, add_special_tokens=False
    )
    lengths = np.array([len(ids) + 1 for ids in encoded]) % 1024
    lengths, config = np.sort(lengths[lengths > 0])[::-1], EvolutionConfig()
    island = Island(lengths, 1024, np.random.default_rng(0))
    initial_population = island.founders(config.population)
    best, *_ = island.evolve(
        initial_population, config.population, config.children_per_epoch
    )
    bin_loads = np.bincount(best, lengths)
    assert bin_loads.max() <= 1024 and bin_loads.sum() == lengths.sum()
    assert len(bin_loads) < min(
        packing_cost(solution, lengths)[0] for solution in initial_population
    )


def optimal_bin_count(lengths: list[int], capacity: int, free_space: tuple = ()) -> int:
    """Return the minimum number of bins, found by exhaustive search."""
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    states = {
        (*free_space[:i], space - first, *free_space[i + 1 :])
        for i, space in enumerate(free_space)
    }
    states = {
        tuple(sorted(state)) for state in (*states, (*free_space, capacity - first))
    }
    return min(
        optimal_bin_count(rest, capacity, state) for state in states if state[0] >= 0
    )


def test_small_inputs_reach_optimum_even_when_best_fit_does_not():
    rng, num_improved = np.random.default_rng(0), 0
    for _ in range(40):
        lengths = np.sort(rng.integers(18, 50, 9))[::-1]
        island = Island(lengths, 100, rng)
        min_bins = optimal_bin_count(lengths.tolist(), 100)
        assert (
            packing_cost(island.evolve(island.founders(6), 6, 300)[0], lengths)[0]
            == min_bins
        )
        num_improved += min_bins < best_fit_decreasing(lengths, 100)
    assert num_improved


def test_only_best_packing_migrates_to_next_island(spark):
    lengths = [6, 6, 4, 4]
    best = [0, 1, 0, 1]
    worst = [0, 1, 2, 3]
    population_rows = [
        (0, 0, lengths, best),
        (0, 0, lengths, worst),
        (0, 2, lengths, worst),
    ]
    packings_df = spark.createDataFrame(population_rows, packing._PACKING_SCHEMA)
    migrated_df = packing._run_epoch(
        packings_df, 1, 10, EvolutionConfig(islands=3, children_per_epoch=0)
    )
    expected = [(0, best), (0, worst), (0, worst), (1, best), (2, worst)]
    assert sorted(migrated_df.select("island", "bins").collect()) == expected


def test_tie_breaking_is_independent_of_partitioning(spark):
    def pack_sequences(num_partitions: int) -> set:
        pieces_df = (
            spark.range(300)
            .selectExpr("id", "id % 7 + 1 AS length")
            .repartition(num_partitions)
        )
        packed_df = pack_pieces(
            pieces_df, 10, EvolutionConfig(pool_pieces=100, islands=2, epochs=1)
        )
        sequences = validate_sequences(collect_rows(packed_df), 10).values()
        return {tuple(piece["id"] for piece in sequence) for sequence in sequences}

    assert pack_sequences(1) == pack_sequences(7)


def test_island_model_beats_best_fit_decreasing(spark):
    lengths = make_adversarial_lengths(30)
    pieces_df = spark.createDataFrame(
        [(int(length),) for length in lengths], "length long"
    )
    sequences = validate_sequences(collect_rows(pack_pieces(pieces_df, 100)), 100)
    assert len(sequences) < best_fit_decreasing(lengths, 100)


def test_edge_case_rows_are_chunked_packed_in_pools_and_assembled(spark, vocabulary):
    rows = [*make_edge_case_rows(), (70, " a" * 63), (71, " a" * 64), (72, " a" * 127)]
    pieces_df = chunk_documents(
        make_dataframe(spark, rows, clashing="length piece"), vocabulary, 2, 64
    )
    conflicting_df = pieces_df.selectExpr("*", "'extra' AS pool", "'extra' AS offset")
    packed_df = stage(
        pack_pieces(
            conflicting_df, 64, EvolutionConfig(pool_pieces=7, islands=2, epochs=2)
        )
    )
    packed_rows = collect_rows(packed_df)
    expected = [
        piece | {"pool": "extra"} for piece in reference_pieces(vocabulary, rows, 64)
    ]
    assert_same_rows(drop_placement_columns(packed_rows), expected)

    assembled = {
        row["sequence_id"]: row["tokens"]
        for row in collect_rows(assemble_sequences(packed_df))
    }
    sequences = validate_sequences(packed_rows, 64).items()
    assert assembled == {
        key: b"".join(row["tokens"] for row in pieces) for key, pieces in sequences
    }


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_pieces(spark.createDataFrame([(length,)], "length long"), 8)


def test_handles_empty_table(spark):
    assert collect_rows(queries.build_packing_plan(make_dataframe(spark, []))) == []


def test_query_packs_all_pieces_at_least_as_well_as_best_fit(
    spark, medium_dir, vocabulary
):
    documents = [
        (row["doc_id"], row["text"]) for row in read_rows(medium_dir, "documents")
    ]
    expected = reference_pieces(vocabulary, documents, 1024)
    for piece in expected:
        piece["ids_crc32"] = crc32(piece.pop("tokens"))
    rows = collect_rows(queries.packed_pieces(spark, medium_dir))
    assert_same_rows(drop_placement_columns(rows), expected)
    lengths = [piece["length"] for piece in expected]
    assert len(validate_sequences(rows, 1024)) <= best_fit_decreasing(lengths, 1024)
