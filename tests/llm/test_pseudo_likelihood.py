import random
import re
from collections import Counter
from math import exp, log

import numpy as np
import pytest
import xxhash

from haulpay.llm import queries
from haulpay.llm.pseudo_likelihood import (
    TrainingConfig,
    score_corpus,
    score_documents,
    train_masked_model,
)
from haulpay.llm.window_network import WindowNetwork
from haulpay.sources.datasets import load_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import make_dataframe, make_edge_case_rows, prose, read_rows

NETWORK = WindowNetwork(symbols=5, classes=3, window=2, embedding=2, hidden=4)


def test_class_probabilities_sum_to_one():
    weights = np.random.default_rng(0).normal(
        size=len(NETWORK.initial_weights(np.ones(3), 0))
    )
    log_probs = NETWORK.log_probabilities(
        weights, np.array([[0, 1, 2, 3]] * 3), np.arange(3)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=len(NETWORK.initial_weights(np.ones(3), 0)))
    batch = rng.integers(5, size=(9, 4)), rng.integers(3, size=9)

    def loss(delta):
        return -NETWORK.log_probabilities(weights + delta, *batch).mean()

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in 1e-6 * np.eye(len(weights))
    ]
    assert NETWORK.gradient(weights, *batch) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


@pytest.mark.parametrize("broadcast_tokens", [0, 10, 10_000])
def test_untrained_model_matches_unigram_frequencies(spark, broadcast_tokens):
    corpus = [prose(200, seed) + "." for seed in range(6)]
    counts = Counter(re.findall(r"\w+|\.", " ".join(corpus)))
    config = TrainingConfig(epochs=0, classes=4, broadcast_tokens=broadcast_tokens)
    model = train_masked_model(make_dataframe(spark, list(enumerate(corpus))), config)

    texts, expected = [*corpus, "KA unseen."], []
    for doc_id, text in enumerate(texts):
        tokens = re.findall(r"\w+|\.", text.lower())
        log_likelihood = sum(
            log(max(counts[token], 1) / (counts.total() + 1)) for token in tokens
        )
        scores = {
            "pseudo_log_likelihood": log_likelihood,
            "pseudo_perplexity": exp(-log_likelihood / len(tokens)),
        }
        expected.append(
            pytest.approx({"doc_id": doc_id, "n_tokens": len(tokens), **scores})
        )
    rows = collect_rows(
        score_documents(make_dataframe(spark, list(enumerate(texts))), model)
    )
    assert sorted(rows, key=lambda row: row["doc_id"]) == expected


def test_training_learns_from_bidirectional_context(spark):
    def make_modular_sum_text(seed: int, error: int = 0) -> str:
        rng = random.Random(seed)
        pairs = [(rng.randrange(3), rng.randrange(3)) for _ in range(300)]
        return " ".join(f"a{a} is{(a + b + error) % 3} b{b}" for a, b in pairs)

    config = TrainingConfig(window=1, mask_rate=1, averagings=2, batch=32)
    model = train_masked_model(
        make_dataframe(spark, [(n, make_modular_sum_text(n)) for n in range(60)]),
        config,
    )
    held_out_df = make_dataframe(
        spark,
        [(0, make_modular_sum_text(100)), (1, make_modular_sum_text(100, error=1))],
    )
    perplexities = dict(
        score_documents(held_out_df, model)
        .select("doc_id", "pseudo_perplexity")
        .collect()
    )
    # Given one neighbour, each token has three possible values. Both together determine every third token.
    assert perplexities[0] < 2.3 and perplexities[1] > 6


def test_trained_scores_match_per_token_reference(spark):
    corpus = [prose(150, seed) for seed in range(8)]
    config = TrainingConfig(
        classes=6, embedded_tokens=9, broadcast_tokens=20, averagings=2, batch=8
    )
    docs = make_dataframe(spark, list(enumerate(corpus)))
    counts = Counter(" ".join(corpus).split())
    model = train_masked_model(docs, config)
    classes = model.vocabulary.classes
    index_by_hash = {
        int(token_hash) % 2**64: i for i, token_hash in enumerate(classes.embedded)
    }

    def get_symbol(token: str) -> int:
        if (
            index := index_by_hash.get(xxhash.xxh3_64_intdigest(token.encode()))
        ) is not None:
            return 1 + len(classes.counts) + index
        return 1 + classes.of_count[classes.least_counts <= counts[token]][-1]

    class_totals = Counter({len(classes.counts) - 1: 1})
    for token, count in counts.items():
        class_totals[classes.of_symbol[get_symbol(token)]] += count
    embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
        model.network._layers(model.weights)
    )
    assert output_weights.any()
    for row in collect_rows(score_documents(docs, model)):
        tokens = corpus[row["doc_id"]].split()
        log_likelihood = 0
        symbols = [0, 0, 0, *map(get_symbol, tokens), 0, 0, 0]
        for i, token in enumerate(tokens):
            inputs = embeddings[symbols[i : i + 3] + symbols[i + 4 : i + 7]].reshape(
                -1, 1
            )
            exp_logits = np.exp(
                output_weights @ np.maximum(hidden_weights @ inputs + hidden_bias, 0)
                + output_bias
            )
            class_id = classes.of_symbol[get_symbol(token)]
            log_likelihood += log(
                exp_logits[class_id, 0]
                / exp_logits.sum()
                * counts[token]
                / class_totals[class_id]
            )
        assert row["pseudo_log_likelihood"] == pytest.approx(log_likelihood, rel=1e-6)


def test_scores_are_independent_of_partitioning_and_broadcast_limit(spark, small_dir):
    def compute_scores(num_partitions: int, broadcast_tokens: int) -> dict:
        docs = load_table(spark, small_dir, "documents")
        docs = docs.union(docs.filter("doc_id % 9 = 0")).repartition(num_partitions)
        config = TrainingConfig(
            averagings=2, group_examples=2000, broadcast_tokens=broadcast_tokens
        )
        return dict(
            score_corpus(docs, config).select("doc_id", "pseudo_perplexity").collect()
        )

    expected = pytest.approx(compute_scores(1, 1 << 19), rel=1e-6)
    assert compute_scores(32, 3000) == expected and compute_scores(211, 0) == expected


def test_edge_case_rows_are_scored_independently(spark):
    docs = make_dataframe(spark, make_edge_case_rows(), clashing="n_tokens row rare")
    model = train_masked_model(docs, TrainingConfig(averagings=1, broadcast_tokens=300))
    keep_columns = ["doc_id", "text", "n_tokens", "row"]
    single_partition_rows = collect_rows(
        score_documents(docs.coalesce(1), model, keep_columns)
    )
    repartitioned_rows = collect_rows(
        score_documents(docs.repartition(8), model, keep_columns)
    )
    assert len(single_partition_rows) == len(make_edge_case_rows())
    scores = {row["text"]: row["pseudo_log_likelihood"] for row in repartitioned_rows}
    for row in single_partition_rows:
        assert row["pseudo_log_likelihood"] == pytest.approx(scores[row["text"]])
        assert row["row"] == "extra"
        has_tokens = bool((row["text"] or "").strip())
        assert (row["n_tokens"] > 0) == (row["pseudo_log_likelihood"] < 0) == has_tokens
        assert (row["pseudo_perplexity"] is not None) == has_tokens


def test_handles_empty_table(spark):
    model = train_masked_model(make_dataframe(spark, []), TrainingConfig(averagings=1))
    assert collect_rows(score_documents(make_dataframe(spark, []), model)) == []
    expected = {
        "doc_id": 1,
        "n_tokens": 1,
        "pseudo_log_likelihood": 0.0,
        "pseudo_perplexity": 1.0,
    }
    assert_same_rows(
        score_documents(make_dataframe(spark, [(1, "a")]), model), [expected]
    )


def test_query_beats_unigram_baseline(spark, medium_dir):
    texts = [row["text"].lower() for row in read_rows(medium_dir, "documents")]
    counts = Counter(re.findall(r"[^\W_]+|\S", " ".join(texts)))
    total_tokens = counts.total()
    unigram_log_likelihood = sum(
        count * log(count / total_tokens) for count in counts.values()
    )
    rows = collect_rows(queries.document_pseudo_likelihoods(spark, medium_dir))
    assert (
        len(rows) == len(texts) and sum(row["n_tokens"] for row in rows) == total_tokens
    )
    assert sum(
        row["pseudo_log_likelihood"] for row in rows
    ) > unigram_log_likelihood + total_tokens * log(1.5)
