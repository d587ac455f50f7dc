from collections import Counter
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest

from haulpay.llm import queries
from haulpay.llm.language_mixture import (
    identify_languages,
    filter_by_language_score,
    train_language_profiles,
)
from tests.compare import collect_rows
from tests.llm.corpus import (
    SYLLABLES,
    make_dataframe,
    make_edge_case_rows,
    prose,
    read_rows,
    write_table,
)


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (seed, prose(300, seed, lang), lang) for lang in SYLLABLES for seed in range(4)
    ]
    invalid_rows = [
        (20, None, "xx"),
        (21, "123", "yy"),
        (22, prose(9, 0), None),
        (23, "kari", "und"),
    ]
    return train_language_profiles(make_dataframe(spark, rows + invalid_rows))


def run_language_identification(spark, profiles, texts):
    rows = collect_rows(
        identify_languages(make_dataframe(spark, list(enumerate(texts))), profiles)
    )
    return sorted(rows, key=lambda row: row["doc_id"])


def shares(row) -> dict:
    return {entry["lang"]: entry["share"] for entry in row["languages"]}


def test_training_uses_only_labelled_texts_with_letters(profiles):
    assert profiles.languages == ["el", "ka", "vo"]


def test_estimates_language_shares_and_ignores_single_foreign_word(spark, profiles):
    bilingual, trilingual, one_foreign_word, unknown = run_language_identification(
        spark,
        profiles,
        [
            f"{prose(70, 9, 'vo')} {prose(30, 9, 'el')}",
            f"{prose(20, 9, 'vo')} {prose(30, 9, 'el')} {prose(50, 9, 'ka')}",
            f"{prose(200, 9, 'ka')} vorzel",
            "ภาษาไทย 漢字 " * 20,
        ],
    )
    assert shares(bilingual) == pytest.approx({"vo": 0.7, "el": 0.3}, abs=0.02)
    assert (bilingual["lang_pred"], bilingual["score"]) == (
        "vo",
        pytest.approx(0.7, abs=0.02),
    )
    assert list(shares(trilingual)) == ["ka", "el", "vo"]
    assert shares(trilingual) == pytest.approx(
        {"ka": 0.5, "el": 0.3, "vo": 0.2}, abs=0.02
    )
    assert shares(one_foreign_word) == {"ka": 1.0}
    assert shares(unknown) == {"und": 1.0}
    assert unknown["lang_pred"] in SYLLABLES and unknown["score"] == 0


def test_long_text_is_not_truncated(spark, profiles):
    [row] = run_language_identification(
        spark, profiles, [f"{prose(30_000, 1, 'ka')} {prose(60_000, 1, 'el')}"]
    )
    assert shares(row) == pytest.approx({"el": 2 / 3, "ka": 1 / 3}, abs=0.01)


def test_returns_one_result_per_edge_case_row(spark, profiles):
    docs = make_dataframe(
        spark, make_edge_case_rows(), clashing="score lang_pred carried meta.title"
    )
    rows = collect_rows(
        identify_languages(docs, profiles, ["doc_id", "text", "score", "meta.title"])
    )
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] != "und") == bool(row["languages"]) == has_letter
        assert 0 <= row["score"] <= has_letter


def test_tie_resolves_to_first_language(spark):
    identical_profiles = train_language_profiles(
        make_dataframe(spark, [(1, prose(50, 1), "b"), (2, prose(50, 1), "a")])
    )
    [row] = run_language_identification(spark, identical_profiles, [prose(20, 2)])
    assert (row["lang_pred"], row["score"]) == ("a", pytest.approx(0.5))


def test_handles_empty_profiles_and_empty_input(spark, profiles):
    empty_profiles = train_language_profiles(make_dataframe(spark, []))
    assert [
        row["lang_pred"]
        for row in run_language_identification(spark, empty_profiles, ["kari"])
    ] == ["und"]
    filtered_df = filter_by_language_score(
        make_dataframe(spark, [(1, "kari"), (2, "1")]), empty_profiles, 0.5
    )
    assert [row["doc_id"] for row in collect_rows(filtered_df)] == [1]
    assert run_language_identification(spark, profiles, []) == []


def test_trains_and_identifies_three_hundred_languages(spark):
    words = [chr(0x4E00 + 7 * n) * 3 + chr(0x6000 + 11 * n) for n in range(300)]
    docs = make_dataframe(
        spark, [(n, f"{word} " * 5, f"l{n}") for n, word in enumerate(words)]
    )
    predictions = run_language_identification(
        spark, train_language_profiles(docs), words
    )
    assert [row["lang_pred"] for row in predictions] == [f"l{n}" for n in range(300)]


def ngrams(word: str) -> list[bytes]:
    padded = f" {word} ".encode()
    return [padded[i : i + n] for n in (1, 2, 3, 4) for i in range(len(padded) - n + 1)]


def reference_mixture(text: str, counts: dict[str, Counter]) -> dict[str, float]:
    """Fit every language subset to convergence on unhashed n-grams and return the best mixture."""

    def log_likelihood(word: str, profile: Counter) -> float:
        frequencies = (
            np.array([profile[ngram] for ngram in ngrams(word)]) / profile.total()
        )
        return np.log(0.99 * frequencies + 0.01 / 2**17).sum() / 4

    log_probs = np.array(
        [
            [log_likelihood(w, profile) for profile in counts.values()]
            for w in text.split()
        ]
    )
    likelihoods = np.exp(
        np.maximum(log_probs - log_probs.max(axis=1, keepdims=True), -14)
    )
    fits = []
    for subset in (
        list(indices) for n in (1, 2, 3) for indices in combinations(range(3), n)
    ):
        weights = np.ones(len(subset))
        for _ in range(200):
            joint = likelihoods[:, subset] * weights
            weights = (joint / joint.sum(axis=1, keepdims=True)).mean(axis=0)
        score = np.log(joint.sum(axis=1)).sum() - len(subset) * 4 * np.log1p(
            len(log_probs)
        )
        fits.append((score, dict(zip(np.array(list(counts))[subset], weights))))
    return max(fits, key=lambda fit: fit[0])[1]


def test_mixtures_match_exhaustive_search(spark, profiles):
    training_texts = {
        lang: " ".join(prose(300, seed, lang) for seed in range(4))
        for lang in SYLLABLES
    }
    counts = {
        lang: Counter(sum(map(ngrams, training_texts[lang].split()), []))
        for lang in training_texts
    }
    sizes = np.random.default_rng(0).choice([0, 1, 8, 40, 90], (40, 3)) + [0, 0, 5]
    texts = [
        " ".join(map(prose, word_counts, [n] * 3, SYLLABLES))
        for n, word_counts in enumerate(sizes)
    ]
    for text, row in zip(
        texts, run_language_identification(spark, profiles, texts), strict=True
    ):
        assert shares(row) == pytest.approx(reference_mixture(text, counts), abs=0.002)


def test_held_out_accuracy(spark, medium_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(medium_dir, "documents")}
    rows = collect_rows(queries.document_languages(spark, medium_dir))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert len(rows) == len(labels) and sum(is_correct) / len(is_correct) >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = {n: crc32(str(n).encode()) % 4 == 2 for n in range(24)}
    docs = [
        (n, prose(30, n, "vo" if is_held_out else "ka"), str(is_held_out))
        for n, is_held_out in held_out.items()
    ]
    rows = collect_rows(
        queries.document_languages(spark, write_table(tmp_path, "documents", docs))
    )
    assert {row["doc_id"]: row["held_out"] for row in rows} == held_out
    assert {row["lang_pred"] for row in rows} == {"False"}
