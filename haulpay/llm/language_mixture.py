"""Identify a document's languages and their shares by fitting a mixture model.

Each language is a distribution over hashed byte n-grams, which assigns a likelihood to every word.
Each word is assumed to come from a single language. Expectation-maximisation (EM) estimates the
shares, and languages are added greedily in order of share while each one improves the
log-likelihood by more than a penalty (based on Lui, Lau and Baldwin, TACL 2014).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulpay.llm.tasks import (
    split_by_size,
    pack_columns,
    to_list_array,
    map_texts,
    sizes_to_offsets,
    text_column,
    text_slices,
    unpack_columns,
)
from haulpay.llm.words import split_letter_words, to_utf8_bytes
from haulpay.sources.datasets import scratch_scope, stage

UNDETERMINED = "und"

_NGRAM_ORDERS = (1, 2, 3, 4)
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Fraction of each language's probability mass spread uniformly to cover unseen n-grams.
_SMOOTHING = 0.01
# Cap on a word's log-likelihood ratio between any two languages, in nats.
_MAX_LOG_LIKELIHOOD_RATIO = 14.0
_EM_STEPS, _REFIT_STEPS = 8, 4
_CELLS_PER_CHUNK = 1 << 17
_LANGUAGES_PER_BLOCK = 32
# Limit on text bytes times number of languages in one scoring batch.
_MAX_SCORED_BYTES = 32 << 20

# A language's non-empty bucket indices and their log-probabilities.
Profile = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language n-gram profiles, each taking 8 bytes per non-empty bucket and at most 1 MB."""

    languages: list[str]
    profiles: list[Profile]


def train_language_profiles(labelled_docs: DataFrame) -> LanguageProfiles:
    """Train one n-gram profile per ``lang`` from the full ``text``, for any number of labels.

    Rows with no letters, or with a null or ``und`` label, are ignored. Duplicate rows are counted
    each time. Only aggregated counts are collected to the driver, one block of languages at a time.
    """
    rows = labelled_docs.select(
        F.col("lang").cast("string").alias("lang"), text_column()
    )
    partial_counts = rows.filter(F.col("lang") != UNDETERMINED).mapInArrow(
        _count_ngrams, "lang string, bucket long, count double"
    )
    with scratch_scope():
        totals = stage(
            partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
        )
        languages, profiles = (
            sorted(row.lang for row in totals[["lang"]].distinct().collect()),
            [],
        )
        for start in range(0, len(languages), _LANGUAGES_PER_BLOCK):
            block = languages[start : start + _LANGUAGES_PER_BLOCK]
            counts = totals.filter(F.col("lang").isin(block)).toArrow()
            profiles += [
                _build_profile(counts.filter(pc.equal(counts["lang"], lang)))
                for lang in block
            ]
    return LanguageProfiles(languages, profiles)


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    keep: Sequence[str] = ("doc_id",),
    penalty: float = 4.0,
) -> DataFrame:
    """Return the ``keep`` columns plus ``lang_pred``, ``score`` and ``languages``.

    Predictions use only ``text``. ``languages`` lists the selected ``lang`` and ``share`` pairs by
    descending share, with ``und`` for words that match no trained language. Each language after the
    first must add ``penalty * ln(1 + words)`` to the log-likelihood. ``lang_pred`` is the trained
    language with the largest share, with ties broken alphabetically. ``score`` is that share times
    the probability that the prediction is correct rather than one of the unselected languages.

    Text that is null or has no letters gets ``und``, 0 and an empty list, as does all text if no
    language was trained. Very long text is not truncated. Rows are processed independently, so null
    and duplicate ids pass through and empty input returns no rows. Output columns overwrite
    ``keep`` columns of the same name.
    """
    labels = pa.array([*profiles.languages, UNDETERMINED])
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles.profiles)

    def predict(texts: pa.StringArray) -> list:
        batch_ranges = split_by_size(
            pc.binary_length(texts).to_numpy() + 8, _MAX_SCORED_BYTES // len(labels)
        )
        column_chunks = zip(
            *(predict_batch(texts[start:end]) for start, end in batch_ranges),
            strict=True
        )
        return [pa.concat_arrays(map(pa.array, column)) for column in column_chunks]

    def predict_batch(texts: pa.StringArray) -> list:
        shares, monolingual_loglik = _estimate_mixtures(
            texts, broadcast_profiles.value, penalty
        )
        primary, score = _pick_primary_language(shares, monolingual_loglik)
        order = np.argsort(-shares, axis=1, kind="stable")
        sorted_shares = np.take_along_axis(shares, order, axis=1)
        selected = sorted_shares > 0
        pairs = [labels.take(order[selected]), sorted_shares[selected]]
        pairs = pa.StructArray.from_arrays(pairs, ["lang", "share"])
        return [
            labels.take(primary),
            score,
            to_list_array(sizes_to_offsets(selected.sum(axis=1)), pairs),
        ]

    schema = "lang_pred string, score double, languages array<struct<lang:string, share:double>>"
    return map_texts(docs, keep, schema, predict)


def filter_by_language_score(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, and set ``lang`` to it.

    Rows whose text is null or has no letters are dropped. If no language was trained, the remaining
    rows cannot be scored and are returned unchanged.
    """
    if not profiles.languages:
        return docs.filter(text_column().rlike(r"\p{L}"))
    rows = docs.select("text", pack_columns(docs.drop("text", "lang").columns))
    predictions = identify_languages(rows, profiles, keep=rows.columns)
    accepted = predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    overrides = {"text": F.col("text"), "lang": F.col("lang_pred")}
    return accepted.select(unpack_columns(docs.columns, overrides))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            counts = np.zeros(_NUM_BUCKETS + 1)
            for _, texts in text_slices(batch.filter(pc.equal(batch["lang"], lang))):
                words = split_letter_words(texts)
                buckets, offsets = _hash_ngrams(words.distinct)
                weights = np.repeat(words.counts().astype(np.float64), np.diff(offsets))
                for order_buckets in buckets:
                    counts += np.bincount(order_buckets, weights, _NUM_BUCKETS + 1)
            seen = np.flatnonzero(counts[:_NUM_BUCKETS])
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(seen)),
                    "bucket": seen,
                    "count": counts[seen],
                }
            )


def _build_profile(bucket_counts: pa.Table) -> Profile:
    counts = bucket_counts["count"].to_numpy()
    smoothed = (1 - _SMOOTHING) * counts / counts.sum() + _SMOOTHING / _NUM_BUCKETS
    return bucket_counts["bucket"].to_numpy().astype(np.int32), np.log(smoothed).astype(
        np.float32
    )


def _iter_log_probabilities(profiles: list[Profile]) -> Iterator[np.ndarray]:
    """Yield a dense row per language, then a uniform ``und`` row. The sentinel bucket holds 0."""
    unseen = np.append(
        np.full(_NUM_BUCKETS, np.log(_SMOOTHING / _NUM_BUCKETS)), 0
    ).astype(np.float32)
    for buckets, log_probs in profiles:
        row = unseen.copy()
        row[buckets] = log_probs
        yield row
    yield np.append(np.full(_NUM_BUCKETS, -np.log(_NUM_BUCKETS)), 0).astype(np.float32)


def _hash_ngrams(words: pa.StringArray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the bucket at each byte of the padded words per n-gram order, and the word offsets.

    N-grams that would cross a word boundary map to the sentinel bucket ``_NUM_BUCKETS``.
    """
    data, offsets = to_utf8_bytes(pc.binary_join_element_wise(" ", words, " ", ""))
    codes = np.zeros(len(data), np.uint32)
    buckets = []
    for order in _NGRAM_ORDERS:
        codes = codes << 8 | np.roll(data, 1 - order)
        hashed = (codes * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS).astype(np.intp)
        for offset_from_end in range(1, order):
            hashed[offsets[1:] - offset_from_end] = _NUM_BUCKETS
        buckets.append(hashed)
    return buckets, offsets


def _compute_word_likelihoods(
    words: pa.StringArray, profiles: list[Profile]
) -> np.ndarray:
    """Return each word's likelihood per language, relative to its most likely language."""
    buckets, offsets = _hash_ngrams(words)
    loglik = np.empty((len(profiles) + 1, len(words)), np.float32)
    for language, row in enumerate(_iter_log_probabilities(profiles)):
        loglik[language] = np.add.reduceat(sum(map(row.take, buckets)), offsets[:-1])
    # Average over the n-gram orders, since they all cover the same bytes.
    return np.exp(
        np.maximum(
            (loglik - loglik.max(axis=0)) / len(_NGRAM_ORDERS),
            -_MAX_LOG_LIKELIHOOD_RATIO,
        )
    )


def _estimate_mixtures(
    texts: pa.StringArray, profiles: list[Profile], penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mixture share and monolingual log-likelihood for each text and language."""
    shares, monolingual_loglik = np.zeros((2, len(texts), len(profiles) + 1))
    words = split_letter_words(texts)
    if not profiles or not len(words.codes):
        return shares, monolingual_loglik
    word_likelihoods = _compute_word_likelihoods(words.distinct, profiles)
    doc_lengths = np.diff(words.bounds)
    non_empty = np.flatnonzero(doc_lengths)
    for start, end in split_by_size(
        doc_lengths[non_empty], _CELLS_PER_CHUNK // len(word_likelihoods)
    ):
        rows = non_empty[start:end]
        codes = words.codes[words.bounds[rows[0]] : words.bounds[rows[-1] + 1]]
        likelihoods = word_likelihoods.take(codes, axis=1)
        offsets = sizes_to_offsets(doc_lengths[rows])[:-1]
        monolingual_loglik[rows] = np.add.reduceat(
            np.log(likelihoods), offsets, axis=1
        ).T
        shares[rows] = _select_languages(likelihoods, doc_lengths[rows], penalty).T
    return shares, monolingual_loglik


def _select_languages(
    likelihoods: np.ndarray, doc_lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return shares by language and document, with 0 where the gain does not exceed the penalty."""
    uniform_weights = np.ones((len(likelihoods), len(doc_lengths)), np.float32)
    full_shares, _ = _run_em(likelihoods, doc_lengths, uniform_weights, _EM_STEPS)
    ranking = np.argsort(-full_shares, axis=0, kind="stable")
    selected = np.zeros(full_shares.shape)
    best_loglik = np.full(len(doc_lengths), -np.inf)
    active_docs = np.arange(len(doc_lengths))
    active_words = np.arange(likelihoods.shape[1])
    for num_languages in range(1, len(full_shares) + 1):
        languages = ranking[:num_languages, active_docs]
        lengths = doc_lengths[active_docs]
        active_likelihoods = likelihoods[
            np.repeat(languages, lengths, axis=1), active_words
        ]
        steps = _REFIT_STEPS if num_languages > 1 else 0
        shares, loglik = _run_em(
            active_likelihoods, lengths, full_shares[languages, active_docs], steps
        )
        loglik -= num_languages * penalty * np.log1p(lengths)
        improved = loglik > best_loglik[active_docs]
        active_docs = active_docs[improved]
        active_words = active_words[np.repeat(improved, lengths)]
        if not len(active_docs):
            break
        best_loglik[active_docs] = loglik[improved]
        selected[languages[:, improved], active_docs] = shares[:, improved]
    return selected / selected.sum(axis=0)


def _run_em(
    likelihoods: np.ndarray, doc_lengths: np.ndarray, weights: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM from the given weights, and return the shares and each document's log-likelihood."""
    offsets = sizes_to_offsets(doc_lengths)[:-1]
    shares = weights / weights.sum(axis=0)
    for _ in range(steps):
        posteriors = likelihoods * np.repeat(shares, doc_lengths, axis=1)
        posteriors *= 1 / posteriors.sum(axis=0)
        shares = np.add.reduceat(posteriors, offsets, axis=1) / doc_lengths.astype(
            np.float32
        )
    marginals = (likelihoods * np.repeat(shares, doc_lengths, axis=1)).sum(axis=0)
    return shares, np.add.reduceat(np.log(marginals), offsets, dtype=np.float64)


def _pick_primary_language(
    shares: np.ndarray, monolingual_loglik: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    rows = np.arange(len(shares))
    und_index = shares.shape[1] - 1
    if not und_index:
        return np.zeros(len(rows), int), np.zeros(len(rows))
    primary = np.lexsort((-monolingual_loglik[:, :-1], -shares[:, :-1]))[:, 0]
    candidate_loglik = np.where(shares > 0, -np.inf, monolingual_loglik)
    candidate_loglik[rows, primary] = monolingual_loglik[rows, primary]
    confidence = np.exp(
        monolingual_loglik[rows, primary]
        - np.logaddexp.reduce(candidate_loglik, axis=1)
    )
    return (
        np.where(shares.any(axis=1), primary, und_index),
        shares[rows, primary] * confidence,
    )
