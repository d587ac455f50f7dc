import json
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from haulpay.llm import tokenization
from haulpay.llm.tasks import split_by_size, coerce_valid_utf8
from haulpay.llm.tokenization import DocumentEncoder, FragmentCache
from haulpay.llm.words import split_letter_words, split_words_and_symbols
from tests.llm.corpus import EDGE_CASE_FRAGMENTS, get_tokenizer_path

EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"])).map("".join)
)


def decode_words(words) -> list[list[str]]:
    flat_words = words.distinct.take(words.codes).to_pylist()
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None)
@given(st.lists(st.text(), min_size=1))
def test_split_letter_words_returns_lowercase_alphabetic_runs(texts):
    runs = [
        ["".join(run) for is_alpha, run in groupby(text, str.isalpha) if is_alpha]
        for text in texts
    ]
    expected = [
        pc.utf8_lower(pa.array(words, pa.string())).to_pylist() for words in runs
    ]
    assert (
        decode_words(split_letter_words(pa.array(["skipped", *texts])[1:])) == expected
    )


def test_symbols_are_split_into_separate_tokens():
    words = split_words_and_symbols(pa.array(["Été, 2x!? 😀😀a", "", "b"]))
    assert decode_words(words) == [
        ["été", ",", "2x", "!", "?", "😀", "😀", "a"],
        [],
        ["b"],
    ]


def test_split_by_size_exceeds_limit_only_for_single_items():
    ranges = split_by_size(np.array([2, 2, 9, 0, 1, 3, 1]), 4)
    assert list(ranges) == [(0, 2), (2, 3), (3, 6), (6, 7)]


def test_invalid_utf8_bytes_are_replaced():
    # Deliberately invalid UTF-8.
    texts = pa.array([b"a\xffb", None]).view(pa.string())
    assert coerce_valid_utf8(texts).to_pylist() == ["a\ufffdb", ""]


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json", "prefixed"]
)
def encoder_and_tokenizer(request):
    filename = "byte_bpe_50k.json" if request.param == "prefixed" else request.param
    config = json.loads(Path(get_tokenizer_path(filename)).read_text(encoding="utf-8"))
    if request.param == "prefixed":
        config["pre_tokenizer"]["add_prefix_space"] = True
    return DocumentEncoder(json.dumps(config), end_id=7), Tokenizer.from_str(
        json.dumps(config)
    )


@settings(deadline=None, max_examples=200)
@given(
    texts=EDGE_CASE_TEXTS_STRATEGY
    | st.lists(st.text() | st.text(st.characters(codec="latin-1")))
)
def test_fragment_encoding_matches_full_text_encoding(encoder_and_tokenizer, texts):
    encoder, tokenizer = encoder_and_tokenizer
    offsets, token_ids = encoder(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
    ]
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_fragment_cache_reuses_results_and_recomputes_after_eviction(monkeypatch):
    cache_misses = []

    def compute_lengths(fragments):
        cache_misses.extend(fragments)
        return pa.array(map(len, fragments), pa.int64())

    cache = FragmentCache(compute_lengths)
    assert cache(pa.array(["a", "bb"])).to_pylist() == [1, 2]
    assert cache(pa.array(["ccc", "a"])).to_pylist() == [3, 1]
    monkeypatch.setattr(tokenization, "_MEMO_BYTES", 0)
    assert cache(pa.array(["bb"])).to_pylist() == [2]
    assert cache_misses == ["a", "bb", "ccc", "bb"]
