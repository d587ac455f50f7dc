"""Tokenize text with the ``tokenizers`` library, encoding each distinct word only once.

Texts are split into fragments at boundaries that no token can span. Each worker caches token ids
by fragment, which produces the same ids as whole-text encoding but is several times faster.
"""

import json
import os
import re
import string
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from haulpay.llm.tasks import to_list_array, list_parts, cache_per_worker
from haulpay.llm.words import Words, byte_in, split_runs, from_utf8_bytes, to_utf8_bytes

_MEMO_BYTES = 24 << 20
_TEXTS_PER_CALL = 4096
# Second-to-last UTF-8 byte of each non-ASCII whitespace character and of the U+2581 marker.
_WIDE_SPACE_BYTES = b"\x80\x81\x96\x9a\xa0\xc2"
# A word of Latin-1 letters with an optional leading space.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Split pattern for BPE vocabularies with an end-of-word suffix. It discards whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Pre-tokenizer steps that split at every boundary where ``cut_fragments`` does.
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
# Steps whose output for a fragment does not depend on the surrounding text.
_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)


class FragmentCache:
    """Caches an Arrow value per string, with memory use limited to roughly ``_MEMO_BYTES``.

    When full, it evicts the newer half, since frequent strings tend to be seen first.
    """

    def __init__(self, compute: Callable[[list[str]], pa.Array]) -> None:
        self._compute = compute
        self._keys = pa.array([], pa.string())
        self._values = compute([])

    def __call__(self, distinct: pa.StringArray) -> pa.Array:
        if self._keys.nbytes + self._values.nbytes > _MEMO_BYTES:
            half = len(self._keys) // 2
            self._keys, self._values = self._keys[:half], self._values[:half]
        input_idx = pc.index_in(self._keys, distinct).fill_null(-1).to_numpy()
        slots = np.full(len(distinct), -1)
        slots[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        misses = distinct.filter(slots < 0)
        slots[slots < 0] = len(self._keys) + np.arange(len(misses))
        values = [
            self._compute(misses[start : start + _TEXTS_PER_CALL].to_pylist())
            for start in range(0, len(misses), _TEXTS_PER_CALL)
        ]
        self._keys = pa.concat_arrays([self._keys, misses])
        self._values = pa.concat_arrays([self._values, *values])
        return self._values.take(slots)


class DocumentEncoder:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)`` and appends ``end_id``.

    Falls back to whole-text encoding unless the tokenizer config guarantees that fragments can be
    encoded independently.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if _has_independent_fragments(tokenizer_json):
            self._cut = cut_fragments
            self._memo = FragmentCache(_make_fragment_encoder(tokenizer))
        else:
            self._cut = whole_texts
            self._memo = FragmentCache(partial(encode_batch, tokenizer))
        self._end_id = end_id

    def __call__(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and the flat array of token ids."""
        fragments = self._cut(texts)
        offsets, ids = list_parts(
            concat_fragment_ids(fragments, self._memo(fragments.distinct))
        )
        terminated_ids = np.insert(ids.view(np.uint32), offsets[1:], self._end_id)
        return offsets + np.arange(len(offsets)), terminated_ids


def make_encoder_factory(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Callable[[], DocumentEncoder]:
    """Read a tokenizer JSON file on the driver and return a getter for a per-worker encoder."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    return cache_per_worker(spark, partial(DocumentEncoder, tokenizer_json, end_id))


def encode_batch(
    tokenizer: Tokenizer, texts: list[str], threads: int = 1
) -> pa.ListArray:
    """Return each text's token ids. The thread pool is sized once per process, on first use."""
    os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
    if threads > 1:
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def cut_fragments(texts: pa.StringArray) -> Words:
    """Split where a space or newline ends a word, and between an ASCII letter and ``.,;:!?``."""
    data, offsets = to_utf8_bytes(texts)
    prev_byte = np.roll(data, 1)
    after_unicode_space = (prev_byte >= 0x80) & byte_in(
        np.roll(data, 2), _WIDE_SPACE_BYTES
    )
    at_space = (
        ((data == 0x20) | (data == 0x0A)) & (prev_byte > 0x20) & ~after_unicode_space
    )
    at_punctuation = byte_in(data, b".,;:!?") & byte_in(
        prev_byte, string.ascii_letters.encode()
    )
    return split_runs(
        data, offsets, np.ones(len(data), bool), at_space | at_punctuation
    )


def whole_texts(texts: pa.StringArray) -> Words:
    """Treat each non-empty text as a single fragment."""
    data, offsets = to_utf8_bytes(texts)
    return split_runs(data, offsets, np.ones(len(data), bool))


def are_single_fragments(tokens: list[str]) -> bool:
    """Return whether ``cut_fragments`` leaves all of these strings unsplit."""
    return len(cut_fragments(pa.array(tokens, pa.string())).codes) == len(tokens)


def concat_fragment_ids(fragments: Words, distinct_ids: pa.ListArray) -> pa.ListArray:
    """Assemble each text's token ids from the ids of the distinct fragments."""
    ids = distinct_ids.take(fragments.codes)
    return to_list_array(ids.offsets.to_numpy()[fragments.bounds], ids.values)


def serialize_token_ids(offsets: np.ndarray, ids: np.ndarray) -> pa.BinaryArray:
    """Serialize each segment of ``ids`` as little-endian unsigned 32-bit integers."""
    return from_utf8_bytes(offsets * 4, np.ascontiguousarray(ids, "<u4")).view(
        pa.binary()
    )


def _make_fragment_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], pa.ListArray]:
    """Return a fragment encoder that passes plain words directly to the tokenizer's model.

    The normalizer and pre-tokenizer never split a plain word and map each character independently,
    so their output is precomputed per character. They otherwise take two thirds of the runtime.
    """

    def preprocess_char(character: str) -> str:
        if tokenizer.normalizer:
            character = tokenizer.normalizer.normalize_str(character)
        return "".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(character)
        )

    translation_table = [preprocess_char(chr(code)) for code in range(256)]
    tokenize = tokenizer.model.tokenize

    def encode_fragment(fragment: str) -> list[int]:
        if _PLAIN_WORD.fullmatch(fragment):
            return [
                token.id for token in tokenize(fragment.translate(translation_table))
            ]
        return tokenizer.encode(fragment, add_special_tokens=False).ids

    return lambda fragments: pa.array(
        list(map(encode_fragment, fragments)), pa.list_(pa.int32())
    )


def _has_independent_fragments(tokenizer_json: str) -> bool:
    config = json.loads(tokenizer_json)
    pre_tokenizers = _flatten_steps(config["pre_tokenizer"], "pretokenizers")
    other_steps = (
        _flatten_steps(config["normalizer"], "normalizers") + pre_tokenizers[1:]
    )
    added_tokens = config["added_tokens"]
    context_flags = ("lstrip", "rstrip", "single_word", "normalized")
    return (
        any(_matches_known_step(step, _SPLITTING_STEPS) for step in pre_tokenizers[:1])
        and all(_matches_known_step(step, _LOCAL_STEPS) for step in other_steps)
        and not config["model"].get("dropout")
        and not any(token[flag] for token in added_tokens for flag in context_flags)
        and are_single_fragments([token["content"] for token in added_tokens])
    )


def _flatten_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []


def _matches_known_step(step: dict, known: tuple[dict, ...]) -> bool:
    return any(expected.items() <= step.items() for expected in known)
