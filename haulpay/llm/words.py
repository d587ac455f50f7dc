"""Tokenise a batch of texts into words without allocating a Python object per word.

Words are dictionary-encoded, so expensive operations run only once per distinct word.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from haulpay.llm.tasks import sizes_to_offsets, concat_ranges

SPACE, SYMBOL, DIGIT, LETTER = range(4)


class Words(NamedTuple):
    """Dictionary-encoded words, where text ``i`` has ``distinct[codes[bounds[i]:bounds[i + 1]]]``.

    ``starts`` and ``ends`` are byte offsets into the concatenated texts.
    """

    bounds: np.ndarray
    codes: np.ndarray
    distinct: pa.StringArray
    starts: np.ndarray
    ends: np.ndarray

    def lowered(self) -> "Words":
        lowercased = pc.utf8_lower(self.distinct).dictionary_encode()
        codes = lowercased.indices.to_numpy()[self.codes]
        return self._replace(codes=codes, distinct=lowercased.dictionary)

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each distinct word."""
        return np.bincount(self.codes, minlength=len(self.distinct))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.distinct.view(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, texts.offset * 4
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(offsets: np.ndarray, data: np.ndarray) -> pa.StringArray:
    """Build a string array from offsets and bytes; the inverse of ``to_utf8_bytes``."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def classify_characters(data: np.ndarray) -> np.ndarray:
    """Return, for each UTF-8 byte, the class of the character it belongs to."""
    lookup_table = bytes(_classify_character(chr(code)) for code in range(256))
    char_classes = np.frombuffer(bytearray(data).translate(lookup_table), np.uint8)
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    positions = concat_ranges(lead_positions, widths)
    multibyte_chars = from_utf8_bytes(
        sizes_to_offsets(widths), data[positions]
    ).dictionary_encode()
    multibyte_classes = np.array(
        [_classify_character(char) for char in multibyte_chars.dictionary.to_pylist()],
        np.uint8,
    )
    char_classes[positions] = np.repeat(
        multibyte_classes[multibyte_chars.indices.to_numpy()], widths
    )
    return char_classes


def split_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    word_mask: np.ndarray,
    breaks: np.ndarray | None = None,
) -> Words:
    """Return the runs of bytes in ``word_mask``, split at text boundaries and before ``breaks``."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
    continues_word[offsets] = False
    if breaks is not None:
        continues_word[:-1] &= ~breaks
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    words = from_utf8_bytes(
        sizes_to_offsets(ends - starts), data[word_mask]
    ).dictionary_encode()
    codes = words.indices.to_numpy()
    return Words(
        np.searchsorted(starts, offsets), codes, words.dictionary, starts, ends
    )


def split_letter_words(texts: pa.StringArray) -> Words:
    """Tokenise into lowercased runs of letters."""
    data, offsets = to_utf8_bytes(texts)
    return split_runs(data, offsets, classify_characters(data) == LETTER).lowered()


def split_alphanumeric_words(texts: pa.StringArray) -> Words:
    """Tokenise into lowercased runs of letters and digits."""
    data, offsets = to_utf8_bytes(texts)
    return split_runs(data, offsets, classify_characters(data) >= DIGIT).lowered()


def split_words_and_symbols(texts: pa.StringArray) -> Words:
    """Tokenise into lowercased alphanumeric runs, plus one token per other non-space character."""
    data, offsets = to_utf8_bytes(texts)
    char_classes = classify_characters(data)
    is_symbol = char_classes == SYMBOL
    breaks = (is_symbol | np.roll(is_symbol, 1)) & ~is_continuation_byte(data)
    return split_runs(data, offsets, char_classes != SPACE, breaks).lowered()


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def byte_in(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a mask of the bytes that are in ``members``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(b in members for b in range(256))), bool
    )


def _classify_character(character: str) -> int:
    if character.isalpha():
        return LETTER
    if character.isdecimal():
        return DIGIT
    return SPACE if character.isspace() else SYMBOL
