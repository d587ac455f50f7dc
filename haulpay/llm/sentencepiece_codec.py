"""Encode and decode a corpus with a SentencePiece model, using the ``tokenizers`` library."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from haulpay.llm.sentencepiece_model import (
    BPE,
    BYTE,
    CONTROL,
    SPACE_MARKER,
    NORMAL,
    UNKNOWN,
    WITHOUT_DUMMY_PREFIX,
    PieceModel,
    build_tokenizer,
    parse_model,
)
from haulpay.llm.tasks import list_parts, map_texts, cache_per_worker, segment_sums
from haulpay.llm.tokenization import (
    FragmentCache,
    cut_fragments,
    encode_batch,
    concat_fragment_ids,
    are_single_fragments,
    whole_texts,
)
from haulpay.llm.words import to_utf8_bytes

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceDecoder:
    """Decodes token ids to text with a single vectorised lookup of their bytes."""

    def __init__(self, model: PieceModel) -> None:
        def to_surface_bytes(text: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(text[1:-1], 16)])
            special_surfaces = {CONTROL: "", UNKNOWN: model.unknown_surface}
            return special_surfaces.get(kind, text.replace(SPACE_MARKER, " ")).encode()

        kinds = [piece.kind for piece in model.pieces]
        strip_prefix = model.add_dummy_prefix or model.remove_extra_spaces
        self._surfaces = pa.array(
            [to_surface_bytes(piece.text, piece.kind) for piece in model.pieces]
        )
        self._has_prefix = [
            strip_prefix and piece.text.startswith(SPACE_MARKER)
            for piece in model.pieces
        ]
        self._strips_all = model.remove_extra_spaces
        self._is_control = [kind == CONTROL for kind in kinds]
        self._unknown_id = kinds.index(UNKNOWN)

    def __call__(self, id_lists: pa.Array) -> pa.StringArray:
        offsets, ids = list_parts(id_lists)
        in_vocab = (ids >= 0) & (ids < len(self._surfaces))
        ids = np.where(in_vocab, ids, self._unknown_id).astype(np.int32, copy=False)
        data, byte_offsets = to_utf8_bytes(self._surfaces.take(ids))
        texts = []
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            byte_start = byte_offsets[start] + self._prefix_length(ids[start:end])
            texts.append(_decode_utf8(data[byte_start : byte_offsets[end]].tobytes()))
        return pa.array(texts, pa.string())

    def _prefix_length(self, ids: np.ndarray) -> int:
        """Count the leading spaces to strip because they only mark the start of the text."""
        length = 0
        for piece_id in ids:
            if self._is_control[piece_id]:
                continue
            length += self._has_prefix[piece_id]
            is_space_only = (
                self._has_prefix[piece_id] and self._surfaces[piece_id].as_py() == b" "
            )
            if not (self._strips_all and is_space_only):
                break
        return length


class PieceEncoder:
    """Encodes texts with the rebuilt tokenizer and validates each result against SentencePiece."""

    def __init__(self, serialized: bytes, threads: int) -> None:
        model = parse_model(serialized)
        self._decode = PieceDecoder(model)
        self._cut, self._prefix = whole_texts, ""
        if _can_encode_fragments_independently(model):
            self._cut = cut_fragments
            self._prefix = " " * model.add_dummy_prefix
            model = replace(model, add_dummy_prefix=False)
            serialized += WITHOUT_DUMMY_PREFIX
        self._encode = partial(encode_batch, build_tokenizer(model), threads=threads)
        self._original = SentencePieceProcessor(model_proto=serialized, num_threads=1)
        self._memo = FragmentCache(self._encode_and_compare)

    def __call__(self, texts: pa.StringArray) -> list:
        prefixed = pc.binary_join_element_wise(self._prefix, texts, "")
        fragments = self._cut(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        distinct_ids, mismatches = self._memo(fragments.distinct).flatten()
        ids = concat_fragment_ids(fragments, distinct_ids)
        mismatches = mismatches.to_numpy(zero_copy_only=False)[fragments.codes]
        has_parity = segment_sums(mismatches, fragments.bounds, np.int64) == 0
        n_tokens = pc.list_value_length(ids).cast(pa.int64())
        return [ids, n_tokens, has_parity, pc.equal(self._decode(ids), texts)]

    def _encode_and_compare(self, fragments: list[str]) -> pa.StructArray:
        ids = self._encode(fragments)
        offsets, flat_ids = (part.tolist() for part in list_parts(ids))
        expected_ids = self._original.encode(fragments) if fragments else []
        mismatches = [
            flat_ids[start:end] != expected
            for start, end, expected in zip(offsets, offsets[1:], expected_ids)
        ]
        if any(mismatches):
            ids = pa.array(expected_ids, ids.type)
        return pa.StructArray.from_arrays(
            [ids, pa.array(mismatches, pa.bool_())], ["ids", "differs"]
        )


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    keep: Sequence[str] = ("doc_id",),
    threads: int = 2,
) -> DataFrame:
    """Encode each full ``text`` with a unigram or BPE model, using ``threads`` threads per task.

    Returns the ``keep`` columns, ``token_ids``, ``n_tokens`` and two per-row checks:

    - ``has_parity``: whether the SentencePiece library produces the same ids. On a mismatch its ids
      are used. The only known cause is a character mapping applied just before a combining mark.
    - ``round_trips``: whether the ids decode to the original text. False if the model's normaliser
      changes the text, or if the text contains the marker U+2581, which decodes to a space.

    A null or empty text has no ids. Rows are independent, so null and duplicate ids pass through
    and empty input returns no rows. Output columns overwrite ``keep`` columns of the same name.
    """
    serialized = Path(model_file).read_bytes()
    parse_model(serialized)
    get_encoder = cache_per_worker(
        docs.sparkSession, partial(PieceEncoder, serialized, threads)
    )
    schema = (
        "token_ids array<int>, n_tokens long, has_parity boolean, round_trips boolean"
    )
    return map_texts(docs, keep, schema, lambda texts: get_encoder()(texts))


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, replacing any existing one.

    A null or empty list decodes to an empty string, and control ids are skipped. Null and
    out-of-vocabulary ids decode as the unknown piece, and each invalid UTF-8 byte as U+FFFD.
    """
    model = parse_model(Path(model_file).read_bytes())
    get_decoder = cache_per_worker(
        encoded_df.sparkSession, partial(PieceDecoder, model)
    )

    @F.arrow_udf("string")
    def decode(id_lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(get_decoder(), id_lists)

    return encoded_df.withColumn("text", decode("token_ids"))


def _can_encode_fragments_independently(model: PieceModel) -> bool:
    """Return whether a text's ids equal the concatenated ids of its fragments.

    Unigram models are excluded because they break ties by scores summed from the start of the text.
    """
    if model.model_type != BPE or model.character_map or model.remove_extra_spaces:
        return False
    piece_texts = [
        piece.text.replace(SPACE_MARKER, " ")
        for piece in model.pieces
        if piece.kind == NORMAL
    ]
    return model.byte_fallback and are_single_fragments(piece_texts)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))
