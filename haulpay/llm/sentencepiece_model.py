"""Parse a SentencePiece model file and rebuild it as a ``tokenizers`` tokenizer."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers

SPACE_MARKER = "▁"

# Piece types and model types, as numbered in SentencePiece's protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Protobuf fields needed for encoding and decoding, by message type.
_MODEL_FIELDS = {
    1: "pieces",
    2: "trainer_spec",
    3: "normalizer_spec",
    5: "denormalizer_spec",
}
_PIECE_FIELDS = {1: "piece", 2: "score", 3: "type"}
_TRAINER_FIELDS = {
    3: "model_type",
    24: "treat_whitespace_as_suffix",
    35: "byte_fallback",
    44: "unk_surface",
}
_NORMALIZER_FIELDS = {
    2: "precompiled_charsmap",
    3: "add_dummy_prefix",
    4: "remove_extra_whitespaces",
    5: "escape_whitespaces",
}
# Appending these bytes to a serialized model sets normalizer_spec.add_dummy_prefix to false.
WITHOUT_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
# Protobuf wire types, and the byte sizes of the fixed-width types.
_VARINT = 0
_LENGTH_DELIMITED = 2
_FIXED_SIZES = {1: 8, 5: 4}


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    model_type: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool


def parse_model(serialized: bytes) -> PieceModel:
    """Parse the bytes of a ``.model`` file, rejecting options that cannot be reproduced exactly."""
    model = _parse_fields(serialized, _MODEL_FIELDS)
    trainer = _parse_message(model["trainer_spec"], _TRAINER_FIELDS)
    normalizer = _parse_message(model["normalizer_spec"], _NORMALIZER_FIELDS)
    denormalizer = _parse_message(model["denormalizer_spec"], _NORMALIZER_FIELDS)
    pieces = [
        _piece(_parse_message([entry], _PIECE_FIELDS)) for entry in model["pieces"]
    ]
    kinds = {piece.kind for piece in pieces}
    checks = {
        "no unknown piece": UNKNOWN not in kinds,
        "a word or character vocabulary": trainer.get("model_type", UNIGRAM)
        not in (UNIGRAM, BPE),
        "user-defined or unused pieces": kinds & {USER_DEFINED, UNUSED},
        "the marker after words": trainer.get("treat_whitespace_as_suffix"),
        "unescaped spaces": not normalizer.get("escape_whitespaces", True),
        "a denormalizer": denormalizer.get("precompiled_charsmap"),
    }
    if errors := [reason for reason, failed in checks.items() if failed]:
        raise ValueError(f"cannot use a SentencePiece model with {', '.join(errors)}")
    return PieceModel(
        pieces=pieces,
        model_type=trainer.get("model_type", UNIGRAM),
        byte_fallback=bool(trainer.get("byte_fallback")),
        unknown_surface=trainer.get("unk_surface", " ⁇ ".encode()).decode(),
        character_map=normalizer.get("precompiled_charsmap", b""),
        add_dummy_prefix=bool(normalizer.get("add_dummy_prefix", True)),
        remove_extra_spaces=bool(normalizer.get("remove_extra_whitespaces", True)),
    )


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a tokenizer with the model's normaliser, space marker, scores and byte fallback."""
    tokenizer = Tokenizer(
        _build_unigram(model) if model.model_type == UNIGRAM else _build_bpe(model)
    )
    steps = (
        [normalizers.Precompiled(model.character_map)] if model.character_map else []
    )
    if model.remove_extra_spaces:
        steps.append(
            normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {SPACE_MARKER}]+\z"), "")
        )
    if model.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE_MARKER))
    tokenizer.normalizer = normalizers.Sequence(
        [*steps, normalizers.Replace(" ", SPACE_MARKER)]
    )
    strip_prefix = decoders.Strip(" ", left=int(model.add_dummy_prefix))
    tokenizer.decoder = decoders.Sequence(
        [
            decoders.Replace(SPACE_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
            strip_prefix,
        ]
    )
    return tokenizer


def _build_unigram(model: PieceModel) -> models.Unigram:
    """Build a unigram model in which literal text never matches a control or byte piece.

    Normalised text has no spaces, so control and unknown pieces are prefixed with one. Byte pieces
    are looked up by name, so they instead get a score below any other segmentation of that name.
    """
    min_score = min(piece.score for piece in model.pieces)

    def to_vocab_entry(piece: Piece) -> tuple[str, float]:
        if piece.kind == BYTE:
            return piece.text, (min_score - 1) * len(piece.text)
        return piece.text if piece.kind == NORMAL else f" {piece.text}", piece.score

    unknown_id = [piece.kind for piece in model.pieces].index(UNKNOWN)
    return models.Unigram(
        list(map(to_vocab_entry, model.pieces)), unknown_id, model.byte_fallback
    )


def _build_bpe(model: PieceModel) -> models.BPE:
    """Build a BPE model with SentencePiece's merge order: highest score first, leftmost on a tie.

    Tied merges are ranked by longest left side, so a newly merged piece can be extended next.
    """
    scores = {piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL}
    splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
    merges = [
        (left, right) for left, right in splits if left in scores and right in scores
    ]
    merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
    return models.BPE(
        {piece.text: piece_id for piece_id, piece in enumerate(model.pieces)},
        merges,
        unk_token=next(piece.text for piece in model.pieces if piece.kind == UNKNOWN),
        fuse_unk=True,
        byte_fallback=model.byte_fallback,
    )


def _piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get("score", bytes(4)))
    return Piece(fields["piece"].decode(), score, fields.get("type", NORMAL))


def _parse_message(parts: list[bytes], field_names: dict[int, str]) -> dict:
    """Parse a message that may be split into several parts, keeping each field's last value."""
    return {
        name: values[-1]
        for name, values in _parse_fields(b"".join(parts), field_names).items()
    }


def _parse_fields(data: bytes, field_names: dict[int, str]) -> dict[str, list]:
    fields, offset = defaultdict(list), 0
    while offset < len(data):
        tag, offset = _read_varint(data, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type in (_VARINT, _LENGTH_DELIMITED):
            value, offset = _read_varint(data, offset)
        else:
            value = _FIXED_SIZES.get(wire_type, len(data))
        if wire_type != _VARINT:
            value, offset = data[offset : offset + value], offset + value
        if offset > len(data):
            raise ValueError("not a complete SentencePiece model")
        if field_number in field_names:
            fields[field_names[field_number]].append(value)
    return fields


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(data[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("not a complete SentencePiece model")
