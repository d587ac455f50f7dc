import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from haulpay.llm import queries, sentencepiece_codec
from haulpay.llm.sentencepiece_codec import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from haulpay.llm.sentencepiece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    build_tokenizer,
    parse_model,
)
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_FRAGMENTS,
    make_dataframe,
    make_edge_case_rows,
    read_rows,
    get_tokenizer_path,
)

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*EDGE_CASE_FRAGMENTS, "<s>", "<0x41>"])
).map("".join)


@pytest.fixture(scope="module")
def model_file():
    return get_tokenizer_path("piece_bpe_32k.model")


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    size, varint_prefix = len(payload), b""
    while size >= 0x80:
        size, varint_prefix = size >> 7, varint_prefix + bytes([size & 0x7F | 0x80])
    return bytes([field_number << 3 | 2]) + varint_prefix + bytes([size]) + payload


def piece(text: str, score: float = 0, kind: int = NORMAL) -> bytes:
    score_and_kind = b"\x15" + struct.pack("<f", score) + b"\x18" + bytes([kind])
    return encode_protobuf_field(
        1, encode_protobuf_field(1, text.encode()) + score_and_kind
    )


def make_unigram_model(byte_fallback: bool, normalizer: bytes) -> bytes:
    """Build a serialized unigram model that splits "ab" into letters and keeps "▁the" whole."""
    scores = {
        "▁": -2.1,
        "a": -2.3,
        "b": -2.9,
        "ab": -5.7,
        "▁a": -3.1,
        "▁the": -3.7,
        "é": -6.1,
    }
    scores |= {
        character: -7 - index / 7 for index, character in enumerate("<>0x41sthe")
    }
    pieces = [piece("<unk>", kind=UNKNOWN), piece("<s>", kind=CONTROL)]
    pieces += [
        piece(f"<0x{byte:02X}>", kind=BYTE) for byte in range(256) if byte_fallback
    ]
    pieces += [piece(*entry) for entry in scores.items()]
    return (
        b"".join(pieces)
        + encode_protobuf_field(2, b"\x98\x02" + bytes([byte_fallback]))
        + encode_protobuf_field(3, normalizer)
    )


@pytest.fixture(
    scope="module", params=["bpe", "unigram", "unigram with unknowns", "unigram nfkc"]
)
def rebuilt_and_original(request, model_file):
    nfkc = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    serialized = {
        "bpe": Path(model_file).read_bytes(),
        "unigram": make_unigram_model(True, b""),
        "unigram with unknowns": make_unigram_model(False, b""),
        "unigram nfkc": make_unigram_model(True, nfkc.serialized_normalizer_spec()),
    }[request.param]
    rebuilt_codec = PieceEncoder(serialized, threads=1), PieceDecoder(
        parse_model(serialized)
    )
    return *rebuilt_codec, SentencePieceProcessor(model_proto=serialized)


@settings(deadline=None, max_examples=200, derandomize=True)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1))
def test_parity_with_sentencepiece_library(rebuilt_and_original, texts):
    encode, decode, reference = rebuilt_and_original
    ids, _, has_parity, _ = encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    normalizes_unicode = "\u00a0" not in reference.normalize("a\u00a0b")
    for text, matches_reference in zip(texts, has_parity, strict=True):
        assert matches_reference or (normalizes_unicode and "\u0301" in text)
    assert decode(ids).to_pylist() == [
        reference.decode(reference.encode(text)) for text in texts
    ]


def test_rebuilt_tokenizer_works_standalone(model_file):
    tokenizer = build_tokenizer(parse_model(Path(model_file).read_bytes()))
    text = " Two  words\n🦩"
    ids = tokenizer.encode(text).ids
    assert ids == SentencePieceProcessor(model_file=model_file).encode(text)
    assert tokenizer.decode(ids) == text


def test_tokenizer_mismatch_is_detected_and_corrected(monkeypatch, model_file):
    def build_without_byte_fallback(model):
        tokenizer = build_tokenizer(model)
        tokenizer.model.byte_fallback = False
        return tokenizer

    monkeypatch.setattr(
        sentencepiece_codec, "build_tokenizer", build_without_byte_fallback
    )
    encode = PieceEncoder(Path(model_file).read_bytes(), threads=1)
    _, _, has_parity, round_trips = encode(pa.array(["plain", "a 🦩"]))
    assert (has_parity.tolist(), round_trips.to_pylist()) == (
        [True, False],
        [True, True],
    )


def test_rejects_truncated_and_unsupported_models(model_file):
    serialized = Path(model_file).read_bytes()
    with pytest.raises(ValueError, match="not a complete"):
        parse_model(serialized[:-1])
    with pytest.raises(ValueError, match="user-defined"):
        parse_model(serialized + piece("<mask>", kind=USER_DEFINED))


def test_edge_case_rows_round_trip(spark, model_file):
    docs = make_dataframe(
        spark, [*make_edge_case_rows(), (99, "a▁b")], clashing="token_ids n_tokens"
    )
    docs = docs.withColumn("original", docs["text"])
    encoded_df = encode_pieces(
        docs, model_file, keep=["doc_id", "original", "n_tokens"]
    )
    rows = collect_rows(decode_pieces(encoded_df, model_file))
    assert len(rows) == len(make_edge_case_rows()) + 1
    for row in rows:
        assert row["text"] == (row["original"] or "").replace("▁", " ")
        assert row["has_parity"] and row["round_trips"] == (row["doc_id"] != 99)
        assert row["n_tokens"] == len(row["token_ids"])


def test_decodes_edge_case_token_ids(spark, model_file):
    token_id_rows = [
        (None,),
        ([],),
        ([1, 264, 2],),
        ([None, -1, 32_000],),
        ([3 + 0xE2, 3 + 0x82],),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(token_id_rows, "token_ids array<int>"), model_file
    )
    assert [row["text"] for row in collect_rows(decoded_df)] == [
        "",
        "",
        "a",
        " ⁇ " * 3,
        "\ufffd" * 2,
    ]


def test_handles_empty_table(spark, model_file):
    assert (
        collect_rows(
            decode_pieces(
                encode_pieces(make_dataframe(spark, []), model_file), model_file
            )
        )
        == []
    )


def test_query_matches_sentencepiece_library(spark, small_dir, model_file):
    reference = SentencePieceProcessor(model_file=model_file)
    encoded_rows = collect_rows(queries.sentencepiece_ids(spark, small_dir))
    actual = {row["doc_id"]: row["token_ids"] for row in encoded_rows}
    documents = read_rows(small_dir, "documents")
    assert actual == {row["doc_id"]: reference.encode(row["text"]) for row in documents}
