from collections import Counter
from uuid import uuid4
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_dataframe,
    prose,
    get_tokenizer_path,
    write_table,
)

LONG_TEXT = prose(20_000, 3)
# The email address is synthetic.
EDGE_CASE_ROWS = [
    (1, None, "ka"),
    (2, "", "ka"),
    (3, LONG_TEXT, "ka"),
    (3, LONG_TEXT, "ka"),
    (None, prose(30, 4), None),
    (5, f"{prose(30, 2)} someone@example.com", "ka"),
]
CONFLICTING_COLUMNS = "score spans root length offset tokens text_hash meta.title"


def test_pipeline_applies_every_stage_to_edge_case_rows(spark, tmp_path):
    original = prose(200, 1)
    rows = [
        (1, original, "ka", "web", 0),
        (1, original, "ka", "web", 0),
        (2, original + " kari", "ka"),
        # The email address is synthetic.
        (3, f"{prose(30, 2, 'vo')} someone@example.com", "vo"),
        (4, prose(20_000, 3, "vo"), None),
        (None, prose(30, 4), "ka"),
        (5, None, "ka"),
        (6, "", "ka"),
        (7, "123 456", "ka"),
        (8, "ภาษาไทย " * 30, None),
    ]
    extra_columns = (
        "score lang_pred spans n_links carried _ never_empty meta.title back`tick"
    )
    make_dataframe(spark, rows, clashing=extra_columns).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    packed = collect_rows(corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out"))

    rows_by_stage = {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert stage_df.columns == [*DOCUMENTS_SCHEMA.names, *extra_columns.split()]
        rows_by_stage[name] = sorted(
            collect_rows(stage_df), key=lambda row: row["doc_id"] or 0
        )
    assert [row["doc_id"] for row in rows_by_stage["language_id"]] == [
        None,
        1,
        1,
        2,
        3,
        4,
    ]
    assert [row["doc_id"] for row in rows_by_stage["jaccard_join"]] == [None, 1, 3, 4]
    _, clean, masked, unlabelled = rows_by_stage["pii"]
    assert (clean["text"], clean["source"], clean["score"]) == (
        original,
        "web",
        "extra",
    )
    assert masked["text"].endswith(" [EMAIL]") and masked["n_chars"] == len(
        masked["text"]
    )
    assert unlabelled["lang"] == "vo"

    ids = (
        Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
        .encode(masked["text"])
        .ids
    )
    checksums = [row["ids_crc32"] for row in packed if row["doc_id"] == 3]
    assert checksums == [crc32(np.array([*ids, 2], "<u4"))]
    assert {row["doc_id"] for row in packed} == {None, 1, 3, 4}

    sequences = collect_rows(spark.read.parquet(f"{tmp_path}/out/sequences"))
    tokens = {
        row["sequence_id"]: np.frombuffer(row["tokens"], "<u4") for row in sequences
    }
    assert sum(map(len, tokens.values())) == sum(row["length"] for row in packed)
    for row in packed:
        chunk = tokens[row["sequence_id"]][row["offset"] :][: row["length"]]
        assert crc32(chunk) == row["ids_crc32"]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", EDGE_CASE_ROWS[2:]),
        ("jaccard_join", EDGE_CASE_ROWS[:3] + EDGE_CASE_ROWS[4:]),
        ("pii", [*EDGE_CASE_ROWS[:5], (5, f"{prose(30, 2)} [EMAIL]")]),
    ],
)
def test_stage_handles_edge_case_rows_in_isolation(spark, name, expected):
    docs = make_dataframe(spark, EDGE_CASE_ROWS, clashing=CONFLICTING_COLUMNS)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert result.columns == docs.columns
    actual = Counter(
        (row["doc_id"], row["text"], row["meta.title"]) for row in collect_rows(result)
    )
    assert actual == Counter((*row[:2], "extra") for row in expected)


def test_packing_handles_edge_case_rows_in_isolation(spark):
    docs = make_dataframe(spark, EDGE_CASE_ROWS, clashing=CONFLICTING_COLUMNS)
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    remaining = Counter()
    for doc_id, text, _ in EDGE_CASE_ROWS:
        remaining[doc_id] += len(tokenizer.encode(text or "").ids) + 1
    for chunk in collect_rows(corpus_pipeline.pack_sequences(spark, docs, "")):
        remaining[chunk["doc_id"]] -= chunk["length"]
        assert chunk["offset"] + chunk["length"] <= 1024
    assert not any(remaining.values())


def test_rerun_replaces_all_outputs_or_none(spark, tmp_path, monkeypatch):
    output_dir = tmp_path / "out"

    def run_pipeline(doc_id: int, last_stage) -> None:
        data_dir = tmp_path / uuid4().hex
        make_dataframe(spark, [(doc_id, prose(doc_id, 1))]).write.parquet(
            f"{data_dir}/documents.parquet"
        )
        stages = [("copy", lambda _spark, docs, _sf_dir: docs), ("packing", last_stage)]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        corpus_pipeline.run(spark, str(data_dir), str(output_dir))

    def raise_interrupted(*_):
        raise InterruptedError

    def list_parquet_files(folder) -> set:
        return {file.relative_to(folder) for file in folder.glob("[a-z]*/*.parquet")}

    run_pipeline(10, corpus_pipeline.pack_sequences)
    original_files = list_parquet_files(output_dir)
    assert {file.parent.name for file in original_files} == {
        "copy",
        "packing",
        "sequences",
    }
    with pytest.raises(InterruptedError):
        run_pipeline(20, raise_interrupted)
    assert list_parquet_files(output_dir) == original_files

    run_pipeline(20, corpus_pipeline.pack_sequences)
    for name in ("copy", "packing"):
        assert [
            row["doc_id"]
            for row in collect_rows(spark.read.parquet(f"{output_dir}/{name}"))
        ] == [20]
    [superseded] = (output_dir / "_superseded").iterdir()
    assert (
        list_parquet_files(superseded) == original_files
        and not list_parquet_files(output_dir) & original_files
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_table(tmp_path, "documents", [])))
        == []
    )
