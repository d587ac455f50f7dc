"""Tests for PII sanitisation. All names, addresses and numbers are synthetic."""

import re
import time
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import pairwise
from math import log

import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haulpay.llm import queries
from haulpay.llm.personal_data import find_entities
from haulpay.llm.sanitisation import (
    DisclosurePolicy,
    find_revealing_terms,
    sanitise_text_column,
    sanitise,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import make_dataframe, make_edge_case_rows, prose, read_rows


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value: str) -> bool:
    doubled = [
        d * 2 - 9 * (d > 4) if i % 2 else d
        for i, d in enumerate(extract_digits(value)[::-1])
    ]
    return sum(doubled) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 12 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


PII_FRAGMENTS = [
    *"a_@.-+ (é0",
    "255",
    "256",
    "1.2.3.",
    "b@c.d",
    "4111111111111111",
    "+1 555",
    "0000 0000",
]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(PII_FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_entities_match_reference_regexes(texts):
    entities_by_row = find_entities(pa.array(texts))
    for row_index, text in enumerate(texts):
        assert [
            span[:3] for span in entities_by_row.get(row_index, [])
        ] == reference_spans(text)


def test_long_character_runs_are_scanned_in_linear_time():
    start_time = time.process_time()
    assert not find_entities(
        pa.array(["a" * 500_000 + " @", "9" * 500_000 + ".1.1.1 +"])
    )
    assert time.process_time() - start_time < 10


def stems(term):
    """Build a custom generalisation hierarchy from prefixes, e.g. 10115 -> 101* -> 1*."""
    prefixes = [
        F.when(F.length(term) > n, F.concat(term.substr(1, n), F.lit("*")))
        for n in (3, 1)
    ]
    return F.array_compact(F.array(*prefixes))


@pytest.fixture(scope="module")
def letters(spark):
    """Return sample documents and their revealing terms.

    "Zorblat" and "77123" co-occur with one email address. The frequent terms "zorro" and
    "77199" share their prefixes, which makes those prefixes safe generalisations.
    """
    texts = [
        "we write to Zorblat zq@example.com in 77123",
        "77123 in Zorblat to ZQ@example.com write we",
        "write in we Zorblat zq@example.com 77123 to",
        "é Zorblat was here",
        "we write to Quux 10.0.0.1",
        *["was here +1 555 010 0000"] * 5,
        *["we write to a zoo in 77199 and zorro was here " * 20] * 20,
    ]
    docs = make_dataframe(spark, list(enumerate(texts)))
    return docs, find_revealing_terms(
        docs, DisclosurePolicy(threshold=0.9, generalise=stems)
    )


def test_disclosure_is_fraction_of_information_content_revealed(letters):
    _, terms_df = letters
    total_words = 3 * 9 + 4 + 8 + 5 * 6 + 20 * 220
    assert_same_rows(
        terms_df,
        [
            {"term": "77123", "disclosure": 1.0, "replacement": "771*"},
            {"term": "quux", "disclosure": 1.0, "replacement": "[REDACTED]"},
            {
                "term": "zorblat",
                "disclosure": log((3 / 4) / (18 / total_words))
                / -log(18 / total_words),
                "replacement": "zor*",
            },
        ],
    )


@pytest.mark.parametrize("broadcast_bytes", [1000, 0])
def test_terms_are_generalised_or_redacted_at_every_occurrence(
    letters, broadcast_bytes
):
    sanitised_df = sanitise(*letters, broadcast_bytes=broadcast_bytes)
    rows = {row["doc_id"]: row for row in collect_rows(sanitised_df)}
    assert rows[0]["text"] == "we write to zor* [EMAIL] in 771*"
    assert rows[3]["spans"] == [
        {"kind": "term", "start": 2, "end": 9, "replacement": "zor*"}
    ]
    assert rows[4]["text"] == "we write to [REDACTED] [IP]"
    assert rows[5]["text"] == "was here [PHONE]"
    assert len(rows) == 30 and not any(
        rows[doc_id]["spans"] for doc_id in range(10, 30)
    )


@pytest.mark.parametrize("broadcast_bytes", [1000, 0])
def test_preserves_arbitrarily_named_columns_with_and_without_broadcast(
    spark, letters, broadcast_bytes
):
    column_names = "_text_hash text_hash _terms terms carried meta.title"
    docs = make_dataframe(spark, [(1, "Quux")], clashing=column_names)
    [row] = collect_rows(
        sanitise(docs, letters[1], column_names.split(), broadcast_bytes).drop("spans")
    )
    assert row == dict.fromkeys(column_names.split(), "extra") | {"text": "[REDACTED]"}


def reference_terms(texts: list[str]) -> list[dict]:
    """Apply the default policy in pure Python to lower-case texts with at most one email each."""

    def get_forms(term: str) -> list[str]:
        kind = "NUMBER" if term.isdigit() else "WORD" if term.isalpha() else "CODE"
        unit = "DIGIT" if term.isdigit() else "CHARACTER"
        return [term, f"[{len(term)}-{unit} {kind}]", f"[{kind}]"]

    words = re.findall(r"\w+", " ".join(texts))
    corpus_counts = Counter(form for word in words for form in get_forms(word))
    neighbours_by_email = defaultdict(list)
    for match in filter(
        None, (re.fullmatch(r"(.*) (\S+@\S+) (.*)", text) for text in texts)
    ):
        window = match[1].split()[-10:] + match[3].split()[:10]
        context_hash = min(
            xxhash.xxh3_64_intdigest(" ".join(bigram).encode())
            for bigram in pairwise(window)
        )
        neighbours_by_email[match[2]] += [(word, context_hash) for word in window]
    unsafe_scores = {}
    for neighbours in neighbours_by_email.values():
        for form in {form for word, _ in neighbours for form in get_forms(word)}:
            context_hashes = [
                context_hash
                for word, context_hash in neighbours
                if form in get_forms(word)
            ]
            distinct_contexts = len(set(context_hashes))
            background_count = corpus_counts[form] - len(context_hashes)
            prior = len(neighbours) / len(words)
            posterior = distinct_contexts / (distinct_contexts + background_count)
            disclosure = log(posterior / prior) / -log(prior)
            if disclosure >= 0.95 and (distinct_contexts >= 3 or not background_count):
                unsafe_scores[form] = max(disclosure, unsafe_scores.get(form, 0))
    hierarchies = {
        term: [*get_forms(term), "[REDACTED]"]
        for term in unsafe_scores
        if term.isalnum()
    }
    replacements = {
        term: next(form for form in hierarchies[term] if form not in unsafe_scores)
        for term in hierarchies
    }
    return [
        {"term": t, "disclosure": unsafe_scores[t], "replacement": replacements[t]}
        for t in hierarchies
    ]


def test_default_generalisation_matches_reference(spark):
    texts = [
        f"{prose(15, n)} zorblat zq@example.com 77123 {prose(15, -n)}"
        for n in range(1, 13)
    ]
    texts += ["zorblat sings", "a7 ab@example.com 2370498197049882"]
    texts += [f"{prose(200, n)} {10_000 + n}" for n in range(20, 40)]
    terms = collect_rows(
        find_revealing_terms(make_dataframe(spark, list(enumerate(texts))))
    )
    assert_same_rows(terms, reference_terms(texts))
    actual = {row["term"]: (row["disclosure"] < 1, row["replacement"]) for row in terms}
    assert actual["zorblat"] == (True, "[7-CHARACTER WORD]")
    assert actual["77123"] == (False, "[5-DIGIT NUMBER]")
    assert actual["2370498197049882"] == (False, "[NUMBER]")
    assert actual["a7"] == (False, "[REDACTED]")


def test_words_shared_by_near_duplicate_pages_are_not_flagged(spark):
    page = prose(20, 0).split()
    variants = ([*page[: n % 20], f"edit{n}", *page[n % 20 + 1 :]] for n in range(40))
    near_duplicates = [
        " ".join([*words[:10], "zq@example.com", *words[10:]]) for words in variants
    ] * 25
    clean_texts = [*[" ".join(page)] * 3, prose(50_000, 1, "vo")]
    docs = make_dataframe(spark, list(enumerate(near_duplicates + clean_texts)))
    assert {row["term"][:4] for row in collect_rows(find_revealing_terms(docs))} == {
        "edit"
    }


def test_handles_edge_case_rows_and_overlapping_spans(spark):
    overlapping_pii_row = (50, "😀 +4111 1111 1117.5 and 1.2.3.4@example.com")
    docs = make_dataframe(
        spark,
        [*make_edge_case_rows(), overlapping_pii_row],
        clashing="spans is_null carried term a.b",
    )
    sanitised_df = sanitise_text_column(docs, find_revealing_terms(docs))
    expected = [*make_edge_case_rows(), (50, "😀 [PHONE] and [EMAIL]")]
    assert_same_rows(
        sanitised_df,
        make_dataframe(spark, expected, clashing="spans is_null carried term a.b"),
    )


def test_handles_empty_table(spark):
    docs = make_dataframe(spark, [])
    assert collect_rows(sanitise(docs, find_revealing_terms(docs))) == []


def test_query_preserves_base_spans_and_leaves_clean_documents_unchanged(
    spark, medium_dir
):
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium_dir, "documents")}
    rows = collect_rows(queries.personal_data_spans(spark, medium_dir))
    assert len(rows) == len(texts) and any(row["n_card"] for row in rows)
    for row in rows:
        base_spans = [
            ":".join(map(str, span)) for span in reference_spans(texts[row["doc_id"]])
        ]
        assert row["base_sha256"] == sha256(",".join(base_spans).encode()).hexdigest()
        assert (
            re.findall(r"(?:email|ip|card|phone):[0-9:]+", row["spans"]) == base_spans
        )
        for kind in REFERENCE_PII_RULES:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in base_spans)
        assert (row["sanitised_text"] != texts[row["doc_id"]]) == bool(base_spans)
