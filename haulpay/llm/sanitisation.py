"""Mask personal data and the ordinary terms that could be used to re-identify it.

The protected entities are the addresses and numbers detected by ``personal_data``. Let p(e) be the
probability that a randomly chosen word of the corpus occurs near a mention of entity e, and
p(e | t) the same probability given that the word is term t. The entity carries -ln p(e) nats of
information, of which the term reveals ln(p(e | t) / p(e)). Their ratio is the term's *disclosure*,
which is 1 when it uniquely identifies the entity (Sánchez and Batet, "C-sanitized", JASIST 2016).

A term whose disclosure is too high is replaced by its most specific safe generalisation, or
redacted if there is none. A class is scored like a term, using all the words that it covers.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from haulpay.llm.personal_data import Span, canonicalise_entity, find_entities
from haulpay.llm.tasks import (
    pack_columns,
    to_list_array,
    map_texts,
    text_column,
    text_slices,
    unpack_columns,
)
from haulpay.llm.words import (
    split_alphanumeric_words,
    is_continuation_byte,
    to_utf8_bytes,
)
from haulpay.operators.joins import lookup_join, lookup_found, anti_join
from haulpay.sources.datasets import stage

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REDACTED]"

_COUNT_SCHEMA = pa.schema(
    {
        "entity": pa.int64(),
        "context": pa.int64(),
        "term": pa.string(),
        "count": pa.int64(),
    }
)
_RESULT_SCHEMA = "text string, spans array<struct<kind:string, start:long, end:long, replacement:string>>"


def shape_classes(term: Column) -> Column:
    """Generalise a term to classes that keep none of its characters: [5-DIGIT NUMBER], [NUMBER]."""
    is_number = term.rlike(r"\A\p{Nd}+\z")
    kind = (
        F.when(is_number, "NUMBER")
        .when(term.rlike(r"\p{Nd}"), "CODE")
        .otherwise("WORD")
    )
    unit = F.when(is_number, "DIGIT").otherwise("CHARACTER")
    kind_with_length = F.concat(
        F.length(term).cast("string"), F.lit("-"), unit, F.lit(" "), kind
    )
    return F.array(
        *(F.concat(F.lit("["), name, F.lit("]")) for name in (kind_with_length, kind))
    )


@dataclass(frozen=True)
class DisclosurePolicy:
    """Criteria for flagging a term as revealing.

    A term co-occurs with an entity if it is within ``window`` words of a mention. To be flagged,
    its disclosure must reach ``threshold``. It must also co-occur with the entity in at least
    ``min_contexts`` distinct passages, or occur nowhere else, so that chance co-occurrences do not
    alter documents without personal data. ``generalise`` returns a term's generalisations from
    most to least specific, and may look them up in a taxonomy.
    """

    window: int = 10
    threshold: float = 0.95
    min_contexts: int = 3
    generalise: Callable[[Column], Column] = shape_classes


def find_revealing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each revealing ``term``, lower-cased, with its ``disclosure`` and ``replacement``.

    Every word of every ``text`` is counted, including in duplicate rows. Near an entity, however,
    a term counts once per context. Exact duplicates of a passage share a context, as do most near
    duplicates, so a heavily mirrored page does not get its words flagged elsewhere. Null and empty
    texts have no words, and empty input returns no rows.
    """
    partial_counts = docs.select(text_column()).mapInArrow(
        partial(_count_terms, window=policy.window), from_arrow_schema(_COUNT_SCHEMA)
    )
    total = F.sum("count")
    counts = stage(
        partial_counts.groupBy("entity", "context", "term").agg(total.alias("count"))
    )
    term_counts = counts.where(F.col("entity").isNull())
    cooccurrences = counts.where(F.col("entity").isNotNull())
    corpus_size = term_counts.agg(total).first()[0] or 1

    forms = F.explode(F.array_union(F.array("term"), policy.generalise(F.col("term"))))
    form_totals = (
        term_counts.withColumn("form", forms)
        .groupBy("form")
        .agg(total.alias("anywhere"))
    )
    entity_totals = cooccurrences.groupBy("entity").agg(total.alias("around"))
    pairs = cooccurrences.withColumn("form", forms).groupBy("entity", "form")
    pairs = pairs.agg(
        total.alias("near"), F.count_distinct("context").alias("contexts")
    )
    pairs = lookup_join(
        lookup_join(pairs, entity_totals, ["entity"]), form_totals, ["form"]
    )

    residual_info = F.log1p((F.col("anywhere") - F.col("near")) / F.col("contexts"))
    disclosure = 1 - F.try_divide(residual_info, F.log(corpus_size / F.col("around")))
    has_support = (F.col("contexts") >= policy.min_contexts) | (
        F.col("near") == F.col("anywhere")
    )
    unsafe_forms = pairs.where(has_support & (disclosure >= policy.threshold))
    unsafe_forms = stage(
        unsafe_forms.groupBy("form").agg(F.max(disclosure).alias("disclosure"))
    )

    terms = cooccurrences.select("term").distinct()
    terms = lookup_found(
        terms, unsafe_forms.withColumnRenamed("form", "term"), ["term"]
    )
    generalisations = F.array_append(
        policy.generalise(F.col("term")), REDACTION_PLACEHOLDER
    )
    candidates = terms.select("*", F.posexplode(generalisations).alias("step", "form"))
    safe_candidates = anti_join(candidates, unsafe_forms.select("form")).groupBy(
        "term", "disclosure"
    )
    return stage(safe_candidates.agg(F.min_by("form", "step").alias("replacement")))


def sanitise(
    docs: DataFrame,
    terms: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Return the ``keep`` columns, the sanitised ``text`` and the replaced ``spans``.

    Each entity is replaced by its kind, such as ``[EMAIL]``. Each word in ``terms``, the output of
    ``find_revealing_terms``, gets its replacement and a span of kind ``term``. Spans are code point
    offsets into the original text, sorted by start; overlapping spans share the first replacement.

    A null text is treated as empty and returns an empty text with no spans. Long texts are
    processed whole. Null and duplicate ids pass through, empty input returns no rows, and output
    columns overwrite ``keep`` columns of the same name. ``terms`` is broadcast if its total size is
    at most ``broadcast_bytes``, and joined otherwise, with the same result.
    """
    df = docs.select(text_column(), pack_columns(keep))
    terms = terms.select("term", "replacement")
    entry_bytes = F.octet_length("term") + F.octet_length("replacement") + 8
    can_broadcast = (terms.agg(F.sum(entry_bytes)).first()[0] or 0) <= broadcast_bytes
    sanitised = (
        _sanitise_with_broadcast(df, terms)
        if can_broadcast
        else _sanitise_with_join(df, terms)
    )
    return sanitised.select(
        unpack_columns(keep, {name: F.col(name) for name in ("text", "spans")})
    )


def sanitise_text_column(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Sanitise the ``text`` column, preserving all rows, other columns and null texts."""
    is_null = F.col("text").isNull().alias("is_null")
    df = docs.select("text", is_null, pack_columns(docs.drop("text").columns))
    sanitised = sanitise(df, terms, keep=df.columns)
    text = F.when(~F.col("is_null"), F.col("text"))
    return sanitised.select(unpack_columns(docs.columns, {"text": text}))


def _sanitise_with_broadcast(df: DataFrame, terms: DataFrame) -> DataFrame:
    broadcast_terms = df.sparkSession.sparkContext.broadcast(
        terms.toArrow().combine_chunks().columns
    )
    return map_texts(
        df,
        ["carried"],
        _RESULT_SCHEMA,
        lambda texts: _sanitise_batch(texts, *broadcast_terms.value),
    )


def _sanitise_with_join(df: DataFrame, terms: DataFrame) -> DataFrame:
    # Hash collisions are harmless: the colliding texts just receive extra candidate terms.
    keyed_df = df.withColumn("text_hash", F.xxhash64("text"))
    words = map_texts(keyed_df, ["text_hash"], "terms array<string>", _list_terms)
    words = words.select(
        "text_hash", F.explode(F.array_distinct("terms")).alias("term")
    )
    terms_by_text = lookup_found(words, terms, ["term"]).distinct().groupBy("text_hash")
    terms_by_text = terms_by_text.agg(
        F.collect_list(F.struct(*terms.columns)).alias("terms")
    )
    return map_texts(
        lookup_join(keyed_df, terms_by_text, ["text_hash"]),
        ["carried"],
        _RESULT_SCHEMA,
        lambda texts, matched_terms: _sanitise_batch(
            texts, *matched_terms.flatten().flatten()
        ),
        extra_inputs=["terms"],
    )


class _ParsedTexts:
    """Words and entities extracted from a slice of texts."""

    def __init__(self, texts: pa.StringArray) -> None:
        self.words = split_alphanumeric_words(texts)
        self.entities = find_entities(texts)
        data, self._text_starts = to_utf8_bytes(texts)
        self._continuations = np.flatnonzero(is_continuation_byte(data))

    def free_words(self, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the codes, starts and ends of a text's words that do not overlap an entity."""
        word_slice = slice(*self.words.bounds[row : row + 2])
        text_start = self._code_points(self._text_starts[row])
        starts = self._code_points(self.words.starts[word_slice]) - text_start
        ends = self._code_points(self.words.ends[word_slice]) - text_start
        mask = np.ones(len(starts), bool)
        for span in self.entities.get(row, ()):
            mask[
                ends.searchsorted(span.start, "right") : starts.searchsorted(span.end)
            ] = False
        return self.words.codes[word_slice][mask], starts[mask], ends[mask]

    def _code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(self._continuations, byte_offsets)


def _count_terms(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield term counts near each entity, plus overall term counts with a null entity."""
    for batch in batches:
        term_counts = [_COUNT_SCHEMA.empty_table().select(["term", "count"])]
        for _, texts in text_slices(batch):
            parsed = _ParsedTexts(texts)
            words = parsed.words
            term_counts.append(
                pa.table({"term": words.distinct, "count": words.counts()})
            )
            cooccurrences = [
                counts
                for row in parsed.entities
                for counts in _count_cooccurrences(
                    parsed, row, texts[row].as_py(), window
                )
            ]
            if cooccurrences:
                entity, context, codes, count = np.concatenate(cooccurrences, axis=1)
                terms = parsed.words.distinct.take(codes)
                yield pa.record_batch(
                    [entity, context, terms, count], schema=_COUNT_SCHEMA
                )
        by_term = pa.concat_tables(term_counts).group_by("term", use_threads=False)
        for totals in by_term.aggregate([("count", "sum")]).to_batches():
            nulls = pa.nulls(len(totals), pa.int64())
            yield pa.record_batch([nulls, nulls, *totals.columns], schema=_COUNT_SCHEMA)


def _count_cooccurrences(
    parsed: _ParsedTexts, row: int, text: str, window: int
) -> Iterator[np.ndarray]:
    """Yield stacked arrays of entity hash, context hash, word code and count for each mention."""
    codes, starts, _ = parsed.free_words(row)
    counted_until: dict[int, int] = {}
    for span in parsed.entities[row]:
        entity_hash = _hash(canonicalise_entity(text, span))
        word_index = int(starts.searchsorted(span.start))
        window_start = max(0, word_index - window)
        window_end = word_index + window
        passage = parsed.words.distinct.take(codes[window_start:window_end]).to_pylist()
        # Identify the passage by the MinHash of its bigrams, which small edits rarely change.
        context_hash = min(
            (_hash(" ".join(bigram)) for bigram in pairwise(passage)), default=0
        )
        uncounted = codes[
            max(window_start, counted_until.get(entity_hash, 0)) : window_end
        ]
        counted_until[entity_hash] = window_end
        yield np.stack(
            np.broadcast_arrays(entity_hash, context_hash, *np.unique_counts(uncounted))
        )


def _hash(value: str) -> int:
    return xxhash.xxh3_64_intdigest(value.encode()) >> 1


def _list_terms(texts: pa.StringArray) -> list:
    words = split_alphanumeric_words(texts)
    return [to_list_array(words.bounds, words.distinct.take(words.codes))]


def _sanitise_batch(
    texts: pa.StringArray, terms: pa.Array, replacements: pa.Array
) -> list:
    parsed = _ParsedTexts(texts)
    words = parsed.words
    term_indices = (
        pc.index_in(words.distinct, terms.cast(pa.string())).fill_null(-1).to_numpy()
    )
    match_positions = np.flatnonzero((term_indices >= 0)[words.codes])
    rows_with_terms = np.searchsorted(words.bounds, match_positions, "right") - 1
    changed_rows = sorted({*parsed.entities, *rows_with_terms.tolist()})

    spans = [[] for _ in range(len(texts))]
    for row in changed_rows:
        codes, starts, ends = parsed.free_words(row)
        matches = np.stack([starts, ends, term_indices[codes]], axis=1)[
            term_indices[codes] >= 0
        ].tolist()
        term_spans = [
            Span(TERM_KIND, start, end, replacements[index].as_py())
            for start, end, index in matches
        ]
        spans[row] = sorted(
            parsed.entities.get(row, []) + term_spans, key=lambda span: span.start
        )
    rewritten = pa.array(
        [_replace_spans(texts[row].as_py(), spans[row]) for row in changed_rows],
        pa.string(),
    )
    return [
        pc.replace_with_mask(
            texts, np.isin(np.arange(len(texts)), changed_rows), rewritten
        ),
        spans,
    ]


def _replace_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], span.replacement]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
