"""Predefined corpus queries, each applying one operator to a full table in a data directory.

Tokenizer files are looked up in ``tokenizer_dir``, which defaults to the environment variable
``TOKENIZER_DIR``.
"""

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulpay.llm.chat_windows import WindowBudget, format_windows, parse_windows
from haulpay.llm.jaccard_join import SimilarityConfig, find_jaccard_groups
from haulpay.llm.language_mixture import identify_languages, train_language_profiles
from haulpay.llm.maxscore import quantise, search_top_k
from haulpay.llm.neighbours import (
    build_index,
    find_nearest_neighbours,
    tune_probes_for_recall,
)
from haulpay.llm.packing import chunk_documents, pack_pieces
from haulpay.llm.personal_data import ENTITY_KINDS
from haulpay.llm.pseudo_likelihood import score_corpus
from haulpay.llm.sanitisation import find_revealing_terms, sanitise
from haulpay.llm.sentencepiece_codec import encode_pieces
from haulpay.llm.token_store import read_token_store, write_token_store
from haulpay.llm.url_templates import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    looks_like_junk,
)
from haulpay.llm.vector_codes import encode_vectors, train_codebooks
from haulpay.llm.vectors import quantize_vector
from haulpay.llm.whitening import fit_whitening, whiten
from haulpay.operators.joins import lookup_join
from haulpay.sources.datasets import load_table, create_scratch_folder, stage

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
SEQUENCE_TOKENS = 1024
NUM_NEIGHBOURS = 20

# DuckDB reference SQL for two of the queries, using brute-force pairwise comparison.
HIGHEST_INNER_PRODUCTS_SQL = """
WITH quantised AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, r.vec_id, list_dot_product(q.weights, r.weights)::BIGINT AS score
    FROM quantised q JOIN quantised r ON q.vec_id <> r.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 20
"""
NEAR_DUPLICATE_LINKS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2])
            FOR i IN generate_series(1, greatest(1, len(words) - 2))]) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other_id
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * shared.n >= 90 * (a.n + b.n - shared.n)
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n AS n_shingles,
    (SELECT min(other_id) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""
NEAR_DUPLICATE_GROUPS_SQL = (
    f"SELECT * EXCLUDE (n_links) FROM ({NEAR_DUPLICATE_LINKS_SQL})"
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language and mixture, training on the 75% not ``held_out``."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = load_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    profiles = train_language_profiles(docs.filter(~F.col("held_out")))
    return identify_languages(docs, profiles, keep=["doc_id", "held_out"])


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's entity counts, entity span digest, all spans and sanitised text."""
    docs = load_table(spark, data_dir, "documents")
    return sanitise(docs, find_revealing_terms(docs)).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in ENTITY_KINDS
        ),
        F.sha2(_format_spans(_filter_spans_by_kind(*ENTITY_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
        F.col("text").alias("sanitised_text"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by ``URL_RULES``, falling back to the junk rate of its URL template."""
    pages = load_table(spark, data_dir, "pages")
    return classify_urls(pages, URL_RULES, looks_like_junk(F.col("html")))


def stored_token_digests(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write the documents to a token store and read back each one's location and checksum.

    The store is written to ``folder`` if one is given, and to a scratch folder otherwise.
    """
    folder = folder or create_scratch_folder(spark)
    tokenizer_path = _resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    write_token_store(
        load_table(spark, data_dir, "documents"), folder, tokenizer_path, end_id=1
    )
    return _with_checksum(read_token_store(spark, folder)).drop("tokens")


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact top-20 inner product search for every 20th vector, quantised to 1/64."""
    vectors = quantise(load_table(spark, data_dir, "embeddings"), scale=64)
    return search_top_k(vectors.filter(_is_query()), vectors, NUM_NEIGHBOURS)


def document_pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    return score_corpus(load_table(spark, data_dir, "documents"))


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, with parity and round-trip checks."""
    model_path = _resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    return encode_pieces(load_table(spark, data_dir, "documents"), model_path)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``build_packing_plan`` on all documents."""
    return build_packing_plan(load_table(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_plan(
    docs: DataFrame, tokenizer_dir: str | None = None, keep_tokens: bool = False
) -> DataFrame:
    """Pack document chunks into 1024-token sequences and return their positions and checksums.

    With ``keep_tokens`` the result also includes ``tokens``, as needed by ``assemble_sequences``.
    """
    tokenizer_path = _resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    chunks = _with_checksum(
        chunk_documents(docs, tokenizer_path, end_id=2, capacity=SEQUENCE_TOKENS)
    )
    return pack_pieces(
        chunks if keep_tokens else chunks.drop("tokens"), SEQUENCE_TOKENS
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours of every 20th vector, tuned for 0.95 recall."""
    embeddings = load_table(spark, data_dir, "embeddings")
    index = build_index(embeddings)
    queries = embeddings.filter(_is_query())
    probes = tune_probes_for_recall(index, queries, NUM_NEIGHBOURS, recall=0.95)
    return find_nearest_neighbours(index, queries, NUM_NEIGHBOURS, probes)


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, count_links: bool = False
) -> DataFrame:
    """Group documents linked by at least 90% Jaccard similarity of their three-word shingles."""
    docs = load_table(spark, data_dir, "documents")
    return find_jaccard_groups(
        docs, SimilarityConfig(words=3, percent=90), count_links=count_links
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each vector along the first 16 principal components of the distinct vectors.

    Elements are quantised to 1/64, then offset by one million. ``n`` is the number of distinct
    vectors, and ``deviation`` is n^2 times a vector's squared distance from their mean: exact, or
    null on 64-bit overflow. ``explained`` and ``identity_error`` come from the ``WhiteningModel``.
    """
    vector = F.transform(
        quantize_vector(F.col("embedding"), 64), lambda x: x + 1_000_000
    )
    vectors = _stage_vectors(spark, data_dir, vector)
    distinct_vectors = stage(vectors.select("vector").distinct())
    model = fit_whitening(distinct_vectors, components=16, column="vector")
    vectors = vectors.withColumn(
        "deviation", _scaled_squared_deviation(distinct_vectors, model.count)
    )
    whitened = whiten(vectors, model, column="vector", keep=["vec_id", "deviation"])
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        explained[F.col("pos")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each vector, quantised to 1/4096, with eight codebooks of 16 entries.

    ``error`` is the squared reconstruction error, and ``label_error`` is its sum per label, with
    null labels forming their own group. Both are null on 64-bit overflow.
    """
    vectors = _stage_vectors(
        spark, data_dir, quantize_vector(F.col("embedding"), 4096), "label"
    )
    codebooks = train_codebooks(vectors, parts=8, entries=16, rounds=6)
    codes = stage(encode_vectors(vectors, codebooks, keep=["vec_id", "label"]))
    label_error = F.when(F.count("error") == F.count("*"), F.try_sum("error")).alias(
        "label_error"
    )
    digest = sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return lookup_join(
        codes, codes.groupBy("label").agg(label_error), ["label"]
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations into 1024-token windows, parse them back and hash the result.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    covers all text selected by the loss mask. Unlike formatting, hashing collects a conversation
    into one row, so this check only suits conversations of up to a few hundred megabytes.
    """
    windows = parse_windows(format_windows(turns, WindowBudget(tokens=SEQUENCE_TOKENS)))
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    text_cols = [
        F.array_join(lines, "").alias("listed"),
        F.array_join("targets", "").alias("learned"),
    ]
    conversations = windows.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("first_turn", *text_cols))).alias(
            "windows"
        ),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.max("n_tokens").alias("most_tokens"),
    )
    loss_text = F.array_join("windows.learned", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("windows.listed", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("windows").alias("n_windows"),
        "most_tokens",
    )


def _stage_vectors(
    spark: SparkSession, data_dir: str, vector: Column, *extra_cols: str
) -> DataFrame:
    df = load_table(spark, data_dir, "embeddings").select(
        "vec_id", *extra_cols, vector.alias("vector")
    )
    return stage(df).filter(F.col("vector").isNotNull())


def _scaled_squared_deviation(vectors: DataFrame, count: int) -> Column:
    """Sum (``count`` * x - S)^2 over a vector, where S is the per-dimension sum of ``vectors``."""
    elements = vectors.select(F.posexplode("vector"))
    sums = (
        elements.groupBy("pos")
        .agg(F.sum(F.col("col").cast("decimal(38, 0)")))
        .collect()
    )
    # Split S into count * quotient + remainder so intermediates overflow only if the result does.
    means = [divmod(int(total), count) for _, total in sorted(sums)]
    quotients, remainders = (
        F.lit([mean[i] for mean in means]).cast("array<long>") for i in (0, 1)
    )

    def squared_deviation(quotient: Column, index: Column) -> Column:
        element = F.coalesce(F.get("vector", index), F.lit(0))
        scaled = F.try_subtract(
            F.try_multiply(F.try_subtract(element, quotient), F.lit(count)),
            remainders[index],
        )
        return F.try_multiply(scaled, scaled)

    zero = F.lit(0).cast("long")
    return F.aggregate(
        F.transform(quotients, squared_deviation),
        zero,
        lambda acc, x: F.try_add(acc, x),
    )


def _is_query() -> Column:
    return F.col("vec_id") % 20 == 0


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("tokens"))


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
