"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` and processes the full output of the previous
stage. All but the last return the document columns and pass through any extra columns, regardless
of name. No stage truncates long texts. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulpay.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from haulpay.llm.language_mixture import (
    filter_by_language_score,
    train_language_profiles,
)
from haulpay.llm.packing import assemble_sequences
from haulpay.llm.queries import build_packing_plan
from haulpay.llm.sanitisation import find_revealing_terms, sanitise_text_column
from haulpay.session import use_small_batches
from haulpay.sources.datasets import load_table, create_scratch_folder, scratch_scope
from haulpay.sources.publication import Publication

# Low enough to keep a document that is evenly split between three known languages.
MIN_LANGUAGE_SCORE = 0.3


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Predict ``lang`` from the text and drop documents that match none of the labelled languages.

    Texts that are null, empty or contain no letters are dropped. Rows with a null ``lang`` are
    excluded from training. Rows with a null or duplicate id are classified like any other.
    """
    use_small_batches(spark)
    return filter_by_language_score(
        docs, train_language_profiles(docs), MIN_LANGUAGE_SCORE
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping one row per cluster.

    The smallest id is kept, and a null id only if its cluster has no other id. Null and empty texts
    never match and are all kept. Long texts are compared in full, and column names cannot collide.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it, then recompute ``n_chars``.

    All rows are kept, including duplicates. Null and empty texts are unchanged. Long texts are
    scanned in full, and column names cannot collide.
    """
    use_small_batches(spark)
    masked = sanitise_text_column(docs, find_revealing_terms(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, keep_tokens: bool = False
) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 1024 tokens.

    A null or empty text yields one chunk holding only the end token, and a long text yields several.
    Every row is a document, even with a null or duplicate id. Extra columns of any name are ignored.
    """
    use_small_batches(spark)
    return build_packing_plan(docs, keep_tokens=keep_tokens)


STAGES = [
    ("language_id", identify_language),
    ("jaccard_join", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir`` and return the last stage's output.

    Each result is written as Parquet under its stage name, in ``output_folder`` or a scratch
    folder, and read back for the next stage. With ``output_folder`` set, the chunks keep their
    tokens and are assembled into ``sequences``, the training dataset. A rerun replaces all outputs
    or, on failure, none of them, so sequences and documents always come from the same run.
    """
    folder = output_folder or create_scratch_folder(spark)
    stage_names = [name for name, _ in STAGES]
    docs = load_table(spark, sf_dir, "documents")
    with Publication(spark, folder, [*stage_names, "sequences"]) as publication:
        for name, stage_fn in STAGES:
            options = (
                {"keep_tokens": True}
                if output_folder and stage_fn is pack_sequences
                else {}
            )
            with scratch_scope():
                docs = publication.write(stage_fn(spark, docs, sf_dir, **options), name)
        if output_folder:
            publication.write(assemble_sequences(docs), "sequences")
    return publication.published(stage_names[-1]).drop("tokens")
