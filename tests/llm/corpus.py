"""Small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import os
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)

# Syllables of three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu", "ne", "shi"],
    "vo": ["vor", "zel", "ü", "brin", "dach", "pf"],
    "el": ["él", "ou", "aix", "ien", "ç", "eau"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "one",
    "Two  words ",
    "12345 ... !!!",
    "It's the <|endoftext|> and <s> <0x41> they're after.\n\n  Next;line",
    "no\u00a0break\u2003space \u00a0 İ. ΟΔΟΣ, e\u0301 \x00\x1c",
    "ภาษาไทย 漢字 😀",
]
# Characters and words that tokenizers treat in special ways.
EDGE_CASE_FRAGMENTS = [
    *"ab C  \n\t\r.,!'é\u00a0\u2003\u0085İß×1漢▁\u0301\x1c😀",
    *["'s", "'re", " the", "     "],
]


def prose(words: int, seed: int, language: str = "ka") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows with edge-case and very long texts, a duplicate row, ID and text, and a null ID."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, prose(30_000, 1), prose(40, 2), prose(40, 2)])
    )
    return [*rows, rows[-1], (4, "another text"), (None, prose(25, 3))]


def make_arrow_table(
    rows: list[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> pa.Table:
    """Build an Arrow table from tuples. Omitted trailing columns are null."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(
    spark, rows: list[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA, clashing: str = ""
):
    """Build a three-partition DataFrame with an extra column for each name in ``clashing``."""
    table = make_arrow_table(rows, schema)
    for name in clashing.split():
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def write_table(
    folder, name: str, rows: list[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> str:
    pq.write_table(make_arrow_table(rows, schema), f"{folder}/{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def connect_duckdb(data_dir: str, name: str):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
    )
    return connection


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
