"""Infer which trip column an unrecognised header maps to from the patterns of its cell values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulpay.functions.aggregates import sum_columns
from haulpay.functions.text import normalize_name
from haulpay.operators import report_tables as tables
from haulpay.operators.joins import lookup_join, lookup_found
from haulpay.operators.report_tables import Aliases
from haulpay.report_format import HEADER_ALIASES, TRIP_HEADERS
from haulpay.schemas import TABLE_KEY
from haulpay.sources.datasets import stage


def suggest_header_aliases(
    rows: DataFrame, aliases: Aliases = HEADER_ALIASES, min_confidence: float = 0.5
) -> DataFrame:
    """Suggest standard headers for unrecognised ones in tables rejected for missing columns.

    Accepted tables provide the frequency of each cell pattern under each trip header. Each cell
    of an unrecognised header casts votes weighted by those frequencies, but only for headers
    missing from its table. ``confidence`` is the top vote total divided by the cell count.

    ``header`` and ``alias_for`` can be added directly to the aliases. ``table_count`` and
    ``data_rows`` count the rejected tables with that header and their rows. ``recovered_tables``
    counts the tables that are missing no other column.
    """
    described_tables = tables.describe_layout(tables.summarise_tables(rows), aliases)
    layouts = stage(
        tables.with_canonical_headers(described_tables, aliases, "names")
        .withColumn("status", tables.table_status(F.size("headers")))
        .withColumn("headers", F.col("names"))
        .select(*TABLE_KEY, "headers", "missing", "status", "data_rows")
    )
    accepted = layouts.filter(F.col("status") == "accepted")
    rejected = layouts.filter(F.col("status") == "missing_columns")
    exploded_header = F.explode(F.array_distinct("headers")).alias("header")
    suggestions = (
        _match_headers_by_vote(
            _extract_cell_patterns(rows, rejected),
            _extract_cell_patterns(rows, accepted),
        )
        .filter(F.col("confidence") >= min_confidence)
        .join(accepted.select(exploded_header).distinct(), "header", "left_anti")
    )
    rejected_headers = rejected.select(exploded_header, "missing", "data_rows")
    return (
        lookup_found(rejected_headers, suggestions, ["header"])
        .groupBy("header", "alias_for", "trip_column", "confidence")
        .agg(
            F.count("*").alias("table_count"),
            *sum_columns("data_rows"),
            F.count_if(F.col("missing") == F.col("trip_column")).alias(
                "recovered_tables"
            ),
        )
    )


def _cell_pattern(cell: Column) -> Column:
    """Mask each digit as 9 and each word as A, so that ``J2410-07`` becomes ``A9999-99``."""
    digits_masked = F.regexp_replace(normalize_name(cell), "[0-9]", "9")
    return F.regexp_replace(digits_masked, r"[\p{L}\p{M}]+", "A")


def _extract_cell_patterns(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the ``shape``, ``header`` and table ``headers`` of non-empty cells in ``layouts``."""
    return (
        lookup_found(tables.select_data_rows(rows), layouts, TABLE_KEY)
        .select("headers", F.posexplode("td").alias("at", "cell"))
        .filter((F.col("cell") != "") & (F.col("at") < F.size("headers")))
        .withColumns(
            {"header": F.get("headers", "at"), "shape": _cell_pattern(F.col("cell"))}
        )
    )


def _match_headers_by_vote(cells: DataFrame, reference_cells: DataFrame) -> DataFrame:
    """Return each header's top-voted ``trip_column``, with its standard header and vote share."""
    pattern_frequencies = reference_cells.groupBy("shape").agg(
        *(
            F.avg((F.col("header") == header).cast("int")).alias(f"{column}_share")
            for column, header in TRIP_HEADERS.items()
        )
    )
    pattern_counts = cells.groupBy("header", "shape").agg(
        F.count("*").alias("cells"),
        *(
            F.count_if(~F.array_contains("headers", header)).alias(f"{column}_voters")
            for column, header in TRIP_HEADERS.items()
        ),
    )

    def score_candidate(column: str) -> Column:
        votes = F.sum(F.col(f"{column}_voters") * F.zeroifnull(f"{column}_share"))
        return F.struct(
            (votes / F.sum("cells")).alias("confidence"),
            F.lit(column).alias("trip_column"),
            F.lit(TRIP_HEADERS[column]).alias("alias_for"),
        )

    best_match = F.greatest(*map(score_candidate, TRIP_HEADERS)).alias("winner")
    matches = (
        lookup_join(pattern_counts, pattern_frequencies, ["shape"])
        .groupBy("header")
        .agg(best_match)
    )
    return matches.select("header", "winner.*")
