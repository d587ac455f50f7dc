"""Parse report table rows: extract headers, filter data rows and map cells to columns.

Headers are treated as data, so each table can have its own layout while the schema stays fixed.
The layout is resolved once per table, after which each row needs only array lookups.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulpay.functions.text import null_if_empty
from haulpay.operators.joins import lookup_join, lookup_found, anti_join
from haulpay.operators.settlement import FULL_CREW_SIZE
from haulpay.report_format import (
    FIRST_DATA_ROW_INDEX,
    HEADER_ALIASES,
    HEADER_ROW_INDEX,
    JOB_CELL_INDEX,
    REQUIRED_HEADERS,
    TOTAL_LABEL,
    TRIP_HEADERS,
)
from haulpay.schemas import JOB_KEY, ROW_KEY, TABLE_KEY, TRIP_COLUMNS
from haulpay.sources.datasets import stage

# Small alias lists are mappings. Large ones are DataFrames of ``header`` and ``alias_for``.
Aliases = Mapping[str, str] | DataFrame
MAX_INLINE_ALIASES = 1_000


def build_row_metadata() -> Column:
    """Build the struct used to classify a row: ``has_marker``, ``cell_count`` and ``job_cell``."""
    return F.struct(
        F.col("row_text").contains(TOTAL_LABEL).alias("has_marker"),
        F.array_size("td").alias("cell_count"),
        F.get("td", JOB_CELL_INDEX).alias("job_cell"),
    )


def has_total_marker(metadata: Column | None = None) -> Column:
    """Check whether a row below the headers contains the total label, even within a place name."""
    metadata = build_row_metadata() if metadata is None else metadata
    return (F.col("row_idx") >= FIRST_DATA_ROW_INDEX) & metadata["has_marker"]


def is_data_row(metadata: Column | None = None) -> Column:
    """Check whether a row is below the headers, has data cells and is not marked as a total."""
    metadata = build_row_metadata() if metadata is None else metadata
    return (
        (F.col("row_idx") >= FIRST_DATA_ROW_INDEX)
        & (metadata["cell_count"] > 0)
        & ~metadata["has_marker"]
    )


def select_data_rows(rows: DataFrame) -> DataFrame:
    """Drop titles, headers, total rows and rows without data cells."""
    return rows.filter(is_data_row())


def extract_headers(rows: DataFrame) -> DataFrame:
    """Return each table's ``headers``, omitting tables that have none."""
    header_rows = rows.filter(
        (F.col("row_idx") == HEADER_ROW_INDEX) & (F.size("th") > 0)
    )
    return header_rows.select(*TABLE_KEY, F.col("th").alias("headers"))


def resolve_aliases(
    alias_list: DataFrame,
    built_in: Aliases = HEADER_ALIASES,
    max_inline: int = MAX_INLINE_ALIASES,
) -> Aliases:
    """Merge the clerk-maintained ``alias_list`` with the built-in aliases, applying the list first.

    For each header, the entry with the highest ``alias_id`` is used, and a null ``alias_for``
    removes the custom alias. List entries are not resolved transitively. Up to ``max_inline``
    aliases are collected and inlined in the query plan. Larger lists stay in a DataFrame and are
    joined, with the same results.
    """
    latest_entry = F.max_by("alias_for", "alias_id").alias("alias_for")
    custom_aliases = alias_list.groupBy("header").agg(latest_entry).dropna()
    if isinstance(built_in, Mapping):
        if len(collected := custom_aliases.take(max_inline + 1)) <= max_inline:
            return {
                **built_in,
                **{header: built_in.get(name, name) for header, name in collected},
            }
        built_in = alias_list.sparkSession.createDataFrame(
            list(built_in.items()), custom_aliases.schema
        )
    resolved = lookup_join(
        custom_aliases, built_in.toDF("alias_for", "meaning"), ["alias_for"]
    )
    resolved = resolved.select(
        "header", F.coalesce("meaning", "alias_for").alias("alias_for")
    )
    return stage(resolved.union(anti_join(built_in, custom_aliases.select("header"))))


def with_canonical_headers(
    tables: DataFrame, aliases: Aliases, output_col: str
) -> DataFrame:
    """Add ``output_col``, containing ``headers`` with each alias replaced by its canonical name.

    If ``aliases`` is a DataFrame, it is joined only to the few distinct header layouts. In that
    case ``tables`` is staged because it is read twice.
    """
    if isinstance(aliases, Mapping):
        return tables.withColumn(
            output_col, canonicalize_headers(F.col("headers"), aliases)
        )
    tables = stage(tables)
    exploded = tables.select("headers").distinct().select("*", F.posexplode("headers"))
    resolved = lookup_join(
        exploded.withColumnRenamed("col", "header"), aliases, ["header"]
    )
    indexed_name = F.struct("pos", F.coalesce("alias_for", "header").alias("meaning"))
    canonical_names = F.sort_array(F.collect_list(indexed_name))["meaning"].alias(
        output_col
    )
    return lookup_join(
        tables, resolved.groupBy("headers").agg(canonical_names), ["headers"]
    )


def canonicalize_headers(
    headers: Column, aliases: Mapping[str, str] = HEADER_ALIASES
) -> Column:
    """Replace each alias in ``headers`` with its canonical name."""
    if not aliases:
        return headers
    alias_map = F.map_from_arrays(F.lit(list(aliases)), F.lit(list(aliases.values())))
    return F.transform(
        headers, lambda name: F.coalesce(F.try_element_at(alias_map, name), name)
    )


def describe_layout(tables: DataFrame, aliases: Aliases = HEADER_ALIASES) -> DataFrame:
    """Derive each table's column positions from ``headers``, using the first of any duplicates.

    Adds ``missing`` (a comma-separated list of missing required columns), ``cell_at`` (the index of
    each trip column, or null) and ``extras_at`` (all remaining headers with their indices).
    """
    canonical_names = F.col("_names")

    def index_of(header: Column | str) -> Column:
        return (F.nullifzero(F.array_position(canonical_names, header)) - 1).cast("int")

    def is_extra(entry: Column) -> Column:
        return ~entry.header.isin(*TRIP_HEADERS.values()) & (
            index_of(entry.header) == entry.at
        )

    missing_columns = [
        F.when(
            ~F.arrays_overlap(canonical_names, F.lit(list(headers))).eqNullSafe(True),
            column,
        )
        for column, headers in REQUIRED_HEADERS.items()
    ]
    indexed = F.transform(
        canonical_names,
        lambda name, idx: F.struct(name.alias("header"), idx.alias("at")),
    )
    layout = {
        "missing": F.concat_ws(",", *missing_columns),
        "cell_at": F.struct(
            *(index_of(TRIP_HEADERS[name]).alias(name) for name in TRIP_COLUMNS)
        ),
        "extras_at": F.filter(indexed, is_extra),
    }
    return (
        with_canonical_headers(tables, aliases, "_names")
        .withColumns(layout)
        .drop("_names")
    )


def has_required_headers() -> Column:
    """Check whether a layout from ``describe_layout`` has all required columns."""
    return F.col("missing") == ""


def attach_complete_layouts(
    body_rows: DataFrame, rows: DataFrame, aliases: Aliases = HEADER_ALIASES
) -> DataFrame:
    """Join ``body_rows`` to the layouts in ``rows``, dropping tables missing required headers."""
    layouts = describe_layout(extract_headers(rows), aliases).filter(
        has_required_headers()
    )
    return lookup_found(body_rows, layouts, TABLE_KEY)


def build_trip_columns() -> dict[str, Column]:
    """Build the trip column and ``extras`` expressions for rows that include their table's layout.

    A column missing from the table is null. A cell missing from a short row is an empty string.
    """
    indices = {name: F.col("cell_at")[name] for name in TRIP_COLUMNS}
    cells = {
        name: F.when(idx.isNotNull(), _get_cell_or_empty(idx))
        for name, idx in indices.items()
    }
    extras = F.transform(
        "extras_at",
        lambda extra: F.struct(
            extra.header.alias("header"), _get_cell_or_empty(extra.at).alias("cell")
        ),
    )
    return cells | {"extras": extras}


def bind_records(rows: DataFrame, aliases: Aliases = HEADER_ALIASES) -> DataFrame:
    """Map each data row to a raw trip record, skipping tables missing required headers."""
    trips = attach_complete_layouts(select_data_rows(rows), rows, aliases)
    return trips.withColumns(build_trip_columns()).select(
        *ROW_KEY, *TRIP_COLUMNS, "extras"
    )


def fit_row_width(rows: DataFrame) -> DataFrame:
    """Pad or truncate each data row's ``cells`` to the header count, adding ``width_change``."""
    return lookup_found(
        select_data_rows(rows), extract_headers(rows), TABLE_KEY
    ).select(
        *ROW_KEY,
        F.transform("headers", lambda _, idx: _get_cell_or_empty(idx)).alias("cells"),
        (F.size("headers") - F.size("td")).alias("width_change"),
    )


def summarise_tables(rows: DataFrame) -> DataFrame:
    """Return each table's ``headers`` (empty if it has none), ``row_count`` and ``data_rows``."""
    headers = F.any_value(
        F.when(F.col("row_idx") == HEADER_ROW_INDEX, F.col("th")), ignoreNulls=True
    )
    return rows.groupBy(*TABLE_KEY).agg(
        F.coalesce(headers, F.array()).alias("headers"),
        F.count("*").alias("row_count"),
        F.count_if(is_data_row()).alias("data_rows"),
    )


def table_status(header_count: Column) -> Column:
    """Return ``accepted`` or the first rejection reason, based on a table's counts and layout."""
    return (
        F.when(F.col("row_count") <= HEADER_ROW_INDEX, "too_few_rows")
        .when(header_count == 0, "no_header")
        .when(F.col("data_rows") == 0, "no_data")
        .when(~has_required_headers(), "missing_columns")
        .otherwise("accepted")
    )


def validate_tables(rows: DataFrame, aliases: Aliases = HEADER_ALIASES) -> DataFrame:
    """Return each table's ``headers``, ``missing`` required columns and validation ``status``."""
    tables = describe_layout(summarise_tables(rows), aliases)
    status = table_status(F.size("headers")).alias("status")
    return tables.select(*TABLE_KEY, "headers", "missing", status)


def counted_job(metadata: Column | None = None) -> Column:
    """Return the job a row counts towards, or null. It is read by position, even in rejected tables."""
    metadata = build_row_metadata() if metadata is None else metadata
    return F.when(is_data_row(metadata), null_if_empty(metadata["job_cell"]))


def job_crew_counts(rows: DataFrame) -> DataFrame:
    """Return each job's ``crew_size``, capped at a full crew. Rows in rejected tables also count."""
    jobs = rows.withColumn("job_no", counted_job()).filter(F.col("job_no").isNotNull())
    crew_size = F.least(F.count("*"), F.lit(FULL_CREW_SIZE)).cast("int")
    return jobs.groupBy(*JOB_KEY).agg(crew_size.alias("crew_size"))


def _get_cell_or_empty(index: Column) -> Column:
    return F.coalesce(F.get("td", index), F.lit(""))
