"""Parse table rows once into records with all the fields needed for settlement and audits.

A record holds a row's position, its row type flags, and its cells mapped to trip columns. Jobs
stage the records once and derive trips, crew counts and audits from the staged data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulpay.functions.text import contains_any, finite_decimal
from haulpay.operators import report_tables as tables
from haulpay.operators.documents import split_tables
from haulpay.operators.hot_keys import HotKeys, count_hot_keys
from haulpay.operators.joins import lookup_join
from haulpay.operators.report_tables import Aliases
from haulpay.operators.settlement import settle_by_report
from haulpay.operators.windows import SplitFrame, split_by_known_hot_keys
from haulpay.report_format import HEADER_ALIASES
from haulpay.rules import STANDARD_POLICY, Policy, Rules
from haulpay.schemas import ROW_KEY, REPORT_KEY, TABLE_KEY, TRIP_COLUMNS
from haulpay.sources.report_files import decode_reports

FILE_AUDIT_SCHEMA = (
    "report_id string, status string, table_count bigint, accepted_tables bigint, "
    "trip_count bigint, distinct_jobs bigint"
)
TABLE_AUDIT_SCHEMA = (
    "report_id string, table_idx bigint, status string, row_count bigint, marker_rows bigint, "
    "data_rows bigint, resized_rows bigint, excluded_rows bigint"
)
QUARANTINE_SCHEMA = "report_id string, table_idx bigint, reason string"


def parse_file_records(
    files: DataFrame, aliases: Aliases = HEADER_ALIASES
) -> DataFrame:
    """Parse distinct report files into records, passing through other columns such as fuel price.

    An empty table yields one record with a null ``row_idx``. A file without tables yields one
    record with both ``row_idx`` and ``table_idx`` null.
    """
    inline_aliases = None if isinstance(aliases, DataFrame) else aliases
    slices = split_tables(decode_reports(files).drop("byte_count"), inline_aliases)
    rows = _build_layouts(slices, aliases).select("*", F.inline_outer("rows"))
    metadata = F.struct("has_marker", "cell_count", "job_cell")
    return _parse_rows(rows, metadata).drop("rows", "has_marker", "job_cell")


def parse_row_records(rows: DataFrame, aliases: Aliases = HEADER_ALIASES) -> DataFrame:
    """Parse previously extracted table rows into records."""
    layouts = _build_layouts(tables.extract_headers(rows), aliases)
    return _parse_rows(
        lookup_join(rows, layouts, TABLE_KEY), tables.build_row_metadata()
    ).drop("th", "row_text")


def extract_trips(records: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the raw trips from the records, along with any ``extra_columns``."""
    return records.filter("is_trip").select(
        *ROW_KEY, *TRIP_COLUMNS, "extras", *extra_columns
    )


def settle_records(
    records: DataFrame, rules: Rules, hot_keys: HotKeys | None = None
) -> SplitFrame:
    """Settle the trips in staged records, using each trip's ``fuel_price`` if it is a plain number.

    Crew sizes are counted by ``counted_job``, including rows in rejected tables, but looked up by
    the trip's ``job_no``. These are almost always the same cell. Other counted rows are added as
    placeholder trips with a negative ``table_idx``, which avoids joining the counts to the trips.

    Pass ``hot_keys`` if skewed reports were detected during staging. Otherwise they are found here
    by counting.
    """
    if "fuel_price" not in records.columns:
        records = records.withColumn("fuel_price", F.lit(None))
    job_matches = F.col("counted_job").eqNullSafe(F.col("job_no"))
    trips = extract_trips(
        records,
        job_matches.alias("is_counted"),
        finite_decimal(F.col("fuel_price").cast("string")).alias("fuel_price"),
    )
    needs_placeholder = F.col("counted_job").isNotNull() & ~(
        F.col("is_trip") & job_matches
    )
    placeholders = records.filter(needs_placeholder).select(
        *REPORT_KEY,
        (-1 - F.col("table_idx")).alias("table_idx"),
        "row_idx",
        F.col("counted_job").alias("job_no"),
        F.lit(True).alias("is_counted"),
    )
    combined = trips.unionByName(placeholders, allowMissingColumns=True)
    settled = settle_by_report(
        split_by_known_hot_keys(
            combined, hot_keys or count_hot_keys(records, *REPORT_KEY)
        ),
        rules,
        counts_for_crew=F.col("is_counted"),
        fuel_price=F.col("fuel_price"),
    )
    return settled.transform(lambda df: df.filter(F.col("table_idx") >= 0))


def audit_tables(records: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return each table's validation status and counts of dropped, resized and excluded rows."""
    header_count = F.col("header_count")
    is_resized = (
        F.col("is_data") & (header_count > 0) & (F.col("cell_count") != header_count)
    )
    is_excluded = F.col("is_trip") & contains_any(
        F.col("origin"), policy.exclusion_terms
    )
    counts = {
        "row_count": F.count("row_idx"),
        "marker_rows": F.count_if("is_marked"),
        "data_rows": F.count_if("is_data"),
        "resized_rows": F.count_if(is_resized),
        "excluded_rows": F.count_if(is_excluded),
    }
    return (
        records.filter(F.col("table_idx").isNotNull())
        .groupBy(*TABLE_KEY, "header_count", "missing")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select(*TABLE_KEY, tables.table_status(header_count).alias("status"), *counts)
    )


def audit_files(records: DataFrame) -> DataFrame:
    """Return each file's settlement status and its table, trip and job counts."""
    if "is_alias" not in records.columns:
        records = records.withColumn("is_alias", F.lit(False))
    status = (
        F.when(F.col("is_alias"), "alias")
        .when(F.col("is_readable").isNull(), "skipped")
        .when(~F.col("is_readable"), "unreadable")
        .when(F.col("table_count") == 0, "no_tables")
        .when(F.col("accepted_tables") == 0, "no_valid_table")
        .otherwise("settled")
    )
    counts = {
        "table_count": F.zeroifnull(F.max("table_idx") + 1),
        "accepted_tables": F.count_distinct(
            F.when(F.col("is_trip"), F.col("table_idx"))
        ),
        "trip_count": F.count_if("is_trip"),
        "distinct_jobs": F.count_distinct("counted_job"),
    }
    return (
        records.groupBy(*REPORT_KEY, "is_alias", "is_readable")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select(*REPORT_KEY, status.alias("status"), *counts)
    )


def rejections(file_audit: DataFrame, table_audit: DataFrame) -> DataFrame:
    """Return rejected files and tables with a ``reason``. Files have a null ``table_idx``."""
    rejected = table_audit.filter(F.col("status") != "accepted").unionByName(
        file_audit.filter(F.col("status") != "settled"), allowMissingColumns=True
    )
    return rejected.select(*TABLE_KEY, F.col("status").alias("reason"))


def _build_layouts(df: DataFrame, aliases: Aliases) -> DataFrame:
    """Add each table's layout, replacing ``headers`` with a count to avoid copying them per row."""
    layouts = tables.describe_layout(df, aliases)
    return layouts.withColumn("_header_count", F.array_size("headers")).drop("headers")


def _parse_rows(rows: DataFrame, metadata: Column) -> DataFrame:
    is_trip = tables.is_data_row(metadata) & tables.has_required_headers()
    classification_columns = {
        "header_count": F.zeroifnull("_header_count"),
        "cell_count": metadata["cell_count"],
        "is_marked": tables.has_total_marker(metadata),
        "is_data": tables.is_data_row(metadata),
        "is_trip": F.coalesce(is_trip, F.lit(False)),
        "counted_job": tables.counted_job(metadata),
    }
    parsed = rows.withColumns(classification_columns | tables.build_trip_columns())
    return parsed.drop("td", "_header_count", "cell_at", "extras_at")
