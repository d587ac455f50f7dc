"""Data quality checks for report layouts, dropped trips, printed totals and re-exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulpay.functions.text import read_measure
from haulpay.operators import report_tables as tables
from haulpay.operators.cleaning import clean_trips
from haulpay.operators.joins import lookup_join, semi_join
from haulpay.operators.records import parse_file_records, extract_trips
from haulpay.operators.windows import LagLead, with_windows
from haulpay.report_format import FIRST_DATA_ROW_INDEX, HEADER_ALIASES, TOTAL_LABEL
from haulpay.schemas import EXPORT_ORDER, PERIOD_KEY, ROW_KEY, REPORT_KEY, TABLE_KEY
from haulpay.sources.datasets import stage
from haulpay.sources.report_files import deduplicate_files

_PRINTED_KM_TOLERANCE = 0.01
_REEXPORT_KM_TOLERANCE = 0.001


def header_layouts(rows: DataFrame) -> DataFrame:
    """Return each header layout, its usage, and whether it supports settlement and crew counts.

    Crews are counted correctly only where ``job_position`` is 3.
    """
    usage = (
        tables.summarise_tables(rows)
        .filter(F.size("headers") > 0)
        .groupBy("headers")
        .agg(
            F.count("*").alias("table_count"),
            F.count_distinct("report_id").alias("report_count"),
            F.sum("data_rows").alias("data_rows"),
        )
    )
    return tables.describe_layout(usage).select(
        *usage.columns,
        tables.has_required_headers().alias("has_required"),
        (F.col("cell_at.job_no") + 1).alias("job_position"),
    )


def find_misclassified_totals(
    rows: DataFrame, aliases: tables.Aliases = HEADER_ALIASES
) -> DataFrame:
    """Find raw trips that settlement drops as total rows because a cell contains the total label.

    Unlike real total rows, they have a job and a vehicle, and no total label in the first cell.
    """
    candidates = rows.filter(
        tables.has_total_marker() & ~F.get("td", 0).contains(TOTAL_LABEL)
    )
    trips = tables.attach_complete_layouts(candidates, rows, aliases).withColumns(
        tables.build_trip_columns()
    )
    return trips.filter((F.col("job_no") != "") & (F.col("vehicle_no") != ""))


def summarise_dropped_trips(rows: DataFrame) -> DataFrame:
    """Return the driver and distance of each unpaid trip misclassified as a total row."""
    cleaned = clean_trips(find_misclassified_totals(rows))
    return cleaned.select(*ROW_KEY, "driver", "job_no", "vehicle_no", "origin", "km")


def printed_total_check(rows: DataFrame) -> DataFrame:
    """Compare the distance of each accepted table's trips with its last printed total."""
    is_trip = tables.is_data_row()
    is_total = (F.get("td", 0) == TOTAL_LABEL) & (F.size("td") == F.size("headers"))
    body_rows = tables.attach_complete_layouts(
        rows.filter(F.col("row_idx") >= FIRST_DATA_ROW_INDEX), rows
    )
    check_status = (
        F.when(F.col("printed_km").isNull(), "no_total")
        .when(
            F.abs(F.col("trip_km") - F.col("printed_km")) <= _PRINTED_KM_TOLERANCE,
            "match",
        )
        .otherwise("mismatch")
    )
    return (
        body_rows.withColumn("km", read_measure(tables.build_trip_columns()["km"]))
        .groupBy(*TABLE_KEY)
        .agg(
            F.sum(F.when(is_trip, F.col("km"))).alias("trip_km"),
            F.max_by("km", F.when(is_total, F.col("row_idx"))).alias("printed_km"),
        )
        .filter(F.col("trip_km").isNotNull())
        .withColumn("verdict", check_status)
    )


def detect_reexport_changes(deliveries: DataFrame) -> DataFrame:
    """Find jobs added, removed or changed between consecutive exports of a depot and month."""
    export_key = (*PERIOD_KEY, *EXPORT_ORDER)
    files_with_period = deliveries.dropna(subset=PERIOD_KEY).select(
        *export_key, "content"
    )
    # Most months are exported only once, so skip parsing their files.
    file_counts = files_with_period.groupBy(*PERIOD_KEY).agg(
        F.count_distinct("report_id").alias("files")
    )
    files = semi_join(
        files_with_period, file_counts.filter(F.col("files") > 1).select(*PERIOD_KEY)
    )
    trips = clean_trips(
        extract_trips(
            parse_file_records(deduplicate_files(files)), *PERIOD_KEY, "exported_at"
        )
    )
    jobs = stage(
        trips.fillna({"driver": ""})
        .groupBy(*export_key, "driver", "job_no")
        .agg(F.count("*").alias("trips"), F.sum("km").alias("km"))
    )
    exports = with_windows(
        jobs.select(*export_key).distinct(), export_key, LagLead(PERIOD_KEY, REPORT_KEY)
    )
    adjacent_exports = exports.select(
        *REPORT_KEY, "previous_report_id", "next_report_id"
    )
    return _compare_exports(lookup_join(jobs, adjacent_exports, REPORT_KEY))


def _compare_exports(jobs: DataFrame) -> DataFrame:
    """Diff consecutive exports, using each job as new in its own export and as old in the next."""

    def build_diff_side(new_id_col: str, old_id_col: str, is_new: bool) -> Column:
        report_ids = (
            F.col(new_id_col).alias("report_id"),
            F.col(old_id_col).alias("previous_report_id"),
        )
        return F.struct(*report_ids, F.lit(is_new).alias("is_new"))

    diff_sides = F.array(
        build_diff_side("report_id", "previous_report_id", is_new=True),
        build_diff_side("next_report_id", "report_id", is_new=False),
    )
    is_new = F.col("is_new")
    old_trips = F.col("old_trips")
    new_trips = F.col("new_trips")
    diff_key = (*REPORT_KEY, "driver", "job_no", "previous_report_id")
    compared = (
        jobs.select("driver", "job_no", "trips", "km", F.inline(diff_sides))
        .dropna(subset=["report_id", "previous_report_id"])
        .groupBy(*diff_key)
        .agg(
            F.sum(F.when(~is_new, F.col("trips")).otherwise(0)).alias("old_trips"),
            F.sum(F.when(is_new, F.col("trips")).otherwise(0)).alias("new_trips"),
            F.sum(F.when(~is_new, F.col("km"))).alias("old_km"),
            F.sum(F.when(is_new, F.col("km"))).alias("new_km"),
        )
    )
    km_changed = F.abs(F.col("new_km") - F.col("old_km")) > _REEXPORT_KM_TOLERANCE
    change_kind = (
        F.when(old_trips == 0, "added")
        .when(new_trips == 0, "removed")
        .otherwise("changed")
    )
    return compared.filter((old_trips != new_trips) | km_changed).select(
        *diff_key,
        change_kind.alias("change_kind"),
        "old_trips",
        "new_trips",
        "old_km",
        "new_km",
    )
