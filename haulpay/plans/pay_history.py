"""Build a single history of settled, dated trips from all three sources, partitioned by month."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulpay.functions.dates import parse_day_month_year, month_label
from haulpay.operators.corrections import apply_corrections
from haulpay.operators.hot_keys import count_hot_keys, stage_with_hot_keys
from haulpay.operators.joins import semi_join
from haulpay.operators.records import (
    parse_file_records,
    parse_row_records,
    settle_records,
)
from haulpay.operators.settlement import settle_by_report
from haulpay.operators.windows import split_by_known_hot_keys
from haulpay.plans.concurrency import run_concurrently
from haulpay.plans.payroll import validate_exports, mark_superseded
from haulpay.report_format import DATE_HEADER, DESTINATION_HEADER
from haulpay.rules import Rules
from haulpay.schemas import ROW_KEY, ROW_KEY_FIELDS, REPORT_KEY
from haulpay.sources.datasets import scratch_scope, stage
from haulpay.sources.publication import Publication, read_published
from haulpay.sources.report_files import deduplicate_files

HISTORY_SCHEMA = (
    f"source_kind string, {ROW_KEY_FIELDS}, trip_date date, driver string, job_no string, "
    "crew_size int, vehicle_no string, vehicle_type string, origin string, destination string, "
    "km double, distance_band string, fuel_l double, km_per_l double, km_bonus double, "
    "bonus_litres double, fuel_bonus double, total_bonus double"
)
_HISTORY, _SET_ASIDE = "pay_history", "set_aside"


@scratch_scope()
def build_pay_history(
    deliveries: DataFrame,
    rows: DataFrame,
    trips: DataFrame,
    corrections: DataFrame,
    output_folder: str,
    rules: Rules,
) -> DataFrame:
    """Publish and return ``pay_history``, with one partition per month and one for undated trips.

    Each source is settled independently, so row keys cannot collide across sources:

    * ``files``: the latest valid export in ``deliveries`` for each depot and month, using its own
      fuel price. The remaining files are listed in ``set_aside`` with a reason.
    * ``rows``: the stored table ``rows``.
    * ``trips``: the feed with all ``corrections`` applied.

    For reports, the trip date and destination come from the extra columns. For the feed, they come
    from the original trip, so both are null for trips inserted by a correction.
    """
    spark = trips.sparkSession
    columns = StructType.fromDDL(HISTORY_SCHEMA).names
    with Publication(spark, output_folder, (_HISTORY, _SET_ASIDE)) as publication:
        source_jobs = {
            "files": lambda: _settle_file_source(deliveries, rules, publication),
            "rows": lambda: _settle_row_source(rows, rules),
            "trips": lambda: _settle_feed_source(trips, corrections, rules),
        }
        settled = zip(
            source_jobs, run_concurrently(spark, *source_jobs.values()), strict=True
        )
        tagged_dfs = [
            df.withColumn("source_kind", F.lit(kind))[columns] for kind, df in settled
        ]
        history = reduce(DataFrame.union, tagged_dfs)
        with_month = history.withColumn("month", month_label(F.col("trip_date")))
        publication.write(with_month, _HISTORY, partition_by="month")
    return read_pay_history(spark, output_folder)


def read_pay_history(
    spark: SparkSession, folder: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Read the history, optionally pruning partitions to ``months`` (``yyyy-MM`` or ``undated``)."""
    history = read_published(spark, folder, _HISTORY, f"{HISTORY_SCHEMA}, month string")
    if months is not None:
        history = history.filter(F.col("month").isin(list(months)))
    return history.drop("month")


def _settle_file_source(
    deliveries: DataFrame, rules: Rules, publication: Publication
) -> DataFrame:
    files = deduplicate_files(deliveries.select(*REPORT_KEY, "fuel_price", "content"))
    records, hot_keys = stage_with_hot_keys(
        parse_file_records(files, rules.header_aliases), ROW_KEY
    )
    exports = stage(mark_superseded(stage(validate_exports(deliveries, records))))
    is_current = F.col("reason").isNull()
    publication.write(exports.filter(~is_current), _SET_ASIDE)
    current_records = semi_join(records, exports.filter(is_current).select(*REPORT_KEY))
    return _add_date_and_destination(
        settle_records(current_records, rules, hot_keys).union()
    )


def _settle_row_source(rows: DataFrame, rules: Rules) -> DataFrame:
    records, hot_keys = stage_with_hot_keys(
        parse_row_records(rows, rules.header_aliases), ROW_KEY
    )
    return _add_date_and_destination(settle_records(records, rules, hot_keys).union())


def _settle_feed_source(
    trips: DataFrame, corrections: DataFrame, rules: Rules
) -> DataFrame:
    dated_trips = trips.withColumn("trip_date", F.col("departed_at").cast("date"))
    corrected_trips = apply_corrections(
        dated_trips, corrections, "trip_date", "destination"
    )
    hot_keys = count_hot_keys(
        trips.select(*REPORT_KEY).union(corrections.select(*REPORT_KEY)), *REPORT_KEY
    )
    return settle_by_report(
        split_by_known_hot_keys(corrected_trips, hot_keys), rules
    ).union()


def _add_date_and_destination(settled: DataFrame) -> DataFrame:
    def get_extra_cell(header: str) -> Column:
        return F.get(F.filter("extras", lambda extra: extra.header == header), 0).cell

    trip_date = parse_day_month_year(get_extra_cell(DATE_HEADER))
    destination = get_extra_cell(DESTINATION_HEADER)
    return settled.withColumns({"trip_date": trip_date, "destination": destination})
