"""Batch jobs that settle or import reports and publish the results to an output folder.

Each result is a dataset with a fixed name in that folder. A rerun replaces all of a job's results
atomically, so an interrupted run replaces none. Invalid files and tables are reported without
failing the job.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulpay.analytics.back_pay import alias_effects
from haulpay.operators.hot_keys import HotKeys, stage_with_hot_keys
from haulpay.operators.joins import lookup_join
from haulpay.operators.records import (
    FILE_AUDIT_SCHEMA,
    TABLE_AUDIT_SCHEMA,
    audit_files,
    audit_tables,
    parse_file_records,
    extract_trips,
    rejections,
    parse_row_records,
    settle_records,
)
from haulpay.operators.report_tables import Aliases, resolve_aliases
from haulpay.operators.settlement import Trips, settle_trips
from haulpay.operators.sheets import (
    DETAIL_SCHEMA,
    SUMMARY_SCHEMA,
    data_lines,
    detail_lines,
    label_bands,
    summary_lines,
    summary_of_detail,
)
from haulpay.operators.totals import PAYEE_KEY, SUMMARY_AMOUNT_COLUMNS, driver_summary
from haulpay.plans.concurrency import run_concurrently
from haulpay.report_format import HEADER_ALIASES
from haulpay.rules import Rules
from haulpay.schemas import ROW_KEY, REPORT_KEY
from haulpay.sources.csv_sheets import DETAIL_CSV, SUMMARY_CSV
from haulpay.sources.datasets import scratch_scope, stage
from haulpay.sources.publication import Publication, publish_dataset, read_published
from haulpay.sources.report_files import (
    deduplicate_files,
    list_report_folder,
    read_listed_files,
    read_report_folder,
)
from haulpay.sources.report_sheets import SHEET_INDEX, write_report_sheets

_SETTLEMENT_SCHEMAS = {
    "detail": DETAIL_SCHEMA,
    "summary": SUMMARY_SCHEMA,
    "file_audit": FILE_AUDIT_SCHEMA,
    "table_audit": TABLE_AUDIT_SCHEMA,
}
_FILE_OUTPUT_NAMES = (
    *_SETTLEMENT_SCHEMAS,
    DETAIL_CSV.name,
    SUMMARY_CSV.name,
    SHEET_INDEX,
)
_ROW_OUTPUT_NAMES = ("detail", "table_audit", "driver_summary", "alias_effects")


@dataclass(frozen=True)
class Settlement:
    """The output datasets written by settling report files."""

    detail: DataFrame
    summary: DataFrame
    file_audit: DataFrame
    table_audit: DataFrame

    def overview(self) -> DataFrame:
        """Return status, row counts and totals per report to reconcile the four datasets.

        Includes every report that appears in at least one of them.
        """

        def aggregate_by_report(df: DataFrame, **aggregates: Column) -> DataFrame:
            return df.groupBy(*REPORT_KEY).agg(
                *(aggregates[name].alias(name) for name in aggregates)
            )

        count = F.count("*")
        fuel_bonus = F.max(
            F.when(F.col("row_kind") == "grand_total", F.col("fuel_bonus"))
        )
        report_stats = (
            self.file_audit.select(*REPORT_KEY, "status"),
            aggregate_by_report(self.table_audit, audited_tables=count),
            aggregate_by_report(
                self.detail, detail_lines=count, detail_fuel_bonus=fuel_bonus
            ),
            aggregate_by_report(
                self.summary, summary_lines=count, summary_fuel_bonus=fuel_bonus
            ),
        )
        joined = reduce(
            lambda left, right: left.join(right, list(REPORT_KEY), "full"), report_stats
        )
        count_columns = ["audited_tables", "detail_lines", "summary_lines"]
        amount_columns = ["detail_fuel_bonus", "summary_fuel_bonus"]
        return joined.fillna(0, count_columns).select(
            *REPORT_KEY, "status", *count_columns, *amount_columns
        )


# Writes a settlement in an additional output format, as part of the same publication.
Exporter = Callable[[Settlement, Publication], None]


def export_csv(settlement: Settlement, publication: Publication) -> None:
    """Write both sheets with Thai labels as the ``detail_csv`` and ``summary_csv`` datasets."""
    DETAIL_CSV.write(label_bands(settlement.detail), publication.drafts)
    SUMMARY_CSV.write(settlement.summary, publication.drafts)


def export_sheets(settlement: Settlement, publication: Publication) -> None:
    """Write a detail file and a summary file for each report to ``sheets``."""
    write_report_sheets(label_bands(settlement.detail), settlement.summary, publication)


def attach_fuel_prices(files: DataFrame, fuel_prices: DataFrame | None) -> DataFrame:
    """Join each file to its ``fuel_price`` on ``report_id``, if prices are provided."""
    if fuel_prices is None:
        return files
    return lookup_join(
        files,
        deduplicate_files(fuel_prices.select(*REPORT_KEY, "fuel_price")),
        REPORT_KEY,
    )


@scratch_scope()
def settle_report_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    rules: Rules,
    fuel_prices: DataFrame | None = None,
    skip: str | None = None,
    exports: Sequence[Exporter] = (),
    progress: Callable[[str], None] | None = None,
    archive: str | None = None,
) -> Settlement:
    """Settle a folder of HTML reports into ``detail``, ``summary`` and the two audit datasets.

    ``fuel_prices`` provides a ``fuel_price`` per ``report_id``. Files without a valid price fall
    back to the policy price. Files whose names match ``skip`` are audited as ``skipped``. The
    ``exports`` are published with the other datasets, and exports from earlier runs are always
    unpublished. ``progress`` is called after each dataset is written. If an ``archive`` folder is
    given, no files from earlier or interrupted runs remain in the output folder.
    """
    listing = attach_fuel_prices(
        list_report_folder(spark, input_folder, skip), fuel_prices
    )
    with Publication(
        spark, output_folder, _FILE_OUTPUT_NAMES, progress, archive
    ) as publication:
        settlement = _write_settlement(
            read_listed_files(listing, input_folder), rules, publication
        )
        for exporter in exports:
            exporter(settlement, publication)
    return read_published_settlement(spark, output_folder)


@scratch_scope()
def settle_deliveries(
    deliveries: DataFrame, output_folder: str, rules: Rules
) -> Settlement:
    """Deduplicate a table of delivered files and settle them like ``settle_report_folder``."""
    files = deduplicate_files(deliveries.select(*REPORT_KEY, "fuel_price", "content"))
    with Publication(
        deliveries.sparkSession, output_folder, _FILE_OUTPUT_NAMES
    ) as publication:
        _write_settlement(files, rules, publication)
    return read_published_settlement(deliveries.sparkSession, output_folder)


def read_published_settlement(spark: SparkSession, output_folder: str) -> Settlement:
    """Read the four datasets of the last committed run, ignoring any later uncommitted runs."""
    datasets = _SETTLEMENT_SCHEMAS.items()
    return Settlement(
        *(read_published(spark, output_folder, *dataset) for dataset in datasets)
    )


def _stage_file_records(files: DataFrame, rules: Rules) -> tuple[DataFrame, HotKeys]:
    return stage_with_hot_keys(parse_file_records(files, rules.header_aliases), ROW_KEY)


def _write_settlement(
    files: DataFrame, rules: Rules, publication: Publication
) -> Settlement:
    records, hot_keys = _stage_file_records(files, rules)

    def write_sheets() -> tuple[DataFrame, DataFrame]:
        detail = publication.write(
            detail_lines(settle_records(records, rules, hot_keys)), "detail"
        )
        return detail, publication.write(summary_of_detail(detail, hot_keys), "summary")

    def write_audits() -> tuple[DataFrame, DataFrame]:
        return (
            publication.write(audit_files(records), "file_audit"),
            publication.write(audit_tables(records, rules.policy), "table_audit"),
        )

    sheets, audits = run_concurrently(files.sparkSession, write_sheets, write_audits)
    return Settlement(*sheets, *audits)


@scratch_scope()
def summarise_report_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    rules: Rules,
    fuel_prices: DataFrame | None = None,
) -> DataFrame:
    """Publish only the ``summary`` of a folder of reports, which is all that payroll needs."""
    listing = attach_fuel_prices(list_report_folder(spark, input_folder), fuel_prices)
    with Publication(spark, output_folder, _FILE_OUTPUT_NAMES) as publication:
        records, hot_keys = _stage_file_records(
            read_listed_files(listing, input_folder), rules
        )
        publication.write(
            summary_lines(settle_records(records, rules, hot_keys)), "summary"
        )
    return publication.published("summary")


@scratch_scope()
def import_report_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    aliases: Aliases = HEADER_ALIASES,
) -> DataFrame:
    """Publish the raw ``trips`` from a folder of reports, listing rejected input in ``quarantine``."""
    records = stage(
        parse_file_records(read_report_folder(spark, input_folder), aliases)
    )
    with Publication(spark, output_folder, ("trips", "quarantine")) as publication:
        publication.write(
            rejections(audit_files(records), audit_tables(records)), "quarantine"
        )
        publication.write(extract_trips(records), "trips")
    return publication.published("trips")


@scratch_scope()
def settle_stored_rows(rows: DataFrame, output_folder: str, rules: Rules) -> DataFrame:
    """Settle reports from their stored table rows, without reparsing the HTML.

    Publishes ``detail``, ``table_audit`` and ``driver_summary``, and returns ``driver_summary``.
    """
    with Publication(
        rows.sparkSession, output_folder, _ROW_OUTPUT_NAMES
    ) as publication:
        _write_row_settlement(rows, rules, publication)
    return publication.published("driver_summary")


@scratch_scope()
def settle_under_aliases(
    rows: DataFrame, alias_list: DataFrame, output_folder: str, rules: Rules
) -> DataFrame:
    """Settle stored rows like ``settle_stored_rows``, using a reviewed list of header aliases.

    Also publishes and returns ``alias_effects``: each driver's pay with and without the list.
    """
    aliases = resolve_aliases(alias_list, rules.header_aliases)
    with Publication(
        rows.sparkSession, output_folder, _ROW_OUTPUT_NAMES
    ) as publication:
        summary = _write_row_settlement(
            rows, replace(rules, header_aliases=aliases), publication
        )
        publication.write(alias_effects(rows, summary, aliases, rules), "alias_effects")
    return publication.published("alias_effects")


def _write_row_settlement(
    rows: DataFrame, rules: Rules, publication: Publication
) -> DataFrame:
    records, hot_keys = stage_with_hot_keys(
        parse_row_records(rows, rules.header_aliases), ROW_KEY
    )
    publication.write(audit_tables(records, rules.policy), "table_audit")
    detail = publication.write(
        detail_lines(settle_records(records, rules, hot_keys)), "detail"
    )
    summary = driver_summary(data_lines(detail)).select(
        *PAYEE_KEY, "trip_count", *SUMMARY_AMOUNT_COLUMNS
    )
    return publication.write(summary, "driver_summary")


@scratch_scope()
def settle_trip_table(
    trips: Trips, output_folder: str, rules: Rules, fuel_price: float | None = None
) -> DataFrame:
    """Publish ``settled_trips`` from a raw trips table, defaulting to the policy's fuel price."""
    settled = settle_trips(trips, rules.at_price(fuel_price))
    return publish_dataset(settled, output_folder, "settled_trips")


def combine_trip_sources(
    sources: Mapping[str, DataFrame], output_folder: str
) -> DataFrame:
    """Publish the union of all sources as ``combined_trips``, tagging rows with ``source_kind``.

    Columns are matched by name, and columns missing from a source are filled with nulls.
    """
    tagged = [
        sources[kind].select(F.lit(kind).alias("source_kind"), "*") for kind in sources
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )
    return publish_dataset(combined, output_folder, "combined_trips")
