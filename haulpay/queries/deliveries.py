"""Queries over ``report_files``, the archive of delivered HTML reports."""

from pyspark.sql import DataFrame, SparkSession

from haulpay.analytics import report_checks
from haulpay.operators import documents, records
from haulpay.operators.report_tables import bind_records
from haulpay.plans import pay_history
from haulpay.plans.pay_runs import PayLedger, list_run_weeks
from haulpay.plans.payroll import Payroll
from haulpay.plans.settle import combine_trip_sources
from haulpay.sources.batches import build_arrival_filters
from haulpay.sources.datasets import load_rules, load_table, create_scratch_folder
from haulpay.sources.publication import publish_dataset
from haulpay.sources.report_files import decode_reports, deduplicate_files


def _load_distinct_files(spark: SparkSession, data_dir: str) -> DataFrame:
    deliveries = load_table(spark, data_dir, "report_files")
    return deduplicate_files(deliveries.select("report_id", "content"))


def extract_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all table rows from the readable reports, with their positions and cell text."""
    return documents.extract_table_rows(
        decode_reports(_load_distinct_files(spark, data_dir))
    )


def audit_report_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an audit of whether each table was accepted and how its rows were handled."""
    audit = records.audit_tables(
        records.parse_file_records(_load_distinct_files(spark, data_dir))
    )
    return publish_dataset(audit, output or create_scratch_folder(spark), "table_audit")


def audit_report_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an audit of whether each delivered file can be settled and what it contains."""
    audit = records.audit_files(
        records.parse_file_records(_load_distinct_files(spark, data_dir))
    )
    return publish_dataset(audit, output or create_scratch_folder(spark), "file_audit")


def reexport_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs added, removed or changed by each re-export of a depot's month."""
    return report_checks.detect_reexport_changes(
        load_table(spark, data_dir, "report_files")
    )


def upsert_reexported_reports(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the deliveries, in arrival order, into one payroll per depot and month."""
    payroll = Payroll(spark, output or create_scratch_folder(spark))
    deliveries = load_table(spark, data_dir, "report_files")
    rules = load_rules(spark, data_dir)
    for batch_filter in build_arrival_filters(deliveries, "received_at", batches):
        payroll.merge(deliveries.filter(batch_filter), rules)
    return payroll.lines.read()


def post_pay_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Post each weekly pay run, reversing entries superseded by re-exports, and return the ledger."""
    ledger = PayLedger(spark, output or create_scratch_folder(spark))
    deliveries = load_table(spark, data_dir, "report_files")
    rules = load_rules(spark, data_dir)
    if weeks := list_run_weeks(deliveries):
        for batch in range(1, batches + 1):
            ledger.post(
                deliveries, rules, through=weeks[(batch * len(weeks) - 1) // batches]
            )
    return ledger.entries()


def union_trip_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the union of the trips from the report files, the stored rows and the trips feed."""
    sources = {
        "files": records.extract_trips(
            records.parse_file_records(_load_distinct_files(spark, data_dir))
        ),
        "rows": bind_records(load_table(spark, data_dir, "report_rows")),
        "trips": load_table(spark, data_dir, "trips").drop("loaded_at"),
    }
    return combine_trip_sources(sources, output or create_scratch_folder(spark))


def build_pay_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the current trips from all three sources, settled, dated and partitioned by month."""
    table_names = ("report_files", "report_rows", "trips", "trip_corrections")
    sources = (load_table(spark, data_dir, name) for name in table_names)
    folder = output or create_scratch_folder(spark)
    rules = load_rules(spark, data_dir)
    return pay_history.build_pay_history(*sources, folder, rules)
