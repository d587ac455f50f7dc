"""Maintain the current payroll per depot and month as depots re-export their reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulpay.operators.joins import latest, lookup_join, semi_join, filter_newer_records
from haulpay.operators.records import audit_files, parse_file_records, settle_records
from haulpay.operators.totals import PAY_COLUMNS, driver_summary
from haulpay.rules import Rules
from haulpay.schemas import EXPORT_ORDER, PERIOD_KEY, REPORT_KEY
from haulpay.sources.batches import KeyedTable
from haulpay.sources.datasets import scratch_scope, stage
from haulpay.sources.report_files import deduplicate_files

_EXPORT_SCHEMA = (
    "depot string, pay_month string, exported_at timestamp_ntz, report_id string"
)
_LINE_SCHEMA = (
    "depot string, pay_month string, driver string, report_id string, fuel_bonus double, "
    "km_bonus double, total_bonus double"
)
_QUARANTINE_SCHEMA = "report_id string, reason string"


class Payroll:
    """Driver pay per depot and month, based on the latest valid export.

    Attributes:
        lines: The pay lines, one per period and driver.
        exports: The current export for each period. Stored separately from the lines because an
            export with no pay lines must still supersede older exports.
        quarantine: The rejected files, with the rejection reason.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.lines = KeyedTable(
            spark, f"{folder}/lines", _LINE_SCHEMA, (*PERIOD_KEY, "driver")
        )
        self.exports = KeyedTable(
            spark, f"{folder}/exports", _EXPORT_SCHEMA, PERIOD_KEY
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA, REPORT_KEY
        )

    @scratch_scope()
    def merge(self, deliveries: DataFrame, rules: Rules) -> None:
        """Replace each period's pay lines if its latest valid export is newer than the stored one.

        Only those exports are settled. The exports table is written last to make the merge
        idempotent: rerunning an interrupted batch completes it, and rerunning a completed batch
        is a no-op.
        """
        files = deduplicate_files(
            deliveries.select(*REPORT_KEY, "fuel_price", "content")
        )
        records = stage(parse_file_records(files, rules.header_aliases))
        exports = stage(validate_exports(deliveries, records))
        is_valid = F.col("reason").isNull()
        self.quarantine.merge(
            self.quarantine.next_batch_id(), exports.filter(~is_valid)
        )

        candidates = latest(
            exports.filter(is_valid).drop("reason"), PERIOD_KEY, EXPORT_ORDER
        )
        current_exports = self.exports.read(within=exports.select(*PERIOD_KEY))
        newer_exports = stage(
            filter_newer_records(candidates, current_exports, PERIOD_KEY, EXPORT_ORDER)
        )
        if newer_exports.isEmpty():
            return
        settled = settle_records(
            semi_join(records, newer_exports.select(*REPORT_KEY)), rules
        )
        lines = lookup_join(
            driver_summary(settled.union()).select(*PAY_COLUMNS),
            newer_exports,
            REPORT_KEY,
        )
        self.lines.replace(
            self.lines.next_batch_id(), newer_exports.select(*PERIOD_KEY), lines
        )
        self.exports.merge(self.exports.next_batch_id(), newer_exports)


def validate_exports(
    deliveries: DataFrame, records: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Return each file's period, export time, ``extra_columns`` and rejection ``reason``, if any."""
    exports = deduplicate_files(
        deliveries.select(*PERIOD_KEY, *EXPORT_ORDER, *extra_columns)
    )
    reason = (
        F.when(F.col("depot").isNull(), "no_depot")
        .when(F.col("pay_month").isNull(), "no_pay_month")
        .otherwise(F.nullif("status", F.lit("settled")))
    )
    audited = exports.join(audit_files(records), list(REPORT_KEY))
    return audited.select(*exports.columns, reason.alias("reason"))


def mark_superseded(exports: DataFrame) -> DataFrame:
    """Set ``reason`` to ``superseded`` on all but the latest valid export of each period.

    Expects the output of ``validate_exports``.
    """
    is_valid = F.col("reason").isNull()
    version = F.struct(*EXPORT_ORDER)
    latest_versions = (
        exports.filter(is_valid)
        .groupBy(*PERIOD_KEY)
        .agg(F.max(version).alias("_newest"))
    )
    reason = F.coalesce("reason", F.when(version < F.col("_newest"), "superseded"))
    return (
        lookup_join(exports, latest_versions, PERIOD_KEY)
        .withColumn("reason", reason)
        .drop("_newest")
    )
