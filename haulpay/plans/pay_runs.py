"""Post weekly pay runs to an append-only ledger.

When a new export becomes active for a depot and month, that week's run pays it and reverses the
payments for the export it replaces. A driver's entries for a month thus sum to their current pay.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulpay.functions.dates import week_start
from haulpay.operators.joins import latest, lookup_join, lookup_found, semi_join
from haulpay.operators.records import parse_file_records, settle_records
from haulpay.operators.totals import PAYEE_KEY, driver_summary
from haulpay.plans.concurrency import run_concurrently
from haulpay.plans.payroll import validate_exports
from haulpay.rules import Rules
from haulpay.schemas import EXPORT_ORDER, PERIOD_KEY, REPORT_KEY
from haulpay.sources.batches import BatchedDataset
from haulpay.sources.datasets import scratch_scope, stage
from haulpay.sources.report_files import deduplicate_files

_RUN_KEY = ("run_week", *PERIOD_KEY)
_RUN_FIELDS = "run_week date, depot string, pay_month string, report_id string"
_ENTRY_SCHEMA = f"{_RUN_FIELDS}, driver string, entry_kind string, amount double"
_ACTIVE_EXPORT_SCHEMA = f"{_RUN_FIELDS}, exported_at timestamp_ntz, replaces string"
_QUARANTINE_SCHEMA = "run_week date, report_id string, reason string"


class PayLedger:
    """Posted ledger entries, the history of active exports, and quarantined files.

    A batch ID is the date ordinal of the batch's last Monday. Entries are written last and commit
    the batch. Readers see only committed batches, so an interrupted run has no visible effect.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._entries = BatchedDataset(spark, f"{folder}/entries", _ENTRY_SCHEMA)
        self._winners = BatchedDataset(
            spark, f"{folder}/winners", _ACTIVE_EXPORT_SCHEMA
        )
        self._set_aside = BatchedDataset(
            spark, f"{folder}/set_aside", _QUARANTINE_SCHEMA
        )

    def entries(self) -> DataFrame:
        """Return every ``payment`` and ``reversal`` posted so far."""
        return self._entries.read(self._entries.batch_ids())

    def set_aside(self) -> DataFrame:
        """Return the quarantined files, with the rejection ``reason``."""
        return self._set_aside.read(self._entries.batch_ids())

    @scratch_scope()
    def post(self, deliveries: DataFrame, rules: Rules, through: date) -> None:
        """Post all pending runs as one batch, up to and including the week containing ``through``.

        A posted week cannot be reopened, so post it only after all its files have been received.
        """
        posted_batch_ids = self._entries.batch_ids()
        batch_id = through.toordinal() - through.weekday()
        if posted_batch_ids and batch_id <= posted_batch_ids[-1]:
            return
        received_at = F.col("received_at")
        deliveries = deliveries.filter(received_at < date.fromordinal(batch_id + 7))
        if posted_batch_ids:
            deliveries = deliveries.filter(
                received_at >= date.fromordinal(posted_batch_ids[-1] + 7)
            )

        files = deduplicate_files(
            deliveries.select(*REPORT_KEY, "fuel_price", "content")
        )
        records = stage(parse_file_records(files, rules.header_aliases))
        exports = stage(
            validate_exports(
                deliveries, records, week_start(received_at).alias("run_week")
            )
        )
        is_valid = F.col("reason").isNull()

        # Filter on the affected month range so ledger reads can skip files using their statistics.
        month_range = (
            exports.filter(is_valid).agg(F.min("pay_month"), F.max("pay_month")).first()
        )
        in_month_range = F.col("pay_month").between(*month_range)
        prior_exports = self._winners.read(posted_batch_ids).filter(in_month_range)
        active_exports, _ = run_concurrently(
            deliveries.sparkSession,
            lambda: self._winners.write(
                batch_id,
                _find_new_active_exports(exports.filter(is_valid), prior_exports),
            ),
            lambda: self._set_aside.write(batch_id, exports.filter(~is_valid)),
        )

        settled = settle_records(
            semi_join(records, active_exports.select(*REPORT_KEY)), rules
        )
        pay = driver_summary(settled.union()).select(
            *PAYEE_KEY, F.col("total_bonus").alias("amount")
        )
        pay = stage(pay)
        prior_payments = self.entries().filter(
            in_month_range & (F.col("entry_kind") == "payment")
        )
        superseded = active_exports.select(
            *_RUN_KEY, F.col("replaces").alias("report_id")
        ).dropna()
        reversals = lookup_found(
            pay.union(prior_payments.select(pay.columns)), superseded, REPORT_KEY
        )
        reversals = reversals.withColumns(
            {"amount": -F.col("amount"), "entry_kind": F.lit("reversal")}
        )
        payments = lookup_join(
            pay, active_exports.select(*_RUN_KEY, *REPORT_KEY), REPORT_KEY
        )
        payments = payments.withColumn("entry_kind", F.lit("payment"))
        self._entries.write(batch_id, payments.unionByName(reversals))


def list_run_weeks(deliveries: DataFrame) -> list[date]:
    """Return the Monday of each week in which files were received, in ascending order."""
    weeks = deliveries.select(week_start(F.col("received_at"))).distinct()
    return sorted(row[0] for row in weeks.collect())


def _find_new_active_exports(exports: DataFrame, prior_exports: DataFrame) -> DataFrame:
    """Return the exports that become active in their week, with the report each ``replaces``."""
    columns = (*_RUN_KEY, *EXPORT_ORDER)
    candidates = latest(
        exports.select(*columns, F.lit(True).alias("is_new")), _RUN_KEY, EXPORT_ORDER
    )
    history = semi_join(prior_exports, exports.select(*PERIOD_KEY)).select(
        *columns, F.lit(False)
    )
    # Each period has at most one row per week, so window partitions stay small.
    period_window = Window.partitionBy(*PERIOD_KEY).orderBy("run_week")
    version = F.struct(*EXPORT_ORDER)
    prior_version = F.max(version).over(
        period_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = candidates.union(history).withColumn("in_force", prior_version)
    becomes_active = F.col("is_new") & (
        F.col("in_force").isNull() | (version > F.col("in_force"))
    )
    return runs.filter(becomes_active).withColumn(
        "replaces", F.col("in_force.report_id")
    )
