"""Settle report files in batches, paying each file exactly once across failures and restarts."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulpay.operators.hot_keys import stage_with_hot_keys
from haulpay.operators.records import (
    FILE_AUDIT_SCHEMA,
    QUARANTINE_SCHEMA,
    TABLE_AUDIT_SCHEMA,
    audit_files,
    audit_tables,
    parse_file_records,
    rejections,
    settle_records,
)
from haulpay.operators.sheets import (
    DETAIL_SCHEMA,
    SUMMARY_SCHEMA,
    detail_lines,
    summary_of_detail,
)
from haulpay.plans.concurrency import run_concurrently
from haulpay.plans.settle import Settlement
from haulpay.rules import Rules
from haulpay.schemas import ROW_KEY, REPORT_KEY
from haulpay.session import task_count
from haulpay.sources.batches import BatchedDataset, KeyedTable, build_arrival_filters
from haulpay.sources.datasets import scratch_scope, stage
from haulpay.sources.report_files import (
    deduplicate_files,
    filter_by_report_ids,
    read_listed_files,
)

# About 100 MB of HTML per task, at a typical 20 KB per report.
_FILES_PER_TASK = 5_000


def default_batch_size(spark: SparkSession) -> int:
    """Return the number of files per batch needed to keep all of the session's tasks busy."""
    return _FILES_PER_TASK * task_count(spark)


class SettlementLedger:
    """Persisted sheets and audits for all files settled so far.

    The file audit is written last and acts as the commit log of processed files, including rejected
    ones. Readers see only committed batches, so partial output from an interrupted batch is
    invisible. The next batch reuses the same batch ID and supersedes that output.

    Every ``index_every`` batches, the processed report IDs are merged into an index, so detecting
    new files does not require scanning every previous batch.
    """

    def __init__(self, spark: SparkSession, folder: str, index_every: int = 16) -> None:
        self._index = KeyedTable(
            spark, f"{folder}/finished", "report_id string", REPORT_KEY
        )
        self._index_every = index_every
        self.detail = BatchedDataset(spark, f"{folder}/detail", DETAIL_SCHEMA)
        self.summary = BatchedDataset(spark, f"{folder}/summary", SUMMARY_SCHEMA)
        self.table_audit = BatchedDataset(
            spark, f"{folder}/table_audit", TABLE_AUDIT_SCHEMA
        )
        self.quarantine = BatchedDataset(
            spark, f"{folder}/quarantine", QUARANTINE_SCHEMA
        )
        self.file_audit = BatchedDataset(
            spark, f"{folder}/file_audit", FILE_AUDIT_SCHEMA
        )

    @scratch_scope()
    def settle_backlog(
        self, deliveries: DataFrame, rules: Rules, files_per_batch: int | None = None
    ) -> None:
        """Settle the unprocessed files in a deliveries table, batched by ``received_at``."""
        backlog = stage(
            self._unfinished(
                deduplicate_files(deliveries.select(*REPORT_KEY, "received_at"))
            )
        )
        batch_size = files_per_batch or default_batch_size(deliveries.sparkSession)
        if batch_count := ceil(backlog.count() / batch_size):
            for arrival_filter in build_arrival_filters(
                backlog, "received_at", batch_count
            ):
                files = deliveries.filter(arrival_filter).select(
                    *REPORT_KEY, "fuel_price", "content"
                )
                self.settle(files, rules)

    @scratch_scope()
    def settle_listed(
        self,
        listing: DataFrame,
        folder: str,
        rules: Rules,
        files_per_batch: int | None = None,
    ) -> None:
        """Settle the unprocessed files in a folder listing in batches. No other files are read."""
        backlog = stage(self._unfinished(listing))
        batch_size = files_per_batch or default_batch_size(listing.sparkSession)
        for batch_idx in range(batch_count := ceil(backlog.count() / batch_size)):
            batch_listing = backlog.filter(
                F.pmod(F.xxhash64(*REPORT_KEY), F.lit(batch_count)) == batch_idx
            )
            self._settle_batch(read_listed_files(batch_listing, folder), rules)

    @scratch_scope()
    def settle(self, deliveries: DataFrame, rules: Rules) -> None:
        """Settle the delivered files as a single batch, skipping any already processed."""
        if self.file_audit.batch_ids():
            deliveries = filter_by_report_ids(
                deliveries, self._unfinished(deliveries.select(*REPORT_KEY))
            )
        self._settle_batch(deduplicate_files(deliveries), rules)

    @scratch_scope()
    def _settle_batch(self, files: DataFrame, rules: Rules) -> None:
        records, hot_keys = stage_with_hot_keys(
            parse_file_records(files, rules.header_aliases), ROW_KEY
        )
        if records.isEmpty():
            return
        batch_id = max(self.file_audit.batch_ids(), default=-1) + 1

        def write_sheets() -> None:
            detail = self.detail.write(
                batch_id, detail_lines(settle_records(records, rules, hot_keys))
            )
            self.summary.write(batch_id, summary_of_detail(detail, hot_keys))

        def write_table_audit_and_quarantine() -> DataFrame:
            table_audit = self.table_audit.write(
                batch_id, audit_tables(records, rules.policy)
            )
            file_audit = stage(audit_files(records))
            self.quarantine.write(batch_id, rejections(file_audit, table_audit))
            return file_audit

        _, file_audit = run_concurrently(
            files.sparkSession, write_sheets, write_table_audit_and_quarantine
        )
        self.file_audit.write(batch_id, file_audit)
        if len(unindexed_batch_ids := self._unindexed_batches()) >= self._index_every:
            self._index.merge(batch_id, self.file_audit.read(unindexed_batch_ids))

    def results(self) -> Settlement:
        """Return the sheets and audits for all committed batches."""
        committed_batch_ids = self.file_audit.batch_ids()
        return Settlement(
            detail=self.detail.read(committed_batch_ids),
            summary=self.summary.read(committed_batch_ids),
            file_audit=self.file_audit.read(committed_batch_ids),
            table_audit=self.table_audit.read(committed_batch_ids),
        )

    def rejections(self) -> DataFrame:
        """Return the quarantined files and tables, with the rejection reason."""
        return self.quarantine.read(self.file_audit.batch_ids())

    def progress(self) -> DataFrame:
        """Return the status, stored line counts and grand total for each processed file."""
        settlement = self.results()
        grand_total = F.when(F.col("row_kind") == "grand_total", F.col("total_bonus"))
        detail_counts = settlement.detail.groupBy(*REPORT_KEY).agg(
            F.count("*").alias("detail_lines")
        )
        summary_stats = settlement.summary.groupBy(*REPORT_KEY).agg(
            F.count("*").alias("summary_lines"), F.max(grand_total).alias("total_bonus")
        )
        return (
            settlement.file_audit.select(*REPORT_KEY, "status")
            .join(detail_counts, list(REPORT_KEY), "left")
            .join(summary_stats, list(REPORT_KEY), "left")
            .fillna(0, ["detail_lines", "summary_lines"])
        )

    def _unfinished(self, files: DataFrame) -> DataFrame:
        unindexed_keys = self.file_audit.read(self._unindexed_batches()).select(
            *REPORT_KEY
        )
        processed_keys = self._index.read(within=files.select(*REPORT_KEY)).union(
            unindexed_keys
        )
        return files.join(processed_keys, list(REPORT_KEY), "left_anti")

    def _unindexed_batches(self) -> list[int]:
        first_unindexed_id = self._index.next_batch_id()
        return [
            batch_id
            for batch_id in self.file_audit.batch_ids()
            if batch_id >= first_unindexed_id
        ]
