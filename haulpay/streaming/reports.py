"""Streaming jobs that process incoming report files."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulpay.functions.dates import is_late_arrival
from haulpay.operators.sheets import data_lines
from haulpay.operators.totals import PAY_COLUMNS
from haulpay.plans.ledger import SettlementLedger
from haulpay.plans.settle import attach_fuel_prices
from haulpay.rules import Rules
from haulpay.sources.discovery import DEFAULT_CACHE_TTL, FolderWatcher
from haulpay.sources.report_files import build_file_listing
from haulpay.streaming.job import StreamJob, materialize_period_totals


def settle_report_stream(
    spark: SparkSession,
    input_folder: str,
    folder: str,
    rules: Rules,
    fuel_prices: DataFrame | None = None,
    files_per_batch: int | None = None,
    skip: str | None = None,
    trust: timedelta = DEFAULT_CACHE_TTL,
) -> StreamJob:
    """Settle incoming report files into a ``SettlementLedger`` in ``folder``.

    Spark's file source ignores some file names and tracks all the others in a single process, so
    a rate source is used instead, purely to trigger polling. On each trigger a ``FolderWatcher``
    finds candidate new files, using ``trust`` as the TTL for cached folder modification times, and
    only those files are checked against the ledger. An idle trigger reads neither a listing nor
    the ledger. Each file is paid once, however late it is redelivered. Files must be complete when
    moved into the input folder, or be uploaded under a name that matches ``skip``.

    The result is each driver's pay per report. Rules and prices are fixed while the job runs;
    recreate the job to pick up changes.
    """
    ledger = SettlementLedger(spark, folder)
    watcher = FolderWatcher(spark, input_folder, f"{folder}/folder_marks", trust)

    def store_batch(_batch_df: DataFrame, _batch_id: int) -> None:
        discovery = watcher.look()
        if discovery.files is not None:
            listing = attach_fuel_prices(
                build_file_listing(discovery.files, skip), fuel_prices
            )
            ledger.settle_listed(listing, input_folder, rules, files_per_batch)
        watcher.remember(discovery)

    def read_pay() -> DataFrame:
        return data_lines(ledger.results().summary).select(*PAY_COLUMNS)

    trigger_stream = spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
    return StreamJob(trigger_stream, folder, store_batch, read_pay)


def track_intake_health(deliveries: DataFrame, folder: str) -> StreamJob:
    """Track counts of deliveries and of distinct, unreadable, empty and late files per export day.

    The state holds only metadata and a delivery count for each file, never its content.
    """
    per_file = deliveries.groupBy(
        F.col("exported_at").cast("date").alias("export_day"),
        "report_id",
        F.octet_length("content").alias("byte_count"),
        F.is_valid_utf8(F.col("content").cast("string")).alias("is_readable"),
        is_late_arrival(F.col("exported_at"), F.col("received_at")).alias("is_late"),
    ).agg(F.count("*").alias("copies"))
    day_key = ("export_day",)
    return materialize_period_totals(
        per_file, folder, (*day_key, "report_id"), _aggregate_daily_intake, day_key
    )


def _aggregate_daily_intake(files: DataFrame) -> DataFrame:
    return files.groupBy("export_day").agg(
        F.sum("copies").alias("deliveries"),
        F.count("*").alias("file_count"),
        F.sum("byte_count").alias("total_bytes"),
        F.count_if(~F.col("is_readable")).alias("unreadable_files"),
        F.count_if(F.col("byte_count") == 0).alias("empty_files"),
        F.count_if("is_late").alias("late_files"),
    )
