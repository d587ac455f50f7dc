"""Task count, not task size, grows with trip volume, and query results stay the same."""

from uuid import uuid4

from pyspark.sql import functions as F

from haulpay.operators.hot_keys import HOT_KEY_ROWS_SETTING
from haulpay.operators.windows import RunningSums, with_windows
from haulpay.queries import drivers, pay_audits, settlement
from haulpay.session import ROWS_PER_TASK_SETTING, task_count
from haulpay.sources.datasets import load_table
from tests.builders import settings
from tests.compare import assert_same_rows, connect_duckdb, fetch_sql_rows


def assert_repartitioned_and_matches_sql(spark, data_dir, query, reference_sql=None):
    """Check task count and results under a row limit that forces more partitions than the session default."""
    sc = spark.sparkContext
    min_tasks = 4 * task_count(spark)
    job_group = uuid4().hex
    rows_per_task = max(
        1, load_table(spark, data_dir, "trips").count() // (2 * min_tasks)
    )
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with settings(spark, {ROWS_PER_TASK_SETTING: str(rows_per_task)}):
            actual_df = spark.createDataFrame(query(spark, data_dir).toArrow())
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= min_tasks
    expected = (
        fetch_sql_rows(connect_duckdb(data_dir), reference_sql)
        if reference_sql
        else query(spark, data_dir)
    )
    assert_same_rows(actual_df, expected)


def test_splits_hot_keys_even_when_they_outnumber_tasks(spark):
    num_keys = 2 * task_count(spark)
    df = spark.range(num_keys * 2_000).withColumn("key", F.col("id") % num_keys)
    with settings(spark, {HOT_KEY_ROWS_SETTING: "500", ROWS_PER_TASK_SETTING: "500"}):
        ranked_df = with_windows(
            df, ("key", "id"), RunningSums(["key"], {"rank": F.lit(1)})
        )
        mismatch_count = F.count_if(
            F.col("rank") != F.floor(F.col("id") / num_keys) + 1
        )
        partition_stats = (
            ranked_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), mismatch_count)
            .collect()
        )
    assert sum(row_count for _, row_count, _ in partition_stats) == num_keys * 2_000
    assert all(
        row_count < 1_000 and not mismatches
        for _, row_count, mismatches in partition_stats
    )


def test_suspicious_claims(spark, awkward_dir):
    assert_repartitioned_and_matches_sql(spark, awkward_dir, drivers.suspicious_claims)


def test_reconcile_detail_summary(spark, awkward_dir):
    reference_sql = pay_audits.RECONCILE_DETAIL_SUMMARY_SQL
    assert_repartitioned_and_matches_sql(
        spark, awkward_dir, pay_audits.reconcile_detail_summary, reference_sql
    )


def test_report_totals(spark, awkward_dir):
    reference_sql = settlement.REPORT_TOTALS_SQL
    assert_repartitioned_and_matches_sql(
        spark, awkward_dir, settlement.report_totals, reference_sql
    )


def test_driver_table_totals(spark, awkward_dir):
    reference_sql = settlement.DRIVER_TABLE_TOTALS_SQL
    assert_repartitioned_and_matches_sql(
        spark, awkward_dir, settlement.driver_table_totals, reference_sql
    )


def test_driver_summary(spark, awkward_dir):
    reference_sql = settlement.DRIVER_SUMMARY_SQL
    assert_repartitioned_and_matches_sql(
        spark, awkward_dir, settlement.driver_summary, reference_sql
    )


def test_summary_report(spark, awkward_dir):
    reference_sql = settlement.SUMMARY_REPORT_SQL
    assert_repartitioned_and_matches_sql(
        spark, awkward_dir, settlement.summary_report, reference_sql
    )


def test_jobs_paid_twice(spark, awkward_dir):
    reference_sql = pay_audits.JOBS_PAID_TWICE_SQL
    assert_repartitioned_and_matches_sql(
        spark, awkward_dir, pay_audits.jobs_paid_twice, reference_sql
    )
