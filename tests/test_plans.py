"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from dataclasses import replace

from pyspark.sql import functions as F

from haulpay.operators.joins import lookup_join, lookup_found
from haulpay.operators.records import parse_file_records
from haulpay.operators.settlement import settle_by_report
from haulpay.queries import data_checks, drivers, fleet, scenarios, settlement
from haulpay.session import estimate_size_bytes
from haulpay.sources.datasets import load_table, stage
from haulpay.sources.report_files import deduplicate_files
from tests.builders import settings
from tests.compare import assert_same_rows, connect_duckdb


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_report_id_shuffles(df) -> int:
    return len(
        re.findall(r"Exchange hashpartitioning\(.*report_id", get_executed_plan(df))
    )


def count_shuffles_with_column(df, column: str) -> int:
    query_execution = df._jdf.queryExecution()
    formatted_plan = df._sc._jvm.PythonSQLUtils.explainString(
        query_execution, "formatted"
    )
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", formatted_plan))


def test_deduplication_does_not_shuffle_unique_files(spark, awkward_dir):
    deliveries_df = load_table(spark, awkward_dir, "report_files").select(
        "report_id", "content"
    )
    split_bytes = (
        estimate_size_bytes(deliveries_df) // spark.sparkContext.defaultParallelism
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        deduplicated_df = deduplicate_files(deliveries_df)
    unique_files_plan, _ = re.split(r"\n   \+- ", get_executed_plan(deduplicated_df))
    assert (
        "LeftAnti" in unique_files_plan
        and "Exchange hashpartitioning" not in unique_files_plan
    )
    assert deduplicated_df.count() < deliveries_df.count()
    assert_same_rows(deduplicated_df, deliveries_df.distinct())


def test_driver_summary_prunes_unused_columns(spark, small_dir):
    plan = get_executed_plan(settlement.driver_summary(spark, small_dir))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    [trips_scan] = [columns for columns in scans if "row_idx" in columns]
    assert not re.search("extras|fuel_l|destination|loaded_at", trips_scan)


def test_range_and_similarity_joins_are_planned_as_equi_joins(spark, small_dir):
    for query in (scenarios.reprice_by_date, data_checks.entitlement_name_matches):
        assert not re.search(
            "Cartesian|NestedLoop", get_executed_plan(query(spark, small_dir))
        )


def test_leaderboard_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan = get_executed_plan(drivers.driver_leaderboard(spark, small_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_lookup_too_large_to_broadcast_uses_skew_join(spark):
    key = F.when(F.rand(1) < 0.7, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(50_000, numPartitions=8).select(
        key, F.rand(2).alias("payload")
    )
    lookup_df = (
        spark.range(100_000).groupBy(F.floor(F.col("id") / 2).alias("key")).count()
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        totals_df = (
            lookup_join(skewed_df, lookup_df, ["key"])
            .groupBy("key")
            .agg(F.sum("count"), F.sum("payload"))
        )
        assert sum(row[1] for row in totals_df.collect()) == 100_000
    assert "skew=true" in get_executed_plan(totals_df)


def test_lookup_never_broadcasts_left_side(spark):
    lookup_df = spark.range(1000).selectExpr("id * 2 AS id", "id AS half")
    matched_df = lookup_found(spark.range(6), lookup_df, ["id"]).filter("half > 0")
    assert sorted(matched_df.collect()) == [(2, 1), (4, 2)]
    assert "BuildLeft" not in get_executed_plan(matched_df)


def test_filter_on_parsed_column_does_not_repeat_parsing(spark, small_dir):
    plan = get_executed_plan(fleet.vehicle_economy_trend(spark, small_dir))
    assert plan.count("regexp_extract(replace(km_per_l") == 1
