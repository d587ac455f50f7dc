"""Tests for hot key detection during staging and for settling bucketed trips."""

from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from haulpay.operators import hot_keys, windows
from haulpay.operators.hot_keys import (
    HOT_KEY_ROWS_SETTING,
    count_hot_keys,
    stage_with_hot_keys,
)
from haulpay.operators.settlement import settle_by_report, settle_trips
from haulpay.plans.settle import settle_deliveries
from haulpay.queries import settlement
from haulpay.sources.bucketed_trips import read_bucketed_trips
from haulpay.sources.datasets import load_rules, load_table, stage
from tests.brute_force import ExpectedDeliveries
from tests.builders import settings
from tests.compare import assert_same_rows, connect_duckdb, fetch_sql_rows


def test_sketch_finds_same_hot_keys_as_exact_count_at_high_cardinality(spark):
    key = F.expr("decode(id % 9 DIV 2, 0, 'a', 1, 'b', 2, NULL, hex(id))")
    df = spark.range(180_000, numPartitions=5).withColumn("key", key)
    with settings(spark, {HOT_KEY_ROWS_SETTING: "1000"}):
        staged_df, estimated_hot_keys = stage_with_hot_keys(df, ["key", "id"])
        exact_counts = count_hot_keys(staged_df, "key").counts
    assert exact_counts == dict.fromkeys(["a", "b", None], 40_000)
    assert estimated_hot_keys.counts == pytest.approx(exact_counts, rel=0.1)
    assert stage_with_hot_keys(df.limit(0), ["key", "id"])[1].counts == {}


def test_settle_deliveries_splits_hot_reports_without_counting_keys(
    spark, awkward_dir, tmp_path
):
    deliveries_df = load_table(spark, awkward_dir, "report_files")
    with (
        settings(spark, {HOT_KEY_ROWS_SETTING: "8"}),
        patch.object(hot_keys, "task_count", return_value=64),
        patch.object(
            hot_keys, "Observation", side_effect=AssertionError("keys were counted")
        ),
        patch.object(windows, "_cut", wraps=windows._cut) as split_spy,
    ):
        result = settle_deliveries(
            deliveries_df, str(tmp_path), load_rules(spark, awkward_dir)
        )
    assert split_spy.call_count == 3
    expected = ExpectedDeliveries(awkward_dir)
    assert_same_rows(result.detail, expected.detail())
    assert_same_rows(result.summary, expected.summary())


def test_hot_reports_are_stored_outside_buckets(spark, awkward_dir, tmp_path):
    with settings(spark, {HOT_KEY_ROWS_SETTING: "8"}):
        detail_df = settlement.settle_bucketed_trips(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        detail_df,
        fetch_sql_rows(connect_duckdb(awkward_dir), settlement.DETAIL_REPORT_SQL),
    )
    stored_trips = read_bucketed_trips(spark, str(tmp_path))
    assert (
        stored_trips.hot.count() > 8
        and stored_trips.ordinary.join(stored_trips.hot, "report_id").isEmpty()
    )


def test_single_file_hot_report_is_cleaned_in_parallel(spark, rules):
    value_exprs = [
        "'Driver A' AS driver",
        "string(id) AS job_no",
        "'91' AS vehicle_no",
        "'440' AS km",
    ]
    key_exprs = ["'r' AS report_id", "0L AS table_idx", "id AS row_idx"]
    trips_df = stage(
        spark.range(20_000, numPartitions=1).selectExpr(*key_exprs, *value_exprs)
    )
    with (
        settings(spark, {HOT_KEY_ROWS_SETTING: "1000"}),
        patch.object(windows, "stage", wraps=stage) as stage_spy,
    ):
        settled_df = settle_trips(trips_df, rules)
    partition_ids_df = (
        stage_spy.call_args.args[0].select(F.spark_partition_id()).distinct()
    )
    assert partition_ids_df.count() >= min(2, spark.sparkContext.defaultParallelism)
    assert settled_df.groupBy("total_km").count().collect() == [
        (440.0 * 20_000, 20_000)
    ]
