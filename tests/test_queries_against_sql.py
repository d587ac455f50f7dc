"""Every built-in query expressible in SQL must return the same rows as its reference SQL."""

import sys
from unittest.mock import patch

import pytest

from haulpay.cli import discover_queries
from haulpay.operators import hot_keys, windows
from haulpay.queries.settlement import DETAIL_REPORT_SQL, DRIVER_SUMMARY_SQL
from tests.builders import settings
from tests.compare import assert_same_rows, connect_duckdb, fetch_sql_rows

QUERIES = discover_queries()
REFERENCE_SQL = {"export_detail_csv": DETAIL_REPORT_SQL} | {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


def check(spark, data_dir, query_name):
    expected = fetch_sql_rows(connect_duckdb(data_dir), REFERENCE_SQL[query_name])
    assert expected, "the data should give the query something to find"
    assert_same_rows(QUERIES[query_name](spark, data_dir), expected)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    check(spark, data_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "detail_report",
        "summary_report",
        "settle_staged_rows",
        "continuation_crossovers",
        "continuous_journeys",
        "validate_trips",
        "economy_outliers",
    ],
)
def test_hot_key_splitting_preserves_results(spark, awkward_dir, name):
    with (
        settings(spark, {hot_keys.HOT_KEY_ROWS_SETTING: "8"}),
        patch.object(windows, "_cut", wraps=windows._cut) as split_spy,
    ):
        check(spark, awkward_dir, name)
    assert split_spy.called, "some key should have been hot"
