"""Tests comparing the HTML file queries with a reference that parses the full DOM and runs SQL."""

from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from haulpay.plans.settle import settle_deliveries
from haulpay.queries import deliveries
from haulpay.queries.settlement import CLEANED_SQL
from haulpay.queries.stored_rows import BIND_RECORDS_SQL
from haulpay.sources.datasets import load_rules, load_table
from tests.brute_force import ExpectedDeliveries
from tests.compare import assert_same_rows, connect_duckdb, fetch_sql_rows


@pytest.fixture
def expected(data_dir):
    return ExpectedDeliveries(data_dir)


def test_table_rows_match_reference(spark, data_dir, expected):
    assert_same_rows(deliveries.extract_table_rows(spark, data_dir), expected.rows)


def test_audits_match_reference(spark, data_dir, expected):
    assert_same_rows(
        deliveries.audit_report_tables(spark, data_dir), expected.table_audit()
    )
    assert_same_rows(
        deliveries.audit_report_files(spark, data_dir), expected.file_audit()
    )


def test_settlement_detail_and_summary_match_reference(
    spark, data_dir, expected, tmp_path
):
    files_df = load_table(spark, data_dir, "report_files")
    settlement = settle_deliveries(files_df, str(tmp_path), load_rules(spark, data_dir))
    assert_same_rows(settlement.detail, expected.detail())
    assert_same_rows(settlement.summary, expected.summary())


def test_union_preserves_all_source_rows(spark, data_dir, expected):
    connection = connect_duckdb(data_dir)
    null_fields = {"destination": None, "departed_at": None}
    sources = {
        "files": [trip | null_fields for trip in expected.trips()],
        "rows": [
            trip | null_fields for trip in fetch_sql_rows(connection, BIND_RECORDS_SQL)
        ],
        "trips": fetch_sql_rows(connection, "SELECT * EXCLUDE (loaded_at) FROM trips"),
    }
    expected_rows = [
        {"source_kind": kind} | trip for kind in sources for trip in sources[kind]
    ]
    assert_same_rows(deliveries.union_trip_sources(spark, data_dir), expected_rows)


def test_payroll_upsert_keeps_latest_valid_export(spark, data_dir, expected):
    period_by_report = {
        exports[-1]: period for period, exports in expected.exports_by_period().items()
    }
    payroll = [
        dict(
            zip(
                ("depot", "pay_month"), period_by_report[line["report_id"]], strict=True
            )
        )
        | {"driver": line["driver"]}
        | line
        for line in expected.pay()
        if line["report_id"] in period_by_report
    ]
    assert_same_rows(deliveries.upsert_reexported_reports(spark, data_dir), payroll)


@pytest.mark.parametrize("data_dir", ["medium", "awkward"], indirect=True)
def test_reexport_changes_match_reference(spark, data_dir, expected):
    distances = defaultdict(lambda: defaultdict(list))
    for trip in expected.sql(CLEANED_SQL):
        distances[trip["report_id"]][trip["driver"] or "", trip["job_no"]].append(
            trip["km"]
        )
    changes = []
    for exports in expected.exports_by_period().values():
        for previous_id, current_id in pairwise(exports):
            for job_key in distances[previous_id].keys() | distances[current_id].keys():
                old = distances[previous_id].get(job_key, [])
                new = distances[current_id].get(job_key, [])
                if len(old) != len(new) or abs(sum(old) - sum(new)) > 0.001:
                    kind = "changed" if old and new else "added" if new else "removed"
                    changes.append(
                        {
                            "report_id": current_id,
                            "driver": job_key[0],
                            "job_no": job_key[1],
                            "previous_report_id": previous_id,
                            "change_kind": kind,
                            "old_trips": len(old),
                            "new_trips": len(new),
                            "old_km": sum(old) if old else None,
                            "new_km": sum(new) if new else None,
                        }
                    )
    assert changes
    assert_same_rows(deliveries.reexport_changes(spark, data_dir), changes)


def test_pay_ledger_tracks_latest_export_as_of_each_week(spark, data_dir, expected):
    received_dates = {
        file["report_id"]: file["received_at"].date() for file in expected.files
    }
    week_by_report = {
        report_id: day - timedelta(day.weekday())
        for report_id, day in received_dates.items()
    }
    pay_lines, entries = expected.pay(), []
    for (depot, pay_month), exports in expected.exports_by_period().items():
        previous_id = None
        for week in sorted({week_by_report[report_id] for report_id in exports}):
            latest_id = [
                report_id for report_id in exports if week_by_report[report_id] <= week
            ][-1]
            entry_kinds = (
                {previous_id: "reversal", latest_id: "payment"}
                if latest_id != previous_id
                else {}
            )
            entries += [
                {"run_week": week, "depot": depot, "pay_month": pay_month}
                | {
                    "report_id": line["report_id"],
                    "driver": line["driver"],
                    "entry_kind": kind,
                }
                | {"amount": line["total_bonus"] * (1 if kind == "payment" else -1)}
                for line in pay_lines
                if (kind := entry_kinds.get(line["report_id"]))
            ]
            previous_id = latest_id
    assert_same_rows(deliveries.post_pay_ledger(spark, data_dir, batches=2), entries)
