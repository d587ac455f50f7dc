"""Tests for results persisted to a user-specified output directory."""

import csv
from datetime import date

import pytest
from pytest import approx

from haulpay import cli
from haulpay.plans.pay_runs import PayLedger
from tests.builders import (
    day,
    make_delivery,
    make_one_trip_report,
    table,
    make_trip_rows,
    trips,
    write_files,
    write_tables,
)
from tests.test_stored_results import inject_write_failure


@pytest.mark.parametrize(
    ("query", "written"),
    [
        ("detail_report", "detail/*.parquet"),
        ("export_detail_csv", "detail_csv/*.csv"),
        ("summary_report", "summary_csv/*.csv"),
        ("validate_trips", "faulty_trips/*.parquet"),
    ],
)
def test_query_rerun_overwrites_its_output_and_preserves_unrelated_files(
    spark, tmp_path, query, written
):
    output_dir = tmp_path / "out [april]"
    unrelated_files = {"_notes.txt": b"kept", "part-time drivers.xlsx": b""}
    write_files(output_dir, unrelated_files)
    for driver in ("Earlier", "Later"):
        (tmp_path / driver).mkdir()
        data_dir = write_tables(
            tmp_path / driver, trips=make_trip_rows({"driver": driver, "km": "x"})
        )
        cli.main(["query", query, data_dir, str(output_dir)])
    content = b"".join(file.read_bytes() for file in output_dir.glob(written))
    assert b"Later" in content and b"Earlier" not in content
    assert {
        name: (output_dir / name).read_bytes() for name in unrelated_files
    } == unrelated_files


def test_pay_runs_reverse_superseded_exports_and_are_append_only(
    spark, rules, tmp_path, monkeypatch
):
    # Day 0 is Monday 6 January. Each driver in these reports earns a 100-litre bonus.
    files = [
        make_delivery("never wins", make_one_trip_report("X"), exported=0),
        *[
            make_delivery(
                "first",
                make_one_trip_report("A", "B"),
                exported=1,
                received_at=day(6.99),
            )
        ]
        * 2,
        make_delivery("second", make_one_trip_report("A"), exported=7, fuel_price="40"),
        make_delivery(
            "late and old", make_one_trip_report("Y"), exported=2, received_at=day(14)
        ),
        make_delivery("broken", b"", exported=15),
        make_delivery("pays nobody", make_one_trip_report(""), exported=21),
    ]
    deliveries_df = table(spark, "report_files", files)
    ledger = PayLedger(spark, str(tmp_path))
    ledger.post(deliveries_df, rules, through=date(2025, 1, 8))
    posted_files = {file: file.read_bytes() for file in tmp_path.rglob("*.parquet")}

    inject_write_failure(monkeypatch, "entries")
    with pytest.raises(InterruptedError):
        ledger.post(deliveries_df, rules, through=date(2025, 1, 13))
    for end_date in (date(2025, 1, 27), date(2025, 2, 2), date(2025, 1, 6)):
        ledger.post(deliveries_df, rules, end_date)

    assert {file: file.read_bytes() for file in posted_files} == posted_files
    assert sorted(ledger.entries().drop("depot", "pay_month").collect()) == [
        (date(2025, 1, 6), "first", "A", "payment", approx(3000)),
        (date(2025, 1, 6), "first", "B", "payment", approx(3000)),
        (date(2025, 1, 13), "first", "A", "reversal", approx(-3000)),
        (date(2025, 1, 13), "first", "B", "reversal", approx(-3000)),
        (date(2025, 1, 13), "second", "A", "payment", approx(4000)),
        (date(2025, 1, 27), "second", "A", "reversal", approx(-4000)),
    ]
    assert ledger.set_aside().collect() == [(date(2025, 1, 20), "broken", "no_tables")]
