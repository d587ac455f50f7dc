"""Tests for date parsing and the pay history built from trips, corrections and report files."""

import re
from dataclasses import replace
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pytest import approx

from haulpay.functions.dates import parse_day_month_year
from haulpay.operators.records import audit_tables, parse_file_records, extract_trips
from haulpay.plans.pay_history import read_pay_history
from haulpay.queries.deliveries import build_pay_history
from tests.builders import (
    HEADERS,
    make_correction,
    day,
    make_delivery,
    make_html_table,
    make_one_trip_report,
    make_trip_rows,
    write_tables,
)
from tests.compare import connect_duckdb


def reference_parse_date(text: str | None) -> date | None:
    match = re.fullmatch("([0-9]{2})/([0-9]{2})/([0-9]{4})", text or "")
    try:
        return match and date(*map(int, reversed(match.groups())))
    except ValueError:
        return None


def test_parses_only_valid_dates_in_exact_format(spark):
    texts = [
        "29/02/2024",
        "10/10/1582",
        "01/01/0001",
        "31/12/9999",
        "29/02/2025",
        "31/04/2025",
    ]
    texts += [
        "1/02/2025",
        "01/02/25",
        "01/02/2025\n",
        " 01/02/2025",
        "๐๑/02/2025",
        "01/01/0000",
    ]
    texts += ["2025-02-01", "00/01/2025", "", None]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    parsed_dates = dict(
        df.select("text", parse_day_month_year(F.col("text"))).collect()
    )
    assert parsed_dates == {text: reference_parse_date(text) for text in texts}
    assert sum(map(bool, parsed_dates.values())) == 4


def test_read_prunes_by_month_and_rerun_leaves_no_stale_partitions(spark, tmp_path):
    cells = ["1", "Driver A", "job", "91", "Depot", "440", "", "28/02/2025", ""]
    latest_report = make_html_table([cells], [*HEADERS, "วันที่", "ปลายทาง"]).encode()
    deliveries = [
        make_delivery("old", make_one_trip_report("Driver B"), exported=1),
        make_delivery("r", latest_report, exported=2, fuel_price="40"),
        make_delivery("broken", b"", exported=3),
        make_delivery("homeless", latest_report, depot=None),
    ]
    corrections = [
        make_correction(1, 2, 0, km_per_l="", destination="Ignored"),
        make_correction(2, 9, 0, km="0"),
    ]
    corrections[1]["job_no"] = "added"
    trip_rows = make_trip_rows({}, {"departed_at": day(90)})
    output_dir = f"{tmp_path}/out"
    build_pay_history(spark, write_tables(tmp_path, trips=trip_rows), output_dir)
    tables = {
        "trips": trip_rows[:1],
        "trip_corrections": corrections,
        "report_files": deliveries,
    }
    tables["vehicles"] = [{"vehicle_no": "91", "vehicle_type": "t", "priority": 1}]
    rates = {"baseline_rate": 3.8, "target_rate": 4.4}
    tables["rate_card"] = [{"vehicle_type": "t", "distance_band": "medium", **rates}]
    build_pay_history(spark, write_tables(tmp_path, **tables), output_dir)

    months = sorted(
        path.name[6:] for path in (tmp_path / "out/pay_history").glob("month=*")
    )
    assert months == ["2025-01", "2025-02", "undated"]
    columns = ("source_kind", "row_idx", "trip_date", "destination", "total_bonus")
    assert [
        read_pay_history(spark, output_dir, [month])[columns].collect()
        for month in months
    ] == [
        [("trips", 2, date(2025, 1, 6), "Port", approx(3000))],
        [("files", 2, date(2025, 2, 28), "", approx(4000))],
        [("trips", 9, None, None, 0)],
    ]
    next((tmp_path / "out/pay_history/month=2025-01").glob("*.parquet")).write_bytes(
        b"spoilt"
    )
    assert read_pay_history(spark, output_dir, months[1:]).count() == 2
    excluded_df = spark.read.parquet(f"{output_dir}/set_aside").select(
        "report_id", "reason"
    )
    expected_reasons = {
        "old": "superseded",
        "broken": "no_tables",
        "homeless": "no_depot",
    }
    assert dict(excluded_df.collect()) == expected_reasons
