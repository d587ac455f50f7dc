"""Test queries against hand-calculated results, mostly at business rule boundaries.

Vehicle 91 has a baseline of 4 km/l and a target of 5 km/l (8 on a short continuation leg). A 400 km
trip therefore uses 100 litres at the baseline and 80 at the target. At 30 baht per litre, it earns:

    at 8 km/l, 50 litres:    0.75 * 20 + 0.5 * 30 = 30 litres,  900 baht
    at 5 km/l, 80 litres:    0.75 * 20 = 15 litres,             450 baht
    at 4 km/l, 100 litres:   80 - 100 = -20 litres,            -600 baht
    without a reading:       80 litres,                        2400 baht

Amounts scale with distance. Entitlements are 1500 baht for driver A, 300 for B and 0 for Z.
"""

from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from haulpay.cli import discover_queries
from haulpay.rules import DISTANCE_BANDS
from tests.builders import HEADERS, day, make_trip_rows, write_tables
from tests.compare import collect_rows

QUERIES = discover_queries()
RATE_COLUMNS = ("vehicle_type", "distance_band", "baseline_rate", "target_rate")
EXCLUDED_ORIGIN = "AAT TOY"


def make_records(columns: str | tuple, *rows: tuple) -> list[dict]:
    column_names = columns.split() if isinstance(columns, str) else columns
    return [dict(zip(column_names, row, strict=True)) for row in rows]


RULE_TABLES = {
    "vehicles": make_records("vehicle_no vehicle_type priority", ("91", "truck", 1)),
    "rate_card": make_records(
        RATE_COLUMNS,
        *(
            ("truck", band, 4.0, 8 if band == "short_cont" else 5)
            for band in DISTANCE_BANDS
        ),
    ),
    "entitlements": make_records(
        "entry_id driver amount", (1, "A", 1500), (2, "B", 300), (3, "Z", 0)
    ),
}


def make_trip(driver="A", km=400, economy=8, **overrides) -> dict:
    measurements = {
        "km": km,
        "km_per_l": economy,
        "fuel_l": overrides.pop("fuel_l", ""),
    }
    string_values = {
        name: None if value is None else str(value)
        for name, value in measurements.items()
    }
    return {"driver": driver} | string_values | overrides


def make_stored_rows(
    *tables: tuple[list[str], list[list[str]]], report_id: str = "r"
) -> list[dict]:
    """Build report_rows records from (headers, body rows) pairs, adding a title row to each table."""
    return [
        {"report_id": report_id, "table_idx": table_idx, "row_idx": row_idx}
        | {"th": th, "td": td, "row_text": "".join(th + td)}
        for table_idx, (headers, body) in enumerate(tables)
        for row_idx, td in enumerate([["Title"], [], *body])
        for th in [headers if row_idx == 1 else []]
    ]


def make_trip_row(
    driver: str, job_no: str, km: str = "400", origin: str = "Depot"
) -> list[str]:
    return ["1", driver, job_no, "91", origin, km, "8"]


def make_total_row(km: str) -> list[str]:
    return ["รวม", "", "", "", "", km, ""]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and checks its rows, ignoring order."""

    def assert_query_result(
        query_name: str, expected: list[tuple], trips: list[dict] | tuple = (), **tables
    ):
        data_dir = write_tables(
            tmp_path, trips=make_trip_rows(*trips), **(RULE_TABLES | tables)
        )
        actual_rows = [
            tuple(row.values())
            for row in collect_rows(QUERIES[query_name](spark, data_dir))
        ]
        for expected_row in expected:
            approx_values = (
                approx(v, abs=1e-6) if type(v) in (int, float) else v
                for v in expected_row
            )
            assert tuple(approx_values) in actual_rows
        assert len(actual_rows) == len(expected)

    return assert_query_result


def test_monthly_statements(check):
    month_end = datetime(2025, 1, 31, 23, 59, 59)
    trips = [
        make_trip("A", 4800, origin=EXCLUDED_ORIGIN, departed_at=month_end),
        make_trip(" A ", departed_at=month_end + timedelta(seconds=1)),
        make_trip("A", economy=4, report_id="other"),
        make_trip("A", departed_at=None),
        make_trip(""),
    ]
    expected = [
        ("A", "2025-01", 2, 2, 400, -600, 1500, 900),
        ("A", "2025-02", 1, 1, 400, 900, 0, 900),
        ("A", "undated", 1, 1, 400, 900, 0, 900),
    ]
    check("monthly_statements", expected, trips)


def test_penalty_carry_forward(check):
    economy_by_month = {1: 8, 2: 4, 5: 5, 6: 8, 7: 4}
    trips = [
        make_trip("C", economy=economy, departed_at=datetime(2025, month, 1))
        for month, economy in economy_by_month.items()
    ]
    expected = [
        ("C", "2025-01", 900, 0, 900, 0),
        ("C", "2025-02", -600, 0, 0, 600),
        ("C", "2025-05", 450, 600, 0, 150),
        ("C", "2025-06", 900, 150, 750, 0),
        ("C", "2025-07", -600, 0, 0, 600),
    ]
    check("penalty_carry_forward", expected, [*trips, make_trip("C", departed_at=None)])


def test_reprice_by_date(check):
    price_notices = [
        (1, day(1), 99.0),
        (2, day(1), 40.0),
        (3, day(2), None),
        (4, day(90), 20.0),
    ]
    departure_times = [None, day(0.999), day(1), day(89.999), day(900)]
    expected = [
        ("r", 0, 2, 30, None, 30, 900),
        ("r", 0, 3, 30, None, 30, 900),
        ("r", 0, 4, 30, 2, 40, 1200),
        ("r", 0, 5, 30, 2, 40, 1200),
        ("r", 0, 6, 30, 4, 20, 600),
    ]
    trips = [make_trip(departed_at=departed_at) for departed_at in departure_times]
    prices = make_records("notice_id valid_from price", *price_notices)
    check("reprice_by_date", expected, trips, fuel_prices=prices)


def test_compare_rate_proposals(check):
    proposals = [(1, "truck", "medium", 2.0, 4.0), (2, "truck", "medium", 4.0, None)]
    proposals = make_records(
        ("proposal_id", *RATE_COLUMNS), *proposals, (3, "van", "long", 1.0, 2.0)
    )
    # Proposal 1 pays 0.75 * 100 + 0.5 * 50 litres at 8 km/l, and 0.75 * 100 litres at 4 km/l.
    expected = [
        (1, 1200, 8250, 3, 2, 0),
        (2, 1200, 0, 3, 1, 1),
        (3, 1200, 1200, 0, 0, 0),
    ]
    trips = [make_trip("A"), make_trip("B", economy=4), make_trip("")]
    check("compare_rate_proposals", expected, trips, rate_proposals=proposals)


def test_break_even_gap(check):
    # 420 km at 4.2 km/l: 0.75 * (105 - 100) - (100 - 84) = -12.25 litres.
    trips = [
        make_trip(km=420, economy=4.2),
        make_trip(economy=5),
        make_trip(economy=4),
        make_trip(economy=140 / 31),
    ]
    expected = [
        ("truck", "short_cont", 5.6, 0, 0, 0),
        ("truck", "short", 140 / 31, 0, 0, 0),
        ("truck", "medium", 140 / 31, 3, 1, 367.5),
        ("truck", "long", 140 / 31, 0, 0, 0),
    ]
    check("break_even_gap", expected, trips)


def test_table_validation_row_widths_and_header_layouts(check):
    minimal_headers = ["เลข Job", "พขร.", "กิโลเมตร", "เบอร์รถ"]
    invalid_headers = ["เลข job", "", ""]
    rows = (
        make_stored_rows(
            (minimal_headers, [["j1"], ["j2", "A", "1", "91", "surplus"], []]),
            (minimal_headers, [["รวม"]]),
            (invalid_headers, [["a", "b", "c"]]),
            ([], [["a"]]),
        )
        + make_stored_rows((minimal_headers, []), report_id="s")[:1]
    )
    required_columns = "vehicle_no,km,job_no,driver"
    expected_statuses = [
        ("r", 0, minimal_headers, "", "accepted"),
        ("r", 1, minimal_headers, "", "no_data"),
        ("r", 2, invalid_headers, required_columns, "missing_columns"),
        ("r", 3, [], required_columns, "no_header"),
        ("s", 0, [], required_columns, "too_few_rows"),
    ]
    check("validate_tables", expected_statuses, report_rows=rows)
    expected_resized_rows = [
        ("r", 0, 2, ["j1", "", "", ""], 3),
        ("r", 0, 3, ["j2", "A", "1", "91"], -1),
        ("r", 2, 2, ["a", "b", "c"], 0),
    ]
    check("fit_row_width", expected_resized_rows, report_rows=rows)
    expected_layouts = [
        (minimal_headers, 2, 1, 2, True, 1),
        (invalid_headers, 1, 1, 1, False, None),
    ]
    check("header_layouts", expected_layouts, report_rows=rows)


def test_crews_are_counted_by_third_cell_and_looked_up_by_header(check):
    job_first_headers = [HEADERS[2], HEADERS[1], HEADERS[0], *HEADERS[3:]]
    rows = make_stored_rows(
        (
            HEADERS,
            [
                make_trip_row("A", "j1", "5200"),
                make_trip_row("B", "J1", "5200"),
                make_trip_row("B", "J1", "1", "รวม"),
            ],
        ),
        ([], [["", "", "j1"], ["", "", "j1"], ["", "-"]]),
        (
            job_first_headers,
            [["j9", "A", "-", "91", "", "400", "8"], ["j9", "C", "", "91", "", "400"]],
        ),
    )
    check(
        "job_crew_counts",
        [("r", "j1", 2), ("r", "J1", 1), ("r", "-", 1)],
        report_rows=rows,
    )
    # A earns 11,700 / 2 + 900, with no distance bonus in the last table. C has no fuel economy reading.
    expected = [
        ("r", "A", 2, 6750, 0, 6750),
        ("r", "B", 1, 11_700, 300, 12_000),
        ("r", "C", 1, 2400, 0, 2400),
    ]
    check("settle_staged_rows", expected, report_rows=rows)


def test_printed_total_check(check):
    body = [
        make_trip_row("A", "j1", "1,000"),
        make_trip_row("A", "j2", "24", EXCLUDED_ORIGIN),
    ]
    footers = [
        [make_total_row("1"), make_total_row("1,024.005")],
        [make_total_row("1024.02")],
        [make_total_row("1024")[:-1]],
    ]
    expected = [
        ("r", 0, 1024, 1024.005, "match"),
        ("r", 1, 1024, 1024.02, "mismatch"),
        ("r", 2, 1024, None, "no_total"),
    ]
    rows = make_stored_rows(*((HEADERS, body + footer) for footer in footers))
    check("printed_total_check", expected, report_rows=rows)


def test_validate_trips(check):
    trips = [
        make_trip(km=440, fuel_l=50),
        make_trip(km=441, fuel_l=50),
        make_trip(km="12d", economy="NaN", fuel_l="-", origin=EXCLUDED_ORIGIN),
        make_trip(" ", km="-1,000", job_no=""),
        *[make_trip(None, km=" , ", economy=None, job_no="same")] * 2,
    ]
    errors_by_row = {
        3: ["fuel_mismatch"],
        4: ["bad_km", "bad_km_per_l", "bad_fuel_l"],
        5: ["negative_km", "no_driver", "no_job"],
        6: ["no_driver"],
        7: ["no_driver", "repeated_line"],
    }
    check(
        "validate_trips",
        [("r", 0, idx, error) for idx in errors_by_row for error in errors_by_row[idx]],
        trips,
    )


def test_check_rule_tables(check):
    vehicles = make_records(
        "vehicle_no vehicle_type priority", ("91", "truck", 1), ("91", "van", 2)
    )
    rates = [
        ("van", "short", 4.0, 4.0),
        ("van", "medium", 0.0, 5.0),
        ("van", "long", 4.0, None),
    ]
    extra_entitlements = make_records(
        "entry_id driver amount", (7, " A", 1.0), (8, "B ", 300.0)
    )
    expected = [
        ("vehicle_conflict", "91", 2),
        ("entitlement_conflict", "A", 1),
        ("missing_rate", "truck/long", 1),
        ("missing_rate", "van/short_cont", 0),
        ("target_not_above_baseline", "van/short", 0),
        ("unusable_rate", "van/medium", 0),
        ("unusable_rate", "van/long", 0),
    ]
    check(
        "check_rule_tables",
        expected,
        [make_trip("A", 800), make_trip("B", 801, origin=EXCLUDED_ORIGIN)],
        vehicles=vehicles,
        rate_card=RULE_TABLES["rate_card"][:3] + make_records(RATE_COLUMNS, *rates),
        entitlements=RULE_TABLES["entitlements"] + extra_entitlements,
    )


def test_unknown_vehicles(check):
    trips = [
        *(
            make_trip(vehicle_no=vehicle_no)
            for vehicle_no in ("91", "0 91 ", "", "910")
        ),
        make_trip(vehicle_no="0 91 ", origin=EXCLUDED_ORIGIN, report_id="other"),
    ]
    expected = [
        ("0 91 ", 2, 2, 800, "91"),
        ("", 1, 1, 400, None),
        ("910", 1, 1, 400, None),
    ]
    check("unknown_vehicles", expected, trips)


def test_distance_bonus_audits(check):
    trips = [
        make_trip("A", 4000),
        make_trip("A", 1500, origin=EXCLUDED_ORIGIN),
        make_trip("A", 5000, table_idx=1),
        make_trip("Z", 6000, table_idx=1),
        make_trip("", economy=4),
        make_trip("A", 5001, economy=None, report_id="s"),
    ]
    # Report r: 15,000 km at 2.25 baht/km, -600 for a blank driver, and a distance bonus in an earlier table.
    expected_reconciliation = [
        ("r", 34_650, 33_750, -600, 1500),
        ("s", 1500, 1500, 0, 0),
    ]
    check("reconcile_detail_summary", expected_reconciliation, trips)
    expected_audit = [
        ("r", "A", 10_500, 1500, 0, 1500, 0),
        ("r", "Z", 6000, 0, 0, 0, 0),
        ("s", "A", 5001, 1500, 1500, 1500, 1500),
    ]
    check("km_bonus_audit", expected_audit, trips)
    expected_usage = [
        ("A", 1500, 3, 2, 5500, 1500),
        ("B", 300, 0, 0, None, 0),
        ("Z", 0, 1, 1, 6000, 0),
    ]
    check("entitlement_usage", expected_usage, trips)
    expected_costs = [
        *((threshold, 4, 2, 4500, 3000) for threshold in (3000, 3500, 4000, 4500)),
        (5000, 3, 2, 3000, 1500),
        (5500, 1, 1, 0, 0),
        *((threshold, 0, 0, 0, 0) for threshold in (6000, 6500, 7000, 7500, 8000)),
    ]
    check("km_threshold_costs", expected_costs, trips)


def test_no_reading_payouts(check):
    trips = [
        make_trip("A", economy="", job_no="shared"),
        make_trip("B", job_no="shared"),
        make_trip("A", economy=-1, report_id="s"),
        *[make_trip("A", economy=economy) for economy in (8, 4, None)],
        make_trip("A", economy="", origin=EXCLUDED_ORIGIN),
        *[make_trip(driver, economy="x") for driver in ("", None)],
    ]
    check(
        "no_reading_payouts", [("A", 2, 3600, 4, 0.5, 2), ("", 2, 4800, 2, 1, 1)], trips
    )


def test_crew_split_audit(check):
    crews = {
        "three": "ABC",
        "pair": "AB",
        "alone": "AA",
        "nameless": ["A", ""],
        "": "AAA",
    }
    trips = [
        make_trip(driver, job_no=job_no) for job_no in crews for driver in crews[job_no]
    ]
    expected = [
        ("r", "three", "more_than_two_rows", 3, 3, 1350, 900),
        ("r", "alone", "not_two_drivers", 2, 1, 900, 900),
        ("r", "nameless", "not_two_drivers", 2, 1, 900, 900),
    ]
    check("crew_split_audit", expected, trips)


def test_jobs_paid_twice(check):
    trips = [
        make_trip("A", job_no="j", report_id="a", economy=4, loaded_at=day(1)),
        make_trip("A", job_no="j", report_id="b"),
        *[make_trip("A ", job_no="j", report_id="c", economy=5)] * 2,
        make_trip("B", job_no="j", report_id="d"),
        *[make_trip("A", job_no="J", report_id="d")] * 2,
    ]
    check("jobs_paid_twice", [("j", "A", 3, 4, "b", -600 + 225 + 225)], trips)


def test_continuation_crossovers(check):
    legs = [("A", 0), ("B", 200), ("A", 0), ("A", 200), ("A", 0), ("B", 900)]
    # A 200 km continuation leg at the 8 km/l target earns 0.75 * (50 - 25) litres.
    expected = [
        ("r", 0, 3, "short_cont", "short", 562.5, 450),
        ("r", 0, 6, "long", "short_cont", 0, 0),
    ]
    check("continuation_crossovers", expected, [make_trip(*leg) for leg in legs])


def test_bonus_breakdown(check):
    metrics_by_status = {
        "above_target": (1, 400, 900, 0),
        "below_baseline": (1, 400, 0, -600),
        "excluded": (1, 0, 0, 0),
        "(all)": (3, 800, 900, -600),
    }
    expected = [
        (vehicle_type, band, status, *metrics)
        for vehicle_type in ("truck", "(all)")
        for band in ("medium", "(all)")
        for status, metrics in metrics_by_status.items()
    ]
    check(
        "bonus_breakdown",
        expected,
        [make_trip(), make_trip(economy=4), make_trip(origin=EXCLUDED_ORIGIN)],
    )


def test_driver_leaderboard(check):
    trips = [
        make_trip("best", 1500, 15),
        *(make_trip(f"tied {i}", 1000, 10) for i in range(10)),
        make_trip("too few km", 999, 15),
        make_trip("implausible", 2000, 15.1),
        make_trip("undated", 2000, 15, departed_at=None),
    ]
    expected = [
        ("2025-01", "truck", 1, "best", 1500, 20 - 100 / 15),
        *(("2025-01", "truck", 2 + i, f"tied {i}", 1000, 10) for i in range(9)),
    ]
    check("driver_leaderboard", expected, trips)


def test_economy_outliers(check):
    # The median is 6 and the median absolute deviation is 1, so readings above 11.1891 are outliers.
    readings = {
        "91": [11.19, 11.18, 5, 5, 5, 5, 5.5, 6.5, 7, 7],
        "nine": [5] * 8 + [50],
    }
    readings["steady"] = [5] * 9 + [5.01]
    trips = [
        make_trip(economy=value, vehicle_no=vehicle)
        for vehicle in readings
        for value in readings[vehicle]
    ]
    expected = [("r", 0, 2, "91", 11.19, 6, 1), ("r", 0, 30, "steady", 5.01, 5, 0)]
    check("economy_outliers", expected, trips)


def test_vehicle_economy_trend(check):
    readings = [(0, 4), (27, 8), (28, 2), (28, 16), (56, 5)]
    expected = [
        ("91", date(2025, 1, 6), 1, 4, None),
        ("91", date(2025, 2, 2), 2, 800 / 150, None),
        ("91", date(2025, 2, 3), 2, 800 / 250, 4),
        ("91", date(2025, 3, 3), 1, 5, 800 / 250),
    ]
    trips = [
        make_trip(economy=economy, departed_at=day(day_offset))
        for day_offset, economy in readings
    ]
    check("vehicle_economy_trend", expected, trips)


def test_route_fairness(check):
    trips = [
        *(
            make_trip(driver, 400, economy)
            for driver, economy in zip("AABB C", (4, 4, 5, 8, 8, 8))
        ),
        make_trip(economy=""),
        *[make_trip(origin="Port", destination="Depot") for _ in range(4)],
    ]
    check("route_fairness", [("Depot", "Port", "truck", 6, 3, 6.5, 1 / 3, 1950)], trips)


def test_fit_fuel_curves(check):
    # The model is litres = 10 + 0.2 * km, with residuals of +/-3 on eight of the ten trips.
    points = [
        (km, 10 + km // 5 + residual)
        for km in (100, 300)
        for residual in (-3, -3, 0, 3, 3)
    ]
    trips = [
        *(make_trip(km=km, fuel_l=litres) for km, litres in [*points, (1000, 66)]),
        *(
            make_trip(km=km, fuel_l=litres, vehicle_no="nine")
            for km, litres in points[1:]
        ),
        *(
            make_trip(km=100, fuel_l=20 + i, vehicle_no="one distance")
            for i in range(10)
        ),
    ]
    check("fit_fuel_curves", [("91", 10, 10, 0.2, 7.2**0.5)], trips)


def test_continuous_journeys(check):
    trips = [
        make_trip(),
        make_trip("A", 0, origin="Start"),
        make_trip("", "unreadable"),
        make_trip("B", 120, destination="End"),
        make_trip("A", 0, destination=None),
        make_trip(table_idx=1),
    ]
    expected = [
        ("r", 0, 3, 5, 3, True, 120, "Start", "End", 2),
        ("r", 0, 6, 6, 1, False, 0, "Depot", None, 1),
    ]
    check("continuous_journeys", expected, trips)
