"""Tests for the settlement business rules against hand-calculated results."""

import pytest
from pyspark.sql import functions as F
from pytest import approx

from haulpay.operators.cleaning import clean_trips
from haulpay.operators.settlement import assign_distance_bands, settle_trips
from haulpay.operators.totals import driver_summary, compute_report_totals
from haulpay.plans.settle import settle_trip_table
from haulpay.rules import Policy, Rules
from haulpay.standard_rules import build_standard_rules
from tests.builders import collect_column, trips
from tests.compare import assert_same_rows


def test_fuel_bonus_tiers(spark, rules):
    # 440 km at a baseline of 3.8 and a target of 4.4 km per litre.
    cases = [
        ("5.0", "above_target", 17.842105),
        ("4.4", "between", 11.842105),
        ("4.2", "between", 3.508772),
        ("4.0", "between", -5.657895),
        ("3.8", "below_baseline", -15.789474),
        ("3.2", "below_baseline", -37.5),
        ("", "no_reading", 100),
        ("-4", "no_reading", 100),
        (None, "no_rate_column", 0),
    ]
    readings, expected_statuses, expected_litres = zip(*cases, strict=True)
    settled_df = settle_trips(
        trips(spark, *({"km_per_l": reading} for reading in readings)), rules
    )
    assert collect_column(settled_df, "bonus_status") == list(expected_statuses)
    assert collect_column(settled_df, "bonus_litres") == approx(
        expected_litres, abs=1e-6
    )


def test_ineligible_trips_earn_no_fuel_bonus(spark, rules):
    cases = {
        "excluded": {"origin": "รถฝึก"},
        "unknown_vehicle": {"vehicle_no": "X9"},
        "no_target": {"vehicle_no": "SB2", "km": "900"},
        "zero_km": {"km": ""},
    }
    settled_df = settle_trips(trips(spark, *cases.values()), rules)
    assert collect_column(settled_df, "bonus_status") == list(cases)
    assert collect_column(settled_df, "fuel_bonus") == [0, 0, 0, 0]


def test_fuel_bonus_is_monotonic_in_fuel_economy(spark, rules):
    raw_df = trips(spark, *({"km_per_l": str(step / 20)} for step in range(1, 200)))
    bonuses = collect_column(settle_trips(raw_df, rules), "fuel_bonus")
    assert bonuses == sorted(bonuses)


def test_standard_fleet_numbers_match_exactly(spark, rules):
    vehicle_types = {
        "91": "full_23m",
        "VL-02": "full_23m",
        "164": "full_25m",
        "F12": "flatbed",
    }
    vehicle_types |= {"S7": "type_s"} | dict.fromkeys(
        ["119", "130", "f01", "091"], "unknown"
    )
    settled_df = settle_trips(
        trips(spark, *({"vehicle_no": number} for number in vehicle_types)), rules
    )
    assert collect_column(settled_df, "vehicle_type") == list(vehicle_types.values())
    assert rules.vehicles.count() == 70


def test_distance_bands(spark, either_layout):
    tables = [
        ([350, 351, 800, 801], ["short", "medium", "medium", "long"]),
        ([0, 0, 900], ["short_cont", "long", "long"]),
        ([0, 100, 100, 0], ["short_cont", "short_cont", "short", "short_cont"]),
        ([900], ["long"]),
        ([100], ["short"]),
    ]
    legs = [
        {"table_idx": idx, "km": str(km)}
        for idx, (kms, _) in enumerate(tables)
        for km in kms
    ]
    banded_df = assign_distance_bands(clean_trips(trips(spark, *legs)))
    assert collect_column(banded_df, "distance_band") == [
        band for _, bands in tables for band in bands
    ]


def test_shared_job_halves_bonus_on_every_row(spark, rules, either_layout):
    no_reading_trip = {"km_per_l": "", "job_no": "shared"}
    raw_df = trips(
        spark,
        no_reading_trip,
        no_reading_trip | {"job_no": ""},
        no_reading_trip | {"job_no": ""},
        no_reading_trip | {"table_idx": 1},
        no_reading_trip | {"table_idx": 1, "km_per_l": "3.2"},
        no_reading_trip | {"report_id": "s"},
    )
    settled_df = settle_trips(raw_df, rules)
    assert collect_column(settled_df, "crew_size") == [2, None, None, 2, 2, 1]
    assert collect_column(settled_df, "bonus_litres") == approx(
        [50, 100, 100, 50, -18.75, 100]
    )


def test_distance_bonus(spark, rules, either_layout):
    raw_df = trips(
        spark,
        {"km": "1", "origin": "รถเสีย"},
        {"km": "9000", "driver": "Driver Z"},
        {"km": "5000", "driver": " Driver  A"},
        {"km": "5000", "driver": "Driver B"},
        {"km": "9000", "driver": None, "table_idx": 1},
    )
    settled_df = settle_trips(raw_df, rules)
    assert collect_column(settled_df, "total_km") == [5001, 9000, 5001, 5000, None]
    assert collect_column(settled_df, "km_bonus") == [1500, 0, 0, 0, None]


def test_floating_point_error_does_not_trigger_distance_bonus(spark, rules):
    distances = [4999.1, 0.3, 0.6]
    assert distances[0] + distances[1] + distances[2] > 5000
    settled_df = settle_trips(
        trips(spark, *({"km": str(km)} for km in distances)), rules
    )
    assert collect_column(settled_df, "km_bonus") == [0, 0, 0]


def test_summary_uses_km_bonus_from_last_table_and_excludes_blank_drivers(spark, rules):
    long_haul = {"km": "6000", "km_per_l": None}
    raw_df = trips(
        spark,
        long_haul,
        long_haul | {"driver": "Driver B", "km": "10"},
        long_haul | {"table_idx": 1, "km": "10"},
        long_haul | {"table_idx": 1, "driver": "Driver B"},
        {"table_idx": 1, "driver": "", "km_per_l": ""},
    )
    settled_df = settle_trips(raw_df, rules)
    driver_bonuses = (
        driver_summary(settled_df).select("driver", "total_bonus").collect()
    )
    assert dict(driver_bonuses) == {"Driver A": 0, "Driver B": 300}
    totals_df = compute_report_totals(settled_df, with_legacy=True).filter(
        "table_idx IS NULL"
    )
    expected = {"grand_total": 4800, "legacy_grand_total": 9600}
    assert dict(totals_df.select("row_kind", "total_bonus").collect()) == approx(
        expected
    )


def test_custom_policy_overrides_price_thresholds_and_shares(spark, rules):
    policy = Policy(
        fuel_price=10, long_km=400, award_km=400, saving_share=1, beyond_target_share=0
    )
    custom_rules = build_standard_rules(spark, rules.entitlements, policy)
    [trip] = settle_trips(trips(spark, {}), custom_rules).collect()
    assert (trip.distance_band, trip.km_bonus) == ("long", 1500)
    assert trip.fuel_bonus == approx(10 * (440 / 3.8 - 440 / 4.6))


def test_settle_trip_table_uses_given_fuel_price(spark, rules, tmp_path):
    settle_trip_table(
        trips(spark, {"km_per_l": ""}), str(tmp_path), rules, fuel_price=40
    )
    assert spark.read.parquet(
        str(tmp_path / "settled_trips")
    ).first().fuel_bonus == approx(4000)


def test_optional_columns_may_be_absent(spark, rules):
    minimal_df = trips(spark, {}).drop("origin", "km_per_l", "fuel_l", "extras")
    [trip] = settle_trips(minimal_df, rules).collect()
    assert (trip.bonus_status, trip.extras, trip.origin) == ("no_rate_column", [], None)


def test_extra_input_columns_do_not_affect_results(spark, rules, either_layout):
    raw_df = trips(spark, *[{"km": "6000"}] * 4)
    conflicting_cols = dict.fromkeys(
        ["amount", "vehicle_type", "litres", "total_km"], F.lit("other")
    )
    assert_same_rows(
        settle_trips(raw_df.withColumns(conflicting_cols), rules),
        settle_trips(raw_df, rules),
    )


def test_missing_required_columns_raise_value_error(spark, rules):
    with pytest.raises(ValueError, match="trips lacks required columns: job_no, km"):
        settle_trips(trips(spark, {}).drop("km", "job_no"), rules)
    with pytest.raises(ValueError, match="vehicles lacks required columns: priority"):
        Rules(rules.vehicles.drop("priority"), rules.rate_card, rules.entitlements)
