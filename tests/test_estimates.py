"""Tests that sketches, samples and solvers match exact results within their error bounds."""

from collections import defaultdict
from math import ceil, sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from haulpay.analytics import pay_audits, scenarios
from haulpay.queries import drivers, fleet
from haulpay.queries.scenarios import budget_neutral_targets
from haulpay.queries.settlement import SETTLED_SQL
from haulpay.sources.datasets import load_rules, load_table
from tests.builders import trips
from tests.compare import connect_duckdb, fetch_sql_rows

with_larger_datasets = pytest.mark.parametrize(
    "data_dir", ["medium", "awkward"], indirect=True
)


def settled_trips(data_dir, condition="true"):
    return fetch_sql_rows(
        connect_duckdb(data_dir), f"FROM ({SETTLED_SQL}) WHERE {condition}"
    )


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def sizes(groups):
    return {key: len(rows) for key, rows in groups.items()}


@with_larger_datasets
def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    valid_trips = settled_trips(data_dir, "km > 0 AND km_per_l > 0")
    groups = group_rows(valid_trips, "vehicle_type", "distance_band")
    result = fleet.approx_economy_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.trip_count for row in result} == sizes(groups)
    for row in result:
        readings = np.array([trip["km_per_l"] for trip in groups[row[:2]]])
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[3:], strict=True):
            assert estimate in readings
            assert (readings < estimate).sum() <= (quantile + 0.005) * len(readings) + 1
            assert (readings <= estimate).sum() >= (quantile - 0.005) * len(
                readings
            ) - 1


@with_larger_datasets
def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows = [
        trip | {"month": month}
        for trip in settled_trips(data_dir)
        for month in (
            "all",
            f"{trip['departed_at']:%Y-%m}" if trip["departed_at"] else "undated",
        )
    ]
    groups = group_rows(rows, "vehicle_type", "month")
    result = fleet.approx_distinct_activity(spark, data_dir).collect()
    assert {row[:2]: row.trip_count for row in result} == sizes(groups)
    for row in result:
        for column, estimate in zip(
            ("job_no", "driver", "vehicle_no"), row[3:], strict=True
        ):
            exact_count = len({trip[column] for trip in groups[row[:2]]} - {"", None})
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


@with_larger_datasets
def test_audit_sample_is_complete_unbiased_and_deterministic(spark, data_dir):
    raw_df = load_table(spark, data_dir, "trips")
    rules = load_rules(spark, data_dir)
    sample = sorted(pay_audits.draw_audit_sample(raw_df, rules).collect())
    candidates = group_rows(
        settled_trips(data_dir, "abs(fuel_bonus) > 0.005"), "report_id"
    )
    samples_by_report = group_rows(sample, "report_id")
    assert samples_by_report.keys() == candidates.keys()
    first_half_count = 0
    for report_key, population in candidates.items():
        bonuses = {
            (trip["table_idx"], trip["row_idx"]): trip["fuel_bonus"]
            for trip in population
        }
        sampled_rows = {
            (row.table_idx, row.row_idx): row for row in samples_by_report[report_key]
        }
        sample_size = ceil(len(bonuses) / 50)
        assert [row.draw_no for row in sampled_rows.values()] == list(
            range(1, sample_size + 1)
        )
        for position, row in sampled_rows.items():
            assert (row.population, row.fuel_bonus) == (
                len(bonuses),
                approx(bonuses[position]),
            )
        first_half_count += len(
            sampled_rows.keys() & sorted(bonuses)[: len(bonuses) // 2]
        )
    assert abs(first_half_count - len(sample) / 2) < 4 * sqrt(len(sample) / 4)

    reordered_df = raw_df.repartition(5).sortWithinPartitions(F.desc("job_no"))
    assert sorted(pay_audits.draw_audit_sample(reordered_df, rules).collect()) == sample
    assert (
        sorted(pay_audits.draw_audit_sample(raw_df, rules, seed=2).collect()) != sample
    )


def test_budget_neutral_factor_is_smallest_break_even_value(spark, data_dir):
    trips_by_type = group_rows(
        settled_trips(data_dir, "is_measured AND km > 0"), "vehicle_type"
    )
    result = budget_neutral_targets(spark, data_dir).collect()
    assert {row[:1]: row.trip_count for row in result} == sizes(trips_by_type)
    assert any(row.factor > 1 for row in result)
    for row in result:
        km, economy, baseline, target, crew_size = (
            np.array([trip[column] or 1 for trip in trips_by_type[row[:1]]])
            for column in (
                "km",
                "km_per_l",
                "baseline_rate",
                "target_rate",
                "crew_size",
            )
        )
        factors = np.append(
            np.linspace(1, row.factor * (1 - 1e-6), 500), row.factor * (1 + 1e-6)
        )
        scaled_targets = np.outer(factors, target)
        baseline_fuel = km / baseline
        target_fuel = km / scaled_targets
        used_fuel = km / economy
        below_target_bonus = (
            np.where(economy > baseline, 0.75 * (baseline_fuel - used_fuel), 0)
            + target_fuel
            - used_fuel
        )
        bonus_litres = np.where(
            economy > scaled_targets,
            0.75 * (baseline_fuel - target_fuel) + 0.5 * (target_fuel - used_fuel),
            below_target_bonus,
        )
        totals = (bonus_litres / crew_size).sum(axis=1)
        assert row.current_litres == approx(totals[0])
        if totals[0] <= 0:
            assert row.factor == 1
        else:
            assert totals[:-1].min() > 0 >= totals[-1]


def test_budget_neutral_factor_is_null_for_extreme_fuel_economy(spark, rules):
    [row] = scenarios.solve_budget_neutral_targets(
        trips(spark, {"km_per_l": "45"}), rules
    ).collect()
    assert row.factor is None


def test_effects_match_normal_equations_solution(spark, data_dir):
    valid_condition = (
        "is_measured AND km > 0 AND km_per_l BETWEEN 1 AND 15 AND driver <> ''"
    )
    valid_trips = settled_trips(data_dir, valid_condition)
    entity_pairs = [
        {("driver", trip["driver"]), ("vehicle", trip["vehicle_no"])}
        for trip in valid_trips
    ]
    entities = sorted(set().union(*entity_pairs))
    design = np.array(
        [[entity in pair for entity in entities] for pair in entity_pairs], dtype=float
    )
    response = np.log([trip["km_per_l"] / trip["target_rate"] for trip in valid_trips])
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(entities)), design.T @ response
    )
    assert sorted(drivers.driver_vehicle_effects(spark, data_dir).collect()) == [
        (*entity, count, approx(np.exp(effect), rel=0.0016))
        for entity, count, effect in zip(
            entities, design.sum(axis=0), effects, strict=True
        )
    ]
