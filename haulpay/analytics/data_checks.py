"""Data quality checks for trip and rule table errors that settlement would silently accept."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulpay.functions.bonus import has_usable_rates, has_driver_name, litres_at
from haulpay.functions.text import is_unreadable_measure, loose_vehicle_no
from haulpay.operators.cleaning import (
    clean_trips,
    conform_trips,
    filter_named_trips,
    normalize_names,
)
from haulpay.operators.joins import lookup_join, anti_join
from haulpay.operators.lookups import (
    attach_rate_card,
    classify_vehicles,
    get_named_entitlements,
)
from haulpay.operators.settlement import assign_distance_bands
from haulpay.operators.similar_names import fuzzy_join_names
from haulpay.operators.windows import GroupAggregates, with_windows
from haulpay.rules import DISTANCE_BANDS, Rules
from haulpay.schemas import (
    MEASURE_COLUMNS,
    ROW_KEY,
    RATE_CARD_KEY,
    TABLE_KEY,
    TRIP_COLUMNS,
)
from haulpay.sources.datasets import stage

# Litres filled may differ from distance / economy by 10%, plus an epsilon for rounding error.
_FUEL_TOLERANCE_DIVISOR = 10
_FUEL_EPSILON = 1e-6


def faulty_trips(trips: DataFrame) -> DataFrame:
    """Return trips that need manual review, with their raw values and a list of ``problems``."""
    fuel_diff = F.abs(litres_at("km_per_l") - F.col("fuel_l"))
    fuel_tolerance = F.col("fuel_l") / _FUEL_TOLERANCE_DIVISOR + _FUEL_EPSILON
    checks = {
        f"bad_{name}": is_unreadable_measure(F.col(f"raw.{name}"))
        for name in MEASURE_COLUMNS
    } | {
        "negative_km": F.col("km") < 0,
        "no_driver": ~has_driver_name(),
        "no_job": F.col("job_no") == "",
        "fuel_mismatch": (F.least(*MEASURE_COLUMNS) > 0) & (fuel_diff > fuel_tolerance),
    }
    checked = clean_trips(
        conform_trips(trips).withColumn("raw", F.struct(*TRIP_COLUMNS))
    ).select(
        *ROW_KEY,
        "raw.*",
        *(condition.alias(name) for name, condition in checks.items()),
    )
    first_occurrence = GroupAggregates(
        (*TABLE_KEY, *TRIP_COLUMNS), {"first_copy": (F.min, "row_idx")}
    )
    check_names = [*checks, "repeated_line"]
    failed_checks = F.array_compact(
        F.array(*(F.when(F.col(name), name) for name in check_names))
    )
    return (
        with_windows(checked, ROW_KEY, first_occurrence)
        .withColumn("repeated_line", F.col("row_idx") > F.col("first_copy"))
        .filter(F.greatest(*check_names))
        .select(*ROW_KEY, *TRIP_COLUMNS, failed_checks.alias("problems"))
    )


def check_rule_tables(trips: DataFrame, rules: Rules) -> DataFrame:
    """Return ``problem``, ``subject`` and ``trip_count`` for each rule table conflict or gap."""
    cleaned = clean_trips(trips, rules.policy)
    entitlements = normalize_names(rules.entitlements)
    return (
        _find_conflicting_values(
            cleaned, rules.vehicles, "vehicle_no", "vehicle_type", "vehicle_conflict"
        )
        .union(
            _find_conflicting_values(
                cleaned, entitlements, "driver", "amount", "entitlement_conflict"
            )
        )
        .union(_find_rate_card_problems(cleaned, rules))
    )


def _find_conflicting_values(
    trips: DataFrame, table: DataFrame, key: str, value: str, problem: str
) -> DataFrame:
    has_conflict = (F.min(value) != F.max(value)).alias("differs")
    conflicts = table.groupBy(key).agg(has_conflict).filter("differs")
    return _with_trip_counts(conflicts, trips, [key], F.lit(problem))


def _find_rate_card_problems(trips: DataFrame, rules: Rules) -> DataFrame:
    vehicle_types = rules.vehicles.select("vehicle_type").union(
        rules.rate_card.select("vehicle_type")
    )
    expected_keys = vehicle_types.distinct().withColumn(
        "distance_band", F.explode(F.lit(list(DISTANCE_BANDS)))
    )
    problem = (
        F.when(F.col("on_rate_card").isNull(), "missing_rate")
        .when(~has_usable_rates(), "unusable_rate")
        .when(
            F.col("target_rate") <= F.col("baseline_rate"), "target_not_above_baseline"
        )
    )
    invalid_rates = attach_rate_card(expected_keys, rules.rate_card).filter(
        problem.isNotNull()
    )
    classified = classify_vehicles(
        assign_distance_bands(trips, rules.policy), rules.vehicles
    )
    return _with_trip_counts(invalid_rates, classified, list(RATE_CARD_KEY), problem)


def _with_trip_counts(
    subjects: DataFrame, trips: DataFrame, keys: list[str], problem: Column
) -> DataFrame:
    return subjects.join(trips.groupBy(*keys).count(), keys, "left").select(
        problem.alias("problem"),
        F.concat_ws("/", *keys).alias("subject"),
        F.zeroifnull("count").alias("trip_count"),
    )


def unknown_vehicles(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return vehicle numbers missing from ``vehicles``, with usage totals and a suggested match."""
    match_key = loose_vehicle_no(F.col("vehicle_no")).alias("loose_no")
    suggestions = (
        vehicles.groupBy(match_key)
        .agg(F.min("vehicle_no").alias("suggested_no"))
        .filter(F.col("loose_no") != "")
    )
    unmatched = anti_join(trips, vehicles.select("vehicle_no").distinct())
    usage = (
        clean_trips(unmatched)
        .groupBy("vehicle_no")
        .agg(
            F.count("*").alias("trip_count"),
            F.count_distinct("report_id").alias("report_count"),
            F.sum("km").alias("km"),
        )
    )
    return lookup_join(usage.select("*", match_key), suggestions, ["loose_no"]).drop(
        "loose_no"
    )


def find_entitlement_name_matches(
    trips: DataFrame, entitlements: DataFrame
) -> DataFrame:
    """Find drivers with no entitlement whose name is within edit distance 2 of an entitled name."""
    entitled = get_named_entitlements(entitlements)
    # Stage the counts so that name processing runs once per spelling rather than once per trip.
    spellings = stage(trips.groupBy("driver").count())
    drivers = (
        filter_named_trips(spellings)
        .groupBy("driver")
        .agg(F.sum("count").alias("trip_count"))
    )
    unmatched = drivers.join(entitled, "driver", "left_anti")
    pairs = fuzzy_join_names(
        unmatched,
        "driver",
        entitled.withColumnRenamed("driver", "listed_name"),
        "listed_name",
    )
    return pairs.select(
        "driver", "listed_name", "edit_distance", "trip_count", "amount"
    )
