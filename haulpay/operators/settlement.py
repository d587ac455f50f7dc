"""Settle trips: vehicle class, crew size, distance band, fuel-saving bonus and distance bonus.

Three values depend on other rows in a trip's report: the previous and next distances, the job's
row count, and the driver's total distance in the table. ``settle_trips`` computes all three in one
shuffle. The individual steps are also public; they expect the output of ``clean_trips``.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulpay.functions import bonus
from haulpay.operators.cleaning import (
    clean_trips,
    conform_trips,
    zero_excluded_measures,
)
from haulpay.operators.lookups import (
    attach_class_and_entitlement,
    attach_entitlements,
    attach_rate_card,
    classify_vehicles,
)
from haulpay.operators.windows import (
    GroupAggregates,
    LagLead,
    SplitFrame,
    WindowColumns,
    split_hot_keys,
    with_windows,
)
from haulpay.rules import STANDARD_POLICY, Policy, Rules
from haulpay.schemas import JOB_KEY, ROW_KEY, TABLE_KEY
from haulpay.session import is_broadcastable

# Raw trips, optionally already split into ordinary and hot reports.
Trips = DataFrame | SplitFrame

SETTLED_COLUMNS = (
    *ROW_KEY,
    "driver",
    "job_no",
    "crew_size",
    "vehicle_no",
    "vehicle_type",
    "origin",
    "is_excluded",
    "km",
    "distance_band",
    "fuel_l",
    "km_per_l",
    "extras",
    "total_km",
    "km_bonus",
    "bonus_status",
    "bonus_litres",
    "fuel_bonus",
    "total_bonus",
)
# Settled trip columns required by ``recompute_fuel_bonus``.
FUEL_BONUS_INPUTS = (
    "is_excluded",
    "km",
    "km_per_l",
    "crew_size",
    "on_rate_card",
    "baseline_rate",
    "target_rate",
)
FULL_CREW_SIZE = 2

# Hot reports are repartitioned in runs of consecutive rows, which allows partial aggregation.
_ROWS_PER_RUN = 1_000


def settle_trips(trips: Trips, rules: Rules) -> DataFrame:
    """Settle raw trips (one row per row key, with string cells) and return ``SETTLED_COLUMNS``.

    Raises ValueError if a required column is missing.
    """
    return settle_by_report(trips, rules).union().select(*SETTLED_COLUMNS)


def settle_by_report(
    trips: Trips,
    rules: Rules,
    *windows: WindowColumns,
    counts_for_crew: Column | None = None,
    fuel_price: Column | None = None,
) -> SplitFrame:
    """Settle raw trips, keeping them split by report so later steps avoid another shuffle.

    The result includes intermediate columns, such as the rates and ``is_last_in_table``.

    Args:
        trips: The raw trips.
        rules: The rule tables and the policy.
        windows: Additional window columns to compute over each report's cleaned trips.
        counts_for_crew: Predicate for rows that count towards crew size. Defaults to all rows.
        fuel_price: Per-trip fuel price. Falls back to the policy price if null or omitted.
    """
    # Apply lag/lead last so the rows end up sorted by row key, as the detail sheet requires.
    windows = (
        _driver_km_window(),
        _job_row_count_window(counts_for_crew),
        *windows,
        _adjacent_km_window(),
    )
    enriched = _clean_and_split_by_report(trips, rules).transform(
        lambda df: attach_class_and_entitlement(df, rules.vehicles, rules.entitlements)
    )
    with_fuel_bonus = _settle_fuel(enriched, rules, windows, fuel_price)
    return with_fuel_bonus.transform(
        lambda df: total_bonus(_add_km_bonus(df, rules.policy))
    )


def settle_fuel(trips: Trips, rules: Rules, *windows: WindowColumns) -> DataFrame:
    """Compute only the fuel bonus for raw trips, keeping intermediate columns such as the rates."""
    return settle_fuel_by_report(trips, rules, *windows).union()


def settle_fuel_by_report(
    trips: Trips, rules: Rules, *windows: WindowColumns
) -> SplitFrame:
    """Like ``settle_fuel``, but keep the trips split by report for downstream steps."""
    classified = _clean_and_split_by_report(trips, rules).transform(
        lambda df: classify_vehicles(df, rules.vehicles)
    )
    return _settle_fuel(
        classified, rules, (_job_row_count_window(), *windows, _adjacent_km_window())
    )


def attach_crew_size(trips: DataFrame) -> DataFrame:
    """Add ``crew_size``: 2 if the job has multiple rows in its report, else 1; null if no job."""
    return _add_crew_size(with_windows(trips, ROW_KEY, _job_row_count_window()))


def assign_distance_bands(
    trips: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Add ``effective_km``, ``is_continuous`` and ``distance_band``.

    A 0 km leg continues in the next row of its table, regardless of the driver.
    """
    return _add_distance_band(
        with_windows(trips, ROW_KEY, _adjacent_km_window()), policy
    )


def award_km_bonus(
    trips: DataFrame, entitlements: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Add ``total_km`` per driver and table, and ``km_bonus`` on each group's first trip."""
    with_totals = with_windows(trips, ROW_KEY, _driver_km_window())
    return _add_km_bonus(attach_entitlements(with_totals, entitlements), policy)


def compute_fuel_bonus_litres(banded_trips: DataFrame, rules: Rules) -> DataFrame:
    """Add the vehicle class, its rates, ``bonus_status`` and the ``litres`` earned."""
    rated_trips = attach_rate_card(
        classify_vehicles(banded_trips, rules.vehicles), rules.rate_card
    )
    return _add_earned_litres(rated_trips, rules.policy)


def recompute_fuel_bonus(rated_trips: DataFrame, policy: Policy) -> DataFrame:
    """Recompute the fuel bonus for settled trips after their rates or readings have changed."""
    return price_bonus(
        split_shared_bonus(_add_earned_litres(rated_trips, policy)), policy.fuel_price
    )


def split_shared_bonus(trips: DataFrame) -> DataFrame:
    """Add ``bonus_litres``: the trip's ``litres``, halved on a shared job."""
    return trips.withColumn("bonus_litres", bonus.crew_share(F.col("litres")))


def price_bonus(trips: DataFrame, fuel_price: Column | float) -> DataFrame:
    """Add ``fuel_bonus``: the value of ``bonus_litres`` in baht."""
    return trips.withColumn("fuel_bonus", F.col("bonus_litres") * fuel_price)


def total_bonus(df: DataFrame) -> DataFrame:
    """Add ``total_bonus``: the sum of the fuel and distance bonuses. It can be negative."""
    return df.withColumn("total_bonus", F.col("fuel_bonus") + F.col("km_bonus"))


def _clean_and_split_by_report(trips: Trips, rules: Rules) -> SplitFrame:
    if isinstance(trips, DataFrame):
        trips = split_hot_keys(conform_trips(trips), "report_id")
    if trips.is_clustered and not all(
        map(is_broadcastable, (rules.vehicles, rules.entitlements))
    ):
        # Joining a rule table too large to broadcast shuffles the trips and loses their bucketing.
        trips = replace(trips, is_clustered=False)
    trips = trips.spread_hot(*TABLE_KEY, F.floor(F.col("row_idx") / _ROWS_PER_RUN))
    return trips.transform(lambda df: clean_trips(df, rules.policy))


def _settle_fuel(
    classified: SplitFrame,
    rules: Rules,
    windows: Sequence[WindowColumns],
    fuel_price: Column | None = None,
) -> SplitFrame:
    policy = rules.policy
    price = F.lit(float(policy.fuel_price))
    if fuel_price is not None:
        price = F.coalesce(fuel_price, price)

    def add_fuel_bonus(df: DataFrame) -> DataFrame:
        # Excluded trips count towards bands and totals, so zero them only after computing those.
        payable = zero_excluded_measures(_add_distance_band(_add_crew_size(df), policy))
        with_litres = _add_earned_litres(
            attach_rate_card(payable, rules.rate_card), policy
        )
        return price_bonus(split_shared_bonus(with_litres), price)

    # All joins that may shuffle are upstream, so the partitioning by report is preserved.
    return (
        classified.stage_hot().with_windows(ROW_KEY, *windows).transform(add_fuel_bonus)
    )


def _add_earned_litres(rated_trips: DataFrame, policy: Policy) -> DataFrame:
    with_status = rated_trips.withColumn("bonus_status", bonus.bonus_status())
    return with_status.withColumn("litres", bonus.earned_litres(policy))


def _job_row_count_window(condition: Column | None = None) -> GroupAggregates:
    weight = F.lit(1) if condition is None else condition.cast("int")
    return GroupAggregates(JOB_KEY, {"job_rows": (F.sum, weight)})


def _add_crew_size(trips: DataFrame) -> DataFrame:
    has_crew = (F.col("job_no") != "") & (F.col("job_rows") > 0)
    crew_size = F.when(has_crew, F.least("job_rows", F.lit(FULL_CREW_SIZE)).cast("int"))
    return trips.withColumn("crew_size", crew_size)


def _adjacent_km_window() -> LagLead:
    return LagLead(TABLE_KEY, ["km", "row_idx"])


def _add_distance_band(trips: DataFrame, policy: Policy) -> DataFrame:
    effective_km = bonus.effective_km(F.col("km"), F.col("next_km"))
    is_continuous = bonus.is_continuous(F.col("km"), F.col("previous_km"))
    return trips.withColumns(
        {
            "is_last_in_table": F.col("next_row_idx").isNull(),
            "effective_km": effective_km,
            "is_continuous": is_continuous,
            "distance_band": bonus.distance_band(effective_km, is_continuous, policy),
        }
    )


def _driver_km_window() -> GroupAggregates:
    aggregates = {"total_km": (F.sum, "km"), "first_row_idx": (F.min, "row_idx")}
    return GroupAggregates((*TABLE_KEY, "driver"), aggregates)


def _add_km_bonus(trips: DataFrame, policy: Policy) -> DataFrame:
    is_first_trip = F.col("row_idx") == F.col("first_row_idx")
    km_bonus = F.when(
        is_first_trip, bonus.distance_bonus_amount(F.col("total_km"), policy)
    ).otherwise(0.0)
    # A null driver means the table has no name column, so its rows can't be attributed to anyone.
    has_driver = F.col("driver").isNotNull()
    return trips.withColumns(
        {
            "total_km": F.when(has_driver, F.col("total_km")),
            "km_bonus": F.when(has_driver, km_bonus),
        }
    )
