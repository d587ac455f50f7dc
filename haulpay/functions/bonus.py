"""Bonus formulas as column expressions over cleaned trip columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulpay.rules import Policy

MEASURED_STATUSES = ("above_target", "between", "below_baseline")
RATED_STATUSES = ("no_reading", *MEASURED_STATUSES)

# Tolerance in baht: amounts that differ by no more than this are treated as equal.
HALF_SATANG = 0.005

# Fuel economy values outside this range, in km per litre, are treated as data entry errors.
PLAUSIBLE_ECONOMY_RANGE = (1.0, 15.0)

# Floating-point tolerances, far below the precision of any value entered in a report.
_BAHT_EPSILON = 1e-6
_KM_EPSILON = 1e-9


def effective_km(km: Column, next_km: Column) -> Column:
    """Return the distance used for banding. A 0 km leg uses the next trip's distance."""
    return F.when(km == 0, F.coalesce(next_km, F.lit(0.0))).otherwise(km)


def is_continuous(km: Column, previous_km: Column) -> Column:
    """Return whether the trip is a 0 km leg or follows one."""
    return (km == 0) | previous_km.eqNullSafe(0.0)


def distance_band(km: Column, continuous: Column, policy: Policy) -> Column:
    """Return the rate card band for a distance. Upper bounds are inclusive."""
    return (
        F.when(km > policy.long_km, "long")
        .when(km > policy.medium_km, "medium")
        .when(continuous, "short_cont")
        .otherwise("short")
    )


def has_usable_rates() -> Column:
    """Return whether ``baseline_rate`` and ``target_rate`` are both set and positive. Never null."""
    return F.coalesce(
        (F.col("baseline_rate") > 0) & (F.col("target_rate") > 0), F.lit(False)
    )


def bonus_status() -> Column:
    """Classify a trip joined to its rates by the first matching fuel bonus rule."""
    economy = F.col("km_per_l")
    return (
        F.when(F.col("is_excluded"), "excluded")
        .when(economy.isNull(), "no_rate_column")
        .when(F.col("km") == 0, "zero_km")
        .when(F.col("on_rate_card").isNull(), "unknown_vehicle")
        .when(~has_usable_rates(), "no_target")
        .when(economy <= 0, "no_reading")
        .when(economy > F.col("target_rate"), "above_target")
        .when(economy > F.col("baseline_rate"), "between")
        .otherwise("below_baseline")
    )


def litres_at(rate: str) -> Column:
    """Return the litres the trip consumes at the fuel economy in column ``rate``."""
    return F.try_divide("km", rate)


def tier_litres(
    baseline: Column, target: Column, used: Column, policy: Policy
) -> dict[str, Column]:
    """Return the bonus litres for each rated status, given the baseline, target and used volumes.

    A missing reading counts as no fuel used. Fuel used beyond the target is deducted in full, so
    a trip that beats the baseline can still incur a penalty.
    """
    share = policy.saving_share
    return {
        "no_reading": target,
        "above_target": (baseline - target) * share
        + (target - used) * policy.beyond_target_share,
        "between": (baseline - used) * share - (used - target),
        "below_baseline": target - used,
    }


def earned_litres(policy: Policy) -> Column:
    """Return the litres saved (negative if owed) under ``bonus_status``, before any crew split."""
    volumes = map(litres_at, ("baseline_rate", "target_rate", "km_per_l"))
    tiers = tier_litres(*volumes, policy)
    status = F.col("bonus_status")
    return F.coalesce(
        *(F.when(status == name, tiers[name]) for name in tiers), F.lit(0.0)
    )


def crew_share(amount: Column) -> Column:
    """Return one row's share of a trip's reward or penalty, halved for a shared job."""
    return amount * F.when(F.col("crew_size") == 2, 0.5).otherwise(1.0)


def exceeds_km(total_km: Column, threshold: Column | float) -> Column:
    """Return whether a summed distance is strictly above a threshold.

    Distances that add up to exactly the threshold can exceed it in floating point, depending on
    summation order. The tolerance prevents that rounding error from triggering a bonus.
    """
    return total_km > threshold + _KM_EPSILON


def distance_bonus_amount(total_km: Column, policy: Policy) -> Column:
    """Return the entitlement ``amount`` if the total distance exceeds the threshold, else 0."""
    return F.coalesce(
        F.when(exceeds_km(total_km, policy.award_km), F.col("amount")), F.lit(0.0)
    )


def has_driver_name() -> Column:
    """Return whether the driver name is neither null nor empty. Never null."""
    return F.col("driver").isNotNull() & (F.col("driver") != "")


def is_haul() -> Column:
    """Return whether the trip is not excluded and has a positive distance."""
    return ~F.col("is_excluded") & (F.col("km") > 0)


def is_measured_haul() -> Column:
    """Return whether the trip has a positive distance and was settled on an actual reading."""
    return F.col("bonus_status").isin(*MEASURED_STATUSES) & (F.col("km") > 0)


def is_plausible_economy(km_per_l: Column) -> Column:
    """Return whether a fuel economy is within the plausible range for a truck."""
    return km_per_l.between(*PLAUSIBLE_ECONOMY_RANGE)


def is_penalised() -> Column:
    """Return whether the trip's fuel bonus is negative beyond floating-point tolerance."""
    return F.col("fuel_bonus") < -_BAHT_EPSILON
