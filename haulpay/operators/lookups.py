"""Join trips to the rule tables. None of these joins adds or duplicates trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulpay.functions.bonus import has_driver_name
from haulpay.operators.cleaning import normalize_names
from haulpay.operators.joins import lookup_join
from haulpay.schemas import RATE_CARD_KEY
from haulpay.session import is_broadcastable

UNKNOWN_CLASS = "unknown"


def classify_vehicles(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Add ``vehicle_type`` from the lowest-``priority`` exact fleet number match, or ``unknown``."""
    preferred_type = F.min(F.struct("priority", "vehicle_type"))["vehicle_type"]
    vehicle_types = vehicles.groupBy("vehicle_no").agg(
        preferred_type.alias("vehicle_type")
    )
    return lookup_join(trips, vehicle_types, ["vehicle_no"]).fillna(
        {"vehicle_type": UNKNOWN_CLASS}
    )


def attach_rate_card(trips: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Add the rates for each trip's vehicle class and band, overwriting any existing rates.

    ``on_rate_card`` is true if the rate card has a matching entry, and null otherwise.
    """
    rates = rate_card.select(*RATE_CARD_KEY, "baseline_rate", "target_rate")
    return lookup_join(
        trips, rates.withColumn("on_rate_card", F.lit(True)), RATE_CARD_KEY
    )


def attach_entitlements(trips: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Add the distance bonus ``amount`` for each trip's driver, or null for unlisted drivers."""
    return lookup_join(trips, _get_latest_entitlements(entitlements), ["driver"])


def attach_class_and_entitlement(
    trips: DataFrame, vehicles: DataFrame, entitlements: DataFrame
) -> DataFrame:
    """Apply both lookups, shuffling the trips at most once regardless of lookup table size."""
    if is_broadcastable(vehicles) or is_broadcastable(entitlements):
        return attach_entitlements(classify_vehicles(trips, vehicles), entitlements)
    key_pairs = trips.select("vehicle_no", "driver").distinct()
    combined_lookup = attach_entitlements(
        classify_vehicles(key_pairs, vehicles), entitlements
    )
    return lookup_join(trips, combined_lookup, key_pairs.columns)


def get_named_entitlements(entitlements: DataFrame) -> DataFrame:
    """Return each listed driver's distance bonus ``amount``, excluding blank names."""
    return _get_latest_entitlements(entitlements).filter(has_driver_name())


def _get_latest_entitlements(entitlements: DataFrame) -> DataFrame:
    """Deduplicate by normalised driver name, keeping the amount from the latest entry."""
    latest_amount = F.max_by("amount", "entry_id").alias("amount")
    return normalize_names(entitlements).groupBy("driver").agg(latest_amount)
