"""Bonus scheme configuration: policy parameters and the three lookup tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame

from haulpay.report_format import HEADER_ALIASES
from haulpay.schemas import RATE_CARD_KEY, require_columns

DISTANCE_BANDS = ("short_cont", "short", "medium", "long")

# Origins of trips that earn no fuel bonus: training, at the service centre, under repair,
# broken down, and two named sites.
EXCLUSION_TERMS = ("รถฝึก", "รถเข้าศูนย์", "รถซ่อม", "รถเสีย", "AAT TOY", "FTM TOY")


@dataclass(frozen=True)
class Policy:
    """Scalar parameters of the bonus scheme.

    Attributes:
        fuel_price: Default price in baht per litre, used when a report does not specify one.
        medium_km: Trips above this distance are in the medium band.
        long_km: Trips above this distance are in the long band.
        award_km: A driver's total distance in one table must exceed this for the distance bonus.
        saving_share: Fraction of the fuel saved between baseline and target that is paid out.
        beyond_target_share: Fraction of the fuel saved beyond the target that is paid out.
        exclusion_terms: A trip whose origin contains one of these earns no fuel bonus.
    """

    fuel_price: float = 30.0
    medium_km: float = 350.0
    long_km: float = 800.0
    award_km: float = 5000.0
    saving_share: float = 0.75
    beyond_target_share: float = 0.5
    exclusion_terms: tuple[str, ...] = EXCLUSION_TERMS


STANDARD_POLICY = Policy()


@dataclass(frozen=True)
class Rules:
    """Lookup tables and configuration required to settle trips.

    Attributes:
        vehicles: Vehicle type lookup. For duplicate vehicle numbers, the lowest priority value wins.
        rate_card: Baseline and target km per litre, one row per vehicle type and distance band.
        entitlements: Distance bonus amounts. For duplicate driver names, the latest entry wins.
        policy: Thresholds, payout shares and the default fuel price.
        header_aliases: Mapping of header variants to canonical headers, from ``resolve_aliases``.
    """

    vehicles: DataFrame
    rate_card: DataFrame
    entitlements: DataFrame
    policy: Policy = STANDARD_POLICY
    header_aliases: Mapping[str, str] | DataFrame = field(
        default_factory=HEADER_ALIASES.copy
    )

    def __post_init__(self) -> None:
        require_columns(
            self.vehicles, ("vehicle_no", "vehicle_type", "priority"), "vehicles"
        )
        require_columns(
            self.rate_card,
            (*RATE_CARD_KEY, "baseline_rate", "target_rate"),
            "rate_card",
        )
        require_columns(
            self.entitlements, ("entry_id", "driver", "amount"), "entitlements"
        )

    def at_price(self, fuel_price: float | None) -> Self:
        """Return a copy with the given fuel price, or ``self`` if ``fuel_price`` is None."""
        if fuel_price is None:
            return self
        return replace(self, policy=replace(self.policy, fuel_price=fuel_price))
