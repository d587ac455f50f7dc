"""Fuel economy models. Coefficients are stored as DataFrames so they scale with fleet size."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from math import log
from statistics import geometric_mean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulpay.functions import bonus
from haulpay.operators.cleaning import clean_trips
from haulpay.operators.joins import filter_without_pushdown, lookup_join
from haulpay.operators.lookups import classify_vehicles
from haulpay.operators.ridge import fit_crossed_effects
from haulpay.operators.settlement import (
    FUEL_BONUS_INPUTS,
    recompute_fuel_bonus,
    settle_fuel,
)
from haulpay.rules import STANDARD_POLICY, Policy, Rules
from haulpay.schemas import ROW_KEY
from haulpay.sources.datasets import stage

# Ordered from most general to most specific. Each is fitted on the residuals of the previous ones.
_FACTORS = ("vehicle_type", "distance_step", "vehicle_no", "driver")
_STEPS_PER_DOUBLING = 2
# Pseudo-count that shrinks each effect towards zero, so that a few trips cannot dominate it.
_PRIOR_TRIPS = 2.0


def fit_driver_vehicle_effects(
    trips: DataFrame, rules: Rules, penalty: float = 10.0, tolerance: float = 0.0015
) -> DataFrame:
    """Jointly fit a ``multiplier`` on the target economy for each driver and each vehicle.

    The joint fit keeps driver effects from being confounded with vehicle effects. ``tolerance``
    bounds the relative error of every multiplier.
    """
    economy = F.col("km_per_l")
    samples = (
        settle_fuel(trips, rules)
        .filter(
            bonus.is_measured_haul()
            & bonus.is_plausible_economy(economy)
            & bonus.has_driver_name()
        )
        .withColumnRenamed("vehicle_no", "vehicle")
        .withColumn("log_ratio", F.log(economy / F.col("target_rate")))
    )
    return fit_crossed_effects(
        samples, ("vehicle", "driver"), "log_ratio", penalty, tolerance
    ).select(
        F.col("factor").alias("entity_kind"),
        F.col("level").alias("entity"),
        F.col("sample_count").alias("trip_count"),
        F.exp("effect").alias("multiplier"),
    )


@dataclass(frozen=True)
class EconomyModel:
    """Model km per litre as a fleet average times class, distance, vehicle and driver factors.

    Expects cleaned, classified trips. Factor levels unseen in training have no effect.
    """

    log_average: float
    effects: Sequence[DataFrame]

    @classmethod
    def fit(cls, trips: DataFrame) -> "EconomyModel":
        """Fit the model in a single pass over trips with valid readings."""
        group_stats = stage(
            _with_distance_step(trips)
            .groupBy(*_FACTORS)
            .agg(F.count("*").alias("n"), F.sum(F.log("km_per_l")).alias("total"))
        )
        log_average = group_stats.agg(F.sum("total") / F.sum("n")).first()[0]
        if log_average is None:
            log_average = log(geometric_mean(bonus.PLAUSIBLE_ECONOMY_RANGE))
        residual_sum = F.sum(F.col("total") - F.col("n") * F.col("log_economy"))
        effect = (residual_sum / (F.sum("n") + _PRIOR_TRIPS)).alias("effect")
        model = cls(log_average, ())
        for factor in _FACTORS:
            effects = stage(model._log_economy(group_stats).groupBy(factor).agg(effect))
            model = cls(log_average, (*model.effects, effects))
        return model

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_km_per_l``, clipped to the plausible range. Input readings are ignored."""
        lower_bound, upper_bound = map(F.lit, bonus.PLAUSIBLE_ECONOMY_RANGE)
        economy = F.least(F.greatest(F.exp("log_economy"), lower_bound), upper_bound)
        scored = self._log_economy(_with_distance_step(trips))
        return scored.select(*trips.columns, economy.alias("predicted_km_per_l"))

    def _log_economy(self, rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("log_economy", F.lit(self.log_average))
        adjusted = F.col("log_economy") + F.zeroifnull("effect")
        for factor, effects in zip(_FACTORS, self.effects, strict=False):
            rows = lookup_join(rows, effects, [factor]).withColumn(
                "log_economy", adjusted
            )
        return rows


def _with_distance_step(trips: DataFrame) -> DataFrame:
    return trips.withColumn(
        "distance_step", F.floor(F.log2("km") * _STEPS_PER_DOUBLING)
    )


def predict_missing_economy(
    trips: DataFrame,
    vehicles: DataFrame,
    train_before: date,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Train on valid readings before ``train_before`` and predict economy for all other hauls.

    ``trip_role`` is ``missing`` for trips without a valid reading, and ``test`` for trips whose
    reading can be used to evaluate the prediction.
    """
    cleaned = clean_trips(trips, policy)
    has_valid_reading = bonus.is_plausible_economy(F.col("km_per_l"))
    is_training = F.coalesce(
        has_valid_reading & (F.to_date("departed_at") < train_before), F.lit(False)
    )
    training_trips, scoring_trips = (
        classify_vehicles(
            filter_without_pushdown(cleaned, bonus.is_haul() & in_split), vehicles
        )
        for in_split in (is_training, ~is_training)
    )
    predicted = EconomyModel.fit(training_trips).predict(scoring_trips)
    role = F.when(has_valid_reading, "test").otherwise("missing").alias("trip_role")
    return predicted.select(*ROW_KEY, role, "predicted_km_per_l")


def estimate_no_reading_overpayments(trips: DataFrame, rules: Rules) -> DataFrame:
    """Per driver, compare the bonus paid on trips with no reading to the bonus at imputed economy.

    The model is trained on all valid readings. Trips with no driver name are grouped under ``""``.
    """
    rated = stage(
        settle_fuel(trips, rules)
        .filter(F.col("bonus_status").isin(*bonus.RATED_STATUSES) & (F.col("km") > 0))
        .select(
            *FUEL_BONUS_INPUTS, "vehicle_type", "vehicle_no", "driver", "fuel_bonus"
        )
    )
    model = EconomyModel.fit(
        rated.filter(bonus.is_plausible_economy(F.col("km_per_l")))
    )
    imputed = (
        model.predict(rated.filter(F.col("km_per_l") <= 0))
        .withColumn("km_per_l", F.col("predicted_km_per_l"))
        .withColumnRenamed("fuel_bonus", "paid_bonus")
    )
    return (
        recompute_fuel_bonus(imputed, rules.policy)
        .fillna({"driver": ""})
        .groupBy("driver")
        .agg(
            F.count("*").alias("no_reading_trips"),
            F.sum("paid_bonus").alias("paid_bonus"),
            F.sum("fuel_bonus").alias("expected_bonus"),
        )
        .withColumn("overpaid", F.col("paid_bonus") - F.col("expected_bonus"))
    )
