"""Vehicle and route analytics computed from trips, independent of the driver."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulpay.functions import bonus
from haulpay.functions.aggregates import sum_columns
from haulpay.functions.dates import month_label
from haulpay.functions.text import null_if_empty
from haulpay.operators.cleaning import clean_trips, normalize_names
from haulpay.operators.joins import filter_without_pushdown, lookup_found
from haulpay.operators.lookups import classify_vehicles
from haulpay.operators.medians import compute_exact_medians
from haulpay.operators.settlement import assign_distance_bands, settle_fuel
from haulpay.rules import STANDARD_POLICY, Policy, Rules
from haulpay.schemas import ROW_KEY, RATE_CARD_KEY
from haulpay.sources.datasets import stage

# 3.5 standard deviations of a normal distribution, expressed in median absolute deviations (MAD).
OUTLIER_MAD_MULTIPLIER = 5.1891

_TREND_DAYS = 28
# These give a 0.1% rank error for quantiles and a 0.8% standard error for distinct counts.
_QUANTILE_ACCURACY = 1000
_SKETCH_BITS = 14


def economy_outliers(
    trips: DataFrame, policy: Policy = STANDARD_POLICY, min_trips: int = 10
) -> DataFrame:
    """Return outlier readings, based on each vehicle's median and median absolute deviation."""
    economy = F.col("km_per_l")
    is_eligible = bonus.is_haul() & (economy > 0) & (F.col("vehicle_no") != "")
    hauls = filter_without_pushdown(clean_trips(trips, policy), is_eligible)
    readings = hauls.select(*ROW_KEY, "vehicle_no", "km_per_l")
    counts = stage(readings.groupBy("vehicle_no", "km_per_l").count())
    medians = compute_exact_medians(
        counts, ["vehicle_no"], "km_per_l", "median_km_per_l", min_trips
    )
    vehicle_cols = ("vehicle_no", "median_km_per_l")
    deviation = F.abs(economy - F.col("median_km_per_l"))
    deviations = stage(
        lookup_found(counts, medians, ["vehicle_no"])
        .groupBy(*vehicle_cols, deviation.alias("deviation"))
        .agg(*sum_columns("count"))
    )
    mad_by_vehicle = compute_exact_medians(
        deviations, vehicle_cols, "deviation", "spread"
    )
    readings_with_mad = lookup_found(readings, mad_by_vehicle, ["vehicle_no"])
    return readings_with_mad.filter(
        deviation > OUTLIER_MAD_MULTIPLIER * F.col("spread")
    )


def vehicle_economy_trend(
    trips: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return rolling economy for the last 28 days and the prior 28, per vehicle and day driven.

    The windows run over daily totals, so their size is bounded by the number of days.
    """
    vehicle_window = Window.partitionBy("vehicle_no").orderBy(F.unix_date("trip_day"))
    recent_window = vehicle_window.rangeBetween(1 - _TREND_DAYS, 0)
    prior_window = vehicle_window.rangeBetween(1 - 2 * _TREND_DAYS, -_TREND_DAYS)
    is_eligible = (
        bonus.is_haul()
        & bonus.is_plausible_economy(F.col("km_per_l"))
        & (F.col("vehicle_no") != "")
    )
    return (
        filter_without_pushdown(
            clean_trips(trips, policy), is_eligible & F.col("departed_at").isNotNull()
        )
        .groupBy("vehicle_no", F.col("departed_at").cast("date").alias("trip_day"))
        .agg(
            F.count("*").alias("trips"),
            F.sum("km").alias("km"),
            F.sum(bonus.litres_at("km_per_l")).alias("litres"),
        )
        .select(
            "vehicle_no",
            "trip_day",
            F.sum("trips").over(recent_window).alias("trips_28d"),
            (
                F.sum("km").over(recent_window) / F.sum("litres").over(recent_window)
            ).alias("economy_28d"),
            (F.sum("km").over(prior_window) / F.sum("litres").over(prior_window)).alias(
                "prior_economy_28d"
            ),
        )
    )


def route_fairness(trips: DataFrame, rules: Rules, min_trips: int = 5) -> DataFrame:
    """Return the median economy and share of penalised trips per route and vehicle class.

    If most drivers on a route are penalised, the target is the more likely cause.
    """
    route_key = ("origin", "destination", "vehicle_type")
    has_route = (F.col("origin") != "") & (F.col("destination") != "")
    measured = stage(
        settle_fuel(trips, rules)
        .filter(bonus.is_measured_haul() & has_route)
        .select(*route_key, "driver", "km_per_l", "fuel_bonus")
    )
    route_stats = measured.groupBy(*route_key).agg(
        F.count("*").alias("trip_count"),
        F.count_distinct(null_if_empty("driver")).alias("driver_count"),
        F.avg(bonus.is_penalised().cast("int")).alias("penalty_share"),
        F.sum("fuel_bonus").alias("fuel_bonus"),
    )
    counts = measured.groupBy(*route_key, "km_per_l").count()
    medians = compute_exact_medians(
        counts, route_key, "km_per_l", "median_km_per_l", min_trips
    )
    return route_stats.join(medians, list(route_key)).select(
        *route_key,
        "trip_count",
        "driver_count",
        "median_km_per_l",
        "penalty_share",
        "fuel_bonus",
    )


def fit_fuel_curves(
    trips: DataFrame, policy: Policy = STANDARD_POLICY, min_trips: int = 10
) -> DataFrame:
    """Fit a linear regression of litres filled on distance for each vehicle."""
    km, fuel = F.col("km"), F.col("fuel_l")
    is_valid = (
        ~F.col("is_excluded")
        & (fuel > 0)
        & bonus.is_plausible_economy(F.try_divide(km, fuel))
    )
    samples = filter_without_pushdown(
        clean_trips(trips, policy), is_valid & (F.col("vehicle_no") != "")
    )
    curve_cols = ("vehicle_no", "trip_count", "litres_per_trip", "litres_per_km")
    curves = (
        samples.groupBy("vehicle_no")
        .agg(
            F.count("*").alias("trip_count"),
            F.regr_intercept(fuel, km).alias("litres_per_trip"),
            F.regr_slope(fuel, km).alias("litres_per_km"),
            (F.min(km) < F.max(km)).alias("km_varies"),
        )
        .filter((F.col("trip_count") >= min_trips) & F.col("km_varies"))
    )
    # Residuals need a second pass: using moments causes catastrophic cancellation for a close fit.
    residual = fuel - F.col("litres_per_trip") - F.col("litres_per_km") * km
    fitted = lookup_found(samples, curves, ["vehicle_no"])
    return fitted.groupBy(*curve_cols).agg(
        F.sqrt(F.avg(residual * residual)).alias("rmse")
    )


def approx_economy_quantiles(
    trips: DataFrame, vehicles: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of economy per vehicle class and distance band."""
    quantiles = F.percentile_approx("km_per_l", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    banded = assign_distance_bands(clean_trips(trips, policy), policy)
    return (
        classify_vehicles(
            banded.filter(bonus.is_haul() & (F.col("km_per_l") > 0)), vehicles
        )
        .groupBy(*RATE_CARD_KEY)
        .agg(
            F.count("*").alias("trip_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p10", "p50", "p90"))
            ),
        )
    )


def approx_distinct_activity(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Estimate distinct jobs, drivers and vehicles per class and month, with an ``all`` rollup."""
    source_cols = {
        "approx_jobs": "job_no",
        "approx_drivers": "driver",
        "approx_vehicles": "vehicle_no",
    }

    def build_sketch(name: str) -> Column:
        return F.hll_sketch_agg(null_if_empty(source_cols[name]), _SKETCH_BITS).alias(
            name
        )

    def estimate_distinct(name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)

    return (
        classify_vehicles(normalize_names(trips), vehicles)
        .groupBy("vehicle_type", month_label(F.col("departed_at")).alias("trip_month"))
        .agg(F.count("*").alias("trip_count"), *map(build_sketch, source_cols))
        .withColumn("trip_month", F.explode(F.array("trip_month", F.lit("all"))))
        .groupBy("vehicle_type", "trip_month")
        .agg(*sum_columns("trip_count"), *map(estimate_distinct, source_cols))
    )
