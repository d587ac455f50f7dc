"""Queries about vehicles, routes and journeys."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulpay.analytics import economy_models, fleet, journeys
from haulpay.queries.settlement import CLEANED_SQL, SETTLED_SQL
from haulpay.sources.datasets import load_rules, load_table


def economy_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fuel economy outliers per vehicle, which suggest data entry errors or fuel loss."""
    return fleet.economy_outliers(load_table(spark, data_dir, "trips"))


ECONOMY_OUTLIERS_SQL = f"""
SELECT *, median(abs(km_per_l - median_km_per_l)) OVER (PARTITION BY vehicle_no) AS spread
FROM (
    SELECT report_id, table_idx, row_idx, vehicle_no, km_per_l,
           median(km_per_l) OVER (PARTITION BY vehicle_no) AS median_km_per_l
    FROM ({CLEANED_SQL}) WHERE NOT is_excluded AND km > 0 AND km_per_l > 0 AND vehicle_no <> ''
    QUALIFY count(*) OVER (PARTITION BY vehicle_no) >= 10
) QUALIFY abs(km_per_l - median_km_per_l) > 5.1891 * spread
"""


def vehicle_economy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's fuel economy over rolling 28-day windows to detect degradation."""
    return fleet.vehicle_economy_trend(load_table(spark, data_dir, "trips"))


VEHICLE_ECONOMY_TREND_SQL = f"""
WITH used AS (
    SELECT vehicle_no, departed_at::DATE AS driven_on, km, km_per_l FROM ({CLEANED_SQL})
    WHERE NOT is_excluded AND km > 0 AND km_per_l BETWEEN 1 AND 15 AND vehicle_no <> ''
          AND departed_at IS NOT NULL
), aged AS (
    SELECT *, trip_day - driven_on AS age
    FROM (SELECT DISTINCT vehicle_no, driven_on AS trip_day FROM used) JOIN used USING (vehicle_no)
)
SELECT vehicle_no, trip_day, count(*) FILTER (age < 28) AS trips_28d,
       sum(km) FILTER (age < 28) / sum(km / km_per_l) FILTER (age < 28) AS economy_28d,
       sum(km) FILTER (age >= 28) / sum(km / km_per_l) FILTER (age >= 28) AS prior_economy_28d
FROM aged WHERE age BETWEEN 0 AND 55 GROUP BY vehicle_no, trip_day
"""


def route_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fuel economy and penalties by route to identify routes with unfair targets."""
    return fleet.route_fairness(
        load_table(spark, data_dir, "trips"), load_rules(spark, data_dir)
    )


ROUTE_FAIRNESS_SQL = f"""
SELECT origin, destination, vehicle_type, count(*) AS trip_count,
       count(DISTINCT nullif(driver, '')) AS driver_count, median(km_per_l) AS median_km_per_l,
       count(*) FILTER (fuel_bonus < -0.000001) / count(*) AS penalty_share,
       sum(fuel_bonus) AS fuel_bonus
FROM ({SETTLED_SQL}) WHERE is_measured AND km > 0 AND origin <> '' AND destination <> ''
GROUP BY origin, destination, vehicle_type HAVING trip_count >= 5
"""


def fit_fuel_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of trip fuel use on distance for each vehicle."""
    return fleet.fit_fuel_curves(load_table(spark, data_dir, "trips"))


FIT_FUEL_CURVES_SQL = f"""
WITH used AS (
    SELECT vehicle_no, km, fuel_l FROM ({CLEANED_SQL})
    WHERE NOT is_excluded AND vehicle_no <> '' AND fuel_l > 0
          AND km / nullif(fuel_l, 0) BETWEEN 1 AND 15
), curves AS (
    SELECT vehicle_no, count(*) AS trip_count, regr_intercept(fuel_l, km) AS litres_per_trip,
           regr_slope(fuel_l, km) AS litres_per_km
    FROM used GROUP BY vehicle_no HAVING trip_count >= 10 AND count(DISTINCT km) >= 2
)
SELECT curves.*, sqrt(avg((fuel_l - litres_per_trip - litres_per_km * km) ** 2)) AS rmse
FROM curves JOIN used USING (vehicle_no) GROUP BY ALL
"""


def continuous_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct multi-leg journeys from consecutive 0 km rows and the next non-zero row."""
    return journeys.continuous_journeys(load_table(spark, data_dir, "trips"))


CONTINUOUS_JOURNEYS_SQL = f"""
SELECT report_id, table_idx, min(row_idx) AS first_row_idx, max(row_idx) AS last_row_idx,
       count(*) AS leg_count, closed_by IS NOT NULL AS is_closed, last(km ORDER BY row_idx) AS km,
       first(origin ORDER BY row_idx) AS origin, last(destination ORDER BY row_idx) AS destination,
       count(DISTINCT nullif(driver, '')) AS driver_count
FROM (
    SELECT *, km = 0 AS is_leg,
           min(if(km <> 0, row_idx, NULL))
               OVER (PARTITION BY report_id, table_idx ORDER BY row_idx DESC) AS closed_by
    FROM ({CLEANED_SQL})
) GROUP BY report_id, table_idx, closed_by HAVING bool_or(is_leg)
"""


def approx_economy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fuel economy quantiles per vehicle type and distance band, for setting targets."""
    trips = load_table(spark, data_dir, "trips")
    return fleet.approx_economy_quantiles(
        trips, load_table(spark, data_dir, "vehicles")
    )


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct job, driver and vehicle counts per vehicle type, by month and overall."""
    trips = load_table(spark, data_dir, "trips")
    return fleet.approx_distinct_activity(
        trips, load_table(spark, data_dir, "vehicles")
    )


def predict_missing_economy(
    spark: SparkSession, data_dir: str, train_before: date = date(2025, 3, 1)
) -> DataFrame:
    """Predict fuel economy for trips without a valid reading, and for held-out trips with one."""
    trips = load_table(spark, data_dir, "trips")
    vehicles = load_table(spark, data_dir, "vehicles")
    return economy_models.predict_missing_economy(trips, vehicles, train_before)
