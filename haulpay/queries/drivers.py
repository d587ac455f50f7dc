"""Queries about drivers across reports: statements, rankings, crews and profiles."""

from pyspark.sql import DataFrame, SparkSession

from haulpay.analytics import driver_profiles, economy_models, journeys, statements
from haulpay.queries.settlement import SETTLE_TRIPS_SQL, SETTLED_SQL
from haulpay.sources.datasets import load_rules, load_table


def monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and bonuses by driver and month, across all reports."""
    trips = load_table(spark, data_dir, "trips")
    return statements.monthly_statements(trips, load_rules(spark, data_dir))


MONTHLY_STATEMENTS_SQL = f"""
SELECT driver, coalesce(strftime(departed_at, '%Y-%m'), 'undated') AS trip_month,
       count(*) AS trip_count, count(DISTINCT report_id) AS report_count, sum(km) AS km,
       sum(fuel_bonus) AS fuel_bonus, sum(km_bonus) AS km_bonus, sum(total_bonus) AS total_bonus
FROM ({SETTLED_SQL}) WHERE driver <> '' GROUP BY 1, 2
"""


def penalty_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly payouts floored at zero, carrying unpaid penalties forward as debt."""
    return statements.penalty_carry_forward(monthly_statements(spark, data_dir))


# The debt is the drawdown of the running total from its running maximum.
PENALTY_CARRY_FORWARD_SQL = f"""
WITH running AS (
    SELECT driver, trip_month, total_bonus AS earned,
           sum(total_bonus) OVER (PARTITION BY driver ORDER BY trip_month) AS balance
    FROM ({MONTHLY_STATEMENTS_SQL}) WHERE trip_month <> 'undated'
), debts AS (
    SELECT *, greatest(max(balance) OVER (PARTITION BY driver ORDER BY trip_month), 0) - balance
                  AS closing_debt
    FROM running
)
SELECT driver, trip_month, earned,
       lag(closing_debt, 1, 0) OVER (PARTITION BY driver ORDER BY trip_month) AS opening_debt,
       greatest(earned - opening_debt, 0) AS paid, closing_debt
FROM debts
"""


def bonus_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rewards and penalties over a cube of vehicle type, distance band and bonus status."""
    trips = load_table(spark, data_dir, "trips")
    return statements.bonus_breakdown(trips, load_rules(spark, data_dir))


BONUS_BREAKDOWN_SQL = f"""
SELECT coalesce(trip.vehicle_type, '(all)') AS vehicle_type,
       coalesce(trip.distance_band, '(all)') AS distance_band,
       coalesce(trip.bonus_status, '(all)') AS bonus_status, count(*) AS trip_count, sum(km) AS km,
       sum(greatest(fuel_bonus, 0)) AS rewards, sum(least(fuel_bonus, 0)) AS penalties
FROM ({SETTLE_TRIPS_SQL}) trip
GROUP BY CUBE (trip.vehicle_type, trip.distance_band, trip.bonus_status) HAVING count(*) > 0
"""


def driver_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most fuel-efficient drivers per month and vehicle type."""
    trips = load_table(spark, data_dir, "trips")
    return statements.driver_leaderboard(trips, load_rules(spark, data_dir))


DRIVER_LEADERBOARD_SQL = f"""
SELECT trip_month, vehicle_type,
       (row_number() OVER (PARTITION BY trip_month, vehicle_type
                           ORDER BY round(saved_per_100km, 6) DESC, driver))::INT AS place,
       driver, driven AS km, saved_per_100km
FROM (
    SELECT strftime(departed_at, '%Y-%m') AS trip_month, vehicle_type, driver, sum(km) AS driven,
           100 * sum(km / target_rate - km / km_per_l) / sum(km) AS saved_per_100km
    FROM ({SETTLED_SQL})
    WHERE is_measured AND km > 0 AND km_per_l BETWEEN 1 AND 15 AND driver <> ''
          AND departed_at IS NOT NULL
    GROUP BY 1, 2, 3 HAVING driven >= 1000
) QUALIFY place <= 10
"""


def crew_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of drivers whose pay is linked by shared jobs."""
    return journeys.find_crew_groups(load_table(spark, data_dir, "trips"))


def driver_vehicle_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the separate effects of driver skill and vehicle condition on fuel economy."""
    trips = load_table(spark, data_dir, "trips")
    return economy_models.fit_driver_vehicle_effects(trips, load_rules(spark, data_dir))


def cluster_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster drivers into four segments by their performance under the bonus scheme."""
    trips = load_table(spark, data_dir, "trips")
    return driver_profiles.cluster_drivers(trips, load_rules(spark, data_dir))


def suspicious_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each driver for likely abuse of the bonus scheme, and list the reasons."""
    trips = load_table(spark, data_dir, "trips")
    return driver_profiles.score_suspicious_claims(trips, load_rules(spark, data_dir))


def no_reading_overpayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each driver's overpayment for missing readings, based on predicted fuel economy."""
    trips = load_table(spark, data_dir, "trips")
    return economy_models.estimate_no_reading_overpayments(
        trips, load_rules(spark, data_dir)
    )
