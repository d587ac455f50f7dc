"""Queries that audit fuel bonus and distance bonus payouts."""

from pyspark.sql import DataFrame, SparkSession

from haulpay.analytics import distance_bonus, pay_audits
from haulpay.queries.settlement import (
    BAND_SQL,
    CLEANED_SQL,
    DRIVER_SUMMARY_SQL,
    ENTITLED_SQL,
    LITRES_SQL,
    SETTLE_TRIPS_SQL,
    SETTLED_SQL,
)
from haulpay.sources.datasets import load_rules, load_table


def reconcile_detail_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each report's detail and summary totals, breaking down the difference by cause."""
    trips = load_table(spark, data_dir, "trips")
    return pay_audits.reconcile_detail_summary(trips, load_rules(spark, data_dir))


RECONCILE_DETAIL_SUMMARY_SQL = f"""
SELECT report_id, sum(paid) AS detail_total, coalesce(max(summary_total), 0) AS summary_total,
       sum(if(driver <> '', 0, paid)) AS unnamed_bonus,
       sum(if(driver <> '' AND table_idx < last_table_idx, km_bonus, 0)) AS dropped_km_bonus
FROM (
    SELECT *, fuel_bonus + coalesce(km_bonus, 0) AS paid,
           max(table_idx) OVER (PARTITION BY report_id, driver) AS last_table_idx
    FROM ({SETTLE_TRIPS_SQL})
) LEFT JOIN (
    SELECT report_id, sum(total_bonus) AS summary_total FROM ({DRIVER_SUMMARY_SQL}) GROUP BY 1
) USING (report_id)
GROUP BY report_id
"""


def no_reading_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drivers paid for the full target fuel volume because an economy reading is missing."""
    trips = load_table(spark, data_dir, "trips")
    return pay_audits.no_reading_payouts(trips, load_rules(spark, data_dir))


NO_READING_PAYOUTS_SQL = f"""
SELECT coalesce(driver, '') AS driver, count(*) FILTER (NOT is_measured) AS no_reading_trips,
       sum(fuel_bonus) FILTER (NOT is_measured) AS no_reading_bonus, count(*) AS rated_trips,
       no_reading_trips / rated_trips AS no_reading_share,
       count(DISTINCT report_id) FILTER (NOT is_measured) AS report_count
FROM ({SETTLED_SQL}) WHERE is_measured OR bonus_status = 'no_reading'
GROUP BY 1 HAVING no_reading_trips > 0
"""


def crew_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs whose bonus was halved but that are not exactly two rows by two distinct drivers."""
    trips = load_table(spark, data_dir, "trips")
    return pay_audits.crew_split_audit(trips, load_rules(spark, data_dir))


CREW_SPLIT_AUDIT_SQL = f"""
SELECT report_id, job_no, if(count(*) > 2, 'more_than_two_rows', 'not_two_drivers') AS problem,
       count(*) AS trip_count, count(DISTINCT nullif(driver, '')) AS driver_count,
       sum(fuel_bonus) AS paid_bonus, paid_bonus * 2 / trip_count AS even_split_bonus
FROM ({SETTLE_TRIPS_SQL}) WHERE job_no <> '' GROUP BY report_id, job_no
HAVING trip_count > 2 OR (trip_count = 2 AND driver_count < 2)
"""


def jobs_paid_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs settled for the same driver in more than one report."""
    trips = load_table(spark, data_dir, "trips")
    return pay_audits.jobs_paid_twice(trips, load_rules(spark, data_dir))


JOBS_PAID_TWICE_SQL = f"""
SELECT job_no, driver, count(DISTINCT report_id) AS report_count, count(*) AS trip_count,
       first_report_id, sum(fuel_bonus) FILTER (report_id <> first_report_id) AS repeat_bonus
FROM (
    SELECT *, first(report_id) OVER (PARTITION BY job_no, driver ORDER BY loaded_at, report_id)
                  AS first_report_id
    FROM ({SETTLED_SQL}) WHERE job_no <> '' AND driver <> ''
) GROUP BY job_no, driver, first_report_id HAVING report_count > 1
"""


def continuation_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose distance band, and thus pay, depends on another driver's or vehicle's row."""
    trips = load_table(spark, data_dir, "trips")
    return pay_audits.continuation_crossovers(trips, load_rules(spark, data_dir))


CONTINUATION_CROSSOVERS_SQL = f"""
WITH own AS (
    SELECT report_id, table_idx, row_idx, is_excluded, km, km_per_l,
           CASE WHEN km <> 0 THEN km
                WHEN lead(driver) OVER w IS NOT DISTINCT FROM driver
                     AND lead(vehicle_no) OVER w = vehicle_no THEN lead(km) OVER w
                ELSE 0 END AS effective_km,
           km = 0 OR (lag(km) OVER w = 0 AND lag(vehicle_no) OVER w = vehicle_no
                      AND lag(driver) OVER w IS NOT DISTINCT FROM driver) AS is_continuous
    FROM ({CLEANED_SQL}) WINDOW w AS (PARTITION BY report_id, table_idx ORDER BY row_idx)
), compared AS (
    SELECT own.*, {BAND_SQL} AS own_band, vehicle_type, distance_band, crew_size, fuel_bonus
    FROM own JOIN ({SETTLE_TRIPS_SQL}) USING (report_id, table_idx, row_idx)
)
SELECT report_id, table_idx, row_idx, distance_band, own_band, fuel_bonus,
       ({LITRES_SQL}) / coalesce(crew_size, 1) * 30 AS own_fuel_bonus
FROM compared LEFT JOIN (
    SELECT vehicle_type, distance_band AS own_band, baseline_rate, target_rate FROM rate_card
) USING (vehicle_type, own_band)
WHERE own_band <> distance_band
"""


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Draw a deterministic 2% sample of paid or penalised trips, stratified by report."""
    trips = load_table(spark, data_dir, "trips")
    return pay_audits.draw_audit_sample(trips, load_rules(spark, data_dir), seed)


def km_bonus_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how split tables and excluded trips affect each entitled driver's distance bonus."""
    trips = load_table(spark, data_dir, "trips")
    return distance_bonus.km_bonus_audit(
        trips, load_table(spark, data_dir, "entitlements")
    )


ENTITLED_DISTANCES_SQL = f"""
SELECT report_id, table_idx, driver, amount, sum(km) AS total_km,
       sum(km) FILTER (NOT is_excluded) AS regular_km,
       table_idx = max(table_idx) OVER (PARTITION BY report_id, driver) AS is_last
FROM ({CLEANED_SQL}) JOIN ({ENTITLED_SQL}) USING (driver)
WHERE driver <> '' GROUP BY report_id, table_idx, driver, amount
"""
KM_BONUS_AUDIT_SQL = f"""
SELECT report_id, driver, sum(total_km) AS report_km,
       amount * count(*) FILTER (total_km > 5000) AS detail_bonus,
       amount * count(*) FILTER (total_km > 5000 AND is_last) AS summary_bonus,
       if(report_km > 5000, amount, 0) AS pooled_bonus,
       amount * count(*) FILTER (regular_km > 5000) AS strict_bonus
FROM ({ENTITLED_DISTANCES_SQL}) GROUP BY report_id, driver, amount
"""


def entitlement_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise distance bonus usage and cost per entitled driver.

    Includes drivers who have no trips or never qualify.
    """
    trips = load_table(spark, data_dir, "trips")
    return distance_bonus.entitlement_usage(
        trips, load_table(spark, data_dir, "entitlements")
    )


ENTITLEMENT_USAGE_SQL = f"""
SELECT driver, amount, count(table_idx) AS tables_driven,
       count(*) FILTER (total_km > 5000) AS tables_qualified, max(total_km) AS best_km,
       amount * count(*) FILTER (total_km > 5000 AND is_last) AS paid_bonus
FROM ({ENTITLED_SQL}) LEFT JOIN ({ENTITLED_DISTANCES_SQL}) USING (driver, amount)
WHERE driver <> '' GROUP BY driver, amount
"""


def km_threshold_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute what the distance bonus would cost at thresholds from 3000 to 8000 km."""
    trips = load_table(spark, data_dir, "trips")
    return distance_bonus.km_threshold_costs(
        trips, load_table(spark, data_dir, "entitlements")
    )


KM_THRESHOLD_COSTS_SQL = f"""
SELECT threshold_km::INT AS threshold_km, count(driver) AS award_count,
       count(DISTINCT driver) AS driver_count, coalesce(sum(amount), 0) AS detail_cost,
       coalesce(sum(amount) FILTER (is_last), 0) AS summary_cost
FROM generate_series(3000, 8000, 500) AS thresholds(threshold_km)
LEFT JOIN ({ENTITLED_DISTANCES_SQL}) ON total_km > threshold_km
GROUP BY 1
"""
