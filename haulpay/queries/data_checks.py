"""Data quality queries for the trips and the rule tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulpay.analytics import data_checks
from haulpay.plans import exports
from haulpay.queries.settlement import (
    CLEAN_TRIPS_SQL,
    CLEANED_SQL,
    FUEL_BONUS_LITRES_SQL,
    WHITE_SPACE_SQL,
    clean_numeric_text_sql,
    normalize_name_sql,
    parse_number_sql,
)
from haulpay.schemas import ROW_KEY
from haulpay.sources.datasets import load_rules, load_table, create_scratch_folder

_UPPER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
_LOWER = "'abcdefghijklmnopqrstuvwxyz'"


def validate_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write invalid trips with their raw values for review, and return one row per trip problem."""
    trips = load_table(spark, data_dir, "trips")
    invalid_trips = exports.write_faulty_trips(
        trips, output or create_scratch_folder(spark)
    )
    return invalid_trips.select(*ROW_KEY, F.explode("problems").alias("problem"))


def _is_unparseable_sql(column: str) -> str:
    return f"{clean_numeric_text_sql(column)} <> '' AND {parse_number_sql(column, 'NULL')} IS NULL"


VALIDATE_TRIPS_SQL = f"""
WITH raw AS (
    SELECT *, row_number() OVER (
        PARTITION BY report_id, table_idx, driver, job_no, vehicle_no, origin, km, km_per_l, fuel_l
        ORDER BY row_idx) AS copy_no
    FROM trips
), checked AS (
    SELECT report_id, table_idx, row_idx, unnest([
        if({_is_unparseable_sql("raw.km")}, 'bad_km', NULL),
        if({_is_unparseable_sql("raw.km_per_l")}, 'bad_km_per_l', NULL),
        if({_is_unparseable_sql("raw.fuel_l")}, 'bad_fuel_l', NULL),
        if(trip.km < 0, 'negative_km', NULL),
        if(coalesce(trip.driver, '') = '', 'no_driver', NULL),
        if(job_no = '', 'no_job', NULL),
        if(trip.km > 0 AND trip.km_per_l > 0 AND trip.fuel_l > 0
           AND abs(trip.km / nullif(trip.km_per_l, 0) - trip.fuel_l) > trip.fuel_l / 10 + 0.000001,
           'fuel_mismatch', NULL),
        if(copy_no > 1, 'repeated_line', NULL)]) AS problem
    FROM raw JOIN ({CLEAN_TRIPS_SQL}) trip USING (report_id, table_idx, row_idx)
)
SELECT * FROM checked WHERE problem IS NOT NULL
"""


def check_rule_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting, missing or invalid rule table entries and count the affected trips."""
    trips = load_table(spark, data_dir, "trips")
    return data_checks.check_rule_tables(trips, load_rules(spark, data_dir))


CHECK_RULE_TABLES_SQL = f"""
WITH problems AS (
    SELECT 'vehicle' AS topic, 'vehicle_conflict' AS problem, vehicle_no AS subject
    FROM vehicles GROUP BY subject HAVING count(DISTINCT vehicle_type) > 1
    UNION ALL
    SELECT 'driver', 'entitlement_conflict', {normalize_name_sql("driver")} AS subject
    FROM entitlements GROUP BY subject HAVING count(DISTINCT amount) > 1
    UNION ALL
    SELECT 'rate',
           CASE WHEN baseline_rate IS NULL THEN 'missing_rate'
                WHEN least(baseline_rate, coalesce(target_rate, 0)) <= 0 THEN 'unusable_rate'
                WHEN target_rate <= baseline_rate THEN 'target_not_above_baseline' END,
           vehicle_type || '/' || distance_band
    FROM (
        SELECT vehicle_type, unnest(['short_cont', 'short', 'medium', 'long']) AS distance_band
        FROM (SELECT vehicle_type FROM vehicles UNION SELECT vehicle_type FROM rate_card)
    ) LEFT JOIN rate_card USING (vehicle_type, distance_band)
), mentions AS (
    SELECT 'vehicle' AS topic, vehicle_no AS subject, row_idx FROM trips
    UNION ALL
    SELECT 'driver', driver, row_idx FROM ({CLEANED_SQL})
    UNION ALL
    SELECT 'rate', vehicle_type || '/' || distance_band, row_idx FROM ({FUEL_BONUS_LITRES_SQL})
)
SELECT problem, subject, count(row_idx) AS trip_count
FROM problems LEFT JOIN mentions USING (topic, subject)
WHERE problem IS NOT NULL GROUP BY problem, subject
"""


def unknown_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlisted vehicle numbers, which earn no fuel bonus, and suggest a likely match."""
    trips = load_table(spark, data_dir, "trips")
    return data_checks.unknown_vehicles(trips, load_table(spark, data_dir, "vehicles"))


_LOOSE_NO_SQL = f"""
ltrim(translate(regexp_replace(vehicle_no, '{WHITE_SPACE_SQL}', '', 'g'), {_LOWER}, {_UPPER}), '0')
"""
UNKNOWN_VEHICLES_SQL = f"""
SELECT * EXCLUDE (loose_no) FROM (
    SELECT vehicle_no, count(*) AS trip_count, count(DISTINCT report_id) AS report_count,
           sum(km) AS km, nullif({_LOOSE_NO_SQL}, '') AS loose_no
    FROM ({CLEANED_SQL}) ANTI JOIN vehicles USING (vehicle_no) GROUP BY vehicle_no
) LEFT JOIN (
    SELECT {_LOOSE_NO_SQL} AS loose_no, min(vehicle_no) AS suggested_no FROM vehicles GROUP BY 1
) USING (loose_no)
"""


def entitlement_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drivers who miss their distance bonus due to a spelling mismatch in ``entitlements``."""
    trips = load_table(spark, data_dir, "trips")
    return data_checks.find_entitlement_name_matches(
        trips, load_table(spark, data_dir, "entitlements")
    )


def driver_register(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a driver register that groups the spelling variants of each driver's name."""
    trips = load_table(spark, data_dir, "trips")
    return exports.write_driver_register(trips, output or create_scratch_folder(spark))
