"""Queries that estimate fuel bonus costs under alternative prices, rate cards and targets."""

from pyspark.sql import DataFrame, SparkSession

from haulpay.analytics import scenarios
from haulpay.queries.settlement import LITRES_SQL, SETTLE_TRIPS_SQL, SETTLED_SQL
from haulpay.sources.datasets import load_rules, load_table


def reprice_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice each trip's bonus litres using the fuel price as of its departure time."""
    return scenarios.reprice_by_date(
        load_table(spark, data_dir, "trips"),
        load_table(spark, data_dir, "fuel_prices"),
        load_rules(spark, data_dir),
    )


REPRICE_BY_DATE_SQL = f"""
SELECT report_id, table_idx, row_idx, bonus_litres, notice_id, coalesce(price, 30) AS price,
       bonus_litres * coalesce(price, 30) AS fuel_bonus
FROM ({SETTLED_SQL}) ASOF LEFT JOIN (
    SELECT valid_from, max(notice_id) AS notice_id, arg_max(price, notice_id) AS price
    FROM fuel_prices WHERE price IS NOT NULL GROUP BY valid_from
) ON departed_at >= valid_from
"""


def compare_rate_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost of each proposed rate card and how many drivers would gain or lose."""
    return scenarios.compare_rate_proposals(
        load_table(spark, data_dir, "trips"),
        load_table(spark, data_dir, "rate_proposals"),
        load_rules(spark, data_dir),
    )


COMPARE_RATE_PROPOSALS_SQL = f"""
WITH repriced AS (
    SELECT proposal_id, driver, fuel_bonus AS old_bonus,
           if(baseline_rate IS NULL, fuel_bonus, ({LITRES_SQL}) / coalesce(crew_size, 1) * 30)
               AS new_bonus
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT proposal_id) FROM rate_proposals)) AS proposal_id
        FROM ({SETTLE_TRIPS_SQL})
    ) LEFT JOIN rate_proposals USING (proposal_id, vehicle_type, distance_band)
), per_driver AS (
    SELECT proposal_id, driver, sum(old_bonus) AS old_total, sum(new_bonus) AS new_total,
           count(*) FILTER (abs(new_bonus - old_bonus) > 0.005) AS changed
    FROM repriced GROUP BY proposal_id, driver
)
SELECT proposal_id, coalesce(sum(old_total), 0) AS current_bonus,
       coalesce(sum(new_total), 0) AS proposed_bonus,
       coalesce(sum(changed), 0)::BIGINT AS trips_changed,
       count(*) FILTER (driver <> '' AND new_total - old_total > 0.005) AS drivers_better,
       count(*) FILTER (driver <> '' AND old_total - new_total > 0.005) AS drivers_worse
FROM (SELECT DISTINCT proposal_id FROM rate_proposals) LEFT JOIN per_driver USING (proposal_id)
GROUP BY proposal_id
"""


def break_even_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips that beat the baseline but still incur a penalty, per rate card entry."""
    trips = load_table(spark, data_dir, "trips")
    return scenarios.break_even_gap(trips, load_rules(spark, data_dir))


BREAK_EVEN_GAP_SQL = f"""
SELECT vehicle_type, distance_band, 1.75 / (0.75 / baseline_rate + 1 / target_rate) AS break_even,
       count(fuel_bonus) AS between_trips, count(*) FILTER (fuel_bonus < -0.000001) AS owing_trips,
       coalesce(sum(-fuel_bonus) FILTER (fuel_bonus < -0.000001), 0) AS owed
FROM rate_card LEFT JOIN (
    SELECT * FROM ({SETTLE_TRIPS_SQL}) WHERE bonus_status = 'between' AND km > 0
) USING (vehicle_type, distance_band)
WHERE baseline_rate > 0 AND target_rate > baseline_rate GROUP BY 1, 2, 3
"""


def budget_neutral_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for the target increase that nets each vehicle type's bonuses and penalties to zero."""
    trips = load_table(spark, data_dir, "trips")
    return scenarios.solve_budget_neutral_targets(trips, load_rules(spark, data_dir))
