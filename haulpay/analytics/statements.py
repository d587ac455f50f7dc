"""Bonus statements and summaries across all reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulpay.functions.aggregates import sum_if, sum_columns
from haulpay.functions.bonus import (
    is_measured_haul,
    has_driver_name,
    is_plausible_economy,
    litres_at,
)
from haulpay.functions.dates import UNDATED, month_label
from haulpay.operators.settlement import settle_by_report, settle_fuel
from haulpay.operators.totals import PAYEE_KEY, SUMMARY_AMOUNT_COLUMNS
from haulpay.rules import Rules
from haulpay.schemas import RATE_CARD_KEY


def monthly_statements(trips: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate each driver's trips, distance and bonuses by departure month.

    Distance bonuses from every table are included, as on the detail sheet.
    """
    trip_month = month_label(F.col("departed_at")).alias("trip_month")
    amount_sums = sum_columns("km", *SUMMARY_AMOUNT_COLUMNS)
    return (
        settle_by_report(trips, rules)
        .union()
        .filter(has_driver_name())
        .groupBy(*PAYEE_KEY, trip_month)
        .agg(F.count("*").alias("trip_count"), *amount_sums)
        .groupBy("driver", "trip_month")
        .agg(
            *sum_columns("trip_count"), F.count("*").alias("report_count"), *amount_sums
        )
    )


def penalty_carry_forward(statements: DataFrame) -> DataFrame:
    """Carry negative monthly totals forward as debt to be offset against later bonuses.

    The collected history has one entry per driver and calendar month, regardless of trip count.
    """

    def update_debt(debt: Column, earned: Column) -> Column:
        return F.greatest(debt - earned, F.lit(0.0))

    driver_window = Window.partitionBy("driver").orderBy("trip_month")
    history = F.collect_list("earned").over(
        driver_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    earned = F.col("earned")
    opening_debt = F.col("opening_debt")
    return (
        statements.filter(F.col("trip_month") != UNDATED)
        .select("driver", "trip_month", F.col("total_bonus").alias("earned"))
        .withColumn("opening_debt", F.aggregate(history, F.lit(0.0), update_debt))
        .withColumn("paid", F.greatest(earned - opening_debt, F.lit(0.0)))
        .withColumn("closing_debt", update_debt(opening_debt, earned))
    )


def bonus_breakdown(trips: DataFrame, rules: Rules) -> DataFrame:
    """Sum rewards and penalties by class, band and status, labelling subtotals ``(all)``."""
    dimensions = (*RATE_CARD_KEY, "bonus_status")
    fuel_bonus = F.col("fuel_bonus")
    # Pre-aggregate the trips, because the cube expands each input row into eight.
    aggregated = (
        settle_fuel(trips, rules)
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("km").alias("km"),
            sum_if(fuel_bonus > 0, fuel_bonus).alias("rewards"),
            sum_if(fuel_bonus < 0, fuel_bonus).alias("penalties"),
        )
    )
    cube = aggregated.cube(*dimensions).agg(
        *sum_columns("trip_count", "km", "rewards", "penalties")
    )
    return cube.fillna("(all)", dimensions)


def driver_leaderboard(
    trips: DataFrame, rules: Rules, top_n: int = 10, min_km: float = 1000.0
) -> DataFrame:
    """Return the top drivers by fuel saved per 100 km against target, per month and vehicle class."""
    partition_key = ("trip_month", "vehicle_type")
    is_eligible = (
        is_measured_haul() & is_plausible_economy(F.col("km_per_l")) & has_driver_name()
    )
    litres_saved = F.sum(litres_at("target_rate") - litres_at("km_per_l"))
    # Round so that ties are broken by driver name rather than floating-point summation order.
    rank_window = Window.partitionBy(*partition_key).orderBy(
        F.round("saved_per_100km", 6).desc(), "driver"
    )
    return (
        settle_fuel(trips, rules)
        .filter(is_eligible & F.col("departed_at").isNotNull())
        .withColumn("trip_month", month_label(F.col("departed_at")))
        .groupBy(*partition_key, "driver")
        .agg(
            F.sum("km").alias("km"),
            (100 * litres_saved / F.sum("km")).alias("saved_per_100km"),
        )
        .filter(F.col("km") >= min_km)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(*partition_key, "place", "driver", "km", "saved_per_100km")
    )
