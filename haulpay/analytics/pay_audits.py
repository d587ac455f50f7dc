"""Audit settlement payouts for potentially unintended effects of the bonus rules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulpay.functions import bonus
from haulpay.functions.aggregates import sum_if
from haulpay.functions.text import null_if_empty, read_measure
from haulpay.operators.joins import filter_without_pushdown
from haulpay.operators.lookups import attach_rate_card
from haulpay.operators.settlement import (
    FULL_CREW_SIZE,
    recompute_fuel_bonus,
    settle_fuel,
    settle_fuel_by_report,
    settle_trips,
)
from haulpay.operators.totals import PAYEE_KEY
from haulpay.operators.windows import (
    GroupAggregates,
    LagLead,
    RunningSums,
    with_windows,
)
from haulpay.rules import Rules
from haulpay.schemas import JOB_KEY, ROW_KEY, REPORT_KEY, TABLE_KEY
from haulpay.session import spread
from haulpay.sources.datasets import stage


def reconcile_detail_summary(trips: DataFrame, rules: Rules) -> DataFrame:
    """Return each report's detail and summary totals and the two amounts that reconcile them.

    The summary omits trips with no driver name, and distance bonuses before a driver's last table.
    """
    per_table = (
        settle_trips(trips, rules)
        .groupBy(*TABLE_KEY, "driver")
        .agg(
            F.sum("fuel_bonus").alias("fuel"),
            F.sum(F.zeroifnull("km_bonus")).alias("awarded"),
            F.max("km_bonus").alias("award"),
        )
    )
    per_driver = per_table.groupBy(*PAYEE_KEY).agg(
        F.sum("fuel").alias("fuel"),
        F.sum("awarded").alias("awarded"),
        F.max_by("awarded", "table_idx").alias("last_awarded"),
        F.max_by("award", "table_idx").alias("last_award"),
    )
    has_name = bonus.has_driver_name()
    detail_amount = F.col("fuel") + F.col("awarded")
    return per_driver.groupBy(*REPORT_KEY).agg(
        F.sum(detail_amount).alias("detail_total"),
        sum_if(has_name, F.col("fuel") + F.col("last_award")).alias("summary_total"),
        sum_if(~has_name, detail_amount).alias("unnamed_bonus"),
        sum_if(has_name, F.col("awarded") - F.col("last_awarded")).alias(
            "dropped_km_bonus"
        ),
    )


def no_reading_payouts(trips: DataFrame, rules: Rules) -> DataFrame:
    """Summarise, per driver, trips paid the full target volume due to a missing economy reading."""
    is_missing_reading = F.col("bonus_status") == "no_reading"
    return (
        settle_fuel(trips, rules)
        .filter(F.col("bonus_status").isin(*bonus.RATED_STATUSES))
        .fillna({"driver": ""})
        .groupBy("driver")
        .agg(
            F.count_if(is_missing_reading).alias("no_reading_trips"),
            sum_if(is_missing_reading, F.col("fuel_bonus")).alias("no_reading_bonus"),
            F.count("*").alias("rated_trips"),
            F.avg(is_missing_reading.cast("int")).alias("no_reading_share"),
            F.count_distinct(F.when(is_missing_reading, F.col("report_id"))).alias(
                "report_count"
            ),
        )
        .filter(F.col("no_reading_trips") > 0)
    )


def crew_split_audit(trips: DataFrame, rules: Rules) -> DataFrame:
    """Find jobs whose bonuses were halved but that do not have exactly two rows and two drivers."""
    trip_count = F.col("trip_count")
    problem = F.when(trip_count > FULL_CREW_SIZE, "more_than_two_rows").when(
        (trip_count == FULL_CREW_SIZE) & (F.col("driver_count") < FULL_CREW_SIZE),
        "not_two_drivers",
    )
    even_split = F.col("paid_bonus") * FULL_CREW_SIZE / trip_count
    return (
        settle_fuel(trips, rules)
        .filter(F.col("crew_size") == FULL_CREW_SIZE)
        .groupBy(*JOB_KEY)
        .agg(
            F.count("*").alias("trip_count"),
            F.count_distinct(null_if_empty("driver")).alias("driver_count"),
            F.sum("fuel_bonus").alias("paid_bonus"),
        )
        .filter(problem.isNotNull())
        .select(
            *JOB_KEY,
            problem.alias("problem"),
            "trip_count",
            "driver_count",
            "paid_bonus",
        )
        .withColumn("even_split_bonus", even_split)
    )


def jobs_paid_twice(trips: DataFrame, rules: Rules) -> DataFrame:
    """Find jobs settled for a driver in multiple reports, and sum the bonus paid after the first."""
    claim_key = ("job_no", "driver")

    def aggregate_by_report(df: DataFrame) -> DataFrame:
        valid_trips = filter_without_pushdown(
            df, (F.col("job_no") != "") & bonus.has_driver_name()
        )
        return valid_trips.groupBy(*REPORT_KEY, *claim_key).agg(
            F.min("loaded_at").alias("loaded_at"),
            F.count("*").alias("trip_count"),
            F.sum("fuel_bonus").alias("fuel_bonus"),
        )

    settled = settle_fuel_by_report(trips, rules)
    # Pre-aggregate per report to avoid skew: no single task receives all trips for a claim key.
    claims = spread(
        settled.transform(aggregate_by_report).union(), settled.row_count, *claim_key
    )
    claim_window = Window.partitionBy(*claim_key)
    window_columns = {
        "report_count": F.count("*").over(claim_window),
        "first_report_id": F.min(F.struct("loaded_at", "report_id")).over(claim_window)[
            "report_id"
        ],
    }
    is_duplicate = F.col("report_id") != F.col("first_report_id")
    return (
        claims.withColumns(window_columns)
        .filter(F.col("report_count") > 1)
        .groupBy(*claim_key, *window_columns)
        .agg(
            F.sum("trip_count").alias("trip_count"),
            sum_if(is_duplicate, F.col("fuel_bonus")).alias("repeat_bonus"),
        )
        .select(
            *claim_key, "report_count", "trip_count", "first_report_id", "repeat_bonus"
        )
    )


def continuation_crossovers(trips: DataFrame, rules: Rules) -> DataFrame:
    """Find trips whose distance band depends on an adjacent row for another driver or vehicle.

    ``own_band`` and ``own_fuel_bonus`` are the values recomputed with those rows ignored.
    """

    def matching_neighbour_km(direction: str) -> Column:
        same_driver = F.col(f"{direction}_driver").eqNullSafe(F.col("driver"))
        same_vehicle = F.col(f"{direction}_vehicle_no").eqNullSafe(F.col("vehicle_no"))
        return F.when(same_driver & same_vehicle, F.col(f"{direction}_km"))

    km = F.col("logged_km")
    own_band = bonus.distance_band(
        bonus.effective_km(km, matching_neighbour_km("next")),
        bonus.is_continuous(km, matching_neighbour_km("previous")),
        rules.policy,
    )
    with_logged_km = trips.withColumn("logged_km", read_measure(F.col("km")))
    crossovers = (
        settle_fuel(with_logged_km, rules, LagLead(TABLE_KEY, ["driver", "vehicle_no"]))
        .withColumnsRenamed(
            {"distance_band": "settled_band", "fuel_bonus": "settled_bonus"}
        )
        .withColumn("distance_band", own_band)
        .filter(F.col("distance_band") != F.col("settled_band"))
    )
    return recompute_fuel_bonus(
        attach_rate_card(crossovers, rules.rate_card), rules.policy
    ).select(
        *ROW_KEY,
        F.col("settled_band").alias("distance_band"),
        F.col("distance_band").alias("own_band"),
        F.col("settled_bonus").alias("fuel_bonus"),
        F.col("fuel_bonus").alias("own_fuel_bonus"),
    )


def draw_audit_sample(
    trips: DataFrame, rules: Rules, seed: int = 1, one_in: int = 50
) -> DataFrame:
    """Sample one in ``one_in`` of each report's paid or penalised trips, rounded up.

    Trips are ordered by a hash of the seed and row key, so the sample is reproducible on any
    cluster and for any input order.
    """
    settled = stage(settle_fuel(trips, rules).select(*ROW_KEY, "fuel_bonus"))
    candidates = settled.filter(F.abs("fuel_bonus") > bonus.HALF_SATANG)
    ranked = with_windows(
        candidates.withColumn("lot", F.xxhash64(F.lit(seed), *ROW_KEY)),
        (*REPORT_KEY, "lot", "table_idx", "row_idx"),
        RunningSums(REPORT_KEY, {"draw_no": F.lit(1)}),
        GroupAggregates(REPORT_KEY, {"population": (F.sum, F.lit(1))}),
    )
    sample = ranked.filter((F.col("draw_no") - 1) * one_in < F.col("population"))
    return sample.select(
        *REPORT_KEY, "draw_no", "population", "table_idx", "row_idx", "fuel_bonus"
    )
