"""Distance bonus audits, computed from totals per table and driver rather than individual trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulpay.functions.aggregates import sum_if, sum_columns
from haulpay.functions.bonus import exceeds_km, distance_bonus_amount
from haulpay.operators.cleaning import clean_trips
from haulpay.operators.joins import lookup_found
from haulpay.operators.lookups import get_named_entitlements
from haulpay.operators.totals import PAYEE_KEY
from haulpay.rules import STANDARD_POLICY, Policy
from haulpay.schemas import TABLE_KEY

CANDIDATE_THRESHOLDS_KM = range(3000, 8001, 500)


def aggregate_entitled_distances(
    trips: DataFrame, entitlements: DataFrame, policy: Policy
) -> DataFrame:
    """Return ``amount``, ``total_km`` and non-excluded ``regular_km`` per table and entitled driver."""
    totals = (
        clean_trips(trips, policy)
        .groupBy(*TABLE_KEY, "driver")
        .agg(
            F.sum("km").alias("total_km"),
            sum_if(~F.col("is_excluded"), F.col("km")).alias("regular_km"),
        )
    )
    return lookup_found(totals, get_named_entitlements(entitlements), ["driver"])


def km_bonus_audit(
    trips: DataFrame, entitlements: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return each entitled driver's distance bonus per report under four rule interpretations.

    ``detail_bonus`` pays per table and ``summary_bonus`` only for the last table. ``pooled_bonus``
    sums distance across tables first, and ``strict_bonus`` omits excluded trips from each table.
    """
    award = distance_bonus_amount(F.col("total_km"), policy)
    return (
        aggregate_entitled_distances(trips, entitlements, policy)
        .groupBy(*PAYEE_KEY, "amount")
        .agg(
            F.sum("total_km").alias("report_km"),
            F.sum(award).alias("detail_bonus"),
            F.max_by(award, "table_idx").alias("summary_bonus"),
            distance_bonus_amount(F.sum("total_km"), policy).alias("pooled_bonus"),
            F.sum(distance_bonus_amount(F.col("regular_km"), policy)).alias(
                "strict_bonus"
            ),
        )
        .drop("amount")
    )


def entitlement_usage(
    trips: DataFrame, entitlements: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return total and qualifying table counts, maximum distance and bonus paid per entitled driver."""
    qualifies = exceeds_km(F.col("total_km"), policy.award_km)
    usage = (
        aggregate_entitled_distances(trips, entitlements, policy)
        .groupBy(*PAYEE_KEY)
        .agg(
            F.count("*").alias("tables_driven"),
            F.count_if(qualifies).alias("tables_qualified"),
            F.max("total_km").alias("best_km"),
            F.max_by(
                distance_bonus_amount(F.col("total_km"), policy), "table_idx"
            ).alias("paid_bonus"),
        )
        .groupBy("driver")
        .agg(
            *sum_columns("tables_driven", "tables_qualified"),
            F.max("best_km").alias("best_km"),
            *sum_columns("paid_bonus"),
        )
    )
    defaults = dict.fromkeys(["tables_driven", "tables_qualified", "paid_bonus"], 0)
    return (
        get_named_entitlements(entitlements)
        .join(usage, "driver", "left")
        .fillna(defaults)
    )


def km_threshold_costs(
    trips: DataFrame,
    entitlements: DataFrame,
    thresholds: Sequence[int] = CANDIDATE_THRESHOLDS_KM,
) -> DataFrame:
    """Return award count, driver count, and detail and summary cost for each candidate threshold."""
    threshold_km = F.explode(F.lit(list(thresholds))).alias("threshold_km")
    qualifies = exceeds_km(F.col("total_km"), F.col("threshold_km"))
    costs = (
        aggregate_entitled_distances(trips, entitlements, STANDARD_POLICY)
        .select("*", threshold_km)
        .groupBy("threshold_km", *PAYEE_KEY, "amount")
        .agg(
            F.count_if(qualifies).alias("awards"),
            F.max_by(qualifies, "table_idx").alias("last"),
        )
        .filter(F.col("awards") > 0)
        .groupBy("threshold_km")
        .agg(
            F.sum("awards").alias("award_count"),
            F.count_distinct("driver").alias("driver_count"),
            F.sum(F.col("awards") * F.col("amount")).alias("detail_cost"),
            sum_if(F.col("last"), F.col("amount")).alias("summary_cost"),
        )
    )
    all_thresholds = trips.sparkSession.range(1, numPartitions=1).select(threshold_km)
    return all_thresholds.join(costs, "threshold_km", "left").fillna(0)
