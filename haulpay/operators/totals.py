"""Aggregate settled trips by driver, table and report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulpay.functions.aggregates import sum_columns
from haulpay.functions.bonus import has_driver_name
from haulpay.operators.settlement import total_bonus
from haulpay.schemas import REPORT_KEY, TABLE_KEY

SUMMARY_AMOUNT_COLUMNS = ("fuel_bonus", "km_bonus", "total_bonus")
DETAIL_AMOUNT_COLUMNS = ("bonus_litres", *SUMMARY_AMOUNT_COLUMNS)
PAYEE_KEY = (*REPORT_KEY, "driver")
PAY_COLUMNS = (*PAYEE_KEY, *SUMMARY_AMOUNT_COLUMNS)


def driver_table_totals(settled: DataFrame) -> DataFrame:
    """Return ``first_row_idx``, ``trip_count`` and bonuses per named driver and table."""
    totals = (
        settled.filter(has_driver_name())
        .groupBy(*TABLE_KEY, "driver")
        .agg(
            F.min("row_idx").alias("first_row_idx"),
            F.count("*").alias("trip_count"),
            F.sum("fuel_bonus").alias("fuel_bonus"),
            F.max("km_bonus").alias("km_bonus"),
        )
    )
    return total_bonus(totals)


def driver_summary(settled: DataFrame) -> DataFrame:
    """Return bonuses, ``trip_count`` and first row position per named driver and report.

    Fuel bonuses are summed across tables. The distance bonus comes from the driver's last table
    only, even if it is 0 and an earlier table earned one.
    """
    summary = (
        driver_table_totals(settled)
        .groupBy(*PAYEE_KEY)
        .agg(
            F.min("table_idx").alias("first_table_idx"),
            F.min_by("first_row_idx", "table_idx").alias("first_row_idx"),
            *sum_columns("trip_count", "fuel_bonus"),
            F.max_by("km_bonus", "table_idx").alias("km_bonus"),
        )
    )
    return total_bonus(summary)


def compute_table_subtotals(settled: DataFrame) -> DataFrame:
    """Sum the detail amount columns per table, including trips with no driver name."""
    return settled.groupBy(*TABLE_KEY).agg(*sum_columns(*DETAIL_AMOUNT_COLUMNS))


def compute_report_totals(settled: DataFrame, with_legacy: bool = False) -> DataFrame:
    """Return a ``subtotal`` row per table and a ``grand_total`` row per report (see ``row_kind``).

    ``with_legacy`` adds the ``legacy_grand_total`` shown in older workbooks. Those summed both the
    subtotals and the trips, so it is twice the correct total.
    """
    weights = {"subtotal": 1, "grand_total": 1} | (
        {"legacy_grand_total": 2} if with_legacy else {}
    )
    weight_map = F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values())))
    subtotal_table_idx = F.when(
        F.col("row_kind") == "subtotal", F.col("table_idx")
    ).alias("table_idx")
    return (
        compute_table_subtotals(settled)
        .select("*", F.explode(weight_map).alias("row_kind", "weight"))
        .groupBy(*REPORT_KEY, "row_kind", subtotal_table_idx)
        .agg(
            *(
                F.sum(F.col(name) * F.col("weight")).alias(name)
                for name in DETAIL_AMOUNT_COLUMNS
            )
        )
    )
