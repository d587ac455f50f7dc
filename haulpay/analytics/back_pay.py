"""Compute the driver pay adjustments that would result from correcting reports.

Changing one trip can affect an adjacent trip's band, a co-driver's share or a distance bonus, so
each affected report is settled both before and after the change. Unaffected reports are skipped.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulpay.analytics.report_checks import find_misclassified_totals
from haulpay.functions.bonus import HALF_SATANG
from haulpay.operators.cleaning import conform_trips, normalize_names
from haulpay.operators.corrections import apply_corrections
from haulpay.operators.joins import lookup_join, semi_join, anti_join
from haulpay.operators.records import parse_row_records, settle_records
from haulpay.operators.report_tables import (
    Aliases,
    extract_headers,
    with_canonical_headers,
)
from haulpay.operators.settlement import settle_by_report
from haulpay.operators.totals import PAYEE_KEY, driver_summary
from haulpay.operators.windows import GroupAggregates, SplitFrame, with_windows
from haulpay.rules import Rules
from haulpay.schemas import ROW_KEY, REPORT_KEY, TABLE_KEY, TRIP_COLUMNS
from haulpay.sources.datasets import stage


def compute_pay_adjustments(
    trips: DataFrame, corrections: DataFrame, rules: Rules
) -> DataFrame:
    """Return the back pay or clawback caused by ``corrections``, per report and driver."""
    affected = _stage_affected_reports(_select_trip_cells(trips), corrections)
    corrected = stage(apply_corrections(affected, corrections))
    return compare_settlement_pay(
        settle_by_report(affected, rules), settle_by_report(corrected, rules)
    )


def compute_duplicate_line_adjustments(trips: DataFrame, rules: Rules) -> DataFrame:
    """Return the pay adjustments from deduplicating identical lines within each table."""
    first_occurrence = GroupAggregates(
        (*TABLE_KEY, *TRIP_COLUMNS), {"first_copy": (F.min, "row_idx")}
    )
    lines = stage(with_windows(_select_trip_cells(trips), ROW_KEY, first_occurrence))
    is_duplicate = F.col("row_idx") > F.col("first_copy")
    affected = _stage_affected_reports(lines, lines.filter(is_duplicate))
    deduplicated = settle_by_report(affected.filter(~is_duplicate), rules)
    return compare_settlement_pay(settle_by_report(affected, rules), deduplicated)


def compute_dropped_trip_adjustments(rows: DataFrame, rules: Rules) -> DataFrame:
    """Return the pay adjustments from restoring trips that were misclassified as total rows."""
    misclassified = find_misclassified_totals(rows, rules.header_aliases)
    flagged_keys = stage(
        misclassified.select(*ROW_KEY, F.lit(True).alias("is_mistaken"))
    )
    affected = semi_join(rows, flagged_keys.select(*REPORT_KEY))
    cleared_row_text = F.when(F.col("is_mistaken"), "").otherwise(F.col("row_text"))
    restored = lookup_join(affected, flagged_keys, ROW_KEY).withColumn(
        "row_text", cleared_row_text
    )
    old, new = (
        settle_records(stage(parse_row_records(version, rules.header_aliases)), rules)
        for version in (affected, restored)
    )
    return compare_settlement_pay(old, new)


def compute_name_merge_adjustments(
    trips: DataFrame, register: DataFrame, rules: Rules
) -> DataFrame:
    """Return the pay adjustments from merging all spellings of a person's name into one driver.

    ``register`` maps each normalised ``driver`` to ``person_name`` and must be unique on ``driver``.
    Unmapped names are treated as separate people. ``old_total`` is the sum of what the spellings
    earn separately. An entitlement under any spelling applies to the person; the latest entry wins.
    """
    aliases = register.select("driver", "person_name")
    aliases = stage(aliases.filter(F.col("driver") != F.col("person_name")))

    def merge_names(rows: DataFrame) -> DataFrame:
        joined = lookup_join(normalize_names(rows), aliases, ["driver"])
        return joined.withColumn("driver", F.coalesce("person_name", "driver")).drop(
            "person_name"
        )

    spellings = aliases.select(
        F.explode(F.array("driver", "person_name")).alias("driver")
    )
    payees = semi_join(normalize_names(trips.select(*PAYEE_KEY).distinct()), spellings)
    affected = _stage_affected_reports(_select_trip_cells(trips), payees)
    old = (
        merge_names(_get_driver_totals(settle_by_report(affected, rules)))
        .groupBy(*PAYEE_KEY)
        .sum("total_bonus")
    )
    merged_rules = replace(rules, entitlements=stage(merge_names(rules.entitlements)))
    return _diff_driver_totals(
        old,
        _get_driver_totals(
            settle_by_report(stage(merge_names(affected)), merged_rules)
        ),
    )


def alias_effects(
    rows: DataFrame, summary: DataFrame, aliases: Aliases, rules: Rules
) -> DataFrame:
    """Compare a driver summary built with ``aliases`` to the pay under ``rules`` alone.

    A driver missing from either side gets 0 on that side. An ``adjustment`` within half a satang is 0.
    """
    old_headers = with_canonical_headers(
        extract_headers(rows), rules.header_aliases, "old"
    )
    changed = with_canonical_headers(old_headers, aliases, "new").filter(
        F.col("old") != F.col("new")
    )
    affected_keys = stage(changed.select(*REPORT_KEY).distinct())
    records = stage(
        parse_row_records(semi_join(rows, affected_keys), rules.header_aliases)
    )
    columns = (*PAYEE_KEY, "trip_count", "total_bonus")
    old = (
        settle_records(records, rules)
        .transform(driver_summary)
        .union()
        .select(*columns)
    )
    old = old.union(anti_join(summary, affected_keys).select(*columns))
    joined = summary.join(
        old.toDF(*PAYEE_KEY, "old_trip_count", "old_total"), list(PAYEE_KEY), "full"
    )
    difference = F.col("total_bonus") - F.col("old_total")
    adjustment = F.when(F.abs(difference) > HALF_SATANG, difference).otherwise(0.0)
    return joined.fillna(0).withColumn("adjustment", adjustment)


def compare_settlement_pay(old: SplitFrame, new: SplitFrame) -> DataFrame:
    """Return the ``adjustment`` for drivers whose summary total differs between two settlements."""
    return _diff_driver_totals(_get_driver_totals(old), _get_driver_totals(new))


def _get_driver_totals(settled: SplitFrame) -> DataFrame:
    return settled.transform(driver_summary).union().select(*PAYEE_KEY, "total_bonus")


def _diff_driver_totals(old_pay: DataFrame, new_pay: DataFrame) -> DataFrame:
    return (
        old_pay.toDF(*PAYEE_KEY, "old_total")
        .join(new_pay.toDF(*PAYEE_KEY, "new_total"), list(PAYEE_KEY), "full")
        .fillna(0.0, ["old_total", "new_total"])
        .withColumn("adjustment", F.col("new_total") - F.col("old_total"))
        .filter(F.abs("adjustment") > HALF_SATANG)
    )


def _stage_affected_reports(trips: DataFrame, affected_rows: DataFrame) -> DataFrame:
    """Stage all trips from the reports that appear in ``affected_rows``.

    The distinct report keys are staged first. Otherwise Spark would estimate their size from the
    source rows and shuffle all trips by report for the join, sending a skewed report to one task.
    """
    return stage(semi_join(trips, stage(affected_rows.select(*REPORT_KEY).distinct())))


def _select_trip_cells(trips: DataFrame) -> DataFrame:
    return conform_trips(trips).select(*ROW_KEY, *TRIP_COLUMNS)
