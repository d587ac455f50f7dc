"""What-if analysis of the fuel bonus under alternative prices, rate cards or targets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulpay.functions import bonus
from haulpay.functions.aggregates import sum_if, sum_columns
from haulpay.operators.joins import latest
from haulpay.operators.settlement import price_bonus, recompute_fuel_bonus, settle_fuel
from haulpay.operators.windows import LagLead, RunningSums, with_windows
from haulpay.rules import Policy, Rules
from haulpay.schemas import ROW_KEY, RATE_CARD_KEY
from haulpay.sources.datasets import stage


def reprice_by_date(
    trips: DataFrame, fuel_prices: DataFrame, rules: Rules
) -> DataFrame:
    """Price each trip's litres using the price notice in effect at departure (an as-of join).

    Undated trips and trips before the first notice fall back to the policy's price.
    """
    departed_at = F.col("departed_at")
    notices = latest(
        fuel_prices.filter(F.col("price").isNotNull()), ["valid_from"], ["notice_id"]
    )
    notice_months = notices.agg(
        F.collect_set(_month_index(F.col("valid_from")))
    ).scalar()
    join_condition = (
        (F.col("trip_month") == F.col("month"))
        & (F.col("valid_from") <= departed_at)
        & F.coalesce(departed_at < F.col("valid_until"), F.lit(True))
    )
    priced = (
        settle_fuel(trips, rules)
        # The last notice never expires, so clamp the join key of later trips to its month.
        .withColumn(
            "trip_month", F.least(_month_index(departed_at), F.array_max(notice_months))
        )
        .join(_expand_notices_by_month(notices, notice_months), join_condition, "left")
        .fillna({"price": rules.policy.fuel_price})
    )
    columns = (*ROW_KEY, "bonus_litres", "notice_id", "price", "fuel_bonus")
    return price_bonus(priced, F.col("price")).select(*columns)


def _month_index(timestamp: Column) -> Column:
    return F.year(timestamp) * 12 + F.month(timestamp)


def _expand_notices_by_month(notices: DataFrame, notice_months: Column) -> DataFrame:
    """Explode notices to one row per ``month`` they may apply in, to enable an equi-join.

    Each notice spans its start month through the next month that has a notice.
    """
    start_month = _month_index(F.col("valid_from"))
    next_month = F.array_min(
        F.filter("notice_months", lambda month: month > start_month)
    )
    month_window = Window.partitionBy("month").orderBy("valid_from")
    return (
        notices.withColumn("notice_months", notice_months)
        .withColumn(
            "month",
            F.explode(F.sequence(start_month, F.coalesce(next_month, start_month))),
        )
        .withColumn("valid_until", F.lead("valid_from").over(month_window))
    )


def compare_rate_proposals(
    trips: DataFrame, proposals: DataFrame, rules: Rules
) -> DataFrame:
    """Compute each proposed rate card's total cost and count the drivers who would gain or lose.

    Trips are settled once. Each proposal then reprices only the trips matching its rate card keys.
    """
    required_columns = (
        *RATE_CARD_KEY,
        "driver",
        "crew_size",
        "is_excluded",
        "km",
        "km_per_l",
    )
    settled = settle_fuel(trips, rules)
    current = stage(
        settled.select(*required_columns, F.col("fuel_bonus").alias("current_bonus"))
    )
    proposed = current.join(
        proposals.withColumn("on_rate_card", F.lit(True)), list(RATE_CARD_KEY)
    )
    change = F.col("change")
    proposal_impact = (
        recompute_fuel_bonus(proposed, rules.policy)
        .withColumn("change", F.col("fuel_bonus") - F.col("current_bonus"))
        .groupBy("proposal_id", "driver")
        .agg(
            *sum_columns("change"),
            F.count_if(F.abs(change) > bonus.HALF_SATANG).alias("trips_changed"),
        )
        .groupBy("proposal_id")
        .agg(
            *sum_columns("change", "trips_changed"),
            F.count_if(bonus.has_driver_name() & (change > bonus.HALF_SATANG)).alias(
                "drivers_better"
            ),
            F.count_if(bonus.has_driver_name() & (change < -bonus.HALF_SATANG)).alias(
                "drivers_worse"
            ),
        )
    )
    current_bonus = F.zeroifnull(current.agg(F.sum("current_bonus")).scalar())
    return (
        proposals.select("proposal_id")
        .distinct()
        .join(proposal_impact, "proposal_id", "left")
        .fillna(0)
        .select(
            "proposal_id",
            current_bonus.alias("current_bonus"),
            (current_bonus + change).alias("proposed_bonus"),
            "trips_changed",
            "drivers_better",
            "drivers_worse",
        )
    )


def break_even_gap(trips: DataFrame, rules: Rules) -> DataFrame:
    """Return the break-even economy and penalties on above-baseline trips per rate card entry."""
    baseline = F.col("baseline_rate")
    target = F.col("target_rate")
    share = rules.policy.saving_share
    break_even_rates = rules.rate_card.filter(
        (baseline > 0) & (target > baseline)
    ).select(
        *RATE_CARD_KEY,
        ((1 + share) / (share / baseline + 1 / target)).alias("break_even"),
    )
    penalty_stats = (
        settle_fuel(trips, rules)
        .filter((F.col("bonus_status") == "between") & (F.col("km") > 0))
        .groupBy(*RATE_CARD_KEY)
        .agg(
            F.count("*").alias("between_trips"),
            F.count_if(bonus.is_penalised()).alias("owing_trips"),
            sum_if(bonus.is_penalised(), -F.col("fuel_bonus")).alias("owed"),
        )
    )
    return break_even_rates.join(penalty_stats, list(RATE_CARD_KEY), "left").fillna(0)


def solve_budget_neutral_targets(trips: DataFrame, rules: Rules) -> DataFrame:
    """Find the smallest target ``factor`` per vehicle class at which total bonus litres are <= 0.

    Within a tier, a trip earns ``fixed + scaled / factor`` litres, and it changes tier only where
    the scaled target reaches its reading. Running sums over those breakpoints give the class total
    as a piecewise function of the same form, and each segment is solved exactly. The total is not
    monotonic (it can rise before it falls), so bisection could miss the first zero crossing.
    ``factor`` is null if the total stays positive for arbitrarily high targets.
    """
    class_key = ["vehicle_type"]
    measured_trips = settle_fuel(trips, rules).filter(bonus.is_measured_haul())
    breakpoints = stage(
        measured_trips.select(*class_key, F.inline(_formula_breakpoints(rules.policy)))
        .filter(F.col("start").isNotNull())
        .groupBy(*class_key, "start")
        .agg(*sum_columns("fixed", "scaled", "trip_count", "current_litres"))
    )
    segments = with_windows(
        breakpoints,
        (*class_key, "start"),
        RunningSums(class_key, {"total_fixed": "fixed", "total_scaled": "scaled"}),
        LagLead(class_key, ["start"]),
    )
    fixed = F.col("total_fixed")
    scaled = F.col("total_scaled")
    start = F.col("start")
    root = F.greatest(F.try_divide(-scaled, fixed), start)
    root_in_segment = F.coalesce(root < F.col("next_start"), F.lit(True))
    zero_crossing = F.when(fixed + scaled / start <= 0, start).when(
        (fixed < 0) & root_in_segment, root
    )
    factor = F.when(F.sum("current_litres") <= 0, 1.0).otherwise(F.min(zero_crossing))
    return segments.groupBy(*class_key).agg(
        *sum_columns("trip_count", "current_litres"), factor.alias("factor")
    )


def _formula_breakpoints(policy: Policy) -> Column:
    """Return a trip's coefficients at factor 1, and their deltas where it stops beating target."""
    baseline, target, used = map(
        bonus.litres_at, ("baseline_rate", "target_rate", "km_per_l")
    )
    zero = F.lit(0.0)
    # Every tier is linear in the three volumes, and the factor divides only the target volume.
    terms = {
        "fixed": bonus.tier_litres(baseline, zero, used, policy),
        "scaled": bonus.tier_litres(zero, target, zero, policy),
    }
    beats_target = F.col("km_per_l") > F.col("target_rate")
    beats_baseline = F.col("km_per_l") > F.col("baseline_rate")
    breakpoint_factor = F.when(beats_target, F.try_divide("km_per_l", "target_rate"))
    initial = {
        "start": F.lit(1.0),
        "trip_count": F.lit(1),
        "current_litres": F.col("bonus_litres"),
    }
    delta = {"start": breakpoint_factor, "trip_count": F.lit(0), "current_litres": zero}
    for name, tiers in terms.items():
        above_target = tiers["above_target"]
        below_target = F.when(beats_baseline, tiers["between"]).otherwise(
            tiers["below_baseline"]
        )
        initial[name] = bonus.crew_share(
            F.when(beats_target, above_target).otherwise(below_target)
        )
        delta[name] = bonus.crew_share(below_target - above_target)
    breakpoints = (
        F.struct(*(fields[name].alias(name) for name in fields))
        for fields in (initial, delta)
    )
    return F.array(*breakpoints)
