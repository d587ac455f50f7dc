"""Driver segmentation and anomaly scoring, used to target coaching and audits."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulpay.functions import bonus
from haulpay.functions.aggregates import sum_if
from haulpay.operators.settlement import FULL_CREW_SIZE, settle_by_report, settle_fuel
from haulpay.operators.windows import GroupAggregates
from haulpay.rules import Policy, Rules
from haulpay.schemas import JOB_KEY
from haulpay.sources.datasets import stage

# Maximum ratio of distance to threshold that counts as just above the threshold.
_JUST_ABOVE_RATIO = 1.03
# Corresponds to a p-value of about 0.001 for a driver's trip count on one signal.
_LOG_LIKELIHOOD_RATIO_THRESHOLD = 4.8


def cluster_drivers(
    trips: DataFrame,
    rules: Rules,
    segments: int = 4,
    min_trips: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Segment drivers with at least ``min_trips`` trips by k-means on five trip-share features."""
    status = F.col("bonus_status")
    feature_conditions = {
        "above_share": status == "above_target",
        "below_share": status == "below_baseline",
        "no_reading_share": status == "no_reading",
        "long_share": F.col("distance_band") == "long",
        "shared_share": F.col("crew_size").eqNullSafe(FULL_CREW_SIZE),
    }
    profiles = stage(
        settle_fuel(trips, rules)
        .filter(
            status.isin(*bonus.RATED_STATUSES)
            & (F.col("km") > 0)
            & bonus.has_driver_name()
        )
        .groupBy("driver")
        .agg(
            F.count("*").alias("trip_count"),
            *(
                F.avg(condition.cast("int")).alias(name)
                for name, condition in feature_conditions.items()
            ),
        )
        .filter(F.col("trip_count") >= min_trips)
        .drop("trip_count")
    )
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    features = VectorAssembler(
        inputCols=list(feature_conditions), outputCol="features"
    ).transform(profiles)
    # Extra init steps find a centroid for every segment even when most profiles are identical. The
    # row solver, unlike the default, also handles fewer distinct profiles than segments.
    kmeans = KMeans(
        k=segments, initSteps=segments + 1, maxIter=50, solver="row", seed=seed
    )
    return (
        kmeans.setPredictionCol("segment")
        .fit(features)
        .transform(features)
        .drop("features")
    )


def score_suspicious_claims(trips: DataFrame, rules: Rules) -> DataFrame:
    """Score each driver on patterns that increase pay and occur too often to be chance.

    Four signals are counted: ``no_reading`` (paid the full target volume), ``band_edge`` (just
    above a band threshold), ``award_edge`` (has a distance bonus that was only just reached) and
    ``odd_crew`` (on a job with more than two rows, or with two rows for the same driver).

    Each signal where the driver's rate exceeds the fleet rate contributes its binomial
    log-likelihood ratio, so small samples carry little weight. ``score`` is the sum, ``reasons``
    lists the individually significant signals, and ``bonus_at_stake`` is the bonus paid on flagged
    trips. A high score is a reason to check receipts, not proof of fraud.
    """
    driver_job_rows = GroupAggregates(
        (*JOB_KEY, "driver"), {"own_rows": (F.sum, F.lit(1))}
    )
    settled = (
        settle_by_report(trips, rules, driver_job_rows)
        .union()
        .filter(bonus.has_driver_name())
    )
    signals = _build_signal_conditions(rules.policy)
    count_exprs = []
    for name, (eligible, hit) in signals.items():
        count_exprs.append(F.count_if(eligible).alias(f"{name}_chances"))
        count_exprs.append(F.count_if(eligible & hit).alias(f"{name}_trips"))
    is_flagged = F.array_contains(
        F.array(*(eligible & hit for eligible, hit in signals.values())), True
    )
    flagged_bonus = sum_if(
        is_flagged & (F.col("total_bonus") > 0), F.col("total_bonus")
    )
    drivers = stage(
        settled.groupBy("driver").agg(
            F.count("*").alias("trip_count"),
            *count_exprs,
            flagged_bonus.alias("bonus_at_stake"),
        )
    )
    fleet_rates = drivers.agg(
        *(
            F.try_divide(F.sum(f"{name}_trips"), F.sum(f"{name}_chances"))
            for name in signals
        )
    ).first()
    scores = {
        name: _log_likelihood_ratio(name, fleet_rates[i])
        for i, name in enumerate(signals)
    }
    reasons = [
        F.when(score >= _LOG_LIKELIHOOD_RATIO_THRESHOLD, name)
        for name, score in scores.items()
    ]
    return drivers.select(
        "driver",
        sum(scores.values()).alias("score"),
        F.concat_ws(",", *reasons).alias("reasons"),
        "trip_count",
        *(f"{name}_trips" for name in signals),
        "bonus_at_stake",
    )


def _build_signal_conditions(policy: Policy) -> dict[str, tuple[Column, Column]]:
    """Map each signal to two conditions: whether a trip is eligible, and whether it is a hit."""

    def is_just_above(km_col: str, threshold: float) -> Column:
        return (F.col(km_col) > threshold) & (
            F.col(km_col) <= threshold * _JUST_ABOVE_RATIO
        )

    is_rated = F.col("bonus_status").isin(*bonus.RATED_STATUSES)
    is_irregular_crew = (F.col("job_rows") > FULL_CREW_SIZE) | (F.col("own_rows") > 1)
    return {
        "no_reading": (is_rated, F.col("bonus_status") == "no_reading"),
        "band_edge": (
            is_rated,
            is_just_above("km", policy.medium_km) | is_just_above("km", policy.long_km),
        ),
        "award_edge": (
            F.col("km_bonus") > 0,
            is_just_above("total_km", policy.award_km),
        ),
        "odd_crew": (F.col("job_no") != "", is_irregular_crew),
    }


def _log_likelihood_ratio(signal: str, fleet_rate: float | None) -> Column:
    """Return the one-sided binomial log-likelihood ratio of a driver's rate against the fleet's."""
    if not fleet_rate or fleet_rate == 1:
        return F.lit(0.0)
    hits = F.col(f"{signal}_trips")
    trials = F.col(f"{signal}_chances")

    def log_ratio_term(observed: Column, rate: float) -> Column:
        return F.zeroifnull(observed * F.log(F.try_divide(observed, trials * rate)))

    log_ratio = log_ratio_term(hits, fleet_rate) + log_ratio_term(
        trials - hits, 1 - fleet_rate
    )
    return F.when(hits > trials * fleet_rate, log_ratio).otherwise(0.0)
