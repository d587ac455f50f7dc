"""Streaming jobs that process incoming trips and corrections. Late rows are never dropped."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulpay.functions.aggregates import sum_columns
from haulpay.functions.bonus import distance_bonus_amount
from haulpay.functions.dates import is_late_arrival, week_start
from haulpay.operators.cleaning import clean_trips
from haulpay.operators.joins import lookup_found
from haulpay.operators.lookups import classify_vehicles, get_named_entitlements
from haulpay.operators.settlement import (
    FULL_CREW_SIZE,
    assign_distance_bands,
    settle_trips,
)
from haulpay.operators.totals import PAY_COLUMNS, PAYEE_KEY, driver_summary
from haulpay.plans.trip_store import TripStore
from haulpay.rules import STANDARD_POLICY, Policy, Rules
from haulpay.schemas import JOB_KEY, ROW_KEY, ROW_KEY_FIELDS, REPORT_KEY, TABLE_KEY
from haulpay.sources.batches import KeyedTable
from haulpay.sources.datasets import stage
from haulpay.streaming.job import (
    StreamJob,
    materialize_aggregate,
    materialize_period_totals,
)

_BAND_COLUMNS = ("effective_km", "is_continuous", "distance_band")
_BANDS_SCHEMA = (
    f"{ROW_KEY_FIELDS}, km double, effective_km double, is_continuous boolean, "
    "distance_band string"
)
_JOBS_SCHEMA = (
    "report_id string, job_no string, trip_count bigint, first_loaded_at timestamp_ntz, "
    "shared_at timestamp_ntz"
)
_PAY_SCHEMA = "report_id string, driver string, fuel_bonus double, km_bonus double, total_bonus double"


def track_km_bonus_progress(
    trips: DataFrame,
    folder: str,
    entitlements: DataFrame,
    policy: Policy = STANDARD_POLICY,
) -> StreamJob:
    """Track each entitled driver's total distance, remaining distance and bonus per table."""
    totals = (
        clean_trips(trips, policy)
        .groupBy(*TABLE_KEY, "driver")
        .agg(F.count("*").alias("trip_count"), F.sum("km").alias("total_km"))
    )
    total_km = F.col("total_km")
    progress = (
        lookup_found(totals, get_named_entitlements(entitlements), ["driver"])
        .withColumn("remaining_km", F.greatest(policy.award_km - total_km, F.lit(0.0)))
        .withColumn("km_bonus", distance_bonus_amount(total_km, policy))
        .drop("amount")
    )
    return materialize_aggregate(progress, folder, (*TABLE_KEY, "driver"))


def track_weekly_fuel(
    trips: DataFrame, folder: str, vehicles: DataFrame, policy: Policy = STANDARD_POLICY
) -> StreamJob:
    """Track distance, fuel, missing readings and late trips per departure week and vehicle class.

    Trips are pre-aggregated per vehicle before they are classified, because Spark cannot split a
    skewed join key in a stateful stream.
    """
    departed_at = F.col("departed_at")
    metrics = {
        "trip_count": F.count("*"),
        "km": F.sum("km"),
        "fuel_l": F.sum(F.zeroifnull("fuel_l")),
        "missing_readings": F.count_if((F.col("km") != 0) & (F.col("km_per_l") <= 0)),
        "late_trips": F.count_if(is_late_arrival(departed_at, F.col("loaded_at"))),
    }
    vehicle_key = ("week_start", "vehicle_no")
    class_key = ("week_start", "vehicle_type")
    per_vehicle = (
        clean_trips(trips, policy)
        .filter(~F.col("is_excluded") & departed_at.isNotNull())
        .withColumn("week_start", week_start(departed_at))
        .groupBy(*vehicle_key)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )

    def aggregate_by_class(vehicle_totals: DataFrame) -> DataFrame:
        return (
            classify_vehicles(vehicle_totals, vehicles)
            .groupBy(*class_key)
            .agg(*sum_columns(*metrics))
        )

    return materialize_period_totals(
        per_vehicle, folder, vehicle_key, aggregate_by_class, class_key
    )


def track_distance_bands(
    trips: DataFrame, folder: str, policy: Policy = STANDARD_POLICY
) -> StreamJob:
    """Track every trip's distance band, updating adjacent trips when a late trip fills a gap.

    A table can be too large for a single key in Spark's state store, so the stored bands serve as
    the state. Each batch recomputes the bands of the affected tables and upserts only new and
    changed rows.
    """
    bands_table = KeyedTable(
        trips.sparkSession, f"{folder}/result", _BANDS_SCHEMA, ROW_KEY
    )
    band = F.struct(*_BAND_COLUMNS)

    def store_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < bands_table.next_batch_id():
            return
        stored = bands_table.read(batch_df.select(*TABLE_KEY)).select(
            *ROW_KEY, "km", band.alias("stored")
        )
        affected_trips = stage(stored.unionByName(batch_df, allowMissingColumns=True))
        banded = assign_distance_bands(affected_trips, policy)
        bands_table.merge(batch_id, banded.filter(~band.eqNullSafe(F.col("stored"))))

    distances = clean_trips(trips, policy).select(*ROW_KEY, "km")
    return StreamJob(
        distances, folder, store_batch, lambda: bands_table.read().drop("km")
    )


def track_shared_jobs(trips: DataFrame, folder: str) -> StreamJob:
    """Track jobs that have multiple trip rows, and when each job's second row was loaded.

    Only a row count and the two earliest load times are stored per job, however many rows it has.
    """
    jobs_table = KeyedTable(
        trips.sparkSession, f"{folder}/result", _JOBS_SCHEMA, JOB_KEY
    )

    def store_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored = jobs_table.read(batch_df.select(*JOB_KEY))
        jobs_table.merge(
            batch_id,
            _merge_partial_jobs(stored.unionByName(batch_df, allowMissingColumns=True)),
        )

    def read_shared_jobs() -> DataFrame:
        return jobs_table.read().filter(F.col("trip_count") >= FULL_CREW_SIZE)

    partial_jobs = trips.filter(F.col("job_no") != "").select(
        *JOB_KEY,
        F.lit(1).alias("trip_count"),
        F.col("loaded_at").alias("first_loaded_at"),
    )
    return StreamJob(partial_jobs, folder, store_batch, read_shared_jobs)


def _merge_partial_jobs(partial_jobs: DataFrame) -> DataFrame:
    """Merge partial aggregates into one record per job."""
    counts = partial_jobs.groupBy(*JOB_KEY).agg(F.sum("trip_count").alias("trip_count"))
    load_rank = F.row_number().over(
        Window.partitionBy(*JOB_KEY).orderBy("first_loaded_at")
    )
    shared_at = F.when(F.col("place") == 1, F.col("shared_at")).otherwise(
        F.col("first_loaded_at")
    )
    # Spark applies the row_number limit within each input partition, before the shuffle.
    earliest_loads = (
        partial_jobs.withColumn("place", load_rank)
        .filter(F.col("place") <= FULL_CREW_SIZE)
        .groupBy(*JOB_KEY)
        .agg(
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.min(shared_at).alias("shared_at"),
        )
    )
    return counts.join(earliest_loads, list(JOB_KEY))


def track_corrected_summary(
    corrections: DataFrame, folder: str, trips: DataFrame, rules: Rules
) -> StreamJob:
    """Incrementally update the driver summary of ``trips`` as corrections arrive.

    A correction can change an adjacent trip's band, a co-driver's share or a distance bonus, but
    never affects another report. Each batch therefore recomputes only the affected reports. The
    trips and their summary are stored when the job is first created in ``folder``.
    """
    trip_store = TripStore(trips.sparkSession, f"{folder}/trips")
    summary_table = KeyedTable(
        trips.sparkSession, f"{folder}/result", _PAY_SCHEMA, PAYEE_KEY
    )

    def compute_pay(current_trips: DataFrame) -> DataFrame:
        return driver_summary(settle_trips(current_trips, rules)).select(*PAY_COLUMNS)

    def store_batch(batch_df: DataFrame, batch_id: int) -> None:
        trip_store.merge(batch_df)
        report_ids = batch_df.select(*REPORT_KEY)
        summary_table.replace(
            batch_id, report_ids, compute_pay(stage(trip_store.read(report_ids)))
        )

    trip_store.load(trips)
    if not summary_table.exists():
        summary_table.create(compute_pay(trip_store.read()))
    return StreamJob(corrections, folder, store_batch, summary_table.read)
