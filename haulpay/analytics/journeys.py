"""Group trips into multi-leg journeys, and drivers into crews connected by shared jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulpay.functions.bonus import is_continuous
from haulpay.functions.text import null_if_empty
from haulpay.operators.cleaning import clean_trips, filter_named_trips
from haulpay.operators.components import find_connected_components
from haulpay.operators.joins import lookup_join
from haulpay.operators.windows import (
    GroupAggregates,
    LagLead,
    RunningSums,
    with_windows,
)
from haulpay.schemas import JOB_KEY, ROW_KEY, TABLE_KEY


def continuous_journeys(trips: DataFrame) -> DataFrame:
    """Return one row per sequence of consecutive 0 km legs and its closing trip, if any."""
    km = F.col("km")
    closing_flag = (km != 0).cast("int")
    legs = with_windows(
        clean_trips(trips).select(*ROW_KEY, "driver", "km", "origin", "destination"),
        ROW_KEY,
        LagLead(TABLE_KEY, ["km"]),
        RunningSums(TABLE_KEY, {"closed_so_far": closing_flag}),
    ).filter(is_continuous(km, F.col("previous_km")))
    return (
        legs.groupBy(
            *TABLE_KEY, (F.col("closed_so_far") - closing_flag).alias("journey")
        )
        .agg(
            F.min("row_idx").alias("first_row_idx"),
            F.max("row_idx").alias("last_row_idx"),
            F.count("*").alias("leg_count"),
            F.bool_or(km != 0).alias("is_closed"),
            F.sum(km).alias("km"),
            F.min_by("origin", "row_idx").alias("origin"),
            F.max_by("destination", "row_idx").alias("destination"),
            F.count_distinct(null_if_empty("driver")).alias("driver_count"),
        )
        .drop("journey")
    )


def find_crew_groups(trips: DataFrame) -> DataFrame:
    """Group drivers who share jobs, directly or transitively, across all reports."""
    named_trips = filter_named_trips(trips.select(*ROW_KEY, "job_no", "driver"))
    # An edge from each driver to the job's minimum name connects the crew without listing all pairs.
    min_driver = GroupAggregates(JOB_KEY, {"crewmate": (F.min, "driver")})
    edges = with_windows(named_trips.filter(F.col("job_no") != ""), ROW_KEY, min_driver)
    components = find_connected_components(edges.select("driver", "crewmate")).toDF(
        "driver", "group_name"
    )
    group_sizes = components.groupBy("group_name").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = named_trips.select("driver").distinct().join(components, "driver", "left")
    members = members.withColumn("group_name", F.coalesce("group_name", "driver"))
    return lookup_join(members, group_sizes, ["group_name"]).fillna({"group_size": 1})
