"""Entity resolution for driver names, since settlement pays each spelling as a separate driver."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulpay.functions.text import ascii_lower
from haulpay.operators.cleaning import filter_named_trips
from haulpay.operators.components import find_connected_components
from haulpay.operators.joins import lookup_join, lookup_found
from haulpay.session import (
    get_rows_per_task,
    spread,
    task_count,
    get_required_task_count,
)
from haulpay.sources.datasets import stage, stage_with_metrics

_KEY = ["vehicle_no", "head", "tail"]


def build_driver_register(trips: DataFrame) -> DataFrame:
    """Return each normalised ``driver`` with its ``trip_count`` and the person it resolves to.

    Two names are linked if they share a vehicle and are within edit distance 1, ignoring spaces,
    zero-width spaces and ASCII case. Each connected component is one person, named after the
    spelling with the most trips. Ties go to the lexicographically smallest spelling.
    """
    # Stage the counts so that name processing runs per spelling and vehicle rather than per trip.
    usage, metrics = stage_with_metrics(
        trips.groupBy("driver", "vehicle_no").count(), rows=F.count("*")
    )
    usage = filter_named_trips(usage)
    names = usage.groupBy("driver").agg(F.sum("count").alias("trip_count"))
    roots = find_connected_components(
        _build_name_edges(usage.filter(F.col("vehicle_no") != ""), metrics["rows"])
    )
    names = lookup_join(names, roots.toDF("driver", "root"), ["driver"])
    names = names.withColumn("root", F.coalesce("root", "driver"))
    persons = names.groupBy("root").agg(
        F.min(F.struct(-F.col("trip_count"), "driver"))["driver"].alias("person_name"),
        F.count("*").alias("spelling_count"),
        F.sum("trip_count").alias("person_trips"),
    )
    return lookup_join(names, persons, ["root"]).drop("root")


def _build_name_edges(usage: DataFrame, row_count: int) -> DataFrame:
    """Build edges that connect all linked names, without pairwise comparison.

    Names with the same vehicle and match key are linked to the smallest, their canonical name. Each
    canonical name gets one join key per split into a head, a gap of at most one character and a
    tail. Names share a join key if and only if they are within edit distance 1, so linking each to
    the smallest name per key is enough. Heads and tails are hashed to keep long names' keys small.
    """
    names = _with_canonical_name(usage, row_count)
    is_canonical = F.col("smallest").isNull()
    name_keys = stage(
        _generate_shared_keys(_find_shared_halves(names.filter(is_canonical)))
    )
    min_name_by_key = name_keys.groupBy(*_KEY).agg(
        F.nullif(F.min("driver"), F.max("driver")).alias("smallest")
    )
    fuzzy_edges = lookup_found(name_keys, min_name_by_key.dropna(), _KEY).select(
        "driver", "smallest"
    )
    return fuzzy_edges.union(names.filter(~is_canonical).select(fuzzy_edges.columns))


def _name_match_key() -> Column:
    return ascii_lower(F.translate("driver", " \u200b", ""))


def _with_canonical_name(usage: DataFrame, row_count: int) -> DataFrame:
    """Deduplicate name-vehicle pairs and add the ``smallest`` name per vehicle and match key.

    ``smallest`` is null for the canonical name itself.
    """
    names = usage.select("driver", "vehicle_no", _name_match_key().alias("loose"))
    names = spread(names, row_count, "vehicle_no", "loose").distinct()
    match_window = Window.partitionBy("loose", "vehicle_no")
    names = names.withColumn("smallest", F.min("driver").over(match_window)).drop(
        "loose"
    )
    return stage(names.withColumn("smallest", F.nullif("smallest", "driver")))


def _generate_shared_keys(halves: DataFrame) -> DataFrame:
    """Generate join keys per ``driver``, dropping those unique within their ``half`` block.

    Rows are partitioned by ``half`` before the explode, so keys are compared without a further
    shuffle. Skewed blocks are salted across all tasks and keep every key.
    """
    spark = halves.sparkSession
    is_skewed = F.col("is_crowded")
    halves, metrics = stage_with_metrics(halves, keys=F.zeroifnull(F.sum(_key_count())))
    halves = halves.withColumn(
        "half", F.when(is_skewed, F.xxhash64("half", "driver")).otherwise(F.col("half"))
    )
    # Each small row explodes into many keys, so size partitions by key count, not input bytes.
    halves = halves.repartition(
        max(task_count(spark), get_required_task_count(spark, metrics["keys"])), "half"
    )
    name_keys = halves.withColumn(
        "cut", F.explode(F.sequence("first_cut", "last_cut"))
    ).withColumns(
        {
            "head": F.xxhash64(F.left("loose", "cut")),
            "tail": F.xxhash64(F.substr("loose", F.col("cut") + F.col("gap") + 1)),
        }
    )
    name_keys = name_keys.withColumn(
        "names", F.count("*").over(Window.partitionBy("half", "head", "tail"))
    )
    return name_keys.filter(is_skewed | (F.col("names") > 1)).select("driver", *_KEY)


def _key_count() -> Column:
    return F.col("last_cut") - F.col("first_cut") + 1


def _find_shared_halves(names: DataFrame) -> DataFrame:
    """Find where a ``gap`` of zero or one characters in a ``loose`` name can yield a shared key.

    Any split leaves the first or second half of the remaining characters intact, so names that share
    a join key also share that ``half``, which serves as a blocking key. Each name has four halves
    regardless of length. The split range ``first_cut`` to ``last_cut`` is returned only for halves
    shared with another name on the same vehicle. ``is_crowded`` flags skewed blocks, which have too
    many keys for one task.
    """
    remaining_len = F.length("loose") - F.col("gap")
    is_front = F.col("is_front")
    midpoint = F.shiftright(remaining_len, 1)
    half_text = F.when(is_front, F.left("loose", midpoint)).otherwise(
        F.right("loose", remaining_len - midpoint)
    )
    half_columns = {
        "half": F.xxhash64("vehicle_no", remaining_len, is_front, half_text),
        "first_cut": F.when(is_front, midpoint).otherwise(0),
        "last_cut": F.when(is_front, remaining_len).otherwise(midpoint),
    }
    halves = (
        names.select("driver", "vehicle_no", _name_match_key().alias("loose"))
        .withColumn(
            "gap", F.explode(F.sequence(F.lit(0), F.least(F.length("loose"), F.lit(1))))
        )
        .withColumn("is_front", F.explode(F.lit([True, False])))
        .withColumns(half_columns)
    )
    is_skewed = F.sum(_key_count()) > get_rows_per_task(names.sparkSession)
    block_sizes = halves.groupBy("half").agg(
        F.count("*").alias("names"), is_skewed.alias("is_crowded")
    )
    shared_blocks = stage(block_sizes.filter(F.col("names") > 1).drop("names"))
    return lookup_found(halves.drop("is_front"), shared_blocks, ["half"])
