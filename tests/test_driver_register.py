"""Tests for matching names at edit distance 1 in the driver register."""

from unittest.mock import patch

from pyspark.sql import functions as F

from haulpay.analytics import driver_register as register
from haulpay.session import ROWS_PER_TASK_SETTING
from tests.builders import settings, trips


def test_join_keys_are_generated_only_for_names_sharing_a_half(spark):
    names = ["Somchai Dee", "Somchai De", "Prasert Wong", "Anan Kaewta", "Anan  Kaewta"]
    trips_df = trips(spark, *({"driver": name} for name in names))
    with patch.object(
        register, "lookup_found", wraps=register.lookup_found
    ) as join_spy:
        persons_df = (
            register.build_driver_register(trips_df).select("person_name").distinct()
        )
    assert persons_df.count() == 3
    assert {key.driver for key in join_spy.call_args.args[0].collect()} == set(
        names[:2]
    )


def test_names_match_with_one_edit_at_any_position_but_not_two(spark):
    matching_pairs, nonmatching_pairs = [], []
    for length in range(1, 8):
        for position in range(length):
            for pairs, edit in (
                (matching_pairs, ""),
                (matching_pairs, "x"),
                (nonmatching_pairs, "xy"),
            ):
                # Each synthetic pair uses distinct characters to prevent transitive matches.
                codepoint = 0x4E00 + 8 * (len(matching_pairs) + len(nonmatching_pairs))
                name = "".join(map(chr, range(codepoint, codepoint + length)))
                pairs.append(
                    (name, f"{name[:position]}{edit}{name[position + 1 :]}\u200b")
                )
    trip_rows = [
        {"driver": name, "vehicle_no": pair[0]}
        for pair in matching_pairs + nonmatching_pairs
        for name in pair
    ]
    register_df = register.build_driver_register(trips(spark, *trip_rows)).select(
        "driver", "person_name"
    )
    expected = {name: min(pair) for pair in matching_pairs for name in pair}
    assert dict(register_df.collect()) == expected | {
        name: name for pair in nonmatching_pairs for name in pair
    }


def test_join_keys_unique_to_one_name_are_not_shuffled(spark):
    # Synthetic names that all have the same first half.
    names = [
        "Somchai Wong Dee",
        "Somchai Wong Dea",
        "Somchai Wong Kul",
        "Somchai Wong Pit",
    ]
    trips_df = trips(spark, *({"driver": name} for name in names))
    with patch.object(
        register, "lookup_found", wraps=register.lookup_found
    ) as join_spy:
        persons_df = (
            register.build_driver_register(trips_df).select("person_name").distinct()
        )
    assert persons_df.count() == 3
    assert sorted(key.driver for key in join_spy.call_args.args[0].collect()) == sorted(
        names[:2]
    )


def test_skewed_name_half_is_split_across_partitions_without_losing_matches(spark):
    # Synthetic names with the same vehicle and first half. Only names within a pair match.
    suffixes = map(chr, range(0x4E00, 0x4E00 + 40))
    pairs = [
        (f"Somchai Wong {suffix * 3}a", f"Somchai Wong {suffix * 3}b")
        for suffix in suffixes
    ]
    trips_df = trips(spark, *({"driver": name} for pair in pairs for name in pair))
    with settings(spark, {ROWS_PER_TASK_SETTING: "200"}):
        register_df = register.build_driver_register(trips_df).select(
            "driver", "person_name"
        )
        skewed_halves_df = register._find_shared_halves(trips_df).filter(
            "is_crowded AND gap = 1"
        )
        partition_sizes = (
            register._generate_shared_keys(skewed_halves_df)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert dict(register_df.collect()) == {
        name: min(pair) for pair in pairs for name in pair
    }
    assert (
        max(size for _, size in partition_sizes)
        <= 200
        < sum(size for _, size in partition_sizes)
    )


def test_names_with_same_normalized_form_match_without_join_keys(spark):
    # Synthetic variants of one name. The first sorts lowest, and the last is one edit away.
    names = [
        "SOMCHAI DEE",
        "Somchai Dee",
        "SomchaiDee",
        "Somchai\u200b Dee",
        "Somchai Dea",
    ]
    trips_df = trips(spark, *({"driver": name} for name in names))
    with patch.object(
        register, "lookup_found", wraps=register.lookup_found
    ) as join_spy:
        register_df = register.build_driver_register(trips_df).select(
            "driver", "person_name"
        )
    assert dict(register_df.collect()) == dict.fromkeys(names, names[0])
    assert {key.driver for key in join_spy.call_args.args[0].collect()} == {
        names[0],
        names[-1],
    }


def test_empty_input_returns_empty_register(spark):
    assert register.build_driver_register(trips(spark, {}).limit(0)).isEmpty()
