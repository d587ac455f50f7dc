"""Tests for fuzzy name matching and connected components against brute-force references."""

import string
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from haulpay.operators.components import find_connected_components
from haulpay.operators.similar_names import _generate_candidate_pairs, fuzzy_join_names
from haulpay.queries.data_checks import entitlement_name_matches
from haulpay.queries.drivers import crew_groups
from haulpay.queries.settlement import CLEANED_SQL, ENTITLED_SQL
from tests.brute_force import edit_distance
from tests.compare import connect_duckdb, fetch_sql_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def find_similar_pairs(left_names, right_names):
    distances = (
        (
            left,
            right,
            edit_distance(
                left.translate(ASCII_LOWERCASE_TABLE),
                right.translate(ASCII_LOWERCASE_TABLE),
            ),
        )
        for left in left_names
        for right in right_names
        if abs(len(left) - len(right)) <= 2
    )
    return sorted(pair for pair in distances if pair[2] <= 2)


def groups_of(crews) -> dict:
    component_by_member = {}
    for crew in crews:
        merged = set(crew).union(
            *(component_by_member.get(member, ()) for member in crew)
        )
        component_by_member.update(dict.fromkeys(merged, merged))
    return component_by_member


@pytest.mark.parametrize("crowd", [2_000, 1, 0])
def test_fuzzy_join_matches_brute_force_across_name_lengths(spark, crowd):
    rng, alphabet = Random(5), "abAéÉก้ 𝐀"

    def apply_random_edits(name):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(name))
            insertion = rng.choice(["", rng.choice(alphabet)])
            delete_count = rng.randint(0, 1)
            name = name[:pos] + insertion + name[pos + delete_count :]
        return name

    left_names = {
        "".join(rng.choices(alphabet, k=length)) for length in [*range(20), 33, 90] * 3
    }
    right_names = {
        apply_random_edits(name) for name in sorted(left_names) for _ in range(8)
    }
    left_df, right_df = (
        spark.createDataFrame(sorted(names), "string")
        for names in (left_names, right_names)
    )
    pairs_df = fuzzy_join_names(
        left_df.toDF("name"), "name", right_df.toDF("other"), "other", crowd
    )
    assert sorted(pairs_df.collect()) == find_similar_pairs(left_names, right_names)


def test_candidate_pairs_are_pruned_for_names_with_long_common_prefix(spark):
    def make_names_df(count):
        suffix = F.left(F.md5(F.col("id").cast("string")), F.lit(10))
        name = F.concat(F.lit("relief driver of the head office "), suffix)
        return spark.range(count).select(name.alias("_rest"), F.lit(0).alias("_key"))

    candidate_count = sum(
        df.count()
        for df in _generate_candidate_pairs(
            make_names_df(3_000), make_names_df(200), crowd=500
        )
    )
    assert candidate_count < 3_000 * 200 / 10


def test_entitlement_name_matches(spark, data_dir):
    conn = connect_duckdb(data_dir)
    trip_counts = Counter(
        trip["driver"] for trip in fetch_sql_rows(conn, CLEANED_SQL) if trip["driver"]
    )
    entitlements = {
        name: amount for name, amount in conn.sql(ENTITLED_SQL).fetchall() if name
    }
    pairs = find_similar_pairs(trip_counts.keys() - entitlements.keys(), entitlements)
    assert pairs
    expected = [(*pair, trip_counts[pair[0]], entitlements[pair[1]]) for pair in pairs]
    assert sorted(entitlement_name_matches(spark, data_dir).collect()) == expected


@pytest.mark.parametrize("shape", ["chain", "hub and scraps", "loops only"])
def test_connected_components_match_brute_force(spark, shape):
    rng = Random(2)
    nodes = rng.sample(range(300), 300)
    edges = {
        "chain": list(zip(nodes, nodes[1:], strict=False)),
        "hub and scraps": [(nodes[0], node) for node in nodes[:100]]
        + [tuple(rng.sample(nodes[90:], 2)) for _ in range(100)],
        "loops only": [(1, 1)],
    }[shape]
    rng.shuffle(edges)
    components = groups_of(edges)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node > min(component)
    ]
    roots_df = find_connected_components(
        spark.createDataFrame(edges * 2, "one int, other int")
    )
    assert sorted(roots_df.collect()) == sorted(expected)


def test_crew_groups(spark, data_dir):
    crews = defaultdict(set)
    for trip in fetch_sql_rows(connect_duckdb(data_dir), CLEANED_SQL):
        if trip["driver"]:
            job_key = (
                (trip["report_id"], trip["job_no"])
                if trip["job_no"]
                else trip["driver"]
            )
            crews[job_key].add(trip["driver"])
    groups = groups_of(crews.values())
    expected = [(driver, min(group), len(group)) for driver, group in groups.items()]
    assert sorted(crew_groups(spark, data_dir).collect()) == sorted(expected)
