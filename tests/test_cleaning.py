import sys
from functools import partial

import pytest
from pyspark.sql import functions as F

from haulpay.functions import dates, text
from haulpay.operators.cleaning import clean_trips
from haulpay.rules import Policy
from tests.builders import collect_column, day, trips


def evaluate_column_function(spark, function, values, value_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"id int, value {value_type}")
    return [
        row[1] for row in sorted(df.select("id", function(F.col("value"))).collect())
    ]


def test_whitespace_pattern_matches_python_isspace(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode) if not 0xD800 <= code <= 0xDFFF
    ]
    find_all = partial(F.regexp_extract_all, regexp=F.lit(text.WHITE_SPACE), idx=0)
    [matches] = evaluate_column_function(spark, find_all, ["".join(characters)])
    assert matches == [character for character in characters if character.isspace()]


def test_normalize_name_changes_only_whitespace(spark):
    names = {
        " นาย  สม \tใจ\n": "นาย สม ใจ",
        "a\u200bB": "a\u200bB",
        "\u3000": "",
        None: None,
    }
    assert evaluate_column_function(spark, text.normalize_name, names) == list(
        names.values()
    )


def test_parses_measures_and_flags_invalid_values(spark):
    numbers = {
        "1,234.5": 1234.5,
        "4,5": 45,
        "-5": -5,
        "1e3": 1000,
        ".5": 0.5,
        "88.": 88,
    }
    numbers |= {
        "\xa07 ": 7,
        ", +7": 7,
        "1e308": 1e308,
        "1e-999": 0,
        "0.1": 0.1,
        None: None,
    }
    blanks = ["", " ", ","]
    invalid = [
        "abc",
        "12d",
        "1f",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "9" * 400,
        "1_000",
        "๑๒",
        "1 2",
    ]
    invalid += [".", "-", "1.2.3", "0x1p3", "\x015", "e5"]
    values = [*numbers, *blanks, *invalid]
    assert evaluate_column_function(spark, text.read_measure, values) == [
        numbers.get(value, 0) for value in values
    ]
    unreadable_flags = evaluate_column_function(
        spark, text.is_unreadable_measure, values
    )
    assert [
        value for value, flag in zip(values, unreadable_flags, strict=True) if flag
    ] == invalid


def test_price_must_be_plain_finite_number(spark):
    prices = {
        " 31.5 ": 31.5,
        "0": 0,
        "31,5": None,
        "31 บาท": None,
        "": None,
        "1e999": None,
    }
    assert evaluate_column_function(spark, text.finite_decimal, prices) == list(
        prices.values()
    )


def test_exclusion_terms_match_case_insensitive_substrings(spark):
    origins = {
        "ftm toy yard": True,
        "ไปรถซ่อม": True,
        "AAT  TOY": False,
        "": False,
        None: False,
    }
    cleaned_df = clean_trips(trips(spark, *({"origin": origin} for origin in origins)))
    assert collect_column(cleaned_df, "is_excluded") == list(origins.values())


@pytest.mark.parametrize(
    ("terms", "flags"), [(("a.c (x)",), [True, False]), ((), [False, False])]
)
def test_exclusion_terms_are_literal(spark, terms, flags):
    raw_df = trips(spark, {"origin": "A.C (X)"}, {"origin": "abc x"})
    assert (
        collect_column(
            clean_trips(raw_df, Policy(exclusion_terms=terms)), "is_excluded"
        )
        == flags
    )


def test_normalizes_vehicle_numbers(spark):
    numbers = {" 0 0f01 ": "F01", "000": "", "é10": "é10"}
    assert evaluate_column_function(spark, text.loose_vehicle_no, numbers) == list(
        numbers.values()
    )


def test_weeks_start_on_monday(spark):
    week_starts = evaluate_column_function(
        spark, dates.week_start, [day(-0.01), day(0), day(6.99)], "timestamp_ntz"
    )
    assert week_starts == [day(-7).date(), day(0).date(), day(0).date()]
