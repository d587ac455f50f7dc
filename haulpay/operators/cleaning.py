"""Parse the string columns of raw trips into the names, numbers and flags used for settlement."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulpay.functions.text import (
    WHITE_SPACE,
    contains_any,
    normalize_name,
    read_measure,
)
from haulpay.rules import EXCLUSION_TERMS, STANDARD_POLICY, Policy
from haulpay.schemas import EXTRAS_TYPE, MEASURE_COLUMNS, ROW_KEY, require_columns

REQUIRED_COLUMNS = (*ROW_KEY, "driver", "job_no", "vehicle_no", "km")
_OPTIONAL_COLUMNS = ("origin", "km_per_l", "fuel_l")


def conform_trips(trips: DataFrame) -> DataFrame:
    """Validate that the required columns are present, and add any missing optional columns."""
    require_columns(trips, REQUIRED_COLUMNS, "trips")
    existing_columns = trips.columns
    defaults = {
        name: F.lit(None).cast("string")
        for name in _OPTIONAL_COLUMNS
        if name not in existing_columns
    }
    if "extras" not in existing_columns:
        defaults["extras"] = F.array().cast(EXTRAS_TYPE)
    return trips.withColumns(defaults) if defaults else trips


def normalize_names(df: DataFrame, column: str = "driver") -> DataFrame:
    """Normalise whitespace in a name column so that each person has one canonical spelling."""
    return df.withColumn(column, normalize_name(F.col(column)))


def coerce_numeric(
    df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Parse string columns as numbers. Blank and unparseable values become 0; nulls stay null."""
    return df.withColumns({name: read_measure(F.col(name)) for name in columns})


def flag_excluded_trips(
    trips: DataFrame, terms: Sequence[str] = EXCLUSION_TERMS
) -> DataFrame:
    """Add ``is_excluded``: whether ``origin`` contains an exclusion term, e.g. training or repair."""
    return trips.withColumn("is_excluded", contains_any(F.col("origin"), terms))


def clean_trips(trips: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Normalise names, parse the measures and flag excluded trips. Other columns pass through."""
    parsed_trips = coerce_numeric(normalize_names(conform_trips(trips)))
    return flag_excluded_trips(parsed_trips, policy.exclusion_terms)


def filter_named_trips(trips: DataFrame) -> DataFrame:
    """Return the raw trips that have a non-blank driver name, with the name normalised."""
    return normalize_names(trips.filter(F.col("driver").rlike(f"[^{WHITE_SPACE}]")))


def zero_excluded_measures(trips: DataFrame) -> DataFrame:
    """Set the measures of excluded trips to 0. Measures missing from the source table stay null."""
    is_excluded = F.col("is_excluded")
    return trips.withColumns(
        {
            name: F.when(is_excluded & F.col(name).isNotNull(), 0.0).otherwise(
                F.col(name)
            )
            for name in MEASURE_COLUMNS
        }
    )
