"""The standard fleet lists and rate card, used when no rule tables are supplied."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulpay.rules import STANDARD_POLICY, Policy, Rules
from haulpay.schemas import TABLE_SCHEMAS

# Fleet numbers by vehicle class. If a number appears in two lists, the first takes priority.
STANDARD_FLEET = {
    "full_23m": """
        91 94 97 98 99 100 101 102 117 118 120 121 122 123 124 125 126 127 128 129 131 132 133 134
        135 136 137 138 139 140 141 142 143 144 145 146 147 148 149 150 VL-02
    """,
    "full_25m": "151 152 153 154 155 156 157 158 159 160 161 162 163 164",
    "flatbed": "F01 F02 F03 F04 F05 F06 F07 F08 F09 F10 F11 F12",
    "type_s": "S6 S7",
    "type_sb": "SB2",
}

# (baseline, target) km per litre by distance band, with classes in STANDARD_FLEET order.
# No target has been set for type_sb on long trips.
STANDARD_RATES = {
    "short_cont": [(3.8, 4.0), (3.8, 3.9), (4.5, 5.0), (5.5, 6.0), (6.0, 7.5)],
    "short": [(3.8, 4.2), (3.8, 4.1), (4.5, 5.5), (5.5, 6.0), (6.0, 7.5)],
    "medium": [(3.8, 4.4), (3.8, 4.3), (4.5, 6.0), (5.5, 6.5), (6.0, 7.5)],
    "long": [(3.8, 4.6), (3.8, 4.5), (4.5, 6.4), (5.5, 7.0), (6.0, None)],
}


def build_standard_rules(
    spark: SparkSession,
    entitlements: DataFrame | None = None,
    policy: Policy = STANDARD_POLICY,
) -> Rules:
    """Build rules from the standard fleet and rate card.

    Entitlements are individual pay data, so there is no default list. If they are omitted, no
    driver receives a distance bonus.
    """
    vehicles = [
        (vehicle_no, vehicle_type, priority)
        for priority, (vehicle_type, fleet_numbers) in enumerate(STANDARD_FLEET.items())
        for vehicle_no in fleet_numbers.split()
    ]
    rate_card = [
        (vehicle_type, band, *rates)
        for band, band_rates in STANDARD_RATES.items()
        for vehicle_type, rates in zip(STANDARD_FLEET, band_rates, strict=True)
    ]
    return Rules(
        vehicles=_table(spark, "vehicles", vehicles),
        rate_card=_table(spark, "rate_card", rate_card),
        entitlements=(
            _table(spark, "entitlements", []) if entitlements is None else entitlements
        ),
        policy=policy,
    )


def _table(spark: SparkSession, table_name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from Arrow data, so that Spark knows its size and can broadcast it."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))
