"""Column groups shared across the library, and the declared schemas of the input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

REPORT_KEY = ("report_id",)
TABLE_KEY = (*REPORT_KEY, "table_idx")
ROW_KEY = (*TABLE_KEY, "row_idx")
JOB_KEY = (*REPORT_KEY, "job_no")
RATE_CARD_KEY = ("vehicle_type", "distance_band")

PERIOD_KEY = ("depot", "pay_month")
# Exports for the same period are ranked by export time, not arrival time.
EXPORT_ORDER = ("exported_at", "report_id")

MEASURE_COLUMNS = ("km", "km_per_l", "fuel_l")
TRIP_COLUMNS = ("driver", "job_no", "vehicle_no", "origin", *MEASURE_COLUMNS)

ROW_KEY_FIELDS = "report_id string, table_idx bigint, row_idx bigint"
TRIP_FIELDS = ", ".join(f"{name} string" for name in TRIP_COLUMNS)
EXTRAS_TYPE = "array<struct<header:string,cell:string>>"
_RATE_FIELDS = "vehicle_type string, distance_band string, baseline_rate double, target_rate double"

TABLE_SCHEMAS = {
    "report_files": (
        "report_id string, depot string, pay_month string, exported_at timestamp_ntz, "
        "received_at timestamp_ntz, fuel_price string, content binary"
    ),
    "report_rows": f"{ROW_KEY_FIELDS}, th array<string>, td array<string>, row_text string",
    "trips": (
        f"{ROW_KEY_FIELDS}, {TRIP_FIELDS}, extras {EXTRAS_TYPE}, destination string, "
        "departed_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "trip_corrections": (
        f"correction_id bigint, {ROW_KEY_FIELDS}, is_deleted boolean, {TRIP_FIELDS}, "
        "corrected_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "vehicles": "vehicle_no string, vehicle_type string, priority int",
    "entitlements": "entry_id bigint, driver string, amount double",
    "rate_card": _RATE_FIELDS,
    "rate_proposals": f"proposal_id bigint, {_RATE_FIELDS}",
    "fuel_prices": "notice_id bigint, valid_from timestamp_ntz, price double",
    "header_aliases": "alias_id bigint, header string, alias_for string",
}


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> None:
    """Raise a ValueError listing any ``required_columns`` that are missing from ``df``."""
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in required_columns if name not in existing_columns
    ]
    if missing_columns:
        raise ValueError(
            f"{table_name} lacks required columns: {', '.join(missing_columns)}"
        )
