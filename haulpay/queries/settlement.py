"""Queries for settling the ``trips`` table: individual steps, the full job and sheet exports."""

from pyspark.sql import DataFrame, SparkSession

from haulpay.operators import cleaning, lookups, settlement, totals
from haulpay.operators.windows import SplitFrame
from haulpay.plans import exports
from haulpay.plans.settle import settle_trip_table
from haulpay.rules import Rules
from haulpay.schemas import MEASURE_COLUMNS, ROW_KEY, RATE_CARD_KEY
from haulpay.sources.bucketed_trips import read_bucketed_trips, store_bucketed_trips
from haulpay.sources.datasets import load_rules, load_table, create_scratch_folder

WHITE_SPACE_SQL = r"[\t-\r\x1c-\x1f\x85\pZ]"


def normalize_name_sql(column: str) -> str:
    """Build SQL that normalises a name by collapsing and trimming whitespace."""
    return f"trim(regexp_replace({column}, '{WHITE_SPACE_SQL}+', ' ', 'g'), ' ')"


def clean_numeric_text_sql(column: str) -> str:
    """Build SQL that removes commas and surrounding whitespace from a numeric string."""
    return normalize_name_sql(f"replace({column}, ',', '')")


def parse_number_sql(column: str, otherwise: str = "0") -> str:
    """Build SQL that parses a finite decimal, using ``otherwise`` for invalid non-null text."""
    text = clean_numeric_text_sql(column)
    return rf"""CASE WHEN {column} IS NULL THEN NULL
        WHEN regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE)
        ELSE {otherwise} END"""


def _load_cleaned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trips(load_table(spark, data_dir, "trips"))


def _load_job_arguments(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[DataFrame, str, Rules]:
    trips = load_table(spark, data_dir, "trips")
    return trips, output or create_scratch_folder(spark), load_rules(spark, data_dir)


def _load_and_settle_trips(spark: SparkSession, data_dir: str) -> SplitFrame:
    trips = load_table(spark, data_dir, "trips")
    return settlement.settle_by_report(trips, load_rules(spark, data_dir))


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise driver names, parse measures as numbers and flag excluded trips."""
    return _load_cleaned_trips(spark, data_dir).select(
        *ROW_KEY, "driver", *MEASURE_COLUMNS, "is_excluded"
    )


CLEANED_SQL = f"""
SELECT * REPLACE ({normalize_name_sql("driver")} AS driver, {parse_number_sql("km")} AS km,
                  {parse_number_sql("km_per_l")} AS km_per_l, {parse_number_sql("fuel_l")} AS fuel_l),
       coalesce(regexp_matches(lower(origin), 'รถฝึก|รถเข้าศูนย์|รถซ่อม|รถเสีย|aat toy|ftm toy'), false)
           AS is_excluded
FROM trips
"""
CLEAN_TRIPS_SQL = f"""
SELECT report_id, table_idx, row_idx, driver, km, km_per_l, fuel_l, is_excluded FROM ({CLEANED_SQL})
"""


def classify_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each trip's vehicle type in the ``vehicles`` table."""
    trips = load_table(spark, data_dir, "trips").select(*ROW_KEY, "vehicle_no")
    return lookups.classify_vehicles(trips, load_table(spark, data_dir, "vehicles"))


CLASSIFY_VEHICLES_SQL = """
SELECT report_id, table_idx, row_idx, vehicle_no, coalesce(vehicle_type, 'unknown') AS vehicle_type
FROM trips LEFT JOIN (
    SELECT vehicle_no, first(vehicle_type ORDER BY priority, vehicle_type) AS vehicle_type
    FROM vehicles GROUP BY vehicle_no
) USING (vehicle_no)
"""


def attach_crew_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's crew size. The fuel bonus is halved for shared jobs."""
    trips_with_crew = settlement.attach_crew_size(load_table(spark, data_dir, "trips"))
    return trips_with_crew.select(*ROW_KEY, "job_no", "crew_size")


ATTACH_CREW_SIZE_SQL = """
SELECT report_id, table_idx, row_idx, job_no,
       CASE WHEN job_no = '' THEN NULL
            WHEN count(*) OVER (PARTITION BY report_id, job_no) = 1 THEN 1 ELSE 2 END AS crew_size
FROM trips
"""


def distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trip a distance band, using the next row's distance for 0 km legs."""
    banded_trips = settlement.assign_distance_bands(
        _load_cleaned_trips(spark, data_dir)
    )
    return banded_trips.select(
        *ROW_KEY, "km", "effective_km", "is_continuous", "distance_band"
    )


BAND_SQL = """
CASE WHEN effective_km > 800 THEN 'long' WHEN effective_km > 350 THEN 'medium'
     WHEN is_continuous THEN 'short_cont' ELSE 'short' END
"""
DISTANCE_BANDS_SQL = f"""
SELECT *, {BAND_SQL} AS distance_band FROM (
    SELECT report_id, table_idx, row_idx, km,
           CASE WHEN km = 0 THEN lead(km, 1, 0) OVER w ELSE km END AS effective_km,
           km = 0 OR lag(km, 1, 1) OVER w = 0 AS is_continuous
    FROM ({CLEANED_SQL}) WINDOW w AS (PARTITION BY report_id, table_idx ORDER BY row_idx)
)
"""


def award_km_bonus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each driver's km per table and assign the distance bonus to their first trip in it."""
    entitlements = load_table(spark, data_dir, "entitlements")
    trips_with_bonus = settlement.award_km_bonus(
        _load_cleaned_trips(spark, data_dir), entitlements
    )
    return trips_with_bonus.select(*ROW_KEY, "driver", "total_km", "km_bonus")


ENTITLED_SQL = f"""
SELECT {normalize_name_sql("driver")} AS driver, arg_max(amount, entry_id) AS amount
FROM entitlements GROUP BY 1
"""
AWARD_KM_BONUS_SQL = f"""
SELECT report_id, table_idx, row_idx, driver,
       CASE WHEN driver IS NOT NULL THEN sum(km) OVER w END AS total_km,
       CASE WHEN driver IS NULL THEN NULL
            WHEN row_idx = min(row_idx) OVER w AND sum(km) OVER w > 5000 THEN coalesce(amount, 0)
            ELSE 0 END AS km_bonus
FROM ({CLEANED_SQL}) LEFT JOIN ({ENTITLED_SQL}) USING (driver)
WINDOW w AS (PARTITION BY report_id, table_idx, driver)
"""


def fuel_bonus_litres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's baseline and target rates, bonus status, and litres saved or owed."""
    banded_trips = settlement.assign_distance_bands(
        _load_cleaned_trips(spark, data_dir)
    )
    trips_with_litres = settlement.compute_fuel_bonus_litres(
        banded_trips, load_rules(spark, data_dir)
    )
    return trips_with_litres.select(
        *ROW_KEY,
        *RATE_CARD_KEY,
        "baseline_rate",
        "target_rate",
        "bonus_status",
        "litres",
    )


STATUS_SQL = """
CASE WHEN is_excluded THEN 'excluded' WHEN km_per_l IS NULL THEN 'no_rate_column'
     WHEN km = 0 THEN 'zero_km' WHEN baseline_rate IS NULL THEN 'unknown_vehicle'
     WHEN target_rate IS NULL OR target_rate <= 0 OR baseline_rate <= 0 THEN 'no_target'
     WHEN km_per_l <= 0 THEN 'no_reading' WHEN km_per_l > target_rate THEN 'above_target'
     WHEN km_per_l > baseline_rate THEN 'between' ELSE 'below_baseline' END
"""
LITRES_SQL = f"""
CASE {STATUS_SQL}
     WHEN 'no_reading' THEN km / target_rate
     WHEN 'above_target' THEN 0.75 * (km / baseline_rate - km / target_rate)
                              + 0.5 * (km / target_rate - km / km_per_l)
     WHEN 'between' THEN 0.75 * (km / baseline_rate - km / km_per_l)
                         - (km / km_per_l - km / target_rate)
     WHEN 'below_baseline' THEN km / target_rate - km / km_per_l
     ELSE 0 END
"""
FUEL_BONUS_LITRES_SQL = f"""
SELECT report_id, table_idx, row_idx, vehicle_type, distance_band, baseline_rate, target_rate,
       {STATUS_SQL} AS bonus_status, {LITRES_SQL} AS litres
FROM ({CLEAN_TRIPS_SQL})
JOIN ({CLASSIFY_VEHICLES_SQL}) USING (report_id, table_idx, row_idx)
JOIN ({DISTANCE_BANDS_SQL}) USING (report_id, table_idx, row_idx, km)
LEFT JOIN rate_card USING (vehicle_type, distance_band)
"""


def settle_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Settle and write all trips with their vehicle type, crew size, distance band and bonuses."""
    return settle_trip_table(*_load_job_arguments(spark, data_dir, output))


SETTLE_TRIPS_SQL = f"""
SELECT report_id, table_idx, row_idx, trip.driver, trip.job_no, crew_size, vehicle_no, vehicle_type,
       origin, is_excluded, if(is_excluded, 0, km) AS km, distance_band,
       if(is_excluded, 0 * fuel_l, fuel_l) AS fuel_l,
       if(is_excluded, 0 * km_per_l, km_per_l) AS km_per_l,
       extras, total_km, km_bonus, bonus_status,
       if(crew_size = 2, litres / 2, litres) AS bonus_litres,
       bonus_litres * 30 AS fuel_bonus, fuel_bonus + km_bonus AS total_bonus
FROM ({CLEANED_SQL}) trip
JOIN ({ATTACH_CREW_SIZE_SQL}) USING (report_id, table_idx, row_idx)
JOIN ({AWARD_KM_BONUS_SQL}) USING (report_id, table_idx, row_idx)
JOIN ({FUEL_BONUS_LITRES_SQL}) USING (report_id, table_idx, row_idx)
"""
# Settled trips joined with their rates and the source columns that settlement does not use.
SETTLED_SQL = f"""
SELECT settled.*, baseline_rate, target_rate, destination, departed_at, loaded_at,
       bonus_status IN ('above_target', 'between', 'below_baseline') AS is_measured
FROM ({SETTLE_TRIPS_SQL}) settled JOIN trips USING (report_id, table_idx, row_idx)
LEFT JOIN rate_card USING (vehicle_type, distance_band)
"""


def driver_table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bonuses by report table and driver."""
    table_totals = (
        _load_and_settle_trips(spark, data_dir)
        .transform(totals.driver_table_totals)
        .union()
    )
    return table_totals.drop("trip_count")


DRIVER_TABLE_TOTALS_SQL = f"""
SELECT report_id, table_idx, driver, min(row_idx) AS first_row_idx, sum(fuel_bonus) AS fuel_bonus,
       max(km_bonus) AS km_bonus, sum(fuel_bonus) + max(km_bonus) AS total_bonus
FROM ({SETTLE_TRIPS_SQL}) WHERE driver <> '' GROUP BY report_id, table_idx, driver
"""


def driver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bonuses by report and driver."""
    summary = (
        _load_and_settle_trips(spark, data_dir).transform(totals.driver_summary).union()
    )
    return summary.select(*totals.PAY_COLUMNS)


DRIVER_SUMMARY_SQL = f"""
SELECT *, fuel_bonus + km_bonus AS total_bonus FROM (
    SELECT report_id, driver, sum(fuel_bonus) AS fuel_bonus,
           arg_max(km_bonus, table_idx) AS km_bonus
    FROM ({DRIVER_TABLE_TOTALS_SQL}) GROUP BY report_id, driver
)
"""


def report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute table and report control totals, plus the legacy workbooks' double-counted total."""
    return totals.compute_report_totals(
        _load_and_settle_trips(spark, data_dir).union(), with_legacy=True
    )


REPORT_TOTALS_SQL = f"""
WITH amounts AS (
    SELECT report_id, table_idx, bonus_litres, fuel_bonus, km_bonus, total_bonus
    FROM ({SETTLE_TRIPS_SQL})
), subtotals AS (
    SELECT report_id, table_idx, sum(COLUMNS('bonus')) FROM amounts GROUP BY report_id, table_idx
)
SELECT report_id, 'subtotal' AS row_kind, * EXCLUDE (report_id) FROM subtotals
UNION ALL
SELECT report_id, 'grand_total', NULL, sum(COLUMNS('bonus')) FROM amounts GROUP BY report_id
UNION ALL
SELECT report_id, 'legacy_grand_total', NULL, sum(COLUMNS('bonus'))
FROM (SELECT * FROM amounts UNION ALL SELECT * FROM subtotals) GROUP BY report_id
"""


def detail_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the detail sheet: trips in document order, with subtotals and a grand total."""
    return exports.write_detail(*_load_job_arguments(spark, data_dir, output))


def export_detail_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the detail sheet as CSV with Thai labels, and read it back unchanged."""
    return exports.write_detail_csv(*_load_job_arguments(spark, data_dir, output))


DETAIL_REPORT_SQL = f"""
SELECT report_id,
       row_number() OVER (PARTITION BY report_id ORDER BY table_idx NULLS LAST, row_idx NULLS LAST)
           AS line_no,
       * EXCLUDE (report_id, is_excluded, bonus_status)
FROM (
    SELECT 'data' AS row_kind, * FROM ({SETTLE_TRIPS_SQL})
    UNION ALL BY NAME
    SELECT *, if(row_kind = 'subtotal', 'รวม', 'รวมทั้งหมด') AS driver
    FROM ({REPORT_TOTALS_SQL}) WHERE row_kind <> 'legacy_grand_total'
)
"""


def settle_bucketed_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store trips bucketed by report, then write the detail sheet from them without a shuffle."""
    trips, output_dir, rules = _load_job_arguments(spark, data_dir, output)
    store_bucketed_trips(trips, output_dir)
    return exports.write_detail(
        read_bucketed_trips(spark, output_dir), output_dir, rules
    )


SETTLE_BUCKETED_TRIPS_SQL = DETAIL_REPORT_SQL


def summary_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the summary sheet as CSV with Thai labels, and read it back unchanged."""
    return exports.write_summary_csv(*_load_job_arguments(spark, data_dir, output))


SUMMARY_REPORT_SQL = f"""
WITH lines AS (
    SELECT report_id, row_number() OVER (PARTITION BY report_id ORDER BY first_seen) AS line_no,
           'data' AS row_kind, driver, fuel_bonus, km_bonus, total_bonus
    FROM ({DRIVER_SUMMARY_SQL}) JOIN (
        SELECT report_id, driver, min([table_idx, row_idx]) AS first_seen
        FROM ({CLEANED_SQL}) GROUP BY report_id, driver
    ) USING (report_id, driver)
)
SELECT * FROM lines
UNION ALL
SELECT report_id, count(*) + 1, 'grand_total', 'รวมทั้งหมด', sum(COLUMNS('bonus'))
FROM lines GROUP BY report_id
"""


def export_report_sheets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one detail CSV and one summary CSV per report, and read them back."""
    sheet_rows = exports.write_sheets_per_report(
        *_load_job_arguments(spark, data_dir, output)
    )
    position_columns = (
        "report_id",
        "sheet",
        "line_no",
        "row_kind",
        "table_idx",
        "row_idx",
    )
    return sheet_rows.select(
        *position_columns, "driver", "job_no", "extras", *totals.SUMMARY_AMOUNT_COLUMNS
    )


EXPORT_REPORT_SHEETS_SQL = f"""
WITH detail AS ({DETAIL_REPORT_SQL}), own_columns AS (
    SELECT report_id, list(header ORDER BY first_seen) AS headers FROM (
        SELECT report_id, coalesce(extra.header, '') AS header, min([line_no, place]) AS first_seen
        FROM (SELECT *, unnest(extras) AS extra, generate_subscripts(extras, 1) AS place
              FROM detail)
        GROUP BY ALL
    ) GROUP BY report_id
)
SELECT report_id, 'detail' AS sheet, line_no, row_kind, table_idx, row_idx, driver, job_no,
       [struct_pack(header := label,
                    cell := [x.cell FOR x IN extras IF coalesce(x.header, '') = label][1])
        FOR label IN coalesce(headers, [])] AS extras,
       fuel_bonus, km_bonus, total_bonus
FROM detail LEFT JOIN own_columns USING (report_id)
UNION ALL BY NAME
SELECT *, 'summary' AS sheet, [] AS extras FROM ({SUMMARY_REPORT_SQL})
"""
