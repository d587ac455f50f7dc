"""Queries over ``report_rows``, the staged table rows of previously parsed reports."""

from pyspark.sql import DataFrame, SparkSession

from haulpay.analytics import header_aliases, report_checks
from haulpay.operators import report_tables
from haulpay.plans.settle import settle_stored_rows
from haulpay.queries.settlement import (
    AWARD_KM_BONUS_SQL,
    FUEL_BONUS_LITRES_SQL,
    normalize_name_sql,
    parse_number_sql,
)
from haulpay.schemas import ROW_KEY
from haulpay.sources.datasets import load_rules, load_table, create_scratch_folder


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "report_rows")


def select_data_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data rows of the report tables, excluding title, header and total rows."""
    return report_tables.select_data_rows(_rows(spark, data_dir)).select(*ROW_KEY, "td")


SELECT_DATA_ROWS_SQL = """
SELECT report_id, table_idx, row_idx, td FROM report_rows
WHERE row_idx >= 2 AND len(td) > 0 AND NOT contains(row_text, 'รวม')
"""


def validate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's headers and a validation status showing whether it can be settled."""
    return report_tables.validate_tables(_rows(spark, data_dir))


VALIDATE_TABLES_SQL = f"""
SELECT report_id, table_idx, coalesce(th, []) AS headers,
       concat_ws(',', if(list_contains(headers, 'เบอร์รถ'), NULL, 'vehicle_no'),
                      if(list_contains(headers, 'กิโลเมตร'), NULL, 'km'),
                      if(list_contains(headers, 'เลข Job'), NULL, 'job_no'),
                      if(list_has_any(headers, ['ชื่อ-นามสกุล', 'ชื่อ พขร.', 'พขร.']), NULL, 'driver'))
           AS missing,
       CASE WHEN row_count < 2 THEN 'too_few_rows' WHEN len(headers) = 0 THEN 'no_header'
            WHEN has_data IS NULL THEN 'no_data' WHEN missing <> '' THEN 'missing_columns'
            ELSE 'accepted' END AS status
FROM (SELECT report_id, table_idx, count(*) AS row_count FROM report_rows GROUP BY ALL)
LEFT JOIN (SELECT * FROM report_rows WHERE row_idx = 1) USING (report_id, table_idx)
LEFT JOIN (SELECT DISTINCT report_id, table_idx, true AS has_data FROM ({SELECT_DATA_ROWS_SQL}))
    USING (report_id, table_idx)
"""


def fit_row_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pad or truncate data rows to the width of their table's header."""
    return report_tables.fit_row_width(_rows(spark, data_dir))


FIT_ROW_WIDTH_SQL = f"""
SELECT report_id, table_idx, row_idx, list_resize(td, len(headers), '') AS cells,
       (len(headers) - len(td))::INT AS width_change
FROM ({SELECT_DATA_ROWS_SQL}) JOIN ({VALIDATE_TABLES_SQL}) USING (report_id, table_idx)
WHERE len(headers) > 0
"""


def bind_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw trips from accepted tables by mapping positional cells to named columns."""
    return report_tables.bind_records(_rows(spark, data_dir))


# All rows below the header in tables with the required headers, with cells mapped to named columns.
NAMED_ROWS_SQL = f"""
WITH renamed AS (
    SELECT report_id, table_idx, row_idx, td, row_text, list_resize(td, len(headers), '') AS cells,
           [CASE header WHEN 'ชื่อ พขร.' THEN 'ชื่อ-นามสกุล'
                        WHEN 'น้ำม' || repeat(' ', 22) || 'มัน(ลิตร)' THEN 'น้ำมัน(ลิตร)'
                        ELSE header END FOR header IN headers] AS labels
    FROM report_rows JOIN ({VALIDATE_TABLES_SQL}) USING (report_id, table_idx)
    WHERE row_idx >= 2 AND missing = ''
)
SELECT report_id, table_idx, row_idx, td, row_text, len(labels) AS width,
       cells[list_position(labels, 'ชื่อ-นามสกุล')] AS driver,
       cells[list_position(labels, 'เลข Job')] AS job_no,
       cells[list_position(labels, 'เบอร์รถ')] AS vehicle_no,
       cells[list_position(labels, 'ต้นทาง')] AS origin,
       cells[list_position(labels, 'กิโลเมตร')] AS km,
       cells[list_position(labels, 'เรท')] AS km_per_l,
       cells[list_position(labels, 'น้ำมัน(ลิตร)')] AS fuel_l,
       [struct_pack(header := labels[i], cell := cells[i]) FOR i IN range(1, len(labels) + 1)
        IF list_position(labels, labels[i]) = i AND labels[i] NOT IN
           ('ชื่อ-นามสกุล', 'เลข Job', 'เบอร์รถ', 'ต้นทาง', 'กิโลเมตร', 'เรท', 'น้ำมัน(ลิตร)')] AS extras
FROM renamed
"""
BIND_RECORDS_SQL = f"""
SELECT * EXCLUDE (td, row_text, width) FROM ({NAMED_ROWS_SQL})
WHERE len(td) > 0 AND NOT contains(row_text, 'รวม')
"""


def job_crew_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crew size (1 or 2) of each job in each report."""
    return report_tables.job_crew_counts(_rows(spark, data_dir))


JOB_CREW_COUNTS_SQL = f"""
SELECT report_id, td[3] AS job_no, if(count(*) = 1, 1, 2) AS crew_size
FROM ({SELECT_DATA_ROWS_SQL}) WHERE td[3] <> '' GROUP BY report_id, td[3]
"""


def settle_staged_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Settle reports from their stored rows, and return the written driver summary."""
    rules = load_rules(spark, data_dir)
    return settle_stored_rows(
        _rows(spark, data_dir), output or create_scratch_folder(spark), rules
    )


SETTLE_STAGED_ROWS_SQL = f"""
WITH trips AS ({BIND_RECORDS_SQL})
SELECT *, fuel_bonus + km_bonus AS total_bonus FROM (
    SELECT report_id, driver, count(*) AS trip_count,
           sum(30 * if(crew_size = 2, litres / 2, litres)) AS fuel_bonus,
           last(km_bonus ORDER BY table_idx, km_bonus) AS km_bonus
    FROM (SELECT report_id, table_idx, row_idx, job_no FROM trips)
    JOIN ({FUEL_BONUS_LITRES_SQL}) USING (report_id, table_idx, row_idx)
    JOIN ({AWARD_KM_BONUS_SQL}) USING (report_id, table_idx, row_idx)
    LEFT JOIN ({JOB_CREW_COUNTS_SQL}) USING (report_id, job_no)
    WHERE driver <> '' GROUP BY report_id, driver
)
"""


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the header layouts in use, to detect schema drift that breaks settlement."""
    return report_checks.header_layouts(_rows(spark, data_dir))


HEADER_LAYOUTS_SQL = f"""
SELECT headers, count(DISTINCT (report_id, table_idx)) AS table_count,
       count(DISTINCT report_id) AS report_count, count(row_idx) AS data_rows,
       missing = '' AS has_required, list_position(headers, 'เลข Job') AS job_position
FROM ({VALIDATE_TABLES_SQL}) LEFT JOIN ({SELECT_DATA_ROWS_SQL}) USING (report_id, table_idx)
WHERE len(headers) > 0 GROUP BY headers, missing
"""


def dropped_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid trips dropped from settlement because a cell contains the Thai word for total."""
    return report_checks.summarise_dropped_trips(_rows(spark, data_dir))


DROPPED_TRIP_ROWS_SQL = f"""
SELECT report_id, table_idx, row_idx, {normalize_name_sql("driver")} AS driver, job_no, vehicle_no, origin,
       {parse_number_sql("km")} AS km
FROM ({NAMED_ROWS_SQL})
WHERE contains(row_text, 'รวม') AND job_no <> '' AND vehicle_no <> '' AND NOT contains(td[1], 'รวม')
"""


def printed_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each table's printed kilometre total with the sum of its parsed trips."""
    return report_checks.printed_total_check(_rows(spark, data_dir))


PRINTED_TOTAL_CHECK_SQL = f"""
SELECT *, CASE WHEN printed_km IS NULL THEN 'no_total'
               WHEN abs(trip_km - printed_km) <= 0.01 THEN 'match' ELSE 'mismatch' END AS verdict
FROM (
    SELECT report_id, table_idx, sum({parse_number_sql("km")}) AS trip_km
    FROM ({BIND_RECORDS_SQL}) GROUP BY report_id, table_idx
) LEFT JOIN (
    SELECT report_id, table_idx, arg_max({parse_number_sql("km")}, row_idx) AS printed_km
    FROM ({NAMED_ROWS_SQL}) WHERE td[1] = 'รวม' AND len(td) = width GROUP BY report_id, table_idx
) USING (report_id, table_idx)
"""


def suggest_header_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a trip column for each unrecognised header, so rejected tables can be recovered."""
    return header_aliases.suggest_header_aliases(_rows(spark, data_dir))
