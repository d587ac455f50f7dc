"""Builders for small test inputs. All names, places and amounts in the tests are synthetic."""

from contextlib import contextmanager
from datetime import datetime, timedelta
from html import escape
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from haulpay.schemas import EXTRAS_TYPE, TABLE_SCHEMAS

START_TIME = datetime(2025, 1, 6)
HEADERS = ["ลำดับ", "ชื่อ พขร.", "เลข Job", "เบอร์รถ", "ต้นทาง", "กิโลเมตร", "เรท"]
# 27 KB of HTML with unclosed tags. Its nested cells expand to nearly three billion characters.
UNCLOSED_REPORT = ("<table>" + ("<tr>" + "<td>1234" * 8) * 400 + "</table>").encode()

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    EXTRAS_TYPE: pa.list_(pa.struct({"header": pa.string(), "cell": pa.string()})),
}


def day(number: float) -> datetime:
    return START_TIME + timedelta(days=number)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    fields = dict(field.split() for field in TABLE_SCHEMAS[name].split(", "))
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in fields.items()}
    )
    return pa.Table.from_pylist(rows, schema)


def table(spark, name: str, rows: list[dict]):
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, files: dict[str, bytes]) -> None:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)


def make_trip_rows(*overrides: dict) -> list[dict]:
    """Build consecutive trip rows for one table, applying each override to valid defaults."""
    return [
        {
            "report_id": "r",
            "table_idx": 0,
            "row_idx": 2 + index,
            "driver": "Driver A",
            "job_no": f"job{index}",
            "vehicle_no": "91",
            "origin": "Depot",
            "km": "440",
            "km_per_l": "5",
            "fuel_l": "88",
            "extras": [],
            "destination": "Port",
            "departed_at": START_TIME,
            "loaded_at": START_TIME,
        }
        | override
        for index, override in enumerate(overrides)
    ]


def trips(spark, *overrides: dict):
    return table(spark, "trips", make_trip_rows(*overrides))


def make_correction(correction_id: int, row_idx: int, made: float, **values) -> dict:
    defaults = {
        "is_deleted": False,
        "corrected_at": day(made),
        "received_at": day(made),
    }
    return make_trip_rows(
        {"correction_id": correction_id, "row_idx": row_idx} | defaults | values
    )[0]


def make_html_table(rows: list[list[str]], headers: list[str] = HEADERS) -> str:
    def render_row(tag: str, cells: list[str]) -> str:
        return (
            "<tr>"
            + "".join(f"<{tag}>{escape(cell)}</{tag}>" for cell in cells)
            + "</tr>\n"
        )

    body = "".join(render_row("td", row) for row in rows)
    return f"<table>{render_row('td', ['Title'])}{render_row('th', headers)}{body}</table>\n"


def make_one_trip_report(*drivers: str, km: str = "440") -> bytes:
    """Build a report with one trip per driver and no fuel reading (100 litres each at 440 km)."""
    rows = [["1", name, f"job of {name}", "91", "Depot", km, ""] for name in drivers]
    return make_html_table(rows).encode()


def make_delivery(
    report_id: str, content: bytes, exported: float = 0, **values
) -> dict:
    return {
        "report_id": report_id,
        "depot": "D1",
        "pay_month": "2025-01",
        "exported_at": day(exported),
        "received_at": day(exported),
        "content": content,
    } | values


def collect_column(df, column: str) -> list:
    """Collect one column of a trips DataFrame in document order."""
    rows = df.select("report_id", "table_idx", "row_idx", column).collect()
    return [row[3] for row in sorted(rows, key=lambda row: row[:3])]


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session config values, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def mounted(spark, **folders: Path):
    """Temporarily mount local directories in a Hadoop ViewFs mount table and yield its URI."""
    name = f"store{uuid4().hex}"
    links = {
        f"fs.viewfs.mounttable.{name}.link./{mount}": folders[mount].as_uri()
        for mount in folders
    }
    with settings(spark, links):
        yield f"viewfs://{name}"
