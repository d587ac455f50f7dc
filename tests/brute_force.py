"""Brute-force reference implementations of the steps that cannot be expressed in SQL."""

from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

from haulpay.queries import settlement, stored_rows
from tests.builders import make_arrow_table
from tests.compare import connect_duckdb, fetch_sql_rows


@dataclass
class _Element:
    tag: str
    children: list = field(default_factory=list)

    def descendants(self, tag: str):
        for child in self.children:
            if isinstance(child, _Element):
                if child.tag == tag:
                    yield child
                yield from child.descendants(tag)

    def text(self) -> str:
        if self.tag in ("script", "style"):
            return ""
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [_Element("")]

    def handle_starttag(self, tag, attrs):
        if tag not in ("br", "hr", "img", "input", "meta"):
            element = _Element(tag)
            self.path[-1].children.append(element)
            self.path.append(element)

    def handle_endtag(self, tag):
        open_depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if open_depths:
            del self.path[open_depths[-1] :]

    def handle_data(self, data):
        self.path[-1].children.append(data)


def parse_tables(html: str) -> list[list[tuple]]:
    """Extract a document's tables by building its full tree with the standard library parser."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return [
        [
            (
                [cell.text().strip() for cell in row.descendants("th")],
                [cell.text().strip() for cell in row.descendants("td")],
                " ".join(row.text().split()),
            )
            for row in table.descendants("tr")
        ]
        for table in builder.path[0].descendants("table")
    ]


def extract_table_rows(report_id: str, html: str) -> list[dict]:
    columns = ("report_id", "table_idx", "row_idx", "th", "td", "row_text")
    return [
        dict(zip(columns, (report_id, table_idx, row_idx, *row), strict=True))
        for table_idx, table in enumerate(parse_tables(html))
        for row_idx, row in enumerate(table)
    ]


def decode_content(content: bytes) -> str | None:
    try:
        return content.decode().replace("\r\n", "\n").replace("\r", "\n")
    except UnicodeDecodeError:
        return None


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(prev[j] + (left_char != right_char), prev[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


class ExpectedDeliveries:
    """Expected results for a directory's ``report_files``, parsed in Python and settled in SQL."""

    def __init__(self, data_dir: str):
        self.database = connect_duckdb(data_dir)
        self.files = self.sql("SELECT DISTINCT * FROM report_files")
        self.html = {
            file["report_id"]: decode_content(file["content"]) for file in self.files
        }
        self.rows = [
            row
            for name in self.html
            for row in extract_table_rows(name, self.html[name] or "")
        ]
        self.database.register("split_rows", make_arrow_table("report_rows", self.rows))
        self.database.execute("CREATE OR REPLACE VIEW report_rows AS FROM split_rows")
        self.database.execute(
            f"CREATE TABLE imported AS {stored_rows.BIND_RECORDS_SQL}"
        )
        self.database.execute("CREATE OR REPLACE VIEW trips AS FROM imported")

    def sql(self, statement: str) -> list[dict]:
        return fetch_sql_rows(self.database, statement)

    def trips(self) -> list[dict]:
        return self.sql("FROM trips")

    def detail(self) -> list[dict]:
        return self._with_file_crews_and_prices(settlement.DETAIL_REPORT_SQL)

    def summary(self) -> list[dict]:
        return self._with_file_crews_and_prices(settlement.SUMMARY_REPORT_SQL)

    def pay(self) -> list[dict]:
        return self._with_file_crews_and_prices(settlement.DRIVER_SUMMARY_SQL)

    def _with_file_crews_and_prices(self, statement: str) -> list[dict]:
        crews_sql = f"""
            SELECT report_id, table_idx, row_idx, crew_size, price FROM trips
            LEFT JOIN ({stored_rows.JOB_CREW_COUNTS_SQL}) USING (report_id, job_no)
            JOIN (
                SELECT DISTINCT report_id, if(fuel_price NOT LIKE '%,%',
                    {settlement.parse_number_sql("fuel_price", otherwise="30")}, 30) AS price
                FROM report_files
            ) USING (report_id)"""
        statement = statement.replace(settlement.ATTACH_CREW_SIZE_SQL, crews_sql)
        return self.sql(statement.replace("bonus_litres * 30", "bonus_litres * price"))

    def table_audit(self) -> list[dict]:
        validation_rows = self.sql(stored_rows.VALIDATE_TABLES_SQL)
        status = {
            (row["report_id"], row["table_idx"]): row["status"]
            for row in validation_rows
        }
        excluded_trips = self.sql(
            f"FROM ({settlement.CLEAN_TRIPS_SQL}) WHERE is_excluded"
        )
        excluded_keys = [
            (trip["report_id"], trip["table_idx"]) for trip in excluded_trips
        ]
        audit = []
        for report_id, html in self.html.items():
            for table_idx, rows in enumerate(parse_tables(html or "")):
                data_rows = [td for _, td, text in rows[2:] if td and "รวม" not in text]
                header_count = len(rows[1][0]) if data_rows else 0
                audit.append(
                    {
                        "report_id": report_id,
                        "table_idx": table_idx,
                        "status": status.get((report_id, table_idx), "too_few_rows"),
                        "row_count": len(rows),
                        "marker_rows": sum("รวม" in text for _, _, text in rows[2:]),
                        "data_rows": len(data_rows),
                        "resized_rows": sum(
                            0 < header_count != len(td) for td in data_rows
                        ),
                        "excluded_rows": excluded_keys.count((report_id, table_idx)),
                    }
                )
        return audit

    def file_audit(self) -> list[dict]:
        tables = self.table_audit()
        jobs = self.sql(stored_rows.JOB_CREW_COUNTS_SQL)
        audit = []
        for report_id, html in self.html.items():
            report_tables = [
                table for table in tables if table["report_id"] == report_id
            ]
            accepted = [
                table for table in report_tables if table["status"] == "accepted"
            ]
            status = (
                "settled"
                if accepted
                else "no_valid_table" if report_tables else "no_tables"
            )
            audit.append(
                {
                    "report_id": report_id,
                    "status": "unreadable" if html is None else status,
                    "table_count": len(report_tables),
                    "accepted_tables": len(accepted),
                    "trip_count": sum(table["data_rows"] for table in accepted),
                    "distinct_jobs": sum(job["report_id"] == report_id for job in jobs),
                }
            )
        return audit

    def exports_by_period(self) -> dict[tuple[str, str], list[str]]:
        """Return the IDs of reports that contain trips, by depot and pay month, oldest first."""
        valid_report_ids = {trip["report_id"] for trip in self.trips()}
        exports = defaultdict(list)
        for file in sorted(
            self.files, key=lambda file: (file["exported_at"], file["report_id"])
        ):
            period = (file["depot"], file["pay_month"])
            if file["report_id"] in valid_report_ids and None not in period:
                exports[period].append(file["report_id"])
        return exports
