"""Generate small random tables of mostly edge cases. All data, even corrupt files, is synthetic."""

from random import Random

from haulpay.report_format import HEADER_ALIASES, TRIP_HEADERS
from haulpay.rules import DISTANCE_BANDS
from tests.brute_force import extract_table_rows
from tests.builders import day, make_delivery, make_html_table

_CELL_VALUES = {
    "driver": [
        *["Ann Lee", "Ann  Lee", "\u00a0Ann\tLee\x1f", "Bo Tan", "Bo Tan", "นาย สม ใจ"]
        * 2,
        *[
            "ann lee",
            "Ann Lee\u200b",
            "Bo Tam",
            'Cy "C", \\N',
            "𝐀 B",
            "Ａ B",
            "",
            " ",
            None,
        ],
    ],
    "job_no": ["", "-", "-", "j1", "J1 ", *(f"J{number}" for number in range(160))],
    "vehicle_no": [
        *["A1", "A1", "B2", "C3", "D4"] * 3,
        "T5",
        "a1",
        "0A1",
        "B2 ",
        "",
        "000",
        "Z9",
    ],
    "origin": [
        *["Depot", "ท่าเรือ"] * 8,
        "depot",
        "",
        None,
        "x aat Toy",
        "รถซ่อม ก",
        "AAT  TOY",
    ],
    "km": [
        *["0", "", "100.1", "230.7", "350", "350.01", "612.3", "800", "801", "1,200"]
        * 3,
        *[
            "5000",
            "-120",
            "-0",
            "4,5",
            "\xa077 ",
            ".5",
            "88.",
            "+9",
            "1e3",
            "2E-1",
            "1e999",
            "12d",
        ],
        *["NaN", "inf", "1_000", "๑๒", "0x1p3", "\x015", "5\n", ",", "1 2"],
    ],
    "km_per_l": [
        *["3", "3.6", "4", "4.1", "4.25", "4.5", "4.9", "5", "5.5", "7"] * 3,
        *["", "0", "-4", "4,2", "x", "1", "15", "15.1", None],
    ],
    "fuel_l": ["25", "50.5", "87.5", "120", "200", "", "0", "-3", "n/a", None],
}
_NOTES = [
    "",
    " padded ",
    'say "hi", ok',
    "two\nlines",
    "cr\rlf\r\n",
    "a\\b\\",
    "\\N",
    "null",
]
_FILE_NAME_TEMPLATES = ["file {}.xls", "{}", "file {} [2]+%20.html", "_{} 10:30.gz"]


def tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    trips = _trips(rng)
    files = _generate_files(rng)
    archived_reports = {f"old{index}": _generate_document(rng) for index in range(8)}
    return {
        "trips": trips,
        "trip_corrections": _generate_corrections(rng, trips),
        "report_files": files,
        "report_rows": [
            row
            for name in archived_reports
            for row in extract_table_rows(name, archived_reports[name])
        ],
        **_generate_rule_tables(rng),
    }


def _generate_cells(rng: Random) -> dict:
    return {name: rng.choice(values) for name, values in _CELL_VALUES.items()}


def _trips(rng: Random) -> list[dict]:
    trips = []
    for report_id, table_count in {
        "hot.xls": 9,
        "b (1).xls": 4,
        "c": 3,
        "ง": 2,
        "e": 1,
    }.items():
        for table_idx in rng.sample(range(20), table_count):
            row_idx = 1
            for _ in range(rng.choice([1, 2, 15, 60, 110])):
                row_idx += rng.choice([1, 1, 1, 2, 10**12])
                departure_day = rng.randrange(-160, 480) / 4
                notes = rng.sample(_NOTES, 2)
                trips.append(
                    {"report_id": report_id, "table_idx": table_idx, "row_idx": row_idx}
                    | _generate_cells(rng)
                    | {
                        "extras": [{"header": "", "cell": note} for note in notes],
                        "destination": rng.choice(["Port"] * 6 + ["Depot", "", None]),
                        "departed_at": (
                            None if rng.random() < 0.05 else day(departure_day)
                        ),
                        "loaded_at": day(departure_day + rng.choice([0, 7, 7.25])),
                    }
                )
    rng.shuffle(trips)
    duplicate_trips = trips[-60:]
    trips += [
        trip | {"row_idx": 10**15 + index} for index, trip in enumerate(duplicate_trips)
    ]
    return trips


def _generate_corrections(rng: Random, trips: list[dict]) -> list[dict]:
    targets = [trip for trip in trips if trip["report_id"] != "c"][:25]
    targets += [targets[0] | {"row_idx": 0}, targets[1] | {"table_idx": 99}]
    targets += [targets[2] | {"report_id": "new"}]
    corrections = [
        rng.choice(targets)
        | _generate_cells(rng)
        | {
            "correction_id": correction_id,
            "is_deleted": rng.random() < 0.3,
            "corrected_at": day(rng.randrange(3)),
            "received_at": day(rng.randrange(30)),
        }
        for correction_id in range(70)
    ]
    return corrections + corrections[:9]


def _generate_document(rng: Random) -> str:
    parts = []
    for _ in range(rng.randint(1, 5)):
        columns = [
            "no",
            "driver",
            "job_no",
            "vehicle_no",
            "origin",
            "km",
            "km_per_l",
            "fuel_l",
        ]
        if rng.random() < 0.3:
            rng.shuffle(columns)
        if rng.random() < 0.3:
            columns.remove(rng.choice(columns))
        if rng.random() < 0.3:
            columns.append(rng.choice(columns))
        header_variants = {name: [header] for name, header in TRIP_HEADERS.items()} | {
            "no": ["ลำดับ", ""]
        }
        header_variants["driver"] += [*[next(iter(HEADER_ALIASES))] * 3, "พขร."]
        header_variants["fuel_l"] += [list(HEADER_ALIASES)[1]]
        rows = []
        for _ in range(rng.choice([0, 1, 8, 30])):
            cells = _generate_cells(rng) | {"no": "1"}
            if rng.random() < 0.1:
                cells[rng.choice(["no", "origin"])] = rng.choice(
                    ["รวม", "คลังรวมสินค้า"]
                )
            row = [cells[name] or "" for name in columns] + ["surplus"]
            rows.append(row[: rng.choice([len(columns)] * 8 + [0, 1, 3, 5, len(row)])])
        parts.append(
            make_html_table(
                rows, [rng.choice(header_variants[name]) for name in columns]
            )
        )
        parts.append(
            rng.choice(["", "", "<table></table>", "<table><tr><td>x</table>"])
        )
    if rng.random() < 0.3:
        parts = ["<TABLE><TR><TD>", *parts]
    return "".join(parts)


def _generate_files(rng: Random) -> list[dict]:
    contents = [_generate_document(rng).encode() for _ in range(12)]
    contents += [b"\xef\xbb\xbf" + contents[0].replace(b"\n", b"\r\n"), contents[1]]
    contents += [
        b"",
        b"\xd0\xcf\x11\xe0",
        "<table>ก".encode("tis_620"),
        b"<p>none</p>",
        b"<table>",
    ]
    files = [
        make_delivery(
            rng.choice(_FILE_NAME_TEMPLATES).format(index),
            content,
            exported=rng.randrange(3),
            received_at=day(rng.randrange(3, 12)),
            depot=rng.choice(["D1", "D1", "D2", "D2", None]),
            pay_month=rng.choice(["2025-01"] * 5 + ["2025-02", None]),
            fuel_price=rng.choice(
                ["32.5", " 28 ", "31,5", "", None, "x", "0", "1e999", "3e1"]
            ),
        )
        for index, content in enumerate(contents)
    ]
    return files + files[::3] + files[:1] * 5


def _generate_rule_tables(rng: Random) -> dict[str, list[dict]]:
    vehicles = [
        ("A1", "heavy", 2),
        ("A1", "light", 1),
        ("B2", "light", 1),
        ("B2", "heavy", 1),
    ]
    vehicles += [("C3", "odd", 3)] * 2 + [
        ("D4", "heavy", 2),
        ("T5", "tanker", 4),
        ("00", "odd", 3),
    ]
    rates = {
        "heavy": [(3.6, 4.1)] * 4,
        "light": [(4.0, 4.25), (4.0, 4.5), (4.0, 5.0), (4.0, None)],
    }
    rates["odd"] = [(5.0, 4.0), (0.0, 4.0), (4.5, 4.5), (4.0, -1.0)]
    proposals = [(1, "heavy", "long", 3.0, 3.5), (1, "tanker", "short", 4.0, 4.5)]
    proposals += [(2, "light", "medium", 4.0, None), (2, "unknown", "long", 5.0, 4.0)]
    proposals += [(3, "absent", "long", 4.0, 5.0)]
    entitlements = [
        ("Ann  Lee", 900.0),
        ("Ann Lee", 450.0),
        ("Bo Tan", 300.0),
        ("Bo Tan ", 300.0),
    ]
    entitlements += [
        ("นาย สม ใจ", 0.0),
        (" ", 50.0),
        ("Never Drives", 10.0),
        ("Bo Tam", -20.0),
    ]
    rate_columns = ("vehicle_type", "distance_band", "baseline_rate", "target_rate")

    def to_records(columns, rows):
        return [dict(zip(columns, row, strict=True)) for row in rows]

    return {
        "vehicles": to_records(("vehicle_no", "vehicle_type", "priority"), vehicles),
        "rate_card": to_records(
            rate_columns,
            [
                (vehicle_type, DISTANCE_BANDS[i], *rates[vehicle_type][i])
                for vehicle_type in rates
                for i in range(4)
            ],
        ),
        "rate_proposals": to_records(("proposal_id", *rate_columns), proposals),
        "entitlements": to_records(
            ("entry_id", "driver", "amount"),
            [(i, *row) for i, row in enumerate(entitlements)],
        ),
        "header_aliases": to_records(
            ("alias_id", "header", "alias_for"),
            [
                (1, "พขร.", "ชื่อ พขร."),
                (2, "", "กิโลเมตร"),
                (3, "เรท", "ต้นทาง"),
                (4, "เรท", None),
                (5, "ชื่อ-นามสกุล", "พขร."),
                (6, "เลข Job", "เลข Job"),
            ],
        ),
        "fuel_prices": [
            {
                "notice_id": notice_id,
                "valid_from": day(rng.choice([-20, -19.75, -5, 0, 1, 70, 71, 72])),
                "price": rng.choice([None, 28.5, 31.25, 33.0]),
            }
            for notice_id in range(14)
        ],
    }
