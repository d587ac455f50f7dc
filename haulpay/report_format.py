"""Labels and layout constants for the depot trip reports and the payroll sheets."""

# Row 0 of a table is the title, row 1 is the header, and trip rows follow.
HEADER_ROW_INDEX = 1
FIRST_DATA_ROW_INDEX = 2

# Zero-based index of the job number cell used to compute crew size, regardless of the headers.
JOB_CELL_INDEX = 2

# Thai for "total" and "grand total". TOTAL_LABEL also identifies total rows in input reports.
TOTAL_LABEL = "รวม"
GRAND_TOTAL_LABEL = "รวมทั้งหมด"

# Maps each trip column to its header in the source reports.
TRIP_HEADERS = {
    "driver": "ชื่อ-นามสกุล",
    "job_no": "เลข Job",
    "vehicle_no": "เบอร์รถ",
    "origin": "ต้นทาง",
    "km": "กิโลเมตร",
    "km_per_l": "เรท",
    "fuel_l": "น้ำมัน(ลิตร)",
}

# Headers of the "date" and "destination" columns, which settlement does not use.
DATE_HEADER = "วันที่"
DESTINATION_HEADER = "ปลายทาง"

# Maps header variants to canonical headers. The export corrupts the fuel header with 22 spaces.
HEADER_ALIASES = {
    "ชื่อ พขร.": "ชื่อ-นามสกุล",
    "น้ำม                      มัน(ลิตร)": "น้ำมัน(ลิตร)",
}

# A table needs one header from each entry to be settled. The abbreviation "พขร." passes validation
# but does not populate the driver column, so such a table's fuel bonuses appear in no summary.
REQUIRED_HEADERS = {
    "vehicle_no": ("เบอร์รถ",),
    "km": ("กิโลเมตร",),
    "job_no": ("เลข Job",),
    "driver": ("ชื่อ-นามสกุล", "พขร."),
}

# Column labels for the detail and summary sheets.
DETAIL_LABELS = {
    **TRIP_HEADERS,
    "crew_size": "จำนวน พขร.",
    "vehicle_type": "ประเภทรถ",
    "distance_band": "ประเภทระยะทาง",
    "total_km": "รวมกิโลเมตร",
    "km_bonus": "โบนัสกิโลเมตร",
    "bonus_litres": "เบี้ยคำนวณ",
    "fuel_bonus": "เบี้ยคำนวณ x ราคาน้ำมัน",
    "total_bonus": "รวมโบนัสทั้งหมด",
}
SUMMARY_LABELS = {
    "driver": "ชื่อ-นามสกุล",
    "fuel_bonus": "เบี้ยประหยัดน้ำมัน",
    "km_bonus": "โบนัสกิโลเมตร",
    "total_bonus": "รวมโบนัสทั้งหมด",
}

# Distance band labels used by the payroll office, including its nonstandard spelling for "medium".
BAND_LABELS = {
    "short_cont": "น้อยกว่า 350 กม. (ต่อเนื่อง)",
    "short": "น้อยกว่า 350 กม.",
    "medium": "มากกว่า 350 และน้อยว่า 800 กม.",
    "long": "มากกว่า 800 กม.",
}
