"""A small hand-made hospital extract with known answers; every row is invented for the tests.

It covers stays clipped at both ends, open stays, a NULL discharge, a next entry
without a time, two summaries of one admission, orphans, same-instant entries,
negative hours, a blank time and an unlisted unit.
"""

from __future__ import annotations

import datetime as dt

from ward_analytics.schema import SCHEMAS


def d(text: str) -> dt.datetime:
    if " " in text:
        return dt.datetime.fromisoformat(text)
    return dt.datetime.fromisoformat(text + " 00:00:00")


OPEN = d("1753-01-01")

ADMISSIONS = [
    (1, 101, 1, 1, 1, 1, 601, d("2024-04-05"), d("2024-04-09"), "10:00:00", "O80"),
    (2, 102, 2, 2, 1, 1, 602, d("2024-03-20"), OPEN, "", "O80"),
    (3, 103, 1, 3, 1, 1, 601, d("2024-04-29"), d("2024-05-02"), "09:00:00", "O80"),
    (4, 104, 1, 1, 1, 1, 601, d("2024-04-10"), None, None, "O80"),
    (5, 105, 1, 2, 1, 1, 602, d("2024-04-08"), d("2024-04-09"), "12:00:00", "O82"),
    (6, 106, 1, 9, 1, 1, 901, d("2024-03-30"), d("2024-04-02"), "06:30:00", "J96"),
    (7, 107, 1, 1, 1, 9, 601, d("2024-04-12"), d("2024-04-13"), "08:00:00", "O80"),
    (8, 108, 1, 2, 1, 1, 601, d("2024-04-15"), d("2024-04-15"), "08:00:00", "O80"),
    (9, 109, 1, 1, 1, 1, 601, d("2024-04-30 10:00:00"), d("2024-05-02 15:00:00"), "15:00:00", "O80"),
    (10, 110, 1, 1, 1, 1, 601, d("2024-04-20"), d("2024-04-22"), "18:00:00", "O80"),
    (11, 111, 1, 2, 1, 1, 990, d("2024-04-01"), d("2024-04-04"), "", None),
    (12, 112, 1, 1, 1, 1, 601, d("2024-03-01"), d("2024-03-31"), "23:00:00", "O80"),
    (13, 113, 1, 1, 1, 1, 602, d("2024-04-30"), d("2024-04-30"), "14:00:00", "O80"),
]

TRANSFERS = [
    (1, d("2024-04-05"), "10:59:00", 901, "A"),
    (1, d("2024-04-05"), "11:01:00", 601, "A"),
    (2, d("2024-03-20"), "08:00:00", 602, "A"),
    (3, d("2024-04-29"), "22:00:00", 601, "A"),
    (4, d("2024-04-10"), "08:00:00", 602, "B"),
    (4, d("2024-04-11"), "08:00:00", 601, "B"),
    (5, d("2024-04-08"), "12:00:00", 602, "B"),
    (6, d("2024-03-30"), "20:00:00", 901, "A"),
    (7, d("2024-04-12"), "08:00:00", 601, "A"),
    (8, d("2024-04-15"), "10:00:00", 601, "A"),
    (10, d("2024-04-20"), "06:00:00", 602, "B"),
    (10, d("2024-04-21"), None, 601, "A"),
    (11, d("2024-04-01"), "00:00:00", 990, "A"),
    (12, d("2024-03-01"), "09:00:00", 601, "A"),
    (13, d("2024-04-30"), "09:00:00", 602, "C"),
    (13, d("2024-04-30"), "09:00:00", 601, "C"),
    (99, d("2024-04-02"), "08:00:00", 601, "C"),
    (99, d("2024-04-03"), "08:00:00", 602, "C"),
]

INSURERS = [(1, "Plan A"), (2, "Plan B"), (3, "Plan A  "), (4, "Plan C")]
PATIENTS = [(1, "  Alfa ", " Ana  "), (2, "Beta", None)]
SERVICES = [(1, "Obstetrics")]
PHYSICIANS = [(1, "Doctor One")]
ROOMS = [(601, 60, "Room 601"), (602, 60, "Room 602"), (901, 190, "ICU 1"), (990, 999, "Annex 1")]
UNITS = [(60, "Maternity"), (190, "Intensive care"), (999, "Annex")]
SUMMARIES = [(1, "O80", "Delivery"), (5, "O82", "Caesarean"), (5, "O72", "Haemorrhage")]

ROWS = {
    "admissions": ADMISSIONS,
    "transfers": TRANSFERS,
    "insurers": INSURERS,
    "patients": PATIENTS,
    "services": SERVICES,
    "physicians": PHYSICIANS,
    "rooms": ROOMS,
    "units": UNITS,
    "summaries": SUMMARIES,
}


def write_tables(spark, folder: str, rows: dict | None = None) -> str:
    """Writes every table as ``<folder>/<name>.parquet`` and returns the folder."""
    for name, data in (rows or ROWS).items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
