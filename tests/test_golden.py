"""Hand-worked answers for the three standard reports on the invented extract in fixture_tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from fixture_tables import write_tables
from ward_analytics.plans import reports, stays
from ward_analytics.schema import Period

APRIL = Period.of("2024-04-01", "2024-04-30")


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")))


@pytest.mark.parametrize(
    "day, expected",
    [("2024-04-09", 2), ("2024-05-02", 1), ("2024-04-01", 0), ("1753-01-01", 1)],
)
def test_discharge_count(spark, source, day, expected):
    rows = reports.discharge_count(spark, source, day).collect()
    assert [r.discharges for r in rows] == [expected]


def test_discharges_on_day_lists_the_counted_rows(spark, source):
    rows = reports.discharges_on_day(spark, source, "2024-04-09").collect()
    assert sorted(r.admission_id for r in rows) == [1, 5]


@pytest.mark.parametrize(
    "period, expected",
    [
        (("2024-04-01", "2024-04-30"), [("Plan A", 6), ("Plan B", 3)]),
        (("2024-03-01", "2024-03-31"), [("Plan A", 1), ("Plan B", 1)]),
        (("2024-05-01", "2024-05-31"), []),
    ],
)
def test_admissions_by_insurer(spark, source, period, expected):
    rows = reports.admissions_by_insurer(spark, source, Period.of(*period)).collect()
    assert [(r.insurer_name, r.admissions) for r in rows] == expected


EXPECTED_ALL_UNITS = [
    (60, 2, 602, "719"),
    (60, 1, 601, "95"),
    (60, 10, 602, "36"),
    (60, 3, 601, "25"),
    (60, 4, 602, "24"),
    (60, 5, 602, "24"),
    (60, 5, 602, "24"),
    (60, 13, 602, "5"),
    (60, 1, 901, "1"),
    (60, 13, 601, "0"),
    (60, 8, 601, "-2"),
    (60, 10, 601, None),
    (190, 6, 901, "30"),
    (999, 11, 990, "72"),
]


def _key(r):
    return (r.unit_id, r.admission_id, r.room_id, r.hours_label)


def _hours(label):
    return None if label is None else int(label)


def test_occupancy_report_all_units_rows_and_order(spark, source):
    rows = reports.occupancy_report(spark, source, APRIL, unit=0).collect()
    assert Counter(_key(r) for r in rows) == Counter(EXPECTED_ALL_UNITS)
    # Sorted by unit, then hours descending with NULL last.
    keys = [(r.unit_id, _hours(r.hours_label)) for r in rows]
    for (u1, h1), (u2, h2) in zip(keys, keys[1:]):
        assert u1 <= u2
        if u1 == u2:
            assert h2 is None or (h1 is not None and h1 >= h2)
    assert {r.occupancy_pct for r in rows} == {Decimal("1.46")}
    names = {r.admission_id: r.patient_name for r in rows}
    assert names[2] is None
    assert all(n == "Alfa, Ana" for a, n in names.items() if a != 2)


def test_occupancy_report_details(spark, source):
    rows = reports.occupancy_report(spark, source, APRIL, unit=60).collect()
    by = {(r.admission_id, r.room_id): r for r in rows}
    open_stay = by[(2, 602)]
    assert (open_stay.start_date, open_stay.start_time) == (dt.datetime(2024, 4, 1), "00:00:00")
    assert (open_stay.end_date, open_stay.end_time) == (dt.datetime(2024, 4, 30), "23:59:59")
    late_time = by[(10, 602)]
    assert (late_time.end_date, late_time.end_time) == (dt.datetime(2024, 4, 21), "18:00:00")
    assert by[(1, 901)].unit_name == "Maternity"
    assert sorted(r.opening_icd10 for r in rows if r.admission_id == 5) == ["O72", "O82"]
    assert {r.occupancy_pct for r in rows} == {Decimal("11.01")}
    assert len(rows) == 12


@pytest.mark.parametrize(
    "unit, report_rows, total, available, pct",
    [
        (60, 12, 951, 8640, Decimal("11.01")),
        (190, 1, 30, 7200, Decimal("0.42")),
        (999, 1, 72, 72000, Decimal("0.10")),
        (0, 14, 1053, 72000, Decimal("1.46")),
        (None, 14, 1053, 72000, Decimal("1.46")),
        (20, 0, None, 10080, None),
    ],
)
def test_occupancy_summary(spark, source, unit, report_rows, total, available, pct):
    (row,) = reports.occupancy_summary(spark, source, APRIL, unit).collect()
    assert (row.report_rows, row.total_hours, row.available_hours, row.occupancy_pct) == (
        report_rows,
        total,
        available,
        pct,
    )
    assert row.period_hours == 720


@pytest.mark.parametrize(
    "option, rows_expected, pct",
    [
        ("count_segments_once", 12, Decimal("10.73")),
        ("null_is_open", 13, Decimal("16.46")),
        ("unit_from_segment", 11, Decimal("11.00")),
        ("end_at_midnight", 12, Decimal("11.03")),
    ],
)
def test_occupancy_options(spark, source, option, rows_expected, pct):
    rows = reports.occupancy_report(spark, source, APRIL, 60, **{option: True}).collect()
    assert len(rows) == rows_expected
    assert {r.occupancy_pct for r in rows} == {pct}


def test_end_at_midnight_counts_a_full_month(spark, source):
    rows = reports.occupancy_report(spark, source, APRIL, 60, end_at_midnight=True).collect()
    full = [r for r in rows if r.admission_id == 2]
    assert [(r.end_date, r.end_time, r.hours_label) for r in full] == [(dt.datetime(2024, 5, 1), "00:00:00", "720")]
    assert "Egreso Pendiente" not in {r.hours_label for r in rows}


def test_empty_report_is_empty(spark, source):
    assert reports.occupancy_report(spark, source, APRIL, unit=20).collect() == []


def test_clipped_segments_keep_exit_time_on_last_day(spark, source):
    rows = stays.clipped_segments(spark, source, APRIL).collect()
    last_day = [r for r in rows if r.admission_id == 13 and r.room_id == 602]
    assert [(r.end_time, r.hours) for r in last_day] == [("14:00:00", 5)]


def test_hours_count_hour_boundaries(spark, source):
    rows = stays.segment_hours(spark, source).collect()
    icu = [r for r in rows if r.admission_id == 1 and r.room_id == 901]
    assert [r.hours for r in icu] == [1]
