"""Double-booked beds on a few stays made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from fixture_tables import write_tables
from ward_analytics.plans.crowding import overbooked_beds


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour)


# Admission, room, bed, first and last instant; a stay elsewhere parts two stays of one admission.
STAYS = [
    # Admission 1 comes back after the first stretch has ended, and 3 takes over its place.
    (1, 601, "A", 1, 3), (1, 602, "Z", 3, 4), (1, 601, "A", 4, 6), (2, 601, " a", 2, 5), (3, 601, "A", 3, 3.5),
    # Admission 6 arrives just when 4 and 5 leave.
    (4, 601, "B", 1, 2), (5, 601, "B", 1, 2), (6, 601, "B", 2, 3),
    # Admission 7 comes back while the bed is still overbooked.
    (7, 601, "C", 1, 2), (7, 602, "Y", 2, 3), (7, 601, "C", 3, 4), (8, 601, "C", 1, 4), (9, 601, "C", 1, 5),
    # Stays without a room or a bed.
    (10, None, "A", 1, 3), (11, None, "A", 2, 4), (12, 601, None, 1, 3), (13, 601, None, 1, 3),
]


@pytest.fixture()
def found(spark, scratch):
    last = {stay[0]: stay[4] for stay in STAYS}
    admissions = [(a, a, a, 1, 1, 1, 601, at(1), at(int(end)), f"{int(end % 1 * 24):02}:00:00", None) for a, end in last.items()]
    transfers = [(a, at(start), "00:00:00", room, bed) for a, room, bed, start, _ in STAYS]
    return overbooked_beds(spark, write_tables(spark, scratch, {"admissions": admissions, "transfers": transfers * 2}))


def test_each_stretch_has_its_end_peak_and_admissions(found):
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted(
        [
            (601, "A", at(2), at(3, 12), 2, 3),
            (601, "A", at(4), at(5), 2, 2),
            (601, "B", at(1), at(2), 2, 2),
            (601, "C", at(1), at(4), 3, 3),
            (None, "A", at(2), at(3), 2, 2),
        ],
        key=str,
    )


def test_the_bed_log_is_put_in_order_once_for_the_changes_and_once_for_the_arrivals(found):
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Window [lead(transfer_date") == 2
