"""The bed plan against its rules, on the sample tables and on stays placed by hand."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from ward_analytics.plans.reassignment import UnitPlan, bed_reassignment_plan
from ward_analytics.sources.tables import HospitalTables


def test_patients_move_only_if_their_bed_is_taken():
    day = [dt.datetime(2024, 1, d) for d in range(1, 9)]
    plan = UnitPlan([(601, "A"), (601, "B")])
    assert plan.place(1, (601, "A"), day[0], day[3]) == (601, "A")
    assert plan.place(2, (601, "A"), day[1], day[2]) == (601, "B")
    assert plan.place(3, (601, "B"), day[1], day[4]) == (None, None)
    assert plan.place(4, (601, "B"), day[2], day[5]) == (601, "B")
    assert plan.place(1, (601, "A"), day[2], day[6]) == (601, "A")
    assert plan.place(5, (601, "A"), day[5], day[7]) == (601, "B")


def test_a_full_unit_is_not_searched_bed_by_bed():
    class Bed(tuple):
        looks = 0

        def __hash__(self):
            Bed.looks += 1
            return super().__hash__()

    beds = [Bed((601, str(i))) for i in range(1000)]
    plan = UnitPlan(beds)
    for i, bed in enumerate(beds):
        plan.place(i, bed, 0, 10)
    Bed.looks = 0
    assert plan.place(5000, beds[7], 1, 5) == (None, None)
    assert plan.place(3, beds[7], 1, 12) == beds[3]
    assert Bed.looks < 50 and len(plan.held_by) == 1000


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_no_planned_bed_holds_two_admissions(spark, data_dir, sample):
    source = f"{data_dir}/{sample}"
    unit = {r.room_id: r.unit_id for r in HospitalTables(spark, source).rooms.collect()}
    rows = sorted(bed_reassignment_plan(spark, source).collect(), key=lambda r: (r.from_ts, r.admission_id, r.to_ts, r.room_id, r.bed))
    assert len(rows) == len({r[:5] for r in rows}) > 100
    beds, taken = defaultdict(set), defaultdict(list)
    for r in rows:
        beds[unit[r.room_id]].add((r.room_id, r.bed))
    for r in rows:

        def is_free(bed, row=r):
            return all(a == row.admission_id or end <= row.from_ts for a, end in taken[bed])

        new = (r.new_room_id, r.new_bed)
        if is_free((r.room_id, r.bed)):
            assert new == (r.room_id, r.bed)
        elif new == (None, None):
            assert not any(map(is_free, beds[unit[r.room_id]]))
        else:
            assert new in beds[unit[r.room_id]] and is_free(new)
        if new != (None, None):
            taken[new].append((r.admission_id, r.to_ts))
