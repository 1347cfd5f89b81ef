"""A free bed for every patient who is recorded in an occupied one."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ward_analytics.functions.text import clean_code
from ward_analytics.operators.coverage import covered_stays
from ward_analytics.sources.storage import job_dir
from ward_analytics.sources.tables import HospitalTables

STAY = ["admission_id", "room_id", "bed", "from_ts", "to_ts"]
PLAN_SCHEMA = "admission_id long, room_id long, bed string, from_ts timestamp_ntz, to_ts timestamp_ntz, new_room_id long, new_bed string"


class UnitPlan:
    """Who has which bed of one unit planned, as its stays come in the order of time.

    A bed that nobody holds any more is free. Stays that end are taken from a heap
    when the next patient arrives, and each admission's own beds are at hand, so a stay costs a few
    steps however many stays and beds there are. Memory grows with the beds and patients of one moment alone.
    """

    def __init__(self, beds: list[tuple[int, str]]) -> None:
        self.free = dict.fromkeys(sorted(beds))
        self.holder: dict[tuple, tuple] = {}
        self.held_by: dict[int, set[tuple]] = {}
        self.ends: list[tuple] = []

    def place(self, admission: int, recorded: tuple[int, str], start: Any, end: Any) -> tuple:
        """The bed for a stay: the recorded one if no other admission holds it, else any free one, else none."""
        while self.ends and self.ends[0][0] <= start:
            over, holder, bed = heapq.heappop(self.ends)
            if self.holder.get(bed) == (holder, over):
                del self.holder[bed]
                self.free[bed] = None
                self.held_by[holder].remove(bed)
                if not self.held_by[holder]:
                    del self.held_by[holder]
        # An admission may hold a bed from an overlapping stay of its own.
        own = self.held_by.get(admission, ())
        if recorded in self.free or recorded in own:
            bed = recorded
        elif self.free:
            bed = next(iter(self.free))
        elif own:
            bed = min(own)
        else:
            return None, None
        self.free.pop(bed, None)
        until = max(end, self.holder[bed][1]) if bed in own else end
        self.holder[bed] = (admission, until)
        self.held_by.setdefault(admission, set()).add(bed)
        heapq.heappush(self.ends, (until, admission, bed))
        return bed


def plan_beds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Beds for the stays of one unit after the other; each unit's beds come first, without an admission, then its stays in order."""
    unit, beds, plan = None, [], None
    for batch in batches:
        stays = batch.filter(batch["admission_id"].is_valid())
        instants = [batch[c].cast(pa.int64()).to_pylist() for c in ("from_ts", "to_ts")]
        rooms, names = [], []
        for in_unit, admission, room, bed, start, end in zip(*(batch[c].to_pylist() for c in ("unit_id", "admission_id", "room_id", "bed")), *instants, strict=True):
            if admission is None:
                if in_unit != unit:
                    unit, beds = in_unit, []
                beds.append((room, bed))
                plan = None
                continue
            plan = plan or UnitPlan(beds)
            new_room, new_bed = plan.place(admission, (room, bed), start, end)
            rooms.append(new_room)
            names.append(new_bed)
        yield pa.RecordBatch.from_arrays([*(stays[c] for c in STAY), pa.array(rooms, pa.int64()), pa.array(names, pa.string())], [*STAY, "new_room_id", "new_bed"])


def bed_reassignment_plan(spark: SparkSession, source: str) -> DataFrame:
    """Every stay with its planned bed: the recorded one, or a free bed of the unit if another patient has that.

    Patients get beds in order of arrival. Who comes next depends on all before, so
    a unit's stays pass through one task; they stream through it in order and are
    never held together.
    """
    t = HospitalTables(spark, source)
    units = t.rooms.select("room_id", "unit_id")
    stays = covered_stays(t.transfers, t.admissions).withColumn("bed", clean_code("bed")).filter(F.col("bed").isNotNull())
    # Stored, as the list of beds and the plan both read them.
    folder = job_dir(spark, "bed-stays")
    stays.join(units, "room_id").select("unit_id", *STAY).distinct().write.parquet(folder)
    stays = spark.read.parquet(folder)
    beds = stays.select("unit_id", "room_id", "bed").distinct()
    listed = stays.unionByName(beds, allowMissingColumns=True).repartition("unit_id")
    in_order = listed.sortWithinPartitions("unit_id", "from_ts", "admission_id", "to_ts", "room_id", "bed")
    return in_order.mapInArrow(plan_beds, PLAN_SCHEMA)
