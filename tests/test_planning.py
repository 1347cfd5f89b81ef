"""Planning and patient-flow figures against plain searches, on stays invented for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixture_tables import write_tables
from ward_analytics.operators.segments import entries_reaching
from ward_analytics.plans import capacity_planning, patient_flow, reports
from ward_analytics.plans.stays import midnight_census
from ward_analytics.schema import SCHEMAS, Period
from ward_analytics.sources.tables import HospitalTables

START = dt.datetime(2024, 3, 1)
UNIT_OF = {301: 30, 302: 30, 531: 53, 601: 60}
HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def hospital(spark, tmp_path_factory):
    """The folder of a made-up hospital and the bed stays in it: (admission, patient, unit, from, to)."""
    rng, stays, admissions, transfers = random.Random(5), [], [], []
    for a in range(1, 151):
        moves = sorted({START + rng.randrange(24 * 30) * HOUR for _ in range(rng.randint(1, 5))})
        end = moves[-1] + rng.randint(-2, 90) * HOUR
        rooms = [rng.choice([*UNIT_OF, 999]) for _ in moves]
        patient = a % 100
        admissions.append((a, a, patient, 1, 1, 1, rooms[0], moves[0].replace(hour=0), end.replace(hour=0), end.strftime("%H:%M:%S"), "O80"))
        transfers += [(a, m.replace(hour=0), m.strftime("%H:%M:%S"), r, "A") for m, r in zip(moves, rooms, strict=True)]
        stays += [(a, patient, UNIT_OF.get(r), m, e) for m, e, r in zip(moves, [*moves[1:], end], rooms, strict=True)]
    tables = {"admissions": admissions, "transfers": transfers, "rooms": [(r, u, "Room") for r, u in UNIT_OF.items()]}
    return write_tables(spark, str(tmp_path_factory.mktemp("hospital")), tables), stays


def test_levels_equal_a_search_of_all_divisions():
    rng = random.Random(1)
    for _ in range(40):
        n = rng.randint(1, 9)
        x = np.array([rng.randint(0, 3) for _ in range(n)], float)

        def cost(cuts, x=x):
            return sum(((p - p.mean()) ** 2).sum() for p in np.split(x, cuts)) + 1.5 * x.var() * len(cuts)

        divisions = [list(c) for k in range(n) for c in itertools.combinations(range(1, n), k)]
        assert capacity_planning.level_changes(x, 1.5) == min(divisions, key=lambda c: (round(cost(c), 6), len(c), c))
    shifted = np.repeat([3.0, 8.0, 5.0], 60)
    assert capacity_planning.level_changes(shifted) == capacity_planning.level_changes(7 + 2 * shifted) == [60, 120]


def test_census_without_a_shift_has_no_change_points(spark, hospital):
    out = capacity_planning.census_change_points(spark, hospital[0]).collect()
    assert {r.unit_id for r in out} <= {30, 53, 60}
    assert capacity_planning.census_change_points(spark, hospital[0], Period.of("2020-01-01", "2020-02-01")).count() == 0


def test_midnight_census_of_the_whole_log_equals_a_plain_count(spark, hospital):
    folder, stays = hospital
    t, period = HospitalTables(spark, folder), Period.of("2024-03-05", "2024-04-02")
    midnights = [dt.datetime(2024, 3, 5) + i * 24 * HOUR for i in range(29)]
    expected = Counter((m.date(), unit) for m in midnights for _, _, unit, start, end in stays if start <= m < end)
    found = midnight_census(t, t.transfers, period).collect()
    assert {(r.day, r.unit_id): r.census for r in found} == expected and len(found) == len(expected)


def test_current_admissions_keep_all_their_entries(spark, hospital):
    folder, stays = hospital
    day = START + 20 * 24 * HOUR
    transfers, admissions = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("transfers", "admissions"))
    kept = Counter(r.admission_id for r in entries_reaching(transfers, admissions, day.date()).collect())
    current = {a for a, _, _, start, end in stays if max(start, end) >= day}
    assert kept == Counter(a for a, *_ in stays if a in current) and len(current) < 150


def test_ledger_equals_following_every_hour(spark, hospital):
    folder, stays = hospital
    hours = defaultdict(set)
    for a, _, unit, start, end in stays:
        hours[a, unit] |= {int((start - START) / HOUR) + i for i in range(max(0, int((end - start) / HOUR)))}
    runs = defaultdict(list)
    for (a, unit), inside in hours.items():
        begins, ends = sorted(h for h in inside if h - 1 not in inside), sorted(h + 1 for h in inside if h + 1 not in inside)
        runs[a] += [(unit, b, e) for b, e in zip(begins, ends, strict=True)]
    expected = defaultdict(Counter)
    for own in runs.values():
        for unit, b, e in own:
            moved_in = any(u != unit and b2 < b <= e2 for u, b2, e2 in own)
            moved_out = any(u != unit and b2 <= e < e2 for u, b2, e2 in own)
            expected[b // 24, unit]["moved_in" if moved_in else "admitted"] += 1
            expected[e // 24, unit]["moved_out" if moved_out else "discharged"] += 1
            for day in range(b // 24 + 1, e // 24 + 1):
                expected[day, unit]["opening"] += 1
                expected[day - 1, unit]["closing"] += 1
    out = patient_flow.daily_ward_ledger(spark, folder).collect()
    found = {((r.day - START.date()).days, r.unit_id): Counter({k: v for k, v in r.asDict().items() if k not in ("day", "unit_id") and v}) for r in out}
    assert found == dict(expected) and len(found) == len(out)
    assert all(r.opening + r.admitted + r.moved_in - r.moved_out - r.discharged == r.closing for r in out)


def test_visits_balance_and_grow_with_arrivals(spark, hospital):
    folder, stays = hospital
    now = {r.unit_id: r for r in capacity_planning.long_run_unit_load(spark, folder, growth=0).collect()}
    visits = Counter(unit for _, _, unit, _, _ in stays)
    assert {u: r.visits_per_day * 731 for u, r in now.items()} == pytest.approx(visits)
    time = Counter()
    for _, _, unit, start, end in stays:
        time[unit] += max(0, (end - start) / HOUR / 24)
    assert {u: r.beds_now * 731 for u, r in now.items()} == pytest.approx(time)
    assert all(r.beds == pytest.approx(r.beds_now) for r in now.values())
    more = capacity_planning.long_run_unit_load(spark, folder).collect()
    assert all(r.visits_per_day > now[r.unit_id].visits_per_day for r in more)


@pytest.mark.parametrize("percent", [1, 7, 30])
def test_frequent_sequences_equal_listing_all(spark, hospital, percent):
    folder, stays = hospital
    first = {}
    for a, _, _, start, _ in stays:
        first.setdefault(a, start.date())
    histories = defaultdict(list)
    for a, patient, unit, start, _ in sorted(stays, key=lambda s: (first[s[0]], s[0], s[3])):
        name = str(unit or "?")
        if histories[patient][-1:] != [name]:
            histories[patient].append(name)
    counts = Counter(
        s for units in histories.values() for s in {">".join(c) for k in range(2, len(units) + 1) for c in itertools.combinations(units, k)}
    )
    out = patient_flow.frequent_care_sequences(spark, folder, percent).collect()
    assert {r.sequence: r.patients for r in out} == {s: n for s, n in counts.items() if 100 * n >= percent * len(histories)}
    assert all(r.share == r.patients / len(histories) for r in out)


def test_summaries_tell_the_patients_of_any_period(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    out = {(r.unit_id, r.from_month, r.to_month): r.patients for r in patient_flow.distinct_patients_any_period(spark, folder, target=f"{scratch}/daily").collect()}
    admissions, rooms = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("admissions", "rooms"))
    units = rooms.select(F.col("room_id").alias("admission_room_id"), "unit_id")
    rows = admissions.join(units, "admission_room_id", "left").select("unit_id", F.to_date("admit_date").alias("day"), "patient_id").collect()
    by_month = defaultdict(set)
    for r in rows:
        by_month[r.unit_id, r.day.replace(day=1)].add(r.patient_id)
    months = [dt.date(y, m, 1) for y in (2023, 2024) for m in range(1, 13)]
    exact = {}
    for unit in {u for u, _ in by_month}:
        for i, begin in enumerate(months):
            seen = set()
            for end in months[i:]:
                seen |= by_month.get((unit, end), set())
                if seen:
                    exact[unit, begin, end] = len(seen)
    assert out.keys() == exact.keys() and all(abs(out[k] - n) <= 0.05 * n for k, n in exact.items())
    chosen = (F.col("unit_id").isin(30, 53)) & F.col("day").between("2023-02-10", "2023-07-03")
    patients = {r.patient_id for r in rows if r.unit_id in (30, 53) and dt.date(2023, 2, 10) <= r.day <= dt.date(2023, 7, 3)}
    some = patient_flow.distinct_patients(spark.read.parquet(f"{scratch}/daily").filter(chosen)).first().patients
    assert abs(some - len(patients)) <= 0.05 * len(patients)


def test_insurer_names_follow_a_collation(spark, scratch):
    names = ["Salud Ñandú", "salud ñandu  ", "Salud Nandu", "Águila", "Zeta", "aguila"]
    day = dt.datetime(2024, 5, 2)
    columns = SCHEMAS["admissions"].names
    values = {"admission_id": 1, "insurer_id": 1, "admit_date": day}
    rows = [tuple({**values, "admission_id": i, "insurer_id": i}.get(c) for c in columns) for i in range(6)]
    write_tables(spark, scratch, {"admissions": rows, "insurers": list(enumerate(names))})
    out = [(r.insurer_name, r.admissions) for r in reports.admissions_by_insurer(spark, scratch, collation="es_CI_AI").collect()]
    assert out == [("aguila", 2), ("Salud Nandu", 1), ("Salud Ñandú", 2), ("Zeta", 1)]
    assert len(reports.admissions_by_insurer(spark, scratch).collect()) == 6
