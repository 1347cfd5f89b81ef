"""Figures for planning beds and staff: shifts in a unit's census, and the load that more arrivals bring."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ward_analytics.functions.timeofday import elapsed_seconds
from ward_analytics.operators.coverage import covered_stays
from ward_analytics.operators.segments import TRANSFER_ORDER
from ward_analytics.plans.admissions import distinct_admissions
from ward_analytics.plans.stays import EMERGENCY_UNIT, midnight_census, unit_transfer_flows
from ward_analytics.schema import Period
from ward_analytics.sources.tables import HospitalTables

HISTORY = Period.of("2023-01-01", "2024-12-31")
#: A change must save this many times the variance of the counts.
CHANGE_COST = 20


def level_changes(counts: np.ndarray, change_cost: float = CHANGE_COST) -> list[int]:
    """Where a series shifts to a new level: the first positions of all stretches but the first.

    The stretches have the least sum of squared distances from their means, plus
    ``change_cost`` times the variance for each change. Of equally good divisions the one
    with the fewest changes wins, then the one with the earliest.
    """
    n, penalty = len(counts), change_cost * counts.var()
    if not penalty:
        return []
    centred = counts - counts.mean()
    total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    tolerance = 1e-9 * squares[-1]
    # Best division of the first ``end`` values: its cost with a penalty for every stretch, and its changes.
    cost, changes = np.full(n + 1, -penalty), [()] * (n + 1)
    for end in range(1, n + 1):
        start = np.arange(end)
        options = cost[:end] + penalty + squares[end] - squares[:end] - (total[end] - total[:end]) ** 2 / (end - start)
        best = np.flatnonzero(options <= options.min() + tolerance)
        changes[end] = min((changes[s] + (int(s),) if s else () for s in best), key=lambda c: (len(c), c))
        cost[end] = options.min()
    return list(changes[n])


def census_change_points(spark: SparkSession, source: str, period: Period = HISTORY) -> DataFrame:
    """Days on which a unit's midnight census shifted to a new level, with the mean before and after.

    A unit brings one count a day to its task, however many stays it has. Nearly every admission
    reaches into so long a period, so none are looked for that ended before it.
    """
    days = pd.date_range(period.start, period.end)

    def shifts(census: pd.DataFrame) -> pd.DataFrame:
        counts = census.set_index(pd.to_datetime(census["day"]))["census"].reindex(days, fill_value=0).to_numpy(float)
        first = level_changes(counts)
        levels = [part.mean() for part in np.split(counts, first)]
        return pd.DataFrame(
            {"unit_id": census["unit_id"].iloc[0], "day": days[first].date, "level_before": levels[:-1], "level_after": levels[1:]}
        )

    t = HospitalTables(spark, source)
    census = midnight_census(t, t.transfers, period).filter("unit_id is not null")
    return census.groupBy("unit_id").applyInPandas(shifts, "unit_id int, day date, level_before double, level_after double")


def balanced_visits(arrivals: np.ndarray, onward: np.ndarray) -> np.ndarray:
    """Visits per unit that balance: those arriving plus those moving on from all units.

    ``onward[i, j]`` is the share of visits to unit i that go on to unit j. Every patient leaves
    in the end, so there is exactly one solution.
    """
    return np.linalg.solve(np.eye(len(arrivals)) - onward.T, arrivals)


def long_run_unit_load(
    spark: SparkSession, source: str, unit: int = EMERGENCY_UNIT, growth: float = 0.2, period: Period = HISTORY
) -> DataFrame:
    """Beds each unit needs in the long run if arrivals in ``unit`` grow, as patients move on through the hospital.

    Spark reduces the history to one row per unit with its moves to others; only that table, as
    long as the list of units, is solved in one task.
    """
    t = HospitalTables(spark, source)
    rooms = t.rooms.select("room_id", "unit_id")
    visits = t.transfers.join(rooms, "room_id", "left").groupBy("unit_id").agg(F.count(F.lit(1)).alias("visits"))
    first = t.transfers.groupBy("admission_id").agg(F.min(F.struct(*TRANSFER_ORDER))["room_id"].alias("room_id"))
    arrivals = first.join(rooms, "room_id", "left").groupBy("unit_id").agg(F.count(F.lit(1)).alias("arrivals"))
    stays = covered_stays(t.transfers, distinct_admissions(t.admissions)).join(rooms, "room_id", "left")
    covered = stays.groupBy("unit_id").agg((F.sum(elapsed_seconds("from_ts", "to_ts")).cast("double") / 86400).alias("days"))
    moves = unit_transfer_flows(spark, source).groupBy(F.col("from_unit").alias("unit_id")).agg(
        F.collect_list(F.struct("to_unit", "moves")).alias("onward")
    )
    units = visits
    for figures in (arrivals, covered, moves):
        units = units.alias("u").join(figures.alias("f"), F.col("u.unit_id").eqNullSafe(F.col("f.unit_id")), "left").drop(F.col("f.unit_id"))
    n_days = (period.end - period.start).days + 1

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if not rows:
            return
        place = {row["unit_id"]: i for i, row in enumerate(rows)}
        onward = np.zeros((len(rows), len(rows)))
        for i, row in enumerate(rows):
            for move in row["onward"] or []:
                onward[i, place[move["to_unit"]]] = move["moves"] / row["visits"]
        arriving = np.array([(row["arrivals"] or 0) / n_days * (1 + growth * (row["unit_id"] == unit)) for row in rows])
        per_day = balanced_visits(arriving, onward)
        stay = np.array([(row["days"] or 0) / row["visits"] for row in rows])
        now = np.array([row["visits"] / n_days for row in rows])
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(place), pa.int32()), *map(pa.array, (per_day, per_day * stay, now * stay))],
            ["unit_id", "visits_per_day", "beds", "beds_now"],
        )

    return units.repartition(1).mapInArrow(solved, "unit_id int, visits_per_day double, beds double, beds_now double")
