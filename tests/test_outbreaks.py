"""Chains of infection against a search instant by instant, on stays invented for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ward_analytics.plans.outbreaks import transmission_chains
from ward_analytics.schema import SCHEMAS

START = dt.datetime(2024, 3, 1)
ROOMS = [301, 302, 303, 304]


def searched(stays: dict, ill: set) -> dict:
    """Infections in the order of time: at every instant at which somebody arrives or becomes infectious."""
    day = dt.timedelta(days=1)
    found = {a: (min(s for s, _, _ in stays[a]), None, 0) for a in ill if stays.get(a)}
    while True:
        infectious = {a: (dt.datetime.min if a in ill else at + day) for a, (at, _, _) in found.items()}
        best = None
        for a, own in stays.items():
            if a in found:
                continue
            for b, since in infectious.items():
                for s1, e1, r1 in own:
                    for s2, e2, r2 in stays[b]:
                        at = max(s1, s2, since)
                        if r1 == r2 and at < min(e1, e2):
                            option = (at, found[b][2] + 1, b, a)
                            best = min(best or option, option)
        if best is None:
            return found
        # Nobody infected now can be infectious within a day, so the earliest infection is final.
        at, steps, by, a = best
        found[a] = (at, by, steps)


@pytest.mark.parametrize("seed", range(3))
def test_chains_equal_a_search_in_order_of_time(spark, scratch, seed):
    rng = random.Random(seed)
    admissions, transfers, stays = [], [], {}
    for a in range(1, 41):
        moves = sorted(START + dt.timedelta(hours=rng.randrange(24 * 20)) for _ in range(rng.randint(1, 3)))
        moves = sorted(set(moves))
        end = moves[-1] + dt.timedelta(hours=rng.randint(1, 90))
        rooms = [rng.choice(ROOMS) for _ in moves]
        code = rng.choice([" a09", "A09"]) if a % 13 == 0 else "J18"
        admissions.append((a, a, a, 1, 1, 1, rooms[0], moves[0].replace(hour=0), end.replace(hour=0), end.strftime("%H:%M:%S"), code))
        transfers += [(a, m.replace(hour=0), m.strftime("%H:%M:%S"), r, "A") for m, r in zip(moves, rooms, strict=True)]
        stays[a] = list(zip(moves, [*moves[1:], end], rooms, strict=True))
    spark.createDataFrame(admissions + admissions[:2], SCHEMAS["admissions"]).write.parquet(f"{scratch}/admissions.parquet")
    spark.createDataFrame(transfers + transfers[:5], SCHEMAS["transfers"]).write.parquet(f"{scratch}/transfers.parquet")
    out = {r.admission_id: (r.infected_at, r.infected_by, r.steps) for r in transmission_chains(spark, scratch).collect()}
    assert out == searched(stays, {13, 26, 39})
    assert max(steps for _, _, steps in out.values()) > 1
    assert transmission_chains(spark, scratch, diagnosis="Z99").count() == 0
