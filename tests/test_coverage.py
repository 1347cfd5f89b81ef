"""How many are present and since when, over several days, on stays invented for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ward_analytics.operators.coverage import latest_so_far, presence


def at(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour)


def test_presence_carries_over_midnight(spark):
    rows = [(unit, *span) for unit in (1, None) for span in [(at(1, 8), at(4, 9)), (at(1, 20), at(2, 6)), (at(4, 9), at(4, 10)), (at(7, 1), at(7, 2))]]
    spans = presence(spark.createDataFrame(rows, "unit int, from_ts timestamp_ntz, to_ts timestamp_ntz"), ["unit"])
    expected = [
        (at(1, 8), at(1, 20), 0, 1), (at(1, 20), at(2, 6), 1, 2), (at(2, 6), at(4, 9), 2, 1), (at(4, 9), at(4, 10), 1, 1),
        (at(4, 10), at(7, 1), 1, 0), (at(7, 1), at(7, 2), 0, 1), (at(7, 2), None, 1, 0),
    ]
    for unit in (1, None):
        found = spans.filter(F.col("unit").eqNullSafe(F.lit(unit))).orderBy("from_ts")
        assert [tuple(r) for r in found.select("from_ts", "to_ts", "before", "present").collect()] == expected


def test_the_latest_value_carries_over_days(spark):
    rows = [("A", at(1, 1), at(1, 1)), ("A", at(1, 5), None), ("A", at(3, 1), None), ("A", at(3, 2), at(3, 2)), ("B", at(3, 1), None)]
    found = latest_so_far(spark.createDataFrame(rows, "bed string, from_ts timestamp_ntz, begins timestamp_ntz"), ["bed"], "begins", "since")
    assert [r.since for r in found.orderBy("bed", "from_ts").collect()] == [at(1, 1), at(1, 1), at(1, 1), at(3, 2), None]
