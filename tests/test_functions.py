"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ward_analytics.functions import display_name, hour_boundaries, instant, time_of_day_seconds
from ward_analytics.functions.timeofday import is_well_formed_time
from ward_analytics.operators.occupancy import rounded_percentage


def _python_seconds(text):
    if text is None:
        return None
    t = text.strip(" ")
    if t == "":
        return 0
    parts = t.split(":")
    if len(parts) != 3 or not all(p.isdigit() for p in parts):
        return None
    h, m, s = parts
    if not (1 <= len(h) <= 2 and len(m) == 2 and len(s) == 2):
        return None
    h, m, s = int(h), int(m), int(s)
    if h > 23 or m > 59 or s > 59:
        return None
    return h * 3600 + m * 60 + s


def test_time_text_parsing(spark):
    # Invented time values, including malformed ones.
    values = ["08:05:00", "8:05:00", " 09:30:15 ", "", "   ", None, "24:00:00", "12:60:00", "0805", "8:05", "8:05 PM", "23:59:59"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.s for r in df.select(time_of_day_seconds("t").alias("s")).collect()]
    assert got == [_python_seconds(v) for v in values]


stamps = st.datetimes(min_value=dt.datetime(2020, 1, 1), max_value=dt.datetime(2026, 12, 31))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(stamps, stamps), min_size=1, max_size=20))
def test_hour_boundaries_counts_clock_hours(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r.h for r in df.select(hour_boundaries("a", "b").alias("h")).collect()]

    def expected(a, b):
        return (b.date() - a.date()).days * 24 + b.hour - a.hour

    assert got == [expected(a, b) for a, b in pairs]


def test_hours_ignore_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10), "01:30:00", dt.datetime(2024, 3, 10), "02:30:00")], "d1 timestamp_ntz, t1 string, d2 timestamp_ntz, t2 string")
    expr = hour_boundaries(instant("d1", "t1"), instant("d2", "t2")).alias("h")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(df.select(expr).first().h)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results == [1, 1, 1]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-999_999, 999_999), st.integers(0, 10**7)), min_size=1, max_size=20))
def test_percentage_rounds_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "p long, w long")
    got = [r.x for r in df.select(rounded_percentage(F.col("p"), F.col("w")).alias("x")).collect()]

    def expected(p, w):
        if w == 0:
            return None
        exact = Decimal(p) * 100 / Decimal(w)
        value = abs(exact).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        return -value if exact < 0 else value

    assert got == [expected(p, w) for p, w in pairs]


def test_percentage_that_does_not_fit_is_an_error(spark):
    df = spark.createDataFrame([(10**9, 1)], "p long, w long")
    with pytest.raises(Exception, match="does not fit"):
        df.select(rounded_percentage(F.col("p"), F.col("w"))).collect()


def test_time_followed_by_a_line_break_is_not_well_formed(spark):
    df = spark.createDataFrame([("08:00:00",), ("08:00:00\n",)], "t string")
    assert [r.w for r in df.select(is_well_formed_time("t").alias("w")).collect()] == [True, False]


def test_display_name_trims_spaces_only(spark):
    # Invented names.
    rows = [("  Alfa ", " Ana  "), ("Beta", None), ("  ", "Ana"), ("Gómez  Paz", "\tLía")]
    df = spark.createDataFrame(rows, "s string, g string")
    got = [r.n for r in df.select(display_name("s", "g").alias("n")).collect()]
    assert got == ["Alfa, Ana", None, ", Ana", "Gómez  Paz, \tLía"]
