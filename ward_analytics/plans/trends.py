"""Trend tables: the standard figures for every day or month of a range, in one pass.

Instead of running a report once per day or month (one scan each), every row
is assigned to the days or months it belongs to, and one aggregation produces
the whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ward_analytics.functions.capacity import beds_column
from ward_analytics.functions.text import rtrim_spaces
from ward_analytics.functions.timeofday import date_literal, hour_boundaries, instant, ntz_literal
from ward_analytics.operators.occupancy import attach_summaries, enrich_segments, rounded_percentage
from ward_analytics.operators.segments import (
    bed_segments,
    clip_segments,
    counted_hours,
    open_date,
    overlapping_segments,
)
from ward_analytics.schema import Period, parse_month
from ward_analytics.sources.tables import HospitalTables


def calendar_days(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per day of the range, ``day`` (date)."""
    return spark.range(1).select(
        F.explode(F.sequence(date_literal(first), date_literal(last))).alias("day")
    )


def discharge_days(admissions: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Discharges per day: rows whose discharge date is exactly a midnight in the range."""
    midnight = F.col("discharge_date") == F.to_date("discharge_date").cast("timestamp_ntz")
    in_range = (F.col("discharge_date") >= ntz_literal(first)) & (F.col("discharge_date") <= ntz_literal(last))
    return (
        admissions.filter(in_range & midnight)
        .groupBy(F.to_date("discharge_date").alias("day"))
        .agg(F.count("admission_id").alias("discharges"))
    )


def discharges_per_day(
    spark: SparkSession,
    source: str,
    first_day: dt.date | str = "2023-01-01",
    last_day: dt.date | str = "2024-12-31",
) -> DataFrame:
    """Daily discharge counts for every day of the range, days without discharges included."""
    period = Period.of(first_day, last_day)
    counts = discharge_days(HospitalTables(spark, source).admissions, period.start, period.end)
    days = calendar_days(spark, period.start, period.end)
    return days.join(counts, "day", "left").select(
        "day", F.coalesce("discharges", F.lit(0)).cast("long").alias("discharges")
    )


def month_range(first_month, last_month) -> Period:
    first = parse_month(first_month)
    last = parse_month(last_month)
    return Period.of(first, Period.month(last.year, last.month).end)


def monthly_insurer_counts(admissions: DataFrame, insurers: DataFrame, months: Period) -> DataFrame:
    """Admissions per calendar month and insurer name, each month's bounds as midnights."""
    month_end = F.last_day(F.to_date("admit_date")).cast("timestamp_ntz")
    begun = admissions.filter(
        (F.col("admit_date") >= ntz_literal(months.start))
        & (F.col("admit_date") <= ntz_literal(months.end))
        & (F.col("admit_date") <= month_end)
    )
    named = begun.join(insurers.select("insurer_id", "insurer_name"), "insurer_id")
    return named.groupBy(
        F.trunc(F.to_date("admit_date"), "month").alias("month"),
        rtrim_spaces("insurer_name").alias("insurer_name"),
    ).agg(F.count("admission_id").alias("admissions"))


def admissions_by_insurer_monthly(
    spark: SparkSession, source: str, first_month: str = "2023-01", last_month: str = "2024-12"
) -> DataFrame:
    """Admissions per insurer name for every calendar month of the range."""
    t = HospitalTables(spark, source)
    return monthly_insurer_counts(
        t.admissions.select("admission_id", "insurer_id", "admit_date"), t.insurers, month_range(first_month, last_month)
    )


def _month_floor(c: Column) -> Column:
    return F.trunc(F.to_date(c), "month")


def monthly_segments(segments: DataFrame, months: Period) -> DataFrame:
    """Each stay once per calendar month of the range it overlaps, clipped to that month.

    Candidate months run from the month of the earlier of its entry and exit to
    the month of the later one (to the range's end for open stays); the exact
    period test is then applied per month, so the result equals running the
    clipped-stay query once per month.
    """
    first, last = date_literal(months.start), date_literal(parse_month(months.end))
    is_open = F.col("exit_date") == open_date()
    lo = F.greatest(
        F.when(is_open, _month_floor(F.col("transfer_date"))).otherwise(
            _month_floor(F.least("transfer_date", "exit_date"))
        ),
        first,
    )
    hi = F.least(
        F.when(is_open, last).otherwise(_month_floor(F.greatest("transfer_date", "exit_date"))), last
    )
    spread = segments.filter(F.col("transfer_date").isNotNull() & F.col("exit_date").isNotNull()).select(
        "*",
        F.explode(
            F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array().cast("array<date>"))
        ).alias("month"),
    )
    start = F.col("month").cast("timestamp_ntz")
    end = F.last_day("month").cast("timestamp_ntz")
    kept = overlapping_segments(spread, start=start, end=end)
    clipped = clip_segments(kept, start=start, end=end)
    return clipped.withColumn(
        "hours", hour_boundaries(instant("start_date", "start_time"), instant("end_date", "end_time"))
    ).select("month", "admission_id", "room_id", "bed", "start_date", "start_time", "end_date", "end_time", "hours")


def occupancy_for_segments(
    segments: DataFrame,
    tables: HospitalTables,
    months: Period,
    capacities: dict[int, int] | None = None,
    only_months: list[dt.date] | None = None,
) -> DataFrame:
    """Monthly per-unit occupancy from bed segments (optionally only some months)."""
    stays = monthly_segments(segments, months)
    if only_months is not None:
        stays = stays.filter(F.col("month").isin(list(only_months)))
    t = tables
    rows = enrich_segments(stays, t.admissions, t.patients, t.services, t.physicians, t.rooms, t.units, unit=0)
    rows = attach_summaries(rows, t.summaries)
    agg = rows.groupBy("month", "unit_id", "unit_name").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.sum(counted_hours()).alias("total_hours"),
    )
    beds = beds_column("unit_id", capacities)
    available = beds.cast("long") * (F.dayofmonth(F.last_day("month")) * 24).cast("long")
    return agg.select(
        "month",
        "unit_id",
        "unit_name",
        "report_rows",
        "total_hours",
        beds.alias("beds"),
        available.alias("available_hours"),
        rounded_percentage(F.col("total_hours"), available).alias("occupancy_pct"),
    )


def occupancy_by_unit_monthly(
    spark: SparkSession,
    source: str,
    first_month: str = "2023-01",
    last_month: str = "2024-12",
    capacities: dict[int, int] | None = None,
) -> DataFrame:
    """Occupancy per unit for every calendar month of the range, each month on its own."""
    t = HospitalTables(spark, source)
    segments = bed_segments(t.transfers, t.admissions, counted=t.transfers)
    return occupancy_for_segments(segments, t, month_range(first_month, last_month), capacities)
