"""The occupancy report: clipped stays enriched with admission, patient, staff, room and
diagnosis data, and the share of the unit's bed hours they used.

Join plan. The clipped stays are already hash-partitioned on ``admission_id``
(see :mod:`ward_analytics.operators.segments`), so the admissions and
summaries joins are co-partitioned sort-merge joins that shuffle only the
other side. The five reference tables (rooms, units, services, physicians)
are small and fixed in size; they are left to Spark's size-checked join
selection (``spark.sql.autoBroadcastJoinThreshold`` on the scan statistics,
and adaptive execution on the measured size at run time), which broadcasts
them and falls back to a shuffle join if one ever grows. Patients grows with
the data and joins last, on the already-reduced rows.

The percentage is a one-row aggregate over the report's rows (partial sums
per task, then one merge), attached as a single scalar subquery: no
unpartitioned window, and no row travels to a single task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ward_analytics.functions.capacity import beds_column
from ward_analytics.functions.text import display_name
from ward_analytics.operators.segments import counted_hours, hours_label
from ward_analytics.schema import DEFAULT_BEDS, Period, beds_for

REPORT_COLUMNS = (
    "service_name",
    "physician_name",
    "unit_id",
    "unit_name",
    "room_name",
    "patient_name",
    "admission_id",
    "admission_no",
    "insurer_id",
    "current_icd10",
    "room_id",
    "bed",
    "start_date",
    "start_time",
    "end_date",
    "end_time",
    "hours_label",
    "opening_icd10",
    "opening_icd10_desc",
    "occupancy_pct",
)

ADMISSION_DETAIL = (
    "admission_id",
    "admission_no",
    "patient_id",
    "insurer_id",
    "service_id",
    "physician_id",
    "admission_room_id",
    "current_icd10",
)


def all_units(unit: int | None) -> bool:
    """0 and None select every unit."""
    return unit is None or int(unit) == 0


def enrich_segments(
    clipped: DataFrame,
    admissions: DataFrame,
    patients: DataFrame,
    services: DataFrame,
    physicians: DataFrame,
    rooms: DataFrame,
    units: DataFrame,
    *,
    unit: int | None = None,
    unit_from_segment: bool = False,
) -> DataFrame:
    """Inner-joins each clipped stay to its admission and descriptions; a missing match drops it.

    Rooms join on the admission's room, or with ``unit_from_segment`` on the
    room actually occupied. The unit filter is applied to rooms before the join,
    so it is pushed into the rooms scan.
    """
    detail = admissions.select(*ADMISSION_DETAIL)
    rows = clipped.join(detail, "admission_id")
    room_list = rooms.select(F.col("room_id").alias("room_key"), "unit_id", "room_name")
    if not all_units(unit):
        room_list = room_list.filter(F.col("unit_id") == F.lit(int(unit)))
    key = "room_id" if unit_from_segment else "admission_room_id"
    rows = rows.join(room_list, rows[key] == room_list["room_key"]).drop("room_key")
    rows = rows.join(units.select("unit_id", "unit_name"), "unit_id")
    rows = rows.join(services.select("service_id", "service_name"), "service_id")
    rows = rows.join(physicians.select("physician_id", "physician_name"), "physician_id")
    names = patients.select("patient_id", display_name("surname", "given_name").alias("patient_name"))
    return rows.join(names, "patient_id")


def attach_summaries(rows: DataFrame, summaries: DataFrame) -> DataFrame:
    """One row per discharge summary of the admission, or one with NULL summary columns."""
    return rows.join(summaries.select("admission_id", "opening_icd10", "opening_icd10_desc"), "admission_id", "left")


def total_hours(rows: DataFrame) -> DataFrame:
    """One row: summed hours of ``rows`` (NULL skipped, sentinel ends count 0)."""
    return rows.agg(F.sum(counted_hours()).alias("total_hours"))


def rounded_percentage(part: Column, whole: Column) -> Column:
    """100 × part ÷ whole as decimal(10,2), rounded half away from zero, exactly.

    Integer arithmetic gives the hundredths without an intermediate rounding;
    NULL when either is NULL or ``whole`` is 0. A result of more than eight
    integer digits is an error, never a missing figure.
    """
    p = part.cast("decimal(38,0)")
    w = whole.cast("decimal(38,0)")
    numerator = F.abs(p) * F.lit(20000) + w
    denominator = w * F.lit(2)
    hundredths = (numerator - numerator % denominator) / denominator
    signed = F.signum(p).cast("decimal(38,0)") * hundredths.cast("decimal(38,0)")
    value = (signed / F.lit(Decimal(100))).cast("decimal(10,2)")
    fits = F.abs(signed) < F.lit(10**10)
    return F.when((w != 0) & p.isNotNull(), F.when(fits, value).otherwise(F.raise_error(F.lit("occupancy percentage does not fit decimal(10,2)"))))


def available_hours(beds: Column, period: Period) -> Column:
    return beds.cast("long") * F.lit(period.hours).cast("long")


def occupancy_rows(
    rows: DataFrame,
    summaries: DataFrame,
    period: Period,
    *,
    unit: int | None,
    capacities: dict[int, int] | None = None,
    count_segments_once: bool = False,
) -> DataFrame:
    """Attaches summaries, hours label and the report-wide percentage; sorts and projects."""
    with_summary = attach_summaries(rows, summaries)
    beds = beds_column(None if all_units(unit) else int(unit), capacities)
    # One scalar subquery computes the report-wide percentage once.
    figures = total_hours(rows if count_segments_once else with_summary)
    pct = figures.select(rounded_percentage(F.col("total_hours"), available_hours(beds, period))).scalar()
    report = with_summary.select("*", hours_label().alias("hours_label"), pct.alias("occupancy_pct"))
    ordered = report.orderBy(F.col("unit_id").asc_nulls_first(), F.col("hours").desc_nulls_last())
    return ordered.select(*REPORT_COLUMNS)


def unit_figures(rows: DataFrame, period: Period, capacities: dict[int, int] | None = None) -> DataFrame:
    """Per-unit rows, hours, beds, available hours and percentage of report rows."""
    agg = rows.groupBy("unit_id", "unit_name").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.sum(counted_hours()).alias("total_hours"),
    )
    beds = beds_column("unit_id", capacities)
    return agg.select(
        "unit_id",
        "unit_name",
        "report_rows",
        "total_hours",
        beds.alias("beds"),
        available_hours(beds, period).alias("available_hours"),
        rounded_percentage(F.col("total_hours"), available_hours(beds, period)).alias("occupancy_pct"),
    )


def summary_figures(
    rows: DataFrame, period: Period, unit: int | None, capacities: dict[int, int] | None = None
) -> DataFrame:
    """One row of figures over all report rows; exists even when there are none."""
    beds = beds_for(None if all_units(unit) else int(unit), capacities, DEFAULT_BEDS)
    agg = rows.agg(F.count(F.lit(1)).alias("report_rows"), F.sum(counted_hours()).alias("total_hours"))
    b = F.lit(beds).cast("int")
    return agg.select(
        "report_rows",
        "total_hours",
        b.alias("beds"),
        F.lit(period.hours).cast("long").alias("period_hours"),
        available_hours(b, period).alias("available_hours"),
        rounded_percentage(F.col("total_hours"), available_hours(b, period)).alias("occupancy_pct"),
    )
