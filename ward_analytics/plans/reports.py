"""The hospital's three standard reports and their variants.

* :func:`discharge_count`: admissions discharged on one day.
* :func:`admissions_by_insurer`: admissions begun in a period per insurer name.
* :func:`occupancy_report`: per-bed stays of a period for one unit (or all), with
  the share of the unit's bed hours they used. Four keyword options correct
  known quirks of the standard report; all are off by default, so the default
  output is the report the hospital already uses.

Every function takes ``(spark, source)`` plus parameters with the standard
defaults and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ward_analytics.functions.capacity import beds_column
from ward_analytics.operators import admissions as adm
from ward_analytics.operators.occupancy import (
    REPORT_COLUMNS,
    all_units,
    attach_summaries,
    available_hours,
    enrich_segments,
    occupancy_rows,
    rounded_percentage,
    summary_figures,
    unit_figures,
)
from ward_analytics.operators.segments import bed_segments, clipped_segments, counted_hours, entries_reaching, hours_label
from ward_analytics.schema import DEFAULT_BEDS, Period, beds_for
from ward_analytics.sources.tables import HospitalTables

DISCHARGE_DAY = dt.date(2024, 4, 9)
INSURER_PERIOD = Period.of("2024-05-01", "2024-05-31")
OCCUPANCY_PERIOD = Period.of("2024-04-01", "2024-04-30")
OCCUPANCY_UNIT = 60


def _period(period: Period | tuple | None, default: Period) -> Period:
    if period is None:
        return default
    if isinstance(period, Period):
        return period
    return Period.of(*period)


def discharge_count(spark: SparkSession, source: str, day: dt.date | str = DISCHARGE_DAY) -> DataFrame:
    """One row, ``discharges``: admissions rows whose discharge date is exactly ``day``."""
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    admissions = HospitalTables(spark, source).admissions
    return adm.count_admissions(adm.discharged_on(admissions, day), "discharges")


def discharges_on_day(spark: SparkSession, source: str, day: dt.date | str = DISCHARGE_DAY) -> DataFrame:
    """The admissions rows behind :func:`discharge_count`, all columns, repeats kept."""
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return adm.discharged_on(HospitalTables(spark, source).admissions, day)


def _admissions_by_insurer(spark, source, period, fold_case: bool, collation: str | None = None) -> DataFrame:
    t = HospitalTables(spark, source)
    period = _period(period, INSURER_PERIOD)
    begun = adm.admitted_between(t.admissions.select("admission_id", "insurer_id", "admit_date"), period)
    named = adm.with_insurer(begun, t.insurers)
    if collation:
        return adm.count_by_collated_name(named, collation)
    counts = adm.count_by_insurer_name(named, fold_case=fold_case)
    return counts.orderBy(F.col("insurer_name").asc_nulls_first())


def admissions_by_insurer(
    spark: SparkSession, source: str, period: Period | None = None, collation: str | None = None
) -> DataFrame:
    """Admissions begun in the period per insurer name (trailing spaces removed), name order.

    With a ``collation``, names it holds equal are counted together and sorted by its rules,
    as a database with that collation does.
    """
    return _admissions_by_insurer(spark, source, period, fold_case=False, collation=collation)


def admissions_by_insurer_ci(spark: SparkSession, source: str, period: Period | None = None) -> DataFrame:
    """As :func:`admissions_by_insurer`, names compared ignoring case (Unicode lower case)."""
    return _admissions_by_insurer(spark, source, period, fold_case=True)


def admissions_seen_in(tables: HospitalTables, unit: int, by_occupied_room: bool) -> DataFrame:
    """Admissions that can have rows in a unit's report: whole admissions, so that their
    bed entries still end at the right next one."""
    rooms = tables.rooms.filter(F.col("unit_id") == int(unit)).select("room_id")
    if by_occupied_room:
        return tables.transfers.join(rooms, "room_id", "left_semi").select("admission_id")
    placed = tables.admissions.select("admission_id", F.col("admission_room_id").alias("room_id"))
    return placed.join(rooms, "room_id", "left_semi").select("admission_id")


def occupancy_frames(
    tables: HospitalTables,
    period: Period,
    unit: int | None,
    *,
    unit_from_segment: bool = False,
    end_at_midnight: bool = False,
    null_is_open: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """The report's rows before and after the summaries join (unsorted, all working columns)."""
    # Orphaned entries have an unknown end too, and no discharge to tell how old they are.
    transfers = tables.transfers if null_is_open else entries_reaching(tables.transfers, tables.admissions, period.start)
    if not all_units(unit):
        transfers = transfers.join(admissions_seen_in(tables, unit, unit_from_segment), "admission_id", "left_semi")
    segments = bed_segments(transfers, tables.admissions, counted=tables.transfers)
    clipped = clipped_segments(segments, period, end_at_midnight=end_at_midnight, null_is_open=null_is_open)
    rows = enrich_segments(
        clipped,
        tables.admissions,
        tables.patients,
        tables.services,
        tables.physicians,
        tables.rooms,
        tables.units,
        unit=unit,
        unit_from_segment=unit_from_segment,
    )
    return rows, attach_summaries(rows, tables.summaries)


def build_occupancy_report(
    tables: HospitalTables,
    period: Period = OCCUPANCY_PERIOD,
    unit: int | None = OCCUPANCY_UNIT,
    *,
    capacities: dict[int, int] | None = None,
    end_at_midnight: bool = False,
    unit_from_segment: bool = False,
    count_segments_once: bool = False,
    null_is_open: bool = False,
) -> DataFrame:
    """The occupancy report over already-loaded tables, with optional corrections.

    * ``end_at_midnight``: stays running past the period end at the next midnight.
    * ``unit_from_segment``: credit the unit of the room actually occupied.
    * ``count_segments_once``: the percentage counts each stay once, whatever
      the number of discharge summaries.
    * ``null_is_open``: a stay with an unknown (NULL) end counts as still open.
    """
    rows, _ = occupancy_frames(
        tables,
        period,
        unit,
        unit_from_segment=unit_from_segment,
        end_at_midnight=end_at_midnight,
        null_is_open=null_is_open,
    )
    return occupancy_rows(
        rows,
        tables.summaries,
        period,
        unit=unit,
        capacities=capacities,
        count_segments_once=count_segments_once,
    )


def occupancy_report(
    spark: SparkSession,
    source: str,
    period: Period | None = None,
    unit: int | None = OCCUPANCY_UNIT,
    **options,
) -> DataFrame:
    """Per-bed stays overlapping the period for one unit (0 or None: all), with occupancy."""
    return build_occupancy_report(
        HospitalTables(spark, source), _period(period, OCCUPANCY_PERIOD), unit, **options
    )


def occupancy_reports_per_unit(spark: SparkSession, source: str, period: Period, folder: str) -> DataFrame:
    """The occupancy reports of all units in one table, each with its own percentage; ``unit`` tells whose a row is.

    The rows are computed once and kept in ``folder``, since they are needed for the percentages too.
    """
    _, found = occupancy_frames(HospitalTables(spark, source), period, 0)
    found.write.parquet(folder)
    rows = spark.read.parquet(folder)
    percentage = rounded_percentage(F.sum(counted_hours()), available_hours(beds_column("unit_id"), period))
    figures = rows.groupBy("unit_id").agg(percentage.alias("occupancy_pct"))
    report = rows.join(F.broadcast(figures), "unit_id").select("*", hours_label().alias("hours_label"), F.col("unit_id").alias("unit"))
    return report.orderBy("unit", F.col("hours").desc_nulls_last()).select(*REPORT_COLUMNS, "unit")


def occupancy_report_all_units(spark: SparkSession, source: str, period: Period | None = None) -> DataFrame:
    """The occupancy report for every unit, one hospital-wide percentage over 100 beds."""
    return occupancy_report(spark, source, period, unit=0)


def occupancy_report_end_at_midnight(
    spark: SparkSession, source: str, period: Period | None = None, unit: int | None = OCCUPANCY_UNIT
) -> DataFrame:
    """Stays running past the period end at the next midnight (a full bed scores 100%)."""
    return occupancy_report(spark, source, period, unit, end_at_midnight=True)


def occupancy_report_by_segment_unit(
    spark: SparkSession, source: str, period: Period | None = None, unit: int | None = OCCUPANCY_UNIT
) -> DataFrame:
    """Each stay credited to the unit of the room actually occupied."""
    return occupancy_report(spark, source, period, unit, unit_from_segment=True)


def occupancy_report_segments_once(
    spark: SparkSession, source: str, period: Period | None = None, unit: int | None = OCCUPANCY_UNIT
) -> DataFrame:
    """The percentage counts each stay once even with several discharge summaries."""
    return occupancy_report(spark, source, period, unit, count_segments_once=True)


def occupancy_report_null_open(
    spark: SparkSession, source: str, period: Period | None = None, unit: int | None = OCCUPANCY_UNIT
) -> DataFrame:
    """A stay with an unknown end is treated as still open instead of being dropped."""
    return occupancy_report(spark, source, period, unit, null_is_open=True)


def occupancy_report_corrected(
    spark: SparkSession, source: str, period: Period | None = None, unit: int | None = OCCUPANCY_UNIT
) -> DataFrame:
    """All four corrections at once."""
    return occupancy_report(
        spark,
        source,
        period,
        unit,
        end_at_midnight=True,
        unit_from_segment=True,
        count_segments_once=True,
        null_is_open=True,
    )


def occupancy_summary(
    spark: SparkSession,
    source: str,
    period: Period | None = None,
    unit: int | None = OCCUPANCY_UNIT,
    capacities: dict[int, int] | None = None,
) -> DataFrame:
    """One row: report rows, bed hours used and available, and the percentage."""
    period = _period(period, OCCUPANCY_PERIOD)
    _, rows = occupancy_frames(HospitalTables(spark, source), period, unit)
    return summary_figures(rows, period, unit, capacities)


def occupancy_by_unit(
    spark: SparkSession,
    source: str,
    period: Period | None = None,
    capacities: dict[int, int] | None = None,
) -> DataFrame:
    """Per unit of the all-units report: rows, hours, beds and percentage, in one pass."""
    period = _period(period, OCCUPANCY_PERIOD)
    _, rows = occupancy_frames(HospitalTables(spark, source), period, 0)
    return unit_figures(rows, period, capacities)


def unit_available_hours(
    spark: SparkSession,
    source: str,
    period: Period | None = None,
    capacities: dict[int, int] | None = None,
) -> DataFrame:
    """Beds and bed hours offered per unit in the period, plus unit 0 for the whole hospital."""
    period = _period(period, OCCUPANCY_PERIOD)
    units = HospitalTables(spark, source).units.select("unit_id")
    hospital = spark.range(1).select(F.lit(0).cast("int").alias("unit_id"))
    every = units.unionByName(hospital)
    beds = beds_column("unit_id", capacities, DEFAULT_BEDS)
    return every.select(
        "unit_id",
        beds.alias("beds"),
        F.lit(period.hours).cast("long").alias("period_hours"),
        available_hours(beds, period).alias("available_hours"),
    )


__all__ = [
    "admissions_by_insurer",
    "admissions_by_insurer_ci",
    "beds_for",
    "all_units",
    "build_occupancy_report",
    "discharge_count",
    "discharges_on_day",
    "occupancy_by_unit",
    "occupancy_frames",
    "occupancy_report",
    "occupancy_report_all_units",
    "occupancy_report_by_segment_unit",
    "occupancy_report_corrected",
    "occupancy_report_end_at_midnight",
    "occupancy_report_null_open",
    "occupancy_report_segments_once",
    "occupancy_reports_per_unit",
    "occupancy_summary",
    "unit_available_hours",
]
