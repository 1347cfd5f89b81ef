"""Bed stays ("segments") from the bed-entry log.

A transfers row records only that a patient entered a bed. The stay in that bed
ends at the admission's next entry, or, for the last entry, at the admission's
discharge. The whole history of each admission takes part, before any period
filter, so stays carried into a period keep their true start.

Shuffle plan: the ``lead`` window hash-partitions transfers on ``admission_id``;
the discharge join then reuses that partitioning (only admissions is
exchanged), and everything downstream keyed by ``admission_id`` stays
co-partitioned. An admission with an extreme number of entries is split over
several tasks instead of landing in one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ward_analytics.functions.timeofday import hour_boundaries, instant, ntz_literal
from ward_analytics.operators.ordering import DEFAULT_HOT_KEY_ROWS, lead_in_order
from ward_analytics.schema import OPEN_DATE, Period

# The order of one admission's bed entries: day, time as text, room, bed; NULLs first.
TRANSFER_ORDER = ("transfer_date", "transfer_time", "room_id", "bed")

SEGMENT_COLUMNS = ("admission_id", "transfer_date", "transfer_time", "room_id", "bed", "exit_date", "exit_time")
CLIPPED_COLUMNS = (
    "admission_id",
    "room_id",
    "bed",
    "start_date",
    "start_time",
    "end_date",
    "end_time",
    "hours",
)


def open_date() -> Column:
    return ntz_literal(OPEN_DATE)


def admission_order() -> Window:
    """Window over one admission's bed entries in log order."""
    return Window.partitionBy("admission_id").orderBy(*[F.col(c).asc_nulls_first() for c in TRANSFER_ORDER])


def with_next_transfer(
    transfers: DataFrame,
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    counted: DataFrame | None = None,
    within: str | None = None,
) -> DataFrame:
    """Adds ``next_date`` and ``next_time``: the following entry of the same admission.

    An admission with more than ``hot_key_rows`` entries is split over several
    tasks (see :mod:`ward_analytics.operators.ordering`); ``counted``, the
    stored bed-entry table, lets those admissions be found on a sample. ``within``
    names the column with each admission's bucket, if the result is stored by it.
    """
    return lead_in_order(
        transfers,
        "admission_id",
        list(TRANSFER_ORDER),
        ["transfer_date", "transfer_time"],
        ["next_date", "next_time"],
        hot_key_rows=hot_key_rows,
        counted=counted,
        within=within,
    )


def close_segments(with_next: DataFrame, admissions: DataFrame) -> DataFrame:
    """Ends each entry at the next one, else at the admission's discharge.

    Left join: entries of unknown admissions keep NULL discharge values, and a
    repeated admissions row repeats the segment. Date and time fall back
    separately, so a next entry without a time takes the discharge time.
    """
    discharge = admissions.select("admission_id", "discharge_date", "discharge_time")
    joined = with_next.join(discharge, "admission_id", "left")
    return joined.select(
        "admission_id",
        "transfer_date",
        "transfer_time",
        "room_id",
        "bed",
        F.coalesce("next_date", "discharge_date").alias("exit_date"),
        F.coalesce("next_time", "discharge_time").alias("exit_time"),
    )


def bed_segments(
    transfers: DataFrame,
    admissions: DataFrame,
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """One stay per transfers row (per matching admissions row), with its exit day and time.

    Pass the stored bed-entry table as ``counted`` when ``transfers`` is read from it."""
    entries = transfers.select("admission_id", *TRANSFER_ORDER)
    return close_segments(with_next_transfer(entries, hot_key_rows, counted), admissions)


def entries_reaching(transfers: DataFrame, admissions: DataFrame, start: dt.date) -> DataFrame:
    """The bed entries of admissions that can have a stay on or after ``start``, all of each.

    A stay ends at a later entry or at the discharge, so an admission with neither on or after
    that day is over. Both tests reach the scans; a report of recent months then sorts
    recent admissions alone, however long the log is. Stays with an unknown end don't count.
    """
    since = ntz_literal(start)
    discharged_later = admissions.filter((F.col("discharge_date") >= since) | (F.col("discharge_date") == open_date()))
    moved_later = transfers.filter(F.col("transfer_date") >= since)
    current = discharged_later.select("admission_id").union(moved_later.select("admission_id"))
    return transfers.join(current, "admission_id", "left_semi")


def overlapping_segments(
    segments: DataFrame,
    period: Period | None = None,
    null_is_open: bool = False,
    *,
    start: Column | None = None,
    end: Column | None = None,
) -> DataFrame:
    """Stays that start by the period's last day and end on or after its first day, or are open.

    Only the sentinel date means open; a NULL exit drops the stay unless
    ``null_is_open`` treats it as open. The bounds are the period's midnights,
    or per-row ``start``/``end`` columns when one stay is tested against
    several periods.
    """
    segs = segments
    if null_is_open:
        segs = segs.withColumn("exit_date", F.coalesce(F.col("exit_date"), open_date()))
    if period is not None:
        start, end = ntz_literal(period.start_ts), ntz_literal(period.end_ts)
    return segs.filter(
        (F.col("transfer_date") <= end) & ((F.col("exit_date") >= start) | (F.col("exit_date") == open_date()))
    )


def clip_segments(
    segments: DataFrame,
    period: Period | None = None,
    end_at_midnight: bool = False,
    *,
    start: Column | None = None,
    end: Column | None = None,
) -> DataFrame:
    """Adds the stay's start and end clipped to the period.

    A start before the period becomes its first day at 00:00:00. An open end, or
    one after the last day, becomes the last day at 23:59:59, or with
    ``end_at_midnight`` the next day at 00:00:00. Exits on the last day keep
    their own time.
    """
    if period is not None:
        start, end = ntz_literal(period.start_ts), ntz_literal(period.end_ts)
    early = F.col("transfer_date") < start
    late = (F.col("exit_date") == open_date()) | (F.col("exit_date") > end)
    if end_at_midnight:
        clip_day, clip_time = end + F.expr("INTERVAL 1 DAY"), F.lit("00:00:00")
    else:
        clip_day, clip_time = end, F.lit("23:59:59")
    return segments.select(
        "*",
        F.when(early, start).otherwise(F.col("transfer_date")).alias("start_date"),
        F.when(early, F.lit("00:00:00")).otherwise(F.col("transfer_time")).alias("start_time"),
        F.when(late, clip_day).otherwise(F.col("exit_date")).alias("end_date"),
        F.when(late, clip_time).otherwise(F.col("exit_time")).alias("end_time"),
    )


def with_hours(df: DataFrame, start_day: str, start_time: str, end_day: str, end_time: str) -> DataFrame:
    """Adds ``hours``: hour boundaries crossed between the two instants, NULL if either is NULL."""
    return df.withColumn(
        "hours",
        hour_boundaries(instant(start_day, start_time), instant(end_day, end_time)),
    )


def clipped_segments(
    segments: DataFrame,
    period: Period,
    *,
    end_at_midnight: bool = False,
    null_is_open: bool = False,
) -> DataFrame:
    """Stays overlapping ``period``, clipped to it and measured in hours."""
    kept = overlapping_segments(segments, period, null_is_open=null_is_open)
    clipped = clip_segments(kept, period, end_at_midnight=end_at_midnight)
    return with_hours(clipped, "start_date", "start_time", "end_date", "end_time").select(*CLIPPED_COLUMNS)


def segment_instants(segments: DataFrame) -> DataFrame:
    """Every stay unclipped: start and end instants, the open flag and hours."""
    is_open = F.coalesce(F.col("exit_date") == open_date(), F.lit(False))
    start_ts = instant("transfer_date", "transfer_time")
    end_ts = F.when(~is_open, instant("exit_date", "exit_time"))
    return segments.select(
        "admission_id",
        "room_id",
        "bed",
        start_ts.alias("start_ts"),
        end_ts.alias("end_ts"),
        is_open.alias("is_open"),
    ).withColumn("hours", hour_boundaries("start_ts", "end_ts"))


def hours_label(end_day: str = "end_date", hours: str = "hours") -> Column:
    """Hours as text, or the pending-discharge label for a stay that ends on the sentinel."""
    return F.when(F.col(end_day) == open_date(), F.lit("Egreso Pendiente")).otherwise(F.col(hours).cast("string"))


def counted_hours(end_day: str = "end_date", hours: str = "hours") -> Column:
    """Hours that count towards occupancy: a stay ending on the sentinel counts 0."""
    return F.when(F.col(end_day) == open_date(), F.lit(0).cast("long")).otherwise(F.col(hours))
