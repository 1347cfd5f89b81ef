"""Queries over bed stays: segments, clipped stays, room and unit figures, census.

All of them start from :func:`ward_analytics.operators.segments.bed_segments`,
which sees each admission's whole bed history before any period filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ward_analytics.functions.text import display_name
from ward_analytics.functions.timeofday import date_literal, hour_boundaries, instant, ntz_literal
from ward_analytics.operators import segments as seg
from ward_analytics.operators.ordering import lead_in_order
from ward_analytics.schema import EMERGENCY_UNIT, EXTRACT_DAY, Period
from ward_analytics.sources.tables import HospitalTables, check_every_file, load_table

STAY_PERIOD = Period.of("2024-04-01", "2024-04-30")


def _period(period) -> Period:
    if period is None:
        return STAY_PERIOD
    return period if isinstance(period, Period) else Period.of(*period)


def _load_whole(spark: SparkSession, source: str, name: str) -> DataFrame:
    table = load_table(spark, source, name)
    check_every_file(spark, table, table.columns, name)
    return table


def load_admissions(spark: SparkSession, source: str) -> DataFrame:
    """The admissions extract conformed to its declared schema, rows unchanged.

    A column that any of its files lacks is an error."""
    return _load_whole(spark, source, "admissions")


def load_transfers(spark: SparkSession, source: str) -> DataFrame:
    """The bed-transfer log conformed to its declared schema, rows unchanged.

    A column that any of its files lacks is an error."""
    return _load_whole(spark, source, "transfers")


def bed_segments(spark: SparkSession, source: str) -> DataFrame:
    """Each bed entry with its exit: the admission's next entry, or its discharge."""
    t = HospitalTables(spark, source)
    return seg.bed_segments(t.transfers, t.admissions, counted=t.transfers)


def clipped_segments(spark: SparkSession, source: str, period: Period | None = None) -> DataFrame:
    """Stays overlapping the period, clipped to it and measured in hours."""
    t = HospitalTables(spark, source)
    return seg.clipped_segments(seg.bed_segments(t.transfers, t.admissions, counted=t.transfers), _period(period))


def segment_hours(spark: SparkSession, source: str) -> DataFrame:
    """Every stay of the whole history, unclipped: start and end instants and hours."""
    t = HospitalTables(spark, source)
    return seg.segment_instants(seg.bed_segments(t.transfers, t.admissions, counted=t.transfers))


def _room_units(t: HospitalTables) -> DataFrame:
    return t.rooms.select("room_id", "unit_id")


def occupancy_by_room(spark: SparkSession, source: str, period: Period | None = None) -> DataFrame:
    """Bed hours used per physical room in the period (rooms missing from the room list kept)."""
    period = _period(period)
    clipped = clipped_segments(spark, source, period)
    at_end = (F.col("end_date") == ntz_literal(period.end_ts)) & (F.col("end_time") == "23:59:59")
    return clipped.groupBy("room_id").agg(
        F.count(F.lit(1)).alias("segments"),
        F.sum("hours").alias("total_hours"),
        F.count(F.when(at_end, True)).alias("clipped_at_end"),
    )


def busiest_rooms_top10(spark: SparkSession, source: str, period: Period | None = None, top: int = 10) -> DataFrame:
    """The rooms with the most bed hours in the period, ranked; ties broken by room id.

    The top-k is taken per partition and merged (``TakeOrderedAndProject``), so
    only ``top`` rows per task ever leave the executors.
    """
    rooms = occupancy_by_room(spark, source, period).filter(F.col("total_hours").isNotNull())
    best = rooms.orderBy(F.col("total_hours").desc(), F.col("room_id").asc()).limit(top)
    ranked = best.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("total_hours").desc(), F.col("room_id").asc())).cast("int"),
    )
    return ranked.select("rank", "room_id", "total_hours")


def bed_hours_by_insurer(spark: SparkSession, source: str, period: Period | None = None) -> DataFrame:
    """Bed hours used in the period per insurer code, the basis for billing bed days."""
    t = HospitalTables(spark, source)
    clipped = seg.clipped_segments(seg.bed_segments(t.transfers, t.admissions, counted=t.transfers), _period(period))
    insurer_of = t.admissions.select("admission_id", "insurer_id").dropDuplicates(["admission_id"])
    billed = clipped.join(insurer_of, "admission_id")
    names = t.insurers.select("insurer_id", "insurer_name")
    return (
        billed.join(names, "insurer_id", "left")
        .groupBy("insurer_id", "insurer_name")
        .agg(F.count(F.lit(1)).alias("segments"), F.sum("hours").alias("total_hours"))
    )


def unit_transfer_flows(spark: SparkSession, source: str) -> DataFrame:
    """Moves between units, from each bed entry to the admission's next one, with shares."""
    t = HospitalTables(spark, source)
    entries = t.transfers.select("admission_id", *seg.TRANSFER_ORDER)
    moves = lead_in_order(
        entries, "admission_id", list(seg.TRANSFER_ORDER), ["room_id"], ["next_room_id"], counted=t.transfers
    ).filter(F.col("next_room_id").isNotNull())
    units = _room_units(t)
    src = units.select(F.col("room_id").alias("r_from"), F.col("unit_id").alias("from_unit"))
    dst = units.select(F.col("room_id").alias("r_to"), F.col("unit_id").alias("to_unit"))
    flows = (
        moves.join(src, moves["room_id"] == src["r_from"], "left")
        .join(dst, moves["next_room_id"] == dst["r_to"], "left")
        .groupBy("from_unit", "to_unit")
        .agg(F.count(F.lit(1)).alias("moves"))
    )
    out_of = Window.partitionBy("from_unit")
    return flows.select(
        "from_unit", "to_unit", "moves", (F.col("moves") / F.sum("moves").over(out_of)).alias("share")
    )


def emergency_wait_hours(spark: SparkSession, source: str, emergency_unit: int = EMERGENCY_UNIT) -> DataFrame:
    """Hours from entering emergency observation to the first bed in another unit.

    The first entry of an admission, and its first entry outside the unit, are
    minima of (day, time, room, bed) structs: partial-then-final aggregates, so
    an admission with very many entries is pre-reduced in every task.
    """
    t = HospitalTables(spark, source)
    in_er = t.rooms.filter(F.col("unit_id") == F.lit(emergency_unit)).select("room_id", F.lit(True).alias("in_er"))
    entries = t.transfers.select("admission_id", *seg.TRANSFER_ORDER).join(in_er, "room_id", "left")
    er = F.coalesce(F.col("in_er"), F.lit(False))
    entry = F.struct(*[F.col(c) for c in seg.TRANSFER_ORDER], er.alias("er"))
    firsts = entries.groupBy("admission_id").agg(
        F.min(entry).alias("first"),
        F.min(F.when(~er, entry)).alias("ward"),
    )
    er_entry = instant(F.col("first.transfer_date"), F.col("first.transfer_time"))
    ward_entry = instant(F.col("ward.transfer_date"), F.col("ward.transfer_time"))
    return firsts.filter(F.col("first.er")).select(
        "admission_id",
        er_entry.alias("er_entry"),
        ward_entry.alias("ward_entry"),
        hour_boundaries(er_entry, ward_entry).alias("wait_hours"),
    )


def current_inpatients(spark: SparkSession, source: str, as_of: dt.date = EXTRACT_DAY) -> DataFrame:
    """Open admissions with their latest room, bed, unit and patient name."""
    t = HospitalTables(spark, source)
    open_ids = (
        t.admissions.filter(F.col("discharge_date") == seg.open_date())
        .select("admission_id", "patient_id", "admit_date")
        .dropDuplicates(["admission_id"])
    )
    # The latest entry is the largest (day, time, room, bed) struct; NULL fields
    # order first, as in the log order. An aggregate, so it pre-reduces per task.
    latest = (
        t.transfers.groupBy("admission_id")
        .agg(F.max(F.struct(*[F.col(c) for c in seg.TRANSFER_ORDER])).alias("last"))
        .select(
            "admission_id",
            F.col("last.room_id").alias("room_id"),
            F.col("last.bed").alias("bed"),
            instant(F.col("last.transfer_date"), F.col("last.transfer_time")).alias("since"),
        )
    )
    names = t.patients.select("patient_id", display_name("surname", "given_name").alias("patient_name"))
    rows = (
        open_ids.join(latest, "admission_id", "left")
        .join(_room_units(t), "room_id", "left")
        .join(names, "patient_id", "left")
    )
    return rows.select(
        "admission_id",
        "room_id",
        "bed",
        "since",
        "unit_id",
        "patient_name",
        F.datediff(date_literal(as_of), F.to_date("admit_date")).alias("days_in"),
    )


def patient_display_names(spark: SparkSession, source: str) -> DataFrame:
    """Each patient's report name: ``surname, given name``, outer spaces removed."""
    patients = HospitalTables(spark, source).patients
    return patients.select("patient_id", display_name("surname", "given_name").alias("patient_name"))


def daily_midnight_census(
    spark: SparkSession,
    source: str,
    first_day: dt.date | str = "2024-04-01",
    last_day: dt.date | str = "2024-04-30",
) -> DataFrame:
    """Occupied beds per physical unit at each midnight of the range."""
    period = Period.of(first_day, last_day)
    t = HospitalTables(spark, source)
    return midnight_census(t, seg.entries_reaching(t.transfers, t.admissions, period.start), period)


def midnight_census(t: HospitalTables, entries: DataFrame, period: Period) -> DataFrame:
    """Beds occupied at each midnight of ``period`` by the stays of the given bed entries, per physical unit.

    A sweep rather than an expansion of every stay into its days: each stay adds
    +1 at the first midnight it covers and -1 after the last, the deltas are
    summed per (unit, day), and a running sum per unit gives the census. Work is
    proportional to the number of stays, not stays × days.
    """
    stays = seg.segment_instants(seg.bed_segments(entries, t.admissions, counted=t.transfers))
    instant_before = F.expr("INTERVAL '0.000001' SECOND")
    first_midnight = F.date_add(F.to_date(F.col("start_ts") - instant_before), 1)
    over = F.date_add(F.to_date(F.col("end_ts") - instant_before), 1)
    # A stay without a midnight, or with an unknown end, is over on its first day and adds nothing.
    spans = stays.select(
        "room_id", first_midnight.alias("first"), F.when(first_midnight.isNotNull() & ~F.col("is_open"), F.greatest(first_midnight, over)).alias("over")
    ).join(_room_units(t), "room_id", "left")
    deltas = spans.select(
        "unit_id",
        F.explode(
            F.array(
                F.struct(F.col("first").alias("day"), F.lit(1).alias("delta")),
                F.struct(F.col("over").alias("day"), F.lit(-1).alias("delta")),
            )
        ).alias("e"),
    ).select("unit_id", "e.day", "e.delta")
    per_day = deltas.filter("day is not null").groupBy("unit_id", "day").agg(F.sum("delta").alias("delta"))
    by_day = Window.partitionBy("unit_id").orderBy("day")
    first, last = date_literal(period.start), date_literal(period.end)
    running = per_day.select(
        "unit_id",
        F.sum("delta").over(by_day).alias("census"),
        F.greatest("day", first).alias("lo"),
        F.least(F.date_sub(F.lead("day").over(by_day), 1), last).alias("hi"),
    ).filter("census >= 1 AND lo <= hi")
    return running.select(F.explode(F.sequence("lo", "hi")).alias("day"), "unit_id", F.col("census").cast("long").alias("census"))


def approx_segment_hours_quantiles(spark: SparkSession, source: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of stay hours per physical unit (whole history).

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across tasks, so a unit holding a large share of stays never has
    its values gathered in one place; the rank error is at most 1/accuracy.
    """
    t = HospitalTables(spark, source)
    stays = seg.segment_instants(seg.bed_segments(t.transfers, t.admissions, counted=t.transfers)).filter(F.col("hours").isNotNull())
    return (
        stays.join(_room_units(t), "room_id", "left")
        .groupBy("unit_id")
        .agg(
            F.count(F.lit(1)).alias("segments"),
            F.percentile_approx("hours", 0.5, accuracy).cast("long").alias("p50_hours"),
            F.percentile_approx("hours", 0.9, accuracy).cast("long").alias("p90_hours"),
        )
    )
