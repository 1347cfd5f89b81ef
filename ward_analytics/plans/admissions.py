"""Queries over admissions: lengths of stay, readmissions, episodes, mixes and profiles.

Admissions rows that share an ``admission_id`` are copies of one another, so
queries about admissions (rather than extract rows) keep one row per id with
``dropDuplicates(["admission_id"])``, a hash aggregate that Spark pre-reduces
in every task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ward_analytics.functions.text import rtrim_spaces
from ward_analytics.functions.timeofday import date_literal, ntz_literal, time_of_day_seconds
from ward_analytics.operators import admissions as adm
from ward_analytics.operators.ordering import (
    CHUNK,
    DEFAULT_HOT_KEY_ROWS,
    Carry,
    carry_across_chunks,
    chunk_window,
    lead_in_order,
    range_chunks,
    split_hot,
)
from ward_analytics.operators.segments import open_date
from ward_analytics.schema import EXTRACT_DAY, Period
from ward_analytics.sources.tables import HospitalTables

ADMIT_PERIOD = Period.of("2024-05-01", "2024-05-31")
DISCHARGE_YEAR = Period.of("2024-01-01", "2024-12-31")


def _period(period, default: Period) -> Period:
    if period is None:
        return default
    return period if isinstance(period, Period) else Period.of(*period)


def distinct_admissions(admissions: DataFrame) -> DataFrame:
    """One row per admission id."""
    return admissions.dropDuplicates(["admission_id"])


def stay_days(admissions: DataFrame) -> DataFrame:
    """Adds calendar ``admit_day``, ``discharge_day`` (NULL if unknown or open) and ``los_days``."""
    discharged = F.col("discharge_date").isNotNull() & (F.col("discharge_date") != open_date())
    with_days = admissions.withColumn("admit_day", F.to_date("admit_date")).withColumn(
        "discharge_day", F.when(discharged, F.to_date("discharge_date"))
    )
    return with_days.withColumn("los_days", F.datediff("discharge_day", "admit_day"))


def length_of_stay(spark: SparkSession, source: str) -> DataFrame:
    """Length of stay in calendar days for every admission."""
    admissions = HospitalTables(spark, source).admissions
    return stay_days(distinct_admissions(admissions)).select("admission_id", "admit_day", "discharge_day", "los_days")


def discharged_in(admissions: DataFrame, period: Period) -> DataFrame:
    """Admissions discharged in the period, by comparing the stored date, so the scan can skip
    the others. Copies are equal in all columns, so they can be dropped afterwards."""
    after = period.end + dt.timedelta(days=1)
    return admissions.filter((F.col("discharge_date") >= ntz_literal(period.start)) & (F.col("discharge_date") < ntz_literal(after)))


def average_length_of_stay_by_service(spark: SparkSession, source: str, period: Period | None = None) -> DataFrame:
    """Mean and longest stay per admitting service for admissions discharged in the period."""
    period = _period(period, DISCHARGE_YEAR)
    t = HospitalTables(spark, source)
    stays = stay_days(distinct_admissions(discharged_in(t.admissions, period))).filter(
        F.col("discharge_day").between(date_literal(period.start), date_literal(period.end))
        & (F.col("los_days") >= 0)
    )
    return (
        stays.join(t.services.select("service_id", "service_name"), "service_id")
        .groupBy("service_id", "service_name")
        .agg(
            F.count(F.lit(1)).alias("discharges"),
            F.avg("los_days").alias("avg_los_days"),
            F.max("los_days").alias("max_los_days"),
        )
    )


def admissions_by_physician(spark: SparkSession, source: str, period: Period | None = None) -> DataFrame:
    """Admissions begun in the period per admitting physician (repeated rows counted)."""
    t = HospitalTables(spark, source)
    begun = adm.admitted_between(t.admissions.select("admission_id", "physician_id", "admit_date"), _period(period, ADMIT_PERIOD))
    return (
        begun.join(t.physicians.select("physician_id", "physician_name"), "physician_id")
        .groupBy("physician_id", "physician_name")
        .agg(F.count("admission_id").alias("admissions"))
    )


def readmissions_30d(
    spark: SparkSession,
    source: str,
    period: Period | None = None,
    window_days: int = 30,
) -> DataFrame:
    """For each admission discharged in the period, the patient's next admission and whether it
    began within ``window_days`` of the discharge."""
    period = _period(period, Period.of("2024-01-01", "2024-11-30"))
    admissions = HospitalTables(spark, source).admissions
    stays = stay_days(distinct_admissions(admissions)).select(
        "admission_id", "patient_id", "admit_date", "admit_day", "discharge_day"
    )
    linked = lead_in_order(
        stays,
        "patient_id",
        ["admit_date", "admission_id"],
        ["admission_id", "admit_day"],
        ["next_admission_id", "next_admit_day"],
        counted=admissions.select("patient_id"),
    ).filter(F.col("discharge_day").between(date_literal(period.start), date_literal(period.end)))
    days = F.datediff("next_admit_day", "discharge_day")
    return linked.select(
        "admission_id",
        "patient_id",
        "next_admission_id",
        days.alias("days_to_next"),
        F.coalesce(days.between(0, window_days), F.lit(False)).alias("readmitted"),
    )


def insurer_mix_by_unit(spark: SparkSession, source: str, period: Period | None = None) -> DataFrame:
    """Admissions begun in the period per unit of the admission room and insurer name, with shares."""
    t = HospitalTables(spark, source)
    begun = adm.admitted_between(
        t.admissions.select("admission_id", "insurer_id", "admission_room_id", "admit_date"),
        _period(period, ADMIT_PERIOD),
    )
    rooms = t.rooms.select(F.col("room_id").alias("admission_room_id"), "unit_id")
    rows = adm.with_insurer(begun, t.insurers).join(rooms, "admission_room_id", "left")
    counts = rows.groupBy("unit_id", rtrim_spaces("insurer_name").alias("insurer_name")).agg(
        F.count("admission_id").alias("admissions")
    )
    return counts.select(
        "unit_id",
        "insurer_name",
        "admissions",
        (F.col("admissions") / F.sum("admissions").over(Window.partitionBy("unit_id"))).alias("share"),
    )


def diagnosis_counts(spark: SparkSession, source: str, period: Period | None = None) -> DataFrame:
    """Admissions and summaries per opening diagnosis code, for admissions begun in the period."""
    t = HospitalTables(spark, source)
    begun = adm.admitted_between(t.admissions.select("admission_id", "admit_date"), _period(period, ADMIT_PERIOD))
    summaries = t.summaries.join(begun.select("admission_id"), "admission_id", "left_semi")
    coded = summaries.select("admission_id", F.upper(F.trim("opening_icd10")).alias("code"))
    return coded.groupBy("code").agg(
        F.countDistinct("admission_id").alias("admissions"),
        F.count(F.lit(1)).alias("summaries"),
    )


def discharge_hour_profile(spark: SparkSession, source: str, period: Period | None = None) -> DataFrame:
    """Discharges per hour of the day (all 24 hours present) and their shares."""
    period = _period(period, DISCHARGE_YEAR)
    admissions = distinct_admissions(discharged_in(HospitalTables(spark, source).admissions, period))
    day = F.to_date("discharge_date")
    found = admissions.filter(
        F.col("discharge_date").isNotNull()
        & (F.col("discharge_date") != open_date())
        & day.between(date_literal(period.start), date_literal(period.end))
        & F.col("discharge_time").isNotNull()
    ).select(F.floor(time_of_day_seconds("discharge_time") / 3600).cast("int").alias("hour"))
    counts = found.filter(F.col("hour").isNotNull()).groupBy("hour").agg(F.count(F.lit(1)).alias("discharges"))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    full = hours.join(counts, "hour", "left").select("hour", F.coalesce("discharges", F.lit(0)).alias("discharges"))
    # The hour table has exactly 24 rows, so a window over all of it is bounded.
    total = F.sum("discharges").over(Window.partitionBy())
    share = F.when(total > 0, F.col("discharges") / total).otherwise(F.lit(0.0))
    return full.select("hour", F.col("discharges").cast("long").alias("discharges"), share.alias("share"))


def admissions_by_unit_and_service(spark: SparkSession, source: str, period: Period | None = None) -> DataFrame:
    """Admissions begun in the period per unit of the admission room and admitting service."""
    t = HospitalTables(spark, source)
    begun = adm.admitted_between(
        t.admissions.select("admission_id", "service_id", "admission_room_id", "admit_date"),
        _period(period, ADMIT_PERIOD),
    )
    rooms = t.rooms.select(F.col("room_id").alias("admission_room_id"), "unit_id")
    rows = (
        begun.join(rooms, "admission_room_id")
        .join(t.units.select("unit_id", "unit_name"), "unit_id")
        .join(t.services.select("service_id", "service_name"), "service_id")
    )
    return rows.groupBy("unit_id", "unit_name", "service_id", "service_name").agg(
        F.count("admission_id").alias("admissions")
    )


def open_admissions(spark: SparkSession, source: str, as_of: dt.date | str = EXTRACT_DAY) -> DataFrame:
    """Admissions still open (sentinel discharge date) with days in hospital so far."""
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    t = HospitalTables(spark, source)
    still_in = t.admissions.filter(F.col("discharge_date") == open_date()).dropDuplicates()
    rooms = t.rooms.select(F.col("room_id").alias("admission_room_id"), "unit_id")
    return still_in.join(rooms, "admission_room_id", "left").select(
        "admission_id",
        "patient_id",
        "admit_date",
        "unit_id",
        F.datediff(date_literal(as_of), F.to_date("admit_date")).alias("days_in"),
    )


def stay_episodes(
    spark: SparkSession,
    source: str,
    gap_days: int = 1,
    as_of: dt.date = EXTRACT_DAY,
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    chunks: int | None = None,
) -> DataFrame:
    """Chains each patient's admissions into episodes of continuous care.

    An admission joins the current episode when it begins at most ``gap_days``
    after the furthest day reached by the patient's earlier admissions (open
    stays reach the extract day). A running maximum over each patient's
    admissions in order finds episode starts; no admission pairs are formed.
    Patients with more than ``hot_key_rows`` admissions are cut into ordered
    chunks over many tasks (``hot_key_rows=None`` keeps one window per patient).
    """
    admissions = HospitalTables(spark, source).admissions
    stays = stay_days(distinct_admissions(admissions))
    reach = (
        F.when(F.col("discharge_date") == open_date(), date_literal(as_of))
        .when(F.col("discharge_date").isNull(), F.col("admit_day"))
        .otherwise(F.greatest("admit_day", "discharge_day"))
    )
    reached = stays.select("admission_id", "patient_id", "admit_day", reach.alias("reach"))
    if hot_key_rows is None:
        return _episodes_by_patient(reached, gap_days)
    ordinary, hot = split_hot(reached, "patient_id", hot_key_rows, counted=admissions.select("patient_id"))
    if hot is None:
        return _episodes_by_patient(reached, gap_days)
    return _episodes_by_patient(ordinary, gap_days).unionByName(_episodes_in_chunks(hot, gap_days, chunks))


EPISODE_ORDER = ["admit_day", "admission_id"]


def _episode_start(reached_before: Column, gap_days: int) -> Column:
    return reached_before.isNull() | (F.col("admit_day") > F.date_add(reached_before, gap_days))


def _episodes_by_patient(reached: DataFrame, gap_days: int) -> DataFrame:
    order = Window.partitionBy("patient_id").orderBy(*EPISODE_ORDER)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    marked = reached.withColumn("reached_before", F.max("reach").over(before))
    starts = _episode_start(F.col("reached_before"), gap_days)
    with_episode = marked.withColumn(
        "episode_id",
        F.last(F.when(starts, F.col("admission_id")), ignorenulls=True).over(
            order.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    episode = Window.partitionBy("patient_id", "episode_id")
    return with_episode.select(
        "admission_id",
        "patient_id",
        "episode_id",
        F.row_number().over(episode.orderBy(*EPISODE_ORDER)).cast("int").alias("episode_seq"),
        F.count(F.lit(1)).over(episode).cast("int").alias("episode_size"),
    )


def _episodes_in_chunks(reached: DataFrame, gap_days: int, chunks: int | None) -> DataFrame:
    """Episodes of very large patients from ordered chunks.

    Pass one gives every admission its place in the patient's order and the
    furthest day reached before it (within its chunk, then from earlier
    chunks); pass two finds, for every admission, the latest episode start at
    or before it and the first start after it. Sequence and size follow from
    those places, so no window ever spans a whole patient or episode.
    """
    key = "patient_id"
    ranged = range_chunks(reached, key, EPISODE_ORDER, chunks)
    w = chunk_window(key, EPISODE_ORDER)
    earlier = carry_across_chunks(
        ranged,
        key,
        [
            Carry("_prev_reach", "max", F.col("reach"), "before"),
            Carry("_prev_rows", "sum", F.lit(1), "before"),
            Carry("_rows", "sum", F.lit(1), "all"),
        ],
    )
    placed = (
        ranged.select(
            "*",
            F.max("reach").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_in_reach"),
            F.row_number().over(w).alias("_in_pos"),
        )
        .join(earlier, [key, CHUNK], "left")
        .withColumn("_pos", F.col("_in_pos") + F.coalesce("_prev_rows", F.lit(0)))
    )
    starts = _episode_start(F.greatest("_in_reach", "_prev_reach"), gap_days)
    marked = placed.withColumn(
        "_start", F.when(starts, F.struct(F.col("_pos").alias("pos"), F.col("admission_id").alias("id")))
    ).withColumn("_start_pos", F.when(starts, F.col("_pos")))
    around = carry_across_chunks(
        marked,
        key,
        [Carry("_prev_start", "max", F.col("_start"), "before"), Carry("_later_start", "min", F.col("_start_pos"), "after")],
    )
    located = marked.select(
        "*",
        F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_in_start"),
        F.min("_start_pos").over(w.rowsBetween(1, Window.unboundedFollowing)).alias("_in_next"),
    ).join(around, [key, CHUNK], "left")
    start = F.coalesce("_in_start", "_prev_start")
    following = F.coalesce("_in_next", "_later_start", F.col("_rows") + 1)
    return located.select(
        "admission_id",
        "patient_id",
        start["id"].alias("episode_id"),
        (F.col("_pos") - start["pos"] + 1).cast("int").alias("episode_seq"),
        (following - start["pos"]).cast("int").alias("episode_size"),
    )


def approx_distinct_patients_by_unit_month(spark: SparkSession, source: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients admitted per unit (of the admission room) and month.

    HyperLogLog++ sketches (``approx_count_distinct``) are merged across tasks,
    so memory per group is fixed whatever the number of patients.
    """
    t = HospitalTables(spark, source)
    rooms = t.rooms.select(F.col("room_id").alias("admission_room_id"), "unit_id")
    rows = t.admissions.select(
        "patient_id", "admission_room_id", F.trunc(F.to_date("admit_date"), "month").alias("month")
    ).join(rooms, "admission_room_id", "left")
    return rows.groupBy("month", "unit_id").agg(
        F.approx_count_distinct("patient_id", rsd).cast("double").alias("patients")
    )
