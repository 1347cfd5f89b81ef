"""Who was where at the same time: double-booked beds, beds needed per unit, exposure to infection.

All three work on the time that bed stays cover (see
:mod:`ward_analytics.operators.coverage`), and their work grows with the
number of stays, not with the number of pairs of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ward_analytics.functions.capacity import beds_column
from ward_analytics.functions.text import clean_code
from ward_analytics.functions.timeofday import date_literal, elapsed_seconds, ntz_literal
from ward_analytics.operators.coverage import covered_seconds, covered_stays, latest_so_far, presence, stretches
from ward_analytics.schema import Period, parse_month
from ward_analytics.sources.tables import HospitalTables

BED = ["room_id", "bed"]


def overbooked_beds(spark: SparkSession, source: str) -> DataFrame:
    """Stretches of time when one bed is recorded for two or more admissions, to be corrected.

    A sweep over the changes of each bed finds the stretches. Their admissions
    are those present at the start plus those that arrive later and weren't
    there before, so stays are never compared with each other.
    """
    t = HospitalTables(spark, source)
    stays = (
        covered_stays(t.transfers, t.admissions)
        .withColumn("bed", clean_code("bed"))
        .filter(F.col("bed").isNotNull())
    )
    by_admission = stretches(stays, [*BED, "admission_id"])
    # The change that ends a stretch stands for its end.
    double = presence(by_admission, BED).filter((F.col("present") >= 2) | (F.col("before") >= 2))
    changes = latest_so_far(double.withColumn("begins", F.when(F.col("before") < 2, F.col("from_ts"))), BED, "begins", "stretch")
    earlier = Window.partitionBy(*BED, "admission_id").orderBy("from_ts")
    arrivals = by_admission.select(*BED, "from_ts", F.lit(True).alias("arrives"), F.lag("to_ts").over(earlier).alias("left_at"))
    was_there = F.coalesce(F.col("left_at") > F.col("stretch"), F.lit(False))
    newcomer = F.col("arrives") & (F.col("present") >= 2) & (F.col("from_ts") > F.col("stretch")) & ~was_there
    return (
        changes.join(arrivals, [*BED, "from_ts"], "left")
        .groupBy(*BED, "stretch")
        .agg(
            F.max("from_ts").alias("to_ts"),
            F.max("present").alias("peak"),
            (F.min_by("present", "from_ts") + F.count_if(newcomer)).alias("admissions"),
        )
        .withColumnRenamed("stretch", "from_ts")
    )


def peak_bed_demand(
    spark: SparkSession,
    source: str,
    first_month: str = "2023-01",
    last_month: str = "2024-12",
    capacities: dict[int, int] | None = None,
) -> DataFrame:
    """Beds that each unit needed per month: the peak, what sufficed 95% of the time, time over capacity."""
    t = HospitalTables(spark, source)
    first, last = parse_month(first_month), parse_month(last_month)
    range_end = Period.month(last.year, last.month).after_end_ts
    stays = covered_stays(t.transfers, t.admissions).join(t.rooms.select("room_id", "unit_id"), "room_id")
    spans = presence(stretches(stays, ["unit_id", "admission_id"]), ["unit_id"]).filter(
        (F.col("present") > 0) & (F.col("to_ts") > ntz_literal(first)) & (F.col("from_ts") < ntz_literal(range_end))
    )
    months = F.sequence(
        F.greatest(F.trunc(F.to_date("from_ts"), "month"), date_literal(first)),
        F.least(F.trunc(F.to_date("to_ts"), "month"), date_literal(last)),
        F.expr("INTERVAL 1 MONTH"),
    )
    month_start = F.col("month").cast("timestamp_ntz")
    month_end = F.add_months("month", 1).cast("timestamp_ntz")
    levels = (
        spans.withColumn("month", F.explode(months))
        .withColumn("from_ts", F.greatest("from_ts", month_start))
        .withColumn("to_ts", F.least("to_ts", month_end))
        .filter(F.col("from_ts") < F.col("to_ts"))
        .groupBy("month", "unit_id", "present")
        .agg(F.sum(elapsed_seconds("from_ts", "to_ts")).alias("seconds"), F.min("from_ts").alias("first_at"))
    )
    fuller = Window.partitionBy("month", "unit_id").orderBy(F.desc("present"))
    above = F.coalesce(F.sum("seconds").over(fuller.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    beds = beds_column("unit_id", capacities)
    # A number of beds suffices when more patients were present for at most a twentieth of the month.
    allowed = elapsed_seconds(month_start, month_end)
    return (
        levels.withColumn("suffices", above * 20 <= allowed)
        .groupBy("month", "unit_id")
        .agg(
            F.max("present").alias("peak"),
            F.max_by("first_at", "present").alias("peak_at"),
            F.min(F.when(F.col("suffices"), F.col("present"))).alias("enough"),
            F.sum("seconds").alias("occupied"),
            F.sum(F.when(F.col("present") > beds, F.col("seconds")).otherwise(0)).alias("over"),
        )
        .select(
            "month",
            "unit_id",
            "peak",
            "peak_at",
            F.when(F.col("occupied") * 20 <= allowed, F.lit(0).cast("long")).otherwise(F.col("enough")).alias("beds_95"),
            beds.alias("beds"),
            (F.col("over").cast("double") / 3600).alias("over_hours"),
        )
    )


def infection_exposure_tracing(spark: SparkSession, source: str, diagnosis: str = "A09") -> DataFrame:
    """Admissions that shared a room with a patient of the given diagnosis: since when, how long, in how many rooms.

    The infectious time of a room is merged into stretches first. Stays meet
    them on (room, month), so one long stay doesn't meet the room's whole history.
    """
    t = HospitalTables(spark, source)
    infectious = t.admissions.filter(clean_code("current_icd10") == diagnosis.strip().upper()).select("admission_id").distinct()
    stays = covered_stays(t.transfers, t.admissions)
    months = F.explode(
        F.sequence(F.trunc(F.to_date("from_ts"), "month"), F.trunc(F.to_date("to_ts"), "month"), F.expr("INTERVAL 1 MONTH"))
    ).alias("month")
    risky = stretches(stays.join(infectious, "admission_id", "left_semi"), ["room_id"]).select(
        "room_id", F.col("from_ts").alias("risk_from"), F.col("to_ts").alias("risk_to"), months
    )
    others = stays.join(infectious, "admission_id", "left_anti").select("admission_id", "room_id", "from_ts", "to_ts", months)
    shared = (
        others.join(risky, ["room_id", "month"])
        .filter((F.col("from_ts") < F.col("risk_to")) & (F.col("risk_from") < F.col("to_ts")))
        .select(
            "admission_id",
            "room_id",
            F.greatest("from_ts", "risk_from").alias("from_ts"),
            F.least("to_ts", "risk_to").alias("to_ts"),
        )
    )
    return (
        covered_seconds(shared, "admission_id")
        .groupBy("admission_id")
        .agg(
            F.min("from_ts").alias("first_exposed_at"),
            (F.sum("seconds").cast("double") / 3600).alias("exposed_hours"),
            F.count_distinct("room_id").alias("rooms"),
        )
    )
