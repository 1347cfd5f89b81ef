"""Figures for pivot tables and curves: bed hours with all subtotals, and how long stays last."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ward_analytics.functions.text import clean_code
from ward_analytics.functions.timeofday import date_literal
from ward_analytics.operators.coverage import covered_stays
from ward_analytics.operators.segments import open_date
from ward_analytics.plans.admissions import distinct_admissions, stay_days
from ward_analytics.schema import EXTRACT_DAY
from ward_analytics.sources.tables import HospitalTables

DIMENSIONS = ["unit_id", "service_id", "insurer_id", "month"]


def hours_by_month(stays: DataFrame) -> DataFrame:
    """Clock hours that begin in each stay, by admission and month; an hour that ends a month belongs to it."""
    first, last = F.trunc(F.to_date("from_ts"), "month"), F.trunc(F.to_date("to_ts"), "month")
    by_month = stays.select("admission_id", "from_ts", "to_ts", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))

    def clock_hours(instant: Column) -> Column:
        return F.datediff(instant, F.lit("1970-01-01")) * 24 + F.hour(instant)

    start = F.greatest("from_ts", F.col("month").cast("timestamp_ntz"))
    end = F.least("to_ts", F.add_months("month", 1).cast("timestamp_ntz"))
    return (
        by_month.select("admission_id", "month", (clock_hours(end) - clock_hours(start)).cast("long").alias("hours"))
        .groupBy("admission_id", "month")
        .agg(F.sum("hours").alias("hours"))
        .filter("hours > 0")
    )


def occupancy_cube(spark: SparkSession, source: str) -> DataFrame:
    """Bed hours and admissions by unit, service, insurer and month, with every subtotal.

    Hours are added up per combination first; subtotals come from those sums. An
    admission has one unit, service and insurer, so where months are summed over it
    is counted in its first month alone.
    """
    t = HospitalTables(spark, source)
    admissions = distinct_admissions(t.admissions)
    own = admissions.join(t.rooms.select(F.col("room_id").alias("admission_room_id"), "unit_id"), "admission_room_id", "left")
    hours = hours_by_month(covered_stays(t.transfers, admissions)).join(own.select("admission_id", *DIMENSIONS[:3]), "admission_id")
    is_first = F.col("month") == F.min("month").over(Window.partitionBy("admission_id"))
    sums = hours.withColumn("first", is_first.cast("long")).groupBy(*DIMENSIONS).agg(
        F.sum("hours").alias("hours"), F.count(F.lit(1)).alias("present"), F.sum("first").alias("first")
    )
    summed_over = F.concat_ws(",", *[F.when(F.grouping(c) == 1, c) for c in DIMENSIONS])
    admitted = F.when(F.grouping("month") == 1, F.sum("first")).otherwise(F.sum("present"))
    cube = sums.cube(*DIMENSIONS).agg(summed_over.alias("totals"), F.sum("hours").alias("sum_hours"), admitted.alias("admissions"))
    # The grand total of no rows is a row without hours.
    return cube.filter("sum_hours > 0").select("totals", *DIMENSIONS, F.col("sum_hours").alias("hours"), "admissions")


def stay_survival_curves(spark: SparkSession, source: str) -> DataFrame:
    """Chance of still being in hospital after so many days, per diagnosis (Kaplan-Meier estimate).

    Open stays count among those at risk for as long as they have lasted.
    """
    is_open = F.col("discharge_date") == open_date()
    lasted = F.when(is_open, F.datediff(date_literal(EXTRACT_DAY), "admit_day")).otherwise(F.col("los_days"))
    stays = stay_days(distinct_admissions(HospitalTables(spark, source).admissions)).select(
        clean_code("current_icd10").alias("diagnosis"), lasted.alias("day"), is_open.alias("is_open")
    )
    by_day = stays.filter("day >= 0").groupBy("diagnosis", "day").agg(F.count(F.lit(1)).alias("stays"), F.count_if(~F.col("is_open")).alias("discharges"))
    diagnosis = Window.partitionBy("diagnosis")
    at_risk = F.sum("stays").over(diagnosis.orderBy(F.desc("day")))
    stays_on = F.product(1 - F.col("discharges") / F.col("at_risk")).over(diagnosis.orderBy("day"))
    return by_day.withColumn("at_risk", at_risk).filter("discharges > 0").select("diagnosis", "day", "at_risk", "discharges", stays_on.alias("survival"))
