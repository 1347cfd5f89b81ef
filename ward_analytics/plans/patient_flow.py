"""How patients come, move and go: daily ward ledger, common courses of care, distinct patients of any period."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ward_analytics.functions.timeofday import date_literal
from ward_analytics.operators.coverage import covered_stays, stretches
from ward_analytics.operators.ordering import lead_in_order
from ward_analytics.operators.segments import TRANSFER_ORDER
from ward_analytics.plans.admissions import distinct_admissions
from ward_analytics.plans.capacity_planning import HISTORY
from ward_analytics.schema import Period
from ward_analytics.sources.storage import job_dir
from ward_analytics.sources.tables import HospitalTables

FAR_OFF = dt.date(9999, 1, 1)
#: 2^14 registers: a standard error of 0.8%.
SKETCH_SIZE = 14
MOVEMENTS = ["admitted", "moved_in", "moved_out", "discharged"]


def daily_ward_ledger(spark: SparkSession, source: str, period: Period = HISTORY) -> DataFrame:
    """Per day and unit: patients at the start, admitted, moved in, moved out, discharged and at the end.

    An unbroken stretch in one unit counts once, whatever beds it used, so every day
    balances. Stretches are reduced to daily sums before days without movements are filled in.
    """
    t = HospitalTables(spark, source)
    stays = covered_stays(t.transfers, t.admissions, until=FAR_OFF).join(t.rooms.select("room_id", "unit_id"), "room_id", "left")
    # Stretches of one unit never touch, so one that reaches another's start or end is in a different unit.
    came_from = F.expr(
        "max(to_ts) OVER (PARTITION BY admission_id ORDER BY from_ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)"
    )
    goes_on = F.expr(
        "min(from_ts) OVER (PARTITION BY admission_id ORDER BY to_ts RANGE BETWEEN INTERVAL '0.000001' SECOND FOLLOWING AND UNBOUNDED FOLLOWING)"
    )
    in_unit = stretches(stays, ["admission_id", "unit_id"]).select(
        "unit_id",
        F.struct(F.to_date("from_ts").alias("day"), F.when(came_from >= F.col("from_ts"), "moved_in").otherwise("admitted").alias("what")).alias("begin"),
        F.struct(F.to_date("to_ts").alias("day"), F.when(goes_on <= F.col("to_ts"), "moved_out").otherwise("discharged").alias("what")).alias("end"),
    )
    movements = in_unit.select("unit_id", F.explode(F.array("begin", "end")).alias("m"))
    sums = movements.groupBy("unit_id", F.col("m.day").alias("on")).agg(
        *[F.count_if(F.col("m.what") == what).alias(what) for what in MOVEMENTS]
    )
    by_day = Window.partitionBy("unit_id").orderBy("on")
    change = F.col("admitted") + F.col("moved_in") - F.col("moved_out") - F.col("discharged")
    first, last = date_literal(period.start), date_literal(period.end)
    levels = sums.select(
        "*", change.alias("change"), F.sum(change).over(by_day).alias("closing"), F.greatest("on", first).alias("lo"),
        F.least(F.date_sub(F.lead("on").over(by_day), 1), last).alias("hi"),
    ).filter("lo <= hi")
    daily = levels.withColumn("day", F.explode(F.sequence("lo", "hi")))
    moving = F.col("day") == F.col("on")
    figures = [F.when(moving, F.col(what)).otherwise(0).alias(what) for what in MOVEMENTS]
    opening = F.col("closing") - F.when(moving, F.col("change")).otherwise(0)
    ledger = daily.select("day", "unit_id", opening.alias("opening"), *figures, "closing")
    return ledger.filter(F.greatest("opening", *MOVEMENTS, "closing") > 0)


def care_histories(t: HospitalTables) -> DataFrame:
    """``patient_id`` and ``units``: the units of all the patient's admissions in order, neighbours that are equal made one."""
    order = ["admit_date", "admission_id", *TRANSFER_ORDER]
    units = t.rooms.select("room_id", F.col("unit_id").cast("string").alias("unit"))
    admissions = distinct_admissions(t.admissions).select("admission_id", "patient_id", "admit_date").filter("patient_id is not null")
    entries = t.transfers.join(admissions, "admission_id").join(units, "room_id", "left")
    entries = entries.select("patient_id", *order, F.coalesce("unit", F.lit("?")).alias("unit"))
    moves = lead_in_order(entries, "patient_id", order, ["unit"], ["next_unit"]).filter("next_unit is null or next_unit != unit")
    return moves.groupBy("patient_id").agg(F.sort_array(F.collect_list(F.struct(*order, "unit")))["unit"].alias("units"))


def frequent_care_sequences(spark: SparkSession, source: str, percent: int = 1) -> DataFrame:
    """Sequences of two or more units, with gaps, that at least ``percent`` of all patients go through.

    Sequences grow unit by unit; each step counts on the executors and goes on with the
    frequent ones alone.
    """
    histories = care_histories(HospitalTables(spark, source)).select(F.transform("units", lambda u: F.array(u)).alias("sequence")).checkpoint()
    patients = histories.count()
    needed = max(1, -(-patients * percent // 100))
    # Half a patient less than needed, so that rounding of the share can't exclude a sequence.
    miner = PrefixSpan(minSupport=(needed - 0.5) / max(patients, 1), maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(histories).filter(F.size("sequence") > 1)
    return found.select(
        F.array_join(F.flatten("sequence"), ">").alias("sequence"), F.col("freq").alias("patients"), (F.col("freq") / patients).alias("share")
    )


def store_patient_summaries(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Writes one small summary of its patients per unit and day of admission to ``target``, and reads them back."""
    t = HospitalTables(spark, source)
    units = t.rooms.select(F.col("room_id").alias("admission_room_id"), "unit_id")
    daily = t.admissions.join(units, "admission_room_id", "left").groupBy("unit_id", F.to_date("admit_date").alias("day"))
    daily.agg(F.hll_sketch_agg("patient_id", SKETCH_SIZE).alias("patients")).write.parquet(target)
    return spark.read.parquet(target)


def distinct_patients(summaries: DataFrame, *keys: str) -> DataFrame:
    """Estimated number of different patients in the given summaries, per ``keys``.

    Filter the summaries to any days and units first: patients who come back count once.
    """
    return summaries.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_union_agg("patients")).cast("double").alias("patients"))


def distinct_patients_any_period(spark: SparkSession, source: str, period: Period = HISTORY, target: str | None = None) -> DataFrame:
    """Different patients per unit for every range of months in ``period``, answered from stored daily summaries.

    Days are merged into months before those are dealt to the ranges that hold them, so the
    work after the first step depends on the number of units and months alone.
    """
    stored = store_patient_summaries(spark, source, target or job_dir(spark, "patient-summaries"))
    first, last = date_literal(period.start), date_literal(period.end)
    months = (
        stored.filter(F.col("day").between(first, last))
        .groupBy("unit_id", F.trunc("day", "month").alias("month"))
        .agg(F.hll_union_agg("patients").alias("patients"))
    )
    monthly = F.expr("INTERVAL 1 MONTH")
    ranges = months.withColumn("from_month", F.explode(F.sequence(F.trunc(first, "month"), "month", monthly))).withColumn(
        "to_month", F.explode(F.sequence("month", F.trunc(last, "month"), monthly))
    )
    return distinct_patients(ranges, "unit_id", "from_month", "to_month")
