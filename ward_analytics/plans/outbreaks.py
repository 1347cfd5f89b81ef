"""Chains of infection: who could have infected whom over several steps, through shared rooms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ward_analytics.functions.text import clean_code
from ward_analytics.functions.timeofday import date_literal, ntz_literal
from ward_analytics.operators.coverage import covered_stays, presence, stretches
from ward_analytics.sources.storage import job_dir
from ward_analytics.sources.tables import HospitalTables

ALWAYS = dt.date(1000, 1, 1)


def _kept(df: DataFrame) -> DataFrame:
    """``df`` written and read back: its size is then known, so that small tables are sent to the large ones."""
    folder = job_dir(df.sparkSession, "transmission")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def time_at_risk(stays: DataFrame) -> DataFrame:
    """The unbroken stretches ``from_ts`` to ``to_ts`` that ``stays`` cover in each room, and when the one ``before`` ended."""
    turns = presence(stays, ["room_id"]).filter((F.col("present") == 0) != (F.col("before") == 0))
    in_order = Window.partitionBy("room_id").orderBy("from_ts")
    begins = F.col("present") > 0
    found = turns.select("room_id", "from_ts", F.lead("from_ts").over(in_order).alias("to_ts"), F.lag("from_ts").over(in_order).alias("before"), begins.alias("begins"))
    return found.filter("begins").drop("begins")


def next_risks(at_risk: DataFrame, first_day: dt.date) -> DataFrame:
    """For each room and day, the stretches that can be the next for somebody who arrives on that day.

    Each arrival has one at most: the first that isn't over. So a stay is looked up once, however long it is.
    """
    from_day = F.greatest(F.coalesce(F.to_date("before"), date_literal(first_day)), date_literal(first_day))
    days = F.explode(F.sequence(from_day, F.to_date("to_ts"))).alias("day")
    return at_risk.select("room_id", F.col("before").alias("safe_from"), F.col("from_ts").alias("risk_from"), F.col("to_ts").alias("risk_to"), days)


def earliest_infections(stays: DataFrame, sources: DataFrame, delay: Column) -> DataFrame:
    """admission_id and infected_at of every admission that the infection reaches.

    Each round adds the time of those infected in the round before to the time
    at which rooms are a risk, and looks up who meets what is new. Patients are never
    paired. Rounds end when nobody meets a new risk.
    """
    first_day = stays.agg(F.min(F.to_date("from_ts"))).first()[0]
    others = stays.join(sources, "admission_id", "left_anti").withColumn("day", F.to_date("from_ts"))
    carriers = sources.select("admission_id", ntz_literal(ALWAYS).alias("since"))
    at_risk, known, infected = None, None, None
    while True:
        risk = stays.join(carriers, "admission_id").select("room_id", F.greatest("from_ts", "since").alias("from_ts"), "to_ts").filter("from_ts < to_ts")
        at_risk = _kept(time_at_risk(risk if at_risk is None else risk.unionByName(at_risk.drop("before"))))
        risks = _kept(next_risks(at_risk, first_day))
        new = risks if known is None else _kept(risks.subtract(known))
        known = risks
        met = others.join(new, ["room_id", "day"]).filter(
            F.coalesce(F.col("safe_from") <= F.col("from_ts"), F.lit(True)) & (F.col("from_ts") < F.col("risk_to")) & (F.col("risk_from") < F.col("to_ts"))
        )
        reached = _kept(met.groupBy("admission_id").agg(F.min(F.greatest("from_ts", "risk_from")).alias("infected_at")))
        infected = reached if infected is None else infected.unionByName(reached)
        if reached.isEmpty():
            return _kept(infected.groupBy("admission_id").agg(F.min("infected_at").alias("infected_at")))
        carriers = reached.select("admission_id", (F.col("infected_at") + delay).alias("since"))


def nearest_carriers(stays: DataFrame, sources: DataFrame, infected: DataFrame, delay: Column) -> DataFrame:
    """infected_by and steps of every infected admission: the shortest chain, then the smallest number.

    Round n looks for carriers at n - 1 steps in the rooms where those without one were at the instant of infection.
    """
    places = stays.join(infected, "admission_id").filter((F.col("from_ts") <= F.col("infected_at")) & (F.col("infected_at") < F.col("to_ts")))
    places = _kept(places.select("admission_id", "infected_at", "room_id", F.to_date("infected_at").alias("day")))
    carriers, steps, found = sources.select("admission_id", ntz_literal(ALWAYS).alias("since")), 0, None
    while found is None or not (carriers.isEmpty() or places.isEmpty()):
        steps += 1
        present = stays.join(carriers, "admission_id").select(F.col("admission_id").alias("carrier"), "room_id", F.greatest("from_ts", "since").alias("from_ts"), "to_ts")
        present = present.filter("from_ts < to_ts").withColumn("day", F.explode(F.sequence(F.to_date("from_ts"), F.to_date("to_ts"))))
        new = _kept(
            places.join(present, ["room_id", "day"])
            .filter((F.col("from_ts") <= F.col("infected_at")) & (F.col("infected_at") < F.col("to_ts")))
            .groupBy("admission_id", "infected_at")
            .agg(F.min("carrier").alias("infected_by"))
            .withColumn("steps", F.lit(steps))
        )
        places = _kept(places.join(new, "admission_id", "left_anti"))
        found = new if found is None else found.unionByName(new)
        carriers = new.select("admission_id", (F.col("infected_at") + delay).alias("since"))
    return found


def transmission_chains(spark: SparkSession, source: str, diagnosis: str = "A09", delay_hours: int = 24) -> DataFrame:
    """Everybody whom patients with ``diagnosis`` could have infected, directly or through others.

    Patients with the diagnosis are infectious all the time, others ``delay_hours``
    after they first shared a room with somebody infectious.
    """
    t = HospitalTables(spark, source)
    stays = _kept(stretches(covered_stays(t.transfers, t.admissions), ["admission_id", "room_id"]))
    ill = t.admissions.filter(clean_code("current_icd10") == diagnosis.strip().upper()).select("admission_id").distinct()
    first = stays.join(ill, "admission_id", "left_semi").groupBy("admission_id").agg(F.min("from_ts").alias("infected_at"))
    first = _kept(first)
    delay = F.expr(f"INTERVAL '{int(delay_hours)}' HOUR")
    sources = first.select("admission_id")
    columns = ["admission_id", "infected_at", "infected_by", "steps"]
    starts = first.select("admission_id", "infected_at", F.lit(None).cast("long").alias("infected_by"), F.lit(0).alias("steps"))
    if first.isEmpty():
        return starts
    infected = earliest_infections(stays, sources, delay)
    return starts.unionByName(nearest_carriers(stays, sources, infected, delay).select(columns))
