"""Time that stays cover: unbroken stretches, and how many admissions are present at once.

A stay covers the instants from its start up to, not including, its end. Rows
are first reduced to one per start (:func:`stretches`) or per instant at which
the number present changes (:func:`presence`), in every task before the
shuffle. An ordered window then sees at most one row per distinct instant of
its key, however many stays a busy bed or unit has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ward_analytics.functions.timeofday import elapsed_seconds, ntz_literal
from ward_analytics.operators.segments import bed_segments, segment_instants
from ward_analytics.schema import EXTRACT_DAY


def covered_stays(transfers: DataFrame, admissions: DataFrame, until: dt.date = EXTRACT_DAY) -> DataFrame:
    """Bed stays that cover some time: ``from_ts`` to ``to_ts``, open ones up to ``until``.

    Stays without a start or an end, or that end before they begin, cover nothing.
    """
    stays = segment_instants(bed_segments(transfers, admissions, counted=transfers))
    end = F.when(F.col("is_open"), ntz_literal(until)).otherwise(F.col("end_ts"))
    return stays.select(
        "admission_id", "room_id", "bed", F.col("start_ts").alias("from_ts"), end.alias("to_ts")
    ).filter(F.col("from_ts") < F.col("to_ts"))


def stretches(stays: DataFrame, keys: list[str]) -> DataFrame:
    """The unbroken stretches that the stays of each key cover together; touching stays are one."""
    starts = stays.groupBy(*keys, "from_ts").agg(F.max("to_ts").alias("to_ts"))
    in_order = Window.partitionBy(*keys).orderBy("from_ts")
    covered_to = F.max("to_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.coalesce(F.col("from_ts") > covered_to, F.lit(True)), F.col("from_ts"))
    return (
        starts.withColumn("_begins", begins)
        .withColumn("_stretch", F.max("_begins").over(in_order))
        .groupBy(*keys, "_stretch")
        .agg(F.max("to_ts").alias("to_ts"))
        .select(*keys, F.col("_stretch").alias("from_ts"), "to_ts")
    )


def presence(stays: DataFrame, keys: list[str]) -> DataFrame:
    """How many ``stays`` of each key are present: one row per span ``from_ts`` to ``to_ts``
    between two changes, and how many were ``before`` it. Give one row per admission and stretch to
    count admissions.

    A key's history is summed day by day, so a busy unit is spread over many tasks.
    """
    changes = stays.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.col("from_ts").alias("at"), F.lit(1).alias("change")),
                F.struct(F.col("to_ts").alias("at"), F.lit(-1).alias("change")),
            )
        ).alias("e"),
    )
    instants = changes.groupBy(*keys, F.to_date("e.at").alias("_day"), F.col("e.at").alias("from_ts")).agg(F.sum("e.change").alias("change"))
    by_day = Window.partitionBy(*keys).orderBy("_day")
    # What a day starts with stands before its first instant.
    starts = instants.groupBy(*keys, "_day").agg(F.sum("change").alias("change"), F.min("from_ts").alias("first")).select(
        *keys,
        "_day",
        F.lit(None).cast("timestamp_ntz").alias("from_ts"),
        F.coalesce(F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("change"),
        F.lead("first").over(by_day).alias("next_day"),
    )
    in_day = Window.partitionBy(*keys, "_day").orderBy(F.col("from_ts").asc_nulls_first())
    present = F.sum("change").over(in_day)
    return (
        instants.unionByName(starts, allowMissingColumns=True)
        .select(
            *keys,
            "from_ts",
            F.coalesce(F.lead("from_ts").over(in_day), F.first("next_day").over(in_day)).alias("to_ts"),
            present.alias("present"),
            (present - F.col("change")).alias("before"),
        )
        .filter(F.col("from_ts").isNotNull())
    )


def latest_so_far(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Adds ``name``: the latest ``value`` of the key's rows up to this one by ``from_ts``, found day by day."""
    dated = rows.withColumn("_day", F.to_date("from_ts"))
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy(*keys, "_day").agg(F.max(value).alias(value))
    starts = days.select(*keys, "_day", F.max(value).over(earlier).alias(value))
    in_day = Window.partitionBy(*keys, "_day").orderBy(F.col("from_ts").asc_nulls_first())
    found = dated.unionByName(starts, allowMissingColumns=True).withColumn(name, F.max(value).over(in_day))
    return found.filter(F.col("from_ts").isNotNull()).select(*rows.columns, name)


def covered_seconds(stays: DataFrame, key: str) -> DataFrame:
    """Adds ``seconds``: the time each row covers beyond the rows of its key that start earlier,
    so that their sum counts no instant twice."""
    in_order = Window.partitionBy(key).orderBy("from_ts", "to_ts")
    covered_to = F.max("to_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    fresh_from = F.greatest(F.col("from_ts"), covered_to)
    return stays.withColumn("_fresh", fresh_from).select(
        *stays.columns,
        F.when(F.col("_fresh") < F.col("to_ts"), elapsed_seconds("_fresh", "to_ts"))
        .otherwise(F.lit(0).cast("decimal(20,6)"))
        .alias("seconds"),
    )
