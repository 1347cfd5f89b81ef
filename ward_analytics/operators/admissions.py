"""Filters and counts over admissions: discharges on a day, admissions begun in a period.

Bounds are midnight instants compared with the stored ``timestamp_ntz`` values
as they are, so Spark pushes them into the Parquet scan (``PushedFilters``) and
a stored date carrying a time of day is never silently truncated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ward_analytics.functions.text import rtrim_spaces
from ward_analytics.functions.timeofday import ntz_literal
from ward_analytics.schema import Period


def discharged_on(admissions: DataFrame, day: dt.date) -> DataFrame:
    """Rows whose discharge date is exactly ``day`` at midnight; NULL never matches."""
    return admissions.filter(F.col("discharge_date") == ntz_literal(day))


def admitted_between(admissions: DataFrame, period: Period) -> DataFrame:
    """Rows with period start ≤ admit_date ≤ period end, both as midnight instants."""
    return admissions.filter(
        (F.col("admit_date") >= ntz_literal(period.start)) & (F.col("admit_date") <= ntz_literal(period.end))
    )


def count_admissions(df: DataFrame, alias: str = "discharges") -> DataFrame:
    """One row: the number of non-NULL admission ids (repeats counted); 0 on empty input."""
    return df.agg(F.count("admission_id").alias(alias))


def with_insurer(admissions: DataFrame, insurers: DataFrame) -> DataFrame:
    """Inner join on the insurer code; NULL and unknown codes drop."""
    return admissions.join(insurers.select("insurer_id", "insurer_name"), "insurer_id")


def count_by_insurer_name(df: DataFrame, fold_case: bool = False, keys: tuple[str, ...] = ()) -> DataFrame:
    """Admissions per insurer name with trailing spaces removed (and lower-cased if asked).

    Grouping is a partial-then-final hash aggregate, so the hot insurer is
    pre-aggregated in every task before the shuffle.
    """
    name = rtrim_spaces("insurer_name")
    if fold_case:
        name = F.lower(name)
    return df.groupBy(*keys, name.alias("insurer_name")).agg(F.count("admission_id").alias("admissions"))


def count_by_collated_name(df: DataFrame, collation: str) -> DataFrame:
    """Admissions per insurer name, names that ``collation`` holds equal made one, in its order.

    The smallest spelling stands for all. Accepts Spark's collation names, such as ``es_CI_AI``.
    """
    name = rtrim_spaces("insurer_name")
    same = df.groupBy(F.collate(name, collation).alias("_same")).agg(F.min(name).alias("insurer_name"), F.count("admission_id").alias("admissions"))
    return same.orderBy(F.col("_same").asc_nulls_first()).drop("_same")
