"""The bed-entry log as it stood at any time: every delivery publishes a version that stays readable."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ward_analytics.functions.timeofday import ntz_literal
from ward_analytics.schema import TRANSFERS, months_between, parse_month
from ward_analytics.sources.storage import job_dir
from ward_analytics.sources.tables import HospitalTables
from ward_analytics.sources.versions import VersionedTable


def deliver_month(table: VersionedTable, transfers: DataFrame, month: dt.date, first: dt.date, last: dt.date) -> int:
    """Publish a version with the entries of ``month`` added; those before ``first`` come with it, those after ``last`` with that.

    A month whose version is the newest isn't delivered twice.
    """
    rows = transfers
    if month != first:
        rows = rows.filter(F.col("transfer_date") >= ntz_literal(month))
    if month != last:
        rows = rows.filter(F.col("transfer_date") < ntz_literal((month + dt.timedelta(days=32)).replace(day=1)))
    return table.append(rows, step=month.isoformat())


def version_figures(table: VersionedTable, months: list[dt.date]) -> DataFrame:
    """Rows added, rows and different admissions of every version, one for each of ``months``.

    Versions share their rows, so each is read once, with the version that brought it.
    """
    spark, known, parts = table.spark, set(), []
    for version in range(1, len(months) + 1):
        new = [name for name in table.parts(version) if name not in known]
        known.update(new)
        parts.append(table.read(version, new).select("admission_id", F.lit(version).alias("version")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    by_admission = rows.groupBy("admission_id", "version").agg(F.count(F.lit(1)).alias("added"))
    earliest = F.min("version").over(Window.partitionBy("admission_id"))
    added = (
        by_admission.withColumn("_new", (F.col("version") == earliest).cast("long"))
        .groupBy("version")
        .agg(F.sum("added").alias("added"), F.sum("_new").alias("_new"))
    )
    so_far = Window.orderBy("version")
    named = spark.createDataFrame(list(enumerate(months, 1)), "version int, month date").join(added, "version", "left").na.fill(0, ["added", "_new"])
    return named.select("version", "month", "added", F.sum("added").over(so_far).alias("rows"), F.sum("_new").over(so_far).alias("admissions"))


def bed_log_versions(
    spark: SparkSession, source: str, target: str | None = None, first_month: str = "2023-01", last_month: str = "2024-12"
) -> DataFrame:
    """Deliver the bed log month by month to a versioned table, and describe every version from what is stored.

    Called again with the same ``target`` after an interruption, it goes on with the
    month that was not published.
    """
    months = months_between(parse_month(first_month), parse_month(last_month))
    table = VersionedTable(spark, target or job_dir(spark, "bed-log"), TRANSFERS)
    transfers = HospitalTables(spark, source).transfers
    for month in months[table.latest() :]:
        deliver_month(table, transfers, month, months[0], months[-1])
    return version_figures(table, months)
