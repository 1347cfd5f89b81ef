"""The month's standard reports as files, under the headers that their readers know."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ward_analytics.plans import reports
from ward_analytics.schema import Period
from ward_analytics.sources.storage import REPORT_HEADERS, export_report, job_dir
from ward_analytics.sources.tables import HospitalTables


def monthly_report_pack(
    spark: SparkSession, source: str, day: dt.date | str = "2024-04-09", target: str | None = None
) -> DataFrame:
    """Delivers the day's discharge count and, for its month, the insurer report and one
    occupancy report per unit; returns the manifest, one row per delivered report.

    Files lie in ``target`` (default: a new folder in the shared work folder) as
    Parquet, in folders named for the report, for occupancy with one ``unit=<id>``
    folder each. A report of several files continues from one file to the next by
    name. The occupancy of all units is computed once and dealt to their folders.
    """
    day = dt.date.fromisoformat(str(day))
    month = Period.month(day.year, day.month)
    target = target or job_dir(spark, "monthly-reports")
    # The hospital's units are few: one report is due for each.
    units = sorted(r.unit_id for r in HospitalTables(spark, source).units.select("unit_id").distinct().collect())

    def deliver(report: DataFrame, name: str, folder: str) -> None:
        export_report(report, f"{target}/{folder}", headers=name)

    deliver(reports.discharge_count(spark, source, day), "discharge_count", "discharge_count")
    deliver(reports.admissions_by_insurer(spark, source, month), "admissions_by_insurer", "admissions_by_insurer")
    occupancy = reports.occupancy_reports_per_unit(spark, source, month, job_dir(spark, "occupancy-rows"))
    export_report(occupancy, f"{target}/occupancy_report", headers="occupancy_report", partition_by="unit")
    delivered = {r.unit for r in occupancy.select("unit").distinct().collect()}
    nothing = spark.createDataFrame([], occupancy.drop("unit").schema)
    for unit in units:
        if unit not in delivered:
            deliver(nothing, "occupancy_report", f"occupancy_report/unit={unit}")

    def entry(name: str, found: DataFrame) -> DataFrame:
        headers = F.array(*[F.lit(h) for h in REPORT_HEADERS[name].values()])
        return found.select(F.lit(name).alias("report"), "unit_id", "rows", "occupancy_pct", headers.alias("headers"))

    def plain(name: str) -> DataFrame:
        counted = spark.read.parquet(f"{target}/{name}").agg(F.count(F.lit(1)).alias("rows"))
        return entry(name, counted.select(F.lit(None).cast("int").alias("unit_id"), "rows", F.lit(None).cast("decimal(10,2)").alias("occupancy_pct")))

    manifest = plain("discharge_count").union(plain("admissions_by_insurer"))
    if units:
        percentage = REPORT_HEADERS["occupancy_report"]["occupancy_pct"]
        figures = (
            spark.read.parquet(f"{target}/occupancy_report")
            .groupBy(F.col("unit").cast("int").alias("unit_id"))
            .agg(F.count(F.lit(1)).alias("rows"), F.max(f"`{percentage}`").alias("occupancy_pct"))
        )
        due = spark.createDataFrame([(u,) for u in units], "unit_id int").join(figures, "unit_id", "left")
        manifest = manifest.union(entry("occupancy_report", due.withColumn("rows", F.coalesce("rows", F.lit(0).cast("long")))))
    manifest.write.parquet(f"{target}/manifest")
    return spark.read.parquet(f"{target}/manifest")
