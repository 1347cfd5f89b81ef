"""Properties the stays and the occupancy report keep on whole sample tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import multiset_diff, spark_rows
from ward_analytics.functions import hour_boundaries, instant, is_well_formed_time
from ward_analytics.plans import reports, stays
from ward_analytics.schema import OPEN_DATE, SCHEMAS, Period
from ward_analytics.sources import load_table


def test_segment_hours_add_up_to_the_admission(spark, data_dir):
    """Stays chain (each ends where the next begins), and hours are differences of a
    clock-hour count, so an admission's stay hours sum to the hours from its first
    entry to its discharge. Checked on the admissions whose times are all well formed."""
    folder = f"{data_dir}/sf0.01"
    transfers = load_table(spark, folder, "transfers")
    admissions = load_table(spark, folder, "admissions")
    single = admissions.groupBy("admission_id").agg(F.count(F.lit(1)).alias("copies")).filter("copies = 1")
    bad_entry = transfers.filter(~F.coalesce(is_well_formed_time("transfer_time"), F.lit(False))).select("admission_id")
    clean = (
        admissions.join(single, "admission_id", "left_semi")
        .filter(F.coalesce(is_well_formed_time("discharge_time"), F.lit(False)))
        .filter(F.col("discharge_date") != F.lit(OPEN_DATE))
        .join(bad_entry, "admission_id", "left_anti")
        .select("admission_id", instant("discharge_date", "discharge_time").alias("out"))
    )
    summed = (
        stays.segment_hours(spark, folder)
        .join(clean.select("admission_id"), "admission_id", "left_semi")
        .groupBy("admission_id")
        .agg(F.sum("hours").alias("hours"), F.min("start_ts").alias("first"))
    )
    checked = summed.join(clean, "admission_id").select(
        "hours", hour_boundaries(F.col("first"), F.col("out")).alias("whole")
    )
    assert checked.count() > 1000
    assert checked.filter(F.col("hours") != F.col("whole")).count() == 0


@settings(max_examples=4, deadline=None)
@given(st.dates(dt.date(2023, 1, 1), dt.date(2024, 12, 1)), st.integers(0, 40))
def test_clipped_bounds_lie_inside_the_period(spark, data_dir, first, days):
    period = Period(first, first + dt.timedelta(days=days))
    clipped = stays.clipped_segments(spark, f"{data_dir}/sf0.001", period)
    start, end = period.start_ts, period.end_ts
    outside = clipped.filter(
        (F.col("start_date") < F.lit(start)) | (F.col("end_date") > F.lit(end)) | (F.col("start_date") > F.lit(end))
    )
    assert outside.count() == 0


def test_all_units_is_the_union_of_every_unit(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    everyone = reports.occupancy_report(spark, folder, unit=0).drop("occupancy_pct")
    unit_ids = [r.unit_id for r in load_table(spark, folder, "units").select("unit_id").collect()]
    union = None
    for unit in unit_ids:
        part = reports.occupancy_report(spark, folder, unit=unit).drop("occupancy_pct")
        union = part if union is None else union.unionByName(part)
    a, b = multiset_diff(spark_rows(everyone)[1], spark_rows(union)[1])
    assert not a and not b


def test_row_order_and_partitioning_change_nothing(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    for name in SCHEMAS:
        table = load_table(spark, folder, name)
        # The same rows in another order, spread over several files.
        table.orderBy(F.xxhash64(*table.columns)).repartition(5).write.parquet(f"{scratch}/{name}.parquet")
    for query in (reports.occupancy_report_all_units, stays.bed_segments, reports.admissions_by_insurer):
        a, b = multiset_diff(spark_rows(query(spark, scratch))[1], spark_rows(query(spark, folder))[1])
        assert not a and not b
