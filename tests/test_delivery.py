"""The delivered reports hold what their queries return, under the display headers."""

from __future__ import annotations

from compare import spark_rows
from ward_analytics.plans import delivery, reports
from ward_analytics.schema import Period
from ward_analytics.sources.storage import REPORT_HEADERS


def test_monthly_reports_are_delivered_whole(spark, data_dir, scratch):
    folder, april = f"{data_dir}/sf0.001", Period.month(2024, 4)
    manifest = delivery.monthly_report_pack(spark, folder, "2024-04-09", f"{scratch}/pack").collect()
    units = {r.unit_id: r for r in manifest if r.report == "occupancy_report"}
    assert len(manifest) == 2 + spark.read.parquet(f"{folder}/units.parquet").count() == 2 + len(units)
    for unit in (60, next(u for u, r in units.items() if r.rows == 0)):
        delivered = spark.read.parquet(f"{scratch}/pack/occupancy_report/unit={unit}")
        assert delivered.columns == units[unit].headers == list(REPORT_HEADERS["occupancy_report"].values())
        rows = spark_rows(reports.occupancy_report(spark, folder, april, unit=unit))[1]
        # Stays of equal length may change places.
        found = spark_rows(delivered)[1]
        assert sorted(found, key=str) == sorted(rows, key=str)
        assert [r[16] for r in found] == [r[16] for r in rows]
        assert units[unit].rows == len(rows)
    insurers = spark.read.parquet(f"{scratch}/pack/admissions_by_insurer")
    assert spark_rows(insurers)[1] == spark_rows(reports.admissions_by_insurer(spark, folder, april))[1]


def test_occupancy_of_all_units_is_computed_once(spark, data_dir, scratch, monkeypatch):
    computed = []
    frames = reports.occupancy_frames
    monkeypatch.setattr(reports, "occupancy_frames", lambda *a, **b: computed.append(a) or frames(*a, **b))
    folder = f"{data_dir}/sf0.001"
    manifest = delivery.monthly_report_pack(spark, folder, "2024-04-09", f"{scratch}/pack-once").filter("report = 'occupancy_report' and rows > 0")
    assert len(computed) == 1
    for r in manifest.collect():
        report = reports.occupancy_report(spark, folder, Period.month(2024, 4), unit=r.unit_id)
        assert [tuple(x) for x in report.select("unit_id", "occupancy_pct").distinct().collect()] == [(r.unit_id, r.occupancy_pct)]
