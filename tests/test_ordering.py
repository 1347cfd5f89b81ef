"""Row order of the reports that promise one."""

from __future__ import annotations

from ward_analytics.plans import reports


def test_insurer_report_is_in_name_order_with_null_first(spark, data_dir):
    rows = reports.admissions_by_insurer(spark, f"{data_dir}/odd").collect()
    names = [r.insurer_name for r in rows]
    assert names[0] is None
    rest = names[1:]
    assert rest == sorted(rest, key=lambda s: s.encode("utf-8"))


def test_occupancy_report_sorted_by_unit_then_hours_desc(spark, data_dir):
    rows = reports.occupancy_report_all_units(spark, f"{data_dir}/sf0.001").collect()
    assert rows
    keys = [(r.unit_id, None if r.hours_label is None else int(r.hours_label)) for r in rows]
    for (u1, h1), (u2, h2) in zip(keys, keys[1:]):
        assert u1 <= u2
        if u1 == u2:
            assert h2 is None or (h1 is not None and h1 >= h2)
