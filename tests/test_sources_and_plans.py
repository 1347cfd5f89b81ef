"""Reading with declared schemas, writing reports and quarantined rows, and plan shape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import multiset_diff, spark_rows
from ward_analytics.plans import reports, stays
from ward_analytics.schema import SCHEMAS
from ward_analytics.sources import export_report, load_table, store_extract
from ward_analytics.sources.source_system import SOURCE_TABLES, load_source_database


def test_missing_column_is_an_error(spark, scratch):
    df = spark.createDataFrame([(1, None)], "admission_id long, transfer_date timestamp_ntz")
    df.write.parquet(f"{scratch}/transfers.parquet")
    with pytest.raises(ValueError, match="lacks column"):
        load_table(spark, scratch, "transfers")


def test_column_missing_from_one_file_is_an_error(spark, data_dir, scratch):
    log = load_table(spark, f"{data_dir}/sf0.001", "transfers")
    path = f"{scratch}/transfers.parquet"
    log.coalesce(1).write.parquet(path)
    log.coalesce(1).write.mode("append").parquet(path)
    assert stays.load_transfers(spark, scratch).count() == 2 * log.count()
    log.drop("bed").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(ValueError, match="bed"):
        stays.load_transfers(spark, scratch).count()


def test_source_system_tables_load_as_ours(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    for name, (table, columns) in SOURCE_TABLES.items():
        stored = load_table(spark, folder, name).toDF(*[c.upper() for c in columns])
        # Order and further columns don't matter.
        stored.select(F.lit(1).alias("extra"), *reversed(stored.columns)).write.parquet(f"{scratch}/in/{table}.parquet")
    found = load_source_database(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert len(found) == sum(len(columns) for _, columns in SOURCE_TABLES.values())
    for name in SOURCE_TABLES:
        original = load_table(spark, folder, name)
        a, b = multiset_diff(spark_rows(load_table(spark, f"{scratch}/out", name))[1], spark_rows(original)[1])
        assert not a and not b
        rows = original.toArrow()
        for r in found:
            if r.table_name == name:
                column = rows[r.column_name]
                assert (r.rows, r.nulls, r.distinct_values) == (len(column), column.null_count, len(column.drop_null().unique()))


def test_tables_load_with_declared_schema(spark, data_dir):
    for name, schema in SCHEMAS.items():
        df = load_table(spark, f"{data_dir}/sf0.001", name)
        assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]


def test_export_report_round_trip(spark, data_dir, scratch):
    report = reports.admissions_by_insurer(spark, f"{data_dir}/sf0.001")
    export_report(report, f"{scratch}/insurers_csv", "csv", headers="admissions_by_insurer")
    back = spark.read.option("header", "true").csv(f"{scratch}/insurers_csv")
    assert back.columns == ["Obra Social", "Internaciones"]
    assert back.count() == report.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_discharge_filter_reaches_the_scan(spark, data_dir):
    text = _plan(reports.discharge_count(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(discharge_date), EqualTo(discharge_date" in text
    assert "ReadSchema: struct<admission_id:bigint,discharge_date:timestamp_ntz>" in text


def test_occupancy_report_plan_has_no_python_and_no_global_window(spark, data_dir):
    df = reports.occupancy_report_all_units(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text
    # The only window is the per-admission lead; no window without partition keys.
    assert "windowspecdefinition(admission_id" in text
    assert "windowspecdefinition(specifiedwindowframe" not in text


def test_bucketed_extract_gives_the_same_answers_without_shuffling_the_bed_log(spark, data_dir, scratch):
    import os

    folder = f"{data_dir}/sf0.001"
    name = f"ward_bucketed_{os.path.basename(scratch).replace('-', '_')}"
    db = store_extract(spark, folder, name, buckets=4, location=f"{scratch}/{name}")
    for query in (stays.bed_segments, reports.occupancy_report, reports.admissions_by_insurer):
        a, b = multiset_diff(spark_rows(query(spark, db))[1], spark_rows(query(spark, folder))[1])
        assert not a and not b
    segments = stays.bed_segments(spark, db)
    segments.collect()
    final = _plan(segments).split("Initial Plan")[0]
    assert "Bucketed: true" in final
    assert "hashpartitioning(admission_id" not in final
