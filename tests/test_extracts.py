"""Billing names, stored tables and crowding on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from ward_analytics.operators.coverage import covered_seconds, presence, stretches
from ward_analytics.plans import extracts

T = dt.datetime


def test_payers_follow_spanish_dictionary_rules(spark):
    names = [
        (9, "Peña  "), (3, "PEÑA"), (4, "pena"), (5, "Péna"), (6, "a b"), (7, "a  b"),
        (8, None), (1, None), (10, "Güemes"), (11, "guemes "),
    ]
    found = {r.insurer_id: (r.payer_id, r.payer_name) for r in extracts.payers(spark.createDataFrame(names, "insurer_id long, insurer_name string")).collect()}
    assert found[9] == found[3] == (3, "PEÑA")
    assert found[4] == found[5] == (4, "pena")
    assert (found[6][0], found[7][0]) == (6, 7)
    assert found[8] == (8, None) and found[1] == (1, None)
    assert found[10] == found[11] == (10, "Güemes")


def test_touching_stays_are_one_stretch_and_copies_count_once(spark):
    rows = [
        (1, 7, T(2024, 1, 1), T(2024, 1, 2)),
        (1, 7, T(2024, 1, 2), T(2024, 1, 3)),
        (1, 7, T(2024, 1, 1), T(2024, 1, 2)),
        (1, 8, T(2024, 1, 2, 12), T(2024, 1, 5)),
    ]
    stays = spark.createDataFrame(rows, "room long, admission long, from_ts timestamp_ntz, to_ts timestamp_ntz")
    merged = stretches(stays, ["room", "admission"])
    assert sorted(tuple(r) for r in merged.collect()) == [
        (1, 7, T(2024, 1, 1), T(2024, 1, 3)),
        (1, 8, T(2024, 1, 2, 12), T(2024, 1, 5)),
    ]
    assert [r.present for r in presence(merged, ["room"]).orderBy("from_ts").collect()] == [1, 2, 1, 0]
    assert sum(r.seconds for r in covered_seconds(stays, "room").collect()) == 4 * 86400


def test_mart_fails_on_a_key_without_its_dimension_row(spark, data_dir, scratch):
    extracts.admission_mart(spark, f"{data_dir}/sf0.001", f"{scratch}/mart")
    mart = f"{scratch}/bad"
    for table in (*extracts.DIMENSIONS, "admissions"):
        stored = spark.read.parquet(f"{scratch}/mart/{table}")
        (stored.limit(1) if table == "units" else stored).write.parquet(f"{mart}/{table}")
    with pytest.raises(ValueError, match="unit_id"):
        extracts.check_keys(mart, spark)
