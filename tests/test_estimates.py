"""Approximate, learned and chained queries checked against brute force or held-out data."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ward_analytics.plans import admissions, models, stays
from ward_analytics.schema import SCHEMAS
from ward_analytics.sources.tables import load_table


def test_approx_distinct_patients_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    approx = {(r.month, r.unit_id): r.patients for r in admissions.approx_distinct_patients_by_unit_month(spark, folder).collect()}
    rooms = load_table(spark, folder, "rooms").select(F.col("room_id").alias("admission_room_id"), "unit_id")
    exact_df = (
        load_table(spark, folder, "admissions")
        .join(rooms, "admission_room_id", "left")
        .groupBy(F.trunc(F.to_date("admit_date"), "month").alias("month"), "unit_id")
        .agg(F.countDistinct("patient_id").alias("n"))
    )
    exact = {(r.month, r.unit_id): r.n for r in exact_df.collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, key


def test_segment_hour_quantiles_within_rank_tolerance(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.unit_id: r for r in stays.approx_segment_hours_quantiles(spark, folder).collect()}
    rooms = load_table(spark, folder, "rooms").select("room_id", "unit_id")
    rows = (
        stays.segment_hours(spark, folder)
        .filter(F.col("hours").isNotNull())
        .join(rooms, "room_id", "left")
        .select("unit_id", "hours")
        .collect()
    )
    by_unit = defaultdict(list)
    for r in rows:
        by_unit[r.unit_id].append(r.hours)
    assert set(got) == set(by_unit)
    for unit, values in by_unit.items():
        values.sort()
        n = len(values)
        assert got[unit].segments == n
        for q, value in ((0.5, got[unit].p50_hours), (0.9, got[unit].p90_hours)):
            rank = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            lo = values[max(rank - slack, 1) - 1]
            hi = values[min(rank + slack, n) - 1]
            assert lo <= value <= hi, (unit, q)


def _episodes_by_hand(rows):
    by_patient = defaultdict(list)
    for r in rows:
        by_patient[r["patient_id"]].append(r)
    out = {}
    for items in by_patient.values():
        items.sort(key=lambda r: (r["admit_day"], r["admission_id"]))
        episode, reach, members = None, None, []
        for r in items:
            if episode is None or r["admit_day"] > reach + dt.timedelta(days=1):
                for i, m in enumerate(members):
                    out[m] = (episode, i + 1, len(members))
                episode, reach, members = r["admission_id"], r["reach"], []
            reach = max(reach, r["reach"])
            members.append(r["admission_id"])
        for i, m in enumerate(members):
            out[m] = (episode, i + 1, len(members))
    return out


def test_stay_episodes_match_a_sequential_walk(spark, data_dir):
    folder = f"{data_dir}/odd"
    raw = load_table(spark, folder, "admissions").dropDuplicates(["admission_id"]).collect()
    rows = []
    for a in raw:
        admit = a.admit_date.date()
        if a.discharge_date is None:
            reach = admit
        elif a.discharge_date == dt.datetime(1753, 1, 1):
            reach = dt.date(2025, 1, 1)
        else:
            reach = max(admit, a.discharge_date.date())
        rows.append({"admission_id": a.admission_id, "patient_id": a.patient_id, "admit_day": admit, "reach": reach})
    expected = _episodes_by_hand(rows)
    got = {r.admission_id: (r.episode_id, r.episode_seq, r.episode_size) for r in admissions.stay_episodes(spark, folder).collect()}
    assert got == expected


def test_length_of_stay_model_beats_the_median(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    (q,) = models.length_of_stay_model_quality(spark, folder).collect()
    assert q.ratio <= 0.92
    preds = models.length_of_stay_model(spark, folder)
    assert preds.count() == q.scored == preds.select("admission_id").distinct().count()
    assert preds.filter(F.col("predicted_los_days") < 0).count() == 0


def test_readmission_scores_rank_better_than_chance(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    (q,) = models.readmission_risk_model_quality(spark, folder).collect()
    assert q.auc > 0.55
    scores = models.readmission_risk_model(spark, folder)
    assert scores.filter((F.col("risk_score") < 0) | (F.col("risk_score") > 1)).count() == 0


def test_binned_auc_matches_pair_count(spark):
    data = [(0.1, 0.0), (0.2, 1.0), (0.35, 0.0), (0.4, 1.0), (0.4, 0.0), (0.8, 1.0), (0.9, 1.0), (0.05, 0.0)]
    df = spark.createDataFrame(data, "score double, label double")
    (row,) = models.binned_auc(df, "score", "label").collect()
    pos = [s for s, y in data if y == 1]
    neg = [s for s, y in data if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert row.auc == pytest.approx(wins / (len(pos) * len(neg)))


def test_occupancy_forecast_covers_every_unit_and_day(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    forecast = models.occupancy_forecast(spark, folder, horizon_days=14)
    units = forecast.select("unit_id").distinct().count()
    assert forecast.count() == units * 14
    assert forecast.filter(F.col("forecast_census") < 0).count() == 0


def test_occupancy_forecast_beats_repeating_the_last_day(spark, data_dir):
    row = models.occupancy_forecast_quality(spark, f"{data_dir}/sf0.01").first()
    assert row.points > 0 and row.mae < row.naive_mae


def test_patient_record_linkage_follows_documents(spark, scratch):
    # Invented patients and documents: 1-3 are one person, linked through two documents;
    # 4 is a newborn under the number of 1; 5 and 6 share only a filler; 7 has no document.
    born, later = dt.datetime(1980, 5, 1), dt.datetime(2024, 1, 1)
    documents = [
        (1, "national", "12.345.678", born), (2, "national", " 12345678 ", born), (2, "passport", "QX12", born), (3, "passport", "qx-12", born),
        (4, "national", "12345678", later), (5, "national", "99999999", born), (6, "national", "99999999", born), (6, "national", None, born),
    ]
    spark.createDataFrame([(i, "Paz", "Ana") for i in range(1, 8)], SCHEMAS["patients"]).write.parquet(f"{scratch}/patients.parquet")
    spark.createDataFrame(documents, SCHEMAS["patient_documents"]).write.parquet(f"{scratch}/patient_documents.parquet")
    expected = {1: (1, 3), 2: (1, 3), 3: (1, 3), **{i: (i, 1) for i in (4, 5, 6, 7)}}
    for hot_key_rows in (1000, 1):
        got = models.patient_record_linkage(spark, scratch, hot_key_rows=hot_key_rows).collect()
        assert {r.patient_id: (r.person_id, r.records) for r in got} == expected


def test_record_components_with_crowded_keys_match_plain_rounds(spark):
    # Invented keys: a chain 1-2-...-40 through pair keys, one key shared by
    # records 100-199, and a bridge from that crowd into the chain.
    pairs = [(i, f"p{i}") for i in range(1, 40)] + [(i + 1, f"p{i}") for i in range(1, 40)]
    crowd = [(i, "common") for i in range(100, 200)] + [(150, "bridge"), (40, "bridge"), (300, "alone")]
    keys = spark.createDataFrame(pairs + crowd, "patient_id long, key string")
    plain = {r.patient_id: r.label for r in models.connected_records(keys, hot_key_rows=None).collect()}
    split = {r.patient_id: r.label for r in models.connected_records(keys, hot_key_rows=10).collect()}
    assert split == plain
    assert set(plain.values()) == {1, 300}


def test_a_long_chain_of_records_is_linked_in_few_rounds(spark):
    # Record i shares one key with the record before it and one with the next.
    chain = spark.range(1, 61).select(F.col("id").alias("patient_id"), F.explode(F.array(F.col("id").cast("string"), (F.col("id") + 1).cast("string"))).alias("key"))
    labels = models.connected_records(chain, safety_rounds=12).collect()
    assert {r.patient_id: r.label for r in labels} == dict.fromkeys(range(1, 61), 1)
