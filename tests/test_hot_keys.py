"""The split path for very large groups gives the same rows as the ordinary window."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import multiset_diff, spark_rows
from ward_analytics.operators.ordering import dealt_by_size, hot_keys, lead_in_order
from ward_analytics.operators.segments import bed_segments
from ward_analytics.sources.tables import load_table
from ward_analytics.streaming.common import bucket_of


def test_lead_split_over_chunks_matches_window(spark):
    # Invented rows: key 1 holds most rows, with ties and NULLs in the order columns.
    rows = [(1, i // 3 if i % 7 else None, f"v{i}") for i in range(400)] + [(2, i, f"w{i}") for i in range(5)]
    df = spark.createDataFrame(rows, "k long, o long, v string")
    plain = lead_in_order(df, "k", ["o", "v"], ["v"], ["next_v"], hot_key_rows=None)
    split = lead_in_order(df, "k", ["o", "v"], ["v"], ["next_v"], hot_key_rows=10, chunks=7)
    a, b = multiset_diff(spark_rows(split)[1], spark_rows(plain)[1])
    assert not a and not b


def test_lead_dealt_by_bucket_matches_window_and_needs_no_second_shuffle(spark):
    # Invented rows: key 1 holds most rows; ties, NULLs, a key without a value and copies.
    rows = [(1, i // 3 if i % 7 else None, f"v{i}") for i in range(400)] + [(k, i // 2, "w") for k in (2, 3, None) for i in range(5)]
    df = spark.createDataFrame(rows, "k long, o long, v string").withColumn("bucket", bucket_of("k", 4))
    plain = lead_in_order(df, "k", ["o", "v"], ["v"], ["next_v"], hot_key_rows=None)
    for hot_key_rows in (10, 1000):
        dealt = lead_in_order(df, "k", ["o", "v"], ["v"], ["next_v"], hot_key_rows=hot_key_rows, counted=df, within="bucket")
        a, b = multiset_diff(spark_rows(dealt)[1], spark_rows(plain)[1])
        assert not a and not b
    stored = dealt.withColumn("part", F.col("bucket")).repartition("part")
    assert stored._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_segments_with_a_hot_admission(spark, data_dir):
    folder = f"{data_dir}/odd"
    transfers = load_table(spark, folder, "transfers")
    admissions = load_table(spark, folder, "admissions")
    # Invented: one admission receives thousands of extra bed entries.
    hot = transfers.limit(3000).withColumn("admission_id", F.lit(4000000000).cast("long"))
    many = transfers.unionByName(hot)
    plain = bed_segments(many, admissions, hot_key_rows=None)
    split = bed_segments(many, admissions, hot_key_rows=500)
    a, b = multiset_diff(spark_rows(split)[1], spark_rows(plain)[1])
    assert not a and not b


def test_lead_with_position_over_chunks_matches_window(spark):
    # Invented rows: one key with most rows, unique order values so places are fixed.
    rows = [(7, i, f"a{i}") for i in range(300)] + [(8, i, f"b{i}") for i in range(4)] + [(9, 0, "c")]
    df = spark.createDataFrame(rows, "k long, o long, v string")
    plain = lead_in_order(df, "k", ["o"], ["v"], ["next_v"], hot_key_rows=None, position="place")
    split = lead_in_order(df, "k", ["o"], ["v"], ["next_v"], hot_key_rows=20, chunks=6, position="place")
    a, b = multiset_diff(spark_rows(split)[1], spark_rows(plain)[1])
    assert not a and not b


def _admissions_with_a_hot_patient(spark, data_dir, scratch):
    import datetime as dt

    base = load_table(spark, f"{data_dir}/odd", "admissions")
    hot_id = 900000000
    day = dt.datetime(2023, 1, 1, 8, 0)
    open_mark = dt.datetime(1753, 1, 1)
    rows = []
    # Invented admissions of one patient: chained stays, gaps, long overlapping
    # stays, open stays, unknown discharges and repeated copies of one id.
    for i in range(700):
        start = day + dt.timedelta(days=i // 2)
        kind = i % 11
        if kind == 0:
            end = start + dt.timedelta(days=9)
        elif kind == 5:
            end = open_mark
        elif kind == 7:
            end = None
        else:
            end = start + dt.timedelta(days=i % 3)
        rows.append((5_000_000 + i, i, hot_id, None, None, None, None, start, end, None, None))
    rows += [rows[3], rows[3]]
    # A second wave after a long gap, so the patient has several episodes.
    for i in range(120):
        start = day + dt.timedelta(days=800 + 3 * i)
        rows.append((6_000_000 + i, i, hot_id, None, None, None, None, start, start + dt.timedelta(days=1), None, None))
    extra = spark.createDataFrame(rows, base.schema)
    folder = f"{scratch}/hot"
    base.unionByName(extra).write.parquet(f"{folder}/admissions.parquet")
    return folder


def test_episodes_with_a_hot_patient(spark, data_dir, scratch):
    from ward_analytics.plans.admissions import stay_episodes

    folder = _admissions_with_a_hot_patient(spark, data_dir, scratch)
    plain = stay_episodes(spark, folder, hot_key_rows=None)
    split = stay_episodes(spark, folder, hot_key_rows=50, chunks=9)
    plain_rows, split_rows = spark_rows(plain)[1], spark_rows(split)[1]
    a, b = multiset_diff(split_rows, plain_rows)
    assert not a and not b
    hot = [r for r in split_rows if r[1] == 900000000]
    assert len({r[2] for r in hot}) > 1 and max(r[4] for r in hot) > 100


def test_sampled_count_finds_the_hot_key_of_a_stored_table(spark, scratch):
    # Invented table: key 3 holds 30000 rows, every other key at most 40.
    rows = spark.range(30000).select(F.lit(3).cast("long").alias("k")).unionByName(
        spark.range(20000).select((F.col("id") % 500 + 10).alias("k"))
    )
    rows.repartition(6).write.parquet(f"{scratch}/keys.parquet")
    stored = spark.read.parquet(f"{scratch}/keys.parquet")
    found = [r.k for r in hot_keys(stored, "k", 12000, sampled=True).collect()]
    assert found == [3]
    assert [r.k for r in hot_keys(stored, "k", 12000, sampled=True).collect()] == found


def test_segments_with_a_hot_admission_found_on_a_sample(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    transfers = load_table(spark, folder, "transfers")
    admissions = load_table(spark, folder, "admissions")
    # Invented: one admission receives 12000 extra bed entries a minute apart.
    hot = spark.range(12000).select(
        F.lit(4000000001).cast("long").alias("admission_id"),
        F.timestamp_add("MINUTE", F.col("id"), F.lit("2023-01-01 00:00:00").cast("timestamp_ntz")).alias(
            "transfer_date"
        ),
        F.lit("08:00:00").alias("transfer_time"),
        (F.col("id") % 7 + 1).cast("long").alias("room_id"),
        F.lit("A").alias("bed"),
    )
    transfers.unionByName(hot).write.parquet(f"{scratch}/transfers.parquet")
    stored = spark.read.parquet(f"{scratch}/transfers.parquet")
    assert [r.admission_id for r in hot_keys(stored, "admission_id", 5000, sampled=True).collect()] == [4000000001]
    plain = bed_segments(stored, admissions, hot_key_rows=None)
    split = bed_segments(stored, admissions, hot_key_rows=5000, counted=stored)
    a, b = multiset_diff(spark_rows(split)[1], spark_rows(plain)[1])
    assert not a and not b


def test_chunk_numbers_agree_when_range_bounds_come_from_a_sample(spark):
    # Invented rows: one key with enough rows that range bounds are sampled, and
    # extra columns that the per-chunk summaries do not read.
    rows = spark.range(20000).select(
        F.lit(7).cast("long").alias("k"),
        ((F.col("id") * 7919) % 20000).alias("o"),
        F.concat(F.lit("v"), F.col("id").cast("string")).alias("v"),
        (F.col("id") % 13).alias("extra"),
    ).repartition(4)
    plain = lead_in_order(rows, "k", ["o"], ["v"], ["next_v"], hot_key_rows=None, position="place")
    split = lead_in_order(rows, "k", ["o"], ["v"], ["next_v"], hot_key_rows=1000, chunks=8, position="place")
    a, b = multiset_diff(spark_rows(split)[1], spark_rows(plain)[1])
    assert not a and not b


def test_large_tables_are_dealt_to_more_tasks(spark):
    rows = spark.range(1000).withColumn("key", F.col("id") % 100)
    assert dealt_by_size(rows, "key", rows, rows_per_task=20).rdd.getNumPartitions() == 50
    assert dealt_by_size(rows, "key", rows) is rows
