"""Streaming jobs: several micro-batches, a restart between arrivals, replays; the final
stored tables must equal the batch queries over all the input."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import multiset_diff, spark_rows
from ward_analytics.plans import stays, trends
from ward_analytics.schema import SCHEMAS
from ward_analytics.sources.tables import load_table
from ward_analytics.streaming import jobs
from ward_analytics.streaming.common import BucketedTable

TABLES = ("admissions", "transfers", "summaries", "patients", "insurers", "services", "physicians", "rooms", "units")


def _same(left, right):
    lc, lr = spark_rows(left)
    rc, rr = spark_rows(right)
    assert lc == rc
    a, b = multiset_diff(lr, rr)
    assert not a and not b, (list(a)[:3], list(b)[:3])


def _split_copy(spark, data_dir, folder, streamed: str, parts: int = 3):
    """Copies the sample tables to ``folder``; ``streamed`` becomes a folder of ``parts`` files.

    Rows are split by position in stored order, so the later files hold late
    entries of admissions already seen in earlier files.
    """
    src = f"{data_dir}/sf0.001"
    for name in TABLES:
        if name != streamed:
            shutil.copy(f"{src}/{name}.parquet", f"{folder}/{name}.parquet")
    rows = load_table(spark, src, streamed).withColumn("pos", F.monotonically_increasing_id())
    pieces = []
    for i in range(parts):
        piece = rows.filter(F.col("pos") % parts == i).drop("pos")
        pieces.append(piece)
    return pieces


def _write_piece(piece, folder, streamed, i):
    piece.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_incoming/{i}")
    # Move the finished file into the watched folder in one step, as a producer would.
    import glob
    import os

    os.makedirs(f"{folder}/{streamed}", exist_ok=True)
    (path,) = glob.glob(f"{folder}/_incoming/{i}/*.parquet")
    os.replace(path, f"{folder}/{streamed}/part-{i}.parquet")


@pytest.mark.parametrize(
    "job, streamed, batch_query",
    [
        (jobs.transfers_stream_ingest, "transfers", stays.load_transfers),
        (jobs.bed_segments_stream, "transfers", stays.bed_segments),
        (jobs.discharges_per_day_stream, "admissions", trends.discharges_per_day),
        (jobs.admissions_by_insurer_stream, "admissions", trends.admissions_by_insurer_monthly),
        (jobs.occupancy_monthly_incremental, "transfers", trends.occupancy_by_unit_monthly),
    ],
)
def test_stream_survives_restart_and_matches_batch(spark, data_dir, scratch, job, streamed, batch_query):
    folder = f"{scratch}/source"
    import os

    os.makedirs(folder)
    pieces = _split_copy(spark, data_dir, folder, streamed)
    target = f"{scratch}/target"
    _write_piece(pieces[0], folder, streamed, 0)
    _write_piece(pieces[1], folder, streamed, 1)
    job(spark, folder, target=target, max_files_per_trigger=1)
    _write_piece(pieces[2], folder, streamed, 2)
    job(spark, folder, target=target, max_files_per_trigger=1)
    # A third run with nothing new must change nothing.
    result = job(spark, folder, target=target, max_files_per_trigger=1)
    _same(result, batch_query(spark, folder))


def test_room_census_matches_current_inpatients(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    census = jobs.room_census_stream(spark, folder, target=f"{scratch}/census")
    expected = (
        stays.current_inpatients(spark, folder)
        .filter(F.col("room_id").isNotNull())
        .groupBy("room_id")
        .agg(F.count(F.lit(1)).alias("occupants"))
    )
    _same(census, expected)


@pytest.mark.parametrize("job", [jobs.room_census_stream, jobs.bed_segments_stream])
def test_later_discharges_reach_stored_results(spark, data_dir, scratch, job):
    folder = f"{scratch}/source"
    shutil.copytree(f"{data_dir}/sf0.001", folder, copy_function=shutil.copyfile)
    job(spark, folder, target=f"{scratch}/target", buckets=4)
    # Everybody is discharged, and no new bed entry arrives.
    gone = load_table(spark, folder, "admissions").withColumn("discharge_date", F.lit("2025-01-01").cast("timestamp_ntz"))
    gone.coalesce(1).write.parquet(f"{scratch}/new")
    (file,) = Path(f"{scratch}/new").glob("*.parquet")
    shutil.copyfile(file, f"{folder}/admissions.parquet")
    spark.catalog.refreshByPath(f"{folder}/admissions.parquet")
    result = job(spark, folder, target=f"{scratch}/target", buckets=4)
    if job is jobs.room_census_stream:
        assert result.count() == 0
    else:
        _same(result, stays.bed_segments(spark, folder))


def test_admissions_upsert_is_idempotent(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    target = f"{scratch}/upsert"
    first = jobs.admissions_upsert(spark, folder, target=target, buckets=8)
    expected = load_table(spark, folder, "admissions").dropDuplicates(["admission_id"])
    _same(first, expected)
    # Replaying a batch that is already applied changes nothing.
    table = BucketedTable(spark, f"{target}/admissions", SCHEMAS["admissions"], "admission_id", 8)
    jobs.upsert_admissions(table, load_table(spark, folder, "admissions").limit(500))
    _same(table.table(), expected)


def test_segment_store_replay_is_idempotent(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    store = jobs.SegmentStore(spark, f"{scratch}/segs", 8)
    transfers = load_table(spark, folder, "transfers")
    admissions = load_table(spark, folder, "admissions")
    store.apply(transfers, 0)
    store.apply(transfers, 0)
    _same(store.table(admissions), stays.bed_segments(spark, folder))


def test_stays_are_stored_with_one_shuffle(spark, data_dir, scratch, monkeypatch):
    store = jobs.SegmentStore(spark, f"{scratch}/segs", 8)
    written = []
    replace = store.segments.replace_buckets
    monkeypatch.setattr(store.segments, "replace_buckets", lambda rows: (written.append(rows), replace(rows)))
    store.apply(load_table(spark, f"{data_dir}/sf0.001", "transfers"), 0)
    stored = written[0].repartition("bucket")
    assert stored._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
