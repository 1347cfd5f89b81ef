"""Incremental jobs that keep stored tables current as extract rows arrive.

Each job reads one table of the extract as a stream (the other tables as
ordinary tables), runs until everything available has been processed, and
returns the stored result as a DataFrame. Progress lives in a checkpoint
folder under the job's ``target`` folder, so calling the job again with the
same ``target`` after new files arrive (or after a crash) resumes without
losing or repeating input. ``target`` defaults to a fresh folder under the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ward_analytics.operators.segments import SEGMENT_COLUMNS, close_segments, open_date, with_next_transfer
from ward_analytics.plans import trends
from ward_analytics.schema import ADMISSIONS, TRANSFERS, Period, months_between
from ward_analytics.sources.storage import job_dir
from ward_analytics.sources.tables import HospitalTables
from ward_analytics.sources.versions import VersionedTable
from ward_analytics.streaming.common import (
    BUCKET,
    BucketedTable,
    run_available,
    stream_table,
    touched_buckets,
)

SEGMENT_SCHEMA = T.StructType(
    [
        T.StructField("admission_id", T.LongType()),
        T.StructField("transfer_date", T.TimestampNTZType()),
        T.StructField("transfer_time", T.StringType()),
        T.StructField("room_id", T.LongType()),
        T.StructField("bed", T.StringType()),
        T.StructField("next_date", T.TimestampNTZType()),
        T.StructField("next_time", T.StringType()),
    ]
)
LOG_SCHEMA = T.StructType([*TRANSFERS.fields, T.StructField("batch_id", T.LongType())])


def _target(spark: SparkSession, target: str | None, job: str) -> str:
    return (target or job_dir(spark, job)).rstrip("/")


def transfers_stream_ingest(
    spark: SparkSession, source: str, target: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Appends the bed-entry log, as it arrives, to a Parquet table.

    The file sink records each committed micro-batch in the table's own log,
    so together with the checkpoint every input row lands exactly once.
    """
    target = _target(spark, target, "transfers_stream_ingest")
    stream = stream_table(spark, source, "transfers", max_files_per_trigger)
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{target}/_checkpoint")
        .option("path", f"{target}/transfers")
        .outputMode("append")
    )
    run_available(writer)
    return spark.read.schema(TRANSFERS).parquet(f"{target}/transfers")


def discharges_per_day_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_day: str = "2023-01-01",
    last_day: str = "2024-12-31",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily discharge counts kept current while admissions arrive.

    A streaming aggregation holds one counter per day (bounded by the range);
    after every micro-batch the complete counts replace the stored table, which
    is idempotent if a batch is replayed.
    """
    period = Period.of(first_day, last_day)
    target = _target(spark, target, "discharges_per_day_stream")
    counts = trends.discharge_days(stream_table(spark, source, "admissions", max_files_per_trigger), period.start, period.end)
    stored = VersionedTable(spark, f"{target}/discharges", "day date, discharges bigint")

    def store(batch: DataFrame, batch_id: int) -> None:
        stored.overwrite(batch, batch_id)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{target}/_checkpoint")
        .foreachBatch(store)
    )
    run_available(writer)
    days = trends.calendar_days(spark, period.start, period.end)
    return days.join(stored.read(), "day", "left").select(
        "day", F.coalesce("discharges", F.lit(0)).cast("long").alias("discharges")
    )


def admissions_by_insurer_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_month: str = "2023-01",
    last_month: str = "2024-12",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Monthly admissions per insurer name kept current while admissions arrive.

    Stream-static join with the insurer table, then a streaming count per
    (month, name): state is bounded by months × names.
    """
    target = _target(spark, target, "admissions_by_insurer_stream")
    months = trends.month_range(first_month, last_month)
    stream = stream_table(spark, source, "admissions", max_files_per_trigger)
    insurers = HospitalTables(spark, source).insurers
    counts = trends.monthly_insurer_counts(stream, insurers, months)
    stored = VersionedTable(spark, f"{target}/counts", "month date, insurer_name string, admissions bigint")

    def store(batch: DataFrame, batch_id: int) -> None:
        stored.overwrite(batch, batch_id)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{target}/_checkpoint")
        .foreachBatch(store)
    )
    run_available(writer)
    return stored.read()


def latest_entries(entries: DataFrame) -> DataFrame:
    """The last bed entry, in log order, of every admission."""
    last = F.max(F.struct("transfer_date", "transfer_time", "room_id", "bed")).alias("latest")
    return entries.groupBy("admission_id").agg(last).select("admission_id", "latest.*")


def room_census_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    buckets: int = 64,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Live count of current patients per room from the bed-entry stream.

    The stored table holds the latest entry of every admission; merging a batch
    twice changes nothing. Which admissions are current is read from the
    admissions table with the result, so a discharge counts at once, also when
    no new bed entry arrives.
    """
    target = _target(spark, target, "room_census_stream")
    table = BucketedTable(spark, f"{target}/latest", TRANSFERS, "admission_id", buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        incoming = table.with_bucket(latest_entries(batch))
        touched = touched_buckets(incoming)
        if touched:
            table.replace_buckets(table.with_bucket(latest_entries(table.read(touched).unionByName(incoming))))

    writer = (
        stream_table(spark, source, "transfers", max_files_per_trigger)
        .writeStream.option("checkpointLocation", f"{target}/_checkpoint")
        .foreachBatch(merge)
    )
    run_available(writer)
    current = HospitalTables(spark, source).admissions.filter(F.col("discharge_date") == open_date())
    occupied = table.table().join(current, "admission_id", "left_semi")
    return occupied.groupBy("room_id").agg(F.count(F.lit(1)).alias("occupants"))


def upsert_admissions(table: BucketedTable, batch: DataFrame) -> None:
    """Inserts new admission ids and replaces known ones, rewriting only the touched buckets."""
    incoming = table.with_bucket(batch.dropDuplicates(["admission_id"]))
    buckets = touched_buckets(incoming)
    if not buckets:
        return
    kept = table.read(buckets).join(incoming.select("admission_id"), "admission_id", "left_anti")
    table.replace_buckets(kept.unionByName(incoming))


def admissions_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    buckets: int = 64,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merges arriving admissions rows into a table keyed by admission id."""
    target = _target(spark, target, "admissions_upsert")
    table = BucketedTable(spark, f"{target}/admissions", ADMISSIONS, "admission_id", buckets)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_admissions(table, batch)

    writer = (
        stream_table(spark, source, "admissions", max_files_per_trigger)
        .writeStream.option("checkpointLocation", f"{target}/_checkpoint")
        .foreachBatch(merge)
    )
    run_available(writer)
    return table.table()


class SegmentStore:
    """The bed-entry log and the stays derived from it, both bucketed by admission.

    Applying a micro-batch adds its entries to the log (tagged with the batch
    id, so a replay replaces rather than repeats them) and recomputes the stays
    of every admission in the touched buckets from that admission's whole log.
    A late entry therefore revises the exit of the entry before it. Stays are
    stored with the entry that follows; discharges are joined when the stays
    are read, so they are always those of the admissions table as it is then.
    """

    def __init__(self, spark: SparkSession, target: str, buckets: int):
        self.spark = spark
        self.log = BucketedTable(spark, f"{target}/transfer_log", LOG_SCHEMA, "admission_id", buckets)
        self.segments = BucketedTable(spark, f"{target}/segments", SEGMENT_SCHEMA, "admission_id", buckets)

    def apply(self, batch: DataFrame, batch_id: int) -> list[int]:
        incoming = self.log.with_bucket(batch.withColumn("batch_id", F.lit(batch_id).cast("long")))
        buckets = touched_buckets(incoming)
        if not buckets:
            return []
        log = self.log.read(buckets).filter(F.col("batch_id") != F.lit(batch_id)).unionByName(incoming)
        self.log.replace_buckets(log, batch_id)
        entries = self.log.read(buckets).drop("batch_id")
        # Both tables have the same buckets, so one shuffle serves the order of entries and the write.
        self.segments.replace_buckets(with_next_transfer(entries, counted=entries, within=BUCKET))
        return buckets

    def table(self, admissions: DataFrame) -> DataFrame:
        return close_segments(self.segments.table(), admissions)


def bed_segments_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    buckets: int = 64,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keeps the bed-stay table current as bed entries arrive, late ones included."""
    target = _target(spark, target, "bed_segments_stream")
    store = SegmentStore(spark, target, buckets)

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, batch_id)

    writer = (
        stream_table(spark, source, "transfers", max_files_per_trigger)
        .writeStream.option("checkpointLocation", f"{target}/_checkpoint")
        .foreachBatch(apply)
    )
    run_available(writer)
    return store.table(HospitalTables(spark, source).admissions)


MONTHLY_SCHEMA = (
    "month date, unit_id int, unit_name string, report_rows bigint, total_hours bigint, "
    "beds int, available_hours bigint, occupancy_pct decimal(10,2)"
)


def occupancy_monthly_incremental(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_month: str = "2023-01",
    last_month: str = "2024-12",
    buckets: int = 64,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Monthly per-unit occupancy kept current as bed entries arrive.

    For each micro-batch, the months touched are those overlapped by the
    affected admissions' stays before or after the batch. Only those months
    are recomputed (from the whole stored log and the other tables); the other
    months are carried over from the stored result.
    """
    target = _target(spark, target, "occupancy_monthly_incremental")
    months = trends.month_range(first_month, last_month)
    tables = HospitalTables(spark, source)
    store = SegmentStore(spark, target, buckets)
    monthly = VersionedTable(spark, f"{target}/monthly", MONTHLY_SCHEMA)
    every_month = [m for m in months_between(months.start, months.end)]

    def months_of(segs: DataFrame, admission_ids: DataFrame) -> DataFrame:
        mine = segs.join(admission_ids, "admission_id", "left_semi")
        return trends.monthly_segments(mine.select(*SEGMENT_COLUMNS), months).select("month").distinct()

    def apply(batch: DataFrame, batch_id: int) -> None:
        ids = batch.select("admission_id").distinct()
        replayed = store.log.read().filter(F.col("batch_id") == F.lit(batch_id)).limit(1).count() > 0
        before = months_of(store.table(tables.admissions), ids).checkpoint(eager=True)
        if not store.apply(batch, batch_id):
            return
        if replayed:
            # The stays before this batch are gone; recompute every month.
            touched = every_month
        else:
            after = months_of(store.table(tables.admissions), ids)
            touched = [r.month for r in before.unionByName(after).distinct().collect()]
        if not touched:
            return
        fresh = trends.occupancy_for_segments(store.table(tables.admissions), tables, months, only_months=touched)
        monthly.overwrite(monthly.read().filter(~F.col("month").isin(touched)).unionByName(fresh), batch_id)

    writer = (
        stream_table(spark, source, "transfers", max_files_per_trigger)
        .writeStream.option("checkpointLocation", f"{target}/_checkpoint")
        .foreachBatch(apply)
    )
    run_available(writer)
    return monthly.read()
