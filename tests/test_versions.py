"""Versioned tables: writers that die at any point, and the jobs that rely on them. Rows are invented."""

from __future__ import annotations

import datetime as dt

import pytest

from ward_analytics.plans import history
from ward_analytics.schema import SCHEMAS, TRANSFERS
from ward_analytics.sources.versions import VersionedTable
from ward_analytics.streaming import jobs

SCHEMA = "key int, value string"


def rows(table: VersionedTable, version: int | None = None) -> list[tuple]:
    return sorted(map(tuple, table.read(version).collect()))


def test_versions_stay_as_published(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", SCHEMA)
    assert table.read().count() == 0 and table.versions() == []
    table.append(spark.createDataFrame([(1, "a")], SCHEMA))
    table.append(spark.createDataFrame([(1, "a"), (2, None)], SCHEMA), step="second")
    assert table.append(spark.createDataFrame([(9, "again")], SCHEMA), step="second") == 2
    table.overwrite(spark.createDataFrame([(3, "c")], SCHEMA))
    assert [rows(table, v) for v in table.versions()] == [[(1, "a")], [(1, "a"), (1, "a"), (2, None)], [(3, "c")]]
    assert table.unused(keep=1) and table.unused(keep=3) == []


def test_a_join_with_an_empty_table_reads_nothing(spark, scratch):
    stored = spark.createDataFrame([(1, "a"), (None, "b")], SCHEMA)
    stored.write.parquet(f"{scratch}/other")
    joined = VersionedTable(spark, f"{scratch}/t", SCHEMA).read().join(spark.read.parquet(f"{scratch}/other"), "key", "left")
    assert joined.count() == 0
    assert "parquet" not in joined._jdf.queryExecution().optimizedPlan().toString()


def test_replaced_parts_leave_the_others(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", SCHEMA)
    table.replace(spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], SCHEMA), "key")
    table.replace(table.read(parts=[2]).limit(1).unionByName(spark.createDataFrame([(2, "d"), (3, "e")], SCHEMA)), "key")
    assert len(rows(table)) == 4 and {r[0] for r in rows(table)} == {1, 2, 3} and (2, "d") in rows(table)
    assert rows(table, 1) == [(1, "a"), (2, "b"), (2, "c")]


class Stopped(Exception):
    pass


@pytest.mark.parametrize("moment", ["_write", "_publish"])
def test_an_interrupted_step_loses_and_repeats_nothing(spark, scratch, monkeypatch, moment):
    entries = [(i, dt.datetime(2024, 1 + i % 3, 5), "10:00:00", 301, "A") for i in range(9)] * 2
    spark.createDataFrame(entries, TRANSFERS).write.parquet(f"{scratch}/transfers.parquet")
    spark.createDataFrame([], SCHEMAS["admissions"]).write.parquet(f"{scratch}/admissions.parquet")
    working, calls = getattr(VersionedTable, moment), []

    def dying(self, *args):
        calls.append(args)
        if len(calls) == 2:
            if moment == "_write":
                working(self, *args)
            raise Stopped
        return working(self, *args)

    monkeypatch.setattr(VersionedTable, moment, dying)
    with pytest.raises(Stopped):
        history.bed_log_versions(spark, scratch, f"{scratch}/log", "2024-01", "2024-03")
    table = VersionedTable(spark, f"{scratch}/log", TRANSFERS)
    assert table.versions() == [1] and table.read().count() == 6
    figures = history.bed_log_versions(spark, scratch, f"{scratch}/log", "2024-01", "2024-03").orderBy("version").collect()
    assert [(r.version, r.added, r.rows, r.admissions) for r in figures] == [(1, 6, 6, 3), (2, 6, 12, 6), (3, 6, 18, 9)]
    assert rows(table) == sorted(map(tuple, spark.createDataFrame(entries, TRANSFERS).collect()))


def test_a_stream_that_dies_while_writing_keeps_earlier_batches(spark, scratch, monkeypatch):
    def deliver(first: int) -> None:
        entries = [(i, dt.datetime(2024, 1, 5), "10:00:00", 301, "A") for i in range(first, first + 20)]
        spark.createDataFrame(entries, TRANSFERS).coalesce(1).write.mode("append").parquet(f"{scratch}/transfers")

    spark.createDataFrame([], SCHEMAS["admissions"]).write.parquet(f"{scratch}/admissions")
    deliver(0)
    assert jobs.bed_segments_stream(spark, scratch, f"{scratch}/out", buckets=4).count() == 20
    deliver(20)
    working, calls = VersionedTable._publish, []

    def dying(self, *args):
        calls.append(args)
        if len(calls) == 2:
            raise Stopped
        return working(self, *args)

    monkeypatch.setattr(VersionedTable, "_publish", dying)
    with pytest.raises(Exception, match="Stopped"):
        jobs.bed_segments_stream(spark, scratch, f"{scratch}/out", buckets=4)
    monkeypatch.setattr(VersionedTable, "_publish", working)
    assert jobs.bed_segments_stream(spark, scratch, f"{scratch}/out", buckets=4).count() == 40
