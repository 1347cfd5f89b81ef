"""Intermediate tables, stored so that later steps and lost executors read them instead of computing them again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ward_analytics.sources.storage import job_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table``, written to a new folder of the shared work folder and read from there."""
    folder = job_dir(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)
