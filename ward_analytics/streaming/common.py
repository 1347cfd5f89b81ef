"""Building blocks of the incremental jobs: stream sources, run-to-completion, keyed tables.

Streams read the extract's Parquet folders with the declared schema; each
query keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off without losing or repeating input.

A :class:`BucketedTable` is a versioned table keyed by one column and split into
a fixed number of hash buckets. Replacing the rows of some keys writes only the
buckets holding them, and publishes them as a new version; a job that dies before
that leaves the rows of all earlier batches as they were.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ward_analytics.schema import SCHEMAS
from ward_analytics.sources.tables import _table_path
from ward_analytics.sources.versions import VersionedTable

BUCKET = "bucket"


def stream_table(
    spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Table ``name`` of a folder source as a stream, with its declared schema.

    A table stored as a folder streams every file that appears in it. A table
    stored as a single file is watched in its parent folder through a file-name
    filter, as the stream source only watches folders.
    """
    # A file may arrive long after newer ones; by default such files are skipped.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = _table_path(spark, source, name)
    local = path[len("file:") :] if path.startswith("file:") else path
    if os.path.isfile(local):
        parent, file_name = os.path.split(local.rstrip("/"))
        return reader.option("pathGlobFilter", file_name).parquet(parent)
    return reader.parquet(path)


def run_available(writer, timeout_seconds: float | None = None) -> None:
    """Runs a stream until all input available now is processed, then stops."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination(timeout_seconds)
    finally:
        if query.isActive:
            query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def bucket_of(key: Column | str, buckets: int) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k), F.lit(buckets)).cast("int")


class BucketedTable:
    """A versioned table keyed by ``key``, split into ``buckets`` hash buckets."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, buckets: int = 64):
        self.key = key
        self.buckets = buckets
        self.stored = VersionedTable(spark, path, T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())]))

    def with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, bucket_of(self.key, self.buckets))

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """Stored rows (optionally only some buckets, read from their folders alone), with ``bucket``."""
        return self.stored.read(parts=buckets)

    def table(self) -> DataFrame:
        """The stored rows without the bucket column."""
        return self.read().drop(BUCKET)

    def replace_buckets(self, rows: DataFrame, step: int | None = None) -> None:
        """Publishes ``rows`` (which carry ``bucket``) in place of exactly the buckets present in them.

        A ``step`` whose version is the newest isn't repeated.
        """
        self.stored.replace(rows.select(*self.stored.schema.fieldNames()), BUCKET, step)


def touched_buckets(df: DataFrame) -> list[int]:
    """The distinct bucket numbers of ``df`` (at most the table's bucket count)."""
    return sorted(r[0] for r in df.select(BUCKET).distinct().collect())
