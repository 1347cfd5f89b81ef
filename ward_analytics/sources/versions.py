"""Stored tables that are published version by version.

A version is a small list of the folders that hold its rows. Folders are written
under new names and never changed, and a list appears under its final name in one
step. So a job that dies while writing leaves every published version whole, and
readers of an old version are not disturbed by a new one. Rows that a new version
shares with the one before aren't written again.

Each table has one writer at a time. A writer may name the step it is doing, such
as a batch of a stream: if the newest version already comes from that step, the
step is not done twice.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

PART = "part"


class VersionedTable:
    """The table in folder ``path``, with the columns of ``schema``. Versions count from 1; 0 is the empty table."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str) -> None:
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._files = self._hadoop.Path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """The numbers of all published versions, in order."""
        found = self._files.globStatus(self._hadoop.Path(f"{self.path}/versions/*.json")) or []
        return sorted(int(status.getPath().getName()[: -len(".json")]) for status in found)

    def latest(self) -> int:
        return max(self.versions(), default=0)

    def _list(self, version: int) -> dict:
        if not version:
            return {"step": None, "parts": {}}
        stream = self._files.open(self._hadoop.Path(f"{self.path}/versions/{version}.json"))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def parts(self, version: int | None = None) -> dict[str, str]:
        """The folder of each part of a version, by default the newest."""
        return {name: f"{self.path}/{folder}" for name, folder in self._list(self.latest() if version is None else version)["parts"].items()}

    def done(self, step: str | int | None) -> bool:
        """Whether the newest version comes from ``step``."""
        return step is not None and self._list(self.latest())["step"] == str(step)

    def read(self, version: int | None = None, parts: list | None = None) -> DataFrame:
        """The rows of a version, by default the newest, or of some of its parts alone."""
        folders = [folder for name, folder in self.parts(version).items() if parts is None or name in set(map(str, parts))]
        if not folders:
            # The limit tells the optimizer that there are no rows, so joins with them read nothing.
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def append(self, rows: DataFrame, step: str | int | None = None) -> int:
        """Publish a version with ``rows`` added; returns its number."""
        if self.done(step):
            return self.latest()
        folder = self._write(rows)
        return self._publish({**self._list(self.latest())["parts"], folder: folder}, step)

    def overwrite(self, rows: DataFrame, step: str | int | None = None) -> int:
        """Publish a version that has only ``rows``; returns its number."""
        if self.done(step):
            return self.latest()
        return self._publish({"all": self._write(rows)}, step)

    def replace(self, rows: DataFrame, column: str, step: str | int | None = None) -> int:
        """Publish a version in which ``rows`` stand for all rows with the same values of ``column``; returns its number.

        All versions of the table must be written by this method, with one column.
        """
        if self.done(step):
            return self.latest()
        folder = self._write(rows.withColumn(PART, F.col(column)), PART)
        written = self._files.globStatus(self._hadoop.Path(f"{self.path}/{folder}/{PART}=*")) or []
        names = [status.getPath().getName() for status in written]
        return self._publish({**self._list(self.latest())["parts"], **{n[len(PART) + 1 :]: f"{folder}/{n}" for n in names}}, step)

    def unused(self, keep: int = 2) -> list[str]:
        """Folders with rows that none of the newest ``keep`` versions has, for the owner of the table to delete."""
        versions = self.versions()
        kept = {folder for v in versions[-keep:] for folder in self.parts(v).values()}
        return sorted({folder for v in versions[:-keep] for folder in self.parts(v).values()} - kept)

    def _write(self, rows: DataFrame, *partition: str) -> str:
        folder = f"rows/{uuid.uuid4().hex}"
        writer = rows.repartition(*partition).write if partition else rows.write
        writer.partitionBy(*partition).parquet(f"{self.path}/{folder}")
        return folder

    def _publish(self, parts: dict[str, str], step: str | int | None) -> int:
        version = self.latest() + 1
        draft = self._hadoop.Path(f"{self.path}/drafts/{uuid.uuid4().hex}.json")
        stream = self._files.create(draft, False)
        stream.write(bytearray(json.dumps({"step": None if step is None else str(step), "parts": parts}).encode()))
        stream.close()
        final = self._hadoop.Path(f"{self.path}/versions/{version}.json")
        self._files.mkdirs(final.getParent())
        if self._files.exists(final) or not self._files.rename(draft, final):
            raise RuntimeError(f"version {version} of {self.path} was published by another writer")
        return version
