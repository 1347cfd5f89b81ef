"""Load the nine extract tables by path or catalog name and conform them to the declared schemas.

A *source* is either a folder holding one Parquet dataset per table
(``<folder>/<table>.parquet`` or ``<folder>/<table>``), or a catalog database
name such as ``hospital`` or ``spark_catalog.hospital``. Either way the result
has exactly the declared columns, in declared order and types, and a column
missing from the stored data is an error rather than a column of NULLs.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ward_analytics.schema import SCHEMAS


def is_path(source: str) -> bool:
    return "/" in source or "\\" in source or "://" in source or source.startswith(".")


def _table_path(spark: SparkSession, source: str, name: str) -> str:
    base = source.rstrip("/")
    if "://" in base and not base.startswith("file:"):
        return f"{base}/{name}.parquet"
    local = base[len("file:") :] if base.startswith("file:") else base
    for candidate in (f"{local}/{name}.parquet", f"{local}/{name}"):
        if os.path.exists(candidate):
            return candidate
    return f"{base}/{name}.parquet"


def _missing(stored_names: list[str], name: str) -> list[str]:
    return _absent(stored_names, SCHEMAS[name].names)


def _absent(stored_names: list[str], columns: list[str]) -> list[str]:
    have = {c.lower() for c in stored_names}
    return [c for c in columns if c.lower() not in have]


def check_every_file(spark: SparkSession, stored: DataFrame, columns: list[str], name: str) -> None:
    """Fails when the stored table, or any one of its files, lacks one of ``columns``.

    Spark reads a column that only some files lack as NULL there. This reads the
    footer of each file, so it is for loading, not for every report.
    """
    missing = _absent(stored.columns, columns)
    if missing:
        raise ValueError(f"table {name!r} lacks column(s) {missing}")
    files = [unquote(f) for f in stored.inputFiles()]
    if len(files) < 2:
        return
    with ThreadPoolExecutor(16) as pool:
        for file, names in zip(files, pool.map(lambda f: spark.read.parquet(f).columns, files)):
            missing = _absent(names, columns)
            if missing:
                raise ValueError(f"table {name!r}: file {file} lacks column(s) {missing}")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast ``df``'s columns to the declared schema of table ``name``."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    missing = _missing(df.columns, name)
    if missing:
        raise ValueError(f"table {name!r} lacks column(s) {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def load_table(
    spark: SparkSession,
    source: str,
    name: str,
    columns: list[str] | None = None,
) -> DataFrame:
    """Read table ``name`` from ``source`` with its declared schema.

    Parquet folders are read with the declared schema (no inference); the stored
    footer is only consulted to reject a missing column. A name that carries its
    database, as ``database.table`` or ``database..table``, is read from there.
    """
    database, _, name = name.lower().rpartition(".")
    source = database.rstrip(".") or source
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    if is_path(source):
        path = _table_path(spark, source, name)
        stored = spark.read.parquet(path).columns
        missing = _missing(stored, name)
        if missing:
            raise ValueError(f"table {name!r} at {path} lacks column(s) {missing}")
        df = spark.read.schema(SCHEMAS[name]).parquet(path)
    else:
        database = source.replace("..", ".").rstrip(".")
        df = conform(spark.read.table(f"{database}.{name}"), name)
    if columns is not None:
        df = df.select(*columns)
    return df


class HospitalTables:
    """Lazily loaded, conformed tables of one source; each table is read on first use."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.source, name)

    @cached_property
    def admissions(self) -> DataFrame:
        return self.table("admissions")

    @cached_property
    def transfers(self) -> DataFrame:
        return self.table("transfers")

    @cached_property
    def summaries(self) -> DataFrame:
        return self.table("summaries")

    @cached_property
    def patients(self) -> DataFrame:
        return self.table("patients")

    @cached_property
    def patient_documents(self) -> DataFrame:
        return self.table("patient_documents")

    @cached_property
    def insurers(self) -> DataFrame:
        return self.table("insurers")

    @cached_property
    def services(self) -> DataFrame:
        return self.table("services")

    @cached_property
    def physicians(self) -> DataFrame:
        return self.table("physicians")

    @cached_property
    def rooms(self) -> DataFrame:
        return self.table("rooms")

    @cached_property
    def units(self) -> DataFrame:
        return self.table("units")
