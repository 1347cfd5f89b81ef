"""Load the hospital system's own tables, under their original names, into the declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ward_analytics.schema import SCHEMAS
from ward_analytics.sources.storage import job_dir
from ward_analytics.sources.tables import check_every_file, is_path

# Our table name → the source system's table name and its columns, in the order of our schema.
SOURCE_TABLES: dict[str, tuple[str, tuple[str, ...]]] = {
    "admissions": (
        "INTERNAD",
        (
            "INNumInt",
            "INNumero",
            "INHCNumIng",
            "INObraSocial",
            "INSERVINGRESO",
            "INMedicoInterna",
            "INHabitacion",
            "INFechaIngreso",
            "INFechaEgreso",
            "INHoraEgreso",
            "INICD10Actual",
        ),
    ),
    "transfers": ("INTERNA1", ("INNumInt", "INFechaPase", "INHoraPase", "INHabitPase", "INCamaPase")),
    "summaries": ("epicrisis", ("EpInNumInt", "EpICD10Aper", "EpDesICD10Aper")),
    "patients": ("HISTORIAS", ("HCNumIng", "HCApeSol", "HCNombre")),
    "insurers": ("OBRASOCIAL", ("OSCodigo", "OSRazonSocial")),
    "services": ("SECCIONES", ("SECODIGO", "SEDESCRIPCION")),
    "physicians": ("MEDICOS", ("MECodigo", "MENombre")),
    "rooms": ("HABIT", ("HANumero", "HAUniOperativa", "HADescripcion")),
    "units": ("UNIDOPER", ("UOCodigo", "UODESCRIPCION")),
}


def _stored(spark: SparkSession, source: str, table: str) -> DataFrame:
    """The stored table; in a folder it may be spelled as in the source system, or in one case."""
    if not is_path(source):
        return spark.read.table(f"{source}.{table}")
    for spelling in (table, table.upper(), table.lower()):
        try:
            return spark.read.parquet(f"{source.rstrip('/')}/{spelling}.parquet")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    raise FileNotFoundError(f"no table {table} in {source}")


def load_source_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Our table ``name``, read from the source system's; column names match in any case.

    A column that any stored file lacks is an error.
    """
    table, columns = SOURCE_TABLES[name]
    stored = _stored(spark, source, table)
    check_every_file(spark, stored, list(columns), table)
    spelled = {c.lower(): c for c in stored.columns}
    return stored.select(
        *[
            F.col(f"`{spelled[column.lower()]}`").cast(field.dataType).alias(field.name)
            for field, column in zip(SCHEMAS[name].fields, columns)
        ]
    )


def profile(table: DataFrame, name: str) -> DataFrame:
    """Rows, NULLs and different values of each column of a loaded table.

    Equal values of a column are counted together before the shuffle, so a very
    common value doesn't land in one task.
    """
    columns = SOURCE_TABLES[name][1]
    value = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(ours).alias("column_name"), F.lit(theirs).alias("source_column"), F.col(ours).cast("string").alias("value")
                )
                for ours, theirs in zip(table.columns, columns)
            ]
        )
    ).alias("c")
    counted = table.select(value).select("c.*").groupBy("column_name", "source_column", "value").agg(F.count(F.lit(1)).alias("n"))
    found = counted.groupBy("column_name", "source_column").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
    )
    # An empty table still has its columns.
    listed = table.sparkSession.createDataFrame(list(zip(table.columns, columns)), "column_name string, source_column string")
    figures = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "nulls", "distinct_values")]
    return listed.join(found, ["column_name", "source_column"], "left").select(
        F.lit(name).alias("table_name"), "column_name", "source_column", *figures
    )


def load_source_database(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Stores the source system's nine tables under our names and types in ``target`` (default: a
    new folder in the shared work folder), ready as a source for every query, and returns a
    profile of each loaded column. ``source`` is a folder or a catalog database."""
    target = target or job_dir(spark, "source-database")
    loaded = {name: load_source_table(spark, source, name) for name in SOURCE_TABLES}
    for name, table in loaded.items():
        table.write.parquet(f"{target}/{name}.parquet")
    return reduce(DataFrame.union, [profile(spark.read.parquet(f"{target}/{name}.parquet"), name) for name in loaded])
