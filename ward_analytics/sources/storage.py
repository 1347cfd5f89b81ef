"""Where jobs keep their own tables, and how reports are written out.

Jobs that store intermediate or result tables (streaming checkpoints, upsert
targets, quarantine output) put them under the shared folder the cluster names
in ``spark.checkpoint.dir`` (or the SparkContext's checkpoint directory). The
folder must be visible to every executor; nothing is ever written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Display headers of the three standard reports, as users of the reports know them.
REPORT_HEADERS: dict[str, dict[str, str]] = {
    "discharge_count": {"discharges": "Cantidad de egresos"},
    "admissions_by_insurer": {"insurer_name": "Obra Social", "admissions": "Internaciones"},
    "occupancy_report": {
        "service_name": "Servicio Ingreso",
        "physician_name": "Apellido Y Nombre",
        "unit_id": "Unidad Operativa",
        "unit_name": "U.O. Descrip",
        "room_name": "Hab. Descrip",
        "patient_name": "Datos Paciente",
        "admission_id": "INNumInt",
        "admission_no": "INNumero",
        "insurer_id": "ObraSocial",
        "current_icd10": "INICD10Actual",
        "room_id": "Habitacion",
        "bed": "Cama",
        "start_date": "Fecha Ingreso Hab. (Ajustada)",
        "start_time": "Hora Ingreso Hab. (Ajustada)",
        "end_date": "Fecha Egreso Hab. (Ajustada)",
        "end_time": "Hora Egreso Hab. (Ajustada)",
        "hours_label": "Horas en Hab. Ajustadas",
        "opening_icd10": "EpICD10Aper",
        "opening_icd10_desc": "EpDesICD10Aper",
        "occupancy_pct": "Porcentaje de Ocupación",
    },
}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job-owned tables, from the session's checkpoint setting."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; jobs that store tables need a shared folder")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{work_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def export_report(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    headers: dict[str, str] | str | None = None,
    mode: str = "errorifexists",
    partition_by: str | None = None,
) -> None:
    """Write a report under its display headers (a mapping or a standard report's name).

    The headers work in text formats and in Parquet. With ``partition_by``, each value of
    that column gets a folder; sort by it first to keep the order of rows.
    """
    mapping = REPORT_HEADERS.get(headers, {}) if isinstance(headers, str) else (headers or {})
    out = df.withColumnsRenamed(mapping) if mapping else df
    writer = out.write.format(fmt).mode(mode)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)


# Tables keyed by admission. Stored bucketed on ``admission_id`` with one bucket
# count, they are read back already hash-partitioned on it.
ADMISSION_KEYED = ("admissions", "transfers", "summaries")


def store_extract(
    spark: SparkSession,
    source: str,
    database: str,
    buckets: int | None = None,
    location: str | None = None,
    mode: str = "errorifexists",
) -> str:
    """Store the nine tables of ``source`` as Parquet tables of catalog ``database``.

    Admissions, transfers and summaries are bucketed by ``admission_id`` into
    ``buckets`` buckets (default: the session's shuffle partitions). Queries
    given the database name then run the per-admission window over the bed log
    and the joins between these tables on co-located buckets, without
    shuffling the largest tables. ``location`` places a new database's files
    (default: the warehouse). Returns the database name, ready as a source.
    """
    from ward_analytics.schema import SCHEMAS
    from ward_analytics.sources.tables import load_table

    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    for name in SCHEMAS:
        writer = load_table(spark, source, name).write.mode(mode).format("parquet")
        if name in ADMISSION_KEYED:
            writer = writer.bucketBy(buckets, "admission_id").sortBy("admission_id")
        writer.saveAsTable(f"`{database}`.`{name}`")
    return database
